"""Test CSV directories with arbitrary headers, and positional loads. All data is synthetic."""

import gzip

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ballotstar.cli import main
from ballotstar.model import VOTE_COUNT, OFFICE, STATE, YEAR
from ballotstar.plans.exchange import reload_table
from ballotstar.plans.extracts import ingest_files
from ballotstar.sources.databases import CatalogDatabase
from ballotstar.sources.formats import DelimitedText
from ballotstar.sources.headed_files import DelimitedFileReader
from ballotstar.sources.store import Store
from ballotstar.sources.tables import VOTES
from tests.builders import make_df
from tests.checks import get_physical_plan, collect_sorted, watching_plans


def test_columns_are_mapped_by_each_file_header(spark, tmp_path):
    (tmp_path / "a [1].csv").write_text("\ufeffA,B,a\r\n1,2,3\r\n\r\n4\r\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b'b,c,a\n"x\ny",NA,5\n'))
    (tmp_path / "empty.csv.gz").write_bytes(gzip.compress(b""))
    df = DelimitedFileReader(spark, [str(tmp_path)]).read()
    assert df.columns == ["A", "B", "c"]
    assert collect_sorted(df) == [
        ("1", "2", None),
        ("4", None, None),
        ("5", "x\ny", None),
    ]
    assert df.count() == 3
    assert collect_sorted(df, "c") == [(None,)] * 3


def test_extra_field_raises_without_quarantine(spark, tmp_path):
    (tmp_path / "in.csv").write_text("a;b\n'1;,';2\n1,2,3\n")
    csv_format = DelimitedText(separator=";", quote="'")
    df = DelimitedFileReader(spark, [str(tmp_path)], csv_format).read()
    assert collect_sorted(df) == [("1,2,3", None), ("1;,", "2")]
    (tmp_path / "more.csv").write_text("a;b\n1;2;\n")
    with pytest.raises(Exception, match="too_many_fields in more.csv"):
        DelimitedFileReader(spark, [str(tmp_path)], csv_format).read().collect()


@pytest.mark.parametrize(("value", "is_split"), [("a, b", True), ("a\nb", False)])
def test_uncompressed_file_is_split_unless_values_are_multiline(
    spark, tmp_path, configure, value, is_split
):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    (tmp_path / "big file.csv").write_text(
        "n,v\n" + "".join(f'{n},"{value}"\n' for n in range(3000))
    )
    rows = (
        DelimitedFileReader(spark, [str(tmp_path)])
        .read()
        .select("*", F.spark_partition_id())
        .collect()
    )
    assert sorted((int(n), v) for n, v, _ in rows) == [(n, value) for n in range(3000)]
    assert (len({partition_id for *_, partition_id in rows}) > 1) == is_split


def test_load_csv_quarantines_bad_records_and_is_idempotent(spark, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "ANO_ELEICAO,CODIGO_CARGO,UF\n2014,03,SP\n2014\n2014,3,RJ,x\n"
    )
    (input_dir / "b.csv.gz").write_bytes(
        gzip.compress(b"fonte,qtde_votos,ano_eleicao\nx,07,2012\n,,,\n")
    )
    for _ in range(2):
        main(["load-csv", "votes", str(input_dir), "--output", f"{tmp_path}/store"])
    store = Store(spark, f"{tmp_path}/store")
    assert collect_sorted(store.read("votes"), YEAR, OFFICE, STATE, VOTE_COUNT) == [
        ("2012", None, None, "07"),
        ("2014", None, None, None),
        ("2014", "03", "SP", None),
    ]
    quarantined_df = store.read("votes_quarantine").select(
        "file", "reason", F.btrim("content", F.lit("\n"))
    )
    assert collect_sorted(quarantined_df) == [
        ("a.csv", "too_many_fields", "2014,3,RJ,x"),
        ("b.csv.gz", "too_many_fields", ",,,"),
    ]


def test_records_are_written_and_loaded_without_shuffle(spark, tmp_path):
    rows = [(str(2000 + n % 9), str(n % 11), str(n)) for n in range(300)]
    records_df = make_df(spark, "a string, b string, c string", rows).select(
        F.array("a", "b", "c")
    )
    plans, original_conf = [], spark.conf.getAll
    with watching_plans(lambda df: plans.append(get_physical_plan(df))):
        DelimitedText().write_records(
            records_df, [YEAR, OFFICE, VOTE_COUNT], f"{tmp_path}/files"
        )
        loaded = ingest_files(
            Store(spark, f"{tmp_path}/store"), VOTES, f"{tmp_path}/files"
        )
    assert len(plans) == 3 and not any("Exchange" in plan for plan in plans)
    assert collect_sorted(loaded.read("votes"), YEAR, OFFICE, VOTE_COUNT) == sorted(
        rows
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("is_local", [False, True])
def test_output_files_respect_row_limit_and_have_one_header(spark, tmp_path, is_local):
    df = (
        spark.createDataFrame(pa.table({"id": range(50)}))
        if is_local
        else spark.range(50)
    )
    records_df = df.select(F.array(F.col("id").cast("string")))
    DelimitedText(rows_per_file=5).write_records(records_df, ["n"], f"{tmp_path}/files")
    lines_per_file = [
        gzip.decompress(file.read_bytes()).split()
        for file in tmp_path.glob("files/*.gz")
    ]
    assert all(lines[0] == b"n" and len(lines) <= 6 for lines in lines_per_file)
    assert sorted(int(line) for lines in lines_per_file for line in lines[1:]) == list(
        range(50)
    )


def test_positional_load_ignores_header_and_field_count(spark, tmp_path):
    (tmp_path / "in.txt").write_bytes(
        b'ID,NAME,NOTE\r\nNA,1,surplus\r\n"a\r\nb"\r\n,3\r\n'
    )
    database = CatalogDatabase.scratch(spark)
    schema = StructType.fromDDL("name string, id bigint")
    database.replace_rows(
        "t", make_df(spark, "id bigint, name string, note string", [(9, "x", "y")])
    )
    reload_table(database, "t", [str(tmp_path)], schema, by_position=True)
    assert collect_sorted(database.read("t")) == [
        (None, "a\r\nb", None),
        (1, "NA", None),
        (3, None, None),
    ]
