"""Tests for stored tables, delimited text files and database loads."""

import gzip
import random
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from ballotstar.plans.exchange import (
    DB_LOAD_FORMAT,
    export_tables,
    open_export,
    reload_table,
)
from ballotstar.sources.databases import CatalogDatabase, JdbcDatabase
from ballotstar.sources.formats import GZIP_CSV, DelimitedText
from ballotstar.sources.headed_files import DelimitedFileReader
from ballotstar.sources.scratch import get_scratch_dir
from ballotstar.sources.store import PartitionLayout, Store
from ballotstar.sources.tables import VOTES
from tests.builders import make_source_df, make_df, vote
from tests.checks import get_file_mtimes, collect_sorted

ID_NAME_SCHEMA = "id bigint, name string"
NAME_LAYOUT = PartitionLayout({"part": "name"})


def test_reads_partitioned_source_without_timestamp_columns(spark, tmp_path):
    votes_df = make_source_df(spark, VOTES, [vote(office="03")]).drop(
        "data_geracao", "hora_geracao"
    )
    votes_df.write.partitionBy("ano_eleicao", "codigo_cargo").parquet(
        f"{tmp_path}/votes.parquet"
    )
    loaded_df = VOTES.read(spark, str(tmp_path))
    assert loaded_df.columns == VOTES.schema.names
    assert loaded_df.first().asDict() == vote(office="03", date=None, time=None)


def test_reads_csv_source_with_columns_in_any_case_and_order(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VOTES.read(spark, str(tmp_path))
    names, values = zip(*sorted(vote(town="00100", uf="NA").items()))
    csv_text = f"{','.join(names).upper()}\r\n{','.join(values)}\r\n"
    (tmp_path / "votes.csv.gz").write_bytes(gzip.compress(csv_text.encode()))
    assert VOTES.read(spark, str(tmp_path)).first().asDict() == vote(
        town="00100", uf=None
    )

    (tmp_path / "votes.csv").write_text("ano_eleicao\n2014\n")
    with pytest.raises(ValueError, match="qtde_votos"):
        VOTES.read(spark, str(tmp_path))


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_commit_is_atomic_across_tables(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    original_df = store.replace("a", make_df(spark, ID_NAME_SCHEMA, [(1, "old")]))
    with pytest.raises(InterruptedError), store.commit() as txn:
        txn.replace("a", make_df(spark, ID_NAME_SCHEMA, [(2, "lost")]))
        txn.replace("b", make_df(spark, ID_NAME_SCHEMA, [(3, "lost")]))
        raise InterruptedError
    assert collect_sorted(store.read("a")) == [(1, "old")]
    assert "b" not in store.current()

    store.replace("a", store.read("a").replace("old", "new"))
    assert collect_sorted(store.read("a")) == [(1, "new")]
    assert collect_sorted(original_df) == [(1, "old")]
    assert len(store.superseded()) == 2
    assert not set(store.superseded()) & set(store.current().paths("a"))


def test_second_concurrent_commit_fails(spark):
    store = Store(spark)
    with pytest.raises(FileExistsError), store.commit() as slower_txn:
        slower_txn.replace("a", make_df(spark, ID_NAME_SCHEMA, [(1, "slower")]))
        store.replace("a", make_df(spark, ID_NAME_SCHEMA, [(1, "faster")]))
    assert collect_sorted(store.read("a")) == [(1, "faster")]


def test_partition_overwrite_preserves_other_partitions(spark):
    store = Store(spark)
    edge_case_rows = [(3, None), (4, ""), (5, "a/b=c"), (6, "9" * 500)]
    store.replace(
        "a",
        make_df(spark, ID_NAME_SCHEMA, [(1, "01"), (2, "1"), *edge_case_rows]),
        NAME_LAYOUT,
    )
    untouched_paths = store.current().paths("a", {"/part=other"})
    with store.commit() as txn:
        txn.replace(
            "a",
            make_df(spark, ID_NAME_SCHEMA, [(7, "1")]),
            NAME_LAYOUT,
            {"/part=1", "/part=01"},
        )
    assert collect_sorted(store.read("a")) == [*edge_case_rows, (7, "1")]
    assert store.current().paths("a", {"/part=other"}) == untouched_paths


def test_empty_partitioned_table_preserves_schema(spark):
    stored_df = Store(spark).replace(
        "a", make_df(spark, ID_NAME_SCHEMA, []), NAME_LAYOUT
    )
    assert stored_df.columns == ["id", "name"] and stored_df.isEmpty()


def test_append_keeps_duplicates_and_existing_files_and_validates_schema(
    spark, tmp_path
):
    export = open_export(spark, str(tmp_path))
    batch = [(None, None), (1, None), (2**62 + 1, 2)]
    export.append("facts", make_df(spark, "a bigint, b bigint", batch))
    initial_mtimes = get_file_mtimes(tmp_path)
    export.append("facts", make_df(spark, "a bigint, b bigint", batch))
    assert collect_sorted(export.read("facts")) == [
        row for row in batch for _ in range(2)
    ]
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    with pytest.raises(ValueError):
        export.append("facts", make_df(spark, ID_NAME_SCHEMA, []))


@pytest.mark.parametrize(
    "text",
    [
        DelimitedText(missing=()),
        DelimitedText(missing=(), line_end="\r\n"),
        DelimitedText(missing=(), line_end="\r\n", separator=";", quote="'"),
    ],
)
def test_delimited_text_round_trips_special_characters(spark, tmp_path, text):
    rng = random.Random(4)
    tokens = [*"\"',;\n\r \t\\#É\ufeff\0", "\r\n", "NA"]

    def random_value():
        return rng.choice(
            [None, *("".join(rng.choices(tokens, k=n)) for n in range(5))]
        )

    df = make_df(
        spark,
        "a string, n int, b string",
        [(random_value(), n, random_value()) for n in range(3000)],
    )
    text.write(df, f"{tmp_path}/out")
    assert collect_sorted(
        text.read(spark, [f"{tmp_path}/out"], df.schema)
    ) == collect_sorted(df)


@pytest.mark.parametrize("text", [GZIP_CSV, DB_LOAD_FORMAT])
def test_single_column_null_is_not_dropped_as_blank_line(spark, tmp_path, text):
    df = make_df(spark, "key bigint", [(None,), (1,)])
    text.write(df, f"{tmp_path}/out")
    assert collect_sorted(text.read(spark, [f"{tmp_path}/out"], df.schema)) == [
        (None,),
        (1,),
    ]


def test_reads_csv_as_strings_with_missing_value_tokens_as_null(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a,b.c,d,e,f\r\n007,NA,,#NULO#,"nan"\r\n')
    loaded_df = DelimitedFileReader(spark, [str(tmp_path)]).read()
    assert loaded_df.columns == ["a", "b.c", "d", "e", "f"]
    assert collect_sorted(loaded_df) == [("007", None, None, "#NULO#", None)]


def test_export_overwrites_as_gzip_csv_with_header_and_doubled_quotes(spark, tmp_path):
    export_tables(
        spark, {"t": make_df(spark, ID_NAME_SCHEMA, [(1, "earlier")])}, str(tmp_path)
    )
    export = export_tables(
        spark, {"t": make_df(spark, ID_NAME_SCHEMA, [(2, 'Zé "x"')])}, str(tmp_path)
    )
    (file,) = Path(export.paths("t")[0]).glob("*.csv.gz")
    assert gzip.decompress(file.read_bytes()).decode() == 'id,name\n2,"Zé ""x"""\n'
    assert collect_sorted(open_export(spark, str(tmp_path)).read("t")) == [
        (2, 'Zé "x"')
    ]


@pytest.mark.parametrize("content", ["name,id\n1,2\n", "id\n1\n", "id,name\nx,y\n"])
def test_rejects_csv_with_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "in.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        GZIP_CSV.read(
            spark, [str(tmp_path)], StructType.fromDDL(ID_NAME_SCHEMA)
        ).collect()


@pytest.fixture(params=["catalog", "jdbc"])
def database(request, spark, tmp_path):
    if request.param == "catalog":
        return CatalogDatabase.scratch(spark)
    # Derby runs embedded in the driver JVM, so it needs no server or port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return JdbcDatabase(spark, f"jdbc:derby:memory:{tmp_path.name};create=true")


def test_reload_table_replaces_all_rows_and_deduplicates_by_key(
    spark, tmp_path, database
):
    text_format = replace(DB_LOAD_FORMAT, separator="|")
    schema = StructType.fromDDL(ID_NAME_SCHEMA)
    (tmp_path / "old.txt").write_bytes(b"id|name\r\n7|gone\r\n")
    (tmp_path / "new.txt").write_bytes(
        b'id|name\r\n1|b\r\n1|NA\r\n2|"x\r\ny\nz"\r\n3|""\r\n'
    )
    for filename in ("old.txt", "new.txt", "new.txt"):
        reload_table(
            database,
            "people",
            [str(tmp_path / filename)],
            schema,
            text_format,
            key=["id"],
        )
    assert collect_sorted(database.read("people")) == [
        (1, "NA"),
        (2, "x\r\ny\nz"),
        (3, None),
    ]


@pytest.mark.parametrize("database", ["jdbc"], indirect=True)
def test_jdbc_table_supports_partitioned_reads(spark, database):
    database.replace_rows("numbers", spark.range(100))
    loaded_df = database.read("numbers", split_by=("id", 10, 90))
    assert loaded_df.rdd.getNumPartitions() > 1 and collect_sorted(
        loaded_df
    ) == collect_sorted(spark.range(100))


def test_catalog_overwrite_keeps_table_definition_and_replaces_all_rows(
    spark, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    database = CatalogDatabase.scratch(spark)
    existing_df = make_df(
        spark, "name string, note string, id bigint", [("b", "gone", 2)]
    )
    existing_df.write.partitionBy("id").saveAsTable(f"{database.name}.t")
    database.replace_rows("t", make_df(spark, ID_NAME_SCHEMA, [(1, "a")]))
    assert collect_sorted(database.read("t")) == [("a", None, 1)]
    with pytest.raises(ValueError):
        database.replace_rows("t", make_df(spark, "other int", []))
