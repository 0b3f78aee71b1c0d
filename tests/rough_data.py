"""Generate fuzzed copies of the sample tables with synthetic duplicates, nulls and bad values."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NON_NULLABLE_COLUMNS = {"ano_eleicao", "codigo_cargo"}
EDGE_CASE_STRINGS = [
    None,
    None,
    None,
    "",
    " ",
    "NA",
    "#NULO#",
    "0",
    "-1",
    'a,"b"\\',
    "x\r\ny",
    "Ω",
]
EDGE_CASE_VALUES = {
    "qtde_votos": [
        "1e2",
        "+5",
        ".5e1",
        "5.",
        "120e-1",
        "1.5",
        "-7",
        "0",
        "٣",
        "7\n",
        "NaN",
        "1d",
    ],
    "numero_candidato": ["9", "95", "97", "951", "123456", "1x", "12\n"],
    "data_geracao": [
        "31/02/2014",
        "29/02/2012",
        "1/10/2014",
        "19/10/2014",
        "2014-10-05",
    ],
    "hora_geracao": ["00:30:00", "23:59:60", "7:00:00", "25:00:00"],
    "num_titulo_eleitoral_candidato": ["+12", "-", "000", "1234567890123", "12"],
    "despesa_max_campanha": ["1,5", "0.00", "999999999999999.99", "1.234", "1e3"],
    "idade_data_eleicao": ["0045", "17", "111", "99999999999", " 45"],
    "ano_eleicao": ["2015", "98", "0000"],
}
EDGE_CASE_BODIES = [
    "\ufeff",
    "\r\n\n",
    "Ano_Eleicao",
    '\n"ANO_ELEICAO",uf,UF,,extra\n2014,"A\r\nB",C\n\n""\n \n1,2,3,4,5,6\n2010,a"b\rc,"x""',
    'QTDE_VOTOS,ano_eleicao,codigo_cargo\n"NA",a/b=c,\n1e1,%20,6\r',
]


def write_fuzzed_copy(source: Path, target: Path, seed: int = 1) -> str:
    """Copy all five tables from ``source`` to ``target``, adding fuzzed rows; return the target."""
    rng = random.Random(seed)
    for name in ("votes", "candidates", "coalitions", "stored_people", "csv_extracts"):
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        if name == "csv_extracts":
            fuzzed_rows = _make_edge_case_responses(rows, rng)
        else:
            fuzzed_rows = [
                _corrupt_row(rng.choice(rows), rows, rng) for _ in range(len(rows) // 2)
            ]
        for id_column in {"id", "extract_id"}.intersection(table.column_names):
            next_id = max(row[id_column] for row in rows) + 1
            fuzzed_rows = [
                {**row, id_column: next_id + offset}
                for offset, row in enumerate(fuzzed_rows)
            ]
        rows += fuzzed_rows
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )
    return str(target)


def _corrupt_row(row: dict, rows: list[dict], rng: random.Random) -> dict:
    corrupted_row = dict(row)
    for column in rng.sample(sorted(set(row) - {"id"}), rng.randint(0, 2)):
        sampled_values = [rng.choice(rows)[column]]
        pool = rng.choice(
            [
                EDGE_CASE_STRINGS,
                sampled_values,
                EDGE_CASE_VALUES.get(column, sampled_values),
            ]
        )
        value = rng.choice(pool)
        if value is not None or column not in NON_NULLABLE_COLUMNS:
            corrupted_row[column] = value
    return corrupted_row


def _make_edge_case_responses(rows: list[dict], rng: random.Random) -> list[dict]:
    responses = []
    for row in rows:
        body = row["body"] or ""
        responses.append({**row, "body": body[: rng.randint(0, len(body))]})
        responses.append(
            {**row, "area": "elsewhere", "body": rng.choice(EDGE_CASE_BODIES)}
        )
    for source_name in ("votos", "candidatos", "legendas", "bens"):
        for index, body in enumerate([None, *EDGE_CASE_BODIES]):
            responses.append(
                {
                    **rows[0],
                    "source_name": source_name,
                    "area": str(index),
                    "body": body,
                }
            )
    return responses
