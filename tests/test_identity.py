"""Tests for candidacy-to-person record linkage. All names, dates and identifiers are fictitious."""

from pyspark.sql import functions as F

from ballotstar.functions.election import valid_taxpayer_id, valid_voter_id
from ballotstar.identity.linkage import link_people
from ballotstar.identity.names import find_similar_names
from ballotstar.model import (
    BALLOT_NUMBER,
    CONTEST_KEY,
    FULL_NAME,
    TAXPAYER_ID,
    VOTER_ID,
    YEAR,
)
from ballotstar.sources.tables import CANDIDATES
from tests.builders import candidate, make_source_df
from tests.checks import collect_sorted


def test_similar_names_require_known_birth_date_and_use_character_edit_distance(spark):
    rows = [
        candidate(voter=1, name="José  da Silva", born="02/03/1960"),
        candidate(voter="01", name="JOSE DA SILVA", born="02/03/1960"),
        candidate(voter=2, name="JØSE DA SIŁVA\n", born="02/03/1960"),
        candidate(voter=3, name="JOSE DA SILVA", born="02031960"),
        candidate(voter=0, name="JOSE DA SILVA", born="02/03/1960"),
        *(candidate(voter=n, name="ANA", born="01/01/1900") for n in (4, 5)),
        *(candidate(voter=n, name=" ", born="02/03/1960") for n in (6, 7)),
    ]
    actual = find_similar_names(make_source_df(spark, CANDIDATES, rows))
    assert collect_sorted(actual) == [("000000000001", "000000000002", 2)]


def test_linkage_distinguishes_missing_mistyped_and_misattributed_ids(spark, data_root):
    maria = {"name": "MARIA DOS ANJOS", "born": "02/03/1960", "unit": "made up"}
    rows_by_link_status = {
        "confirmed": [
            candidate(**maria, year=1998, voter=5),
            candidate(**maria, year=2002, voter="005"),
            candidate(**maria | {"born": "09/11/1960"}, year=2002, voter=8),
        ],
        "recovered": [
            candidate(
                **maria | {"name": "Maria dos Ânjo", "born": "02/03/60"}, voter=None
            ),
            candidate(**maria | {"name": "MARIA DOS ANJOS REIS"}, voter="#NULO#"),
            candidate(**maria | {"born": "01/01/1900"}, idade_data_eleicao=54, voter=0),
        ],
        "corrected": [candidate(**maria, year=2006, voter=6)],
        "unresolved": [
            candidate(unit="made up", name="RUI PINTO", born="07/07/1977", voter=5)
        ],
        "unchecked": [candidate(**maria | {"name": None}, voter=9)],
    }
    injected_df = make_source_df(
        spark,
        CANDIDATES,
        [row for rows in rows_by_link_status.values() for row in rows],
    )
    linked_df = link_people(
        CANDIDATES.read(spark, str(data_root / "sf0.01")).union(injected_df)
    )
    assert collect_sorted(
        linked_df.where("sigla_ue = 'made up'"), "link", "linked_voter_id"
    ) == [
        *[("confirmed", "000000000005")] * 2,
        ("confirmed", "000000000008"),
        ("corrected", "000000000005"),
        *[("recovered", "000000000005")] * 3,
        ("unchecked", "000000000009"),
        ("unresolved", None),
    ]


def test_linkage_recovers_ids_masked_for_two_elections(spark, data_root):
    candidates = CANDIDATES.read(spark, str(data_root / "sf0.01"))
    is_masked = F.col(YEAR).isin("2006", "2008")
    masked_columns = {
        column: F.when(~is_masked, F.col(column)) for column in (VOTER_ID, TAXPAYER_ID)
    }
    linked_pdf = (
        link_people(candidates.withColumns(masked_columns)).where(is_masked).toPandas()
    )

    join_keys = [*CONTEST_KEY, BALLOT_NUMBER, FULL_NAME]
    ground_truth = candidates.select(
        *join_keys,
        is_masked.alias("hidden"),
        valid_voter_id().alias("v"),
        valid_taxpayer_id().alias("t")
    )
    ground_truth = ground_truth.toPandas().dropna()
    unmasked_pdf = ground_truth[~ground_truth["hidden"]]
    voter_ids_by_taxpayer = ground_truth.groupby("t")["v"].agg(set)
    labeled_pdf = linked_pdf.merge(
        ground_truth.drop_duplicates(join_keys), on=join_keys
    )
    is_correct = labeled_pdf.apply(
        lambda row: row["linked_voter_id"] in voter_ids_by_taxpayer[row["t"]], axis=1
    )
    is_recoverable = labeled_pdf["v"].isin(unmasked_pdf["v"]) & labeled_pdf["t"].isin(
        unmasked_pdf["t"]
    )
    assert is_recoverable.sum() > 300
    assert is_correct[is_recoverable].mean() >= 0.97
    assert is_correct[labeled_pdf["link"] == "recovered"].mean() >= 0.97
