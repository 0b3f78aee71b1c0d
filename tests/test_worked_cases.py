"""Query tests on small synthetic inputs with hand-computed results: ties, nulls and duplicates."""

from decimal import Decimal
from hashlib import sha256
from math import log, sqrt

import pytest
from pytest import approx

from ballotstar.model import (
    BALLOT_NUMBER,
    MUNICIPALITY,
    OFFICE,
    RACE_KEY,
    ROUND,
    STATE,
    ELECTORAL_UNIT,
    YEAR,
    ZONE,
)
from ballotstar.queries import all_queries
from ballotstar.sources.tables import CANDIDATES, COALITIONS, VOTES
from tests.builders import candidate, ticket, vote, write_tables
from tests.checks import collect_sorted

QUERIES = all_queries()
PADDED_VOTER_ID = "000000000001"


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the given rows and drops the named columns."""

    def run_query(query_name, *drop_columns, votes=(), candidates=(), tickets=()):
        tables = (
            (VOTES, list(votes)),
            (CANDIDATES, list(candidates)),
            (COALITIONS, list(tickets)),
        )
        return collect_sorted(
            QUERIES[query_name](spark, write_tables(tmp_path, *tables)).drop(
                *drop_columns
            )
        )

    return run_query


def cast(counts_by_ballot: dict, **common_fields) -> list[dict]:
    """Build one vote row for each ballot number and vote count."""
    return [
        vote(ballot=ballot, count=count, **common_fields)
        for ballot, count in counts_by_ballot.items()
    ]


def test_null_attribute_losses_count_each_vote_once_and_skip_null_join_keys(answer):
    candidates = [candidate(name=None)] * 2 + [
        candidate(name=None, unit=None),
        candidate(voter=None),
    ]
    votes = [vote(count=5), vote(count=5), vote(unit=None, count=99)]
    assert answer(
        "null_attribute_losses", OFFICE, votes=votes, candidates=candidates
    ) == [
        ("nome_candidato", 3, 2, 10),
        ("sigla_ue", 1, 0, 0),
    ]


def test_reconciliation_assigns_each_vote_to_first_matching_category(answer):
    candidates = [candidate()] * 3 + [
        candidate(name=None),
        candidate(ballot=95, name=None),
    ]
    votes = cast({91: 1, 95: 10, 96: 100, 92: 1000, 921: 10000}) + [
        vote(unit=None, count=7)
    ]
    actual = answer(
        "reconcile_vote_totals", *RACE_KEY, votes=votes, candidates=candidates
    )
    assert actual == [(7, 0, 0, 0, 7, 0, 0), (11111, 1, 10, 100, 1000, 10000, 2)]


def test_duplicate_ballot_numbers_are_classified_as_repeated_revised_or_shared(answer):
    candidates = [
        candidate(ballot=None),
        candidate(ballot=None, time=None),
        candidate(ballot=3),
    ]
    candidates += [
        candidate(ballot=1, taxpayer=taxpayer_id) for taxpayer_id in ("07", "7", None)
    ]
    candidates += [candidate(ballot=2, taxpayer=taxpayer_id) for taxpayer_id in (7, 8)]
    assert answer("duplicate_ballot_numbers", *RACE_KEY, candidates=candidates) == [
        (None, 2, 1, 1, "repeated"),
        ("1", 3, 3, 1, "revised"),
        ("2", 2, 2, 2, "shared"),
    ]


def test_revision_diff_orders_by_parsed_date_and_ignores_invalid_timestamps(answer):
    candidates = [
        candidate(date="30/09/2014", name=None),
        candidate(date="01/10/2014", name="B", nickname="between"),
        candidate(date="02/10/2014", name="C"),
        candidate(date="02/10/2014", name="A"),
        candidate(date="31/11/2014", name="Z"),
    ]
    actual = answer(
        "candidacy_revision_diff",
        *RACE_KEY,
        BALLOT_NUMBER,
        "cpf_candidato",
        candidates=candidates,
    )
    assert actual == [("nome_candidato", None, "C")]


def test_preferred_geography_is_never_null_and_breaks_ties_by_min_value(answer):
    votes = [
        vote(uf=None),
        vote(uf=None, year=2010),
        vote(uf="b"),
        vote(uf="B"),
        vote(town=None),
    ]
    assert answer("geography_conflicts", MUNICIPALITY, votes=votes) == [
        ("uf", None, 2, "2010", "2014", False),
        ("uf", "B", 1, "2014", "2014", True),
        ("uf", "b", 1, "2014", "2014", False),
    ]


def test_coalition_composition_check_ignores_case_and_whitespace(answer):
    tickets = [
        ticket(sigla_partido="pa ", composicao_coligacao="PB/ Pa //"),
        ticket(sigla_partido="PC", composicao_coligacao=None),
        ticket(sigla_partido="PD", coalition=None),
    ]
    actual = answer("coalition_composition_check", *RACE_KEY, tickets=tickets * 2)
    assert actual == [("-", "PB", "no_ticket"), ("-", "PC", "undeclared")]


def test_turnout_counts_blank_votes_and_duplicates_and_breaks_ties_by_min_office_string(
    answer,
):
    votes = [
        vote(office=3, ballot=95),
        vote(office=3, ballot=95),
        vote(office=11, count=2),
    ]
    votes += [
        vote(office=6, count="x"),
        vote(office=5, count=0),
        vote(section=2),
        vote(zone=None),
    ]
    actual = answer(
        "section_turnout_mismatches", YEAR, ROUND, MUNICIPALITY, ZONE, votes=votes
    )
    assert actual == [("-", 4, "5", 0, "11", 2)]


def test_career_history_merges_rounds_and_continues_losing_streak_across_gaps(answer):
    candidacies = [
        (1998, 6, 4),
        (2006, 6, 4),
        (2006, 11, 5),
        (2010, 3, 6),
        (2010, 3, 1),
        (2014, 3, 4),
    ]
    candidates = [
        candidate(voter="01", year=y, office=o, outcome=outcome)
        for y, o, outcome in candidacies
    ]
    candidates += [candidate(voter="000"), candidate(voter=1, year="14")]
    assert answer("career_histories", candidates=candidates) == [
        (PADDED_VOTER_ID, 5, 1, 1998, 2014, 2010, "6>11>6>3>3", 2)
    ]


def test_party_switch_origin_is_max_party_string_of_previous_candidacy_year(answer):
    candidacies = [
        (1, 2002, 9, 4),
        (1, 2002, 10, 1),
        (1, 2014, 10, 4),
        (2, 2010, 9, 4),
        (2, 2014, 9, 1),
    ]
    candidates = [
        candidate(voter=v, year=y, party=p, outcome=outcome)
        for v, y, p, outcome in candidacies
    ]
    candidates.append(candidate(voter=1, year=2010, party=None))
    assert answer("party_switch_flows", candidates=candidates * 2) == [
        ("2014", "9", "10", 1, 1, 0.5),
        ("2014", "9", "9", 1, 0, 0.5),
    ]


def test_incumbent_reelection_only_matches_candidacies_four_years_later(answer):
    candidates = [
        candidate(voter=voter_id, year=2010, outcome=1) for voter_id in (1, 1, 2, 3, 4)
    ]
    candidates += [
        candidate(voter=1, outcome=2),
        candidate(voter=2),
        candidate(voter=2, office=5),
    ]
    candidates += [candidate(voter=3, unit="RJ"), candidate(voter=4, year=2012)]
    assert answer("incumbent_reelection", OFFICE, candidates=candidates) == [
        ("2010", 4, 2, 1, 1, 0.5),
        ("2014", 1, 0, 0, 0, None),
    ]


def test_cube_distinguishes_subtotals_from_null_values(answer):
    candidates = [
        candidate(codigo_sexo=2, idade_data_eleicao=40, outcome=1),
        candidate(codigo_sexo=4, idade_data_eleicao=999, round=2),
        candidate(codigo_sexo=None, idade_data_eleicao=17, taxpayer=None),
    ]
    cube = answer(
        "candidate_demographics_cube",
        YEAR,
        OFFICE,
        "cod_grau_instrucao",
        candidates=candidates,
    )
    assert len(cube) == 24
    assert [row for row in cube if row[0] in (13, 15)] == [
        (13, None, 1, 0, None),
        (13, "4", 1, 1, 40.0),
        (15, None, 2, 1, 40.0),
    ]


def test_duplicate_candidate_rows_do_not_inflate_votes_for_women(answer):
    candidates = [candidate(office=6, ballot=911, codigo_sexo=sex) for sex in (4, 2)]
    candidates += [
        candidate(office=6, ballot=912),
        candidate(office=6, ballot=921, party=92),
    ]
    votes = cast({911: 1, 912: 3, 921: -2, 91: 50}, office=6)
    assert answer(
        "women_on_party_lists", *RACE_KEY, votes=votes, candidates=candidates
    ) == [
        ("91", 2, 1, 4, 1, 0.5, 0.25),
        ("92", 1, 0, 0, 0, 0.0, None),
    ]


def make_candidates_with_spending_caps(
    *ballot_caps: tuple[int, str], **common_fields
) -> list[dict]:
    return [
        candidate(ballot=ballot, despesa_max_campanha=cap, **common_fields)
        for ballot, cap in ballot_caps
    ]


def test_costs_per_vote_equal_in_whole_cents_share_a_percentile(answer):
    candidates = make_candidates_with_spending_caps(
        (11, "9"), (11, "10"), (12, "3,33"), (13, "7"), (14, "-1"), (15, "5")
    )
    votes = cast({11: 3, 12: 1, 13: 1, 14: 1})
    assert answer(
        "spending_cap_per_vote", *RACE_KEY, votes=votes, candidates=candidates
    ) == [
        ("11", Decimal("10.00"), 3, approx(10 / 3), approx(2 / 3)),
        ("12", Decimal("3.33"), 1, approx(3.33), approx(2 / 3)),
        ("13", Decimal("7.00"), 1, 7.0, 1.0),
    ]


def test_spending_regression_fits_power_law_exactly_and_is_null_for_two_points(answer):
    candidates = make_candidates_with_spending_caps(
        (11, "1"), (12, "2"), (13, "4")
    ) + make_candidates_with_spending_caps((11, "1"), (12, "2"), office=5)
    votes = cast({11: 3, 12: 12, 13: 48}) + cast({11: 1, 12: 2}, office=5)
    assert answer(
        "spending_vote_regression", YEAR, votes=votes, candidates=candidates * 2
    ) == [
        ("3", 3, approx(2), approx(log(3)), approx(1)),
        ("5", 2, None, None, None),
    ]


def test_identity_clusters_link_ids_transitively_and_ignore_placeholders(answer):
    id_pairs = [(1, 7), ("02", "007"), (3, "#NULO#"), (4, "#NULO#"), (0, 0), (-1, None)]
    candidates = [
        candidate(voter=voter_id, taxpayer=taxpayer_id)
        for voter_id, taxpayer_id in id_pairs
    ]
    assert answer("person_identity_clusters", candidates=candidates) == [
        ("taxpayer", "00000000007", "taxpayer:00000000007", 3),
        ("voter", PADDED_VOTER_ID, "taxpayer:00000000007", 3),
        ("voter", "000000000002", "taxpayer:00000000007", 3),
        ("voter", "000000000003", "voter:000000000003", 1),
        ("voter", "000000000004", "voter:000000000004", 1),
    ]


def test_comparable_areas_link_transitively_through_zones_within_a_state(answer):
    locations = [
        (9, "A", 1),
        (10, "A", 1),
        (10, "A", 2),
        (8, "A", 2),
        (7, "B", 1),
        (7, None, 2),
    ]
    votes = [
        vote(town=municipality, uf=state, zone=zone)
        for municipality, state, zone in locations
    ]
    assert answer("comparable_areas", votes=votes * 2) == [
        ("10", "10", 3, 2),
        ("7", "7", 1, 1),
        ("8", "10", 3, 2),
        ("9", "10", 3, 2),
    ]


def test_disproportionality_includes_parties_with_only_votes_or_only_seats(answer):
    candidates = [
        candidate(office=6, ballot=ballot, outcome=2) for ballot in (111, 111, 131)
    ]
    votes = cast({111: 2, 11: 1, 121: 1}, office=6)
    actual = answer(
        "seat_vote_disproportionality", *RACE_KEY, votes=votes, candidates=candidates
    )
    assert actual == [(2, 4, approx(sqrt((0.25**2 + 0.25**2 + 0.5**2) / 2)), 1)]


def test_party_votes_are_null_for_year_without_votes_and_zero_for_absent_party(answer):
    votes = cast({11: 1, 1101: 2}, office=6) + cast({12: 4}, office=6, year=2010)
    votes += cast({95: 9}, office=6, year=2006)
    assert answer("party_votes_by_year", MUNICIPALITY, votes=votes) == [
        ("11", None, None, None, 0, 3),
        ("12", None, None, None, 4, 0),
    ]


def test_volatility_includes_entering_and_exiting_parties(answer):
    votes = (
        cast({11: 1, 12: 1}, year=2005) + cast({11: 1, 13: 3}) + cast({14: 9}, round=2)
    )
    assert answer("party_system_indices", ELECTORAL_UNIT, OFFICE, votes=votes) == [
        ("2005", 2, 2.0, None, None),
        ("2014", 2, approx(1.6), "2005", approx(0.75)),
    ]


def test_nationalization_includes_municipalities_where_party_has_no_votes(answer):
    votes = cast({11: 1, 12: 1}, town=1) + cast({11: 50, 13: 50}, town=2)
    assert answer("party_nationalization", *RACE_KEY, votes=votes) == [
        ("11", 2, 2, 0.5, approx(1)),
        ("12", 2, 1, 0.25, approx(0.5)),
        ("13", 2, 1, 0.25, approx(0.5)),
    ]


def test_dominance_includes_party_votes_and_top_municipality_breaks_ties_by_string_order(
    answer,
):
    votes = cast({111: 2, 11: 6}, office=6, town=9) + cast(
        {111: 2, 95: 9}, office=6, town=10
    )
    actual = answer("candidate_vote_concentration", *RACE_KEY, votes=votes)
    assert actual == [("111", 4, 2, 0.5, approx(0.5 * 0.25 + 0.5), "10")]


def test_split_ticket_combines_both_state_offices(answer):
    votes = (
        cast({111: 1, 12: 1}, office=6)
        + cast({11: 1}, office=7)
        + cast({13: 3}, office=8)
    )
    votes.append(vote(office=6, section="federal only"))
    actual = answer("split_ticket_by_section", YEAR, MUNICIPALITY, ZONE, votes=votes)
    assert actual == [("-", 2, 4, 1, approx(0.75))]


def test_vote_partners_break_similarity_ties_by_office_then_ballot_number_string(
    answer,
):
    votes = cast({111: 3}, office=6) + cast({111: 4, 112: 1}, office=6, section=2)
    votes += cast({900: 1, 1000: 5, 11: 1}, office=7) + cast({100: 2}, office=8)
    actual = answer("deputy_vote_partners", *RACE_KEY, votes=votes)
    assert actual == [("111", "7", "1000", approx(0.6), 1)]


def test_parties_are_allied_if_they_share_any_coalition_in_a_race(answer):
    memberships = [
        ("SP", 1, 9),
        ("SP", 1, 10),
        ("SP", 2, 9),
        ("SP", 2, 10),
        ("RJ", 1, 9),
        ("RJ", 2, 10),
    ]
    tickets = [
        ticket(unit=unit, coalition=code, party=party)
        for unit, code, party in memberships
    ]
    tickets += [
        ticket(coalition=None, party=11),
        ticket(round=2, coalition=1, party=12),
    ]
    assert answer("coalition_partner_pairs", tickets=tickets) == [
        ("2014", "10", "9", 2, 1, 1, 0.5)
    ]


def test_quick_count_samples_and_weights_sections_with_lowest_hashes(answer):
    *_, unsampled_section = sorted(
        range(11), key=lambda section: sha256(f"-|-|{section}".encode()).digest()
    )
    votes = [vote(office=1, section=section, ballot=11) for section in range(11)]
    votes.append(vote(office=1, section=unsampled_section, ballot=12, count=33))
    assert answer("quick_count_sample", *RACE_KEY, votes=votes) == [
        ("11", 2, 11.0, 1.0, 0.25),
        ("12", 0, 0.0, 0.0, 0.75),
    ]


def test_last_digit_uses_numeric_value_and_deduplicates_rows(answer):
    votes = [vote(count=count) for count in ("27.0", "27.0", "2e1", 19, "x")]
    assert answer("last_digit_test", *RACE_KEY, STATE, votes=votes) == [
        (2, approx(8), 0, False)
    ]


def test_calendar_coverage_reports_missing_and_unexpected_year_office_pairs(answer):
    votes = [vote(), vote(), vote(office="03"), vote(office=5)]
    sources = {"votes": votes, "candidates": [candidate()], "tickets": [ticket()]}
    coverage = answer("election_calendar_coverage", **sources)
    assert len(coverage) == 41
    assert [row for row in coverage if row[2:] != (0, 0, 0, "missing")] == [
        ("2014", "03", 1, 0, 0, "off_calendar"),
        ("2014", "3", 2, 1, 1, "complete"),
        ("2014", "5", 1, 0, 0, "partial"),
    ]


def test_attribute_history_starts_new_version_when_value_reverts(answer):
    year_party_pairs = [(1998, None), (2002, None), (2006, 9), (2006, 10), (2014, None)]
    candidates = [
        candidate(voter=1, year=year, party=party) for year, party in year_party_pairs
    ]
    history = answer("person_attribute_history", candidates=candidates)
    assert [(*row[:3], *row[-2:]) for row in history] == [
        (PADDED_VOTER_ID, 1, None, 1998, 2006),
        (PADDED_VOTER_ID, 2, "9", 2006, 2014),
        (PADDED_VOTER_ID, 3, None, 2014, None),
    ]


def test_best_result_per_person_breaks_ties_by_latest_candidacy(answer):
    races = [{"year": 2010, "office": 5}, {}, {"round": 2}]
    candidates = [candidate(voter=1, **race) for race in races] + [
        candidate(voter=None, unit="RJ")
    ]
    votes = [vote(count=n, **race) for n, race in zip((7, 7, 2), races)] + [
        vote(unit="RJ")
    ]
    actual = answer("star_votes_per_person", votes=votes, candidates=candidates)
    assert actual == [(1, PADDED_VOTER_ID, "-", 3, 2, 16, 7, "2014", "3")]
