"""Test analytics that are easier to verify by hand or by brute force than with SQL."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations

import pytest

from ballotstar.analytics import alliances
from ballotstar.analytics.parties import compute_party_swing
from ballotstar.analytics.seats import allocate_dhondt_seats
from ballotstar.analytics.territory import compute_coattail_correlation
from ballotstar.definitions import load_sql_definition
from ballotstar.model import BALLOT_NUMBER, RACE_STATE, YEAR
from ballotstar.quality.forensics import find_outlier_sections
from ballotstar.sources.tables import CANDIDATES, COALITIONS, VOTES
from tests.builders import candidate, make_source_df, ticket, vote
from tests.checks import assert_same_table, run_reference_sql, collect_sorted, run_sql


def test_dhondt_seats_match_sequential_allocation(spark):
    rng = random.Random(6)
    races = [
        ([rng.choice([1, 2, 6, 12, 500]) for _ in range(4)], n) for n in range(1, 25)
    ]
    # In double precision, half of the first count would tie with the second.
    races.append(([2**61 + 1, 2**60 + 1], 2))
    vote_rows, elected_rows, expected = [], [], []
    for unit, (counts, seats) in enumerate(races):
        votes_by_list = {str(party): count for party, count in enumerate(counts, 11)}
        vote_rows += [
            vote(office=6, unit=unit, ballot=party, count=n)
            for party, n in votes_by_list.items()
        ]
        elected_rows += [
            candidate(office=6, unit=unit, ballot=n, outcome=1) for n in range(seats)
        ]
        seats_won = Counter()
        for seat in range(1, seats + 1):
            _, _, winner = min(
                (-Fraction(n, seats_won[p] + 1), -n, p)
                for p, n in votes_by_list.items()
            )
            seats_won[winner] += 1
            expected.append((str(unit), seat, winner))

    seats = allocate_dhondt_seats(
        make_source_df(spark, VOTES, vote_rows),
        make_source_df(spark, CANDIDATES, elected_rows),
        make_source_df(spark, COALITIONS, []),
    )
    assert collect_sorted(seats, "sigla_ue", "seat_no", "list_code") == sorted(expected)


def test_swing_trend_is_detected_below_double_precision(spark):
    counts = {
        (2010, 11): 10**18,
        (2010, 12): 10**18,
        (2014, 11): 10**18 + 1,
        (2014, 12): 10**18,
    }
    vote_rows = [
        vote(year=year, ballot=party, count=n) for (year, party), n in counts.items()
    ]
    swings_df = compute_party_swing(make_source_df(spark, VOTES, vote_rows))
    assert collect_sorted(swings_df, "party", "trend") == [("11", "up"), ("12", "down")]


def test_correlation_is_null_for_constant_vote_share(spark):
    vote_rows = [
        vote(office=office, section=section, ballot=party, count=count)
        for section in (1, 2, 3)
        for office, party, count in (
            (1, 11, section),
            (1, 12, 2 * section),
            (6, 11, section),
        )
    ]
    vote_rows.append(vote(office=6, section=1, ballot=12))
    result_df = compute_coattail_correlation(make_source_df(spark, VOTES, vote_rows))
    assert collect_sorted(result_df, "party", "sections", "correlation") == [
        ("11", 3, None),
        ("12", 3, None),
    ]


def test_section_missing_leading_candidate_is_outlier(spark):
    vote_rows = [vote(section=section, ballot=12, count=50) for section in range(6)]
    vote_rows += [
        vote(section=section, ballot=11, count=48 + section) for section in range(5)
    ]
    outliers_df = find_outlier_sections(make_source_df(spark, VOTES, vote_rows))
    assert collect_sorted(outliers_df, "num_secao", BALLOT_NUMBER, "share") == [
        ("5", "11", 0.0),
        ("5", "12", 1.0),
    ]


def test_distributed_outlier_detection_for_large_towns_matches_reference_sql(
    spark, rough_dir
):
    outliers_df = find_outlier_sections(VOTES.read(spark, rough_dir), large_town=7)
    assert_same_table(
        outliers_df, run_sql(rough_dir, load_sql_definition("section_share_outliers"))
    )


def test_frequent_alliances_require_one_percent_support(spark):
    coalitions = [(11, 12)] * 3 + [(13, 14)] * 2 + [(15, 16)] * 295 + [(17,)] * 50
    rows = [
        ticket(coalition=n, party=party)
        for n, parties in enumerate(coalitions)
        for party in parties
    ]
    result_df = alliances.find_frequent_alliances(
        make_source_df(spark, COALITIONS, rows)
    )
    assert collect_sorted(result_df) == [
        ("11,12", 2, 3, 0.01),
        ("15,16", 2, 295, 295 / 300),
    ]


def count_shared_lists(members) -> Counter:
    """Count the lists shared by each ordered pair of parties."""
    parties_by_list = members.groupby(list(alliances.LIST_KEY))["party"].agg(set)
    return Counter(
        pair for parties in parties_by_list for pair in permutations(parties, 2)
    )


def test_centrality_matches_pagerank_power_iteration(spark, rough_dir):
    expected = []
    for graph_key, members in run_reference_sql(rough_dir, "list_members").groupby(
        [YEAR, RACE_STATE]
    ):
        weights, parties = count_shared_lists(members), sorted(set(members["party"]))
        strength = {a: sum(weights[a, b] for b in parties) for a in parties}
        scores = dict.fromkeys(parties, uniform := 1 / len(parties))
        for _ in range(200):
            contributions = Counter()
            for a in parties:
                for b in parties:
                    contributions[b] += scores[a] * (
                        weights[a, b] / strength[a] if strength[a] else uniform
                    )
            scores = {
                party: 0.15 * uniform + 0.85 * contributions[party] for party in parties
            }
        expected += [
            (
                *graph_key,
                a,
                sum(weights[a, b] > 0 for b in parties),
                pytest.approx(scores[a], abs=1e-9),
            )
            for a in parties
        ]
    assert (
        collect_sorted(alliances.party_alliance_centrality(spark, rough_dir))
        == expected
    )


def modularity(weights: Counter, bloc_by_party: dict) -> float:
    total_weight = sum(weights.values())
    internal_weight = 0
    strength = Counter()
    for (a, b), weight in weights.items():
        internal_weight += weight * (bloc_by_party[a] == bloc_by_party[b])
        strength[bloc_by_party[a]] += weight
    return internal_weight / total_weight - sum(
        (bloc_strength / total_weight) ** 2 for bloc_strength in strength.values()
    )


def test_bloc_modularity_is_locally_optimal_under_moves_and_merges(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    blocs_pdf = alliances.party_blocs(spark, data_dir).toPandas()
    for year, members in run_reference_sql(data_dir, "list_members").groupby(YEAR):
        weights, year_pdf = (
            count_shared_lists(members),
            blocs_pdf[blocs_pdf[YEAR] == year],
        )
        strength = Counter()
        for (party, _), weight in weights.items():
            strength[party] += weight
        assert dict(zip(year_pdf["party"], year_pdf["strength"])) == strength
        assert (
            year_pdf["bloc"] == year_pdf.groupby("bloc")["party"].transform("min")
        ).all()

        bloc_by_party = dict(zip(year_pdf["party"], year_pdf["bloc"]))
        actual_modularity, labels = modularity(weights, bloc_by_party), set(
            bloc_by_party.values()
        )
        assert actual_modularity > 0
        assert list(year_pdf["modularity"]) == [pytest.approx(actual_modularity)] * len(
            year_pdf
        )
        moves = [
            bloc_by_party | {party: label}
            for party in bloc_by_party
            for label in (*labels, "new")
        ]
        merges = [
            {
                party: a if label == b else label
                for party, label in bloc_by_party.items()
            }
            for a, b in combinations(labels, 2)
        ]
        assert (
            max(modularity(weights, assignment) for assignment in moves + merges)
            <= actual_modularity + 1e-9
        )
