"""Model tests based on holdout accuracy, known answers and dense linear algebra references."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ballotstar.model import (
    BALLOT_NUMBER,
    VOTE_COUNT,
    MUNICIPALITY,
    OUTCOME,
    ROUND,
    SECTION,
    YEAR,
)
from ballotstar.models import ecology, forecast, places, solvers, winners
from ballotstar.sources.tables import CANDIDATES, VOTES
from tests.builders import candidate, make_source_df, vote
from tests.checks import run_reference_sql, collect_sorted


def shares(votes, index, columns):
    """Pivot vote counts into a dense matrix of shares per ``index`` row, with 0 for missing cells."""
    counts = votes.pivot_table("n", list(index), columns, "sum", fill_value=0)
    return counts.div(counts.sum(axis=1), axis=0)


def test_win_probabilities_meet_holdout_auc_and_are_calibrated(spark, data_root):
    predictions = winners.predict_elected(spark, str(data_root / "sf0.01")).toPandas()
    assert len(predictions) >= 500 and predictions["probability"].between(0, 1).all()
    winner_probs, loser_probs = (
        predictions.loc[predictions["elected"] == label, "probability"]
        for label in (True, False)
    )
    assert (
        np.greater.outer(winner_probs.to_numpy(), loser_probs.to_numpy()).mean() >= 0.72
    )
    assert predictions["probability"].mean() == pytest.approx(
        predictions["elected"].mean(), abs=0.05
    )


def test_holdout_labels_do_not_leak_into_win_probabilities(spark, rough_dir):
    candidates = CANDIDATES.read(spark, rough_dir)
    perturbed_outcome = F.when(F.col(YEAR) >= "2014", "1").otherwise(F.col(OUTCOME))
    baseline, perturbed = (
        collect_sorted(winners.predict_win_probability(df).drop("elected"))
        for df in (candidates, candidates.withColumn(OUTCOME, perturbed_outcome))
    )
    assert baseline and perturbed == [
        (*row[:-1], pytest.approx(row[-1], abs=1e-9)) for row in baseline
    ]


def test_win_probability_defaults_to_half_without_training_data(spark):
    candidates = make_source_df(
        spark, CANDIDATES, [candidate(office=6, party=None, outcome=None)]
    )
    assert collect_sorted(
        winners.predict_win_probability(candidates), "elected", "probability"
    ) == [(False, 0.5)]


def test_forecast_outperforms_previous_share_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = forecast.forecast_party_share(spark, data_dir).toPandas()
    predictions = predictions.set_index([MUNICIPALITY, "party"]).sort_index()

    party_votes = run_reference_sql(data_dir, "party_votes", "codigo_cargo = '6'")
    party_votes = party_votes.set_index([YEAR, MUNICIPALITY, "party"]).sort_index()
    share = party_votes["votes"] / party_votes["total"].astype(float)
    previous_share = share["2010"]
    actual_share = share["2014"]
    previous_share = previous_share[
        previous_share.index.isin(
            actual_share.index.unique(MUNICIPALITY), level=MUNICIPALITY
        )
    ]
    assert list(predictions.index) == list(previous_share.index)
    np.testing.assert_allclose(predictions["previous_share"], previous_share)
    np.testing.assert_allclose(
        predictions["actual_share"],
        actual_share.reindex(previous_share.index, fill_value=0),
    )

    mse = predictions.sub(predictions["actual_share"], axis=0).pow(2).mean()
    assert predictions["predicted_share"].between(0, 1).all()
    assert mse["predicted_share"] < 0.9 * mse["previous_share"]


def test_forecast_skips_by_election_when_matching_next_regular_result(spark):
    results = [
        (2010, 11, 1),
        (2010, 12, 1),
        (2011, 11, 1),
        (2014, 11, 3),
        (2014, 13, 1),
    ]
    vote_rows = [
        vote(office=6, year=year, ballot=party, count=n) for year, party, n in results
    ]
    actual = forecast.forecast_shares(make_source_df(spark, VOTES, vote_rows)).drop(
        MUNICIPALITY
    )
    assert collect_sorted(actual) == [("11", 0.5, 0.75, 0.5), ("12", 0.5, 0.0, 0.5)]


def test_target_year_votes_do_not_leak_into_forecast(spark, rough_dir):
    votes = VOTES.read(spark, rough_dir)
    perturbed_count = F.when(
        (F.col(YEAR) >= "2014") & F.col(VOTE_COUNT).rlike(r"\A[1-9]\d*\z"), "1"
    )
    baseline, perturbed = (
        collect_sorted(forecast.forecast_shares(df).drop("actual_share"))
        for df in (
            votes,
            votes.withColumn(VOTE_COUNT, perturbed_count.otherwise(F.col(VOTE_COUNT))),
        )
    )
    assert baseline and perturbed == [
        (*row[:-1], pytest.approx(row[-1], abs=1e-9)) for row in baseline
    ]


def test_each_municipality_is_assigned_to_nearest_centroid(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    assignments = places.cluster_municipalities(spark, data_dir).toPandas()
    assignments = assignments.set_index(MUNICIPALITY).sort_index()

    valid_votes = run_reference_sql(
        data_dir, "valid_votes", "codigo_cargo = '1' AND num_turno = '1'"
    )
    profiles = shares(valid_votes, [MUNICIPALITY, YEAR], BALLOT_NUMBER).unstack(
        fill_value=0
    )
    assert (
        assignments["votes"].to_dict()
        == valid_votes.groupby(MUNICIPALITY)["n"].sum().to_dict()
    )
    centroids = profiles.groupby(assignments["cluster_id"]).mean()
    assert (
        list(centroids.index) == list(assignments.drop_duplicates("cluster_id").index)
        and len(centroids) == 5
    )
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index[distances.argmin(axis=1)]) == list(
        assignments["cluster_id"]
    )
    np.testing.assert_allclose(
        assignments["squared_distance"], distances.min(axis=1), atol=1e-12
    )


def test_cluster_count_is_capped_at_distinct_profile_count(spark):
    vote_rows = [
        vote(office=1, town=town, ballot=11 + town % 2, count=town)
        for town in range(1, 8)
    ]
    actual = places.cluster_voting_profiles(make_source_df(spark, VOTES, vote_rows))
    assert collect_sorted(actual) == [
        (str(n), n, "1" if n % 2 else "2", 0.0) for n in range(1, 8)
    ]


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(places, "_MAX_STEPS", 1)
    monkeypatch.setattr(places, "_MAX_STARTS", 1)
    vote_rows = [
        vote(office=1, town=n, ballot=11 + k, count=n**k)
        for n in range(1, 9)
        for k in (0, 1)
    ]
    with pytest.raises(RuntimeError, match="settled"):
        places.cluster_voting_profiles(make_source_df(spark, VOTES, vote_rows))


def test_simplex_least_squares_raises_when_not_converged(monkeypatch):
    sources = np.random.default_rng(1).dirichlet([9, 9, 9], 50)
    targets = sources @ [[1.0, 0.0], [0.3, 0.7], [0.0, 1.0]]
    monkeypatch.setattr(solvers, "_MAX_STEPS", 2)
    with pytest.raises(ArithmeticError):
        solvers._solve_simplex_least_squares(
            sources.T @ sources, sources.T @ targets, (targets**2).sum()
        )


def test_known_transfer_rates_are_recovered(spark):
    rng = random.Random(7)
    tenths_to_11 = {"11": 10, "12": 0, "13": 3, "95": 5}
    vote_rows = [vote(office=1, section="first round only", ballot=14)]
    for section in range(40):
        counts_in_tens = {ballot: rng.randint(1, 30) for ballot in tenths_to_11}
        runoff_votes_for_11 = sum(
            counts_in_tens[ballot] * tenths for ballot, tenths in tenths_to_11.items()
        )
        section_fields = {"office": 1, "section": section}
        vote_rows += [
            vote(**section_fields, ballot=ballot, count=10 * n)
            for ballot, n in counts_in_tens.items()
        ]
        vote_rows.append(
            vote(**section_fields, round=2, ballot=11, count=runoff_votes_for_11)
        )
        vote_rows.append(
            vote(
                **section_fields,
                round=2,
                ballot=12,
                count=10 * sum(counts_in_tens.values()) - runoff_votes_for_11
            )
        )
    assert collect_sorted(
        ecology.estimate_vote_transfers(make_source_df(spark, VOTES, vote_rows)).drop(
            YEAR
        )
    ) == [
        (ballot, target, 40, pytest.approx(rate / 10, abs=1e-4))
        for ballot, tenths in tenths_to_11.items()
        for target, rate in (("11", tenths), ("12", 10 - tenths))
    ]


def test_transfer_rates_minimize_squared_error(spark, rough_dir):
    transfers = ecology.runoff_vote_transfers(spark, rough_dir).toPandas()
    predicate = (
        r"codigo_cargo = '1' AND n > 0 AND regexp_full_match(numero_candidato, '\d+')"
    )
    counted_votes = run_reference_sql(rough_dir, "counted_votes", predicate)
    assert len(transfers) > 0
    for year, fitted in transfers.groupby(YEAR):
        year_votes = counted_votes[counted_votes[YEAR] == year]
        first_round, second_round = (
            shares(year_votes[year_votes[ROUND] == n], SECTION, BALLOT_NUMBER)
            for n in "12"
        )
        x, y = (
            matrix.loc[:, matrix.any()]
            for matrix in first_round.align(second_round, "inner", axis=0)
        )
        rates = fitted.pivot(index="from_number", columns="to_number", values="rate")
        assert set(fitted["sections"]) == {len(x)}
        assert (list(rates.index), list(rates.columns)) == (
            list(x.columns),
            list(y.columns),
        )
        assert np.allclose(rates.sum(axis=1), 1) and fitted["rate"].between(0, 1).all()
        # The loss is convex, so the Frank-Wolfe duality gap bounds any further improvement.
        residual = x @ rates - y
        gradient = 2 * x.T @ residual
        duality_gap = (gradient * rates).to_numpy().sum() - gradient.min(axis=1).sum()
        assert duality_gap <= 1e-3 * (residual**2).to_numpy().sum() + 1e-7


def test_party_axis_matches_first_principal_component(spark, rough_dir):
    actual = (
        ecology.party_position_axis(spark, rough_dir).toPandas().sort_values("party")
    )
    valid_votes = run_reference_sql(
        rough_dir, "valid_votes", "codigo_cargo = '6' AND num_turno = '1'"
    )
    for year, year_votes in valid_votes.dropna(subset=list(SECTION)).groupby(YEAR):
        vectors = shares(year_votes, SECTION, "party")
        component = actual[actual[YEAR] == year]
        assert list(component["party"]) == list(vectors.columns)
        np.testing.assert_allclose(component["mean_share"], vectors.mean())
        if len(vectors.drop_duplicates()) == 1:
            assert component[["loading", "explained"]].isna().all(axis=None)
            continue
        centered = (vectors - vectors.mean()).to_numpy()
        eigenvalues = np.linalg.svd(centered, compute_uv=False) ** 2
        assert (component["loading"] ** 2).sum() == pytest.approx(1)
        assert (
            (centered @ component["loading"].to_numpy()) ** 2
        ).sum() == pytest.approx(eigenvalues[0])
        np.testing.assert_allclose(
            component["explained"], eigenvalues[0] / eigenvalues.sum()
        )


def test_principal_component_is_null_when_shares_have_zero_variance(spark):
    vote_rows = [
        vote(office=6, section=section, ballot=party, count=section * weight)
        for section in range(1, 8)
        for party, weight in ((11, 1), (12, 2))
    ]
    actual = ecology.compute_first_principal_component(
        make_source_df(spark, VOTES, vote_rows)
    )
    assert collect_sorted(actual.drop(YEAR, "mean_share")) == [
        ("11", None, None),
        ("12", None, None),
    ]
