"""Track the leader and runner-up of each race, with recounts superseding earlier section counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotstar.functions.arrays import evaluate_once
from ballotstar.functions.election import is_valid_ballot
from ballotstar.model import (
    BALLOT_NUMBER,
    VOTE_COUNT,
    RACE_KEY,
    RACE_BALLOT_KEY,
    SECTION,
)
from ballotstar.operators.joins import join_on
from ballotstar.plans.corrections import REPORTED_AT, extract_count_reports
from ballotstar.plans.extracts import YEAR_OFFICE_LAYOUT
from ballotstar.sources.scratch import checkpoint
from ballotstar.sources.store import Draft
from ballotstar.streaming.job import StreamJob, batch_timestamp
from ballotstar.streaming.running import RunningTable


class RaceLeadersJob(StreamJob):
    """Incrementally maintains race standings from a stream of votes.

    The state store holds the reports for each section and race, from which each batch's vote deltas
    are computed. The deltas are merged into the totals per ballot number, a table that does not
    grow as more sections report, and only the affected races are re-ranked.
    """

    output_mode = "update"
    totals = "race_totals"
    leaders = RunningTable.of_latest("race_leaders", RACE_KEY)

    def prepare(self, votes_df: DataFrame) -> DataFrame:
        vote_count = F.greatest(VOTE_COUNT, F.lit(0)).alias(VOTE_COUNT)
        report = F.struct(
            BALLOT_NUMBER, REPORTED_AT, vote_count, batch_timestamp().alias("batch")
        )
        return (
            extract_count_reports(votes_df.filter(is_valid_ballot()))
            .withColumn("report", report)
            .groupBy(*SECTION, *RACE_KEY)
            .agg(F.sort_array(F.collect_set("report")).alias("reports"))
            .withColumn("batch", batch_timestamp())
            .select(
                *RACE_KEY,
                F.inline(_compute_vote_deltas(F.col("reports"), F.col("batch"))),
            )
        )

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        totals_df = deltas_df = checkpoint(_sum_deltas(batch_df))
        affected_partitions = YEAR_OFFICE_LAYOUT.partitions_of(deltas_df)
        if self.totals in draft:
            totals_df = checkpoint(
                _sum_deltas(
                    deltas_df.unionByName(draft.read(self.totals, affected_partitions))
                )
            )
        draft.replace(self.totals, totals_df, YEAR_OFFICE_LAYOUT, affected_partitions)
        affected_races_df = deltas_df.select(*RACE_KEY).distinct()
        self.leaders.add(
            draft, _get_top_two(join_on(totals_df, affected_races_df, RACE_KEY, "semi"))
        )

    def result(self) -> DataFrame:
        return self.leaders.read(self.store.current())


def _compute_vote_deltas(reports: Column, batch_ts: Column) -> Column:
    """Compute the current batch's vote deltas from a section's sorted reports.

    Emits each ballot number's latest count and retracts its count from before this batch. An extra
    entry with a null ballot number increments the section count if the section is new.
    """

    def make_delta(ballot_number: Column, votes: Column, sections: Column) -> Column:
        return F.struct(
            ballot_number.alias(BALLOT_NUMBER),
            votes.alias("votes"),
            sections.alias("sections"),
        )

    def get_latest_counts(sorted_reports: Column, sign: int) -> Column:
        def is_latest(report: Column, i: Column) -> Column:
            return ~report[BALLOT_NUMBER].eqNullSafe(
                F.get(sorted_reports, i + 1)[BALLOT_NUMBER]
            )

        latest_reports = F.filter(sorted_reports, is_latest)
        return F.transform(
            latest_reports,
            lambda report: make_delta(
                report[BALLOT_NUMBER], sign * report[VOTE_COUNT], F.lit(0)
            ),
        )

    def build_deltas(previous_reports: Column) -> Column:
        section_delta = make_delta(
            F.lit(None), F.lit(None), (F.size(previous_reports) == 0).cast("int")
        )
        return F.concat(
            get_latest_counts(reports, 1),
            get_latest_counts(previous_reports, -1),
            F.array(section_delta),
        )

    return evaluate_once(
        F.filter(reports, lambda report: report["batch"] != batch_ts), build_deltas
    )


def _sum_deltas(deltas_df: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("votes", "sections"))
    return deltas_df.groupBy(*RACE_BALLOT_KEY).agg(*sum_exprs)


def _get_top_two(totals_df: DataFrame) -> DataFrame:
    race_window = Window.partitionBy(*RACE_KEY)
    rank_window = race_window.orderBy(F.desc_nulls_last("votes"), BALLOT_NUMBER)
    return (
        totals_df.select(
            *RACE_KEY,
            F.sum("sections").over(race_window).alias("sections"),
            F.col(BALLOT_NUMBER).alias("leader"),
            F.col("votes").alias("leader_votes"),
            F.lead(BALLOT_NUMBER).over(rank_window).alias("runner_up"),
            F.lead("votes").over(rank_window).alias("runner_up_votes"),
            F.row_number().over(rank_window).alias("place"),
        )
        .filter(F.col("place") == 1)
        .drop("place")
    )
