"""Incremental loads (new or reloaded years) and resumable builds of the election star schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.functions.election import in_slices
from ballotstar.model import (
    BALLOT_NAME,
    FULL_NAME,
    OFFICE,
    ROUND,
    TOTAL_VOTES,
    ELECTORAL_UNIT,
    YEAR,
    Office,
    ElectionSlice,
    list_election_slices,
)
from ballotstar.operators.dimensions import (
    ID,
    PREVIOUS_ID,
    Star,
    join_dimension_attributes,
)
from ballotstar.operators.joins import join_on
from ballotstar.plans.candidacy_star import (
    CANDIDACIES,
    CANDIDACY_KEY,
    ELECTION_STAR,
    GENERAL_SLICES,
    PEOPLE,
    VOTE_TOTALS,
    StarDirectory,
    star_source,
)
from ballotstar.plans.totals import compute_candidacy_totals
from ballotstar.plans.warehouse import (
    KEY_CHANGES_TABLE,
    get_foreign_key_references,
    merge_into_star,
    store_star,
)
from ballotstar.sources.scratch import new_scratch_path
from ballotstar.sources.store import Snapshot, Store
from ballotstar.sources.tables import CANDIDATES, VOTES


def load_elections(
    store: Store, years: Iterable[int | str], votes: DataFrame, candidates: DataFrame
) -> Snapshot:
    """Merge the elections of ``years`` into a stored star schema, replacing those years' data.

    The result matches a full rebuild with this batch. Totals can therefore decrease, withdrawn
    candidacies are deleted, and person names that no longer appear on any candidacy are dropped.
    """
    years = sorted(set(map(str, years)))
    slices = [
        election_slice
        for election_slice in list_election_slices(Office)
        if election_slice.year in years
    ]
    if unknown_years := sorted(
        set(years).difference(election_slice.year for election_slice in slices)
    ):
        raise ValueError(f"there is no election in {unknown_years}")
    source = compute_candidacy_totals(
        votes.filter(in_slices(slices)), candidates.filter(in_slices(slices))
    )
    return merge_into_star(
        store, ELECTION_STAR, source, replacing=F.col(YEAR).isin(years)
    )


def add_election_year(store: Store, data_dir: str, year: int | str) -> Snapshot:
    """Load or reload one general election, reading only that year from the sources."""
    if str(year) not in {election_slice.year for election_slice in GENERAL_SLICES}:
        raise ValueError(f"there is no general election in {year}")
    votes, candidates = (
        table.read(store.spark, data_dir) for table in (VOTES, CANDIDATES)
    )
    return load_elections(store, [year], votes, candidates)


def _join_fact_attributes(
    star: Snapshot, candidacy_columns: Sequence[str], person_columns: Sequence[str]
) -> DataFrame:
    facts = star.read(ELECTION_STAR.fact)
    for dimension, columns in zip(
        ELECTION_STAR.dimensions, (candidacy_columns, person_columns, [TOTAL_VOTES])
    ):
        facts = join_dimension_attributes(
            facts, star.read(dimension.name), dimension, columns
        )
    return facts


def report_changed_totals(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return all facts after a reload with person names, vote total and any ``previous_total``."""
    previous_by_candidacy = before.read(VOTE_TOTALS.name).groupBy(*CANDIDACY_KEY)
    facts = _join_fact_attributes(after, CANDIDACY_KEY, [FULL_NAME, BALLOT_NAME])
    comparison = join_on(
        facts,
        previous_by_candidacy.agg(F.max(TOTAL_VOTES).alias("previous_total")),
        CANDIDACY_KEY,
    )
    return comparison.drop(ROUND, ELECTORAL_UNIT)


def report_rekeyed_facts(snapshot: Snapshot) -> DataFrame:
    """Return all facts after a merge with year, office, person, total and previous candidacy id."""
    key_changes = snapshot.read(KEY_CHANGES_TABLE).filter(
        F.col("dimension") == CANDIDACIES.name
    )
    facts = _join_fact_attributes(snapshot, [YEAR, OFFICE], [FULL_NAME])
    return join_dimension_attributes(facts, key_changes, CANDIDACIES, [PREVIOUS_ID])


def report_key_changes(snapshot: Snapshot, star: Star) -> DataFrame:
    """Return each member's id before and after the last merge, with its current fact count."""
    fact_counts = (
        get_foreign_key_references(snapshot, star)
        .groupBy("dimension", ID)
        .agg(F.count("*").alias("facts"))
    )
    key_changes = snapshot.read(KEY_CHANGES_TABLE).join(
        fact_counts, ["dimension", ID], "left"
    )
    return key_changes.select(
        "dimension", ID, PREVIOUS_ID, F.zeroifnull("facts").alias("facts")
    )


class ResumableBuild:
    """A build of the election star schema that checkpoints its progress in the output directory.

    Vote aggregation is the expensive stage, so it runs in batches of slices. Each batch commits
    its totals and completion markers atomically, so after a stop or crash every slice is either
    stored and never recomputed, or not stored at all. Surrogate keys depend on all slices and are
    therefore assigned only at the end.
    """

    _TOTALS = "slice_totals"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        slices: Sequence[ElectionSlice] = GENERAL_SLICES,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.slices = slices
        self.folder = StarDirectory(spark, output_dir)
        self.progress = Store(spark, f"{output_dir}/progress")

    def pending(self) -> list[ElectionSlice]:
        """Return the slices that have not been stored yet."""
        finished = {
            ElectionSlice(*entry)
            for entry in self.progress.current().notes.get("finished", [])
        }
        return [
            election_slice
            for election_slice in self.slices
            if election_slice not in finished
        ]

    def total_slices(self, slices: Sequence[ElectionSlice]) -> None:
        """Compute and commit vote totals for the given ``slices``, skipping completed ones."""
        batch = [
            election_slice
            for election_slice in self.pending()
            if election_slice in slices
        ]
        if not batch:
            return
        with self.progress.commit() as draft:
            draft.append(self._TOTALS, star_source(self.spark, self.data_dir, batch))
            draft.notes.update(
                finished=[*draft.notes.get("finished", []), *batch], built=False
            )

    def finish(self, batch_size: int = 15) -> Snapshot:
        """Complete the build and return the star schema snapshot. No-op if already complete."""
        pending = self.pending()
        for start in range(0, len(pending), batch_size):
            self.total_slices(pending[start : start + batch_size])
        if not self.progress.current().notes["built"]:
            with self.progress.commit() as draft:
                store_star(self.folder.store, ELECTION_STAR, draft.read(self._TOTALS))
                draft.notes["built"] = True
        return self.folder.store.current()


def report_slices(star: Snapshot) -> DataFrame:
    """Return fact, person and vote counts and the candidacy id range per year and office."""
    facts = star.read(ELECTION_STAR.fact)
    facts = join_dimension_attributes(
        facts, star.read(CANDIDACIES.name), CANDIDACIES, [YEAR, OFFICE]
    )
    facts = join_dimension_attributes(
        facts, star.read(VOTE_TOTALS.name), VOTE_TOTALS, [TOTAL_VOTES]
    )
    return facts.groupBy(YEAR, OFFICE).agg(
        F.count("*").alias("facts"),
        F.count_distinct(PEOPLE.foreign_key).alias("people"),
        F.sum(TOTAL_VOTES).alias("votes"),
        F.min(CANDIDACIES.foreign_key).alias("first_id"),
        F.max(CANDIDACIES.foreign_key).alias("last_id"),
    )


def star_add_election_year(
    spark: SparkSession, data_dir: str, year: str = "1998"
) -> DataFrame:
    """Build the star schema without ``year``, merge it in, and report the surrogate key changes."""
    store = Store(spark)
    initial_slices = [
        election_slice
        for election_slice in GENERAL_SLICES
        if election_slice.year != year
    ]
    store_star(store, ELECTION_STAR, star_source(spark, data_dir, initial_slices))
    return report_key_changes(add_election_year(store, data_dir, year), ELECTION_STAR)


def star_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema in two runs, majoritarian offices first, and summarize its slices."""
    output_dir = new_scratch_path(spark, "star")
    first_run_slices = list_election_slices(
        [Office.PRESIDENT, Office.GOVERNOR, Office.SENATOR]
    )
    ResumableBuild(spark, data_dir, output_dir).total_slices(first_run_slices)
    return report_slices(ResumableBuild(spark, data_dir, output_dir).finish())
