"""Maintain the person dimension produced by previous loads.

The dimension can be merged with new name variants and renumbered, deduplicated to one member per
voter id, or upserted in place so that surrogate keys already referenced by facts stay valid.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotstar.functions.election import (
    has_four_digit_year,
    padded_voter_id,
    valid_voter_id,
)
from ballotstar.model import (
    BALLOT_NAME,
    FULL_NAME,
    OCCUPATION,
    PARTY,
    RACE_BALLOT_KEY,
    EDUCATION_LEVEL,
    VOTER_ID,
    YEAR,
)
from ballotstar.operators.dimensions import (
    ID,
    attach_foreign_key,
    build_dimension,
    build_key_lookup,
    upsert_members,
)
from ballotstar.operators.ordering import add_row_number
from ballotstar.plans.candidacy_star import PEOPLE
from ballotstar.plans.exchange import export_tables, open_export
from ballotstar.plans.warehouse import refresh_dimension
from ballotstar.sources.store import Store
from ballotstar.sources.tables import CANDIDATES, STORED_PEOPLE

# Variants of the person dimension: one unconsolidated, and one that allows null names.
PERSON_NAME_VARIANTS = replace(PEOPLE, consolidated=False)
PEOPLE_WITH_NULLABLE_NAMES = replace(PEOPLE, nullable=[FULL_NAME, BALLOT_NAME])

PERSON_FACTS_TABLE = "fact_people"
HISTORY_TABLE = "dim_person_history"
TRACKED_ATTRIBUTES = (PARTY, OCCUPATION, EDUCATION_LEVEL, "codigo_estado_civil")


def with_padded_voter_id(candidates: DataFrame) -> DataFrame:
    """Pad the candidates' voter ids to match the format used in the person dimension."""
    return candidates.withColumn(VOTER_ID, padded_voter_id())


def consolidate_people(store: Store) -> DataFrame:
    """Deduplicate the stored dimension by voter id, keeping the max of each name column."""
    return store.replace(PEOPLE.name, build_dimension(store.read(PEOPLE.name), PEOPLE))


def import_people(store: Store, people: DataFrame) -> None:
    """Import a previous load's dimension as the upsert target, with one row per voter id.

    The max id is recorded before deduplication so that ids of dropped rows are never reused.
    """
    with store.commit() as draft:
        draft.replace(PEOPLE.name, build_key_lookup(people, PEOPLE))
        draft.notes["last_id"] = _get_max_id(people)


def upsert_people(store: Store, candidates: DataFrame) -> DataFrame:
    """Upsert ``candidates`` into the person dimension, preserving existing surrogate keys.

    Returns:
        The updated dimension, with the ``action`` applied to each member.
    """
    with store.commit() as draft:
        target = draft.read(PEOPLE.name)
        last_id = max(draft.notes.get("last_id", 0), _get_max_id(target))
        people = upsert_members(
            target,
            with_padded_voter_id(candidates),
            PEOPLE_WITH_NULLABLE_NAMES,
            last_id + 1,
        )
        draft.replace(PEOPLE.name, people.drop("action"))
    return people


def _get_max_id(members: DataFrame) -> int:
    return members.agg(F.max(ID)).first()[0] or 0


def append_person_facts(
    export_dir: str, candidates: DataFrame, people: DataFrame
) -> None:
    """Append one fact (year, person key) per candidacy to a gzip CSV export, created if missing.

    This is not idempotent: appending the same batch twice stores duplicate rows.
    """
    keyed_candidates = attach_foreign_key(
        with_padded_voter_id(candidates), people, PEOPLE
    )
    export = open_export(candidates.sparkSession, export_dir)
    export.append(PERSON_FACTS_TABLE, keyed_candidates.select(YEAR, PEOPLE.foreign_key))


def count_person_facts(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count the appended facts per year and person."""
    facts = open_export(spark, export_dir, missing=()).read(PERSON_FACTS_TABLE)
    return facts.groupBy(*facts.columns).agg(F.count("*").alias("facts"))


def build_person_history(candidates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each person's party, occupation, education and marital status.

    If a person has several rows in a year, the max attribute struct is used. Each version is valid
    from the year of a change until the year of the next one; ``valid_to`` is null for the current
    version.
    """
    yearly_attributes = (
        candidates.filter(has_four_digit_year())
        .select(
            valid_voter_id().alias("person"),
            F.col(YEAR).try_cast("int").alias("valid_from"),
            F.struct(*TRACKED_ATTRIBUTES).alias("state"),
        )
        .filter(F.isnotnull("person"))
        .groupBy("person", "valid_from")
        .agg(F.max("state").alias("state"))
    )
    person_window = Window.partitionBy("person").orderBy("valid_from")
    return (
        yearly_attributes.withColumn(
            "earlier_state", F.lag("state").over(person_window)
        )
        .filter(~F.equal_null("state", "earlier_state"))
        .select(
            "person",
            F.row_number().over(person_window).alias("version"),
            "state.*",
            "valid_from",
            F.lead("valid_from").over(person_window).alias("valid_to"),
        )
    )


def _open_or_seed_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    """Open the store, seeding the person dimension from the previous load if it is missing."""
    store = Store(spark, output_dir)
    if PEOPLE.name not in store.current():
        store.replace(PEOPLE.name, STORED_PEOPLE.read(spark, data_dir))
    return store


def merge_person_dimension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Merge the candidates' name variants into the person dimension and reassign its ids."""
    candidates = with_padded_voter_id(CANDIDATES.read(spark, data_dir))
    store = _open_or_seed_store(spark, data_dir, output_dir)
    return refresh_dimension(store, PERSON_NAME_VARIANTS, candidates, overwrite)


def consolidate_stored_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stored person dimension by voter id and overwrite it."""
    return consolidate_people(_open_or_seed_store(spark, data_dir, output_dir))


def upsert_people_stable_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the candidates into the stored person dimension, preserving existing ids."""
    store = Store(spark, output_dir)
    if PEOPLE.name not in store.current():
        import_people(store, STORED_PEOPLE.read(spark, data_dir))
    return upsert_people(store, CANDIDATES.read(spark, data_dir))


def renumbered_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored people with new sequential ids from 1, ordered by voter id and names."""
    return add_row_number(STORED_PEOPLE.read(spark, data_dir), [*PEOPLE.order, ID], ID)


def person_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup from each stored voter id to its max id and the max of each name column."""
    return build_key_lookup(STORED_PEOPLE.read(spark, data_dir), PEOPLE)


def lookup_person_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each candidacy's person id and ballot name in the stored dimension by voter id."""
    candidates = with_padded_voter_id(CANDIDATES.read(spark, data_dir))
    candidacies = candidates.select(*RACE_BALLOT_KEY, FULL_NAME, VOTER_ID)
    return attach_foreign_key(candidacies, STORED_PEOPLE.read(spark, data_dir), PEOPLE)


def person_attribute_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the slowly changing dimension of person attributes."""
    history = build_person_history(CANDIDATES.read(spark, data_dir))
    return Store(spark, output_dir).replace(HISTORY_TABLE, history)


def export_dimension_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored person dimension as gzip CSV and read it back."""
    tables = {PEOPLE.name: STORED_PEOPLE.read(spark, data_dir)}
    return export_tables(spark, tables, output_dir).read(PEOPLE.name)
