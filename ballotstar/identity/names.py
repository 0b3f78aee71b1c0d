"""Fuzzy name matching to find distinct voter ids that probably belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.functions.conditions import all_not_null
from ballotstar.functions.election import valid_voter_id
from ballotstar.functions.text import normalize_name
from ballotstar.model import BIRTH_DATE, FULL_NAME, UNKNOWN_BIRTH_DATE
from ballotstar.operators.similarity import find_similar_entity_pairs
from ballotstar.sources.scratch import checkpoint
from ballotstar.sources.tables import CANDIDATES


def find_similar_names(candidates: DataFrame) -> DataFrame:
    """Find pairs of people with the same birth date and normalized names within edit distance 2."""
    raw_names = (
        candidates.filter(F.col(BIRTH_DATE) != UNKNOWN_BIRTH_DATE)
        .select(valid_voter_id().alias("person"), BIRTH_DATE, FULL_NAME)
        .filter(all_not_null("person", FULL_NAME))
        .distinct()
    )
    names = checkpoint(raw_names.withColumn(FULL_NAME, normalize_name(FULL_NAME)))
    return find_similar_entity_pairs(
        names.filter(F.col(FULL_NAME) != ""), [BIRTH_DATE], FULL_NAME, "person"
    )


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of voter ids with the same birth date and similar names."""
    return find_similar_names(CANDIDATES.read(spark, data_dir))
