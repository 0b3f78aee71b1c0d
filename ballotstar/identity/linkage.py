"""Probabilistic record linkage for candidacies with missing or incorrect identifiers.

Candidacies are compared on personal attributes only: name, birth date, birthplace and sex. Match
weights are estimated from the data, following Fellegi and Sunter, "A theory for record linkage"
(1969). Candidacies that share both identifiers give the agreement rates for true matches
(m-probabilities), and random pairs give the rates of chance agreement (u-probabilities).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotstar.functions.conditions import all_not_null
from ballotstar.functions.election import (
    plausible_age,
    valid_taxpayer_id,
    valid_voter_id,
)
from ballotstar.functions.text import normalize_name, row_digest
from ballotstar.model import (
    BALLOT_NUMBER,
    BIRTH_DATE,
    CONTEST_KEY,
    FULL_NAME,
    SEX,
    UNKNOWN_BIRTH_DATE,
    VOTER_ID,
    YEAR,
)
from ballotstar.operators.components import connected_components
from ballotstar.operators.joins import join_on
from ballotstar.operators.relational import first_per_key, last_per_key, union_all
from ballotstar.operators.similarity import find_similar_entity_pairs
from ballotstar.sources.scratch import checkpoint
from ballotstar.sources.tables import CANDIDATES

LINKAGE_FIELDS = ("name", "birthday", "birth_year", "birthplace", "sex")

# Prior (m, u) probabilities of each comparison level, for matches and non-matches respectively.
# Each prior is weighted as a single observation when combined with the observed counts.
AGREEMENT_RATES = {
    "name:equal": (0.9, 1e-4),
    "name:close": (0.05, 1e-4),
    "name:extended": (0.04, 1e-4),
    "name:different": (0.01, 1.0),
    "birth:equal": (0.98, 1e-4),
    "birth:compatible": (0.02, 1e-3),
    "birth:different": (1e-3, 1.0),
    "birthplace:equal": (0.99, 0.05),
    "birthplace:different": (0.01, 0.95),
    "sex:equal": (0.99, 0.55),
    "sex:different": (0.01, 0.45),
}


def extract_linkage_features(candidates: DataFrame) -> DataFrame:
    """Return distinct listings with their valid identifiers and linkage features.

    ``traits`` is a struct of the linkage fields, and ``description`` is their hash. Birth dates
    may omit slashes or the century, so they are normalized to day, month and two-digit year. If the
    date is unknown, the birth year is derived from the age and may be off by one.
    """
    raw_date = F.when(F.col(BIRTH_DATE) != UNKNOWN_BIRTH_DATE, F.col(BIRTH_DATE))
    date = F.regexp_substr(
        F.translate(raw_date, "/", ""), F.lit(r"\A(?:[0-9]{6}|[0-9]{8})\z")
    )
    year_from_age = F.try_subtract(F.col(YEAR).try_cast("int"), plausible_age()).cast(
        "string"
    )
    listings = candidates.select(
        *CONTEST_KEY,
        BALLOT_NUMBER,
        FULL_NAME,
        VOTER_ID,
        valid_voter_id().alias("voter"),
        valid_taxpayer_id().alias("taxpayer"),
        F.substring(date, 1, 4).alias("birthday"),
        F.substring(F.coalesce(date, year_from_age), -2, 2).alias("birth_year"),
        F.col("codigo_municipio_nascimento").alias("birthplace"),
        F.nullif(SEX, F.lit("0")).alias("sex"),
    ).distinct()
    listings = listings.withColumn(
        "name", F.nullif(normalize_name(FULL_NAME), F.lit(""))
    )
    profile_hash = F.when(
        all_not_null("name", "birth_year"), row_digest(LINKAGE_FIELDS)
    )
    features = listings.withColumns(
        {"description": profile_hash, "traits": F.struct(*LINKAGE_FIELDS)}
    )
    return features.drop(*LINKAGE_FIELDS)


def _drop_last_name(name: Column) -> Column:
    """Drop the last word from names of three or more words, as it may be a married name."""
    return F.regexp_replace(name, r"\A(\S+ .+) \S+\z", "$1")


def _compare_fields(a: Column, b: Column) -> Column:
    """Return the comparison levels of two ``traits`` structs. A null field is not a mismatch."""

    def is_similar(left: Column, right: Column) -> Column:
        return F.levenshtein(left, right, 2) >= 0

    def compare_exact(field: str) -> Column:
        is_equal = a[field] == b[field]
        return F.when(is_equal, f"{field}:equal").when(~is_equal, f"{field}:different")

    name_level = (
        F.when(a["name"] == b["name"], "name:equal")
        .when(is_similar(a["name"], b["name"]), "name:close")
        .when(is_similar(_drop_last_name(a["name"]), b["name"]), "name:extended")
        .when(is_similar(a["name"], _drop_last_name(b["name"])), "name:extended")
        .otherwise("name:different")
    )
    year_diff = F.abs(a["birth_year"].cast("int") - b["birth_year"].cast("int"))
    same_day = a["birthday"] == b["birthday"]
    birth_level = (
        F.when(same_day & (year_diff == 0), "birth:equal")
        .when(same_day.isNull() & year_diff.isin(0, 1, 99), "birth:compatible")
        .otherwise("birth:different")
    )
    return F.array_compact(
        F.array(
            name_level, birth_level, compare_exact("birthplace"), compare_exact("sex")
        )
    )


def estimate_agreement_rates(
    listings: DataFrame, profiles: DataFrame, num_profiles: int
) -> dict:
    """Estimate the m (match) and u (non-match) probabilities of each comparison level."""
    person_key = ["voter", "taxpayer"]
    match_pairs = (
        listings.filter(all_not_null(*person_key, "description"))
        .groupBy(*person_key, YEAR)
        .agg(F.max("traits").alias("a"))
        .select(
            "a",
            F.lag("a").over(Window.partitionBy(*person_key).orderBy(YEAR)).alias("b"),
        )
        .filter(all_not_null("b"))
    )
    # Profiles in the same hash bucket are effectively a random sample.
    random_pairs = (
        profiles.groupBy(
            F.pmod(F.xxhash64("description"), F.lit(max(num_profiles // 3, 1)))
        )
        .agg(F.min_by("traits", "description"), F.max_by("traits", "description"))
        .toDF("lot", "a", "b")
        .filter(F.col("a") != F.col("b"))
        .drop("lot")
    )
    pairs = match_pairs.withColumn("same", F.lit(True)).union(
        random_pairs.withColumn("same", F.lit(False))
    )
    levels = F.array_append(_compare_fields(F.col("a"), F.col("b")), "all")
    counts_df = (
        pairs.select("same", F.explode(levels).alias("kind"))
        .groupBy("same", "kind")
        .count()
    )
    counts = {(row["same"], row["kind"]): row["count"] for row in counts_df.collect()}

    def smoothed_rate(is_match: bool, level: str, prior: float) -> float:
        return (counts.get((is_match, level), 0) + prior) / (
            counts.get((is_match, "all"), 0) + 1
        )

    return {
        level: (
            smoothed_rate(True, level, m_prior),
            smoothed_rate(False, level, u_prior),
        )
        for level, (m_prior, u_prior) in AGREEMENT_RATES.items()
    }


def _generate_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Pair similar names, blocking on birth date, or on birth year and place if it is missing."""
    features = profiles.select("description", "traits.*")
    year = F.col("birth_year").cast("int")

    def with_block_key(df: DataFrame, block_key: Column) -> DataFrame:
        return df.select("description", "name", block_key.alias("block"))

    def place_year_key(birth_year: Column) -> Column:
        return F.concat(
            "birthplace", F.lit(" in "), F.pmod(birth_year, 100).cast("string")
        )

    by_date = with_block_key(features, F.concat("birthday", "birth_year"))
    fallback_keys = F.explode(F.array(place_year_key(year), place_year_key(year - 1)))
    undated = with_block_key(features.filter(F.isnull("birthday")), fallback_keys)
    by_place = with_block_key(
        features.filter(all_not_null("birthday")), place_year_key(year)
    )
    dated_candidates = join_on(
        by_place, undated.select("block").distinct(), ["block"], "semi"
    )
    name_variants = F.explode(
        F.array_distinct(F.array("name", _drop_last_name(F.col("name"))))
    )
    entries = union_all([by_date, undated, dated_candidates]).filter(
        all_not_null("block")
    )
    entries = checkpoint(entries.withColumn("name", name_variants))
    return find_similar_entity_pairs(entries, ["block"], "name", "description").drop(
        "distance"
    )


def score_pairs(profiles: DataFrame, rates: dict, num_profiles: int) -> DataFrame:
    """Compute the match ``probability`` of each profile and its higher-ranked (``better``) matches.

    Agreement on a common name is weaker evidence than agreement on a rare one, so the name's
    frequency is used as a lower bound on its u-probability (a term frequency adjustment).
    """
    named_profiles = profiles.withColumn("name", F.col("traits")["name"])
    named_profiles = join_on(
        named_profiles, named_profiles.groupBy("name").count(), ["name"]
    )
    pairs = _generate_candidate_pairs(profiles)
    for side in "ab":
        side_df = named_profiles.select("description", "traits", "count", "standing")
        side_df = side_df.toDF(
            f"description_{side}", side, f"namesakes_{side}", f"standing_{side}"
        )
        pairs = join_on(pairs, side_df, [f"description_{side}"])

    rate_map = F.create_map(
        *(
            F.lit(item)
            for level, m_and_u in rates.items()
            for item in (level, list(m_and_u))
        )
    )
    name_frequency = (F.greatest("namesakes_a", "namesakes_b") - 1) / num_profiles

    def update_odds(odds: Column, level: Column) -> Column:
        min_u = F.when(level.startswith("name:"), name_frequency)
        return odds * rate_map[level][0] / F.greatest(rate_map[level][1], min_u)

    odds = F.aggregate(
        _compare_fields(F.col("a"), F.col("b")),
        F.lit(1 / max(num_profiles, 1)),
        update_odds,
    )
    return pairs.select(
        F.least("standing_a", "standing_b")["description"].alias("description"),
        (1 - 1 / (1 + odds)).alias("probability"),
        F.greatest("standing_a", "standing_b").alias("better"),
    )


def resolve_entities(listings: DataFrame, min_probability: float) -> DataFrame:
    """Assign a ``person`` id to every profile (distinct set of ``traits``) that matches another.

    Profiles are ranked by whether they have a birth date, then by listing count. Each links only
    to its most probable higher-ranked match, so an ambiguous profile that fits two people joins
    one cluster instead of merging both.
    """
    rank_key = F.struct(F.isnotnull("traits.birthday"), "count", "description")
    profiles = (
        listings.filter(all_not_null("description"))
        .groupBy("description", "traits")
        .count()
    )
    profiles = checkpoint(profiles.withColumn("standing", rank_key).drop("count"))
    num_profiles = profiles.count()
    scores = score_pairs(
        profiles,
        estimate_agreement_rates(listings, profiles, num_profiles),
        num_profiles,
    )
    matches = last_per_key(scores, ["description"]).filter(
        F.col("probability") >= min_probability
    )
    clusters = connected_components(matches.select("description", "better.description"))
    return clusters.toDF("description", "person")


def link_people(candidates: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Assign each listing a ``person_key`` and that person's canonical voter id.

    A voter id belongs to the person who used it in the most elections. ``link`` gives the status
    of the listing's original voter id: ``confirmed``, ``recovered`` (was missing), ``corrected``
    (was wrong), or ``unresolved`` (missing or someone else's, with no replacement found).
    A listing without a name or birth year is ``unchecked`` and keeps its own id.
    """
    listings = checkpoint(extract_linkage_features(candidates))
    clusters = resolve_entities(listings, min_probability)
    listings = join_on(listings.drop("traits"), clusters, ["description"])
    listings = checkpoint(
        listings.withColumn("person", F.coalesce("person", "description"))
    )
    id_usage = (
        listings.filter(all_not_null("person", "voter"))
        .groupBy("person", F.col("voter").alias("best_voter"))
        .agg((-F.count_distinct(YEAR)).alias("rank"), F.min(YEAR).alias("since"))
    )
    id_owners = first_per_key(id_usage, ["best_voter"], ["rank", "since"])
    canonical_ids = first_per_key(id_owners, ["person"], ["rank", "since"]).select(
        "person", "best_voter"
    )

    voter_id = F.col("voter")
    canonical_id = F.col("best_voter")
    link_status = (
        F.when(F.isnull("person"), "unchecked")
        .when(canonical_id.isNull(), "unresolved")
        .when(voter_id.isNull(), "recovered")
        .when(voter_id == canonical_id, "confirmed")
        .otherwise("corrected")
    )
    return join_on(listings, canonical_ids, ["person"]).select(
        *CONTEST_KEY,
        BALLOT_NUMBER,
        FULL_NAME,
        VOTER_ID,
        F.hex("person").alias("person_key"),
        F.when(F.isnull("person"), voter_id)
        .otherwise(canonical_id)
        .alias("linked_voter_id"),
        link_status.alias("link"),
    )


def link_people_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each candidacy to a person by name, birth date, birthplace and sex."""
    return link_people(CANDIDATES.read(spark, data_dir))
