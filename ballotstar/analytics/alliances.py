"""Party alliance analysis based on first-round coalitions.

There are only a few dozen parties regardless of the number of coalitions. Spark aggregates the
coalitions to counts per party set or pair, and each resulting small graph is processed in one task.
"""

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.analytics import networks
from ballotstar.functions.conditions import all_not_null
from ballotstar.functions.election import in_first_round
from ballotstar.model import (
    COALITION,
    CONTEST_KEY,
    OFFICE,
    PARTY,
    RACE_STATE,
    ELECTORAL_UNIT,
    YEAR,
)
from ballotstar.sources.scratch import checkpoint
from ballotstar.sources.tables import COALITIONS

LIST_KEY = (*CONTEST_KEY, COALITION)
PARTY_PAIR_KEY = ("party_a", "party_b")


def collect_coalition_parties(coalitions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group first-round coalitions by ``keys`` and collect their sorted, distinct ``parties``."""
    first_round = coalitions.filter(
        in_first_round() & all_not_null(*LIST_KEY, *keys, PARTY)
    )
    return first_round.groupBy(*keys).agg(
        F.sort_array(F.collect_set(PARTY)).alias("parties")
    )


def explode_party_pairs(df: DataFrame, with_itself: bool = False) -> DataFrame:
    """Explode the sorted ``parties`` array into one row per pair, ``party_a`` sorting first."""
    start = F.col("index") + (1 if with_itself else 2)
    return (
        df.select("*", F.posexplode("parties").alias("index", "party_a"))
        .withColumn("party_b", F.explode(F.slice("parties", start, F.size("parties"))))
        .drop("index", "parties")
    )


def _count_cooccurrences(
    groups: DataFrame, keys: Sequence[str], with_itself: bool
) -> DataFrame:
    """Count the ``groups`` containing each party pair, pre-aggregating identical party sets."""
    party_set_counts = groups.groupBy(*keys, "parties").count()
    pairs = explode_party_pairs(party_set_counts, with_itself)
    return pairs.groupBy(*keys, *PARTY_PAIR_KEY).agg(F.sum("count").alias("weight"))


def compute_alliance_rates(coalitions: DataFrame) -> DataFrame:
    """Compute, per year and party pair, the fraction of shared contests in which they allied."""
    shared_contests = _count_cooccurrences(
        collect_coalition_parties(coalitions, CONTEST_KEY), [YEAR], with_itself=False
    )
    allied_contests = (
        explode_party_pairs(collect_coalition_parties(coalitions, LIST_KEY))
        .groupBy(YEAR, *PARTY_PAIR_KEY, ELECTORAL_UNIT)
        .agg(F.count_distinct(OFFICE).alias("contests"))
        .groupBy(YEAR, *PARTY_PAIR_KEY)
        .agg(F.sum("contests").alias("allied"), F.count("*").alias("allied_units"))
    )
    return (
        shared_contests.withColumnRenamed("weight", "contests")
        .join(allied_contests, [YEAR, *PARTY_PAIR_KEY], "left")
        .fillna(0, ["allied", "allied_units"])
        .withColumn("alliance_rate", F.col("allied") / F.col("contests"))
    )


def find_frequent_alliances(
    coalitions: DataFrame, min_support_pct: int = 1
) -> DataFrame:
    """Find party sets that occur in at least two alliances and ``min_support_pct`` percent of all."""
    alliances = checkpoint(
        collect_coalition_parties(coalitions, LIST_KEY)
        .select("parties")
        .filter(F.size("parties") > 1)
    )
    total = alliances.count()
    min_count = max(2, math.ceil(total * min_support_pct / 100))
    # FPGrowth rounds minSupport up to a count, so subtracting 0.5 yields exactly min_count.
    fp_growth = FPGrowth(
        itemsCol="parties", minSupport=(min_count - 0.5) / max(total, min_count)
    )
    fp_growth.setNumPartitions(alliances.sparkSession.sparkContext.defaultParallelism)
    itemsets = fp_growth.fit(alliances).freqItemsets
    return itemsets.filter((F.size("items") > 1) & (F.col("freq") >= min_count)).select(
        F.concat_ws(",", F.sort_array("items")).alias("parties"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("alliances"),
        (F.col("freq") / total).alias("support"),
    )


def compute_party_pagerank(coalitions: DataFrame) -> DataFrame:
    """Compute weighted PageRank on the coalition graph of each year and state."""
    graph_key = [YEAR, RACE_STATE]
    edges = _count_cooccurrences(
        collect_coalition_parties(coalitions, [*LIST_KEY, RACE_STATE]),
        graph_key,
        with_itself=True,
    )
    return edges.groupBy(*graph_key).applyInArrow(
        networks.page_rank,
        f"{YEAR} string, {RACE_STATE} string, party string, partners bigint, centrality double",
    )


def detect_party_blocs(coalitions: DataFrame) -> DataFrame:
    """Cluster each year's allied parties into blocs that locally maximize modularity."""
    edges = _count_cooccurrences(
        collect_coalition_parties(coalitions, LIST_KEY), [YEAR], with_itself=False
    )
    return edges.groupBy(YEAR).applyInArrow(
        networks.divide_into_blocs,
        f"{YEAR} string, party string, strength bigint, bloc string, modularity double",
    )


def coalition_partner_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each party pair allied, relative to the contests both entered."""
    return compute_alliance_rates(COALITIONS.read(spark, data_dir))


def frequent_party_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of two or more parties that frequently share a coalition."""
    return find_frequent_alliances(COALITIONS.read(spark, data_dir))


def party_alliance_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's centrality in its state's alliance graph."""
    return compute_party_pagerank(COALITIONS.read(spark, data_dir))


def party_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per election year, the blocs of parties that mostly ally with each other."""
    return detect_party_blocs(COALITIONS.read(spark, data_dir))
