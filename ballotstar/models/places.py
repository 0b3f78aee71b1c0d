"""K-means clustering of municipalities by their presidential votes across all elections."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.analytics.tallies import group_share, valid_votes
from ballotstar.functions.arrays import array_sum
from ballotstar.functions.election import for_offices, in_first_round
from ballotstar.model import BALLOT_NUMBER, MUNICIPALITY, YEAR, Office
from ballotstar.operators.joins import join_on
from ballotstar.sources.scratch import checkpoint
from ballotstar.sources.tables import VOTES

_MAX_STARTS = 20
_MAX_STEPS = 1000


def build_voting_profiles(votes: DataFrame) -> DataFrame:
    """Return each municipality's total ``votes`` and ``profile`` of shares by candidate and year."""
    presidential_votes = votes.filter(for_offices(Office.PRESIDENT) & in_first_round())
    option = F.concat_ws(":", BALLOT_NUMBER, YEAR)
    shares = checkpoint(
        valid_votes(presidential_votes, [MUNICIPALITY, YEAR, BALLOT_NUMBER])
        .repartition(MUNICIPALITY)
        .withColumn("share", group_share("votes", MUNICIPALITY, YEAR))
        .groupBy(MUNICIPALITY)
        .agg(
            F.sum("votes").alias("votes"),
            F.map_from_entries(F.collect_list(F.struct(option, "share"))).alias(
                "shares"
            ),
        )
    )
    options = shares.select(F.explode(F.map_keys("shares")).alias("option"))
    options = options.agg(F.sort_array(F.collect_set("option"))).scalar()
    profile = F.transform(
        "options", lambda key: F.coalesce(F.col("shares")[key], F.lit(0.0))
    )
    shares = shares.withColumn("options", options)
    return shares.select(MUNICIPALITY, "votes", profile.alias("profile"))


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a ``cluster`` column with ``num_clusters`` distinct values.

    If there are at most ``num_clusters`` distinct profiles, each becomes its own cluster.
    """
    if (
        profiles.select("profile").distinct().limit(num_clusters + 1).count()
        <= num_clusters
    ):
        return profiles.withColumn("cluster", F.to_json("profile"))
    # A run can leave a cluster empty or fail to converge. Retry with a new seed and more init steps.
    for attempt in range(_MAX_STARTS):
        kmeans = KMeans(
            k=num_clusters,
            seed=attempt,
            initSteps=2 + attempt,
            maxIter=_MAX_STEPS,
            tol=1e-5,
        )
        model = kmeans.setPredictionCol("cluster").fit(profiles)
        converged = model.summary.numIter < _MAX_STEPS
        if (
            converged
            and sum(size > 0 for size in model.summary.clusterSizes) == num_clusters
        ):
            return model.transform(profiles)
    raise RuntimeError(
        f"none of {_MAX_STARTS} starts of k-means settled on {num_clusters} clusters"
    )


def cluster_voting_profiles(votes: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return each municipality's cluster and its squared distance to the centroid.

    ``cluster_id`` is the minimum municipality key in the cluster.
    """
    profiles = build_voting_profiles(votes).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    assignments = _assign_clusters(checkpoint(profiles), num_clusters)
    centroids = assignments.groupBy("cluster").agg(
        F.min(MUNICIPALITY).alias("cluster_id"),
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean"),
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    return join_on(assignments, centroids, ["cluster"]).select(
        MUNICIPALITY,
        "votes",
        "cluster_id",
        array_sum(squared_diffs).alias("squared_distance"),
    )


def cluster_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group municipalities into five clusters by presidential voting profile."""
    return cluster_voting_profiles(VOTES.read(spark, data_dir))
