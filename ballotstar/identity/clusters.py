"""Cluster person identifiers and municipalities using connected components of co-occurrences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.functions.conditions import all_not_null
from ballotstar.functions.election import valid_taxpayer_id, valid_voter_id
from ballotstar.model import MUNICIPALITY, STATE, ZONE
from ballotstar.operators.components import connected_components
from ballotstar.operators.joins import join_on
from ballotstar.sources.scratch import checkpoint
from ballotstar.sources.tables import CANDIDATES, VOTES


def cluster_identifiers(candidates: DataFrame) -> DataFrame:
    """Assign each voter id and taxpayer id to a cluster of transitively linked identifiers."""
    edges = candidates.select(
        F.concat(F.lit("voter:"), valid_voter_id()),
        F.concat(F.lit("taxpayer:"), valid_taxpayer_id()),
    )
    members = checkpoint(connected_components(edges))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return join_on(members, clusters, ["component"]).select(
        F.substring_index("node", ":", 1).alias("kind"),
        F.substring_index("node", ":", -1).alias("identifier"),
        "cluster_id",
        "cluster_size",
    )


def find_minimum_comparable_areas(votes: DataFrame) -> DataFrame:
    """Assign each municipality to the smallest area whose boundary no zone crosses in any year.

    Each municipality in a zone gets an edge to the zone's minimum municipality code, which connects
    them all without generating every pair.
    """
    zone_key = [STATE, ZONE]
    overlaps = (
        votes.filter(all_not_null(*zone_key, MUNICIPALITY))
        .select(*zone_key, MUNICIPALITY)
        .distinct()
    )
    overlaps = checkpoint(overlaps)
    representatives = overlaps.groupBy(*zone_key).agg(F.min(MUNICIPALITY).alias("node"))
    edges = join_on(overlaps, representatives, zone_key).select("node", MUNICIPALITY)
    members = checkpoint(
        connected_components(edges).join(
            representatives.groupBy("node").count(), "node", "left"
        )
    )
    areas = members.groupBy("component").agg(
        F.min("node").alias("area_id"),
        F.count("*").alias("municipalities"),
        F.sum("count").alias("zones"),
    )
    return join_on(members, areas, ["component"]).select(
        F.col("node").alias(MUNICIPALITY), "area_id", "municipalities", "zones"
    )


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve people across elections by clustering their voter ids and taxpayer ids."""
    return cluster_identifiers(CANDIDATES.read(spark, data_dir))


def comparable_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the areas whose results stay comparable across all electoral zone changes."""
    return find_minimum_comparable_areas(VOTES.read(spark, data_dir))
