"""SparkSession builders tuned for this library's jobs.

These settings only affect performance; the jobs return the same results on any session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

COMMON_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression dominates planning on 43-column tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single star schema build generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Use JVM case mappings to avoid seconds of ICU initialization on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session for a submitted job; the cluster sets master, sizing and checkpoint dir."""
    builder = SparkSession.builder.appName("ballotstar")
    return builder.config(map={**COMMON_SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session with one shuffle partition per core."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            # Vote rows compress to a few bytes each, so even a small file is worth splitting.
            "spark.sql.files.openCostInBytes": "128k",
            # A single user needs no isolation, and disabling it lets streams share generated code.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )


def create_isolated_session(
    spark: SparkSession, defaults: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of ``spark``, adding ``defaults`` for that session only."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if initial_conf.get(key) != value:
            session.conf.set(key, value)
    return session
