"""Ingest raw CSV responses into stored tables.

Each response corresponds to a request for one source, year, office and area. It may be an error
page, be truncated, or have a different column order. Invalid input is written to a quarantine
table with its ``extract_id``, in the same commit as the accepted records.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.functions.election import vote_count
from ballotstar.functions.numbers import sum_or_zero
from ballotstar.model import (
    CANDIDATE_COLUMNS,
    COALITION_COLUMNS,
    VOTE_COUNT,
    OFFICE,
    TIMESTAMP_COLUMNS,
    VOTE_COLUMNS,
    YEAR,
)
from ballotstar.operators.concurrency import map_concurrently, run_concurrently
from ballotstar.operators.joins import join_on
from ballotstar.operators.relational import first_per_key, last_per_key, union_all
from ballotstar.session import create_isolated_session
from ballotstar.sources.bodies import parse_header, validate_records, parse_records
from ballotstar.sources.headed_files import DelimitedFileReader
from ballotstar.sources.scratch import checkpoint, stage
from ballotstar.sources.store import (
    FALLBACK_PARTITION,
    Draft,
    PartitionLayout,
    Snapshot,
    Store,
)
from ballotstar.sources.tables import EXTRACTS, SourceTable

EXTRACT_ID = "extract_id"
REQUEST_KEY = ("ano", "cargo", "area")
ARRIVAL_ORDER = ("fetched_at", EXTRACT_ID)

YEAR_OFFICE_LAYOUT = PartitionLayout({"year": YEAR, "office": OFFICE})

_FILE_LOAD_SETTINGS = {
    # Allow one open writer per year/office partition so tasks can skip the sort before writing.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    "spark.sql.parquet.compression.codec": "zstd",
}


class RequestLayout(PartitionLayout):
    """Layout partitioned by year and office and bucketed by request.

    Records that do not match the requested year and office go to the ``other`` fallback partition.
    Readers can therefore prune partitions on the records' own values, while each request's records
    stay within two known partitions.
    """

    def labels(self) -> dict[str, Column]:
        matches_request = (F.col(YEAR) == F.col("ano")) & (
            F.col(OFFICE) == F.col("cargo")
        )
        labels = super().labels()
        return labels | {
            level: F.when(matches_request, labels[level]).otherwise(FALLBACK_PARTITION)
            for level in self.levels
        }

    def partitions_of_requests(self, requests: DataFrame) -> set[str]:
        """Return the partitions that may contain records for ``requests``."""
        # The second stacked row covers mismatched records in the fallback partition.
        slices = F.stack(
            F.lit(2),
            "ano",
            "cargo",
            F.lit(FALLBACK_PARTITION),
            F.lit(FALLBACK_PARTITION),
        ).alias(YEAR, OFFICE)
        return self.partitions_of(requests.select(*REQUEST_KEY, slices))


REQUEST_LAYOUT = RequestLayout(YEAR_OFFICE_LAYOUT.levels, bucket_by=["area"], buckets=8)


@dataclass(frozen=True)
class Feed:
    """An input feed, defined by its source name in the responses, target table and columns."""

    source_name: str
    table: str
    columns: tuple[str, ...]

    @property
    def quarantine_table(self) -> str:
        """Name of the table that stores rejected response bodies and records."""
        return f"{self.table}_quarantine"

    @property
    def responses_table(self) -> str:
        """Name of the table that tracks the current response for each request."""
        return f"{self.table}_responses"

    def responses(self, extracts: DataFrame) -> DataFrame:
        """Filter ``extracts`` to this feed's source."""
        return extracts.filter(F.col("source_name") == self.source_name)

    def accepted_records(self, responses: DataFrame) -> DataFrame:
        """Parse usable responses and return their valid records with the other response columns.

        The vote count is cast to a number; all other fields remain strings.
        """
        records = parse_records(responses.filter(_is_usable()), self.columns)
        records = records.filter(F.isnull("fault")).drop("record_no", "record", "fault")
        return (
            records.withColumn(VOTE_COUNT, vote_count())
            if VOTE_COUNT in self.columns
            else records
        )


VOTE_FEED = Feed("votos", "votes", VOTE_COLUMNS)
CANDIDATE_FEED = Feed("candidatos", "candidates", CANDIDATE_COLUMNS)
COALITION_FEED = Feed("legendas", "coalitions", COALITION_COLUMNS)
FEEDS = (VOTE_FEED, CANDIDATE_FEED, COALITION_FEED)


def _body_error(header: Column) -> Column:
    """Return the error code for an unusable response body, or null if it is usable.

    Every source has a year column, so a valid header must include it.
    """
    return F.when(header.isNull(), "empty").when(
        ~F.array_contains(header, YEAR), "no_header"
    )


def _is_usable() -> Column:
    return F.coalesce(F.array_contains(parse_header(F.col("body")), YEAR), F.lit(False))


def get_rejected_input(responses: DataFrame) -> DataFrame:
    """Return unusable bodies and malformed records in full, with ``extract_id`` and ``reason``."""
    body = F.col("body")
    rejected_body = F.struct(
        F.lit(None).cast("int").alias("record_no"),
        _body_error(parse_header(body)).alias("fault"),
        body.alias("record"),
        F.lit(False).alias("short"),
    )
    validation_results = F.when(_is_usable(), validate_records(body)).otherwise(
        F.array(rejected_body)
    )
    rejected = responses.select(EXTRACT_ID, F.inline(validation_results)).filter(
        F.isnotnull("fault")
    )
    return (
        rejected.drop("short")
        .toDF(EXTRACT_ID, "record_no", "reason", "content")
        .distinct()
    )


def ingest_feed(store: Store, feed: Feed, extracts: DataFrame) -> Snapshot:
    """Overwrite the feed's table with the records from all its responses, including refetches."""
    responses = feed.responses(extracts).select(EXTRACT_ID, "body")
    records = YEAR_OFFICE_LAYOUT.gather(feed.accepted_records(responses))
    with store.commit() as draft:
        run_concurrently(
            store.spark,
            lambda: draft.replace(feed.table, records, YEAR_OFFICE_LAYOUT),
            lambda: draft.replace(feed.quarantine_table, get_rejected_input(responses)),
        )
    return draft


def ingest_files(store: Store, table: SourceTable, input_dir: str) -> Snapshot:
    """Overwrite ``table`` with the CSV files in ``input_dir``, parsing each with its own header.

    Records with too many fields go to ``<table>_quarantine`` with their source file name. There is
    no shuffle before the write, so each task writes one file per partition it has records for.
    """
    reader = DelimitedFileReader(
        create_isolated_session(store.spark, _FILE_LOAD_SETTINGS), [input_dir]
    )
    records = reader.records(table.schema.names)
    accepted = records.filter(F.isnull("fault")).select(*table.schema.names)
    rejected = records.filter(F.isnotnull("fault")).withColumnRenamed("fault", "reason")
    with store.commit() as draft:
        run_concurrently(
            store.spark,
            lambda: draft.replace(table.name, accepted, YEAR_OFFICE_LAYOUT),
            lambda: draft.replace(
                f"{table.name}_quarantine", rejected.drop(*table.schema.names)
            ),
        )
    return draft


def upsert_responses(
    draft: Draft,
    feed: Feed,
    extracts: DataFrame,
    layout: RequestLayout = REQUEST_LAYOUT,
) -> None:
    """Upsert the records from each request's latest usable response into the feed's table.

    Only responses that supersede the stored ones are parsed into columns, and only their buckets
    are rewritten. The upsert is idempotent and handles out-of-order responses. The bucket count is
    fixed by the ``layout`` of the initial load.
    """
    responses = feed.responses(extracts)
    usable_responses = responses.filter(_is_usable()).select(
        *REQUEST_KEY, *ARRIVAL_ORDER, F.lit(False).alias("stored")
    )
    rejected = get_rejected_input(responses)
    if feed.responses_table in draft:
        stored_responses = draft.read(feed.responses_table).withColumn(
            "stored", F.lit(True)
        )
        usable_responses = usable_responses.unionByName(stored_responses)
        quarantined_ids = (
            draft.read(feed.quarantine_table).select(EXTRACT_ID).distinct()
        )
        rejected = join_on(rejected, quarantined_ids, [EXTRACT_ID], "anti")
    latest_responses = checkpoint(
        last_per_key(usable_responses, REQUEST_KEY, ARRIVAL_ORDER)
    )
    new_responses = latest_responses.filter(~F.col("stored"))

    bodies = responses.select(EXTRACT_ID, *REQUEST_KEY, "body").join(
        new_responses, EXTRACT_ID, "semi"
    )
    records = feed.accepted_records(bodies.dropDuplicates([EXTRACT_ID]))
    layout = draft.layout_of(feed.table, layout)
    affected_partitions = layout.partitions_of_requests(new_responses)
    if feed.table in draft:
        unchanged_records = join_on(
            draft.read(feed.table, affected_partitions),
            new_responses,
            REQUEST_KEY,
            "anti",
        )
        records = records.unionByName(unchanged_records)
    run_concurrently(
        draft.store.spark,
        lambda: draft.replace(
            feed.table, layout.gather(records), layout, affected_partitions
        ),
        lambda: draft.replace(feed.responses_table, latest_responses.drop("stored")),
        lambda: draft.append(feed.quarantine_table, rejected),
    )


def refresh(
    store: Store,
    extracts: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    layout: RequestLayout = REQUEST_LAYOUT,
) -> Snapshot:
    """Run ``upsert_responses`` for ``feeds`` in one commit. Downstream jobs can read the store."""
    with store.commit() as draft:
        map_concurrently(
            store.spark,
            lambda feed: upsert_responses(draft, feed, extracts, layout),
            feeds,
        )
    return draft


def summarize_vote_requests(snapshot: Snapshot) -> DataFrame:
    """Return each vote request's current response with its record, rejection and vote counts."""
    accepted = snapshot.read(VOTE_FEED.table).withColumn("sound", F.lit(True))
    rejected = snapshot.read(VOTE_FEED.quarantine_table).withColumn(
        "sound", F.lit(False)
    )
    extract_metrics = (
        union_all([accepted, rejected])
        .groupBy(EXTRACT_ID)
        .agg(
            F.count_if("sound").alias("records"),
            F.count_if(~F.col("sound")).alias("rejected"),
            sum_or_zero(VOTE_COUNT).alias("votes"),
        )
    )
    metric_columns = ["records", "rejected", "votes"]
    summary = snapshot.read(VOTE_FEED.responses_table).join(
        extract_metrics, EXTRACT_ID, "left"
    )
    return summary.fillna(0, metric_columns).select(
        *REQUEST_KEY, EXTRACT_ID, *metric_columns
    )


def validate_responses(extracts: DataFrame) -> DataFrame:
    """Report each response's status, record counts, and missing or unknown columns.

    All checks are row-level, so no shuffle is needed.
    """
    header = F.col("header")
    records = F.col("records")
    expected_columns = F.col("declared")
    columns_by_source = F.create_map(
        *(
            F.lit(item)
            for feed in FEEDS
            for item in (feed.source_name, list(feed.columns))
        )
    )
    is_usable = F.isnull("fault")
    status = F.coalesce(
        "fault", F.when(F.size(records) == 0, "no_rows").otherwise("ok")
    )
    arrays_by_metric = {
        "records": records,
        "bad_records": F.array_compact(records["fault"]),
        "short_records": F.filter(
            records, lambda record: record["short"] & record["fault"].isNull()
        ),
    }

    def format_column_diff(names: Column, exclude: Column) -> Column:
        diff = F.array_except(names, F.concat(exclude, F.lit(list(TIMESTAMP_COLUMNS))))
        return F.when(is_usable, F.concat_ws(",", F.sort_array(diff)))

    return (
        extracts.filter(F.col("source_name").isin([feed.source_name for feed in FEEDS]))
        .withColumn("declared", columns_by_source[F.col("source_name")])
        .withColumn("header", parse_header(F.col("body")))
        .withColumn("fault", _body_error(header))
        .withColumn("records", F.when(is_usable, validate_records(F.col("body"))))
        .select(
            EXTRACT_ID,
            "source_name",
            status.alias("status"),
            *(
                F.array_size(array_col).cast("bigint").alias(name)
                for name, array_col in arrays_by_metric.items()
            ),
            format_column_diff(expected_columns, exclude=header).alias(
                "missing_columns"
            ),
            format_column_diff(header, exclude=expected_columns).alias(
                "unknown_columns"
            ),
        )
    )


def validate_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each raw response against its source's schema before loading."""
    return validate_responses(EXTRACTS.read(spark, data_dir))


def ingest_vote_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all raw vote responses into a table partitioned by year and office."""
    snapshot = ingest_feed(
        Store(spark, output_dir), VOTE_FEED, EXTRACTS.read(spark, data_dir)
    )
    return snapshot.read(VOTE_FEED.table)


def ingest_candidate_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all raw candidate responses into a table partitioned by year and office."""
    snapshot = ingest_feed(
        Store(spark, output_dir), CANDIDATE_FEED, EXTRACTS.read(spark, data_dir)
    )
    return snapshot.read(CANDIDATE_FEED.table)


def refresh_coalition_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the first response for each coalition request, then upsert the refetched responses."""
    responses = COALITION_FEED.responses(EXTRACTS.read(spark, data_dir))
    first_responses = first_per_key(
        responses.select(*REQUEST_KEY, *ARRIVAL_ORDER), REQUEST_KEY, ARRIVAL_ORDER
    )
    first_responses = first_responses.select(EXTRACT_ID, F.lit(True).alias("first"))
    responses = stage(responses.join(first_responses, EXTRACT_ID, "left"))
    store = Store(spark, output_dir)
    for batch_filter in (F.isnotnull("first"), F.isnull("first")):
        refresh(store, responses.filter(batch_filter), [COALITION_FEED])
    return store.read(COALITION_FEED.table).drop(*REQUEST_KEY)
