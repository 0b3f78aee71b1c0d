"""Mix sources according to target weights, with a cap on the number of epochs per source.

``plan_mixture`` turns the weights into a plan with one row per source. A document's copy count
depends only on that row and its own hash, so applying a plan never groups or sorts by source.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotstar.llm.columns import text_or_empty, row_struct, word_count
from ballotstar.llm.execution import stage
from ballotstar.operators.joins import join_on, lookup_join
from ballotstar.operators.ordering import add_row_number

_DRAW_BITS, _DIGIT_BITS, _DIGITS = 62, 10, 2


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Give each ``source`` a ``weight`` round-robin from ``cycle``, in code point order, null last."""
    sources_df = docs.select(F.col("source").alias("source")).distinct()
    ranked_df = add_row_number(
        sources_df, [F.asc_nulls_last("source")], "rank", start=0
    )
    weight = F.get(
        F.lit(list(map(float, cycle))), (F.col("rank") % len(cycle)).cast("int")
    )
    return ranked_df.select("source", weight.alias("weight"))


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    max_epochs: int = 3,
    share: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target`` in words and its sampling rule.

    The budget, ``share`` times the total word count, is allocated to sources by ``weight``. Targets
    are capped at ``max_epochs`` times the source size; if every source hits its cap, the mixture is
    smaller than requested. Each document is included once per full epoch of its source, and a
    seeded random sample, sized to meet the target, is included once more.

    A null source is treated like any other, a source without a positive weight gets a target of 0,
    and a null or empty text has size 0. Rows with the same id (including null) and text are counted
    separately but sampled together. Other columns are ignored, and empty input gives an empty plan.
    """
    doc_sizes_df = stage(
        docs.select(
            F.col("source").alias("source"),
            _document_size(),
            _sampling_hash(F.lit(seed)),
        )
    )
    source_sizes_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources_df = join_on(source_sizes_df, weights, ["source"], nulls_match=True)
    sources_df = stage(
        sources_df.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets_df = water_fill_targets(sources_df, share, max_epochs).withColumn(
        "epochs", epochs
    )
    remainder = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast(
        "long"
    )
    partial_epoch_df = _plan_partial_epoch(
        doc_sizes_df, targets_df.select("source", remainder.alias("missing"))
    )
    plan = join_on(targets_df, partial_epoch_df, ["source"], nulls_match=True)
    return stage(plan.withColumn("seed", F.lit(seed)))


def water_fill_targets(
    sources_df: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` column, computed from ``source_size`` and ``weight`` by water-filling.

    The level is the number of words allocated per unit of weight. Sources that would exceed their
    cap at that level are clamped, the remaining budget is redistributed among the others, and the
    level rises until no more sources are clamped. Each iteration aggregates over the sources and
    collects one row to the driver.
    """
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_clamped = weight * level >= cap
        total_words, clamped_words, unclamped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_clamped, cap).otherwise(0.0)),
            F.sum(F.when(~is_clamped, weight)),
        ).first()
        next_level = (
            (share * total_words - clamped_words) / unclamped_weight
            if unclamped_weight
            else level
        )
        if next_level <= level:
            return sources_df.withColumn("target", F.least(weight * level, cap))
        level = next_level


def count_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies``."""
    counts_df = _with_copy_counts(docs, plan, _document_size())
    return counts_df.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate rows according to ``plan``, in a seeded random order that spreads out the copies."""
    copy_number = F.explode(F.sequence(F.lit(1), "copies"))
    replicated_df = (
        _with_copy_counts(docs, plan, row_struct())
        .filter("copies > 0")
        .withColumn("copy", copy_number)
    )
    keyed_df = replicated_df.select("row", F.xxhash64("draw", "copy").alias("place"))
    return keyed_df.repartition("place").sortWithinPartitions("place").select("row.*")


def _document_size() -> Column:
    return word_count(text_or_empty()).alias("size")


def _sampling_hash(seed: Column) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(seed, "doc_id", "text"), 64 - _DRAW_BITS
    ).alias("draw")


def _with_copy_counts(
    docs: DataFrame, plan: DataFrame, passthrough_col: Column
) -> DataFrame:
    df = docs.select(
        *(F.col(name).alias(name) for name in ("doc_id", "text", "source")),
        passthrough_col
    )
    is_sampled = (F.col("draw") < F.col("cutoff")) | (F.col("draw") == F.col("filler"))
    return (
        lookup_join(df, plan, ["source"])
        .withColumn("draw", _sampling_hash(F.col("seed")))
        .withColumn(
            "copies",
            F.coalesce("epochs", F.lit(0)) + F.when(is_sampled, 1).otherwise(0),
        )
    )


def _plan_partial_epoch(doc_sizes_df: DataFrame, remainders_df: DataFrame) -> DataFrame:
    """Compute each source's sampling rule for the ``missing`` words of its final, partial epoch.

    The sample is every document whose hash (``draw``) is below ``cutoff``, plus the ``filler``
    document that best closes the remaining gap. Bernoulli sampling would miss the target of a small
    source by a wide margin. The cutoff is found by radix selection over cumulative sums, so no
    window partition has more than 1,024 rows.
    """
    state_df = remainders_df.filter("missing > 0").withColumn(
        "cell", F.lit(0).cast("long")
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("source").orderBy("cell"))
    shift = _DRAW_BITS
    for _ in range(_DIGITS):
        in_bucket = F.shiftright("draw", shift) == F.col("cell")
        bucket_df = lookup_join(doc_sizes_df, state_df, ["source"]).filter(in_bucket)
        shift -= _DIGIT_BITS
        state_df = stage(
            bucket_df.groupBy(
                "source", "missing", F.shiftright("draw", shift).alias("cell")
            )
            .agg(F.sum("size").alias("size"))
            .withColumn("missing", F.col("missing") - cumulative_size + F.col("size"))
            .filter("missing between 1 and size")
        )
    gap = F.abs(F.col("size") - F.col("missing"))
    best_fit = F.min(F.when(gap < F.col("missing"), F.struct(gap.alias("gap"), "draw")))
    return (
        lookup_join(doc_sizes_df, state_df, ["source"])
        .withColumn("cutoff", F.shiftleft("cell", shift))
        .filter("draw >= cutoff")
        .groupBy("source", "cutoff")
        .agg(best_fit["draw"].alias("filler"))
    )
