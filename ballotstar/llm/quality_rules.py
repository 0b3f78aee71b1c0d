"""Quality rules whose thresholds adapt to each language and source, in SQL functions only.

Every document is measured once. The measures are sketched per language and source, the quartiles
give each group its fences, and the documents are joined to their fences. A fence lies a multiple of
the interquartile range beyond a quartile. Unlike a cut at a fixed percentile, that takes nothing
from a clean source, and holds as long as under a quarter of a group is junk of one kind.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotstar.functions.arrays import evaluate_once
from ballotstar.llm import quantiles
from ballotstar.llm.columns import (
    WORD_PATTERN,
    positions,
    text_or_empty,
    row_struct,
    words,
)
from ballotstar.llm.execution import stage
from ballotstar.operators.joins import join_on, lookup_join

SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualitySignal:
    """The ratio of two measures. ``least_spread`` stands in for a narrower interquartile range."""

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False


QUALITY_SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", least_spread=0.6, two_sided=True
    ),
    QualitySignal("symbols", "n_symbols", "n_words", least_spread=0.05),
    QualitySignal("capitals", "n_capitals", "word_chars", least_spread=0.08),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.15),
    QualitySignal("repeated_phrases", "n_repeat_words", "n_words", least_spread=0.15),
)


@dataclass(frozen=True)
class QualityRules:
    """What a document must meet.

    Attributes:
        min_words, max_repeat_percent: the base rule, which no group can relax.
        fence: how many interquartile ranges a signal may lie beyond its group's quartiles.
        min_group: a group with fewer documents that meet the base rule takes the merged sketch of
            its language, and a language with fewer that of the whole corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    min_group: int = 50
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Each row's ``doc_id``, measures, ``base_failed``, ``kept`` and the ``outliers`` by name.

    Only a document that meets the base rule is held against the fences. A null or empty text has no
    words and fails it. Texts of any length are measured whole. A null language or source is a group
    like any other, a value on a fence is inside it, and rows that are repeated or have a null id
    are each counted and judged. Other columns are ignored, and an empty table gives no rows.
    """
    judged = _apply_quality_rules(docs, F.col("doc_id").alias("doc_id"), rules)
    return judged.select("doc_id", "measures.*", "base_failed", "kept", "outliers")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that ``judge_documents`` keeps, with all their columns unchanged."""
    return (
        _apply_quality_rules(docs, row_struct(), rules).filter("kept").select("row.*")
    )


def compute_adaptive_thresholds(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The ``low`` and ``high`` fence of every ``lang``, ``source`` and ``signal``."""
    fences = _compute_iqr_fences(_compute_metrics(docs, F.col("doc_id")), rules)
    group = F.col("group")
    return fences.select(
        group[0].alias("lang"), group[1].alias("source"), F.inline("fences")
    )


def measures(text: Column) -> Column:
    """A struct of counts over the whole of a non-null ``text``."""

    def counts(tokens: Column, lines: Column) -> Column:
        named = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(tokens),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        words(text),
        lambda tokens: evaluate_once(worded_lines, lambda lines: counts(tokens, lines)),
    )


def _count_repeated_ngram_words(tokens: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the text holds twice or more.

    Sorting numbers is much cheaper than sorting strings, so only the windows whose hashes are
    repeated are compared as text.
    """

    def window(start: Column) -> list[Column]:
        return [F.get(tokens, start + step) for step in range(width)]

    def hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*window(start)), 32).bitwiseOR(start)

    def text_and_start(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    hashed = F.transform(positions(F.size(tokens) - width + 1), hash_and_start)
    suspects = _filter_duplicate_entries(hashed, lambda entry: F.shiftright(entry, 32))
    repeats = _filter_duplicate_entries(
        F.transform(suspects, text_and_start), lambda entry: entry["text"]
    )
    covered = F.transform(
        repeats, lambda at: F.sequence(at["start"], at["start"] + width - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The entries whose ``key`` another one has too. They must sort by that key first."""

    def with_equal_neighbour(ordered: Column) -> Column:
        def is_repeated(entry: Column, i: Column) -> Column:
            return key(entry).isin(
                key(F.get(ordered, i - 1)), key(F.get(ordered, i + 1))
            )

        return F.filter(ordered, is_repeated)

    return evaluate_once(F.sort_array(entries), with_equal_neighbour)


def _compute_metrics(docs: DataFrame, carried: Column) -> DataFrame:
    group = F.array(F.col("lang").cast("string"), F.col("source").cast("string"))
    return stage(
        docs.select(
            carried, group.alias("group"), measures(text_or_empty()).alias("measures")
        )
    )


def _apply_quality_rules(
    docs: DataFrame, carried: Column, rules: QualityRules
) -> DataFrame:
    measured = _compute_metrics(docs, carried)
    values = _signal_values(rules)
    crossed = F.filter(
        "fences",
        lambda fence: ~values[fence["signal"]].between(fence["low"], fence["high"]),
    )
    outliers = F.coalesce(
        F.when(~_fails_base_rule(rules), crossed["signal"]), F.array()
    )
    return (
        lookup_join(measured, stage(_compute_iqr_fences(measured, rules)), ["group"])
        .withColumns({"base_failed": _fails_base_rule(rules), "outliers": outliers})
        .withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))
    )


def _fails_base_rule(rules: QualityRules) -> Column:
    n_words = F.col("measures.n_words")
    repeated = F.col("measures.n_repeat_words")
    return (n_words < rules.min_words) | (
        100 * repeated > rules.max_repeat_percent * n_words
    )


def _signal_values(rules: QualityRules) -> Column:
    counts = F.col("measures")
    return _build_signal_map(
        rules, lambda signal: F.try_divide(counts[signal.part], counts[signal.whole])
    )


def _build_signal_map(
    rules: QualityRules, value: Callable[[QualitySignal], object]
) -> Column:
    return F.create_map(*(F.lit(x) for s in rules.signals for x in (s.name, value(s))))


def _compute_iqr_fences(measured: DataFrame, rules: QualityRules) -> DataFrame:
    """Each ``group`` with its ``fences``, from the narrowest scope that has enough documents."""
    values = measured.filter(~_fails_base_rule(rules)).select(
        "group", F.explode(_signal_values(rules)).alias("signal", "value")
    )
    scopes = F.explode(F.array(*(F.slice("group", 1, depth) for depth in range(3))))
    sketches = quantiles.sketch(values, ["group", "signal"], "value").withColumn(
        "scope", scopes
    )
    quartiles = quantiles.estimate_quantiles(
        quantiles.merge(sketches, ["scope", "signal"]),
        ["scope", "signal"],
        {"lower": 0.25, "upper": 0.75},
    ).filter((F.col("count") >= rules.min_group) | (F.size("scope") == 0))

    signal = F.col("signal")
    lower = F.col("lower")
    upper = F.col("upper")
    least_spread = _build_signal_map(rules, lambda s: s.least_spread)[signal]
    reach = rules.fence * F.greatest(upper - lower, least_spread)
    low = F.when(
        _build_signal_map(rules, lambda s: s.two_sided)[signal], lower - reach
    ).otherwise(0.0)
    fence = F.struct(signal, low.alias("low"), (upper + reach).alias("high"))
    by_scope = quartiles.groupBy("scope").agg(
        F.sort_array(F.collect_list(fence)).alias("fences")
    )

    groups = measured.select("group").distinct().withColumn("scope", scopes)
    return (
        join_on(groups, by_scope, ["scope"], "inner")
        .groupBy("group")
        .agg(F.max_by("fences", F.size("scope")).alias("fences"))
    )
