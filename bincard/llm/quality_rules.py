"""Quality rules with adaptive per-language and per-source limits, using only DataFrame operations.

No single threshold for word length or symbol ratio suits every language or site. Each signal is
sketched per language and source, and a document fails if it lies far outside the quartiles of
its own group. Unlike a fixed percentile cutoff, this drops nothing from a group that is all clean.

The texts are read once and never shuffled. The steps can be run separately to persist the sketches
of each batch and derive the limits from their union.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    ifnull,
    length,
    lit,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from bincard.llm import quantiles
from bincard.llm.words import NON_WHITESPACE_PATTERN, word_ngrams, split_words
from bincard.scratch import materialize


class Signal(NamedTuple):
    """A quality signal. ``least_spread`` is a floor on the interquartile range (IQR) for near-constant groups."""

    expression: str
    least_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars / n_words", 0.4, two_sided=True),
    "symbols": Signal("n_symbols / word_chars", 0.01),
    "duplicate_lines": Signal("n_dup_lines / n_lines", 0.15),
    "repeated_words": Signal("n_repeat_words / n_words", 0.12),
}
# Documents that fail regardless of group: too short to evaluate, or mostly repetition.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WORDS = 3
# Each limit lies this many IQRs beyond its quartile (Tukey's fence for extreme outliers).
IQR_MULTIPLIER = 3.0
# Smaller sources fall back to their language's limits, and smaller languages to the global limits.
MIN_GROUP_SIZE = 50

_GROUP_KEY = ["lang", "source"]
_POSITION_BITS = 31


def apply_quality_rules(
    docs: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Evaluate the quality rules on every row of ``docs``, which must also have ``lang`` and ``source``.

    Returns the columns of :func:`compute_metrics`, the names of the ``outlying`` signals, and ``kept``. A
    null or empty text has no words and fails the base rule. A null language or source forms its own
    group. Duplicate rows are each counted and get the same result. Limits are inclusive.
    """
    metrics = materialize(compute_metrics(docs))
    return apply_limits(
        metrics,
        materialize(
            derive_limits(sketch_signals(metrics), iqr_multiplier, min_group_size)
        ),
    )


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Compute per-document counts and the ``base_failed`` flag. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by a word trigram that occurs at least twice in the text.
    """
    text = ifnull("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN))
    tokenized = docs.select(
        "doc_id",
        *_GROUP_KEY,
        regexp_count(text, lit(SYMBOLS)).alias("n_symbols"),
        split_words("text", NON_WHITESPACE_PATTERN).alias("words"),
        lines.alias("lines"),
    )
    count_exprs = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _evaluate_once(col("words"), _repeated_words),
    }
    metrics = tokenized.select(
        "doc_id",
        *_GROUP_KEY,
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items()),
    )
    return metrics.withColumn("base_failed", F.expr(BASE_FAILURE_CONDITION))


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per language, source and signal from the documents that pass the base rule."""
    signals = explode(
        _build_signal_map(lambda signal: F.expr(signal.expression))
    ).alias("signal", "value")
    signal_values = metrics.where("NOT base_failed").select(*_GROUP_KEY, signals)
    return quantiles.sketch(signal_values, [*_GROUP_KEY, "signal"], "value")


def derive_limits(
    sketches: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return ``(lang, source, limits)``, where ``limits`` maps each signal to its ``low`` and ``high`` bounds."""
    sketches = materialize(sketches.withColumn("language", struct("lang")))
    min_iqr = _build_signal_map(lambda signal: lit(signal.least_spread))[col("signal")]
    two_sided = _build_signal_map(lambda signal: lit(signal.two_sided))[col("signal")]
    margin = iqr_multiplier * greatest(col("upper") - col("lower"), min_iqr)
    bounds = struct(
        when(two_sided, col("lower") - margin).otherwise(0.0).alias("low"),
        (col("upper") + margin).alias("high"),
    )

    def compute_bounds(output_col: str, keys: list[str], min_count: int) -> DataFrame:
        quartiles = quantiles.quantiles(
            sketches, [*keys, "signal"], {"lower": 0.25, "upper": 0.75}
        )
        return quartiles.select(
            *keys, "signal", when(col("weight") >= min_count, bounds).alias(output_col)
        )

    # Wrapping the language in a struct makes the join null-safe. The global level has one row per signal.
    bounds_by_level = (
        compute_bounds("of_source", ["language", "source"], min_group_size)
        .join(
            compute_bounds("of_language", ["language"], min_group_size),
            ["language", "signal"],
        )
        .join(broadcast(compute_bounds("of_all", [], 0)), "signal")
    )
    entry = struct("signal", coalesce("of_source", "of_language", "of_all"))
    return bounds_by_level.groupBy(col("language.lang").alias("lang"), "source").agg(
        map_from_entries(collect_list(entry)).alias("limits")
    )


def apply_limits(metrics: DataFrame, limits: DataFrame) -> DataFrame:
    """Add the ``outlying`` and ``kept`` columns. Only the base rule applies to a group without limits.

    Spark broadcasts stored limits if they are small, and otherwise splits skewed partitions.
    """
    limits = limits.withColumnsRenamed({"lang": "limit_lang", "source": "limit_source"})
    joined = metrics.join(
        limits, F.expr("lang <=> limit_lang AND source <=> limit_source"), "left"
    )

    def is_outlier(name: Column, value: Column) -> Column:
        return ~value.between(col("limits")[name]["low"], col("limits")[name]["high"])

    signal_values = _build_signal_map(
        lambda signal: when(col("n_words") > 0, F.expr(signal.expression))
    )
    flagged = joined.select(
        *metrics.columns,
        map_keys(map_filter(signal_values, is_outlier)).alias("outlying"),
    )
    return flagged.withColumn("kept", F.expr("NOT base_failed AND size(outlying) = 0"))


def _build_signal_map(value_fn: Callable[[Signal], Column]) -> Column:
    return map_from_arrays(lit(list(SIGNALS)), array(*map(value_fn, SIGNALS.values())))


def _repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams. A cheap sort by hash finds the few candidates to compare by text."""
    ngrams = F.slice(
        word_ngrams(words, REPEAT_WORDS),
        1,
        greatest(size(words) - REPEAT_WORDS + 1, lit(0)),
    )
    hashed = transform(
        ngrams,
        lambda ngram, pos: shiftleft(xxhash64(ngram), _POSITION_BITS).bitwiseOR(pos),
    )
    candidates = _filter_duplicate_keys(
        hashed, lambda entry: shiftright(entry, _POSITION_BITS)
    )

    def resolve_ngram(entry: Column) -> Column:
        pos = entry.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        ngram = concat_ws(
            " ", *(get(words, pos + offset) for offset in range(REPEAT_WORDS))
        )
        return struct(ngram.alias("run"), pos.alias("place"))

    positions = _filter_duplicate_keys(
        transform(candidates, resolve_ngram), lambda entry: entry["run"]
    )["place"]
    covered = transform(
        positions, lambda pos: array(*(pos + offset for offset in range(REPEAT_WORDS)))
    )
    return size(array_distinct(flatten(covered)))


def _filter_duplicate_keys(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must order them by key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key_fn(entry) == key_fn(get(sorted_entries, i - 1)))
            | (key_fn(entry) == key_fn(get(sorted_entries, i + 1))),
        )

    return _evaluate_once(sort_array(entries), keep_adjacent_duplicates)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return transform(array(value), func)[0]
