"""Detect license names and notices in documents by diagonal voting, using only DataFrame operations.

Document n-grams of ``ngram_size`` words are joined to template n-grams on their hash. Each match
votes for a *diagonal*: its position in the document minus its position in the template. An exact
copy of a template puts all its votes on one diagonal. Each inserted or deleted word shifts later
votes to an adjacent one, so nearby diagonals are merged into one span. Verification then counts the
template words in the span, comparing words rather than hashes to rule out collisions.

Words are lower-cased and alphanumeric. Only the votes are shuffled, never the document text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_union,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    ifnull,
    inline,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from bincard.llm.documents import text_key
from bincard.llm.license_templates import FAMILY_NAMES, NOTICES, LicenseTemplate
from bincard.llm.literals import literal_table
from bincard.llm.words import (
    ALPHANUMERIC_PATTERN,
    ascii_lower,
    word_ngrams,
    split_words,
)
from bincard.scratch import materialize

GRAM_WORDS = 3
# Maximum gap in words between merged diagonals. The gap is also capped at a third of the template length.
MAX_DRIFT = 8
# Broadcast the templates up to this total character count; above it, Spark chooses the join strategy.
MAX_BROADCAST_CHARS = 4 << 20

_DOCUMENT_KEY = ["doc_id", "text_key"]
_TEMPLATE_COLUMNS = ["template", "label", "min_score", "template_words"]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = (*FAMILY_NAMES, *NOTICES),
    ngram_size: int = GRAM_WORDS,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return ``(doc_id, n_words, matches)`` for every row of ``docs``, including duplicates and null ids.

    ``matches`` is sorted by position. Each entry holds the span's zero-based ``first_word`` and
    ``last_word``, its ``template`` index in ``templates``, its ``label`` and its ``score``: the number
    of matched template words divided by the longer of the template and span lengths. Spans of
    different templates may overlap, as may spans of the same exact-match template. A null or empty
    text has no words and no matches, and a template with no words matches nothing.
    """
    template_rows = [(index, *template) for index, template in enumerate(templates)]
    templates_df = literal_table(
        docs.sparkSession,
        template_rows,
        "template int, label string, text string, min_score double",
    )
    template_ngrams = _build_template_ngrams(templates_df, ngram_size)
    ngram_sizes = [
        row.width for row in template_ngrams.select("width").distinct().collect()
    ] or [ngram_size]
    if sum(len(template.text or "") for template in templates) <= MAX_BROADCAST_CHARS:
        template_ngrams = broadcast(template_ngrams)

    # Keep each document's first n-gram so that one scan yields both the votes and a row per document.
    doc_ngrams = _explode_ngrams(docs.select("doc_id", text_key(), "text"), ngram_sizes)
    is_first = (col("place") == 0) & (col("width") == ngram_sizes[0])
    is_vote = col("template").isNotNull()
    scanned = materialize(
        doc_ngrams.join(template_ngrams.drop("width"), "hash", "left").where(
            is_first | is_vote
        )
    )

    spans = _verify_spans(
        _merge_diagonals(_aggregate_diagonals(scanned.where(is_vote)), max_drift)
    )
    match = struct("first_word", "last_word", "template", "label", "score")
    doc_matches = spans.groupBy(
        col("doc_id").alias("found_id"), col("text_key").alias("found_key")
    ).agg(sort_array(collect_list(match)).alias("matches"))
    join_condition = expr("doc_id <=> found_id AND text_key = found_key")
    return (
        scanned.where(is_first)
        .dropDuplicates(["row"])
        .join(doc_matches, join_condition, "left")
        .select(
            "doc_id",
            col("n_words").cast("long"),
            ifnull("matches", array()).alias("matches"),
        )
    )


def _explode_ngrams(texts: DataFrame, ngram_sizes: Sequence[int]) -> DataFrame:
    """Explode texts into one row per word position and n-gram size. A text with no words gets position 0."""
    passthrough_cols = [name for name in texts.columns if name != "text"]
    tokenized = texts.select(
        *passthrough_cols,
        monotonically_increasing_id().alias("row"),
        split_words(ascii_lower("text"), ALPHANUMERIC_PATTERN).alias("words"),
    )
    ngram_cols = posexplode_outer(word_ngrams(col("words"), max(ngram_sizes))).alias(
        "place", "run"
    )
    exploded = tokenized.select(
        *passthrough_cols, "row", size("words").alias("n_words"), ngram_cols
    )
    with_sizes = exploded.withColumn("width", explode(lit(list(ngram_sizes))))
    words = [
        when(col("width") > i, col("run")[str(i)]) for i in range(max(ngram_sizes))
    ]
    return with_sizes.select(
        *passthrough_cols,
        "row",
        "n_words",
        "width",
        ifnull("place", lit(0)).cast("long").alias("place"),
        xxhash64("width", *words).alias("hash"),
        concat_ws(" ", *words).alias("gram"),
    )


def _build_template_ngrams(templates: DataFrame, ngram_size: int) -> DataFrame:
    """Return each template's n-grams of ``ngram_size`` words. A shorter template yields a single n-gram."""
    ngrams = _explode_ngrams(templates, range(1, ngram_size + 1))
    return ngrams.where(
        f"width = least(n_words, {ngram_size}) AND place + width <= n_words"
    ).selectExpr(
        "hash",
        "width",
        "template",
        "label",
        "min_score",
        "n_words AS template_words",
        "place AS template_place",
        "gram AS template_gram",
    )


def _aggregate_diagonals(votes: DataFrame) -> DataFrame:
    """Aggregate each diagonal's votes into a document word range and the verified template word positions."""
    template_positions = expr("sequence(template_place, template_place + width - 1)")
    return votes.groupBy(
        *_DOCUMENT_KEY,
        *_TEMPLATE_COLUMNS,
        expr("place - template_place").alias("diagonal"),
    ).agg(
        F.min("place").alias("first_word"),
        F.max(expr("place + width - 1")).alias("last_word"),
        _union_arrays(when(expr("gram = template_gram"), template_positions)).alias(
            "matched"
        ),
    )


def _merge_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Return one row per group of nearby ``diagonals``, listing them by descending score."""
    window = Window.partitionBy(*_DOCUMENT_KEY, "template").orderBy("diagonal")
    allowed_drift = expr(
        f"if(min_score < 1, least({max_drift}, template_words div 3), 0)"
    )
    is_new_span = col("diagonal") - lag("diagonal").over(window) > allowed_drift
    with_span_ids = diagonals.withColumn("apart", is_new_span).withColumn(
        "span", count_if("apart").over(window)
    )
    scored_diagonal = _score_span(col("first_word"), col("last_word"), col("matched"))
    return with_span_ids.groupBy(*_DOCUMENT_KEY, *_TEMPLATE_COLUMNS, "span").agg(
        sort_array(collect_list(scored_diagonal), asc=False).alias("diagonals")
    )


def _verify_spans(spans: DataFrame) -> DataFrame:
    """Greedily extend each span from its best diagonal, and keep the spans that reach ``min_score``.

    A diagonal is added only if it raises the score, so spurious votes cannot lower it.
    """

    def extend_span(span: Column, diagonal: Column) -> Column:
        extended = _score_span(
            least(span["first_word"], diagonal["first_word"]),
            greatest(span["last_word"], diagonal["last_word"]),
            array_union(span["matched"], diagonal["matched"]),
        )
        return when(extended["score"] > span["score"], extended).otherwise(span)

    best_span = aggregate("diagonals", col("diagonals")[0], extend_span)
    return spans.select(
        *_DOCUMENT_KEY, *_TEMPLATE_COLUMNS, inline(array(best_span))
    ).where("score >= min_score")


def _score_span(first_word: Column, last_word: Column, matched: Column) -> Column:
    score = size(matched) / greatest("template_words", last_word - first_word + 1)
    return struct(
        score.alias("score"),
        first_word.alias("first_word"),
        last_word.alias("last_word"),
        matched.alias("matched"),
    )


def _union_arrays(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))
