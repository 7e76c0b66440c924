"""Tests for the quality rules and classifier on synthetic clean and low-quality text."""

import random
from collections import Counter

import numpy as np
import pytest

from bincard.llm import quality_classifier as classifier
from bincard.llm import quantiles, reports
from bincard.llm.quality_rules import apply_quality_rules
from bincard.scratch import materialize
from tests.llm.support import (
    documents,
    collect_retained_rows,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support import (
    create_dataframe,
    collect_sorted_rows,
    get_sample_data_dir,
    sort_rows,
)


def counts(doc_id, text) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference_implementation(spark):
    rng, fragments = random.Random(1), [
        "a",
        "A",
        "b",
        "é#",
        "<😀>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(400))))
        for doc_id in range(200)
    ] + make_edge_case_rows()
    rows += [
        (300 + n_repeats, "x " * n_repeats + " ".join(map(str, range(50 - n_repeats))))
        for n_repeats in (25, 26)
    ]
    result_df = apply_quality_rules(
        documents(spark, rows).selectExpr(
            "*", "string(NULL) lang", "string(NULL) source"
        )
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert collect_sorted_rows(result_df, *columns) == sort_rows(
        counts(*row) for row in rows
    )
    assert set(collect_sorted_rows(result_df, "base_failed", "kept")) <= {
        (True, False),
        (False, True),
        (False, False),
    }


def test_thresholds_are_per_source_with_language_fallback(spark):
    def generate_symbol_text(seed: int) -> str:
        return generate_text(seed, 80).replace(" ", " #")

    groups = {
        ("en", "news"): False,
        ("en", None): True,
        (None, "wiki"): True,
        ("de", "blog"): False,
    }
    rows = [
        (
            0,
            generate_symbol_text(seed) if has_symbols else generate_text(seed, 80),
            *group,
        )
        for group, has_symbols in groups.items()
        for seed in range(60)
    ]
    rows += [
        (1, generate_symbol_text(1), "en", "news"),
        (2, generate_symbol_text(2), "de", "tiny"),
        (3, generate_symbol_text(3), None, "tiny"),
    ]
    result_df = apply_quality_rules(
        create_dataframe(
            spark, "doc_id long, text string, lang string, source string", rows
        )
    )
    assert collect_sorted_rows(result_df.where("NOT kept"), "doc_id", "outlying") == [
        (1, ["symbols"]),
        (2, ["symbols"]),
    ]


def test_merged_sketches_approximate_global_quantiles(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 3_000), np.zeros(500))
    df = create_dataframe(
        spark,
        "part int, value double",
        [(i % 7, value) for i, value in enumerate([*values, None])],
    )
    probabilities = {"low": 0.1, "middle": 0.5, "top": 1.0}
    ((weight, *estimates),) = collect_sorted_rows(
        quantiles.quantiles(quantiles.sketch(df, ["part"], "value"), [], probabilities)
    )
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert weight == 3_500 and estimates == pytest.approx(
        exact, rel=quantiles.RELATIVE_ERROR
    )


def test_rules_handle_empty_table(spark):
    assert (
        collect_sorted_rows(
            apply_quality_rules(
                create_dataframe(
                    spark, "doc_id long, text string, lang string, source string", []
                )
            )
        )
        == []
    )


@pytest.mark.parametrize("max_examples", [150, classifier.MAX_EXAMPLES])
def test_learns_quality_filter_and_class_prior_without_negative_labels(
    spark, max_examples
):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:40] * 12,
    ]
    clean_rows = [
        (doc_id, generate_text(doc_id, 60 + doc_id % 90)) for doc_id in range(700)
    ]
    corrupted_rows = [
        (doc_id, corruptions[doc_id % 3](generate_text(doc_id, 100)))
        for doc_id in range(700, 1000)
    ]
    docs = documents(spark, clean_rows + corrupted_rows)
    trusted_df = create_dataframe(
        spark,
        "doc_id long",
        [(None,), (-1,), (0,), *((doc_id,) for doc_id in range(250))],
    )
    model = classifier.train(
        classifier.extract_features(docs), trusted_df, max_examples
    )
    assert model.prior == pytest.approx(0.7, abs=0.04)
    assert (
        sorted(collect_retained_rows(classifier.filter_by_quality(docs, model)))
        == clean_rows
    )


def test_filter_retains_all_documents_in_clean_corpus(spark):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 100)) for doc_id in range(600)]
    )
    model = classifier.train(
        classifier.extract_features(docs), spark.range(150).toDF("doc_id")
    )
    assert (
        model.prior > 0.9 and classifier.filter_by_quality(docs, model).count() == 600
    )


def test_gradients_push_negative_risk_estimate_toward_zero():
    positive_grad, unlabeled_grad = classifier.non_negative_risk_slopes(
        np.array([9.0]), np.array([-9.0]), 0.5
    )
    assert positive_grad > 0 > unlabeled_grad


@pytest.mark.parametrize("trusted", [[], [(9008,)]])
def test_scores_every_row_using_only_its_text(spark, trusted):
    features = materialize(
        classifier.extract_features(documents(spark, make_edge_case_rows()))
    )
    model = classifier.train(features, create_dataframe(spark, "doc_id long", trusted))
    scores = collect_sorted_rows(classifier.score(features, model))
    assert (
        len(scores) == len(make_edge_case_rows())
        and dict(scores)[9001] == dict(scores)[9002]
    )
    assert all(0 <= score <= 1 if trusted else score == 0.5 for _, score in scores)


def test_classifier_handles_empty_table(spark):
    docs = documents(spark, [])
    assert (
        collect_retained_rows(
            classifier.filter_by_quality(
                docs, classifier.train(classifier.extract_features(docs), docs)
            )
        )
        == []
    )


def test_classifier_predicts_held_out_labels(spark):
    data_dir = get_sample_data_dir("sf0.01")
    scores_df = reports.quality_scores(spark, data_dir).join(
        reports.read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_rows(scores_df.where("held_out"), "quality", "predicted")
    )
    assert (
        confusion_matrix[0, 0] >= 9 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] >= 50 * confusion_matrix[1, 0]
    )
