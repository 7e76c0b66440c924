"""Tests for the attention model's numerics and training, and for the unigram baseline."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from bincard.llm import attention, byte_bpe, language_model
from bincard.llm.arrays import Packed
from bincard.llm.attention import AttentionModel, ModelDimensions, Windows
from bincard.llm.unigram import unigram_scores
from bincard.scratch import materialize
from tests.llm.support import (
    RANKS,
    documents,
    ascii_lower,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support import collect_sorted_rows, sort_rows

SHAPE = ModelDimensions(vocabulary=7, width=4, topics=2, context=2, stride=3)
FREQUENCIES = np.arange(1, 8) / 28
TOKENS = np.random.default_rng(1).integers(7, size=(5, 6))


def probabilities(
    tokens: np.ndarray, weights: np.ndarray = SHAPE.initial_weights()
) -> np.ndarray:
    model = AttentionModel(SHAPE, weights, FREQUENCIES)
    return model.probabilities(tokens, model.tables())


def test_windows_predict_each_token_once_within_document_boundaries():
    windows = Windows.of(
        Packed.of_rows([np.array([1, 2, 3, 4]), np.array([5, 6, 1])]), 0, SHAPE
    )
    assert windows.tokens.tolist() == [
        [0, 0, 0, 1, 2, 3],
        [1, 2, 3, 4, 0, 0],
        [0, 0, 0, 5, 6, 1],
    ]
    assert windows.tokens[:, 3:][windows.real].tolist() == [1, 2, 3, 4, 5, 6, 1]
    assert windows.offsets.tolist() == [0, 2, 3]


def test_probabilities_sum_to_one_and_attention_is_causal():
    last_token_varied = probabilities(
        np.array([[*TOKENS[0, :-1], token] for token in range(7)])
    )
    assert last_token_varied[:, -1].sum() == pytest.approx(1, abs=1e-5)
    future_varied = probabilities(
        np.array([[*TOKENS[0, :4], token, token] for token in range(7)])
    )
    assert np.ptp(future_varied[:, 0]) < 1e-7
    past_varied = probabilities(
        np.array([[token, *TOKENS[0, 1:]] for token in range(7)])
    )
    assert np.ptp(past_varied[:, -1]) > 1e-6


def test_gradient_matches_finite_differences(monkeypatch):
    monkeypatch.setattr(attention, "_exp", np.exp)
    weights = SHAPE.initial_weights().astype(np.float64)
    target_mask = TOKENS[:, 3:] > 0

    def loss(delta: np.ndarray) -> float:
        return -np.log(probabilities(TOKENS, weights + delta))[target_mask].mean()

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in np.eye(len(weights)) * 1e-6
    ]
    gradient = AttentionModel(SHAPE, weights, FREQUENCIES).gradient(
        TOKENS, target_mask, z_loss=0
    )
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_subwords_decode_to_lowercased_words(spark):
    encoding = byte_bpe.build_encoding(byte_bpe.read_ranks(RANKS))
    rows = make_edge_case_rows()
    decoded = []
    for doc_id, packed in collect_sorted_rows(
        language_model.to_subwords(documents(spark, rows), RANKS), "doc_id", "ids"
    ):
        *ids, last_id = np.frombuffer(packed, language_model.ID_TYPE).tolist()
        assert last_id == language_model.END_TOKEN_ID
        decoded.append((doc_id, encoding.decode(ids)))
    expected = [
        (doc_id, "".join(f" {word}" for word in split_on_whitespace(ascii_lower(text))))
        for doc_id, text in rows
    ]
    assert sort_rows(decoded) == sort_rows(expected)


def test_held_out_text_scores_much_higher_than_shuffled_text(spark):
    rng = random.Random(1)
    sentences = ["the cat sat down", "a dog ran off", "some birds fly south"]

    def generate_document() -> str:
        return " ".join(rng.choices(sentences, k=300))

    def tokenize(texts: list[str]):
        return materialize(
            language_model.to_subwords(documents(spark, list(enumerate(texts))), RANKS)
        )

    model = language_model.train(tokenize([generate_document() for _ in range(900)]))
    held_out = generate_document()
    shuffled = " ".join(rng.sample(held_out.split(), 1200))
    scores = dict(
        collect_sorted_rows(
            language_model.score(tokenize([held_out, shuffled]), model),
            "doc_id",
            "score",
        )
    )
    unigram_baseline = 1200 * math.log10(1 / 12)
    assert scores[1] < unigram_baseline < unigram_baseline / 2 < scores[0] < 0


@pytest.mark.parametrize("trained_on", ["true", "false"])
def test_every_row_gets_a_finite_score_even_without_training(spark, trained_on):
    scores_df = language_model.score_corpus(
        documents(spark, make_edge_case_rows()), expr(trained_on), RANKS
    )
    scores = collect_sorted_rows(scores_df, "doc_id", "score")
    assert len(scores) == len(make_edge_case_rows()) and all(
        -math.inf < score < 0 for _, score in scores
    )
    assert dict(scores)[9001] == pytest.approx(dict(scores)[9003])


@pytest.mark.parametrize("max_common", [20, 400_000])
def test_unigram_scores_match_laplace_smoothing_formula(spark, max_common):
    def tokenize(text: str | None) -> list:
        return [*split_on_whitespace(ascii_lower(text)), None]

    train_rows = [
        (1, generate_text(1, 300)),
        (1, generate_text(1, 300)),
        (2, None),
        (3, "ONE one"),
    ]
    rows = make_edge_case_rows()
    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    scores_df = unigram_scores(
        documents(spark, rows), documents(spark, train_rows), max_common
    ).sums.drop("text_key")
    expected = [
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            counts.total(),
            sum(
                math.log10((counts[token] + 1) / (606 + len(counts) + 1))
                for token in tokenize(text)
            ),
        )
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(scores_df) == list(
        map(pytest.approx, sort_rows(expected))
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "a b")])
    assert collect_sorted_rows(
        unigram_scores(single_doc_df, empty_df).sums.drop("text_key")
    ) == [(1, 3, 0, 0, 0.0)]
    assert collect_sorted_rows(unigram_scores(empty_df, single_doc_df).sums) == []
    assert (
        collect_sorted_rows(language_model.score_corpus(empty_df, lit(True), RANKS))
        == []
    )
