"""Score documents with a causal self-attention model trained on the corpus itself.

Each text is lower-cased, split into words, encoded as subwords and terminated with an end token.
Subword frequencies are counted over all training documents, and the model (``attention``) trains
for one epoch, split into a few phases of increasing length. In each phase, every task trains a copy
of the weights on its partition and Spark averages the copies, so the driver collects only one set.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, posexplode, struct

from bincard.llm.adam import Adam
from bincard.llm.arrays import Packed, lengths_to_offsets, concat_ranges, row_sums
from bincard.llm.attention import AttentionModel, ModelDimensions, Windows
from bincard.llm.byte_bpe import build_encoding, read_ranks
from bincard.llm.documents import BATCH_BYTES, map_batches, split_batches, text_key
from bincard.llm.unigram import tokens_of, unigram_scores
from bincard.llm.vocabulary import TermEncoder

# Subword ids are stored as uint16. The maximum value is reserved for the end-of-text token.
ID_TYPE = np.dtype("<u2")
END_TOKEN_ID = np.iinfo(ID_TYPE).max
# Per phase: (cumulative fraction of training documents processed by its end, learning rate).
TRAINING_PHASES = ((1 / 32, 0.08), (1 / 4, 0.06), (1.0, 0.03))
STEP_WINDOWS = 512
WEIGHT_DECAY = 0.02

# Each word is encoded separately with its leading space. Very long words are chunked to bound the cost.
_WORD_PATTERN = r"(?s).[^ ]{0,64}"
_SAMPLING_BUCKETS = 1 << 20


class LanguageModel(NamedTuple):
    """An attention model over vocabulary slots: one per frequent subword, and one shared by all others."""

    shape: ModelDimensions
    weights: np.ndarray
    slot_of: np.ndarray
    slot_frequencies: np.ndarray
    log_share_of_slot: np.ndarray

    def network(self) -> AttentionModel:
        return AttentionModel(self.shape, self.weights.copy(), self.slot_frequencies)

    def windows(self, ids: Packed) -> Windows:
        return Windows.of(
            Packed(self.slot_of.take(ids.values), ids.offsets),
            self.slot_of[END_TOKEN_ID],
            self.shape,
        )

    def log10_probabilities(self, ids: Packed) -> np.ndarray:
        network, (tokens, mask, offsets) = self.network(), self.windows(ids)
        tables = network.tables()
        batch_starts = range(0, len(tokens), STEP_WINDOWS)
        probs = [
            network.probabilities(tokens[start : start + STEP_WINDOWS], tables)
            for start in batch_starts
        ]
        slot_log_probs = row_sums(
            (np.log10(np.concatenate(probs)) * mask).ravel(),
            offsets * self.shape.stride,
        )
        return slot_log_probs + row_sums(
            self.log_share_of_slot.take(ids.values), ids.offsets
        )


def score_corpus(
    docs: DataFrame,
    is_training: Column,
    rank_file: str,
    dims: ModelDimensions = ModelDimensions(),
) -> DataFrame:
    """Train on rows whose ``doc_id`` satisfies ``is_training``, then score every row, including duplicates.

    Returns the baseline columns from ``unigram.unigram_scores`` plus the columns from :func:`score`.
    """
    baseline, subwords = unigram_scores(
        docs,
        docs.where(is_training),
        spell=_build_subword_encoder(docs.sparkSession, rank_file),
    )
    join_key = struct("doc_id", "text_key").alias("document")
    scores = score(subwords, train(subwords.where(is_training), dims)).select(
        join_key, "score", "n_subwords"
    )
    return (
        baseline.select("*", join_key)
        .join(scores.dropDuplicates(["document"]), "document")
        .drop("document")
    )


def to_subwords(docs: DataFrame, rank_file: str) -> DataFrame:
    """Return ``(doc_id, text_key, ids)`` per row, with the ids packed as binary. Persist the result for reuse.

    A null text or one with no words encodes to just the end token. ``rank_file`` is a byte-level BPE vocabulary.
    """
    encode = _build_subword_encoder(docs.sparkSession, rank_file)

    def encode_batch(batch: pa.RecordBatch) -> Sequence:
        words, offsets = tokens_of(Packed.of_bytes(batch["text"]))
        return (
            batch["doc_id"],
            batch["text_key"],
            encode(words.dictionary_encode(), offsets),
        )

    keyed_docs = docs.select("doc_id", text_key(), "text")
    return map_batches(
        keyed_docs,
        encode_batch,
        "doc_id long, text_key long, ids binary",
        limit=6 * BATCH_BYTES,
    )


def train(
    subwords: DataFrame, dims: ModelDimensions = ModelDimensions()
) -> LanguageModel:
    """Train a language model on every row of ``subwords``, without deduplicating.

    Additive smoothing gives every subword a nonzero probability, so scores are finite even with no training data.
    """
    counts = _subword_counts(subwords) + 0.01
    id_to_slot = np.full(END_TOKEN_ID + 1, dims.vocabulary - 1, ID_TYPE)
    id_to_slot[np.argsort(-counts, kind="stable")[: dims.vocabulary]] = np.arange(
        dims.vocabulary
    )
    slot_counts = np.bincount(id_to_slot, counts)
    model = LanguageModel(
        dims,
        dims.initial_weights(),
        id_to_slot,
        slot_counts / slot_counts.sum(),
        np.log10(counts / slot_counts[id_to_slot]),
    )
    sample_key = pmod("text_key", lit(_SAMPLING_BUCKETS)) / _SAMPLING_BUCKETS
    lower_bound = 0.0
    for upper_bound, lr in TRAINING_PHASES:
        model = _train_phase(
            model,
            subwords.where((sample_key >= lower_bound) & (sample_key < upper_bound)),
            lr,
        )
        lower_bound = upper_bound
    return model


def score(subwords: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, text_key, n_subwords, score)`` per row. ``score`` is the full text's log10 probability."""

    def score_batch(batch: pa.RecordBatch) -> Sequence:
        ids = _unpack_ids(batch)
        return (
            batch["doc_id"],
            batch["text_key"],
            ids.lengths,
            model.log10_probabilities(ids),
        )

    schema = "doc_id long, text_key long, n_subwords long, score double"
    return map_batches(
        subwords.select("doc_id", "text_key", "ids"), score_batch, schema, column="ids"
    )


def _build_subword_encoder(spark: SparkSession, rank_file: str) -> TermEncoder:
    """Build an encoder that runs BPE once per distinct word in a batch. The empty word maps to the end token."""
    ranks = read_ranks(rank_file)
    if max(ranks.values()) >= END_TOKEN_ID:
        raise ValueError(f"the vocabulary must have fewer than {END_TOKEN_ID} subwords")
    is_word_start = np.zeros(END_TOKEN_ID, bool)
    is_word_start[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = (
        True
    )
    broadcast_encoding = spark.sparkContext.broadcast(
        build_encoding(ranks, _WORD_PATTERN)
    )

    def encode(words: pa.DictionaryArray, offsets: np.ndarray) -> pa.Array:
        unique_words = Packed.of_bytes(words.dictionary)
        word_indices = words.indices.to_numpy()
        joined_words = str(
            np.insert(unique_words.values, unique_words.offsets[:-1], ord(" ")),
            "utf-8",
            "replace",
        )
        subword_ids = broadcast_encoding.value.encode_to_numpy(
            joined_words, disallowed_special=()
        ).astype(ID_TYPE)
        word_starts = np.flatnonzero(is_word_start[subword_ids])
        subword_ids[word_starts[unique_words.lengths == 0]] = END_TOKEN_ID
        lengths = np.diff(word_starts, append=len(subword_ids)).take(word_indices)
        ids = subword_ids.take(concat_ranges(word_starts.take(word_indices), lengths))
        return Packed(ids, lengths_to_offsets(row_sums(lengths, offsets))).to_binary()

    return encode


def _unpack_ids(batch: pa.RecordBatch) -> Packed:
    packed = Packed.of_bytes(batch["ids"])
    return Packed(packed.values.view(ID_TYPE), packed.offsets // ID_TYPE.itemsize)


def _subword_counts(subwords: DataFrame) -> np.ndarray:
    def count_batch(batch: pa.RecordBatch) -> Sequence:
        counts = np.bincount(_unpack_ids(batch).values)
        return np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        subwords.select("ids"),
        count_batch,
        "id int, count long",
        "ids",
        8 * BATCH_BYTES,
    )
    ids, counts = partial_counts.groupBy("id").sum("count").toArrow().columns
    return np.bincount(ids.to_numpy(), counts.to_numpy(), END_TOKEN_ID + 1)


def _train_phase(model: LanguageModel, subwords: DataFrame, lr: float) -> LanguageModel:
    """Train a copy of the model on each partition, then average the copies, weighted by window count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = model.network()
        rng = np.random.default_rng(0)
        n_windows = 0
        optimiser = Adam(network.weights, lr, WEIGHT_DECAY)
        for batch in split_batches(batches, "ids", 2 * BATCH_BYTES):
            tokens, mask, _ = model.windows(_unpack_ids(batch))
            for minibatch in np.array_split(
                rng.permutation(len(tokens)), -(-len(tokens) // STEP_WINDOWS)
            ):
                optimiser.descend(network.gradient(tokens[minibatch], mask[minibatch]))
            n_windows += len(tokens)
        if n_windows:
            yield pa.record_batch(
                {
                    "seen": [n_windows],
                    "weights": Packed.of_rows([network.weights]).to_lists(),
                }
            )

    partition_weights = subwords.select("ids").mapInArrow(
        train_partition, "seen long, weights array<float>"
    )
    exploded = partition_weights.select(
        "seen", posexplode("weights").alias("place", "weight")
    )
    indices, means = (
        exploded.groupBy("place")
        .agg(expr("sum(double(weight) * seen) / sum(seen)"))
        .toArrow()
        .columns
    )
    weights = model.weights.copy()
    weights[indices.to_numpy()] = means.to_numpy()
    return model._replace(weights=weights)
