"""A small causal self-attention language model in NumPy, with manual backpropagation.

A single attention head attends to the preceding tokens, with a learned relative position bias. Its
output and the current token gate a mixture of a few *topics*, each a distribution over the vocabulary.
The mixture is normalised exactly but needs only a few values per token, where a full softmax would
need thousands. The model is kept small so that it can train on and score a whole corpus on CPUs.

Texts are split into overlapping windows of ``context + stride`` tokens. Each window predicts only its
last ``stride`` tokens, so every token is predicted once, from more than ``context`` preceding tokens.
"""

import math
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from bincard.llm.arrays import (
    Packed,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

# Logits are clipped to +/-_LIMIT. The z-loss, a small penalty on the normalisers, keeps them well within range.
_LIMIT, _Z_LOSS = 25.0, 0.004
_PROJECTIONS = ("query", "value", "leaning")


class ModelDimensions(NamedTuple):
    """Model size hyperparameters. ``width`` and ``topics`` must be even."""

    vocabulary: int = 2_048
    width: int = 8
    topics: int = 8
    context: int = 4
    stride: int = 12

    def parameters(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.vocabulary, self.width),
            "query": (self.width, self.width),
            "distance": (self.context + self.stride,),
            "leaning": (self.width, self.topics),
            "value": (self.width, self.topics),
            "emission": (self.topics, self.vocabulary),
        }

    def initial_weights(self) -> np.ndarray:
        size = sum(map(math.prod, self.parameters().values()))
        weights = np.random.default_rng(0).normal(0, 0.3, size).astype(np.float32)
        self.views(weights)["distance"][:] = -np.log1p(
            np.arange(self.context + self.stride)
        )
        return weights

    def views(self, weights: np.ndarray) -> dict[str, np.ndarray]:
        """Return a view of each parameter in the flat weight array, keyed by name."""
        shapes = self.parameters()
        parts = np.split(
            weights, np.cumsum([math.prod(shape) for shape in shapes.values()])[:-1]
        )
        return {
            name: part.reshape(shape)
            for (name, shape), part in zip(shapes.items(), parts)
        }


class Windows(NamedTuple):
    """Token windows. Text ``i`` spans windows ``offsets[i]`` to ``offsets[i + 1]``; ``real`` is 0 for padded targets."""

    tokens: np.ndarray
    real: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Packed, pad_id: int, shape: ModelDimensions) -> "Windows":
        """Build windows that never cross texts. ``pad_id`` left-pads each text and right-pads its last window."""
        left_pad = shape.context + 1
        counts = -(-texts.lengths // shape.stride)
        padded_offsets = lengths_to_offsets(left_pad + counts * shape.stride)
        offsets = lengths_to_offsets(counts)
        padded = np.full(padded_offsets[-1], pad_id, texts.values.dtype)
        for start, text in zip((padded_offsets + left_pad).tolist(), texts.rows()):
            padded[start : start + len(text)] = text
        rows = offsets_to_row_indices(offsets)
        starts = shape.stride * concat_ranges(np.zeros_like(counts), counts)
        tokens = sliding_window_view(padded, left_pad + shape.stride)[
            padded_offsets[rows] + starts
        ]
        return cls(
            tokens,
            np.arange(shape.stride) < (texts.lengths[rows] - starts)[:, None],
            offsets,
        )


class Tables(NamedTuple):
    """Lookup tables of context-independent values, precomputed for every token in the vocabulary."""

    keys: np.ndarray
    queries: np.ndarray
    values: np.ndarray
    leanings: np.ndarray
    emissions: np.ndarray


class _ForwardActivations(NamedTuple):
    """Forward pass activations. ``attention``, ``gates`` and ``joint`` are unnormalised."""

    keys: np.ndarray
    queries: np.ndarray
    values: np.ndarray
    attention: np.ndarray
    scale: np.ndarray
    gathered: np.ndarray
    gates: np.ndarray
    joint: np.ndarray


class AttentionModel:
    """Single-head attention model. The key projection is absorbed into ``query``, so keys are the embeddings.

    ``frequencies`` is the corpus unigram distribution; each topic learns its deviation from it.
    """

    def __init__(
        self, shape: ModelDimensions, weights: np.ndarray, frequencies: np.ndarray
    ):
        self.shape, self.weights = shape, weights
        self._named = shape.views(weights)
        self._frequencies = frequencies.astype(weights.dtype)
        distances = (
            shape.context
            + np.arange(shape.stride)[:, None]
            - np.arange(shape.context + shape.stride)
        )
        self._visible = distances >= 0
        self._distances = np.maximum(distances, 0)

    def tables(self) -> Tables:
        embedding = self._named["embedding"]
        unnormalised = _exp(self._named["emission"].copy()) * self._frequencies
        emissions = np.ascontiguousarray(
            (unnormalised * (1 / _sum_last_axis(unnormalised))[:, None]).T
        )
        return Tables(
            embedding,
            *(embedding @ self._named[name] for name in _PROJECTIONS),
            emissions,
        )

    def probabilities(self, tokens: np.ndarray, tables: Tables) -> np.ndarray:
        """Return the probabilities of each window's last ``stride`` tokens, given the preceding tokens."""
        activations = self._forward(*self._roles(tokens), tables)
        return (
            _sum_last_axis(activations.joint) / _sum_last_axis(activations.gates)
        ).reshape(len(tokens), -1)

    def gradient(
        self, tokens: np.ndarray, target_mask: np.ndarray, z_loss: float = _Z_LOSS
    ) -> np.ndarray:
        """Return the gradient w.r.t. ``weights`` of the mean negative log-likelihood plus z-loss, ignoring padding."""
        (seen, query_ids, targets), tables, vocab_size = (
            self._roles(tokens),
            self.tables(),
            self.shape.vocabulary,
        )
        keys, queries, values, attention, scale, attn_output, gates, joint = (
            self._forward(seen, query_ids, targets, tables)
        )
        loss_weights = target_mask.ravel().astype(keys.dtype) / int(target_mask.sum())

        responsibilities = joint * (loss_weights / _sum_last_axis(joint))[:, None]
        normaliser = _sum_last_axis(gates)
        grad_gates = (
            gates
            * (loss_weights * (1 + z_loss * np.log(normaliser)) / normaliser)[:, None]
        )
        grad_gates -= responsibilities
        grad_attn_output = (grad_gates * scale[:, None]).reshape(*query_ids.shape, -1)
        grad_scores = grad_attn_output @ values.mT
        grad_scores -= (
            scale
            * (
                _sum_last_axis(grad_gates * attn_output)
                + z_loss * loss_weights * np.log(scale)
            )
        ).reshape(len(keys), -1, 1)
        grad_scores *= attention

        grad_tables = {
            "query": _sum_by_token(query_ids, grad_scores @ keys, vocab_size),
            "value": _sum_by_token(seen, attention.mT @ grad_attn_output, vocab_size),
            "leaning": _sum_by_token(query_ids, grad_gates, vocab_size),
        }
        grad_embedding = _sum_by_token(seen, grad_scores.mT @ queries, vocab_size)
        soft_counts = _sum_by_token(targets, responsibilities, vocab_size)
        for name, grad in grad_tables.items():
            grad_embedding += grad @ self._named[name].T
        grads = {name: tables.keys.T @ grad for name, grad in grad_tables.items()} | {
            "embedding": grad_embedding,
            "distance": np.bincount(
                self._distances.ravel(), grad_scores.sum(axis=0).ravel()
            ),
            "emission": (
                tables.emissions * _sum_last_axis(soft_counts.T) - soft_counts
            ).T,
        }
        return np.concatenate(
            [grads[name].ravel() for name in self._named], dtype=self.weights.dtype
        )

    def _roles(self, tokens: np.ndarray) -> list[np.ndarray]:
        """Slice each window into its key, query and target token ids."""
        context = self.shape.context
        return [
            part.astype(np.intp)
            for part in (
                tokens[:, :-1],
                tokens[:, context:-1],
                tokens[:, context + 1 :],
            )
        ]

    def _forward(
        self,
        seen: np.ndarray,
        query_ids: np.ndarray,
        targets: np.ndarray,
        tables: Tables,
    ) -> _ForwardActivations:
        keys = tables.keys.take(seen, axis=0)
        values = tables.values.take(seen, axis=0)
        queries = tables.queries.take(query_ids, axis=0)
        attention = _exp(queries @ keys.mT)
        attention *= _exp(self._named["distance"][self._distances]) * self._visible
        scale = 1 / _sum_last_axis(attention)
        attn_output = (attention @ values).reshape(len(scale), -1)
        attn_output *= scale[:, None]

        gates = _exp(tables.leanings.take(query_ids.ravel(), axis=0) + attn_output)
        joint = tables.emissions.take(targets.ravel(), axis=0)
        joint *= gates
        return _ForwardActivations(
            keys, queries, values, attention, scale, attn_output, gates, joint
        )


def _exp(values: np.ndarray) -> np.ndarray:
    """Approximate exp to within 6% by writing a float's exponent bits (Schraudolph, 1999). Overwrites ``values``.

    This is several times faster than ``np.exp``. Results are always normalised by their own sum, so
    the probabilities still sum to one.
    """
    values.clip(-_LIMIT, _LIMIT, out=values)
    values *= (1 << 23) / math.log(2)
    values += 127 << 23
    return values.astype(np.int32).view(np.float32)


def _sum_last_axis(values: np.ndarray) -> np.ndarray:
    """Sum along the last axis and flatten. For short rows, a matrix product is much faster than ``sum``."""
    return values.reshape(-1, values.shape[-1]) @ np.ones(
        values.shape[-1], values.dtype
    )


def _sum_by_token(
    tokens: np.ndarray, vectors: np.ndarray, vocabulary: int
) -> np.ndarray:
    """Scatter-add vectors by token id. Viewing them as complex numbers sums two columns per pass."""
    pairs = vectors.reshape(tokens.size, -1).view(
        np.promote_types(vectors.dtype, np.complex64)
    )
    sums = np.zeros((vocabulary, pairs.shape[1]), pairs.dtype)
    for total, column in zip(sums.T, pairs.T):
        np.add.at(total, tokens.ravel(), column)
    return sums.view(vectors.dtype)
