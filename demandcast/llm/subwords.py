"""A linear classifier on averaged embeddings of hashed subwords (Joulin et al., 2017)."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from demandcast.llm.arrays import concat_ranges, segment_sums, split_words

# Subwords are the character 1- to 4-grams of "<word>". Bucket 0 is reserved for padding.
MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 18

DIMENSIONS = 16
EPOCHS = 6
LEARNING_RATE = 0.5

# The 32-bit golden ratio constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Example(NamedTuple):
    """Sparse features of a text: its distinct subword buckets and their counts."""

    buckets: np.ndarray
    counts: np.ndarray


def subword_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash subwords into a bucket matrix indexed by length (rows) and start position (columns).

    Words are lowercased and stripped of non-letters. Also returns the number of columns per word.
    """
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}\p{M}]+", "")
    delimited = "".join(f"<{word}>" for word in letters.to_pylist() if word)
    lengths = pc.utf8_length(letters).to_numpy()
    widths = np.where(lengths > 0, lengths + 2, 0)
    code_points = np.frombuffer(
        (delimited + " " * MAX_SUBWORD_LENGTH).encode("utf-32-le"), np.uint32
    )
    remaining_chars = np.repeat(widths, widths) - concat_ranges(0, widths)

    buckets = np.empty((MAX_SUBWORD_LENGTH, len(delimited)), np.int32)
    hashes = np.ones(len(delimited), np.uint32)
    for offset in range(MAX_SUBWORD_LENGTH):
        hashes = (
            (hashes ^ hashes >> 15) + code_points[offset : offset + len(delimited)]
        ) * _HASH_MULTIPLIER
        buckets[offset] = np.maximum(hashes >> (32 - BUCKET_BITS), 1) * (
            remaining_chars > offset
        )
    buckets[0, np.isin(code_points[: len(delimited)], [ord("<"), ord(">")])] = 0
    return buckets, widths


def to_examples(vocabulary: pa.Array, texts: Iterable[np.ndarray]) -> Iterator[Example]:
    """Yield the subword features of each text, given as an array of vocabulary indices."""
    buckets, widths = subword_buckets(vocabulary)
    starts = np.cumsum(widths) - widths
    for word_ids in texts:
        word_ids, word_counts = np.unique(word_ids, return_counts=True)
        text_buckets = buckets[:, concat_ranges(starts[word_ids], widths[word_ids])]
        weights = np.broadcast_to(
            np.repeat(word_counts, widths[word_ids]), text_buckets.shape
        )
        distinct, inverse = np.unique(
            text_buckets[text_buckets > 0], return_inverse=True
        )
        yield Example(
            distinct, np.bincount(inverse, weights[text_buckets > 0]).astype(np.int32)
        )


@dataclass(frozen=True)
class SubwordClassifier:
    """A fastText-style linear text classifier.

    ``embeddings`` has one column per bucket, and ``weights`` maps the mean embedding to logits.
    """

    embeddings: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[Example], labels: np.ndarray, n_classes: int
    ) -> "SubwordClassifier":
        """Minimise the softmax loss by stochastic gradient descent, one example at a time.

        Embeddings start at zero, so subwords unseen in training contribute to no class. Embedding
        updates are normalised so that the mean embedding moves equally for long and short texts.
        """
        rng = np.random.default_rng(0)
        embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
        weights = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, n_classes)).astype(
            np.float32
        )
        order = np.concatenate([rng.permutation(len(examples)) for _ in range(EPOCHS)])
        for step, index in enumerate(order):
            buckets, counts = examples[index]
            frequencies = (counts / counts.sum()).astype(np.float32)
            vectors = embeddings.take(buckets, axis=0)
            mean = np.einsum("b,bd->d", frequencies, vectors)
            error = softmax(mean @ weights)
            error[labels[index]] -= 1
            learning_rate = LEARNING_RATE * (1 - step / len(order))
            step_sizes = learning_rate * frequencies / np.square(frequencies).sum()
            embeddings[buckets] = vectors - np.einsum(
                "b,d->bd", step_sizes, weights @ error
            )
            weights -= (
                np.outer(learning_rate * mean / (1 + mean @ mean), error) / DIMENSIONS
            )
        if n_classes < DIMENSIONS:
            # Both layers are linear, so merging them gives the same logits with fewer parameters.
            embeddings = embeddings @ weights
            weights = np.eye(n_classes, dtype=np.float32)
        return cls(np.ascontiguousarray(embeddings.T), weights)

    def example_logits(self, example: Example) -> np.ndarray:
        """Return the logits for a single training or calibration example."""
        frequencies = example.counts / example.counts.sum()
        return self.embeddings[:, example.buckets] @ frequencies @ self.weights

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logits and subword count, embedding each distinct word only once."""
        words = split_words(texts)
        buckets, widths = subword_buckets(words.vocabulary)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            word_sums = segment_sums(values.sum(axis=0, dtype=np.float64), widths)
            return segment_sums(word_sums[words.codes], words.per_text)

        subword_counts = sum_per_text(buckets > 0)
        sums = np.stack(
            [sum_per_text(dim.take(buckets)) for dim in self.embeddings], axis=1
        )
        return (
            sums / np.maximum(subword_counts, 1)[:, None] @ self.weights,
            subword_counts,
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
