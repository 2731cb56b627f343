"""Extract two separate feature views of each document for co-training.

The content view covers vocabulary and word shapes, but not the page's origin or layout. The
metadata view covers origin and layout, but not the words themselves.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, make_valid_utf8, pmod

from demandcast.llm.arrays import EncodedWords, split_batches, split_words
from demandcast.llm.tables import limit_arrow_batch_size

WORD_BUCKETS = 128
SHAPE_BUCKETS = 128
CATEGORY_BUCKETS = 64

# Number of linear spline knots per layout metric. The splines let a linear model prefer a range.
KNOTS = 16

# The range of each layout metric, over which its knots are log-spaced.
LAYOUT_RANGES = {
    "characters": (16, 65_536),
    "lines": (1, 256),
    "characters per line": (8, 2048),
    "words per line": (1, 512),
    "characters per word": (3, 16),
}

VIEW_DIMENSIONS = {
    "content": WORD_BUCKETS + SHAPE_BUCKETS + 2,
    "metadata": CATEGORY_BUCKETS + KNOTS * len(LAYOUT_RANGES),
}

# Features are in [0, 1] and are quantized to one byte each.
_QUANTIZATION_STEPS = 255

# Regex replacements that map a word to its shape, e.g. "Hello," to "Aa,".
_WORD_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{Lu}+", "A"),
    (r"\p{N}+", "0"),
)


def extract_features(docs: DataFrame, categories: Sequence[Column | str]) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the packed features of each view for every row.

    ``categories`` are categorical metadata columns, such as source, declared language or host.
    """
    category_buckets = [
        pmod(F.hash(lit(index), category), lit(CATEGORY_BUCKETS))
        for index, category in enumerate(categories)
    ]
    inputs = docs.select(
        col("doc_id").cast("long"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
        array(*category_buckets).cast("array<int>").alias("slots"),
    )
    schema = "doc_id long, n_words long, content binary, metadata binary"
    return limit_arrow_batch_size(inputs).mapInArrow(_extract_batch_features, schema)


def unpack(features: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    """Dequantize the packed features of one view into a matrix."""
    packed = np.frombuffer(b"".join(features[view].to_pylist()), np.uint8)
    return packed.reshape(-1, VIEW_DIMENSIONS[view]) / np.float32(_QUANTIZATION_STEPS)


def _extract_batch_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = split_words(batch["text"])
        views = {
            "content": _content_features(batch["text"], words),
            "metadata": _metadata_features(batch, words),
        }
        packed = {
            view: [
                row.tobytes()
                for row in np.rint(features * _QUANTIZATION_STEPS).astype(np.uint8)
            ]
            for view, features in views.items()
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_words": words.per_text, **packed}
        )


def _content_features(texts: pa.Array, words: EncodedWords) -> np.ndarray:
    """Compute sqrt-scaled hashed word and shape frequencies, and duplicate word and line rates."""
    doc_indices = np.repeat(np.arange(len(texts)), words.per_text)
    n_words = np.maximum(words.per_text, 1)

    def compute_sqrt_frequencies(terms: pa.Array, n_buckets: int) -> np.ndarray:
        encoded = terms.cast(pa.binary()).to_pylist()
        hashes = np.fromiter(map(xxhash.xxh32_intdigest, encoded), np.int64)
        flat_indices = doc_indices * n_buckets + (hashes % n_buckets)[words.codes]
        counts = np.bincount(flat_indices, minlength=len(texts) * n_buckets).reshape(
            -1, n_buckets
        )
        return np.sqrt(counts / n_words[:, None])

    shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    lines = pc.split_pattern(texts, "\n")
    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()
    return np.column_stack(
        [
            compute_sqrt_frequencies(pc.utf8_lower(words.vocabulary), WORD_BUCKETS),
            compute_sqrt_frequencies(shapes, SHAPE_BUCKETS),
            _duplicate_fraction(doc_indices, words.codes, len(texts)),
            _duplicate_fraction(
                pc.list_parent_indices(lines).to_numpy(), line_codes, len(texts)
            ),
        ]
    )


def _duplicate_fraction(
    doc_indices: np.ndarray, codes: np.ndarray, n_docs: int
) -> np.ndarray:
    keys = np.sort(doc_indices.astype(np.int64) << 32 | codes)
    duplicate_counts = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=n_docs
    )
    return duplicate_counts / np.maximum(np.bincount(doc_indices, minlength=n_docs), 1)


def _metadata_features(batch: pa.RecordBatch, words: EncodedWords) -> np.ndarray:
    """Encode hashed categories as multi-hot vectors and layout metrics as linear spline weights."""
    category_features = np.zeros((len(batch), CATEGORY_BUCKETS))
    buckets = batch["slots"]
    category_features[
        pc.list_parent_indices(buckets).to_numpy(), buckets.flatten().to_numpy()
    ] = 1

    n_chars = pc.utf8_length(batch["text"]).to_numpy()
    n_lines = pc.count_substring(batch["text"], "\n").to_numpy() + 1
    n_words = np.maximum(words.per_text, 1)
    metrics = [
        n_chars,
        n_lines,
        n_chars / n_lines,
        n_words / n_lines,
        n_chars / n_words,
    ]
    knot_weights = []
    for values, (low, high) in zip(metrics, LAYOUT_RANGES.values(), strict=True):
        positions = (
            np.log(np.clip(values, low, high) / low) / np.log(high / low) * (KNOTS - 1)
        )
        knot_weights.append(
            np.maximum(1 - np.abs(positions[:, None] - np.arange(KNOTS)), 0)
        )
    return np.hstack([category_features, *knot_weights])
