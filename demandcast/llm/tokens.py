"""Tokenize documents and split the token ids into pieces that fit a training context window."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from demandcast.llm.arrays import (
    concat_ranges,
    segment_sums,
    split_batches,
    split_words,
)
from demandcast.llm.tables import limit_arrow_batch_size

WINDOW = 2048

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# A task clears its cache once the cached words and their token ids exceed this size.
CACHE_BYTES = 24 * 1024 * 1024

# Uncached words are encoded this many at a time as one string, each followed by a one-token marker.
WORDS_PER_CALL = 384
WORD_MARKER = "`"

# Detects whether a tokenizer is sensitive to case or to whitespace around words and punctuation.
PROBE_TEXT = "It's  two\twords,\n\nthen 3 4 MORE: café; so?! Done. . "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer's JSON file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the ids every ``window`` tokens.

    Returns one row per piece with ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, and its ``ids`` as bytes. A null or empty text yields only the end id, and long
    texts are never truncated. Every row is treated as a document, even if its id is null or
    duplicated; ``copy`` numbers consecutive rows with the same id. Other columns are ignored.

    ``tokenizer_path`` points to a JSON file for the ``tokenizers`` library. It is read once on the
    driver and serialized with the tasks.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return limit_arrow_batch_size(texts).mapInArrow(
        partial(_tokenize_batches, definition=definition, end_id=end_id, window=window),
        "doc_id long, copy long, start long, length long, doc_tokens long, ids binary",
    )


class Encoder:
    """Text encoder that caches token ids per word if the tokenizer ignores case and whitespace."""

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._marker = self._whole(WORD_MARKER)
        (normalized,) = self._simplified(pa.array([PROBE_TEXT])).to_pylist()
        per_word_ids = list(chain.from_iterable(map(self._whole, normalized.split())))
        self._by_word = (
            per_word_ids == self._whole(PROBE_TEXT) and len(self._marker) == 1
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            return self._each(texts.fill_null(""))
        words = split_words(self._simplified(texts))
        cache_indices = self._look_up(words.vocabulary.cast(pa.string()))
        starts = self._borders[cache_indices]
        lengths = (self._borders[cache_indices + 1] - starts)[words.codes]
        ids = self._ids[concat_ranges(starts[words.codes], lengths)]
        return ids, segment_sums(lengths, words.per_text)

    def _simplified(self, texts: pa.Array) -> pa.Array:
        """Normalize texts to reduce the number of distinct words without changing the token ids.

        Texts that contain special tokens are left unchanged.
        """
        lowercased = pc.ascii_lower(texts)
        normalized = pc.replace_substring_regex(
            lowercased, "([a-zß-öø-ÿ])([.,;:!?])", r"\1 \2"
        )
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        pattern = "|".join(rf"\Q{token.content.lower()}\E" for token in special_tokens)
        if not pattern:
            return normalized
        return pc.if_else(
            pc.match_substring_regex(lowercased, pattern), texts, normalized
        )

    def _forget(self) -> None:
        """Reset the word cache.

        The token ids of ``_known[n]`` are stored in ``_ids[_borders[n] : _borders[n + 1]]``.
        """
        self._known = pa.array([], pa.string())
        self._ids, self._borders = np.empty(0, ID_TYPE), np.zeros(1, np.int64)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding any cache misses."""
        if self._known.nbytes + self._ids.nbytes + self._borders.nbytes > CACHE_BYTES:
            self._forget()
        # Building the hash table from the batch's words uses less memory than from the whole cache.
        positions = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        if len(misses):
            starts = range(0, len(misses), WORDS_PER_CALL)
            ids, lengths = zip(
                *(self._together(misses.slice(i, WORDS_PER_CALL)) for i in starts)
            )
            ends = self._borders[-1] + np.cumsum(np.concatenate(lengths))
            self._known = pa.concat_arrays([self._known, misses])
            self._ids = np.concatenate([self._ids, *ids])
            self._borders = np.append(self._borders, ends)
        return cache_indices

    def _together(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in one call, falling back to :meth:`_each` if any contains the marker id."""
        text = f" {WORD_MARKER} ".join([*words.to_numpy(zero_copy_only=False), ""])
        ids = np.array(self._whole(text), ID_TYPE)
        is_marker = ids == self._marker[0]
        if is_marker.sum() != len(words):
            return self._each(words)
        return ids[~is_marker], np.diff(np.flatnonzero(is_marker), prepend=-1) - 1

    def _each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._whole(text) for text in texts.to_pylist()]
        return np.fromiter(chain(*encoded), ID_TYPE), np.array(
            [len(ids) for ids in encoded]
        )

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, window: int
) -> Iterator[pa.RecordBatch]:
    encoder, prev_doc_id, copy_index = None, None, -1
    for batch in split_batches(batches, "text"):
        encoder = encoder or Encoder(definition)
        ids, counts = encoder.encode(batch["text"])
        ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
        copy_indices = []
        for doc_id in batch["doc_id"].to_pylist():
            copy_index = copy_index + 1 if doc_id == prev_doc_id else 0
            prev_doc_id = doc_id
            copy_indices.append(copy_index)

        n_pieces = -(-counts // window)
        row_indices = np.repeat(np.arange(len(batch)), n_pieces)
        starts = concat_ranges(0, n_pieces) * window
        lengths = np.minimum(counts[row_indices] - starts, window)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "copy": np.array(copy_indices)[row_indices],
                "start": starts,
                "length": lengths,
                "doc_tokens": counts[row_indices],
                "ids": [
                    piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])
                ],
            }
        )
