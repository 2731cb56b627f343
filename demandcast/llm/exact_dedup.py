"""Exact deduplication using Grace hashing.

Records are partitioned by text hash, first by Spark's shuffle and then recursively into spill
files, until each bucket's distinct texts fit in an open-addressing hash table. Hashes are used only
for partitioning and lookup; texts are always compared byte for byte.
"""

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when, xxhash64

from demandcast.llm.arrays import split_batches
from demandcast.llm.tables import limit_arrow_batch_size, deduplicate_by_id
from demandcast.operators.joins import get_shuffle_partitions
from demandcast.sources.storage import materialize, qualify_path, get_shared_dir
from demandcast.sources.task_files import resolve_filesystem

TABLE_BYTES = 64 * 1024 * 1024

# Number of spill files an overflowing bucket is split into.
NUM_SPILL_BUCKETS = 16

# Hash table overhead per entry, excluding the content itself.
ENTRY_BYTES = 128

_RECORD_SCHEMA = "doc_id long, stand_in long, copies long, text binary"
_RESOLVED_SCHEMA = (
    "doc_id long, stand_in long, keep_id long, group_size long, sha256 binary"
)


def find_exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Group documents with identical ``text`` and mark each group's largest ``doc_id`` as kept.

    Returns one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the
    group's binary ``sha256``. Null text is treated as empty. Texts are compared in full regardless
    of length; a text larger than ``table_bytes`` gets its own bucket. Rows with a null id are
    dropped, duplicate ids keep their maximum text, and other columns are ignored. Empty input
    returns an empty DataFrame.

    Duplicates are pre-aggregated within each input partition. Only their representative's text is
    shuffled, so a very frequent text does not cause task skew.
    """
    spark = docs.sparkSession
    texts = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text").select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    resolve_partition = partial(
        _resolve_partition,
        table_bytes=table_bytes,
        folder=qualify_path(spark, get_shared_dir(spark)),
    )
    partition_key = when(isnull("text"), xxhash64("doc_id")).otherwise(xxhash64("text"))
    resolved = materialize(
        # Sort so that a retried task picks the same representatives as the original attempt.
        limit_arrow_batch_size(texts.sortWithinPartitions("doc_id"))
        .mapInArrow(
            partial(_deduplicate_locally, table_bytes=table_bytes), _RECORD_SCHEMA
        )
        .repartition(get_shuffle_partitions(docs), partition_key)
        .mapInArrow(resolve_partition, _RESOLVED_SCHEMA)
    )
    groups = resolved.filter(col("keep_id").isNotNull()).drop("doc_id")
    is_kept = (col("doc_id") == col("keep_id")).alias("kept")
    members = resolved.select("doc_id", "stand_in").join(groups, "stand_in")
    return members.select("doc_id", "keep_id", "group_size", is_kept, "sha256")


class ContentHashTable:
    """Assigns indices to distinct byte strings using open addressing with linear probing."""

    def __init__(
        self, hash_of: Callable[[bytes], int] = xxhash.xxh3_64_intdigest
    ) -> None:
        self.contents: list[bytes] = []
        self._hash_of = hash_of
        self._slots: list[tuple[int, int] | None] = [None] * 64
        self._bytes = 0

    def number(self, content: bytes) -> int:
        """Return the index of ``content`` in ``contents``, inserting it if absent."""
        hash_code = self._hash_of(content)
        slot = self._probe(hash_code, content)
        if entry := self._slots[slot]:
            return entry[1]
        self._slots[slot] = (hash_code, len(self.contents))
        self.contents.append(content)
        self._bytes += len(content) + ENTRY_BYTES
        if 2 * len(self.contents) > len(self._slots):
            self._grow()
        return len(self.contents) - 1

    def numbers(self, contents: pa.Array) -> np.ndarray:
        """Return the index of each value, as assigned by :meth:`number`."""
        return np.fromiter(
            map(self.number, contents.to_pylist()), np.int64, len(contents)
        )

    def overflows(self, max_bytes: int) -> bool:
        """Return whether the table exceeds ``max_bytes`` and has multiple entries to split."""
        return self._bytes > max_bytes and len(self.contents) > 1

    def _probe(self, hash_code: int, content: bytes) -> int:
        slot = hash_code % len(self._slots)
        while (entry := self._slots[slot]) and (entry[0], self.contents[entry[1]]) != (
            hash_code,
            content,
        ):
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        old_slots, self._slots = self._slots, [None] * (4 * len(self._slots))
        for hash_code, index in filter(None, old_slots):
            self._slots[self._probe(hash_code, self.contents[index])] = (
                hash_code,
                index,
            )


class _Bucket:
    """Buffers records as a document id, a copy count and an index into a hash table of texts."""

    def __init__(self, batches: Iterator[pa.RecordBatch], table_bytes: int) -> None:
        self.table, self._parts = ContentHashTable(), []
        for batch in batches:
            text_indices = self.table.numbers(batch["text"])
            self._parts.append(
                np.stack([batch["doc_id"], batch["copies"], text_indices])
            )
            if self.table.overflows(table_bytes):
                break

    def groups(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each record's id and text index, and its group's maximum id and total count."""
        ids, copies, text_indices = np.hstack(self._parts)
        max_ids = np.full(len(self.table.contents), np.iinfo(np.int64).min)
        group_sizes = np.zeros(len(max_ids), np.int64)
        np.maximum.at(max_ids, text_indices, ids)
        np.add.at(group_sizes, text_indices, copies)
        return ids, text_indices, max_ids[text_indices], group_sizes[text_indices]

    def replay(self) -> Iterator[pa.RecordBatch]:
        """Reconstruct and yield the buffered batches."""
        for ids, copies, text_indices in self._parts:
            texts = pa.array(
                [self.table.contents[index] for index in text_indices], pa.binary()
            )
            yield pa.record_batch({"doc_id": ids, "copies": copies, "text": texts})


def _deduplicate_locally(
    batches: Iterator[pa.RecordBatch], table_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Assign each document a representative (``stand_in``) and null out the duplicates' text."""
    counted_batches = (
        batch.append_column("copies", pa.repeat(1, len(batch)))
        for batch in split_batches(batches, "text")
    )
    while (bucket := _Bucket(counted_batches, table_bytes)).table.contents:
        ids, _, max_ids, group_sizes = bucket.groups()
        rows = slice(0, 0)
        for batch in bucket.replay():
            rows = slice(rows.stop, rows.stop + len(batch))
            representative_rows = pa.array(
                np.arange(len(batch)), mask=ids[rows] != max_ids[rows]
            )
            columns = {
                "doc_id": ids[rows],
                "stand_in": max_ids[rows],
                "copies": group_sizes[rows],
            }
            yield pa.record_batch(
                {**columns, "text": batch["text"].take(representative_rows)}
            )
        del bucket


def _resolve_partition(
    batches: Iterator[pa.RecordBatch], table_bytes: int, folder: str
) -> Iterator[pa.RecordBatch]:
    """Resolve each representative's group. Other rows pass through with null group columns."""
    duplicates = []

    def iter_representatives() -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            duplicates.append(
                batch.select(["doc_id", "stand_in"]).filter(batch["text"].is_null())
            )
            records = batch.select(["doc_id", "copies"])
            yield records.append_column(
                "text", batch["text"].cast(pa.binary())
            ).drop_null()

    yield from _grace_hash_aggregate(
        iter_representatives(), table_bytes, folder, depth=1
    )
    for batch in duplicates:
        nulls = pa.nulls(len(batch), pa.int64())
        batch = batch.append_column("keep_id", nulls).append_column("group_size", nulls)
        yield batch.append_column("sha256", pa.nulls(len(batch), pa.binary()))


def _grace_hash_aggregate(
    batches: Iterator[pa.RecordBatch], table_bytes: int, folder: str, depth: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate records by text in memory, spilling to buckets and recursing on overflow."""
    bucket = _Bucket(batches, table_bytes)
    if bucket.table.overflows(table_bytes):
        store, spill_dir = resolve_filesystem(f"{folder}/spill-{uuid.uuid4().hex}")
        store.create_dir(spill_dir)
        try:
            paths = _spill(
                chain(bucket.replay(), batches), store, spill_dir, seed=depth
            )
            del bucket
            for path in paths:
                with store.open_input_stream(path) as file:
                    spilled = iter(pa.ipc.open_stream(file))
                    yield from _grace_hash_aggregate(
                        spilled, table_bytes, folder, depth + 1
                    )
        finally:
            store.delete_dir(spill_dir)
    elif bucket.table.contents:
        ids, text_indices, max_ids, group_sizes = bucket.groups()
        digests = pa.array(
            [hashlib.sha256(text).digest() for text in bucket.table.contents]
        )
        columns = {
            "doc_id": ids,
            "stand_in": ids,
            "keep_id": max_ids,
            "group_size": group_sizes,
        }
        yield pa.record_batch({**columns, "sha256": digests.take(text_indices)})


def _spill(
    batches: Iterable[pa.RecordBatch], store, folder: str, seed: int
) -> list[str]:
    """Partition records into spill files using a hash independent of earlier recursion levels."""
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    writers = {}
    with ExitStack() as stack:
        for batch in batches:
            texts = batch["text"].to_pylist()
            bucket_ids = np.array(
                [
                    xxhash.xxh3_64_intdigest(text, seed) % NUM_SPILL_BUCKETS
                    for text in texts
                ]
            )
            for bucket_id in np.unique(bucket_ids):
                path = f"{folder}/{bucket_id}.arrows"
                if path not in writers:
                    file = stack.enter_context(store.open_output_stream(path))
                    stream = pa.ipc.new_stream(file, batch.schema, options=options)
                    writers[path] = stack.enter_context(stream)
                writers[path].write_batch(batch.filter(bucket_ids == bucket_id))
    return list(writers)
