"""Pack document pieces into training sequences using the minimum bin slack heuristic.

Each window starts with the longest remaining piece (Fleszar and Hindi, 2002). A bitset subset-sum
over the remaining lengths then selects the pieces that leave the least unused space.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    repeat,
    struct,
    unhex,
    when,
    xxhash64,
)

from demandcast.llm.arrays import find_runs
from demandcast.llm.tables import lookup, map_blocks
from demandcast.llm.tokens import ID_TYPE, WINDOW
from demandcast.sources.storage import materialize

PIECES_PER_SHARD = 8192

PIECE_KEY = ("doc_id", "copy", "start")


def build_sequences(pieces: DataFrame, pad_id: int, window: int = WINDOW) -> DataFrame:
    """Pack the output of :func:`tokenize_into_pieces` into padded sequences.

    Packing needs only piece lengths, so token ids are not sent to the packing tasks. See
    :func:`assemble_sequences` for the output columns.
    """
    pieces = materialize(pieces.withColumn("piece", monotonically_increasing_id()))
    placements = pack_pieces(pieces.select("piece", "length", *PIECE_KEY), window)
    placement_lookup = lookup(placements.select("piece", "sequence_id", "offset"))
    packed = pieces.drop("sequence_id", "offset").join(placement_lookup, "piece")
    return assemble_sequences(packed, pad_id, window)


def pack_pieces(
    pieces: DataFrame, window: int = WINDOW, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece from :func:`tokenize_into_pieces`.

    Pieces in a sequence are contiguous from offset 0 and total at most ``window`` tokens. They are
    hash-partitioned into independently packed shards of about ``shard_pieces``, so the work per
    task does not grow with corpus, source or document size. Sequence ids are unique but not
    consecutive. Ties in length are broken by id, and duplicate rows are all packed. Other columns
    are preserved, except for any existing ``sequence_id``, ``offset`` or ``block``. Empty input
    produces empty output.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset", "block"))
    n_shards = max(1, math.ceil(pieces.count() / shard_pieces))
    sharded = pieces.withColumn("block", pmod(xxhash64(*PIECE_KEY), lit(n_shards)))
    schema = f"{pieces.schema.toDDL()}, sequence_id long, offset long"
    return map_blocks(sharded, partial(_pack_shards, window=window), schema)


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Concatenate packed pieces into the ``ids`` of each sequence, padded to ``window``.

    ``offsets`` holds the start position of each entry in ``doc_ids``, for cross-document attention
    masking, and ``n_tokens`` is where the padding begins. ``starts`` holds each piece's token
    offset within its document. A sequence whose length is a power of two is left unpadded.
    """
    parts = array_sort(collect_list(struct("offset", "doc_id", "start", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(window - col("n_tokens"))
    pad_hex = lit(np.array(pad_id, ID_TYPE).tobytes().hex())
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.start").alias("starts"),
        col("parts.offset").alias("offsets"),
        concat(token_ids, unhex(repeat(pad_hex, pad_length.cast("int")))).alias("ids"),
    )


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return how many pieces of each length to use for the largest total within ``capacity``.

    Bit ``s`` of ``reachable`` is set if a subset of the lengths seen so far sums to ``s``. Each
    count is split into chunks of 1, 2, 4, ... pieces (binary splitting), which can form any smaller
    count. Backtracking selects a chunk only if the sum is unreachable without it, so lengths listed
    earlier in ``length_counts`` are used first.
    """
    mask = (2 << capacity) - 1
    reachable = 1
    steps = []
    for length, count in length_counts.items():
        if length > capacity:
            continue
        remaining = min(count, capacity // length)
        chunk_size = 1
        while remaining:
            chunk_size = min(chunk_size, remaining)
            steps.append((length, chunk_size, reachable))
            reachable |= (reachable << length * chunk_size) & mask
            remaining = remaining - chunk_size
            chunk_size = 2 * chunk_size
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, chunk_size, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += chunk_size
            total -= length * chunk_size
    return selected


def pack_windows(lengths: list[int], window: int) -> Iterator[list[int]]:
    """Yield the piece lengths in each window, reusing a pattern while enough pieces remain."""
    if not all(0 < length <= window for length in lengths):
        raise ValueError(f"Pieces must have 1 to {window} tokens")
    length_counts = dict(sorted(Counter(lengths).items(), reverse=True))
    while length_counts:
        longest = next(iter(length_counts))
        length_counts[longest] -= 1
        pattern = solve_subset_sum(length_counts, window - longest)
        length_counts[longest] += 1
        pattern[longest] += 1
        repeats = min(
            length_counts[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            length_counts[length] -= repeats * count
            if not length_counts[length]:
                del length_counts[length]
        yield from [sorted(pattern.elements(), reverse=True)] * repeats


def _pack_shards(batch: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    for start, size in zip(*find_runs(batch["block"].to_numpy())):
        shard = batch.slice(start, size).sort_by(
            [(c, "ascending") for c in ("length", *PIECE_KEY)]
        )
        windows = list(pack_windows(shard["length"].to_pylist(), window))
        window_indices = np.repeat(
            np.arange(len(windows)), [len(lengths) for lengths in windows]
        )
        offsets = np.concatenate([np.cumsum(lengths) - lengths for lengths in windows])
        length_order = np.argsort(np.concatenate(windows), kind="stable")
        sequence_ids = (shard["block"][0].as_py() << 32) + window_indices[length_order]
        packed = shard.drop_columns("block").append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        yield packed.append_column("offset", pa.array(offsets[length_order]))
