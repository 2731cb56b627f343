"""Candidate filters for an exact Jaccard set similarity join, as built-in Spark expressions.

The prefix, length and positional filters come from PPJoin (Xiao et al., 2008), and the bitmap
filter from Sandes, Teodoro and Melo (2017). Each is a proven bound, so there are no false
negatives. Any token ordering yields the same pairs; rarest first yields the fewest candidates.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_union,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    log,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from demandcast.session import configured
from demandcast.sources.storage import materialize

# Token frequencies are stored in 4-bit hash slots, 16 per long, in up to 2**TABLE_BITS longs.
TABLE_BITS = 19

# The high bits of a token's hash select the long, and this mask selects the slot within it.
_SLOT_OFFSET = 0b111100

# Counts are quantized into logarithmic levels with this ratio between consecutive levels.
_LEVEL_RATIO = 2.5
_LEVEL_SHIFT = 60

# A prefix token consists of its frequency level and this many bits of its hash.
_PREFIX_BITS = 32

# Spark's fast aggregation map holds 2**16 keys by default, far fewer than a task's distinct words.
_FAST_MAP_SETTING = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"

# Bitmaps of unrelated large sets have a Hamming distance of about 64, and rarely one this low.
_SIGNIFICANT_BITS = 40


@dataclass(frozen=True, eq=False)
class Rarity:
    """Quantized token frequencies in a lookup table whose size is independent of the corpus.

    Looking up every token with a shuffle would move the corpus two more times. Instead, ``table``
    is a single array that every task indexes into. Frequency levels range from -8 to 7.
    """

    table: Column
    bits: int

    @classmethod
    def count(cls, tokens: DataFrame, bits: int = TABLE_BITS) -> "Rarity":
        """Build the frequency table from the ``token`` column."""
        # Spark's fast aggregation map buckets keys by their low bits, so those must vary.
        index = shiftrightunsigned("code", 64 - bits)
        slot = shiftright(shiftleft(index, 6) + col("code").bitwiseAND(_SLOT_OFFSET), 2)
        hashes = tokens.select(xxhash64("token").alias("code"))
        counts = hashes.groupBy(slot.alias("slot")).count()
        level = least(floor(log(_LEVEL_RATIO, col("count") + 0.5)) - 8, lit(7))
        offset = shiftleft("slot", 2).bitwiseAND(_SLOT_OFFSET)
        level_bits = call_function(
            "shiftrightunsigned", shiftleft(level, _LEVEL_SHIFT), offset
        )
        slot_levels = counts.select(shiftright("slot", 4), level_bits)
        zeros = tokens.sparkSession.range(2**bits).withColumn("levels", lit(0))
        packed = (
            zeros.union(slot_levels).groupBy("id").agg(bit_or("levels").alias("levels"))
        )
        levels_array = sort_array(collect_list(struct("id", "levels")))["levels"]
        with configured(tokens.sparkSession, {_FAST_MAP_SETTING: max(bits + 1, 16)}):
            return cls(
                materialize(packed.agg(levels_array.alias("table"))).scalar(), bits
            )

    def rarest_first(self, df: DataFrame, tokens: Column) -> DataFrame:
        """Add ``keys`` (frequency level, then hash, of each distinct token) and their ``size``.

        Keys are sorted, and the empty token is skipped. Spark evaluates a lambda and all its inputs
        in interpreted mode. Each step is therefore a column referenced twice, which prevents
        inlining and lets it use code generation.
        """

        def to_sort_key(token_hash: Column) -> Column:
            # Reference the table only once, or Spark would copy it into every row.
            levels = col("table")[shiftrightunsigned(token_hash, 64 - self.bits)]
            level = call_function(
                "shiftleft", levels, token_hash.bitwiseAND(_SLOT_OFFSET)
            )
            hash_bits = shiftrightunsigned(token_hash, 64 - _LEVEL_SHIFT)
            # Non-nullable keys are sorted as primitives.
            return coalesce(level.bitwiseXOR(hash_bits), lit(0))

        hashes = transform(tokens, lambda token: xxhash64(token))
        keys = sort_array(transform("codes", to_sort_key))
        return (
            df.withColumn("codes", array_except(hashes, array(xxhash64(lit("")))))
            .withColumn("size", F.size("codes"))
            .withColumn("table", self.table)
            .withColumn("keys", keys)
            .drop("codes", "table")
        )

    @staticmethod
    def may_exceed(token: Column, count: int) -> Column:
        """Return false only if a prefix token's level proves it occurs at most ``count`` times."""
        min_level = min(math.floor(math.log(count + 1.5, _LEVEL_RATIO)), 15)
        return shiftright(token, _PREFIX_BITS).bitwiseXOR(8) >= min_level


@dataclass(frozen=True)
class Jaccard:
    """A Jaccard threshold of ``shared / union``. Comparisons use integers, so ties are exact."""

    shared: int
    union: int

    @classmethod
    def at_least(cls, threshold: float) -> "Jaccard":
        """Convert a threshold to the integer ratio of its decimal representation."""
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        return cls(*Fraction(threshold).limit_denominator(10_000).as_integer_ratio())

    def holds(self, a: Column, b: Column) -> Column:
        """Check whether the Jaccard similarity of two arrays meets the threshold."""
        overlap, union = (
            F.size(f(a, b)).cast("long") for f in (array_intersect, array_union)
        )
        return overlap * self.union >= union * self.shared

    def summary(self, keys: Column, size: Column) -> list[Column]:
        """Return the filter inputs for a sorted set: ``size``, ``prefix`` and a 128-bit bitmap.

        Similar sets share at least one prefix token. Prefix tokens are truncated to 36 bits, which
        can only add candidates. Each token toggles one bit in either ``low`` or ``high``.
        """

        def toggle_bit(bitmap: Column, key: Column) -> Column:
            bit = call_function("shiftleft", lit(1).cast("long"), key.bitwiseAND(63))
            return bitmap.bitwiseXOR(bit)

        def build_bitmap(keys: Column) -> Column:
            return aggregate(keys, lit(0).cast("long"), toggle_bit)

        def truncate_key(key: Column) -> Column:
            return shiftrightunsigned(key, _LEVEL_SHIFT - _PREFIX_BITS)

        prefix = F.slice(keys, 1, (size - self._suffix(size)).cast("int"))
        return [
            size.alias("size"),
            transform(prefix, truncate_key).alias("prefix"),
            build_bitmap(F.filter(keys, lambda key: key.bitwiseAND(64) == 0)).alias(
                "low"
            ),
            build_bitmap(F.filter(keys, lambda key: key.bitwiseAND(64) != 0)).alias(
                "high"
            ),
        ]

    def is_indexed(self, size: Column, position: Column) -> Column:
        """Check whether a prefix token must be indexed to match sets of equal or greater size."""
        return position < size - self._unindexed(size)

    def may_match(self, a: str, b: str) -> Column:
        """Apply the length, positional and bitmap filters to two aliased sets that share a token.

        The token is at ``position`` in each set and need not be their first shared token.
        """
        size_a, size_b = (col(f"{alias}.size").cast("long") for alias in (a, b))
        pos_a = col(f"{a}.position")
        pos_b = col(f"{b}.position")
        hamming_distance = sum(
            bit_count(col(f"{a}.{half}").bitwiseXOR(col(f"{b}.{half}")))
            for half in ("low", "high")
        )
        size_sum = size_a + size_b
        return (
            (
                hamming_distance * (self.union + self.shared)
                <= size_sum * (self.union - self.shared)
            )
            & (
                least(size_a, size_b) * self.union
                >= greatest(size_a, size_b) * self.shared
            )
            & self._suffices(
                least(pos_a, pos_b) + least(size_a - pos_a, size_b - pos_b), size_sum
            )
        )

    def can_reach(
        self, size_a: Column, size_b: Column, prefix_overlap: Column, remaining: Column
    ) -> Column:
        """Apply the positional filter once the overlap of the two prefixes is known.

        ``remaining`` is the smaller of the two sets' token counts from their first shared token
        onward. Shared tokens not counted in ``prefix_overlap`` either all follow the prefix of the
        larger set, or all follow the indexed tokens of the smaller set.
        """
        larger = greatest(size_a, size_b)
        smaller = least(size_a, size_b)
        suffix_bound = greatest(self._suffix(larger), self._unindexed(smaller))
        return self._suffices(
            least(remaining, prefix_overlap + suffix_bound),
            size_a.cast("long") + size_b,
        )

    def _suffices(self, overlap: Column, size_sum: Column) -> Column:
        return overlap * (self.union + self.shared) >= size_sum * self.shared

    def _suffix(self, size: Column) -> Column:
        """Return the suffix length: one less than the minimum overlap with any similar set."""
        return call_function(
            "div", size.cast("long") * self.shared - 1, lit(self.union)
        )

    def _unindexed(self, size: Column) -> Column:
        """Return the number of trailing tokens that are not indexed.

        This is one less than the minimum overlap with a similar set of equal or greater size. If a
        set is too large for the bitmap filter to be selective, its whole prefix is indexed so that
        the overlap count can prune pairs instead.
        """
        size = size.cast("long")
        is_bitmap_selective = (
            size * (self.union - self.shared) <= _SIGNIFICANT_BITS * self.shared
        )
        n_unindexed = call_function(
            "div", size * 2 * self.shared - 1, lit(self.union + self.shared)
        )
        return when(is_bitmap_selective, n_unindexed).otherwise(self._suffix(size))
