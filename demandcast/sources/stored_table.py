"""A merge-on-read table that stores each incremental load in its own Parquet directory."""

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, min_by, struct
from pyspark.sql.types import StructType

from demandcast.sources.storage import (
    checkpoint,
    exists,
    fingerprint,
    list_names,
    read_text,
    write_text,
)

METADATA_FILE = "_table.json"

# Above this many layers, the newest are compacted into one, along with each older layer that is at
# most twice their combined size. This keeps the number of rewrites per row logarithmic.
MAX_LAYERS = 12


@dataclass(frozen=True)
class StoredTable:
    """A table with one row per ``keys``, stored as delta layers that are merged on read.

    ``totals`` maps each non-key column to the SQL aggregate that combines a key's rows. Without it,
    the latest row per key is used. A load is committed atomically by writing a version file that
    lists its layer. Only one writer at a time is supported. The directories of compacted layers
    are reused, so a reader must not outlast the next two loads.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    totals: Mapping[str, str] | None = None

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> "StoredTable | None":
        """Open the table at ``path``, or return ``None`` if it is missing or plain Parquet."""
        metadata = read_text(spark, f"{path}/{METADATA_FILE}")
        return cls(spark, path, **json.loads(metadata)) if metadata else None

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys in ``keys_df``."""
        return self._current(self._resolve(self._latest()["layers"], keys_df))

    def version(self) -> int:
        """Return the number of committed loads, using binary search to avoid a file listing."""

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._version_file(version))

        bound = next(2**power for power in count() if is_missing(2**power))
        return bisect_left(range(bound), True, lo=bound // 2 + 1, key=is_missing) - 1

    def has_load(self, load: str) -> bool:
        """Return whether this load committed the version that it reserved."""
        reserved_version = read_text(self.spark, f"{self.path}/_loads/{load}")
        return (
            bool(reserved_version)
            and self._state(int(reserved_version))["load"] == load
        )

    def note(self) -> Any:
        """Return the user metadata stored with the latest commit."""
        return self._latest()["note"]

    def merge(self, changes_df: DataFrame, load: str = "", note: Any = None) -> None:
        """Merge changes that have one row per key. Idempotent if a ``load`` ID is given."""
        if not (load and self.has_load(load)):
            self._add(changes_df, self._latest()["layers"], load, note)

    def replace(self, df: DataFrame, load: str = "", note: Any = None) -> None:
        """Like :meth:`merge`, but overwrite the table's contents."""
        if not (load and self.has_load(load)):
            self._add(df, [], load, note)

    def revise(self, source_df: DataFrame) -> None:
        """Sync a table without ``totals`` to ``source_df``, writing only the rows that differ."""
        old_df, new_df = (
            df.select(
                struct(*self.keys).alias("key"), struct(*self._columns()).alias(side)
            )
            for side, df in (("old", self.read()), ("new", source_df))
        )
        diff_df = old_df.join(new_df, "key", "full").filter(
            ~col("old").eqNullSafe(col("new"))
        )
        flagged_df = diff_df.withColumns(
            {"row": coalesce("new", "old"), "gone": isnull("new")}
        )
        changes_df = checkpoint(flagged_df.select("row.*", "gone"))
        if not changes_df.isEmpty():
            self.merge(changes_df)

    def _add(self, df: DataFrame, layers: list[dict], load: str, note: Any) -> None:
        self._define()
        in_use = {layer["folder"] for layer in self._latest()["layers"]}
        free_dirs = (
            folder for folder in map("layer-{}".format, count()) if folder not in in_use
        )
        layers = [*layers, self._write(df, next(free_dirs))]
        if len(layers) > MAX_LAYERS:
            sizes = [layer["bytes"] for layer in layers]
            start = len(layers) - 2
            while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
                start -= 1
            compacted_df = self._resolve(layers[start:])
            layers[start:] = [
                self._write(
                    compacted_df if start else self._current(compacted_df),
                    next(free_dirs),
                )
            ]
        next_version = self.version() + 1
        if load:
            write_text(self.spark, f"{self.path}/_loads/{load}", str(next_version))
        manifest = json.dumps({"layers": layers, "load": load, "note": note})
        write_text(self.spark, self._version_file(next_version), manifest, atomic=True)

    def _define(self) -> None:
        metadata = json.dumps(
            {"schema": self.schema, "keys": self.keys, "totals": self.totals}
        )
        if not self.version():
            if list_names(self.spark, self.path) and not exists(
                self.spark, self._definition()
            ):
                raise FileExistsError(f"{self.path} exists, but was not made by merges")
            write_text(self.spark, self._definition(), metadata)
        elif (stored_metadata := read_text(self.spark, self._definition())) != metadata:
            raise ValueError(
                f"{self.path} was made as {stored_metadata}, not as {metadata}"
            )

    def _write(self, df: DataFrame, folder: str) -> dict:
        """Write a layer, sorted within partitions to enable data skipping on the first key."""
        path = f"{self.path}/{folder}"
        df.sortWithinPartitions(*self.keys).write.parquet(path, mode="overwrite")
        return {"folder": folder, "bytes": fingerprint(self.spark, path)["bytes"]}

    def _resolve(
        self, layers: Sequence[dict], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Merge the layers into one row per key, keeping tombstones (flagged by ``gone``)."""
        schema = f"{self.schema}, gone boolean"
        layer_dfs = [
            self.spark.read.schema(schema).parquet(f"{self.path}/{layer['folder']}")
            for layer in layers
        ] or [self.spark.createDataFrame([], schema)]
        ranked_dfs = (
            df.withColumn("age", lit(age)) for age, df in enumerate(reversed(layer_dfs))
        )
        union_df = reduce(DataFrame.union, ranked_dfs)
        if keys_df is not None:
            join_condition = [
                union_df[key].eqNullSafe(keys_df[key]) for key in self.keys
            ]
            union_df = union_df.join(keys_df, join_condition, "left_semi")
        if len(layer_dfs) == 1:
            return union_df.drop("age")
        by_key = union_df.groupBy(*self.keys)
        if self.totals:
            aggregates = [
                F.expr(expr).alias(name) for name, expr in self.totals.items()
            ]
            return by_key.agg(*aggregates, lit(False).alias("gone"))
        latest = min_by(struct(*self._columns(), "gone"), "age")
        return by_key.agg(latest.alias("row")).select("row.*")

    def _current(self, merged_df: DataFrame) -> DataFrame:
        return merged_df.filter(~col("gone").eqNullSafe(True)).select(*self._columns())

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _definition(self) -> str:
        return f"{self.path}/{METADATA_FILE}"

    def _version_file(self, version: int) -> str:
        return f"{self.path}/_versions/{version}.json"

    def _state(self, version: int) -> dict:
        text = read_text(self.spark, self._version_file(version))
        return json.loads(text) if text else {"layers": [], "load": "", "note": None}

    def _latest(self) -> dict:
        return self._state(self.version())


def sum_aggregates(*columns: str) -> dict[str, str]:
    """Build a ``totals`` mapping that sums each of the given columns."""
    return {column: f"sum({column})" for column in columns}
