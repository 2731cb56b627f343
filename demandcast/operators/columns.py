"""Helpers for mapping source columns to canonical names and reshaping DataFrames."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, sequence, struct

from demandcast.functions.dates import week_array

ColumnCandidates = Mapping[str, Sequence[str]]


def find_column(df: DataFrame, candidates: Sequence[str]) -> str | None:
    """Return the actual column name for the first candidate that matches, ignoring case."""
    name_map = {column.lower(): column for column in df.columns}
    return next(
        (name_map[name.lower()] for name in candidates if name.lower() in name_map),
        None,
    )


def resolve_columns(
    df: DataFrame, required: ColumnCandidates, optional: ColumnCandidates | None = None
) -> list[Column]:
    """Resolve each target name to its first matching candidate column.

    Missing optional columns become null string columns to keep the output schema consistent.
    """
    resolved = []
    for target, candidates in {**required, **(optional or {})}.items():
        source = find_column(df, candidates)
        if source is None and target in required:
            raise ValueError(
                f"No column for {target}: none of {candidates} is in {df.columns}"
            )
        resolved.append(
            (col(source) if source else lit(None).cast("string")).alias(target)
        )
    return resolved


def rename_aliases(df: DataFrame, aliases: ColumnCandidates) -> DataFrame:
    """Rename columns to their canonical names, ignoring case. Raise if several map to one name."""
    renames = {}
    for target, names in aliases.items():
        matches = [column for column in df.columns if column.lower() in names]
        if len(matches) > 1:
            raise ValueError(f"Columns {matches} all mean {target}; keep only one")
        renames.update(dict.fromkeys(matches, target))
    return df.withColumnsRenamed(renames)


def evaluate_once(*columns: Column) -> Column:
    """Wrap named columns in a single-row generator so filters do not recompute costly expressions.

    Catalyst inlines a projected expression into every filter that references it, evaluating it
    several times per row. A generator blocks this predicate pushdown.
    """
    return inline(array(struct(*columns)))


def stack(label_col: str, cases: Mapping[Any, Mapping[str, Column]]) -> Column:
    """Generate one row per case, with its key in ``label_col`` followed by its columns.

    Unlike ``unpivot``, this preserves partitioning, so grouping by series needs no extra shuffle.
    """
    structs = [
        struct(
            lit(case).alias(label_col),
            *(value.alias(name) for name, value in columns.items()),
        )
        for case, columns in cases.items()
    ]
    return inline(array(*structs))


def stack_forecasts(forecasts: Mapping[str, Column]) -> Column:
    """Unpivot one prediction column per model into ``model, yhat`` rows."""
    return stack("model", {model: {"yhat": yhat} for model, yhat in forecasts.items()})


def expand_horizon(df: DataFrame, horizon: Sequence[date]) -> DataFrame:
    """Explode each row into one row per ``week`` of the horizon."""
    return df.withColumn("week", explode(week_array(horizon)))


def expand_steps(df: DataFrame, steps: int) -> DataFrame:
    """Explode each row into one row per ``step`` from 1 to ``steps``."""
    if steps < 1:
        raise ValueError(f"A forecast needs at least one step, got {steps}")
    return df.withColumn("step", explode(sequence(lit(1), lit(steps))))
