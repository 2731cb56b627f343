"""Overrides and versioning for published forecasts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, when

from demandcast.functions.numbers import to_units
from demandcast.layouts import SERIES_KEY, QUANTITY_COLUMNS
from demandcast.operators.submission import in_horizon, normalise_forecast


def latest_plan(entries: DataFrame, horizon: Sequence[date]) -> DataFrame:
    """Return the latest valid planner entry by ``entry_id`` per series and week, as ``yhat``."""
    valid_entries = in_horizon(
        normalise_forecast(entries, QUANTITY_COLUMNS, ["entry_id"]), horizon
    )
    return valid_entries.groupBy(*SERIES_KEY, "week").agg(
        max_by("yhat", "entry_id").alias("yhat")
    )


def apply_overrides(base: DataFrame, plan: DataFrame) -> DataFrame:
    """Upsert the plan, in whole units, into the base forecast and mark changes in ``source``."""
    in_plan = col("yhat").isNotNull()
    in_base = col("source").isNotNull()
    qty = when(in_plan, to_units(col("yhat"))).otherwise(col("qty"))
    source = (
        when(~in_plan, col("source")).when(in_base, "updated").otherwise("inserted")
    )
    joined = base.join(plan, [*SERIES_KEY, "week"], "full")
    return joined.select(*SERIES_KEY, "week", qty.alias("qty"), source.alias("source"))


def compare_forecast_versions(first: DataFrame, latest: DataFrame) -> DataFrame:
    """Compare each series' ``level`` in whole units across two versions, adding an ``action``."""
    old_qty = col("old_qty")
    new_qty = col("new_qty")
    action = (
        when(old_qty.isNull(), "inserted")
        .when(old_qty != new_qty, "updated")
        .otherwise("unchanged")
    )
    old_df, new_df = (
        levels.select(*SERIES_KEY, to_units(col("level")).alias(name))
        for name, levels in (("old_qty", first), ("new_qty", latest))
    )
    return new_df.join(old_df, list(SERIES_KEY), "left").select(
        *SERIES_KEY, old_qty, new_qty, action.alias("action")
    )


def restore_first_version(comparison: DataFrame) -> DataFrame:
    """Roll back the output of :func:`compare_forecast_versions` to the first version."""
    published = comparison.filter(col("old_qty").isNotNull())
    return published.withColumns(
        {"new_qty": col("old_qty"), "action": lit("unchanged")}
    )
