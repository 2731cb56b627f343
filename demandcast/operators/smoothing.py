"""Per-series exponential smoothing, computed in the JVM with higher-order array functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    inline,
    lit,
    size,
    struct,
    transform,
    zip_with,
)

from demandcast.functions.dates import weeks_between
from demandcast.functions.history import array_tail
from demandcast.functions.numbers import ZERO_TOLERANCE, positive_or_zero, snap_to_zero
from demandcast.layouts import SERIES_KEY
from demandcast.operators.series import collect_histories

ALPHAS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def exponential_smoothing(
    panel: DataFrame, alphas: Sequence[float] = ALPHAS
) -> DataFrame:
    """Return each series' final level as ``yhat``, using the alpha with the lowest one-step SSE.

    Ties within floating-point tolerance are broken by the smallest alpha.
    """
    quantities = col("quantities")

    def evaluate_alpha(alpha: Column) -> Column:
        def make_state(level: Column, sse: Column) -> Column:
            return struct(alpha.alias("alpha"), level.alias("level"), sse.alias("sse"))

        def update_state(acc: Column, qty: Column) -> Column:
            error = qty - acc.level
            return make_state(acc.level + alpha * error, acc.sse + error * error)

        return aggregate(
            array_tail(quantities), make_state(quantities[0], lit(0.0)), update_state
        )

    min_sse = array_min("trials.sse")
    best_trials = F.filter(
        "trials", lambda trial: trial.sse - min_sse <= ZERO_TOLERANCE * (1 + min_sse)
    )
    return (
        collect_histories(panel)
        .select(*SERIES_KEY, col("history")["qty"].alias("quantities"))
        .withColumn(
            "trials", transform(lit(sorted(map(float, alphas))), evaluate_alpha)
        )
        .withColumn("n_rows", size(quantities).cast("long"))
        .select(*SERIES_KEY, "n_rows", inline(F.slice(best_trials, 1, 1)))
        .withColumn("yhat", snap_to_zero(positive_or_zero(col("level"))))
        .drop("level")
    )


def intermittent_demand(panel: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Forecast weekly units with Croston's method for series with at least two positive weeks.

    Demand sizes and inter-demand intervals are smoothed separately, and ``yhat`` is their ratio.
    """

    def smooth(values: Column) -> Column:
        return aggregate(
            values, values[0], lambda level, value: level + alpha * (value - level)
        )

    weeks = col("history")["week"]
    intervals = zip_with(
        F.slice(weeks, 1, size(weeks) - 1), array_tail(weeks), weeks_between
    )
    return (
        collect_histories(panel.filter(col("qty") > 0))
        .filter(size("history") >= 2)
        .withColumn("gaps", intervals)
        .select(
            *SERIES_KEY,
            size("history").cast("long").alias("n_demands"),
            smooth(col("history")["qty"]).alias("demand_size"),
            smooth(col("gaps")).alias("demand_gap"),
        )
        .withColumn("yhat", col("demand_size") / col("demand_gap"))
    )
