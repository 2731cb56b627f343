"""Backtests of the baselines. Each returns rows with the actual ``qty`` and predicted ``yhat``.

They intentionally differ in which data a prediction may use and whether it is clipped at zero;
see each function's docstring.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    try_divide,
    weekofyear,
    when,
)

from demandcast.functions.dates import shift_weeks, is_in_period
from demandcast.functions.history import recent_mean
from demandcast.functions.numbers import fallback, positive_or_zero
from demandcast.layouts import SERIES_KEY
from demandcast.operators.columns import expand_steps, stack, stack_forecasts
from demandcast.operators.features import series_window, lagged, rolling_mean
from demandcast.operators.series import collect_histories, volume
from demandcast.operators.splits import HOLDOUT_SPLITS, VAL4, VAL8, VALIDATION_WEEKS
from demandcast.weeks import Period, iso_weeks, weeks_ending_at

# The row-based baselines, in tie-breaking order.
ROW_BASELINE_MODELS = ("ma4", "ma8", "lastweek", "seasonal4")

NAIVE_SEASONAL = "naive_seasonal"


def baseline_predictions(
    split_panel: DataFrame, include_current: bool = True
) -> DataFrame:
    """Predict each holdout row with every row-based baseline, unclipped and 0 without history.

    With ``include_current`` the moving averages include the row being predicted, which leaks the
    target and understates their error. Without it, no prediction depends on its own row.
    """
    holdout = _add_row_baselines(split_panel, include_current)
    forecasts = stack_forecasts({model: col(model) for model in ROW_BASELINE_MODELS})
    return holdout.select(*SERIES_KEY, "week", "split", "qty", forecasts)


def best_baseline_per_series(split_panel: DataFrame) -> DataFrame:
    """Select the baseline with the lowest ``val8`` error per series, with both holdout errors."""

    def sum_abs_error(model: str, split: str) -> Column:
        return F.sum(when(col("split") == split, F.abs(col("qty") - col(model))))

    candidates = [
        struct(
            F.round(sum_abs_error(model, VAL8), 6).alias("compared"),
            lit(precedence).alias("precedence"),
            lit(model).alias("model"),
            sum_abs_error(model, VAL8).alias("val8_error"),
            sum_abs_error(model, VAL4).alias("val4_error"),
        )
        for precedence, model in enumerate(ROW_BASELINE_MODELS)
    ]
    return (
        _add_row_baselines(split_panel, include_current=False)
        .groupBy(*SERIES_KEY)
        .agg(
            least(*candidates).alias("best"),
            bool_or(col("split") == VAL8).alias("judged"),
        )
        .filter("judged")
        .select(*SERIES_KEY, "best.model", "best.val8_error", "best.val4_error")
    )


def _add_row_baselines(split_panel: DataFrame, include_current: bool) -> DataFrame:
    baselines = {
        "ma4": rolling_mean(4, include_current),
        "ma8": rolling_mean(8, include_current),
        "lastweek": lagged(1),
        "seasonal4": lagged(4),
    }
    predicted = split_panel.withColumns(
        {name: fallback(yhat) for name, yhat in baselines.items()}
    )
    return predicted.filter(col("split").isin(*HOLDOUT_SPLITS))


def fixed_origin_models(windows: Sequence[int]) -> list[str]:
    """Return the model names produced by :func:`fixed_origin_predictions`."""
    return [*(f"mean_last_{weeks}" for weeks in windows), NAIVE_SEASONAL]


def fixed_origin_period(
    year: int, windows: Sequence[int], validation: Sequence[int] = VALIDATION_WEEKS
) -> Period:
    """Return the date range read by :func:`fixed_origin_predictions`."""
    first_val_week, last_val_week = validation
    if not 1 < first_val_week <= last_val_week or min(windows, default=0) < 1:
        raise ValueError(
            f"Cannot score the weeks {validation} with the windows {windows}"
        )
    return iso_weeks(year, first_val_week - max(windows), last_val_week)


def fixed_origin_predictions(
    transactions: DataFrame,
    year: int,
    windows: Sequence[int] = (4, 8),
    validation: Sequence[int] = VALIDATION_WEEKS,
) -> DataFrame:
    """Predict weekly totals for the ``validation`` range of ISO weeks from the preceding weeks.

    ``mean_last_<n>`` is the mean of the non-null totals in the last n training weeks, or 0 if
    missing or negative. ``naive_seasonal`` needs the same week number from the training weeks,
    which never include it, so it predicts 0 and serves as a zero-forecast benchmark.

    The few weeks involved are pivoted to columns, so the transactions are shuffled only once.
    """
    period = fixed_origin_period(year, windows, validation)
    train_weeks = range(period.first.isocalendar().week, validation[0])
    val_weeks = range(validation[0], validation[1] + 1)
    weekly_totals = (
        transactions.filter(is_in_period(col("day"), period))
        .withColumn("iso_week", weekofyear("day"))
        .groupBy(*SERIES_KEY)
        .agg(
            *(
                volume(col("iso_week") == n).alias(f"week{n}")
                for n in (*train_weeks, *val_weeks)
            )
        )
    )

    def trailing_mean(weeks: int) -> Column:
        week_cols = [col(f"week{n}") for n in train_weeks[-weeks:]]
        n_observed = sum(week.isNotNull().cast("int") for week in week_cols)
        return positive_or_zero(try_divide(sum(map(fallback, week_cols)), n_observed))

    models = dict(
        zip(fixed_origin_models(windows), [*map(trailing_mean, windows), lit(0.0)])
    )
    actuals = stack("iso_week", {n: {"qty": col(f"week{n}")} for n in val_weeks})
    return (
        weekly_totals.withColumns(models)
        .select(*SERIES_KEY, *models, actuals)
        .filter(col("qty").isNotNull())
        .select(
            *SERIES_KEY,
            "iso_week",
            "qty",
            stack_forecasts({name: col(name) for name in models}),
        )
    )


def rolling_origin_predictions(
    panel: DataFrame, cutoffs: Sequence[date], steps: int = 4
) -> DataFrame:
    """Predict the rows 1 to ``steps`` weeks after each cutoff from the level at that cutoff.

    The level is the mean of the latest 1, 4 or 8 rows, or 0 if missing or negative. A series has
    at most one row per week, so its latest row as of a cutoff is among the ``steps`` rows before
    the target row, and a single pass over the panel covers all cutoffs.
    """
    models = {"lastweek": col("qty"), "ma4": rolling_mean(4), "ma8": rolling_mean(8)}
    state = struct("week", *(level.alias(model) for model, level in models.items()))
    state_lags = {
        f"back{lag}": F.lag("state", lag).over(series_window())
        for lag in range(1, steps + 1)
    }
    cutoff_state = coalesce(
        *(when(col(name)["week"] <= col("cutoff"), col(name)) for name in state_lags)
    )
    forecasts = {model: positive_or_zero(col("levels")[model]) for model in models}
    return (
        expand_steps(panel.withColumn("state", state).withColumns(state_lags), steps)
        .withColumn("cutoff", shift_weeks(col("week"), -col("step")))
        .filter(col("cutoff").isin(list(cutoffs)))
        .withColumn("levels", cutoff_state)
        .select(
            *SERIES_KEY, "week", "cutoff", "step", "qty", stack_forecasts(forecasts)
        )
    )


def zero_filled_predictions(
    panel: DataFrame, cutoff: date, horizon: Sequence[date]
) -> DataFrame:
    """Predict the horizon on two bases: ``observed`` rows only, and zero-filled ``all_weeks``.

    ``ma4`` averages the latest four rows and ``calendar4`` the last four calendar weeks, including
    those without sales. Both are 0 if missing or negative. ``qty`` is null for unscored rows.
    """
    week = col("week")
    series = collect_histories(
        panel,
        week <= cutoff,
        recent=volume(week.isin(weeks_ending_at(cutoff, 4))),
        actuals=array(*(volume(week == target_week) for target_week in horizon)),
    )
    forecasts = {
        "ma4": positive_or_zero(recent_mean(col("history"), 4)),
        "calendar4": positive_or_zero(col("recent") / 4),
    }
    bases = {
        "observed": {"qty": col("actual")},
        "all_weeks": {"qty": fallback(col("actual"))},
    }
    return (
        series.select(*SERIES_KEY, "actuals", stack_forecasts(forecasts))
        .withColumn("actual", explode("actuals"))
        .select(*SERIES_KEY, "model", "yhat", stack("basis", bases))
    )
