"""Series turnover, demand pattern classification and spike detection for a weekly panel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    size,
    sort_array,
    transform,
    try_divide,
    var_pop,
    when,
)

from demandcast.functions.dates import weeks_between
from demandcast.functions.history import median_of_sorted
from demandcast.functions.numbers import fallback
from demandcast.layouts import SERIES_KEY
from demandcast.operators.features import series_window
from demandcast.operators.series import collect_histories, aggregate_per_series, volume

# Class thresholds from Syntetos, Boylan and Croston, "On the categorization of demand patterns".
MAX_REGULAR_GAP = 1.32
MAX_STEADY_CV2 = 0.49

# The modified z-score of Iglewicz and Hoaglin, "How to Detect and Handle Outliers".
MAD_TO_Z = 0.6745
SPIKE_Z_THRESHOLD = 3.5


def series_turnover(panel: DataFrame) -> DataFrame:
    """Count the series that are new, continuing, returning or last seen in each week."""
    gap = col("gap")
    window_cols = {
        "gap": weeks_between(lag("week").over(series_window()), col("week")),
        "is_last": lead("week").over(series_window()).isNull(),
    }
    return (
        panel.withColumns(window_cols)
        .groupBy("week")
        .agg(
            count("*").alias("n_active"),
            count_if(gap.isNull()).alias("n_new"),
            count_if(gap == 1).alias("n_continuing"),
            count_if(gap > 1).alias("n_returning"),
            count_if("is_last").alias("n_last"),
            fallback(volume(gap.isNull())).alias("new_qty"),
        )
    )


def classify_demand_patterns(panel: DataFrame) -> DataFrame:
    """Classify each series by the average interval and variability of its positive demand."""
    n_intervals = count("*") - 1
    squared_cv = var_pop("qty") / avg("qty") / avg("qty")
    series = aggregate_per_series(
        panel.filter(col("qty") > 0),
        n_weeks=count("*"),
        mean_gap=try_divide(weeks_between(F.min("week"), F.max("week")), n_intervals),
        cv2=when(F.min("qty") < F.max("qty"), squared_cv).when(n_intervals > 0, 0.0),
    )
    is_regular = F.round("mean_gap", 9) < MAX_REGULAR_GAP
    is_steady = F.round("cv2", 9) < MAX_STEADY_CV2
    pattern = (
        when(col("n_weeks") == 1, "single")
        .when(is_regular, when(is_steady, "smooth").otherwise("erratic"))
        .otherwise(when(is_steady, "intermittent").otherwise("lumpy"))
    )
    return series.withColumn("pattern", pattern)


def demand_spikes(
    panel: DataFrame, min_rows: int = 8, threshold: float = SPIKE_Z_THRESHOLD
) -> DataFrame:
    """Return the rows whose absolute modified z-score within their series exceeds ``threshold``.

    Uses the median and median absolute deviation (MAD), which are robust to outliers, unlike the
    mean and variance. Series with fewer than ``min_rows`` rows or a MAD of zero are skipped.
    """
    quantities = col("history")["qty"]
    median = col("median_qty")
    deviations = transform(quantities, lambda qty: F.abs(qty - median))
    return (
        collect_histories(panel)
        .filter(size("history") >= min_rows)
        .withColumn("sorted", sort_array(quantities))
        .withColumn("median_qty", median_of_sorted(col("sorted")))
        .withColumn("sorted", sort_array(deviations))
        .select(
            *SERIES_KEY,
            inline("history"),
            median,
            median_of_sorted(col("sorted")).alias("mad")
        )
        .withColumn("score", try_divide(MAD_TO_Z * (col("qty") - median), col("mad")))
        .filter(F.abs("score") > threshold)
    )
