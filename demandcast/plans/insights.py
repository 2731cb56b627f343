"""Jobs that profile sales volume and demand patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from demandcast.layouts import SERIES_KEY
from demandcast.models.trend import MIN_OBSERVATIONS
from demandcast.operators import patterns, pooling, profiling, series
from demandcast.operators.rollup import rollup_weekly
from demandcast.operators.splits import TRAIN
from demandcast.plans import inputs
from demandcast.plans.inputs import TOP_N, YEAR
from demandcast.weeks import calendar_year


def category_weekly_demand(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Aggregate weekly demand by store category and product category."""
    panel = rollup_weekly(inputs.sale_lines(spark, data_dir, calendar_year(year)))
    return profiling.category_demand(inputs.join_categories(panel, data_dir))


def top_series(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    top_n: int = TOP_N,
    min_obs: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """List the top series by training volume and flag those with enough observations to fit."""
    volumes = series.aggregate_per_series(
        inputs.labelled_panel(spark, data_dir, year),
        volume=series.volume(col("split") == TRAIN),
        n_rows=F.count("*"),
    )
    eligible = (col("n_rows") >= min_obs).alias("eligible")
    return series.top_series(volumes, top_n).select(
        "rank", *SERIES_KEY, "volume", "n_rows", eligible
    )


def abc_classes(spark: SparkSession, data_dir: str, *, year: int = YEAR) -> DataFrame:
    """Rank series and assign ABC classes by cumulative volume share, to prioritise modelling."""
    observations = inputs.load_observations(spark, data_dir, calendar_year(year))
    return series.abc_classes(series.series_volume(observations))


def top_products_per_store(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, count: int = 10
) -> DataFrame:
    """List each store's best-selling products of the year with their share of its volume."""
    transactions = inputs.sale_lines(spark, data_dir, calendar_year(year))
    return series.top_products_per_store(series.series_volume(transactions), count)


def series_turnover(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Count new, continuing, reactivated and last-seen series per week."""
    return patterns.series_turnover(inputs.load_panel(spark, data_dir, year))


def demand_pattern_classes(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Classify each series as smooth, erratic, intermittent or lumpy to guide model selection."""
    return patterns.classify_demand_patterns(inputs.load_panel(spark, data_dir, year))


def demand_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    threshold: float = patterns.SPIKE_Z_THRESHOLD,
) -> DataFrame:
    """Flag outlier weeks in each series, such as those caused by bulk orders."""
    return patterns.demand_spikes(
        inputs.load_panel(spark, data_dir, year), threshold=threshold
    )


def week_effect_decomposition(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, iterations: int = 10
) -> DataFrame:
    """Estimate a shared effect per week, controlling for the levels of that week's active series."""
    return pooling.fit_week_effects(
        inputs.load_panel(spark, data_dir, year), iterations
    )
