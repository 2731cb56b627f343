"""Per-series aggregations: histories, volumes and rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit, row_number, when

from demandcast.functions.history import collect_history
from demandcast.layouts import SERIES_KEY
from demandcast.operators.ranking import running_totals
from demandcast.sources.storage import checkpoint

# Maximum number of top series to rank in a single task.
SHORT_LIST = 5_000

# Cumulative volume share thresholds for class A, and for classes A and B combined.
A_SHARE, B_SHARE = 0.80, 0.95


def aggregate_per_series(panel: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate a weekly panel to one row per series.

    The panel is repartitioned first. Its rows are already aggregated and each series is spread
    across partitions, so a partial aggregation before the shuffle would have nothing to combine.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return panel.repartition(*SERIES_KEY).groupBy(*SERIES_KEY).agg(*agg_exprs)


def collect_histories(
    panel: DataFrame, condition: Column | None = None, **aggregates: Column
) -> DataFrame:
    """Collect each series' rows matching ``condition`` into ``history``, which may be empty."""
    return aggregate_per_series(panel, history=collect_history(condition), **aggregates)


def volume(condition: Column | None = None) -> Column:
    """Sum the signed ``qty`` of rows matching ``condition``. Returns null if no rows match."""
    return F.sum("qty" if condition is None else when(condition, col("qty")))


def series_volume(df: DataFrame) -> DataFrame:
    """Return each series' net quantity as ``volume``, from sale lines or a rollup."""
    return (
        df.dropna(subset=SERIES_KEY).groupBy(*SERIES_KEY).agg(volume().alias("volume"))
    )


def top_series(series: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` series by ``volume``, with their ``rank``.

    Ties are broken by ids in ascending string order, and null volumes are excluded. For a small
    ``count``, each partition keeps its top rows and one task ranks them. Larger counts use
    distributed ranking.
    """
    candidates = series.filter(col("volume").isNotNull())
    order = _volume_desc_order()
    if count <= SHORT_LIST:
        top_n = candidates.orderBy(*order).limit(count)
        return top_n.withColumn("rank", row_number().over(Window.orderBy(*order)))
    ranked = running_totals(checkpoint(candidates), [], order, rank=lit(1))
    return ranked.filter(col("rank") <= count).select(
        *series.columns, col("rank").cast("int")
    )


def abc_classes(volumes: DataFrame) -> DataFrame:
    """Rank positive-volume series and assign ABC classes by the preceding cumulative share."""
    ranked = running_totals(
        # Checkpoint so floating-point differences in recomputed sums cannot change the sort order.
        checkpoint(volumes.filter(col("volume") > 0)),
        by=[],
        order=_volume_desc_order(),
        rank=lit(1),
        covered=col("volume"),
    )
    preceding_share = (col("covered") - col("volume")) / col("covered_total")
    abc_class = (
        when(preceding_share < A_SHARE, "A")
        .when(preceding_share < B_SHARE, "B")
        .otherwise("C")
    )
    return ranked.select(
        *SERIES_KEY,
        "volume",
        "rank",
        (col("covered") / col("covered_total")).alias("cum_share"),
        abc_class.alias("abc"),
    )


def top_products_per_store(volumes: DataFrame, count: int) -> DataFrame:
    """Return each store's top ``count`` products by volume, with their share of the store total.

    Only positive volumes are included. Totals are aggregated separately from the ranking so Spark
    can apply the rank limit before the shuffle, avoiding skew from stores with many products.
    """
    positive_volumes = volumes.filter(col("volume") > 0)
    store_window = Window.partitionBy("store_id").orderBy(desc("volume"), "product_id")
    top_n = positive_volumes.withColumn("rank", row_number().over(store_window)).filter(
        col("rank") <= count
    )
    store_totals = positive_volumes.groupBy("store_id").agg(
        F.sum("volume").alias("total")
    )
    share = col("volume") / col("total")
    return top_n.join(store_totals, "store_id").select(
        "store_id", "rank", "product_id", "volume", share.alias("share")
    )


def _volume_desc_order() -> list[Column]:
    return [desc("volume"), *map(asc, SERIES_KEY)]
