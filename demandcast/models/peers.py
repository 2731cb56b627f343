"""Cluster similar stores into segments and recommend products based on each store's segment."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count_distinct,
    count_if,
    desc,
    explode,
    from_json,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from demandcast.functions.numbers import positive_or_zero
from demandcast.layouts import SERIES_KEY
from demandcast.operators.joins import Lookup, join_lookup, get_shuffle_partitions
from demandcast.operators.ranking import running_totals
from demandcast.operators.series import volume
from demandcast.sources.storage import checkpoint

log = logging.getLogger(__name__)

SEED = 7
MAX_ITERATIONS = 100

# At this many series, a segment's product shares and the global shares have equal weight.
SHRINKAGE_SERIES = 5_000

RANK_BLOCK_SIZE = 10_000


def compute_category_mixes(sales: DataFrame) -> DataFrame:
    """Compute each ``category``'s ``share`` of a store's ``volume``. Expects positive ``qty``."""
    totals = checkpoint(
        sales.groupBy("store_id", "category").agg(volume().alias("qty"))
    )
    store_volumes = totals.groupBy("store_id").agg(volume().alias("volume"))
    share = (col("qty") / col("volume")).alias("share")
    return totals.join(store_volumes, "store_id").select(
        "store_id", "volume", "category", share
    )


def cluster_category_mixes(mixes: DataFrame, n_segments: int) -> DataFrame:
    """Assign each store a ``segment`` by running k-means on the category mixes."""
    mixes = checkpoint(mixes)
    vectors = build_store_vectors(mixes, "category", col("share")).drop("n_axes")
    return mixes.join(_cluster(vectors, n_segments), "store_id")


def build_store_vectors(df: DataFrame, item_col: str, value: Column) -> DataFrame:
    """Build a sparse ``features`` vector per store, with ``n_axes`` active entries.

    Each distinct item, including null, gets its own dimension. Expects one row per store and item.
    """
    keyed = df.select("store_id", struct(item_col).alias("item"), value.alias("value"))
    item_index = checkpoint(
        running_totals(keyed.select("item").distinct(), [], ["item"], axis=lit(1))
    )
    entry = struct((col("axis") - 1).alias("index"), "value")
    stores = (
        Lookup.of_stored(item_index, "item")
        .attach_to(keyed, spread=["store_id"])
        .groupBy("store_id")
        .agg(F.max("axis_total"), sort_array(collect_list(entry)))
        .toDF("store_id", "size", "entries")
    )
    # Spark has no function to construct a sparse vector, so round-trip its fields through JSON.
    fields = struct(
        lit(0).alias("type"),
        "size",
        col("entries.index").alias("indices"),
        col("entries.value").alias("values"),
    )
    parsed = from_json(
        to_json(struct(fields.alias("v"))), StructType().add("v", VectorUDT())
    )
    n_axes = F.size("entries").cast("long").alias("n_axes")
    return stores.select("store_id", n_axes, parsed["v"].alias("features"))


def compute_centroids(segmented: DataFrame) -> DataFrame:
    """Compute each segment's ``n_stores`` and its unweighted ``mean_share`` per category."""
    segment_sizes = segmented.groupBy("segment").agg(
        count_distinct("store_id").alias("n_stores")
    )
    return (
        segmented.groupBy("segment", "category")
        .agg(F.sum("share").alias("total"))
        .join(segment_sizes, "segment")
        .withColumn("mean_share", col("total") / col("n_stores"))
        .drop("total")
    )


def compute_centroid_distances(segmented: DataFrame, centroids: DataFrame) -> DataFrame:
    """Compute each store's Euclidean ``distance`` from its segment's centroid.

    A store has rows only for the categories it sells. The missing categories contribute the
    centroid's squared norm minus its squared components in the categories the store does sell.
    """
    join_key = struct("segment", "category")
    mean_share = col("mean_share")
    # One row per segment, so this is safe to broadcast.
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(mean_share**2).alias("length"), F.count("*").alias("axes")
    )
    stores = (
        join_lookup(
            segmented.withColumn("cell", join_key),
            centroids.select(join_key.alias("cell"), mean_share),
            "cell",
            spread=["store_id"],
        )
        .groupBy("store_id", "segment")
        .agg(
            F.max("volume").alias("volume"),
            F.sum((col("share") - mean_share) ** 2).alias("on_own_axes"),
            F.sum(mean_share**2).alias("covered"),
            F.count("*").alias("own_axes"),
        )
    )
    missing_sum_sq = when(col("own_axes") < col("axes"), col("length") - col("covered"))
    distance = sqrt(col("on_own_axes") + positive_or_zero(missing_sum_sq))
    return stores.join(broadcast(squared_norms), "segment").select(
        "store_id", "volume", "segment", distance.alias("distance")
    )


def new_series_candidates(
    series: DataFrame, count: int = 10, groups: int = 8
) -> DataFrame:
    """Recommend the top ``count`` products each store does not sell, by popularity among its peers.

    Stores are clustered by assortment. A product's ``score`` is its share of the segment's series,
    shrunk towards its share of all series. For a store that sells k products, the best candidates
    are within its segment's top k + ``count``, so the result is exact without a cross join of
    stores and products.
    """
    series = series.select(*SERIES_KEY)
    assortments = build_store_vectors(series, "product_id", lit(1.0)).withColumnRenamed(
        "features", "sold"
    )
    unit_vectors = Normalizer(inputCol="sold", outputCol="features").transform(
        assortments
    )
    stores = _cluster(unit_vectors.drop("sold"), groups)

    segmented = join_lookup(series, stores.select("store_id", "segment"), "store_id")
    join_key = struct("segment", "position").alias("place")
    rankings = _rank_products(segmented, groups).select(join_key, "product_id", "score")
    positions = _explode_rank_positions(stores, col("n_axes") + count).select(
        "store_id", join_key
    )
    store_window = Window.partitionBy("store_id").orderBy("place.position")
    return (
        join_lookup(positions, rankings, "place", "inner", spread=["store_id"])
        .join(series, list(SERIES_KEY), "left_anti")
        .select(
            "store_id",
            row_number().over(store_window).alias("rank"),
            "product_id",
            "score",
        )
        .filter(col("rank") <= count)
    )


def _explode_rank_positions(stores: DataFrame, max_rank: Column) -> DataFrame:
    """Generate a row per store and ``position`` up to ``max_rank``, in blocks to limit skew."""
    block_start = explode(sequence(lit(1), max_rank, lit(RANK_BLOCK_SIZE)))
    block_end = least(col("first") + RANK_BLOCK_SIZE - 1, max_rank)
    blocks = stores.withColumn("first", block_start)
    blocks = blocks.repartition(get_shuffle_partitions(blocks), "store_id", "first")
    return blocks.withColumn("position", explode(sequence("first", block_end)))


def _rank_products(segmented: DataFrame, groups: int) -> DataFrame:
    """Compute every product's ``score`` and rank ``position`` in every segment."""
    segment_counts = [count_if(col("segment") == group) for group in range(groups)]
    products = checkpoint(
        segmented.groupBy("product_id").agg(
            F.count("*").alias("overall"), array(*segment_counts).alias("per_group")
        )
    )
    sizes = products.agg(
        *(F.sum(col("per_group")[group]) for group in range(groups))
    ).first()
    sizes = [size or 0 for size in sizes]
    prior = SHRINKAGE_SERIES * col("overall") / sum(sizes)
    score = (col("stores") + prior) / (lit(sizes)[col("segment")] + SHRINKAGE_SERIES)
    scores = products.select(
        "*", posexplode("per_group").alias("segment", "stores")
    ).select("segment", "product_id", score.alias("score"))
    return running_totals(
        scores, ["segment"], [desc("score"), "product_id"], position=lit(1)
    )


def _cluster(vectors: DataFrame, n_segments: int) -> DataFrame:
    """Run k-means and replace ``features`` with a ``segment`` id less than ``n_segments``."""
    # Seeded initialisation samples rows by position, so sort to make it independent of input order.
    vectors = checkpoint(vectors.sortWithinPartitions("store_id"))
    if n_segments < 2 or vectors.isEmpty():
        return vectors.withColumn("segment", lit(0)).drop("features")
    k_means = KMeans(
        k=n_segments, seed=SEED, maxIter=MAX_ITERATIONS, predictionCol="segment"
    )
    model = k_means.fit(vectors)
    if model.summary.numIter >= MAX_ITERATIONS:
        log.warning(
            "The segments were still moving after %d iterations", MAX_ITERATIONS
        )
    return model.transform(vectors).drop("features")
