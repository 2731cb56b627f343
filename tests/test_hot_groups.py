"""Test the skew-handling operators against Spark's built-in single-task windows and aggregates."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    floor,
    lit,
    percentile,
    spark_partition_id,
)

from demandcast.operators import joins, ranking, series
from tests.compare import assert_same_rows

SCHEMA = "store_id string, product_id string, qty double"


@pytest.fixture(params=[9, 3000], ids=["a row per slice", "many rows per slice"])
def sales(request, frame, as_on_a_cluster):
    """Build skewed sales with many tied quantities and two thirds of the rows on one product."""
    rng = random.Random(3)
    products = ["hot"] * 8 + ["a", "b", "", None]
    stores = [f"s{n}" for n in range(request.param)]
    rows = [
        (store, rng.choice(products), rng.randrange(-4, 40) / 4) for store in stores
    ]
    return frame(rows, SCHEMA)


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toPandas()["task"]
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("by", [[], ["product_id"]])
def test_running_totals(sales, by):
    order = [desc("qty"), "store_id"]
    window = Window.partitionBy(*by)
    expected = sales.withColumns(
        {
            "sold": F.sum("qty").over(window.orderBy(*order)),
            "sold_total": F.sum("qty").over(window),
        }
    )
    assert_same_rows(
        ranking.running_totals(sales, by, order, sold=col("qty")), expected
    )


def test_sliding_mean(sales):
    window = Window.partitionBy("product_id").orderBy("store_id").rowsBetween(-3, 0)
    expected = sales.withColumn("qty", avg("qty").over(window))
    assert_same_rows(
        ranking.sliding_mean(sales, ["product_id"], ["store_id"], "qty", 4), expected
    )


def test_exact_percentiles(sales):
    quantiles = {"lowest": 0.0, "p10": 0.1, "p50": 0.5, "p97": 0.97, "highest": 1.0}
    expected = sales.groupBy("product_id").agg(
        count("qty").alias("n_values"),
        *(
            percentile("qty", quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )
    assert_same_rows(
        ranking.exact_percentiles(sales, ["product_id"], "qty", quantiles), expected
    )


def test_distributed_top_series_matches_single_task_result(sales, monkeypatch):
    volumes = sales.withColumnRenamed("qty", "volume")
    single_task_result = series.top_series(volumes, 1000)
    monkeypatch.setattr(series, "SHORT_LIST", 10)
    assert_same_rows(series.top_series(volumes, 1000), single_task_result)


@pytest.fixture
def one_product(frame):
    return frame([(f"s{n}", "hot", 1.0) for n in range(2000)], SCHEMA)


def test_ranking_distributes_single_group_across_partitions(
    one_product, as_on_a_cluster
):
    ranked = ranking.running_totals(
        one_product, ["product_id"], ["store_id"], rank=lit(1)
    )
    assert max_partition_share(ranked) < 0.3


def test_large_lookup_join_distributes_skewed_key(one_product, frame, as_on_a_cluster):
    lookup = frame([("hot", "beer")], "product_id string, category string")
    joined = joins.join_lookup(one_product, lookup, "product_id")
    assert_same_rows(joined.select(*one_product.columns), one_product)
    assert max_partition_share(joined) < 0.4


def test_only_skewed_keys_are_selected_for_salting(frame):
    sales = frame(
        [(f"s{n}", "hot" if n % 2 else f"p{n}", 1.0) for n in range(2000)], SCHEMA
    )
    assert joins._find_skewed_keys(sales, "product_id").collect() == [("hot", 16)]


def test_aqe_splits_partitions_still_skewed_after_salting(
    spark, as_on_a_cluster, configure, capsys
):
    configure("spark.sql.shuffle.partitions", "64")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "2k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    skewed_key_cols = dict.fromkeys(
        ["store_id", "product_id"], floor(col("id") / 39_000)
    )
    sales = spark.range(40_000, numPartitions=8).withColumns(skewed_key_cols)
    joined = joins.join_lookup(
        sales, spark.range(2).toDF("product_id"), "product_id", "inner"
    )
    assert len(joined.collect()) == 40_000
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


def test_lookup_is_broadcast_only_within_size_threshold(frame, configure):
    configure(joins.BROADCAST_BYTES_CONF, "1000")
    small_df, large_df = (
        frame([("a", "x" * n)], "id string, label string") for n in (10, 1000)
    )
    assert joins.Lookup.measure(small_df, "id").small
    assert not joins.Lookup.measure(large_df, "id").small


def test_assortment_grid_is_complete_and_evenly_partitioned(frame):
    stores = [str(n) for n in range(200)]
    products = [str(n) for n in range(60)]
    grid = joins.assortment_grid(
        frame(zip(stores), "store_id string"), frame(zip(products), "product_id string")
    )
    assert sorted(grid.collect()) == sorted((s, p) for s in stores for p in products)
    assert max_partition_share(grid) < 0.3
