"""Test the pooled models for holdout accuracy, agreement with brute force, and data leakage."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql.functions import col, lit, when

from demandcast.models import demand, lag_regression, peers, sale_probability
from demandcast.models.regression import ConstantModel, save_and_load
from demandcast.plans import learning
from demandcast.statements import load_statement
from demandcast.weeks import backtest_window, weeks_ending_at
from tests.compare import assert_same_rows, run_sql
from tests.files import read_csv, read_json, read_parquet

KEY = ["store_id", "product_id"]
CUTOFF, DECEMBER = backtest_window(2022)


def table(name, data_dir):
    return run_sql(load_statement(name), data_dir).to_pandas()


def test_lag_weights_match_least_squares(spark, data_dir, tmp_path):
    panel = table("weekly_panel", data_dir).sort_values("week").assign(intercept=1.0)
    lags = {f"lag{lag}": panel.groupby(KEY).qty.shift(lag) for lag in (1, 2, 3, 4)}
    examples = panel.assign(**lags).dropna()
    feature_cols = ["intercept", *lags]
    train = examples[examples.week <= CUTOFF]
    holdout = examples[examples.week > CUTOFF]
    weights, *_ = np.linalg.lstsq(train[feature_cols], train.qty)
    expected = holdout.assign(yhat=holdout[feature_cols] @ weights)[
        [*KEY, "week", "qty", "yhat"]
    ]

    result = learning.pooled_lag_regression(spark, data_dir, tmp_path)
    assert_same_rows(result, spark.createDataFrame(expected, result.schema))
    saved_weights = read_json(tmp_path / "lag_coefficients.json")
    assert saved_weights == pytest.approx(dict(zip(feature_cols, weights)))


@pytest.mark.parametrize(
    "quantities",
    [[3, 1, 4, 1, 5, 9, 2, 6], [0.1] * 20, range(20), [1, 5] * 10],
    ids=str,
)
def test_rank_deficient_lag_regression_predicts_null(frame, quantities):
    rows = [
        (w, "s", "p", float(q)) for w, q in zip(weeks_ending_at(CUTOFF, 20), quantities)
    ]
    panel = frame(rows, "week date, store_id string, product_id string, qty double")
    examples = lag_regression.build_lag_examples(panel)
    yhat = lag_regression.lag_prediction(
        lag_regression.fit_lag_weights(examples, CUTOFF)
    )
    assert examples.select(yhat).distinct().collect() == [(None,)]


def test_demand_model_beats_moving_average(spark, data_dir, tmp_path):
    result = learning.global_demand_model(spark, data_dir, tmp_path)
    expected_sql = (
        "SELECT store_id, product_id, week, qty, greatest(coalesce(level, 0), 0) AS baseline "
        f"FROM ({load_statement('weekly_panel')}) LEFT JOIN ({load_statement('november_means')}) "
        f"USING (store_id, product_id) WHERE week > '{CUTOFF}'"
    )
    assert_same_rows(result.drop("yhat"), run_sql(expected_sql, data_dir))
    pdf = result.toPandas()
    assert np.isfinite(pdf.yhat).all() and (pdf.yhat >= 0).all()
    wmapes = (
        pdf[["yhat", "baseline"]].sub(pdf.qty, axis=0).abs().sum() / pdf.qty.abs().sum()
    )
    assert wmapes.yhat < 0.97 * wmapes.baseline
    _, scores = read_csv(tmp_path / "demand_model_scores.csv")
    saved_wmapes = {model: float(wmape) for model, _, wmape in scores}
    assert saved_wmapes == pytest.approx(
        {"global": wmapes.yhat, "baseline": wmapes.baseline}
    )
    saved_model = GeneralizedLinearRegressionModel.load(str(tmp_path / "demand_model"))
    assert saved_model.numFeatures == len(demand.FEATURES)


@pytest.mark.parametrize(
    "data_dir", ["odd_dir", "medium_dir", "large_dir"], indirect=True
)
def test_sale_probabilities_beat_best_constant_baseline(spark, data_dir):
    pdf = learning.sale_probability_model(spark, data_dir).toPandas()
    panel = table("weekly_panel", data_dir)
    train_keys = set(panel[panel.week <= CUTOFF].set_index(KEY).index)
    sale_keys = set(panel[panel.qty > 0].set_index([*KEY, "week"]).index)
    expected = {
        (*key, week): (*key, week) in sale_keys
        for key in train_keys
        for week in DECEMBER
    }
    assert (
        len(pdf) == len(expected)
        and pdf.set_index([*KEY, "week"]).sold.to_dict() == expected
    )
    assert pdf.probability.between(0, 1).all()
    if len(pdf) >= 10_000:
        assert ((pdf.probability - pdf.sold) ** 2).mean() <= 0.9 * pdf.sold.var(ddof=0)


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (learning.global_demand_model, "qty"),
        (learning.sale_probability_model, "sold"),
        (learning.new_series_candidates, "hit"),
    ],
)
def test_holdout_quantities_do_not_leak_into_predictions(
    spark, small_dir, tmp_path, job, outcome
):
    for name in ("raw_stores.parquet", "raw_products.parquet"):
        (tmp_path / name).write_bytes(Path(small_dir, name).read_bytes())
    observations = spark.read.parquet(f"{small_dir}/long_series.parquet")
    perturbed_y = when(col("ds") >= DECEMBER[0], -100 * col("y")).otherwise(col("y"))
    observations.withColumn("y", perturbed_y).write.parquet(
        str(tmp_path / "long_series.parquet")
    )
    assert_same_rows(
        job(spark, str(tmp_path)).drop(outcome), job(spark, small_dir).drop(outcome)
    )


def make_sale_calendars(frame, quantities):
    weeks = weeks_ending_at(CUTOFF, len(quantities))
    rows = [(week, "s", "p", float(qty)) for week, qty in zip(weeks, quantities)]
    panel = frame(rows, "week date, store_id string, product_id string, qty double")
    return sale_probability.build_sale_calendars(panel, CUTOFF)


def test_training_examples_cover_all_origins_and_full_history(frame):
    examples = sale_probability.build_training_examples(
        make_sale_calendars(frame, [1] * 100), steps=2
    ).toPandas()
    assert examples.groupby("step").weight.sum().to_dict() == {1: 99, 2: 98}
    assert examples.sales.max() == 99


@pytest.mark.parametrize(
    ("quantities", "chance", "warning"),
    [([3], 0.5, "no examples"), ([3, 1, 2], 1, "All examples")],
)
def test_constant_model_fallback_logs_warning(
    spark, frame, tmp_path, caplog, quantities, chance, warning
):
    calendars = make_sale_calendars(frame, quantities)
    model = save_and_load(
        spark, sale_probability.fit_sale_model(calendars, 2), str(tmp_path / "model")
    )
    assert model == ConstantModel(chance) and warning in caplog.text
    assert (
        sale_probability.predict_sales(model, calendars, CUTOFF, 2).first().probability
        == chance
    )


def test_expected_demand_does_not_depend_on_january_sales(spark, small_dir, tmp_path):
    observations = spark.read.parquet(f"{small_dir}/long_series.parquet")
    observations.where("year(ds) <= 2022").write.parquet(
        str(tmp_path / "long_series.parquet")
    )
    without_january, with_january = (
        learning.expected_demand_forecast(spark, d) for d in (str(tmp_path), small_dir)
    )
    assert_same_rows(without_january.drop("qty"), with_january.drop("qty"))


def test_segments_reflect_small_categories_in_wide_catalogue(frame):
    common_rows = [(f"s{n}", f"common{k}", 3.0) for n in range(160) for k in range(70)]
    niche_rows = [
        (f"s{n}", f"own{n % 8}-{k}", 9.0 + n % 3) for n in range(160) for k in range(2)
    ]
    sales = frame(
        common_rows + niche_rows, "store_id string, category string, qty double"
    )
    mixes = peers.compute_category_mixes(sales)
    segments = dict(
        peers.cluster_category_mixes(mixes, 8).select("store_id", "segment").collect()
    )
    assert (
        len({(n % 8, segments[f"s{n}"]) for n in range(160)})
        == len(set(segments.values()))
        == 8
    )


def test_each_product_has_unique_feature_index(frame):
    products = [None, *map(str, range(10_000))]
    sales = frame(
        [(f"s{n % 2}", p) for n, p in enumerate(products)],
        "store_id string, item string",
    )
    stores = peers.build_store_vectors(sales, "item", lit(1.0)).collect()
    assert sum(store.features.toArray() for store in stores).tolist() == [1] * len(
        products
    )


def test_candidates_are_new_complete_and_comparable_to_best_sellers(spark, data_dir):
    pdf = learning.new_series_candidates(spark, data_dir).toPandas().sort_values("rank")
    first_week = table("weekly_panel", data_dir).groupby(KEY).week.min()
    is_new = first_week > backtest_window(2022, 8)[0]
    new_keys = set(first_week[is_new].index)
    train = first_week[~is_new].reset_index()
    by_reach = (
        train.groupby("product_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )

    assert set(pdf.store_id) == set(train.store_id)
    best_seller_hits = 0
    for store, sold_products in train.groupby("store_id").product_id.agg(set).items():
        candidates = [product for product in by_reach if product not in sold_products]
        recommended = pdf[pdf.store_id == store]
        assert list(recommended["rank"]) == list(range(1, min(len(candidates), 10) + 1))
        assert recommended.product_id.is_unique and set(recommended.product_id) <= set(
            candidates
        )
        assert recommended.score.is_monotonic_decreasing
        assert list(recommended.hit) == [
            (store, product) in new_keys for product in recommended.product_id
        ]
        best_seller_hits += sum(
            (store, product) in new_keys for product in candidates[:10]
        )
    assert pdf.hit.sum() >= 0.85 * best_seller_hits


def test_candidates_come_from_peer_stores(frame, as_on_a_cluster):
    bars = [
        (f"bar{n}", f"beer{k}") for n in range(400) for k in range(12) if k != n % 12
    ]
    cafes = [
        (f"cafe{n}", f"tea{k}") for n in range(300) for k in range(12) if k != n % 12
    ]
    series = frame(bars + cafes, "store_id string, product_id string")
    top_candidates = peers.new_series_candidates(series, count=1, groups=2).select(*KEY)
    assert dict(top_candidates.collect()) == {
        **{f"bar{n}": f"beer{n % 12}" for n in range(400)},
        **{f"cafe{n}": f"tea{n % 12}" for n in range(300)},
    }


def test_segments_are_compact_with_exact_centroid_distances(spark, data_dir, tmp_path):
    pdf = (
        learning.store_segments(spark, data_dir, tmp_path)
        .toPandas()
        .set_index("store_id")
    )
    sales = table("sale_lines", data_dir).merge(
        table("ingest_products", data_dir), how="left"
    )
    sales = sales[(pd.to_datetime(sales.day).dt.year == 2022) & (sales.qty > 0)].fillna(
        "unknown"
    )
    totals = sales.pivot_table("qty", "store_id", "category", "sum", fill_value=0)
    assert sorted(pdf.index) == sorted(totals.index) and pdf.segment.between(0, 7).all()
    totals = totals.loc[pdf.index]
    mixes = totals.div(totals.sum(axis=1), axis=0)
    centroids = mixes.groupby(pdf.segment).mean()

    np.testing.assert_allclose(pdf.volume, totals.sum(axis=1))
    assigned_dist = np.linalg.norm(
        mixes.values - centroids.loc[pdf.segment].values, axis=1
    )
    np.testing.assert_allclose(pdf.distance, assigned_dist, atol=1e-9)
    saved = read_parquet(tmp_path / "segment_mixes.parquet").to_pandas()
    np.testing.assert_allclose(
        sorted(saved.mean_share), sorted(centroids.values[centroids.values > 0])
    )
    nearest_dist = np.linalg.norm(mixes.values[:, None] - centroids.values, axis=2).min(
        axis=1
    )
    assert np.isclose(assigned_dist, nearest_dist).mean() >= 0.95
    assert (assigned_dist**2).sum() <= 0.7 * ((mixes - mixes.mean()) ** 2).values.sum()
