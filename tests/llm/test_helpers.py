import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from demandcast.llm import arrays, tables
from demandcast.llm.components import connected_components, label_components
from tests.llm.corpora import reference_connected_components, words_of


@given(st.lists(st.none() | st.text("ab \t\n\x0b\x0c\r\x1c\xa0é")))
def test_split_words_splits_on_ascii_whitespace_only(texts):
    words = arrays.split_words(pa.array(texts, pa.string()))
    assert list(words.per_text) == [len(words_of(text)) for text in texts]
    assert words.vocabulary.take(words.codes).to_pylist() == sum(
        map(words_of, texts), []
    )


@given(st.lists(st.integers(-2, 2)), st.integers(1, 5))
def test_rebatch_by_key_keeps_each_key_in_one_batch(keys, batch_size):
    records = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    batches = (
        records.slice(start, batch_size) for start in range(0, len(keys), batch_size)
    )
    rebatched = [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key")
    ]
    assert sum(rebatched, []) == sorted(keys) and all(rebatched)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_label_components_matches_reference(edges):
    roots = label_components(20, *np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == reference_connected_components(range(20), edges)


def test_graph_contraction_handles_long_path_and_high_degree_node(
    frame, as_on_a_cluster
):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(-20, 130)] + [(999, n) for n in range(200, 500)]
    edges += [tuple(rng.sample(range(600, 700), 2)) for _ in range(40)]
    edges_df = frame([*edges, (5, 5), (7, None)], "x long, y long")
    result_df = connected_components(edges_df, task_links=60)
    assert sorted(result_df.collect()) == sorted(
        reference_connected_components(set().union(*edges), edges).items()
    )


def test_stratified_sample_is_bounded_balanced_and_deterministic(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 5, 'rare', 'common') AS kind")
    sample = tables.stratified_sample(df, "id", 100, by="kind").collect()
    assert sorted(kind for _, kind in sample) == ["common"] * 50 + ["rare"] * 5
    assert set(
        tables.stratified_sample(df.repartition(5), "id", 100, "kind").collect()
    ) == {*sample}
    with pytest.raises(ValueError, match="cannot cover"):
        tables.stratified_sample(df, "id", 1, by="kind")


def test_limit_arrow_batch_size_respects_session_config(spark, configure):
    configure(tables.BATCH_SETTING, "123456")
    tables.limit_arrow_batch_size(spark.range(1))
    assert spark.conf.get(tables.BATCH_SETTING) == "123456"
    spark.conf.unset(tables.BATCH_SETTING)
    tables.limit_arrow_batch_size(spark.range(1))
    assert spark.conf.get(tables.BATCH_SETTING) == str(tables.BATCH_BYTES)
