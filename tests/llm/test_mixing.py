import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from demandcast.llm import mixing
from tests.llm.corpora import random_text, words_of

SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def cap_and_redistribute(sizes, weights):
    """Cap each target at 3x its source size and redistribute the excess until all fit."""
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            name: remaining * weights[name] / uncapped_weight
            for name in sizes
            if name not in capped
        }
        newly_capped = {
            name: 3 * sizes[name] for name in targets if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_sources_reach_targets_with_full_and_partial_epochs(table, as_on_a_cluster):
    rng = random.Random(5)
    doc_counts = {"": 30, "B": 4, "a": 600, "blank": 0, "c": 70, "é": 200, None: 60}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (n, random_text(rng, rng.randint(1, 40)), source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (-1, None, "blank"),
        (-2, " \n", "a"),
        (-3, "", "c"),
        (-4, "long\xa0one " * 300, "a"),
    ]
    docs_df = table([*rows, rows[0], (None, "no id", "a")], SCHEMA)

    def collect_mix(df):
        weights_df = mixing.assign_cyclic_weights(df, [1, 2, 3])
        return sorted(
            mixing.mix_sources(
                df, weights_df, mixing.prose_score(col("text"))
            ).collect()
        )

    result = collect_mix(docs_df)
    word_counts = sorted((doc_id, len(words_of(text))) for doc_id, text, _ in rows)
    assert [(row.doc_id, row.size) for row in result] == word_counts
    sizes = {
        source: sum(row.size for row in result if row.source == source)
        for source in doc_counts
    }
    targets = cap_and_redistribute(sizes, dict(zip(doc_counts, [1, 2, 3] * 3)))
    assert targets["B"] == 3 * sizes["B"] and targets["a"] < sizes["a"]
    for source, target in targets.items():
        source_rows = [row for row in result if row.source == source]
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
    assert collect_mix(docs_df.repartition(2)) == result


def test_sampling_is_weighted_by_quality(table, frame):
    docs_df = table(
        [(n, "word", "a") for n in range(12_000)] + [(-1, "word", "unwanted")], SCHEMA
    )
    quality = lit([1.0, 4.0, None, float("nan"), -1.0, 0.0])[
        (F.abs("doc_id") % 6).cast("int")
    ]
    mix_df = mixing.mix_sources(
        docs_df, frame([("a", 1.0)], WEIGHTS_SCHEMA), quality, budget=0.04
    )
    sampled_ids = [row.doc_id for row in mix_df.filter("copies > 0").collect()]
    assert len(sampled_ids) == 480 and {n % 6 for n in sampled_ids} == {0, 1}
    assert sum(n % 6 for n in sampled_ids) / len(sampled_ids) == pytest.approx(
        0.79, abs=0.06
    )


def test_resample_documents_repeats_rows_by_copy_count(table, frame):
    docs_df = table([(n, "text", "a") for n in range(4)], SCHEMA)
    mix_df = frame([(n, n) for n in range(4)], "doc_id long, copies long")
    resampled_df = mixing.resample_documents(docs_df, mix_df)
    assert sorted(resampled_df.collect()) == [
        row for row in sorted(docs_df.collect()) for _ in range(row[0])
    ]


def test_prose_scores_higher_than_spam(frame):
    texts_df = frame(
        zip(["A calm sentence.", "BUY!! NOW!! $$$ | home | menu"]), "text string"
    )
    (prose_score,), (spam_score,) = texts_df.select(
        mixing.prose_score(col("text"))
    ).collect()
    assert prose_score == 1 and spam_score < 0.1


def test_empty_input(table):
    docs_df = table([], SCHEMA)
    assert (
        mixing.mix_sources(
            docs_df, mixing.assign_cyclic_weights(docs_df, [1])
        ).collect()
        == []
    )
