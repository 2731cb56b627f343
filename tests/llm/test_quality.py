import random

import numpy as np
import pytest

from demandcast.llm import quality
from demandcast.llm.logistic import Logistic, sigmoid
from demandcast.llm.quality import CoTrainingConfig, score_quality
from demandcast.llm.quality_views import extract_features
from demandcast.sources.storage import materialize
from tests.llm.corpora import random_text

SCHEMA = "doc_id long, text string, source string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


def make_spam_text(rng, suffix):
    """Generate synthetic spam by appending `suffix` to every word of a random text."""
    return " ".join(
        word + suffix for word in random_text(rng, rng.randint(30, 60)).split()
    )


def make_corpus(rng, start_id, count, spam_suffix):
    """Generate documents where every third one is spam from a spam-only source."""

    def make_document(is_good):
        return (
            (random_text(rng, rng.randint(30, 60)), "press")
            if is_good
            else (make_spam_text(rng, spam_suffix), "farm")
        )

    return [
        (n, *make_document(n % 3 > 0), "ka") for n in range(start_id, start_id + count)
    ]


def test_scores_unlabelled_and_edge_case_documents(table):
    rng = random.Random(10)
    rows = make_corpus(rng, 0, 400, "!!")
    edge_cases = [
        (-1, None, None, None),
        (-2, " ", "press", "ka"),
        (None, "kaki", None, "ka"),
        rows[1],
    ]
    edge_cases.append(
        (-3, random_text(rng, 300) + make_spam_text(rng, "!!") * 8000, "farm", "ka")
    )
    labels = [(n, int(n % 3 > 0)) for n in range(100)]
    labels += [(0, 0), (1, 0), (2, None), (None, 1), (999, 1)]
    result = score_quality(
        table(rows + edge_cases, SCHEMA), table(labels, LABELS_SCHEMA)
    ).collect()
    assert len(result) == len(rows + edge_cases)
    assert all(0 <= score <= 1 for row in result for score in row[1:4])
    by_id = {row.doc_id: row for row in result}
    assert [by_id[n].kept for n in range(400)] == [n % 3 > 0 for n in range(400)]
    assert by_id[-1].score == by_id[-2].score == 0 and not by_id[-3].kept


def test_content_model_learns_unlabelled_spam_from_metadata_pseudo_labels(table):
    rng = random.Random(11)
    docs_df = table(
        make_corpus(rng, 0, 120, "!") + make_corpus(rng, 300, 600, "#"), SCHEMA
    )
    features_df = materialize(extract_features(docs_df, quality.CATEGORIES))
    labels_df = table([(n, int(n % 3 > 0)) for n in range(120)], LABELS_SCHEMA)

    def train_and_score(n_rounds):
        model = quality.co_train(
            features_df, labels_df, CoTrainingConfig(exchanges=n_rounds, batch_size=90)
        )
        unlabelled_spam = (
            model.score(features_df)
            .filter("doc_id >= 300 AND doc_id % 3 = 0")
            .collect()
        )
        return model, np.mean([row.content_score for row in unlabelled_spam])

    (_, score_before), (model, score_after) = train_and_score(0), train_and_score(2)
    assert score_after < score_before / 2
    assert len(model.taught["content"]) > 150 and model.taught["metadata"]
    assert all(
        n >= 300 and is_good == (n % 3 > 0)
        for n, is_good in model.taught["content"].items()
    )


@pytest.mark.parametrize(("label", "kept"), [(None, True), (1, True), (0, False)])
def test_single_class_or_null_labels(table, label, kept):
    docs_df = table(make_corpus(random.Random(12), 0, 20, "!"), SCHEMA)
    result = score_quality(
        docs_df, table([(n, label) for n in range(10)], LABELS_SCHEMA)
    ).collect()
    assert [row.kept for row in result] == [kept] * 20
    assert label is not None or {row.score for row in result} == {0.5}


def test_empty_input(table):
    assert score_quality(table([], SCHEMA), table([], LABELS_SCHEMA)).collect() == []


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    model = Logistic.fit(
        features, rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5), 0.01
    )
    assert [*model.weights, model.intercept] == pytest.approx([2, -1, 0.5], abs=0.08)
