import random

import numpy as np
import pytest

from demandcast.llm import language
from demandcast.llm.language import Calibration, fit_language_model, identify_languages
from demandcast.llm.subwords import softmax
from tests.llm.corpora import SYLLABLES, random_text

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(table):
    rng = random.Random(7)
    langs = ["ka"] * 400 + ["el"] * 60 + ["sch"] * 40
    rows = [
        (n, random_text(rng, rng.randint(5, 80), lang), lang)
        for n, lang in enumerate(langs)
    ]
    edge_cases = [
        (-1, None, "ka"),
        (-2, "123", "digits"),
        (-3, "kaki", None),
        (None, "kaku", "ka"),
    ]
    return fit_language_model(
        table(rows + edge_cases + rows[:1], SCHEMA), sample_size=300
    )


def test_unseen_texts_are_identified_and_not_rejected(table, model):
    rng = random.Random(8)
    langs = [*SYLLABLES] * 100
    rows = [
        (n, random_text(rng, rng.randint(4, 60), lang)) for n, lang in enumerate(langs)
    ]
    predictions = sorted(identify_languages(table(rows), model).collect())
    assert model.languages == ("el", "ka", "sch")
    assert [row.lang_pred for row in predictions] == langs
    assert all(0.5 < row.score <= 1 and not row.rejected for row in predictions)


def test_handles_edge_case_texts(table, model):
    rng = random.Random(9)
    texts = [
        None,
        "",
        " \n",
        "12 + 3 = 15 …",
        "слова другой письменности",
        "KAKITO!! NAMORI!!",
    ]
    texts.append(
        random_text(rng, 20_000, "el") + " " + random_text(rng, 2000, "sch") * 200
    )
    predictions = identify_languages(
        table([*enumerate(texts), (None, ""), (None, "")]), model
    ).collect()
    by_id = {doc_id: tuple(rest) for doc_id, *rest in predictions}
    assert len(predictions) == len(texts) + 2
    assert {by_id[doc_id] for doc_id in (None, 0, 1, 2, 3)} == {("und", 0, True)}
    assert by_id[4][0] in model.languages and by_id[4][2]
    assert (by_id[5][0], by_id[6][0]) == ("ka", "sch")


def test_model_without_labels_rejects_only_texts_with_no_letters(table):
    docs_df = table([(0, "kaki", None), (1, "1", None)], SCHEMA)
    predictions_df = identify_languages(docs_df, fit_language_model(docs_df))
    assert sorted(predictions_df.collect()) == [
        (0, "und", 0, False),
        (1, "und", 0, True),
    ]


def test_fits_on_single_labelled_document(table):
    docs_df = table([(0, "kaki", "ka")], SCHEMA)
    assert identify_languages(docs_df, fit_language_model(docs_df)).collect() == [
        (0, "ka", 1, False)
    ]


def test_empty_input(table):
    docs_df = table([], SCHEMA)
    assert identify_languages(docs_df, fit_language_model(docs_df)).collect() == []


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (3000, 3))
    sizes = np.full(3000, 1e6)
    labels = np.array([rng.choice(3, p=probs) for probs in softmax(logits)])
    probs = Calibration.fit(4 * logits, sizes, labels).apply(4 * logits, sizes)
    accuracy = np.mean(probs.argmax(axis=1) == labels)
    assert probs.max(axis=1).mean() == pytest.approx(accuracy, abs=0.02)


def test_rejection_threshold_targets_precision_within_max_recall_loss():
    scores = np.linspace(0.5, 1, 101)
    is_correct = (scores > 0.7) | (np.arange(101) % 2 == 1)
    assert language.select_rejection_threshold(
        scores, is_correct, 1.0, 0.5
    ) == pytest.approx(0.7)
    assert language.select_rejection_threshold(
        scores, is_correct, 1.0, 0.0
    ) == pytest.approx(0.505)
    assert (
        language.select_rejection_threshold(scores, is_correct, 0.5, 0.5)
        == language.MIN_THRESHOLD
    )
