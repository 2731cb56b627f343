"""Train a quality classifier from few labels using co-training (Blum and Mitchell, 1998).

There is one classifier per view in :mod:`demandcast.llm.quality_views`. In every round, each scores
all unlabelled documents and adds its most confident predictions to the other's training set as
pseudo-labels. A holdout set is then used to calibrate both and combine them into one probability.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from demandcast.llm.logistic import Logistic, sigmoid
from demandcast.llm.quality_views import VIEW_DIMENSIONS, extract_features, unpack
from demandcast.llm.tables import stratified_sample, lookup
from demandcast.sources.storage import materialize

CATEGORIES = ("source", "lang")

VIEWS = tuple(VIEW_DIMENSIONS)
STUDENT_VIEW = dict(zip(VIEWS, reversed(VIEWS)))

PENALTY = 0.05

# One in this many labelled documents is held out for calibration.
CALIBRATION_STEP = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Limits for co-training. Every round scores all documents regardless of these settings.

    Training uses at most ``sample_size`` labelled documents. In each of the ``exchanges`` rounds, a
    view pseudo-labels about ``batch_size`` more, matching the class balance of the labels. Only
    predictions with a probability of at least ``confidence`` are eligible.
    """

    sample_size: int = 10_000
    exchanges: int = 3
    batch_size: int = 400
    confidence: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    """Each view's classifier, calibration and pseudo-labels (by id) from the other view."""

    classifiers: Mapping[str, Logistic]
    calibrations: Mapping[str, Logistic]
    combination: Logistic
    taught: Mapping[str, Mapping[int, bool]]

    def score(self, features: DataFrame) -> DataFrame:
        """Predict per-view and combined quality probabilities for :func:`extract_features` rows."""

        def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            logits = _predict_calibrated_logits(
                batch, self.classifiers, self.calibrations
            )
            probabilities = sigmoid(
                np.column_stack([logits, self.combination.margins(logits)])
            )
            probabilities[batch["n_words"].to_numpy() == 0] = 0
            return pa.record_batch(
                [batch["doc_id"], *probabilities.T], ["doc_id", *score_columns]
            )

        score_columns = [*(f"{view}_score" for view in VIEWS), "score"]
        schema = "doc_id long, " + ", ".join(f"{name} double" for name in score_columns)
        return features.mapInArrow(lambda batches: map(score_batch, batches), schema)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[Column | str] = CATEGORIES,
    config: CoTrainingConfig = CoTrainingConfig(),
    threshold: float = 0.5,
) -> DataFrame:
    """Score all documents with a model trained on the ``quality`` values (0 or 1) in ``labels``.

    Returns one row per input row with ``doc_id``, the calibrated ``content_score`` and
    ``metadata_score``, the combined ``score``, and ``kept`` (true if ``score >= threshold``).

    Texts are never truncated, and null or blank text scores 0. Null is treated as a regular
    category value. Null, conflicting and unmatched labels are ignored; with no usable labels, every
    non-blank text scores 0.5. Ties in pseudo-label confidence are broken by id. Null and duplicate
    ids pass through, other columns are ignored, and empty input produces empty output.
    """
    features = materialize(extract_features(docs, categories))
    scores = co_train(features, labels, config).score(features)
    return scores.withColumn("kept", col("score") >= threshold)


def co_train(
    features: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> QualityModel:
    """Fit the model on the materialized output of :func:`extract_features`."""
    valid_labels = lookup(
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("low"), F.max("quality").alias("high"))
        .filter(col("low") == col("high"))
        .select("doc_id", col("low").cast("boolean").alias("good"))
    )
    valid_docs = features.filter((col("n_words") > 0) & col("doc_id").isNotNull())
    sample = stratified_sample(
        valid_docs.join(valid_labels, "doc_id"), "doc_id", config.sample_size
    ).toArrow()
    sample = sample.sort_by([("good", "ascending"), ("doc_id", "ascending")])
    is_holdout = np.arange(len(sample)) % CALIBRATION_STEP == 1
    holdout = sample.filter(is_holdout)
    train = sample.filter(~is_holdout)

    def fit(view: str) -> Logistic:
        tables = [train.select([view, "good"]), *pseudo_examples[view]]
        examples = pa.concat_tables(tables, promote_options="default")
        return Logistic.fit(
            unpack(examples, view), examples["good"].to_numpy(), PENALTY
        )

    pseudo_examples = {view: [] for view in VIEWS}
    pseudo_labels = {view: {} for view in VIEWS}
    classifiers = {view: fit(view) for view in VIEWS}
    positive_rate = train["good"].to_numpy().sum() / max(len(train), 1)
    unlabelled = valid_docs.join(valid_labels, "doc_id", "left_anti")
    for _ in range(config.exchanges if 0 < positive_rate < 1 else 0):
        selected = _select_pseudo_labels(
            unlabelled, classifiers, pseudo_labels, positive_rate, config
        )
        for view in VIEWS:
            new_rows = selected.filter(pc.equal(selected["pupil"], view))
            pseudo_examples[view].append(new_rows.select([view, "good"]))
            pseudo_labels[view].update(
                zip(new_rows["doc_id"].to_pylist(), new_rows["good"].to_pylist())
            )
        classifiers = {view: fit(view) for view in VIEWS}

    y_holdout = holdout["good"].to_numpy()
    calibrations = {
        view: Logistic.calibrate(
            classifiers[view].margins(unpack(holdout, view))[:, None], y_holdout
        )
        for view in VIEWS
    }
    combination = Logistic.calibrate(
        _predict_calibrated_logits(holdout, classifiers, calibrations), y_holdout
    )
    return QualityModel(classifiers, calibrations, combination, pseudo_labels)


def _predict_calibrated_logits(
    features: pa.Table | pa.RecordBatch,
    classifiers: Mapping[str, Logistic],
    calibrations: Mapping[str, Logistic],
) -> np.ndarray:
    """Return the calibrated log-odds of each row, with one column per view."""
    margins = {
        view: classifiers[view].margins(unpack(features, view))[:, None]
        for view in VIEWS
    }
    return np.column_stack(
        [calibrations[view].margins(margins[view]) for view in VIEWS]
    )


def _select_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: Mapping[str, Logistic],
    pseudo_labels: Mapping[str, Mapping[int, bool]],
    positive_rate: float,
    config: CoTrainingConfig,
) -> pa.Table:
    """Select each view's most confident new predictions as pseudo-labels for the other view.

    Returns the documents' features, with the student view in ``pupil`` and the label in ``good``.
    """
    min_margin = math.log(config.confidence / (1 - config.confidence))

    def predict_candidates(batch: pa.RecordBatch, view: str) -> pa.RecordBatch:
        margins = classifiers[view].margins(unpack(batch, view))
        is_new = ~np.isin(batch["doc_id"], list(pseudo_labels[STUDENT_VIEW[view]]))
        columns = {
            "doc_id": batch["doc_id"],
            "pupil": pa.repeat(STUDENT_VIEW[view], len(batch)),
        }
        predictions = pa.record_batch(
            {**columns, "good": margins > 0, "sure": np.abs(margins).round(6)}
        )
        return predictions.filter(is_new & (np.abs(margins) >= min_margin))

    candidates = materialize(
        unlabelled.mapInArrow(
            lambda batches: (
                predict_candidates(batch, view) for batch in batches for view in VIEWS
            ),
            "doc_id long, pupil string, good boolean, sure double",
        )
    )
    top_candidates = [
        candidates.filter((col("pupil") == view) & (col("good") == label))
        .orderBy(desc("sure"), "doc_id")
        .limit(math.ceil(config.batch_size * fraction))
        for view in VIEWS
        for label, fraction in ((True, positive_rate), (False, 1 - positive_rate))
    ]
    selected = unlabelled.join(
        broadcast(reduce(DataFrame.union, top_candidates)), "doc_id"
    )
    return selected.dropDuplicates(["doc_id", "pupil"]).toArrow().sort_by("doc_id")
