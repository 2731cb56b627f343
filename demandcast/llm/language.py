"""Language identification with calibrated probabilities and a rejection threshold.

The classifier in :mod:`demandcast.llm.subwords` is trained on a bounded sample of labelled
documents. A holdout split of that sample is used to calibrate its logits into probabilities and to
select the threshold below which a document is rejected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from demandcast.llm.arrays import split_batches, split_words, text_slices
from demandcast.llm.subwords import Example, SubwordClassifier, softmax, to_examples
from demandcast.llm.tables import stratified_sample, limit_arrow_batch_size

UNDETERMINED = "und"

SAMPLE_SIZE = 2000
TARGET_PRECISION = 0.99
MAX_FALSE_REJECTION_RATE = 0.002

# Only accept a language that is more likely than all others combined.
MIN_THRESHOLD = 0.5

# Hold out every Nth sampled document for calibration.
CALIBRATION_STEP = 5

_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class Calibration:
    """Length-dependent temperature scaling for logits.

    The scale approaches ``sharpness`` for long texts and is half that at ``half_size`` subwords.
    """

    sharpness: float = 1.0
    half_size: float = 0.0

    @classmethod
    def fit(
        cls, logits: np.ndarray, n_subwords: np.ndarray, labels: np.ndarray
    ) -> "Calibration":
        """Find the maximum-likelihood parameters by grid search.

        Platt's target smoothing prevents overconfidence on a perfectly classified sample.
        """
        n_rows, n_classes = logits.shape
        targets = (np.eye(n_classes)[labels] * n_rows + 1) / (n_rows + n_classes)

        def loss(calibration: Calibration) -> float:
            return -(
                targets * np.log(calibration.apply(logits, n_subwords) + 1e-300)
            ).sum()

        grid = product(np.geomspace(0.125, 8, 25), [0, 4, 16, 64, 256])
        return min((cls(*params) for params in grid), key=loss)

    def apply(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        """Return the calibrated class probabilities."""
        scale = self.sharpness * n_subwords / np.maximum(n_subwords + self.half_size, 1)
        return softmax(logits * scale[:, None])


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model trained by :func:`fit_language_model`."""

    languages: tuple[str, ...] = ()
    classifier: SubwordClassifier | None = None
    calibration: Calibration = Calibration()
    threshold: float = 0.0

    def identify(self, text: Column) -> Column:
        """Predict the language as a struct of ``lang_pred``, ``score`` and ``rejected``.

        ``score`` is the probability of the most likely language. Text is never truncated. Null text
        or text without letters is labelled ``und`` with score 0 and rejected. Ties are broken
        alphabetically. A model with no training data predicts ``und`` for every text but rejects
        only those without letters.
        """

        @arrow_udf("lang_pred string, score double, rejected boolean")
        def identify_language(texts: pa.Array) -> pa.Array:
            chunks = [self._predict(texts[rows]) for rows in text_slices(texts)]
            return pa.chunked_array(chunks, _PREDICTION_TYPE).combine_chunks()

        return identify_language(make_valid_utf8(text))

    def _predict(self, texts: pa.Array) -> pa.Array:
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        )
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.classifier:
            probs = self.calibration.apply(*self.classifier.logits(texts))[has_letter]
            langs[has_letter] = np.array(self.languages, object)[probs.argmax(axis=1)]
            scores[has_letter] = probs.max(axis=1)
        columns = [
            pa.array(langs, pa.string()),
            scores,
            ~has_letter | (scores < self.threshold),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))


def fit_language_model(
    labelled_docs: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    precision: float = TARGET_PRECISION,
    max_false_rejection_rate: float = MAX_FALSE_REJECTION_RATE,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``.

    Samples at most ``sample_size`` documents, balanced by language. Each document contributes its
    full text and a short excerpt, so that short texts are calibrated too. The rejection threshold
    is the lowest that achieves ``precision`` on the holdout set, capped so that it rejects at most
    ``max_false_rejection_rate`` of the correct predictions. Rows with a null label or no letters
    are ignored, and repeated texts are deduplicated.
    """
    docs = labelled_docs.select("doc_id", "lang", make_valid_utf8("text").alias("text"))
    valid_docs = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sample = stratified_sample(valid_docs, "doc_id", sample_size, by="lang").select(
        "lang", "text"
    )
    schema = (
        "lang string, draw long, whole boolean, buckets array<int>, counts array<int>"
    )
    table = (
        limit_arrow_batch_size(sample.distinct())
        .mapInArrow(_build_training_examples, schema)
        .toArrow()
    )
    if not len(table):
        return LanguageModel()

    order = pc.sort_indices(
        table, [(name, "ascending") for name in ("lang", "draw", "whole")]
    )
    examples = [
        Example(*(table[name][row].values.to_numpy() for name in Example._fields))
        for row in order.to_pylist()
    ]
    row_langs, hashes, is_full_text = (
        table[name].take(order).to_numpy() for name in ("lang", "draw", "whole")
    )
    languages, labels = np.unique(row_langs, return_inverse=True)
    doc_ranks = [
        np.unique(hashes[row_langs == lang], return_inverse=True)[1]
        for lang in languages
    ]
    is_holdout = np.concatenate(doc_ranks) % CALIBRATION_STEP == CALIBRATION_STEP - 1

    train_examples = [examples[row] for row in np.flatnonzero(~is_holdout)]
    classifier = SubwordClassifier.fit(
        train_examples, labels[~is_holdout], len(languages)
    )
    if not is_holdout.any():
        return LanguageModel(tuple(languages), classifier)

    holdout_examples = [examples[row] for row in np.flatnonzero(is_holdout)]
    logits = np.array(
        [classifier.example_logits(example) for example in holdout_examples]
    )
    n_subwords = np.array([example.counts.sum() for example in holdout_examples])
    calibration = Calibration.fit(logits, n_subwords, labels[is_holdout])
    probs = calibration.apply(logits, n_subwords)[is_full_text[is_holdout]]
    is_correct = probs.argmax(axis=1) == labels[is_holdout & is_full_text]
    threshold = select_rejection_threshold(
        probs.max(axis=1), is_correct, precision, max_false_rejection_rate
    )
    return LanguageModel(tuple(languages), classifier, calibration, threshold)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the fields of :meth:`LanguageModel.identify` for each row.

    Null and duplicate ids pass through, and other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    predictions = docs.select("doc_id", model.identify(col("text")).alias("found"))
    return predictions.select("doc_id", "found.*")


def select_rejection_threshold(
    scores: np.ndarray,
    is_correct: np.ndarray,
    precision: float,
    max_false_rejection_rate: float,
) -> float:
    """Return the minimum score to accept, given holdout prediction scores and their correctness."""
    if not is_correct.any():
        return MIN_THRESHOLD
    max_threshold = np.quantile(
        scores[is_correct], max_false_rejection_rate, method="lower"
    )
    for threshold in [0.0, *np.nextafter(np.sort(scores[~is_correct]), np.inf)]:
        if (
            threshold > max_threshold
            or is_correct[scores >= threshold].mean() >= precision
        ):
            break
    return float(max(MIN_THRESHOLD, min(threshold, max_threshold)))


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield examples for each full text and a 1 to 32 word excerpt at a hash-derived offset."""
    int_list_type = pa.list_(pa.int32())
    fields = {"lang": pa.string(), "draw": pa.int64(), "whole": pa.bool_()}
    schema = pa.schema({**fields, "buckets": int_list_type, "counts": int_list_type})
    for batch in split_batches(batches, "text"):
        words = split_words(batch["text"])
        metadata, texts = [], []
        for row, codes in zip(
            batch.to_pylist(), np.split(words.codes, np.cumsum(words.per_text))
        ):
            text_hash = xxhash.xxh3_64_intdigest(row["text"].encode()) >> 1
            metadata += [
                {"lang": row["lang"], "draw": text_hash, "whole": w}
                for w in (True, False)
            ]
            texts += [
                codes,
                codes[text_hash // 6 % len(codes) :][: 2 ** (text_hash % 6)],
            ]
        examples = zip(metadata, to_examples(words.vocabulary, texts))
        rows = [
            row | example._asdict() for row, example in examples if len(example.buckets)
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)
