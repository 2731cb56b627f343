"""Detect credentials in text using regex rules and two character-level Markov models.

One model is trained on random strings and the other on ordinary identifiers. A long token is
flagged as a secret if its log-likelihood ratio is high. Training and scanning use only built-in
Spark functions, and scanning requires no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    initcap,
    length,
    lit,
    log2,
    lower,
    md5,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from demandcast.llm.tables import stratified_sample, let, index_array
from demandcast.operators.columns import evaluate_once
from demandcast.operators.joins import get_shuffle_partitions
from demandcast.sources.storage import materialize


class Rule(NamedTuple):
    """A regex rule for detecting secrets.

    ``group`` captures the secret and must end where the match ends. Secrets shorter than
    ``min_length`` characters are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Assignments to well-known names, cloud access key ids, and long hexadecimal strings.
RULES = (
    Rule(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)

# Candidate tokens for model scoring: runs of standard or URL-safe Base64 characters.
CANDIDATE_RULE = Rule("random", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
ALPHABET = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/_-"

KINDS = [rule.kind for rule in (*RULES, CANDIDATE_RULE)]

SAMPLE_SIZE = 3000

# Minimum log-likelihood ratio, in nats per bigram, for a token to be flagged as random.
MIN_RATIO = 0.75

# Weight of the unigram prior used to smooth each model's transition probabilities.
SMOOTHING = 8.0


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (random vs. ordinary) for every character bigram."""

    ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the mean bigram log-likelihood ratio of a token of two or more characters."""
        ratio_table = split(lit(",".join(map(repr, self.ratios))), ",").cast(
            "array<double>"
        )

        def mean_ratio(bigrams: Column) -> Column:
            total = aggregate(
                bigrams, lit(0.0), lambda acc, bigram: acc + ratio_table[bigram]
            )
            return total / F.size(bigrams)

        return let(_encode_bigrams(token), mean_ratio)


def fit_secret_model(samples: DataFrame) -> SecretModel:
    """Fit the model from the bigram counts of ``sample``, grouped by the ``is_random`` label.

    Only the counts are collected to the driver, at most two per bigram. Rows containing a null
    are ignored. The model flags nothing unless both classes have samples.
    """
    cleaned = regexp_replace("sample", f"[^{ALPHABET}]", "")
    bigrams = samples.filter(length(cleaned) > 1).select(
        "is_random", explode(_encode_bigrams(cleaned))
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in (
        bigrams.dropna().groupBy("is_random", "col").count().collect()
    ):
        counts[is_random][bigram] = count
    if not all(counts.values()):
        return SecretModel((0.0,) * len(ALPHABET) ** 2)
    log_probs = zip(
        _transition_log_probs(counts[True]), _transition_log_probs(counts[False])
    )
    return SecretModel(
        tuple(round(random - ordinary, 4) for random, ordinary in log_probs)
    )


def build_labelled_samples(
    docs: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Generate training samples from an unlabelled corpus, up to ``sample_size`` per format.

    Ordinary samples are corpus words, alone or joined using common identifier naming conventions.
    Random samples are hash digests encoded in the alphabets typically used for keys.
    """
    words = regexp_extract_all("text", lit("[A-Za-z]{2,}"), 0)
    sampled_docs = materialize(
        stratified_sample(docs.select("doc_id", "text"), "doc_id", sample_size)
        .select(md5("text").alias("seed"), words.alias("words"))
        .filter(F.size("words") > 0)
    )
    draws_per_doc = lit(sample_size // max(sampled_docs.count(), 1))
    draws = sampled_docs.withColumn("draw", explode(index_array(draws_per_doc)))

    def hash_index(salt: int, limit: Column) -> Column:
        return pmod(F.hash("seed", "draw", lit(salt)), limit)

    parts = draws.select(
        *(
            col("words")[hash_index(i, F.size("words"))].alias(name)
            for i, name in enumerate("abc")
        ),
        hash_index(3, lit(2100)).cast("string").alias("number"),
        sha2(concat("seed", "draw"), 256).alias("digest"),
    ).repartition(get_shuffle_partitions(docs), "digest")
    a, b, c = (lower(name) for name in "abc")
    ordinary = [
        col("a"),
        concat(a, b, c),
        concat(a, initcap(b), initcap(c)),
        concat_ws("_", a, b, c),
        upper(concat_ws("_", a, b)),
        concat_ws("-", a, b, "number", c),
        concat_ws("/", a, "number", b, c),
    ]
    base64 = F.base64(unhex("digest"))
    random = [
        col("digest"),
        base64,
        translate(base64, "+/", "-_"),
        translate(base64, "+/", ""),
        upper(translate(base64, "+/", "")),
        lower(translate(base64, "+/", "")),
    ]
    samples = parts.select(
        posexplode(array(*ordinary, *random)).alias("position", "sample")
    )
    return samples.select(
        "sample", (col("position") >= len(ordinary)).alias("is_random")
    )


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    min_ratio: float = MIN_RATIO,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and ``secrets``, an array of (kind, start, end) spans.

    Offsets are in code points, the end is exclusive, and spans are sorted by start and then in
    ``KINDS`` order. Each rule reports its leftmost non-overlapping matches. Tokens flagged by the
    model are added with the kind ``random`` unless a single rule span covers them. The span of an
    assignment covers its value, or starts at its name if ``whole_matches`` is set. In both cases
    the minimum length applies to the value.

    Texts are never truncated, and a null or empty text has no secrets. Null and duplicate ids pass
    through, other columns are ignored, and empty input produces empty output.
    """
    text = coalesce("text", lit(""))
    model_spans = F.filter(
        _find_match_spans(text, CANDIDATE_RULE),
        lambda span: model.score(span.secret) >= min_ratio,
    )
    all_spans = sort_array(
        concat(
            *(_find_match_spans(text, rule, whole_matches) for rule in RULES),
            model_spans,
        )
    )

    def null_if_covered(span: Column, max_rule_end: Column) -> Column:
        kind = lit(KINDS)[span.rank]
        finding = struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )
        return when((kind != CANDIDATE_RULE.kind) | (span.end > max_rule_end), finding)

    def build_findings(spans: Column) -> Column:
        rule_ends = transform(
            spans, lambda s: when(s.rank < len(RULES), s.end).otherwise(0)
        )
        max_rule_ends = let(rule_ends, lambda ends: _prefix_scan(greatest, ends))
        return array_compact(zip_with(spans, max_rule_ends, null_if_covered))

    return docs.select(
        "doc_id", "text", evaluate_once(let(all_spans, build_findings).alias("secrets"))
    )


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each span in ``secrets`` with ``mask``, merging overlapping spans."""

    def mask_span(acc: Column, span: Column) -> Column:
        segment = concat(substring(text, acc.at + 1, span.start - acc.at), lit(mask))
        redacted = concat(acc.done, when(span.start >= acc.at, segment).otherwise(""))
        return struct(redacted.alias("done"), greatest(acc.at, span.end).alias("at"))

    def append_remainder(acc: Column) -> Column:
        return concat(acc.done, substr(text, acc.at + 1))

    initial = struct(lit("").alias("done"), lit(0).alias("at"))
    return aggregate(secrets, initial, mask_span, append_remainder)


def _find_match_spans(text: Column, rule: Rule, whole_matches: bool = False) -> Column:
    """Return a rule's match spans. End offsets are cumulative sums of gap and match lengths."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, F.size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(
            matches, let(lengths, lambda xs: _prefix_scan(add, xs)), build_span
        )
        valid_spans = F.filter(
            spans, lambda span: length(span.secret) >= rule.min_length
        )
        return when(F.size(matches) > 0, valid_spans).otherwise(array())

    def build_span(match: Column, end: Column) -> Column:
        secret = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return struct(
            (end - length(match if whole_matches else secret)).alias("start"),
            lit(KINDS.index(rule.kind)).alias("rank"),
            end.alias("end"),
            secret.alias("secret"),
        )

    return let(regexp_extract_all(text, lit(rule.pattern), 0), build_spans)


def _prefix_scan(combine: Callable[[Column, Column], Column], values: Column) -> Column:
    """Compute an inclusive prefix scan by recursive doubling (Hillis-Steele).

    Building the result one element at a time would copy the array on every append.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: when(i < offset, x).otherwise(combine(x, acc[i - offset]))
        )

    steps = sequence(lit(0), log2(F.size(values) + 1).cast("int"))
    return aggregate(steps, values, scan_step)


def _encode_bigrams(token: Column) -> Column:
    """Encode each character bigram of a token as a single integer."""

    def to_bigram_ids(codes: Column) -> Column:
        def code_at(pos: Column) -> Column:
            return F.ascii(substring(codes, pos, 1).cast("string")) - 1

        starts = sequence(lit(1), length(codes) - 1)
        return transform(
            starts, lambda pos: code_at(pos) * len(ALPHABET) + code_at(pos + 1)
        )

    code_chars = "".join(chr(i + 1) for i in range(len(ALPHABET)))
    return let(translate(token, ALPHABET, code_chars).cast("binary"), to_bigram_ids)


def _transition_log_probs(counts: Counter) -> list[float]:
    """Return the smoothed log probability of each bigram given its first character."""
    size = len(ALPHABET)
    from_counts, to_counts = Counter(), Counter()
    for bigram, count in counts.items():
        from_counts[bigram // size] += count
        to_counts[bigram % size] += count
    unigram_probs = [
        (to_counts[code] + 1) / (to_counts.total() + size) for code in range(size)
    ]
    return [
        math.log(counts[bigram] + SMOOTHING * unigram_probs[bigram % size])
        - math.log(from_counts[bigram // size] + SMOOTHING)
        for bigram in range(size**2)
    ]
