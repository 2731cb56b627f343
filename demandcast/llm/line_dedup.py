"""Exact and near-duplicate line removal using an exact set-similarity join.

A line is removed if any earlier line is similar, so one verified match is enough. This keeps the
cost linear in the size of a duplicate group:

1. Exact duplicates are identified by digest.
2. Each remaining line is compared with its best candidate.
3. Only lines that are still unmatched are compared with all their candidates.

Only built-in Spark functions are used; no Python runs on the executors.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    contains,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from demandcast.llm.set_join import TABLE_BITS, Jaccard, Rarity
from demandcast.llm.tables import (
    WORD_PATTERN,
    build_salted_lookup,
    lookup,
    index_array,
    deduplicate_by_id,
)
from demandcast.operators.joins import broadcast_if_small
from demandcast.sources.storage import materialize

THRESHOLD = 0.8

# A token in more prefixes than this is a hot key. Its lines are split into partitions of this size.
HOT_TOKEN_THRESHOLD = 512

# ASCII whitespace, other than the space character, that can occur within a line.
OTHER_WHITESPACE = "\t\x0b\x0c\r"

LINE_KEY = ["doc_id", "line_no"]
OTHER_LINE_KEY = ["other_id", "other_no"]


def remove_duplicate_lines(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    hot_token_threshold: int = HOT_TOKEN_THRESHOLD,
) -> DataFrame:
    """Remove lines whose word-level Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on line feeds and ordered by ``doc_id``, then position. Removed lines can still
    match later ones. Words are split on ASCII whitespace and compared without normalization.
    Returns one row per document with ``doc_id``, the remaining ``text``, the original ``n_lines``,
    ``n_removed`` and the zero-based ``removed_lines``.

    Lines are compared in full regardless of length. Blank lines are kept, and null text stays null
    with zero lines. Rows with a null id are dropped, duplicate ids keep their maximum text, and
    other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
    duplicates = _collect_line_numbers(
        find_duplicate_lines(texts, threshold, hot_token_threshold)
    )
    removed_indices = coalesce("numbers", array().cast("array<int>"))
    split_docs = texts.join(duplicates, "doc_id", "left").select(
        "doc_id",
        "text",
        split("text", "\n").alias("lines"),
        removed_indices.alias("removed_lines"),
    )
    remaining_indices = array_except(index_array(array_size("lines")), "removed_lines")
    deduped_text = array_join(
        transform(remaining_indices, lambda n: col("lines")[n]), "\n"
    )
    return split_docs.select(
        "doc_id",
        when(size("removed_lines") > 0, deduped_text)
        .otherwise(col("text"))
        .alias("text"),
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
    )


def find_duplicate_lines(
    texts: DataFrame,
    threshold: float = THRESHOLD,
    hot_token_threshold: int = HOT_TOKEN_THRESHOLD,
) -> DataFrame:
    """Return the ``doc_id`` and ``line_no`` of each duplicate line. Document ids must be unique."""
    jaccard = Jaccard.at_least(threshold)
    exact_duplicates = _find_exact_duplicate_lines(texts)
    entries = _build_prefix_index(texts, exact_duplicates, jaccard)

    frequent_entries = entries.filter(
        Rarity.may_exceed(col("token"), hot_token_threshold)
    )
    hot_counts = (
        frequent_entries.groupBy("token")
        .count()
        .filter(col("count") > hot_token_threshold)
    )
    partition_counts = hot_counts.select(
        "token", ceil(col("count") / hot_token_threshold).alias("parts")
    )
    hot_tokens = build_salted_lookup(partition_counts, "token")
    cold_entries = hot_tokens.attach_to(entries, "left_anti", spread=LINE_KEY)
    hot_entries = materialize(hot_tokens.attach_to(entries, "inner", spread=LINE_KEY))
    cold_pairs = materialize(_find_candidate_pairs(cold_entries, jaccard))

    earliest = hot_entries.groupBy("token").agg(
        min_by(struct("*"), struct(*LINE_KEY)).alias("entry")
    )
    earliest_pairs = _pairs(
        hot_entries, lookup(earliest.select("entry.*")), ["token"], jaccard
    )
    rank_key = struct(-col("in_prefixes"), *OTHER_LINE_KEY)
    best_candidates = (
        _prune_candidate_pairs(cold_pairs, jaccard)
        .unionByName(earliest_pairs)
        .groupBy(*LINE_KEY)
        .agg(F.min(rank_key).alias("best"))
        .select(*LINE_KEY, *(col("best")[name].alias(name) for name in OTHER_LINE_KEY))
    )
    first_pass_matches = _verified(best_candidates, texts, jaccard)

    matched_keys = broadcast_if_small(first_pass_matches)
    probes = hot_entries.join(matched_keys, LINE_KEY, "left_anti").withColumn(
        "part", explode(index_array(col("parts")))
    )
    salted_index = hot_entries.withColumn(
        "part", pmod(xxhash64(*LINE_KEY), col("parts"))
    )
    remaining_pairs = (
        cold_pairs.join(matched_keys, LINE_KEY, "left_anti")
        .unionByName(_pairs(probes, salted_index, ["token", "part"], jaccard))
        .groupBy(*LINE_KEY, *OTHER_LINE_KEY, "size", "other_size")
        .agg(F.sum("in_prefixes").alias("in_prefixes"), F.max("left").alias("left"))
    )
    second_pass_matches = _verified(
        _prune_candidate_pairs(remaining_pairs, jaccard).select(
            *LINE_KEY, *OTHER_LINE_KEY
        ),
        texts,
        jaccard,
    )
    return exact_duplicates.unionByName(first_pass_matches).unionByName(
        second_pass_matches
    )


def _split_tokens(line: Column) -> Column:
    """Split a line on whitespace, keeping empty tokens. Most lines skip the regex replacement."""
    # Spark searches bytes faster than strings.
    checks = (
        contains(line.cast("binary"), lit(char.encode())) for char in OTHER_WHITESPACE
    )
    has_other_whitespace = reduce(or_, checks)
    normalized = when(
        has_other_whitespace, regexp_replace(line, f"[{OTHER_WHITESPACE}]", " ")
    ).otherwise(line)
    return split(normalized, " ")


def _split_words(line: Column) -> Column:
    return array_remove(_split_tokens(line), "")


def _explode_lines(texts: DataFrame, line_numbers: Column | None = None) -> DataFrame:
    """Explode each text into lines, optionally selecting only ``line_numbers`` from ``lines``."""
    lines = split("text", "\n")
    if line_numbers is None:
        return texts.select("doc_id", posexplode(lines).alias("line_no", "line"))
    selected_lines = transform(
        line_numbers,
        lambda n: struct(n.alias("line_no"), col("lines")[n].alias("line")),
    )
    return texts.withColumn("lines", lines).select("doc_id", inline(selected_lines))


def _collect_line_numbers(lines: DataFrame) -> DataFrame:
    """Build a lookup of sorted line ``numbers`` per document, for joining to the texts."""
    line_numbers = sort_array(collect_set("line_no")).alias("numbers")
    return lookup(lines.groupBy("doc_id").agg(line_numbers))


def _find_exact_duplicate_lines(texts: DataFrame) -> DataFrame:
    """Find non-blank lines whose SHA-256, reduced to 128 bits, matches that of an earlier line."""
    digest = sha2("line", 256)
    hashes = [xxhash64(substring(digest, start, 32)) for start in (1, 33)]
    lines = _explode_lines(texts).filter(col("line").rlike(WORD_PATTERN))
    digests = materialize(
        lines.select(*LINE_KEY, *hashes).toDF(*LINE_KEY, "digest_a", "digest_b")
    )
    key = ["digest_a", "digest_b"]
    duplicate_keys = digests.groupBy(*key).count().filter(col("count") > 1).select(*key)
    occurrences = build_salted_lookup(duplicate_keys, key).attach_to(
        digests, "left_semi", spread=LINE_KEY
    )
    first_occurrences = occurrences.groupBy(*key).agg(
        F.min(struct(*LINE_KEY)).alias("first")
    )
    joined = build_salted_lookup(first_occurrences, key).attach_to(
        digests, "inner", spread=LINE_KEY
    )
    return materialize(
        joined.filter(struct(*LINE_KEY) > col("first")).select(*LINE_KEY)
    )


def _build_prefix_index(
    texts: DataFrame, exact_duplicates: DataFrame, jaccard: Jaccard
) -> DataFrame:
    """Build an index with one row per prefix ``token`` of each distinct line, plus its summary.

    Tokens known to occur only once in the corpus cannot produce a pair and are omitted.
    """
    tokens = _explode_lines(texts).select(
        explode(_split_tokens(col("line"))).alias("token")
    )
    rarity = Rarity.count(tokens, min(texts.count().bit_length() + 2, TABLE_BITS))
    duplicate_indices = coalesce("numbers", array())
    lines = _explode_lines(
        texts.join(_collect_line_numbers(exact_duplicates), "doc_id", "left"),
        array_except(index_array(array_size("lines")), duplicate_indices),
    )
    ordered = rarity.rarest_first(lines, _split_tokens(col("line")))
    summaries = materialize(
        ordered.select(*LINE_KEY, *jaccard.summary(col("keys"), col("size")))
    )
    entry = posexplode("prefix").alias("position", "token")
    entries = summaries.select(*LINE_KEY, "size", "low", "high", entry)
    return entries.filter(Rarity.may_exceed(col("token"), 1))


def _find_candidate_pairs(entries: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Self-join the index entries to find candidate pairs, probing from the larger line.

    The smaller line then only needs the rarer half of its prefix indexed, which yields few pairs.
    """
    # The join's inner loop is faster on non-nullable columns.
    partitioned = entries.fillna(0).repartition("token")
    is_indexed = jaccard.is_indexed(col("size"), col("position"))
    # Spark would push a plain filter below the shuffle, preventing exchange reuse between the sides.
    indexed = partitioned.withColumn(
        "indexed", explode(when(is_indexed, array(lit(True))))
    )
    return _pairs(partitioned, indexed, ["token"], jaccard, order=["size", *LINE_KEY])


def _pairs(
    probes: DataFrame,
    index: DataFrame,
    on: list[str],
    jaccard: Jaccard,
    order: list[str] = LINE_KEY,
) -> DataFrame:
    """Return candidate pairs of a line and an earlier line, with their prefix overlap statistics.

    Each probe is joined only to index entries that sort before it on the ``order`` columns.
    """

    def qualify(side: str, *names: str) -> list[Column]:
        return [col(f"{side}.{name}") for name in names]

    sorts_after = lit(False)
    for a, b in zip(qualify("a", *reversed(order)), qualify("b", *reversed(order))):
        sorts_after = (a > b) | ((a == b) & sorts_after)
    key_conditions = [a == b for a, b in zip(qualify("a", *on), qualify("b", *on))]
    # Coalesce hides the condition from null-filter inference, which would filter the two sides
    # differently and prevent exchange reuse in a self-join.
    is_candidate = coalesce(sorts_after & jaccard.may_match("a", "b"), lit(False))
    remaining_tokens = least(
        *(col(f"{side}.size") - col(f"{side}.position") for side in "ab")
    )
    line_structs = [struct(*qualify(side, *LINE_KEY, "size")) for side in "ab"]
    return (
        probes.alias("a")
        .join(index.alias("b"), [*key_conditions, is_candidate])
        .groupBy(*qualify("a", *LINE_KEY, "size"), *qualify("b", *LINE_KEY, "size"))
        .agg(count("*").alias("in_prefixes"), F.max(remaining_tokens).alias("left"))
        .withColumns(
            {"later": greatest(*line_structs), "earlier": least(*line_structs)}
        )
        .select("later.*", "earlier.*", "in_prefixes", "left")
        .toDF(*LINE_KEY, "size", *OTHER_LINE_KEY, "other_size", "in_prefixes", "left")
    )


def _prune_candidate_pairs(pairs: DataFrame, jaccard: Jaccard) -> DataFrame:
    overlap_stats = map(col, ("size", "other_size", "in_prefixes", "left"))
    # Without coalesce, Spark infers null filters that would order every compared pair in the join.
    return pairs.filter(coalesce(jaccard.can_reach(*overlap_stats), lit(False)))


def _verified(pairs: DataFrame, texts: DataFrame, jaccard: Jaccard) -> DataFrame:
    """Return the keys of lines that match at least one candidate by exact Jaccard similarity."""
    pairs = materialize(pairs)
    line_numbers = _collect_line_numbers(
        pairs.select(*LINE_KEY).union(pairs.select(*OTHER_LINE_KEY))
    )
    lines = materialize(
        _explode_lines(texts.join(line_numbers, "doc_id"), col("numbers"))
    )
    line_pairs = pairs.join(lines, LINE_KEY).join(
        lines.toDF(*OTHER_LINE_KEY, "other_line"), OTHER_LINE_KEY
    )
    is_similar = jaccard.holds(
        _split_words(col("line")), _split_words(col("other_line"))
    )
    # An aggregate tokenizes each line once. A filter would repeat that for every use of its words.
    match_flags = line_pairs.groupBy(*LINE_KEY).agg(
        bool_or(is_similar).alias("similar")
    )
    return materialize(match_flags.filter("similar").select(*LINE_KEY))
