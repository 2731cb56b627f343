"""Mix corpus sources to target weights using Efraimidis-Spirakis sampling.

Each source is first repeated for as many full epochs as fit in its target. The remainder is filled
by weighted sampling without replacement: documents are sorted by an exponential key divided by
their quality, and selected until their cumulative size reaches the remainder.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    pmod,
    regexp_count,
    struct,
    try_divide,
    xxhash64,
)

from demandcast.llm.tables import (
    WORD_PATTERN,
    build_salted_lookup,
    lookup,
    deduplicate_by_id,
)
from demandcast.operators.ranking import running_totals
from demandcast.sources.storage import materialize

MAX_EPOCHS = 3

# Sampling weight for documents whose quality is null, NaN or non-positive. They are sampled last.
MIN_QUALITY = 1e-9

# Repeated exclamation marks, menu separators and markup symbols, which are rare in prose.
NOISE_PATTERN = r"[|#$%&*<>{}=_~^]+|!{2,}"


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def prose_score(text: Column) -> Column:
    """Compute a heuristic quality weight: 1 for prose, 0.5 at one noise match per 100 bytes."""
    return 1 / (
        1 + 100 * try_divide(regexp_count(text, lit(NOISE_PATTERN)), octet_length(text))
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct()
    ranked = running_totals(sources, [], [asc_nulls_last("source")], rank=lit(1))
    index = ((col("rank") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in weight_cycle])[index].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column | None = None,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count so that sources contribute in proportion to ``weight``.

    ``weights`` has one row per ``source``. The total target is ``budget`` times the corpus word
    count. Each source is capped at ``max_epochs``, and any shortfall is redistributed to the others
    by weight. ``quality`` is an expression on ``docs`` and defaults to a uniform weight.

    Returns one row per document with ``doc_id``, ``source``, its ``size`` in words, its source's
    ``source_size`` and ``target``, the number of ``copies`` and the sampled word count ``taken``.
    Texts are never truncated, so a source can miss its target by up to half a document. The random
    draw depends only on ids and ``seed``, and ties are broken by id.

    Null is treated as a regular source. A source with no positive weight or no words contributes
    nothing. Null or blank text has size 0. Rows with a null id are dropped, duplicate ids are
    deduplicated by keeping the greatest text, and other columns are ignored. Empty input produces
    empty output.
    """
    quality = lit(1.0) if quality is None else quality.cast("double")
    uniform = (pmod(xxhash64("doc_id", lit(seed)), lit(2**52)) + 0.5) / 2**52
    sampling_key = -log(uniform) / greatest(nanvl(quality, lit(0.0)), lit(MIN_QUALITY))
    doc_sizes = materialize(
        deduplicate_by_id(docs, "doc_id", "text").select(
            "doc_id",
            "source",
            word_count(col("text")).alias("size"),
            sampling_key.alias("key"),
        )
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted_sources = _join_on_source(
        source_sizes, weights.select("source", "weight"), spread="source"
    )
    targets = _allocate_word_budget(weighted_sources, budget, max_epochs)
    cumulative_sizes = running_totals(
        doc_sizes, ["source"], ["key", "doc_id"], reached=col("size")
    )

    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - full_epochs * col("source_size")
    copies = full_epochs + (col("reached") - col("size") / 2 < remainder).cast("long")
    return _join_on_source(cumulative_sizes, targets, spread="doc_id").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def resample_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each document ``copies`` times, keeping all columns."""
    copy_overrides = lookup(mix.filter(col("copies") != 1).select("doc_id", "copies"))
    copies = coalesce("copies", lit(1)).cast("int")
    return (
        docs.select("doc_id", struct("*").alias("row"))
        .join(copy_overrides, "doc_id", "left")
        .select("row", explode(array_repeat(lit(0), copies)))
        .select("row.*")
    )


def _allocate_word_budget(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: equal words per unit weight, up to each source's cap.

    Sources saturate in order of capacity divided by weight. Each source gives a candidate level by
    assuming that only the preceding sources are saturated. Every candidate is a lower bound on the
    true level, and the largest one equals it.
    """
    capacity = col("source_size") * float(max_epochs)
    sources = materialize(
        sources.withColumn("weight", greatest(nanvl("weight", lit(0.0)), lit(0.0)))
    )
    (total_words,) = sources.agg(F.sum("source_size")).first()
    cumulative_totals = running_totals(
        sources.filter(col("weight") > 0),
        [],
        [capacity / col("weight"), "source"],
        limits=capacity,
        weights=col("weight"),
    )
    remaining_budget = budget * (total_words or 0) - (col("limits") - capacity)
    remaining_weight = col("weights_total") - col("weights") + col("weight")
    (words_per_weight,) = cumulative_totals.agg(
        F.max(remaining_budget / remaining_weight)
    ).first()
    target = least(capacity, (words_per_weight or 0.0) * col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def _join_on_source(df: DataFrame, sources: DataFrame, spread: str) -> DataFrame:
    """Join per-source columns onto ``df``. The join key is a struct so that null sources match."""
    join_key = struct("source").alias("source_key")
    source_lookup = build_salted_lookup(
        sources.select(join_key, "*").drop("source"), "source_key"
    )
    return source_lookup.attach_to(df.select(join_key, "*"), spread=[spread]).drop(
        "source_key"
    )
