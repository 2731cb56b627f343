"""Confidence intervals for differences in model scores, using a bootstrap over stores."""

import math
from collections.abc import Sequence
from itertools import accumulate, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    percentile,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from demandcast.operators.joins import get_shuffle_partitions

REPLICATES = 2000

# CDF of a Poisson distribution with mean 1, truncated at the resolution of 32 random bits.
_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(count) for count in range(13))
)


def bootstrap_difference_intervals(
    scored: DataFrame,
    models: Sequence[str],
    coverage: float = 0.95,
    replicates: int = REPLICATES,
) -> DataFrame:
    """Return the WMAPE ``difference`` and its confidence interval for each pair of models.

    Resamples whole stores, since errors are correlated within a store. Each replicate gives every
    store a Poisson weight derived from a hash of its id. This needs no list of all stores, allows
    partial aggregation before the shuffle, and does not depend on row order.
    """
    abs_error = F.abs(col("qty") - col("yhat"))
    models = sorted(models)
    store_totals = scored.groupBy("store_id").agg(
        F.sum(when(col("model") == models[0], F.abs("qty"))).alias("abs_qty"),
        *(
            F.sum(when(col("model") == model, abs_error)).alias(model)
            for model in models
        ),
    )

    # Replicate 0 is the original sample (every store has weight 1) and gives the point estimate.
    is_original = col("replicate") == 0
    replicate_totals = (
        store_totals.repartition(
            get_shuffle_partitions(store_totals), xxhash64("store_id")
        )
        .withColumn("replicate", explode(sequence(lit(0), lit(replicates))))
        .withColumn(
            "draws",
            when(is_original, 1).otherwise(_sample_poisson("store_id", "replicate")),
        )
        .groupBy("replicate")
        .agg(
            F.count("*").alias("n_stores"),
            *(
                F.sum(col("draws") * col(name)).alias(name)
                for name in ("abs_qty", *models)
            ),
        )
    )

    def compare_pair(model_a: str, model_b: str) -> Column:
        difference = try_divide(col(model_a) - col(model_b), "abs_qty")
        lower, upper = (
            F.round(
                percentile(when(~is_original, difference), 0.5 + sign * coverage / 2),
                12,
            )
            for sign in (-1, 1)
        )
        return struct(
            lit(model_a).alias("model_a"),
            lit(model_b).alias("model_b"),
            coalesce(F.max("n_stores"), lit(0)).alias("n_stores"),
            F.max(when(is_original, difference)).alias("difference"),
            lower.alias("diff_low"),
            upper.alias("diff_high"),
        )

    pairs = array(*(compare_pair(a, b) for a, b in combinations(models, 2)))
    return replicate_totals.agg(pairs.alias("pairs")).select(inline("pairs"))


def _sample_poisson(*seed_cols: str) -> Column:
    uniform = shiftrightunsigned(xxhash64(*seed_cols), 32) / 2**32
    count = when(uniform < _POISSON_CDF[0], 0)
    for value, cumulative_prob in enumerate(_POISSON_CDF[1:], 1):
        count = count.when(uniform < cumulative_prob, value)
    return count.otherwise(len(_POISSON_CDF))
