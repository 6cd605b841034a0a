"""Mix sources to target weights using Poisson resampling."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payloom.llm.columns import AliasedTable, let, null_as_empty, hash_to_unit_interval
from payloom.llm.steps import checkpoint_with_totals
from payloom.operators.joins import lookup_join

Weights = Mapping[str | None, float]


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``.

    Terms are computed in log space to avoid underflow for large means. The search stops ten
    standard deviations above the mean, where the remaining tail mass is below double precision.
    """

    def invert_cdf(probability: Column) -> Column:
        def add_term(acc: Column, count: Column) -> Column:
            cdf = acc["mass"] + F.exp(acc["log_term"])
            return F.struct(
                (acc["log_term"] + F.log(mean / count)).alias("log_term"),
                cdf.alias("mass"),
                F.when(cdf < probability, count).otherwise(acc["count"]).alias("count"),
            )

        counts = F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 10).cast("int"))
        initial = F.struct(
            (-mean).alias("log_term"), F.lit(0.0).alias("mass"), F.lit(0).alias("count")
        )
        return F.aggregate(counts, initial, add_term)["count"]

    return F.when(mean > 0, let(probability, invert_cdf)).otherwise(0)


def compute_sampling_rates(
    docs: DataFrame,
    weights: Weights | None = None,
    *,
    volume: float = 1.0,
    exponent: float = 0.5,
) -> DataFrame:
    """Return each ``source`` with its ``chars``, ``target_share`` and required sampling ``rate``.

    Shares are measured in characters, for an output ``volume`` times the size of the corpus. They
    are proportional to ``weights``, and unlisted sources get a share of zero. Without weights, they
    are proportional to source size raised to ``exponent``, which upweights small sources. The
    weight of a source that is missing or has no text is redistributed to the others.
    """
    if not all(0 <= value < math.inf for value in (volume, *(weights or {}).values())):
        raise ValueError("weights and volume must be finite and not negative")
    sizes = docs.groupBy("source").agg(
        F.sum(F.length(null_as_empty("text"))).alias("chars")
    )
    if weights is None:
        weight = F.pow("chars", exponent)
    else:
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    sizes = sizes.withColumn(
        "weight", F.when(F.col("chars") > 0, weight).otherwise(0.0)
    )
    sizes, totals = checkpoint_with_totals(
        sizes, chars=F.sum("chars"), weight=F.sum("weight")
    )
    share = F.col("weight") / (totals["weight"] or 1.0)
    rate = share * (volume * totals["chars"]) / F.greatest("chars", F.lit(1))
    return sizes.select(
        "source", "chars", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    *,
    volume: float = 1.0,
    exponent: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each source to its target share and shuffle the result.

    The number of copies of each document (``doc_id``, ``text``, ``source``) is Poisson-distributed,
    with its source's rate from ``compute_sampling_rates`` as the mean. Output rows include that
    ``rate``, a zero-based ``copy`` number, and the ``shuffle_key`` used to sort the whole result.
    Counts and keys are derived by hashing the seed and the document, so they are deterministic
    regardless of partitioning or retries.

    Null sources are treated as one source, keyed by ``None`` in the weights. Null text counts as
    empty, and long texts count at full length. IDs may be null or duplicated; identical rows get
    the same count and keys, so deduplicate first. Other columns pass through unless an output
    column has the same name, and empty input returns no rows.
    """
    rates = compute_sampling_rates(docs, weights, volume=volume, exponent=exponent)
    aliased = AliasedTable(docs)
    doc_hash = F.xxhash64(
        F.lit(seed), aliased["doc_id"], aliased["source"], aliased["text"]
    )
    keyed = aliased.rows.withColumns(
        {"origin": F.xxhash64(aliased["source"]), "draw": doc_hash}
    )
    rate_lookup = rates.select(F.xxhash64("source").alias("origin"), "rate")
    copies = F.array_repeat(
        "draw", poisson_quantile(hash_to_unit_interval(F.col("draw")), F.col("rate"))
    )
    mixed = (
        lookup_join(keyed, rate_lookup, ["origin"])
        .select("*", F.posexplode(copies).alias("copy", "drawn"))
        .withColumns(
            {"shuffle_key": F.xxhash64("drawn", "copy"), "task": F.spark_partition_id()}
        )
        # Identical rows share a key, so also sort by input partition to avoid skew from duplicates.
        .orderBy("shuffle_key", "task")
    )
    return aliased.restored(
        mixed, **{name: F.col(name) for name in ("rate", "copy", "shuffle_key")}
    )
