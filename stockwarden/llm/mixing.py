"""Resample a corpus so that each source makes up its target share of the text.

A source's repetition rate is its target size divided by its actual size. Each document's copy
count is sampled from a Poisson distribution with that mean, using a hash as the quantile. This
avoids grouping documents by source and keeps sampling deterministic across task retries.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwarden.llm.columns import sanitize_text
from stockwarden.scale.joins import broadcast_if_small, lookup_join
from stockwarden.session import materialize

ADDED_COLUMNS = ("repetition_rate", "n_copies", "copy_index", "shuffle_key")

# A document's copies are generated in chunks of this size, which can be spread across tasks.
_COPY_CHUNK_SIZE = 1024


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    smoothing: float = 0.5,
) -> DataFrame:
    """Compute the `size`, `target_share` and `repetition_rate` of each `source`.

    A document's size is its character count plus one end marker, so no source has size zero.
    Shares are `weights` normalized over the sources present; unlisted sources get a zero share.
    Without `weights`, shares are proportional to `size ** smoothing`, which upsamples small
    sources. The mixture is `epochs` times the corpus size. Null is treated as a separate source.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("Weights and epochs must be finite and not negative.")
    if weights is None:
        weight = F.pow("size", smoothing)
    else:
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), share)
            for name, share in weights.items()
        )
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    sizes = docs.groupBy("source").agg(
        F.sum(F.length(sanitize_text()) + 1).alias("size")
    )
    sources = materialize(sizes.withColumn("weight", weight))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / F.col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("repetition_rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    smoothing: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Resample `docs` to the target source shares, in a random order determined by `seed`.

    See `repetition_rates` for the targets. The result is sorted by `shuffle_key` across and within
    partitions, and `ADDED_COLUMNS` overwrite any input columns of the same name. Null and empty
    texts are sampled normally. Duplicates on `doc_id`, `source` and `text` are counted separately
    and get identical random draws. Empty input produces empty output.
    """
    rates = repetition_rates(docs, weights, epochs, smoothing)
    max_rate = rates.agg(F.max("repetition_rate")).first()[0] or 0
    rates = rates.select(_source_key(), "repetition_rate")

    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "source", "text")
    # Alias the input columns by position to avoid name collisions.
    original_names = {
        f"_{position}": name for position, name in enumerate(docs.columns)
    }
    keyed_docs = docs.select("*", _source_key(), sample_hash).toDF(
        *original_names, "source_key", "draw"
    )
    sampled = lookup_join(
        keyed_docs, broadcast_if_small(rates), "source_key"
    ).withColumn(
        "n_copies",
        poisson_quantile(_hash_to_uniform(F.col("draw")), F.col("repetition_rate")),
    )
    chunks = sampled.withColumn(
        "lot", F.explode(_range_array(F.lit(0), F.col("n_copies"), _COPY_CHUNK_SIZE))
    )
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if max_rate > _COPY_CHUNK_SIZE:
        chunks = chunks.repartition(num_partitions, "draw", "lot")
    copy_indices = _range_array(
        F.col("lot"), F.least(F.col("lot") + _COPY_CHUNK_SIZE, "n_copies"), 1
    )
    copies = chunks.withColumn("copy_index", F.explode(copy_indices)).withColumn(
        "shuffle_key", _hash_to_uniform(F.xxhash64("draw", "copy_index"))
    )
    # Keys are uniform, so equal-width ranges balance the partitions without a sort's sampling pass.
    shuffled = copies.repartitionById(
        num_partitions, (F.col("shuffle_key") * num_partitions).cast("int")
    ).sortWithinPartitions("shuffle_key")
    input_cols = (
        F.col(alias).alias(name)
        for alias, name in original_names.items()
        if name.lower() not in ADDED_COLUMNS
    )
    return shuffled.select(*input_cols, *ADDED_COLUMNS)


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds `probability`.

    The PMF is computed in log space because `exp(-mean)` underflows for means of 746 and above.
    The search stops about ten standard deviations above the mean, where the remaining tail
    probability is below machine epsilon.
    """

    def make_state(log_pmf: Column, cdf: Column, count: Column) -> Column:
        return F.struct(
            log_pmf.alias("log_mass"), cdf.alias("total"), count.alias("count")
        )

    def update_state(state: Column, count: Column) -> Column:
        log_pmf = state["log_mass"] + F.log(mean / count)
        next_state = make_state(log_pmf, state["total"] + F.exp(log_pmf), count)
        return F.when(state["total"] > probability, state).otherwise(next_state)

    counts = F.sequence(F.lit(1), F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int"))
    return F.aggregate(counts, make_state(-mean, F.exp(-mean), F.lit(0)), update_state)[
        "count"
    ]


def _source_key() -> Column:
    """Hash the source to a fixed-width join key, so the row count bounds the broadcast size."""
    return F.unhex(F.md5(F.col("source").cast("string"))).alias("source_key")


def _hash_to_uniform(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 11) / float(2**53)


def _range_array(start: Column, stop: Column, step: int) -> Column:
    return F.when(start < stop, F.sequence(start, stop - 1, F.lit(step)))
