"""Mixing sources to target weights by Poisson replication, with built-in functions only."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    least,
    lit,
    log,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from sectionqc.llm.frames import (
    broadcast_if_small,
    evaluate_once,
    unique_column_name,
    text_or_empty,
)
from sectionqc.workspace import stage_as_parquet


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Per ``source``: its ``n_bytes`` of text, its ``target_share`` of the mixture's bytes, and the
    ``rate`` at which its documents must repeat for a mixture of ``epochs`` times the corpus.

    ``weights`` need not sum to 1. A source that they leave out gets nothing, and the weight of a
    source without text goes to the others. Without ``weights``, shares follow the sources' sizes
    to the power of ``1 / temperature``. A null source is a source, with the key ``None``.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "temperature must be above 0; epochs and weights finite and at least 0."
        )
    size = col("n_bytes")
    source = col("source").cast("string")
    sources = docs.groupBy(source.alias("source"))
    sizes = stage_as_parquet(
        sources.agg(F.sum(octet_length(text_or_empty())).alias("n_bytes"))
    )
    if weights is None:
        wish = F.pow(size, 1 / temperature)
    else:
        listed = (
            when(source.eqNullSafe(name), float(share))
            for name, share in weights.items()
        )
        wish = coalesce(*listed, lit(0.0))
    wish = when(size > 0, wish).otherwise(0.0)
    all_bytes, all_wishes = sizes.agg(F.sum(size), F.sum(wish)).first()
    share = wish / (all_wishes or 1.0)
    rate = zeroifnull(try_divide(share * float(epochs * (all_bytes or 0)), size))
    return sizes.withColumns({"target_share": share, "rate": rate})


def poisson_quantile(uniform: Column, mean: Column) -> Column:
    """The smallest k whose Poisson distribution function exceeds ``uniform``, which is in [0, 1).

    Terms are carried as logarithms, since the first ones underflow when the mean is large. What
    lies beyond the last term is below the precision of a double.
    """

    def add_term(state: Column, k: Column) -> Column:
        below = state["below"] + exp(state["log_term"])
        following = struct(
            (state["log_term"] + log(mean / (k + 1))).alias("log_term"),
            below.alias("below"),
            k.alias("count"),
        )
        return when(state["below"] > uniform, state).otherwise(following)

    start = struct(
        (-mean).alias("log_term"),
        lit(0.0).alias("below"),
        lit(0).cast("long").alias("count"),
    )
    terms = sequence(lit(0), ceil(mean + 9 * sqrt(mean) + 12))
    return aggregate(terms, start, add_term)["count"]


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    batch_copies: int = 64,
) -> DataFrame:
    """Repeat each row a Poisson number of times, at its source's rate, in one random order.

    See ``repetition_rates`` for the targets. Returns the columns of ``docs``, ``n_copies``,
    ``copy_no`` from 0, and the ``shuffle_key`` that the rows are sorted by. Counts and keys are
    hashes of ``seed`` and ``doc_id`` (the text where that is null), so they depend neither on
    partitions nor on retries, and repeated rows each get the same count. Sources with a rate
    above ``batch_copies`` are spread over the cluster in such batches before they multiply.
    """
    rates = compute_repetition_rates(docs, weights, temperature, epochs)
    key, rate, count, first = (
        unique_column_name(docs, x) for x in ("key", "rate", "count", "first")
    )
    lookup = broadcast_if_small(
        rates.select("source", "rate").toDF(key, rate), zeroifnull(octet_length(key))
    )
    identity = coalesce(col("doc_id").cast("long"), xxhash64(text_or_empty()))
    uniform = shiftrightunsigned(xxhash64(lit(seed), identity), 11) / float(1 << 53)
    rated = docs.join(lookup, col("source").cast("string").eqNullSafe(col(key)))
    drawn = rated.withColumn(count, evaluate_once(poisson_quantile(uniform, col(rate))))
    batches = drawn.filter(col(count) > 0).withColumn(
        first, explode(sequence(lit(0), col(count) - 1, lit(batch_copies)))
    )
    if not rates.filter(col("rate") > batch_copies).isEmpty():
        boosted = col(rate) > batch_copies
        spread = batches.filter(boosted).repartition(identity, first)
        batches = batches.filter(~boosted).union(spread)

    last = least(col(first) + batch_copies, col(count)) - 1
    copies = batches.withColumn("n_copies", col(count))
    copies = copies.withColumn("copy_no", explode(sequence(col(first), last)))
    keyed = copies.withColumn("shuffle_key", xxhash64(lit(seed), identity, "copy_no"))
    return keyed.drop(key, rate, count, first).orderBy("shuffle_key")
