"""Running totals, row numbers and exact quantiles that never sort a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    percentile_approx,
    sort_array,
    struct,
    when,
    xxhash64,
)

_RANGES_PER_PARTITION = 16
_MAX_RANGES = 4096

# The quantile sketch has a rank error of 1 / accuracy; the bracket allows for four times that.
_SKETCH_ACCURACY = 10_000
_BRACKET_ERROR_FACTOR = 4


def window_by(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys``, optimised for common prefixes such as in paths.

    Spark sorts on an eight-byte prefix before comparing full keys, so a hash is the leading key.
    """
    return Window.partitionBy(xxhash64(*keys), *keys)


def _with_range_bucket(
    df: DataFrame, columns: Sequence[str], n_ranges: int
) -> DataFrame:
    """Add ``_range``, which buckets rows into similarly sized ranges ordered by ``columns``.

    The boundaries are the rows with the lowest hashes. This sample is deterministic, so a
    retried task assigns the same ranges.
    """
    sample = df.select(struct(*columns).alias("key")).orderBy(xxhash64("key"), "key")
    boundaries = (
        sample.limit(n_ranges - 1).agg(sort_array(collect_list("key"))).scalar()
    )
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range((n_ranges - 1).bit_length()))
    )
    binary_search = f"""aggregate(array({steps}), 0,
        (at, step) -> if(get(_cuts, at + step - 1) <= _key, at + step, at))"""
    return (
        df.withColumns({"_cuts": boundaries, "_key": struct(*columns)})
        .withColumn("_range", F.expr(binary_search))
        .drop("_cuts", "_key")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Add an inclusive running total for each output name and SQL expression in ``sum_exprs``.

    Each range of the sort order is summed in its own window partition, then offset by the totals
    of earlier ranges. ``order_by`` must be unique within a group. The groups must be a small,
    fixed set, such as cohorts, because one offset row per group and range is broadcast.
    ``df`` is scanned three times.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = min(_MAX_RANGES, _RANGES_PER_PARTITION * n_partitions)
    bucketed = _with_range_bucket(df, [*keys, *order_by], n_ranges)
    partition_keys = [*keys, "_range"]
    offsets = (
        bucketed.groupBy(*partition_keys)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()))
        .withColumn("_range", F.expr(f"explode(sequence(_range + 1, {n_ranges}))"))
        .groupBy(*partition_keys)
        .agg(*(F.expr(f"sum({name}) AS _before_{name}") for name in sum_exprs))
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = bucketed.withColumns(
        {
            name: F.sum(F.expr(expr)).over(running_window)
            for name, expr in sum_exprs.items()
        }
    )
    return local_totals.join(broadcast(offsets), partition_keys, "left").selectExpr(
        *(f"`{name}`" for name in df.columns),
        *(f"{name} + coalesce(_before_{name}, 0) AS {name}" for name in sum_exprs),
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Add consecutive 1-based row numbers ordered by ``order_by``, which must be a unique key."""
    return with_running_totals(df, [], order_by, {output_column: "1L"})


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    extra_aggs: Sequence[Column] = (),
    accuracy: int = _SKETCH_ACCURACY,
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of ``column`` for each group.

    Spark's exact percentile holds all distinct values of a group in memory. To limit memory use,
    a sketch first brackets each quantile, and values are clamped to the bracket's bounds. This
    preserves the quantile while leaving only the few distinct values inside the bracket.

    Args:
        probabilities: Maps output column names to probabilities, such as ``{"median": 0.5}``.
        join_fn: Joins ``df`` to a DataFrame with one row per group.
        extra_aggs: Additional aggregates to compute in the same pass.
    """
    margin = _BRACKET_ERROR_FACTOR / accuracy
    bound_probabilities = [
        min(1.0, max(0.0, probability + offset))
        for probability in probabilities.values()
        for offset in (-margin, margin)
    ]
    approx_bounds = percentile_approx(column, bound_probabilities, accuracy)
    # Skip small groups: the margin is less than one row, and they don't need a bracket.
    brackets = df.groupBy(*keys).agg(
        when(count(column) > accuracy, approx_bounds).alias("_ends")
    )
    quantiles = (
        F.expr(
            f"percentile(least(greatest({column}, _ends[{2 * i}]), _ends[{2 * i + 1}]), {probability}D)"
        ).alias(name)
        for i, (name, probability) in enumerate(probabilities.items())
    )
    return join_fn(df, brackets).groupBy(*keys).agg(*extra_aggs, *quantiles)
