"""Joins and filters that handle data skew, where one experiment or barcode holds most rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    expr,
    floor,
    get,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from sectionqc.functions.paths import parent_folder
from sectionqc.workspace import checkpoint_and_count, get_shuffle_partitions

# Each key gets NUM_SALTS salts per round, with one round for every _PARTITIONS_PER_ROUND
# shuffle partitions in the session (at least one round, at most _MAX_ROUNDS).
NUM_SALTS = 16
_PARTITIONS_PER_ROUND = 128
_MAX_ROUNDS = 32

# Maximum number of experiments in a predicate pushed down to the Parquet reader.
PUSHDOWN_LIMIT = 500

# Broadcast limits for 8-byte hashes and for narrow rows (a path and a few numbers).
BROADCAST_HASHES = 2_000_000
BROADCAST_ROWS = 200_000

# Target row count for a task that buffers all its rows to sort them or find duplicates.
TASK_ROWS = 500_000


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses all cores and averages at most ``TASK_ROWS`` rows per task."""
    return max(math.ceil(n_rows / TASK_ROWS), spark.sparkContext.defaultParallelism)


def repartition_evenly(rows: DataFrame, partition_key: Column) -> DataFrame:
    """Repartition by key into balanced, bounded partitions, adding the partition ID as ``_task``.

    ``partition_key`` is a struct of a small ``shard`` number and a ``hash``; rows with the same
    key stay together. Cumulative shard counts are split into equal ranges, so a large shard spans
    many partitions and small shards share one.
    """
    counts = dict(rows.groupBy(partition_key["shard"]).count().collect())
    sizes = [counts.get(shard, 0) for shard in range(max(counts, default=0) + 1)]
    *offsets, n_rows = accumulate(sizes, initial=0)
    n_tasks = compute_task_count(rows.sparkSession, n_rows)
    offset, size = (
        get(
            expr(f"array({', '.join(f'{n}L' for n in values)})"), partition_key["shard"]
        )
        for values in (offsets, sizes)
    )
    position = offset + pmod(partition_key["hash"], greatest(size, lit(1)))
    partition_id = floor(position / max(n_rows, 1) * n_tasks).cast("int")
    return rows.withColumn("_task", partition_id).repartitionById(n_tasks, "_task")


def _salt(spread_by: Sequence[str], n_rounds: int = 1) -> Column:
    return pmod(xxhash64(*spread_by), lit(NUM_SALTS * n_rounds))


def collect_used_salts(spread_by: Sequence[str]) -> Column:
    """Aggregate a key's salts into a bitmask, so ``salted_join`` replicates fewer rows."""
    salt_bit = call_function("shiftleft", lit(1), _salt(spread_by).cast("int"))
    return bit_or(salt_bit).alias("_salts")


def salted_join(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a many-to-one join, salting the keys so a hot key doesn't overload a single task.

    The salt is derived from the ``spread_by`` columns. Both sides are then plain shuffles, which
    adaptive query execution can split further; it can't do that when one side comes directly
    from an aggregation on the join key.
    """
    # Unlike explode, unpivot is reflected in the size estimate used to choose a broadcast join.
    salt_cols = [f"_salt_{salt}" for salt in range(NUM_SALTS)]
    replicated = (
        per_key.selectExpr(
            "*", *(f"{salt}L AS {name}" for salt, name in enumerate(salt_cols))
        )
        .unpivot(per_key.columns, salt_cols, "_name", "_salt")
        .drop("_name")
    )
    if "_salts" in per_key.columns:
        replicated = replicated.filter("bit_get(_salts, int(_salt)) = 1").drop("_salts")
    n_rounds = min(
        max(get_shuffle_partitions(rows.sparkSession) // _PARTITIONS_PER_ROUND, 1),
        _MAX_ROUNDS,
    )
    if n_rounds > 1:
        expanded_salts = expr(
            f"explode(sequence(_salt, {NUM_SALTS * n_rounds - 1}, {NUM_SALTS}))"
        )
        replicated = replicated.withColumn("_salt", expanded_salts).hint("merge")
    salted = rows.withColumn("_salt", _salt(spread_by, n_rounds))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    n_keys: int | None = None,
) -> DataFrame:
    """Broadcast a small ``per_key`` to avoid shuffling ``rows``; otherwise use a salted join.

    ``per_key`` is counted unless ``n_keys`` gives an upper bound on its row count.
    """
    if n_keys is None:
        per_key, n_keys = checkpoint_and_count(per_key)
    if n_keys <= BROADCAST_ROWS:
        return rows.join(broadcast(per_key), list(keys), how)
    return salted_join(rows, per_key, keys, spread_by, how)


def lookup_join(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Run a left ``salted_join`` when ``per_key`` is too large to replicate for every salt."""
    matched_lookup = (
        rows.groupBy(*keys).agg(collect_used_salts(spread_by)).join(per_key, list(keys))
    )
    return salted_join(rows, matched_lookup, keys, spread_by, "left")


def semi_join_on_hash(rows: DataFrame, hashes: DataFrame) -> DataFrame:
    """Semi-join on the single column of ``hashes``, broadcasting it if its row count is small."""
    hashes, n_hashes = checkpoint_and_count(hashes)
    lookup = broadcast(hashes) if n_hashes <= BROADCAST_HASHES else hashes
    return rows.join(lookup, hashes.columns, "semi")


def build_experiment_prefilter(experiments: DataFrame) -> Callable[..., DataFrame]:
    """Build a filter that drops rows outside ``experiments`` before they are shuffled.

    The strategy depends on the number of experiments: predicate pushdown, a broadcast semi-join
    on path hashes or, for a very large list, no filtering. Rows of other experiments may remain,
    so callers must still join their aggregates to ``experiments``. Given a ``file_name``, the
    returned function filters a listing of such files by ``file_path``.
    """
    paths = experiments.select("experiment_path").distinct()
    pushdown_paths = sorted(
        row.experiment_path for row in paths.limit(PUSHDOWN_LIMIT + 1).collect()
    )
    exceeds_broadcast_limit = (
        len(pushdown_paths) > PUSHDOWN_LIMIT and paths.count() > BROADCAST_HASHES
    )

    def prefilter(rows: DataFrame, file_name: str | None = None) -> DataFrame:
        if exceeds_broadcast_limit:
            return rows
        if len(pushdown_paths) > PUSHDOWN_LIMIT:
            folder = parent_folder("file_path") if file_name else col("experiment_path")
            hashes = broadcast(
                paths.select(xxhash64("experiment_path").alias("_wanted"))
            )
            return rows.join(hashes, xxhash64(folder) == col("_wanted"), "semi")
        if file_name:
            return rows.filter(
                col("file_path").isin(
                    [f"{path}/{file_name}" for path in pushdown_paths]
                )
            )
        return rows.filter(col("experiment_path").isin(pushdown_paths))

    return prefilter
