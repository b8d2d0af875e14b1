"""Summaries of large sections: multi-resolution density maps, samples and mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    log2,
    posexplode,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from sectionqc.functions.bitsets import explode_id_bits, with_id_bit
from sectionqc.functions.grid import has_position, grid_cell_columns
from sectionqc.operators import skew
from sectionqc.operators.bins import passes_filter
from sectionqc.operators.ordering import window_by
from sectionqc.settings import DEFAULT_SETTINGS, Settings
from sectionqc.workspace import checkpoint_and_count

FINEST_EDGE_UM = 20
ZOOM_LEVELS = 6
PREVIEW_SIZE = 500

# 2**14 registers give a standard error below 1% in at most 8 KB per sketch.
_SKETCH_BITS = 14


def density_maps(
    transcripts: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    finest_um: int = FINEST_EDGE_UM,
    levels: int = ZOOM_LEVELS,
) -> DataFrame:
    """Compute transcript count, gene count and density per grid cell at each zoom level.

    Cell size starts at ``finest_um`` and doubles per level. Distinct counts are not additive across
    levels, but first occurrences are. Each cell is a contiguous range on a Z-order curve, so a
    gene's previous position determines the levels at which a row is its first occurrence in a
    cell. Per-gene rows are therefore processed once rather than once per level.
    """
    top_cell_keys = ["experiment_path", "top_x", "top_y"]
    fine_cell_keys = ["fine_x", "fine_y"]
    z_order_terms = (
        f"{4**k} * (2 * bit_get(fine_x, {k}) + bit_get(fine_y, {k}))"
        for k in range(levels)
    )
    gene_window = window_by(*top_cell_keys, "feature_name").orderBy("z_order")
    first_occurrence_counts = ", ".join(
        f"count_if(feature_name IS NOT NULL AND shiftright(z_order ^ previous, {2 * level}) != 0)"
        for level in range(levels)
    )
    return (
        transcripts.filter(passes_filter(settings) & has_position())
        .groupBy(
            "experiment_path", *grid_cell_columns("fine", finest_um), "feature_name"
        )
        .agg(count("*").alias("n"))
        .withColumns(
            {f"top_{axis}": shiftright(f"fine_{axis}", levels - 1) for axis in "xy"}
        )
        .repartition(*top_cell_keys)
        .withColumn("z_order", expr(" + ".join(z_order_terms)))
        .withColumn("previous", lag("z_order", default=-1).over(gene_window))
        .groupBy(*top_cell_keys, *fine_cell_keys)
        .agg(
            F.sum("n").alias("n"),
            expr(f"array({first_occurrence_counts}) AS sightings"),
        )
        .select("*", posexplode("sightings").alias("level", "new_genes"))
        .groupBy(
            *top_cell_keys,
            expr(f"shiftleft({finest_um}, level) AS edge_um"),
            *(
                expr(f"shiftright(fine_{axis}, level) AS square_{axis}")
                for axis in "xy"
            ),
        )
        .agg(F.sum("n").alias("n_transcripts"), F.sum("new_genes").alias("n_genes"))
        .drop("top_x", "top_y")
        .withColumn("density_um2", expr("n_transcripts / pow(edge_um, 2)"))
    )


def sample_for_preview(
    transcripts: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    size: int = PREVIEW_SIZE,
) -> DataFrame:
    """Sample the ``size`` transcripts with the lowest hashes per experiment, adding ``n_eligible``.

    A log2 histogram of the hashes gives an exact cutoff bucket, so only a small multiple of
    ``size`` rows is ranked per experiment, however large it is. If there are too many experiments
    to broadcast the cutoffs, each task ranks its rows locally and shuffles only the lowest.
    """
    transcript_keys = ["experiment_path", "transcript_id"]
    sample_hash = shiftrightunsigned(xxhash64(*transcript_keys), 1)
    hash_magnitude = floor(log2(sample_hash.cast("double") + 1))
    eligible = transcripts.filter(passes_filter(settings) & has_position())
    experiment_window = window_by("experiment_path")
    grouped_by_word = with_id_bit(eligible).groupBy("experiment_path", "word")
    cutoffs, n_experiments = checkpoint_and_count(
        explode_id_bits(grouped_by_word.agg(bit_or("bit").alias("ids")))
        .groupBy("experiment_path", hash_magnitude.alias("magnitude"))
        .agg(count("*").alias("n"))
        .withColumn(
            "n_lower",
            F.sum("n").over(experiment_window.orderBy("magnitude")) - col("n"),
        )
        .groupBy("experiment_path")
        .agg(
            F.sum("n").alias("n_eligible"),
            expr(f"max(if(n_lower < {size}, magnitude, null)) AS last_magnitude"),
        )
    )
    if n_experiments <= skew.BROADCAST_ROWS:
        eligible = eligible.join(broadcast(cutoffs), "experiment_path")
        eligible = eligible.filter(hash_magnitude <= col("last_magnitude"))
    output_columns = [*transcript_keys, "feature_name", "x_um", "y_um"]
    return (
        eligible.withColumn(
            "place",
            dense_rank().over(experiment_window.orderBy(sample_hash, "transcript_id")),
        )
        .filter(col("place") <= size)
        .select(*output_columns)
        .distinct()
        .join(cutoffs, "experiment_path")
        .select(*output_columns, "n_eligible")
    )


def build_coverage_sketches(
    transcripts: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the filtered count, HyperLogLog sketches of genes and bins, and an order-independent
    checksum of the rows (``digest``) per ``source_file`` and experiment."""
    row_hash = F.hash("transcript_id", "feature_name", "x_um", "y_um")
    gene_hash = when(col("feature_name").isNotNull(), xxhash64("feature_name"))
    bin_hash = xxhash64("experiment_path", *grid_cell_columns("bin", settings.bin_um))
    return (
        transcripts.filter(passes_filter(settings))
        .groupBy("source_file", "experiment_path")
        .agg(
            F.sum(row_hash).alias("digest"),
            count("*").alias("n_transcripts"),
            hll_sketch_agg(gene_hash, _SKETCH_BITS).alias("genes"),
            hll_sketch_agg(when(has_position(), bin_hash), _SKETCH_BITS).alias("bins"),
        )
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Merge sketches across source files to estimate coverage per experiment and overall."""
    estimates = [
        coalesce(F.sum("n_transcripts"), lit(0)).alias("filtered_transcript_count"),
        hll_sketch_estimate(hll_union_agg("genes")).alias("n_genes_estimate"),
        hll_sketch_estimate(hll_union_agg("bins")).alias("n_bins_estimate"),
    ]
    per_experiment = sketches.groupBy("experiment_path").agg(*estimates)
    overall = sketches.agg(*estimates)
    return per_experiment.selectExpr("'experiment' AS scope", "*").union(
        overall.selectExpr("'all'", "''", "*")
    )
