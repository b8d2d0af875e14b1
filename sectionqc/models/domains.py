"""Expression domains: k-means on the gene proportions of tissue tiles, for all panels at once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    first,
    lit,
    map_from_arrays,
    row_number,
    sort_array,
)

from sectionqc.functions.grid import BINS_PER_TILE_EDGE, has_position, grid_cell_columns
from sectionqc.operators.bins import passes_filter
from sectionqc.operators.skew import broadcast_or_salted_join, salted_join
from sectionqc.schemas import TILE_KEYS
from sectionqc.settings import DEFAULT_SETTINGS, Settings
from sectionqc.workspace import checkpoint, checkpoint_and_count

NUM_DOMAINS = 5
MIN_TILE_TRANSCRIPTS = 20

# A panel has converged once at most this fraction of its tiles would change domain.
CONVERGENCE_TOLERANCE = 0.02

# A cluster centre is a dense ``mean`` vector indexed by ``gene_no``, with its squared ``norm``.
_CENTRES_TYPE = "array<struct<mean: array<double>, norm: double>>"


def tile_profiles(
    transcripts: DataFrame, panels: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute gene proportions (``profile``) for tiles with enough named, filtered transcripts."""
    is_valid = (
        passes_filter(settings) & has_position() & col("feature_name").isNotNull()
    )
    profile_expr = "transform(genes, gene -> struct(gene.feature_name, gene.n / n_transcripts AS share))"
    tiles = (
        transcripts.filter(is_valid)
        .select("*", *grid_cell_columns("tile", BINS_PER_TILE_EDGE * settings.bin_um))
        .groupBy(*TILE_KEYS, "feature_name")
        .agg(count("*").alias("n"))
        .groupBy(*TILE_KEYS)
        .agg(
            F.sum("n").alias("n_transcripts"),
            expr("collect_list(struct(feature_name, n)) AS genes"),
        )
        .filter(col("n_transcripts") >= MIN_TILE_TRANSCRIPTS)
    )
    return salted_join(tiles, panels, ["experiment_path"], TILE_KEYS).selectExpr(
        *TILE_KEYS, "gene_panel", "n_transcripts", f"{profile_expr} AS profile"
    )


def domain_means(assigned_tiles: DataFrame) -> DataFrame:
    """Compute each domain's mean profile, with one ``share`` per gene that occurs in it."""
    domain_keys = ["gene_panel", "domain_no"]
    return (
        assigned_tiles.selectExpr(*domain_keys, "inline(profile)")
        .groupBy(*domain_keys, "feature_name")
        .agg(F.sum("share").alias("share"))
        .withColumn(
            "share",
            col("share") / F.sum("share").over(Window.partitionBy(*domain_keys)),
        )
    )


def _as_centres(means: str) -> str:
    squared_norm = "aggregate(mean, 0D, (so_far, share) -> so_far + share * share)"
    return f"transform({means}, mean -> named_struct('mean', mean, 'norm', {squared_norm}))"


def _squared_distances(centres: str) -> str:
    """Build SQL for a tile's squared distance to each centre, iterating only over its own genes."""
    merge_expr = "(so_far, gene) -> so_far + gene.share * (gene.share - 2 * centre.mean[gene.gene_no])"
    return (
        f"transform({centres}, centre -> aggregate(profile, centre.norm, {merge_expr}))"
    )


def _nearest_centre(centres: str) -> Column:
    indexed_distances = f"transform({_squared_distances(centres)}, (gap, no) -> named_struct('gap', gap, 'no', no))"
    return expr(f"array_min({indexed_distances}).no")


def _add_next_seed(tiles: DataFrame, seed_idx: int) -> DataFrame:
    """Run one k-means++ seeding step (Arthur and Vassilvitskii, 2007) over each panel's tiles.

    Samples one tile per panel, weighted by squared distance, using an exponential race.
    """
    uniform = f"(shiftrightunsigned(xxhash64({', '.join(TILE_KEYS)}, {seed_idx}), 12) + 0.5D) / {2**52}"
    sampling_key = (
        f"coalesce(array_min({_squared_distances('centres')}), 1D) / -ln({uniform})"
    )
    new_centre = _as_centres(
        "array(transform(sequence(0, n_genes - 1), no -> coalesce(shares[no], 0D)))"
    )
    return (
        tiles.groupBy("gene_panel", "n_genes")
        .agg(
            first("centres").alias("centres"),
            expr(f"max_by(profile, {sampling_key}) AS winner"),
        )
        .withColumn("shares", map_from_arrays("winner.gene_no", "winner.share"))
        .selectExpr("gene_panel", "n_genes", f"centres || {new_centre} AS centres")
    )


def _run_lloyd_iteration(tiles: DataFrame, state: DataFrame) -> DataFrame:
    """Update each active panel's centres to the cluster means, or mark it converged on ``previous``.

    ``centres`` are the means of the clusters assigned by ``previous``. That assignment is final if
    few tiles would be reassigned. A tile's shares sum to one, so summing shares also counts tiles.
    """
    domain_ids = range(NUM_DOMAINS)
    sum_exprs = ", ".join(
        f"sum(if(domain_no = {k}, share, 0)) AS sum_{k}" for k in domain_ids
    )
    mean_exprs = ", ".join(
        f"transform(genes.sum_{k}, x -> try_divide(x, n_{k}))" for k in domain_ids
    )
    totals = (
        tiles.select(
            "gene_panel",
            _nearest_centre("centres").alias("domain_no"),
            _nearest_centre("previous").alias("former_no"),
            "profile",
        )
        .selectExpr("gene_panel", "domain_no", "former_no", "inline(profile)")
        .groupBy("gene_panel", "gene_no")
        .agg(
            expr(f"struct(gene_no, {sum_exprs}) AS gene"),
            expr("sum(if(domain_no = former_no, 0, share)) AS moved"),
        )
        .groupBy("gene_panel")
        .agg(
            sort_array(collect_list("gene")).alias("genes"),
            F.round(F.sum("moved")).alias("moved"),
            *(F.round(F.sum(f"gene.sum_{k}")).alias(f"n_{k}") for k in domain_ids),
        )
    )
    n_tiles = " + ".join(f"n_{k}" for k in domain_ids)
    return (
        state.join(totals, "gene_panel", "left")
        .withColumn(
            "is_open",
            expr(f"coalesce(moved > {CONVERGENCE_TOLERANCE}D * ({n_tiles}), false)"),
        )
        .selectExpr(
            "gene_panel",
            "is_open",
            "if(is_open, centres, previous) AS previous",
            _as_centres(f"filter(array({mean_exprs}), mean -> mean[0] IS NOT NULL)")
            + " AS centres",
        )
    )


def _fit_centres(
    join_to_tiles: Callable[[DataFrame], DataFrame], genes: DataFrame
) -> DataFrame:
    """Fit each panel's ``centres``. Iterations checkpoint only the centres, never the tiles."""
    state = genes.groupBy("gene_panel").agg(
        count("*").cast("int").alias("n_genes"),
        array().cast(_CENTRES_TYPE).alias("centres"),
    )
    for seed_idx in range(NUM_DOMAINS):
        state = checkpoint(_add_next_seed(join_to_tiles(state), seed_idx))
    state = state.withColumns(
        {"is_open": lit(True), "previous": lit(None).cast(_CENTRES_TYPE)}
    )
    while True:
        next_state = _run_lloyd_iteration(join_to_tiles(state.filter("is_open")), state)
        state, n_active = checkpoint_and_count(next_state, where=col("is_open"))
        if not n_active:
            return state.selectExpr("gene_panel", "previous AS centres")


def group_into_domains(profiles: DataFrame) -> DataFrame:
    """Assign a ``domain_no`` to every tile. Seeding and Lloyd iterations both use all tiles."""
    tile_cols = [name for name in profiles.columns if name != "profile"]
    shares = checkpoint(profiles).selectExpr(*tile_cols, "inline(profile)")
    gene_no = (
        row_number().over(Window.partitionBy("gene_panel").orderBy("feature_name")) - 1
    )
    gene_keys = ["gene_panel", "feature_name"]
    genes, n_genes = checkpoint_and_count(
        shares.select(*gene_keys).distinct().withColumn("gene_no", gene_no)
    )
    tiles = checkpoint(
        broadcast_or_salted_join(shares, genes, gene_keys, TILE_KEYS, n_keys=n_genes)
        .groupBy(*tile_cols)
        .agg(
            expr(
                "sort_array(collect_list(struct(gene_no, feature_name, share))) AS profile"
            )
        )
    )

    def join_to_tiles(panel_state: DataFrame) -> DataFrame:
        return broadcast_or_salted_join(
            tiles, panel_state, ["gene_panel"], TILE_KEYS, n_keys=n_genes
        )

    tiles_with_centres = join_to_tiles(_fit_centres(join_to_tiles, genes))
    return tiles_with_centres.select(
        *tile_cols, "profile", _nearest_centre("centres").alias("domain_no")
    )
