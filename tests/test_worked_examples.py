"""Small, hand-computed examples covering each job's boundary conditions."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest

from sectionqc.jobs import JOBS
from sectionqc.models import domains, pixels
from sectionqc.operators.genes import compute_panel_correlations
from sectionqc.sources.stored import KeyedTable, SnapshotTable
from sectionqc.workspace import create_local_dataframe
from tests.support import NAN, assert_same_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, *args, **tables: JOBS[name](
        spark, write_tables(tmp_path, **tables), *args
    )


def make_transcript_rows(n, path="a", **overrides):
    defaults = {
        "feature_name": "Aa",
        "is_gene": True,
        "qv": 20.0,
        "x_um": 0.0,
        "y_um": 0.0,
    }
    return [{"experiment_path": path, **defaults, **overrides}] * n


def make_mask_rows(mask_class, *coords, path="a"):
    return [
        {"experiment_path": path, "bin_x": x, "bin_y": y, "mask_class": mask_class}
        for x, y in coords
    ]


def make_tile_row(values, x=0, z=0, path="a"):
    return {
        "experiment_path": path,
        "tile_x": x,
        "tile_y": 0,
        "z_plane": z,
        "pixels": values,
    }


def make_cohort_rows(**damage_by_species):
    pairs = [
        (name, value) for name, values in damage_by_species.items() for value in values
    ]
    return [
        {"tracker_seq": i, "species": s, "damage_percent": v}
        for i, (s, v) in enumerate(pairs)
    ]


def test_areas_deduplicate_bins_and_count_unknown_classes_only_in_total(run):
    bins = make_mask_rows("damage", (0, 0), (0, 0)) + make_mask_rows(
        "transcripts", (1, 0), (2, 0)
    )
    bins += make_mask_rows("Damage", (3, 0)) + make_mask_rows(None, (4, 0))
    expected = ("a", 100.0, 200.0, 0.0, 0.0, 500.0, 20.0, 40.0, 0.0, 0.0)
    assert_same_rows(run("region_areas", mask_bins=bins), [expected])


def test_transcript_on_bin_boundary_is_assigned_to_next_bin(run):
    boundary_rows = (
        make_transcript_rows(2, x_um=9.99)
        + make_transcript_rows(3, x_um=10.0)
        + make_transcript_rows(2, x_um=-0.01)
        + make_transcript_rows(1, x_um=NAN)
    )
    result = run(
        "on_tissue_transcripts",
        transcripts=boundary_rows
        + make_transcript_rows(5, qv=19.99)
        + make_transcript_rows(1, "unmasked"),
        mask_bins=make_mask_rows("transcripts", (0, 0), (0, 0))
        + make_mask_rows(None, (1, 0)),
    )
    assert_same_rows(
        result, [("a", 8, 2, 3, 3, 25.0), ("unmasked", 1, None, None, None, None)]
    )


def test_poor_fov_requires_twenty_transcripts_and_pass_rate_below_half_median(run):
    fov_counts = {
        "a": (16, 4),
        "b": (16, 4),
        "c": (20, 0),
        "half": (8, 12),
        "poor": (7, 13),
        "few": (0, 19),
    }
    rows = [
        row
        for name, (n_passed, n_failed) in fov_counts.items()
        for row in make_transcript_rows(n_passed, fov_name=name)
        + make_transcript_rows(n_failed, fov_name=name, qv=0.0)
    ]
    result = run("fov_quality", transcripts=rows)
    assert_same_rows(
        result.select("fov_name", "mean_qv", "median_pass_rate", "is_poor"),
        [
            (name, float(n_passed), 0.8, name == "poor")
            for name, (n_passed, _) in fov_counts.items()
        ],
    )


def test_gene_dropout_requires_ten_expected_and_under_ten_percent_observed(run):
    counts = {
        "/a": {"Common": 99, "Tenth": 1},
        "/b": {"Common": 42, "Gone": 20, "Tenth": 19, "Rare": 19},
    }
    rows = [
        r
        for p in counts
        for gene, n in counts[p].items()
        for r in make_transcript_rows(n, p, feature_name=gene)
    ]
    files = [
        {"file_path": f"{p}/metrics_summary.csv", "file_text": "panel_design\nP"}
        for p in counts
    ]
    result = run("gene_dropout", transcripts=rows, bundle_files=files)
    assert_same_rows(result, [("/a", "Gone", "P", 0, 10.0)])


def test_tile_dropout_is_strictly_below_quarter_of_neighbour_density(run):
    tissue = make_mask_rows("transcripts", *((x, 0) for x in range(15)))
    rows = [
        row
        for x, n in enumerate([2, 8, 1, 50])
        for row in make_transcript_rows(n, x_um=40.0 * x)
    ]
    result = run("tile_dropout", transcripts=rows, mask_bins=tissue).drop(
        "experiment_path", "tile_y"
    )
    expected = [
        (0, 4, 0.005, 0.02, False),
        (1, 4, 0.02, 0.00375, False),
        (2, 4, 0.0025, 0.02, True),
    ]
    assert_same_rows(result, expected)


def test_despeckle_requires_six_matching_neighbours_to_reclassify_bin(run):
    neighbours = [coord for coord in product((-1, 0, 1), repeat=2) if coord != (0, 0)]
    bins = [
        row
        for path, votes in (("five", 5), ("six", 6))
        for row in make_mask_rows("damage", (0, 0), path=path)
        + make_mask_rows("transcripts", *neighbours[:votes], path=path)
        + make_mask_rows(None, *neighbours[votes:], path=path)
    ]
    changed = run("mask_despeckle", mask_bins=bins).filter("changed")
    assert_same_rows(changed, [("six", 0, 0, "damage", "transcripts", True)])


def test_stain_threshold_tie_resolves_to_lower_value(run):
    tiles = [
        make_tile_row([0] * 16 + [100] * 32 + [200] * 16),
        make_tile_row([7] * 64, path="flat"),
    ]
    expected = [("a", 64, 0, 1200.0, 75.0), ("flat", 64, None, None, None)]
    assert_same_rows(run("stain_threshold", stain_tiles=tiles), expected)


def test_blur_is_strictly_below_quarter_of_median_sharpness(run):
    def make_pixels(corner_delta, base=60):
        return [base + corner_delta] + [base] * 63

    tiles = [
        make_tile_row(make_pixels(delta), x) for x, delta in enumerate([8, 8, 8, 4, 0])
    ]
    tiles += [
        make_tile_row(make_pixels(8), 0, z=1),
        make_tile_row(make_pixels(0, 59), 5),
        make_tile_row(make_pixels(1, 59), 5, z=2),
    ]
    result = run("stain_focus", stain_tiles=tiles).select(
        "tile_x", "best_plane", "sharpness", "is_blurred"
    )
    sharp_rows = [(x, 0, 128, False) for x in range(3)]
    assert_same_rows(
        result, [*sharp_rows, (3, 0, 32, False), (4, 0, 0, True), (5, 2, 2, False)]
    )


def test_invalid_stain_tiles_are_quarantined_with_reason(run, spark, tmp_path):
    tiles = [
        make_tile_row([1] * 64),
        make_tile_row(None, 1),
        *[make_tile_row([1] * 63, 2)] * 2,
        make_tile_row([1] * 63 + [None], 3),
    ]
    assert run("stain_projection", tmp_path / "out", stain_tiles=tiles).count() == 16
    quarantined_df = (
        SnapshotTable(spark, tmp_path / "out" / "flawed_tiles")
        .read()
        .select("tile_x", "reason")
    )
    assert_same_rows(
        quarantined_df, [(1, "no_pixels"), (2, "wrong_length"), (3, "null_pixel")]
    )


def test_density_maps_are_keyed_by_experiment_and_partitioned_by_edge_length(
    run, spark, tmp_path
):
    rows = (
        make_transcript_rows(3, x_um=19.0)
        + make_transcript_rows(1, x_um=20.0, feature_name="Bb")
        + make_transcript_rows(9, "other")
    )
    run("density_pyramid", tmp_path / "out", transcripts=rows)
    maps = KeyedTable(spark, tmp_path / "out" / "density_maps").read("a")
    columns = "square_x", "n_transcripts", "n_genes"
    assert_same_rows(
        maps.filter("edge_um = 20").select(*columns), [(0, 3, 1), (1, 1, 1)]
    )
    assert_same_rows(maps.filter("edge_um = 40").select(*columns), [(0, 4, 2)])
    assert len(list(tmp_path.glob("out/density_maps/version=0/rows/edge_um=*"))) == 6


def test_concordance_is_numerically_stable_for_near_constant_peer_counts(spark):
    panels = {
        "all detected": [(5 * 10**8, 10**3, 10**6), (10**8, 10**8 + 1, 10**8 + 2)],
        "some not": [
            (5 * 10**8, 0, 10**6, 0, 0),
            [10**8 + delta for delta in (0, 1, 2, 7, 3)],
        ],
    }
    rows = [
        (f"{panel}/{i}", f"g{gene}", n)
        for panel, experiments in panels.items()
        for i, counts in enumerate(experiments)
        for gene, n in enumerate(counts)
        if n
    ]
    counts = create_local_dataframe(
        spark, rows, "experiment_path string, feature_name string, n_transcripts long"
    )
    experiment_panels = counts.selectExpr(
        "experiment_path", "split_part(experiment_path, '/', 1) AS gene_panel"
    )
    for row in compute_panel_correlations(
        counts, experiment_panels.distinct()
    ).collect():
        expected = np.corrcoef(np.log1p(panels[row.gene_panel]))[0, 1]
        assert row.correlation == pytest.approx(expected, abs=1e-5)


def test_clustering_detects_rare_domain_among_thousands_of_tiles(spark):
    gene_expr = "if(id % 1500 = 7, 'rare', string(id % 4))"
    profiles = spark.range(4500).selectExpr(
        "'a' AS experiment_path",
        "id AS tile_x",
        "0L AS tile_y",
        "'P' AS gene_panel",
        f"array(struct({gene_expr} AS feature_name, 0.8D + id % 7 / 1e4 AS share),"
        " struct('everywhere' AS feature_name, 0.2D - id % 7 / 1e4 AS share)) AS profile",
    )
    domain_sizes = (
        domains.group_into_domains(profiles).groupBy("domain_no").count().collect()
    )
    assert sorted(size for _, size in domain_sizes) == [3, 1122, 1125, 1125, 1125]


def test_classifier_separates_bins_by_transcript_count(spark):
    bins = spark.range(40).selectExpr(
        "'a' AS experiment_path",
        "id AS bin_x",
        "0L AS bin_y",
        *(f"100 AS {name}_brightness" for name in ("mean", "min", "max")),
        "0 AS n_markers",
        "if(id % 2 = 0, 20, 200) AS n_transcripts",
        "if(id % 2 = 0, 'damage', 'transcripts') AS label",
    )
    predictions = pixels.with_predicted_class(bins, pixels.fit_bin_classifier(bins))
    assert predictions.filter("predicted_class = label").count() == 40
