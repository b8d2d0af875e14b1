"""End-to-end pipeline runs and their outputs, using input tables and on-disk output folders."""

from __future__ import annotations

import json
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sectionqc import QcPipeline, Request, Tables, request_table
from sectionqc.jobs import get_reference_sql
from sectionqc.plans import runs, transcripts
from sectionqc.sources import share as share_module
from sectionqc.sources.stored import AppendTable
from sectionqc.streaming.arrivals import stream_qc_requests
from tests.awkward import FOLDERS
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    run_duckdb_query,
    write_tables,
)
from tests.tiffs import build_ome_tiff

VALID_FOLDER = "output-AB12__01__0042__20250102__030405__[a+b] 50%é"
SVG_NAMESPACE = "{http://www.w3.org/2000/svg}"


@pytest.fixture
def site(tmp_path) -> str:
    """Set up a site whose share has one valid folder and four with invalid transcript files."""
    transcript_data = {
        "transcript_id": pa.array(range(5), pa.uint64()),
        "feature_name": ["Aa", "Aa", "Bb", "Bb", "Control"],
        "is_gene": [True, True, True, True, False],
        "qv": pa.array([40, 20, 30, 19, 40], pa.float32()),
        **{
            f"{axis}_location": pa.array([1, 2, 15, 16, 17], pa.float32())
            for axis in "xyz"
        },
        "fov_name": ["A1"] * 5,
    }
    share = tmp_path / "share"
    site_dir = tmp_path / "site"
    for path in (
        share / VALID_FOLDER,
        share / "broken",
        share / "deep" / "partial",
        site_dir,
    ):
        path.mkdir(parents=True)
    pq.write_table(
        pa.table(transcript_data), share / VALID_FOLDER / "transcripts.parquet"
    )
    (share / VALID_FOLDER / "metrics_summary.csv").write_text(
        "run,panel_design\nx,007\n"
    )
    stain = np.full((1, 32, 32), 100, np.uint8)
    stain[:, 24:] = 30
    (share / VALID_FOLDER / "morphology.ome.tif").write_bytes(build_ome_tiff(stain))
    for name in ("mistyped", "torn"):
        (share / name).mkdir()
    pq.write_table(
        pa.table(transcript_data | {"qv": ["high"] * 5}),
        share / "mistyped" / "transcripts.parquet",
    )
    valid_bytes = (share / VALID_FOLDER / "transcripts.parquet").read_bytes()
    (share / "torn" / "transcripts.parquet").write_bytes(
        valid_bytes[:150] + b"\xff" * 200 + valid_bytes[350:]
    )
    (share / "broken" / "transcripts.parquet").write_text("half a file")
    pq.write_table(
        pa.table(transcript_data).drop(["qv"]),
        share / "deep" / "partial" / "transcripts.parquet",
    )

    config = {
        "output_root": str(share),
        "read_output_folders": True,
        "stored_tables": {"qc_tracker": str(tmp_path / "out" / "tracker")},
        "transcript_columns": {f"{axis}_um": f"{axis}_location" for axis in "xyz"},
    }
    files = {
        "config": config,
        "panels": {"007": {"species": "mouse"}},
        "instruments": {"AB12": "Ash"},
    }
    for name, content in files.items():
        (site_dir / f"{name}.json").write_text(json.dumps(content))
    return str(site_dir)


EXPECTED_FAILURE_REASONS = {
    "broken": "magic bytes",
    "deep/partial": "column qv",
    "mistyped": "qv holds string",
    "torn": "row group 0 is damaged",
    "absent": "missing",
}


def assert_only_valid_folder_completed(outcomes, failures):
    metrics = "filtered_transcript_count", "transcript_density_um2"
    columns = "barcode", "species", "instrument", *metrics
    assert_same_rows(
        outcomes.filter("status = 'ok'").select(*columns),
        [("0042", "mouse", "Ash", 3, 0.03)],
    )
    reasons = dict(failures.select("experiment_id", "reason").collect())
    assert reasons.keys() == EXPECTED_FAILURE_REASONS.keys()
    assert all(
        name in reasons[name] and cause in reasons[name]
        for name, cause in EXPECTED_FAILURE_REASONS.items()
    )


@pytest.mark.parametrize("listed_files", [0, 10])
def test_invalid_folders_do_not_fail_batch(
    spark, site, tmp_path, monkeypatch, listed_files
):
    monkeypatch.setattr(share_module, "LISTED_FILES", listed_files)
    qc = QcPipeline(Tables(spark, site), tmp_path / "out")
    outcomes = qc.run(
        request_table(spark, [*EXPECTED_FAILURE_REASONS, VALID_FOLDER]), track=False
    )
    assert_only_valid_folder_completed(outcomes, qc.table("failures").read())


def test_invalid_folders_do_not_fail_stream(spark, site, tmp_path):
    requests = [
        {
            "request_id": request_id,
            "experiment_id": name,
            "run_pixel_classification": True,
        }
        for request_id, name in enumerate([*EXPECTED_FAILURE_REASONS, VALID_FOLDER])
    ]
    pq.write_table(
        create_arrow_table("run_requests", requests), f"{site}/run_requests.parquet"
    )
    stream_qc_requests(spark, site, tmp_path / "out")
    outcomes = AppendTable(spark, tmp_path / "out" / "outcomes").read()
    assert_only_valid_folder_completed(outcomes, outcomes.filter("status != 'ok'"))


def test_any_job_can_read_output_folders(spark, site, tmp_path):
    counts = transcripts.transcript_density(spark, site).select(
        "experiment_path", "n_genes"
    )
    assert_same_rows(counts, [(str(tmp_path / "share" / VALID_FOLDER), 2)])
    tracker_df = runs.qc_run_fresh_deployment(spark, site, tmp_path / "out")
    assert_same_rows(tracker_df.select("tracker_seq", "barcode"), [(1, "0042")])


def test_barcode_records_come_from_latest_request(spark, awkward_dir, tmp_path):
    qc = QcPipeline(Tables(spark, awkward_dir), tmp_path)
    initial_requests = [
        Request("a", "x", "mouse"),
        Request("b", "x", "human"),
        Request("c", "y"),
        Request(4, 7),
    ]
    qc.run(request_table(spark, initial_requests), track=False)
    qc.run(request_table(spark, [Request("e", "y")]), track=False)
    assert_same_rows(
        qc.barcode_records("info").read("x").select("species"), [("human",)]
    )
    folders = qc.barcode_records("paths").read().select("barcode", "experiment_path")
    assert_same_rows(
        folders,
        [("x", "/lab/output/b"), ("y", "/lab/output/e"), ("7", "/lab/output/4")],
    )


def test_barcode_cannot_cause_path_traversal(spark, awkward_dir, tmp_path):
    request = Request(FOLDERS[0], barcode="../../escape")
    record = runs.qc_run_single(spark, awkward_dir, tmp_path / "out", request).first()
    assert record.tracker_action == "appended"
    assert [path.name for path in tmp_path.iterdir()] == ["out"]
    (info_path,) = (tmp_path / "out" / "qc_data").glob("*/info_dict.json")
    assert json.loads(info_path.read_text())["imaging_date"] == "2024-02-29"
    qc = QcPipeline(Tables(spark, awkward_dir), tmp_path / "out")
    assert not qc.markers().read(request.barcode).isEmpty()


def test_regenerated_masks_are_upserted_and_used_by_later_runs(
    spark, sample_dir, tmp_path
):
    qc = QcPipeline(Tables(spark, sample_dir), tmp_path)
    requests = qc.inputs["run_requests"]
    regenerated_df = qc.refresh_masks(requests).drop("previous_class")
    unchanged_df = qc.inputs["mask_bins"].join(
        regenerated_df, "experiment_path", "anti"
    )
    assert_same_rows(
        qc.masks().read(), regenerated_df.collect() + unchanged_df.collect()
    )
    missing_image_sql = f"""SELECT experiment_path FROM ({get_reference_sql("located_requests")})
                    WHERE run_pixel_classification
                      AND (force_mask
                           OR experiment_path NOT IN (SELECT experiment_path FROM mask_bins))
                    EXCEPT SELECT experiment_path FROM ({get_reference_sql("stain_projection")})"""
    expected = run_duckdb_query(missing_image_sql, sample_dir).fetchall()
    assert expected
    assert_same_rows(qc.table("without_image").read(), expected)

    bin_counts = regenerated_df.groupBy("experiment_path").count()
    metrics_df = qc.evaluate(requests).filter(
        "run_pixel_classification AND status = 'ok'"
    )
    joined_rows = metrics_df.join(bin_counts, "experiment_path").collect()
    assert joined_rows and all(
        row.total_area == 100 * row["count"] for row in joined_rows
    )


def test_new_mask_applies_to_current_and_later_requests(spark, tmp_path):
    transcript = {
        "feature_name": "Aa",
        "is_gene": True,
        "qv": 30.0,
        "x_um": 1.0,
        "y_um": 1.0,
    }
    image = build_ome_tiff(np.full((1, 32, 32), 30, np.uint8))
    images = {
        "/masked": image,
        "/bare": image,
        "/torn": image[:-20],
        "/no_calls": image,
    }
    data_dir = write_tables(
        tmp_path / "in",
        transcripts=[
            transcript | {"experiment_path": p}
            for p in 2 * ["/masked", "/bare", "/torn", "/dark"]
        ],
        mask_bins=[
            {
                "experiment_path": path,
                "bin_x": 0,
                "bin_y": 0,
                "mask_class": "transcripts",
            }
            for path in ("/masked", "/torn")
        ],
        stain_files=[
            {"file_path": f"{p}/morphology.ome.tif", "content": c}
            for p, c in images.items()
        ],
    )
    cases = [
        (Request("/masked"), "ok", "stored", 100.0),
        (
            Request("/masked", force_mask=True, run_pixel_classification=False),
            "ok",
            "none",
            None,
        ),
        (Request("/masked"), "ok", "stored", 100.0),
        (Request("/masked", force_mask=True), "ok", "image", 1600.0),
        (Request("/masked"), "ok", "image", 1600.0),
        (Request("/bare"), "ok", "image", 1600.0),
        (Request("/torn", force_mask=True), "unreadable_image", None, None),
        (Request("/torn"), "ok", "stored", 100.0),
        (Request("/dark"), "missing_image", None, None),
        (Request("/dark", run_pixel_classification=False), "ok", "none", None),
        (Request("/no_calls"), "missing_transcripts", None, None),
    ]
    result = runs.qc_run_from_images(
        spark, data_dir, tmp_path / "out", [case[0] for case in cases]
    )
    assert_same_rows(
        result.select("request_id", "status", "mask_source", "total_area", "n_genes"),
        [
            (i, *case[1:], 1 if case[1] == "ok" else None)
            for i, case in enumerate(cases, 1)
        ],
    )
    qc = QcPipeline(Tables(spark, data_dir), tmp_path / "out")
    bin_counts = qc.masks().read().groupBy("experiment_path").count()
    assert_same_rows(bin_counts, [("/masked", 16), ("/bare", 16), ("/torn", 1)])
    assert (
        "cut short"
        in qc.table("failures").read().filter("request_id = 7").first().reason
    )
    assert qc.tracker.read().filter("barcode = '/bare'").first().damage_area == 1500
    assert qc.figures().read("/bare").count() == 3


def test_each_barcode_folder_contains_latest_files(spark, data_dir, tmp_path):
    def fetch_rows(sql):
        return [
            row
            for (row,) in run_duckdb_query(
                f"SELECT t FROM ({sql}) t", data_dir
            ).fetchall()
        ]

    records = {
        name: {row["request_id"]: row for row in fetch_rows(get_reference_sql(source))}
        for name, source in (
            ("paths.json", "path_manifest"),
            ("info_dict.json", "experiment_catalog"),
        )
    }
    plot_request_ids = {
        row["request_id"] for row in fetch_rows("FROM run_requests WHERE plot_figures")
    }
    expected, mask_request_ids = {}, {}
    for row in fetch_rows(
        f"FROM ({get_reference_sql('qc_run_batch')}) ORDER BY request_id"
    ):
        request_id, has_mask, file_names = (
            row["request_id"],
            row["total_area"] is not None,
            list(records),
        )
        if row["status"] == "ok" and request_id in plot_request_ids:
            file_names += ["qc_distributions.svg", "damage_detachment_dist.svg"][
                : 1 + has_mask
            ]
        expected |= {(row["barcode"], name): (request_id, None) for name in file_names}
        if has_mask:
            mask_request_ids[row["barcode"]] = request_id
    pages = fetch_rows("""SELECT experiment_path, count(*) AS n,
                              format('mask_{}_{}_{}.tif', mask_class,
                              floor(bin_x / 256)::BIGINT, floor(bin_y / 256)::BIGINT) AS name
                       FROM (SELECT DISTINCT * FROM mask_bins)
                       WHERE mask_class IN ('transcripts', 'damage', 'detachment', 'ventricle')
                       GROUP BY ALL""")
    for barcode, request_id in mask_request_ids.items():
        path = records["paths.json"][request_id]["experiment_path"]
        experiment_pages = (page for page in pages if page["experiment_path"] == path)
        expected |= {
            (barcode, page["name"]): (request_id, page["n"])
            for page in experiment_pages
        }

    files = runs.qc_output_folders(spark, data_dir, tmp_path).collect()
    assert {
        (f.barcode, f.file_name): (f.request_id, f.n_set) for f in files
    } == expected
    output_paths = [tmp_path / file.folder / file.file_name for file in files]
    assert sorted(output_paths) == sorted((tmp_path / "qc_data").glob("*/*"))
    for file, path in zip(files, output_paths):
        if file.file_name in records:
            record = json.loads(
                json.dumps(records[file.file_name][file.request_id], default=str)
            )
            assert (
                json.loads(file.json_text) == record
                and path.read_bytes().decode() == file.json_text
            )
        elif path.suffix == ".svg":
            panels = list(ElementTree.parse(path).iter(f"{SVG_NAMESPACE}rect"))
            assert len(panels) == (1 if file.file_name == "qc_distributions.svg" else 2)


def test_rerun_overwrites_only_requested_folders(spark, awkward_dir, tmp_path):
    qc = QcPipeline(Tables(spark, awkward_dir), tmp_path)

    def run_and_list_files(*requests):
        qc.write_folders(qc.run(request_table(spark, requests)))
        return {
            path.relative_to(tmp_path).as_posix()
            for path in tmp_path.glob("qc_data/*/*")
        }

    before = run_and_list_files(Request(FOLDERS[0], "a"), Request(FOLDERS[0], "b"))
    after = run_and_list_files(
        Request(FOLDERS[0], "a", run_pixel_classification=False, plot_figures=False)
    )
    unchanged_files = {name for name in before if name.startswith("qc_data/b/")}
    assert any(name.endswith(".tif") for name in unchanged_files)
    assert after == unchanged_files | {
        "qc_data/a/paths.json",
        "qc_data/a/info_dict.json",
    }
    assert qc.table("request_folders").read().first().folder == f"{tmp_path}/qc_data/a"
