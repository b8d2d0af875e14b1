"""Pixel-level tests for mask page export and stain image ingestion."""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from sectionqc.plans.masks import mask_image_export, stain_image_ingest
from sectionqc.schemas import AREA_CLASSES, IMAGE_FILE
from sectionqc.sources.stored import KeyedTable, SnapshotTable
from tests.support import assert_same_rows, run_duckdb_query, write_tables
from tests.tiffs import build_ome_tiff


def read_page(path: str) -> np.ndarray:
    data = Path(path).read_bytes()
    assert data[:4] == b"II*\0"
    (ifd_offset,) = struct.unpack_from("<I", data, 4)
    (n_tags,) = struct.unpack_from("<H", data, ifd_offset)
    entries = struct.iter_unpack(
        "<HHII", data[ifd_offset + 2 : ifd_offset + 2 + 12 * n_tags]
    )
    tags = {tag: value for tag, _, _, value in entries}
    pixels = zlib.decompress(data[tags[273] : tags[273] + tags[279]])
    return np.frombuffer(pixels, np.uint8).reshape(tags[257], tags[256])


def test_mask_page_pixels_match_class_bins(spark, data_dir, tmp_path):
    pages = defaultdict(dict)
    for path, x, y, mask_class in run_duckdb_query(
        "FROM mask_bins", data_dir
    ).fetchall():
        pages[path, x // 256, y // 256][x, y] = mask_class
    images = mask_image_export(spark, data_dir, tmp_path).collect()
    assert len(images) == sum(
        len(set(page.values()) & set(AREA_CLASSES)) for page in pages.values()
    )
    for image in images:
        page = pages[image.experiment_path, image.page_x, image.page_y]
        pixels = read_page(image.image_ref)
        min_xy, max_xy = np.min(list(page), axis=0), np.max(list(page), axis=0)
        assert (image.origin_x, image.origin_y) == tuple(min_xy)
        assert (
            (image.width, image.height) == pixels.T.shape == tuple(max_xy - min_xy + 1)
        )
        foreground = {tuple(coord) for coord in np.argwhere(pixels.T == 255) + min_xy}
        assert foreground == {
            coord for coord in page if page[coord] == image.mask_class
        }
        assert image.n_set == len(foreground) == np.count_nonzero(pixels)


def test_mask_pages_are_readable_by_java_imageio(spark, awkward_dir, tmp_path):
    jvm = spark.sparkContext._jvm
    for image in mask_image_export(spark, awkward_dir, tmp_path).take(5):
        raster = jvm.javax.imageio.ImageIO.read(
            jvm.java.io.File(image.image_ref)
        ).getRaster()
        assert (raster.getWidth(), raster.getHeight()) == (image.width, image.height)
        assert (
            bytes(raster.getDataBuffer().getData())
            == read_page(image.image_ref).tobytes()
        )


def test_reexport_overwrites_experiment_pages(spark, tmp_path):
    def export_masks(run_name, **class_by_experiment):
        bins = [
            {"experiment_path": path, "bin_x": 0, "bin_y": 0, "mask_class": mask_class}
            for path, mask_class in class_by_experiment.items()
        ]
        mask_image_export(
            spark, write_tables(tmp_path / run_name, mask_bins=bins), tmp_path / "out"
        )

    export_masks("first", a="damage", b="damage", c="damage")
    export_masks("second", a="ventricle", b="background")
    images_df = KeyedTable(spark, tmp_path / "out" / "mask_images").read()
    assert_same_rows(
        images_df.select("experiment_path", "mask_class"),
        [("a", "ventricle"), ("c", "damage")],
    )


def write_image_bundles(folder: Path, images: dict[str, bytes]) -> str:
    for name, content in images.items():
        (folder / name).mkdir()
        (folder / name / IMAGE_FILE).write_bytes(content)
    listing = [
        {"file_path": f"{folder}/{name}/{IMAGE_FILE}"} for name in [*images, "vanished"]
    ]
    return write_tables(folder / "tables", bundle_files=listing, stain_files=None)


@pytest.mark.parametrize("dtype", [np.uint8, np.uint16])
def test_tiff_layouts_decode_to_downsampled_pixels(spark, tmp_path, dtype):
    max_value = np.iinfo(dtype).max
    planes = np.random.default_rng(5).integers(
        0, max_value, (2, 44, 72), dtype, endpoint=True
    )
    images = {
        "strips é%": build_ome_tiff(planes),
        "tiles": build_ome_tiff(planes, order=">", tile=16, compression=8),
        "big": build_ome_tiff(
            planes, big=True, tile=48, compression=8, differenced=True
        ),
    }
    block_sums = planes.reshape(2, 11, 4, 18, 4).sum(axis=(2, 4)) * (65535 // max_value)
    downsampled = np.pad(
        np.rint(block_sums / 16 / 257).astype(int), [(0, 0), (0, 5), (0, 6)]
    )
    expected = [
        (
            str(tmp_path / name),
            x,
            y,
            z,
            downsampled[z, 8 * y : 8 * y + 8, 8 * x : 8 * x + 8].ravel().tolist(),
        )
        for name in images
        for z, y, x in np.ndindex(2, 2, 3)
    ]
    assert_same_rows(
        stain_image_ingest(spark, write_image_bundles(tmp_path, images)), expected
    )


def test_unreadable_images_are_reported_without_blocking_valid_images(spark, tmp_path):
    planes = np.ones((1, 32, 32), np.uint8)
    valid_tiff = build_ome_tiff(planes, tile=32, compression=8)
    # The corruption in these files is synthetic.
    images = {
        "good": valid_tiff,
        "empty": b"",
        "cut": valid_tiff[:-40],
        "text": b"this is not an image at all",
        "garbled": valid_tiff[:8] + b"????" + valid_tiff[12:],
        "other codec": build_ome_tiff(planes, compression=34712),
    }
    tiles_df = stain_image_ingest(
        spark, write_image_bundles(tmp_path, images), tmp_path / "out"
    )
    assert_same_rows(tiles_df, [(str(tmp_path / "good"), 0, 0, 0, [1] * 64)])
    errors = SnapshotTable(spark, tmp_path / "out" / "image_problems").read().collect()
    assert {Path(row.experiment_path).name for row in errors} == {
        *images,
        "vanished",
    } - {"good"}


def run_image_ingest(spark, folder, **images):
    files = [
        {"file_path": f"/{name}/{IMAGE_FILE}", "content": data}
        for name, data in images.items()
    ]
    return stain_image_ingest(
        spark, write_tables(folder / "in", stain_files=files), folder / "out"
    )


def test_ingests_black_low_resolution_anisotropic_and_offset_images(spark, tmp_path):
    def make_constant_image(shape, value):
        return np.full(shape, value, np.uint8)

    anisotropic_ome = """<OME xmlns="urn:ome"><Pixels SizeZ="1" PhysicalSizeX="2500" PhysicalSizeXUnit="nm"
        PhysicalSizeY="0.01" PhysicalSizeYUnit="mm"><Plane PositionX="-0.04" PositionXUnit="mm"
        PositionY="100"/><Plane PositionX="999"/></Pixels></OME>"""
    tiles_df = run_image_ingest(
        spark,
        tmp_path,
        black=build_ome_tiff(make_constant_image((1, 32, 64), 0)),
        coarse=build_ome_tiff(
            make_constant_image((1, 4, 4), 100), ome='<Pixels PhysicalSizeX="10"/>'
        ),
        oblong=build_ome_tiff(
            [make_constant_image((2, 16), 7), make_constant_image((3, 3), 255)],
            ome=anisotropic_ome,
        ),
    )
    expected = [
        ("/black", 0, 0, 0, [0] * 64),
        ("/black", 1, 0, 0, [0] * 64),
        ("/coarse", 0, 0, 0, [100] * 64),
        ("/oblong", -1, 2, 0, [0] * 32 + [7] * 32),
    ]
    assert_same_rows(tiles_df, expected)


def test_corrupt_image_does_not_overwrite_stored_tiles(spark, tmp_path):
    planes = np.full((1, 64, 64), 9, np.uint8)
    valid_tiff = build_ome_tiff(planes, tile=32, compression=8)
    stored_tiles = run_image_ingest(spark, tmp_path, a=valid_tiff).collect()
    # The corruption in these files is synthetic.
    unreadable = {
        "a": valid_tiff[:8] + b"????" + valid_tiff[12:],
        "null": None,
        "no_size": build_ome_tiff(planes, ome="<Pixels/>"),
        "one_plane_short": build_ome_tiff(
            planes, ome='<Pixels SizeZ="2" PhysicalSizeX="2"/>'
        ),
    }
    assert (
        len(stored_tiles) == 4
        and run_image_ingest(spark, tmp_path, **unreadable).isEmpty()
    )
    assert_same_rows(
        KeyedTable(spark, tmp_path / "out" / "stain_tiles").read(), stored_tiles
    )
    errors_df = SnapshotTable(spark, tmp_path / "out" / "image_problems").read()
    assert_same_rows(
        errors_df.select("experiment_path"), [(f"/{name}",) for name in unreadable]
    )
