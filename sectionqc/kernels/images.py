"""Image processing kernels for batches of stain tiles and mask pages."""

import struct
import zlib

import numpy as np
import pyarrow as pa

_SHORT, _LONG = 3, 4


def compute_focus_metrics(pixels: pa.Array, edge: int) -> pa.Array:
    """Compute each tile's sharpness and mean brightness.

    Sharpness is the sum of squared differences between adjacent pixels.
    """
    tiles = pixels.flatten().to_numpy().astype(np.int64).reshape(-1, edge, edge)
    sharpness = sum(
        (np.diff(tiles, axis=axis) ** 2).sum(axis=(1, 2)) for axis in (1, 2)
    )
    return pa.StructArray.from_arrays(
        [sharpness, tiles.mean(axis=(1, 2))], ["sharpness", "mean_brightness"]
    )


def encode_tiff(image: np.ndarray) -> bytes:
    """Encode an 8-bit greyscale image as a TIFF with a single Deflate-compressed strip."""
    height, width = image.shape
    strip = zlib.compress(image.tobytes())
    padding = b"\0" * (len(strip) % 2)
    # TIFF 6.0 tags: ImageWidth, ImageLength, BitsPerSample, Compression (Deflate),
    # PhotometricInterpretation (BlackIsZero), StripOffsets, SamplesPerPixel, RowsPerStrip,
    # StripByteCounts.
    tags = [
        (256, _LONG, width),
        (257, _LONG, height),
        (258, _SHORT, 8),
        (259, _SHORT, 8),
        (262, _SHORT, 1),
        (273, _LONG, 8),
        (277, _SHORT, 1),
        (278, _LONG, height),
        (279, _LONG, len(strip)),
    ]
    header = struct.pack("<2sHI", b"II", 42, 8 + len(strip) + len(padding))
    entries = b"".join(
        struct.pack("<HHII", tag, field_type, 1, value)
        for tag, field_type, value in tags
    )
    return header + strip + padding + struct.pack("<H", len(tags)) + entries + bytes(4)


def draw_pages(
    pixel_indices: pa.Array,
    lefts: pa.Array,
    tops: pa.Array,
    widths: pa.Array,
    heights: pa.Array,
    page_edge: int,
) -> pa.Array:
    """Render each page's bounding box as a TIFF mask, with its ``pixel_indices`` set to white."""
    bounding_boxes = zip(
        *(column.to_pylist() for column in (lefts, tops, widths, heights))
    )
    tiffs = []
    for foreground, (left, top, width, height) in zip(pixel_indices, bounding_boxes):
        rows, columns = np.divmod(foreground.values.to_numpy(), page_edge)
        image = np.zeros((height, width), np.uint8)
        image[rows - top, columns - left] = 255
        tiffs.append(encode_tiff(image))
    return pa.array(tiffs, pa.binary())
