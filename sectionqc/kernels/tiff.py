"""Locate and decode the separately stored chunks (tiles or strips) of a greyscale TIFF."""

import math
import struct
import zlib
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa

# TIFF 6.0 tags, and the value types that they use (byte, text, short, long, BigTIFF's long8).
_TAGS = {
    254: "subfile_type",
    256: "width",
    257: "height",
    258: "bits",
    259: "compression",
    270: "description",
    273: "offsets",
    277: "samples",
    278: "chunk_height",
    279: "lengths",
    317: "predictor",
    322: "chunk_width",
    323: "chunk_height",
    324: "offsets",
    325: "lengths",
}
_VALUE_TYPES = {1: "u1", 2: "u1", 3: "u2", 4: "u4", 16: "u8"}
_UNCOMPRESSED, _DEFLATE = (1,), (8, 32946)

# Micrometres per OME length unit; the micro sign and the Greek letter are both in use.
_UM_PER_UNIT = {"nm": 0.001, "µm": 1.0, "μm": 1.0, "um": 1.0, "mm": 1000.0}
_MAX_PIXEL_UM = 100

# Exceptions raised when reading a corrupt or unsupported file.
BAD_FILE_ERRORS = (
    ValueError,
    LookupError,
    ArithmeticError,
    OSError,
    struct.error,
    zlib.error,
)


def _read(file: pa.NativeFile, offset: int, length: int) -> bytes:
    if offset + length > file.size():
        raise ValueError("the file is cut short")
    return file.read_at(length, offset)


def _read_page_tags(file: pa.NativeFile) -> Iterator[dict]:
    """Yield the recognised tags and the byte ``order`` of each page."""
    header = _read(file, 0, 16)
    if header[:4] not in (b"II*\0", b"MM\0*", b"II+\0", b"MM\0+"):
        raise ValueError("not a TIFF file")
    byte_order = "<" if header[:2] == b"II" else ">"
    count_struct, offset_struct = (
        struct.Struct(byte_order + code)
        for code in ("QQ" if b"+" in header[:4] else "HI")
    )
    entry_struct = struct.Struct(
        f"{byte_order}HH{offset_struct.format[1]}{offset_struct.size}s"
    )
    seen, (offset,) = {0}, offset_struct.unpack_from(header, offset_struct.size)
    while offset not in seen:
        seen.add(offset)
        (n_entries,) = count_struct.unpack(_read(file, offset, count_struct.size))
        ifd = _read(
            file,
            offset + count_struct.size,
            n_entries * entry_struct.size + offset_struct.size,
        )
        page = {"order": byte_order}
        for tag, value_type, n_values, data in entry_struct.iter_unpack(
            ifd[: -offset_struct.size]
        ):
            if tag in _TAGS:
                dtype = np.dtype(byte_order + _VALUE_TYPES[value_type])
                size = n_values * dtype.itemsize
                if size > offset_struct.size:
                    data = _read(file, *offset_struct.unpack(data), size)
                page[_TAGS[tag]] = np.frombuffer(data, dtype, n_values).tolist()
        yield page
        (offset,) = offset_struct.unpack(ifd[-offset_struct.size :])


def _parse_ome_metadata(page: dict) -> dict[str, str]:
    """Return the attributes of the first ``Pixels`` and ``Plane`` in a page's OME description."""
    description = bytes(page.get("description", [])).rstrip(b"\0")
    try:
        elements = list(ElementTree.fromstring(description).iter())
    except ElementTree.ParseError:
        return {}
    attrs_by_tag = {
        element.tag.rpartition("}")[2]: element.attrib for element in reversed(elements)
    }
    return attrs_by_tag.get("Pixels", {}) | attrs_by_tag.get("Plane", {})


def _to_micrometres(
    metadata: dict[str, str], name: str, default: float | None
) -> float | None:
    if name not in metadata:
        return default
    unit = metadata.get(f"{name}Unit", "µm")
    if unit not in _UM_PER_UNIT:
        raise ValueError(f"the unit {unit} is not supported")
    return round(float(metadata[name]) * _UM_PER_UNIT[unit], 9)


def _read_focal_planes(file: pa.NativeFile) -> tuple[list[dict], dict[str, str]]:
    """Return the focal plane pages and the OME metadata."""
    pages = (
        page
        for page in _read_page_tags(file)
        if not page.get("subfile_type", [0])[0] & 1
    )
    if (first_page := next(pages, None)) is None:
        raise ValueError("the file has no page")
    metadata = _parse_ome_metadata(first_page)
    if "SizeZ" not in metadata:
        return [first_page, *pages], metadata
    planes = [first_page, *islice(pages, int(metadata["SizeZ"]) - 1)]
    if len(planes) < int(metadata["SizeZ"]):
        raise ValueError(f"it has {len(planes)} of its {metadata['SizeZ']} planes")
    return planes, metadata


def list_chunks(file: pa.NativeFile, default_pixel_um: float | None) -> Iterator[dict]:
    """Yield the byte range, encoding and slide position of each stored chunk of each focal plane.

    ``default_pixel_um`` is used when the file's metadata has no pixel size.
    """
    planes, metadata = _read_focal_planes(file)
    pixel_x_um = _to_micrometres(metadata, "PhysicalSizeX", default_pixel_um)
    pixel_y_um = _to_micrometres(metadata, "PhysicalSizeY", pixel_x_um)
    left, top = (_to_micrometres(metadata, f"Position{axis}", 0.0) for axis in "XY")
    if pixel_x_um is None or not (
        0 < pixel_x_um <= _MAX_PIXEL_UM and 0 < pixel_y_um <= _MAX_PIXEL_UM
    ):
        raise ValueError("it states no usable pixel size")
    if not math.isfinite(left + top):
        raise ValueError("it states no usable position")
    for z_plane, page in enumerate(planes):
        tags = {"compression": 1, "predictor": 1, "samples": 1}
        tags.update({name: values[0] for name, values in page.items() if values})
        if tags["compression"] not in _UNCOMPRESSED + _DEFLATE:
            raise ValueError(f"compression {tags['compression']} is not supported")
        if tags["samples"] != 1 or tags["bits"] not in (8, 16):
            raise ValueError("not an 8-bit or 16-bit greyscale image")
        step_x, step_y = (
            tags.get(f"chunk_{dim}", tags[dim]) for dim in ("width", "height")
        )
        n_columns = -(-tags["width"] // step_x)
        n_rows = -(-tags["height"] // step_y)
        if not len(page["offsets"]) == len(page["lengths"]) == n_columns * n_rows:
            raise ValueError("its chunks don't cover the image")
        for chunk_index, (offset, length) in enumerate(
            zip(page["offsets"], page["lengths"])
        ):
            row, column = divmod(chunk_index, n_columns)
            if length:
                yield {
                    "z_plane": z_plane,
                    "offset": offset,
                    "length": length,
                    "dtype": f"{page['order']}u{tags['bits'] // 8}",
                    "is_deflated": tags["compression"] in _DEFLATE,
                    "is_differenced": tags["predictor"] == 2,
                    "stored_width": step_x,
                    "first": [row * step_y, column * step_x],
                    "shape": [
                        min(step_y, tags["height"] - row * step_y),
                        min(step_x, tags["width"] - column * step_x),
                    ],
                    "origin_um": [top, left],
                    "pixel_um": [pixel_y_um, pixel_x_um],
                }


def read_chunk_bytes(file: pa.NativeFile, chunk: dict) -> bytes:
    return _read(file, chunk["offset"], chunk["length"])


def _decode_pixels(data: bytes, chunk: dict) -> np.ndarray:
    """Decode a chunk's pixels and scale them to the 16-bit range."""
    values = np.frombuffer(
        zlib.decompress(data) if chunk["is_deflated"] else data, chunk["dtype"]
    )
    (height, width), stored_width = chunk["shape"], chunk["stored_width"]
    if len(values) < height * stored_width:
        raise ValueError("a chunk lacks pixels")
    pixels = values[: height * stored_width].reshape(height, stored_width)
    if chunk["is_differenced"]:
        pixels = pixels.cumsum(axis=1, dtype=values.dtype.newbyteorder("="))
    return pixels[:, :width].astype(np.uint16) * (65535 // np.iinfo(values.dtype).max)


def downsample_chunk(
    data: bytes, chunk: dict, target_um: float, tile_size: int
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Yield per-pixel intensity sums and sample counts for each tile (x, y) a chunk overlaps.

    Source pixels are sampled at their centres. Those larger than a target pixel are first split
    evenly, so that every target pixel within the image gets at least one sample.
    """
    pixels = _decode_pixels(data, chunk)
    indices = []
    counts = []
    first_tile = []
    grid_shape = []
    for axis, source_um in enumerate(chunk["pixel_um"]):
        splits = math.ceil(source_um / target_um)
        pixels = pixels.repeat(splits, axis) if splits > 1 else pixels
        samples = chunk["first"][axis] * splits + np.arange(pixels.shape[axis]) + 0.5
        centres = chunk["origin_um"][axis] + samples * (source_um / splits)
        bins, starts, n = np.unique(
            centres // target_um, return_index=True, return_counts=True
        )
        pixels = np.add.reduceat(pixels, starts, axis=axis, dtype=np.int64)
        first_tile.append(int(bins[0] // tile_size))
        indices.append(bins.astype(np.int64) - first_tile[axis] * tile_size)
        counts.append(n)
        grid_shape.append(indices[axis][-1] // tile_size + 1)

    sums = np.zeros((2, grid_shape[0] * tile_size, grid_shape[1] * tile_size), np.int64)
    sums[:, indices[0][:, None], indices[1]] = pixels, np.outer(*counts)
    for y, x in np.ndindex(*grid_shape):
        tile = sums[
            :, y * tile_size : (y + 1) * tile_size, x * tile_size : (x + 1) * tile_size
        ]
        yield (first_tile[1] + x, first_tile[0] + y), tile.reshape(2, -1)
