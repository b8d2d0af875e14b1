"""Builds synthetic stain images for the tests."""

from __future__ import annotations

import struct
import zlib

import numpy as np

HIGH_RES_PIXELS_XML = '<Pixels PhysicalSizeX="1.25"/>'


def build_ome_tiff(
    planes,
    order="<",
    big=False,
    tile=None,
    compression=1,
    differenced=False,
    ome=HIGH_RES_PIXELS_XML,
) -> bytes:
    """Encode image planes as a multi-page OME-TIFF, using 7-row strips or square tiles."""
    offset_format = order + ("Q" if big else "I")
    offset_size = struct.calcsize(offset_format)
    buffer = bytearray(b"II" if order == "<" else b"MM")
    buffer += (
        struct.pack(order + "3H", 43, 8, 0) if big else struct.pack(order + "H", 42)
    )
    ifd_pointer_pos = len(buffer)
    buffer += bytes(offset_size)

    def append_bytes(data: bytes) -> int:
        buffer.extend(data)
        return len(buffer) - len(data)

    def encode_ifd_entry(tag: int, values) -> bytes:
        is_text = isinstance(values, bytes)
        data = values if is_text else struct.pack(f"{order}{len(values)}I", *values)
        value_or_offset = (
            data.ljust(offset_size, b"\0")
            if len(data) <= offset_size
            else struct.pack(offset_format, append_bytes(data))
        )
        return (
            struct.pack(
                f"{order}HH{offset_format[1]}", tag, 2 if is_text else 4, len(values)
            )
            + value_or_offset
        )

    for plane in planes:
        height, width = plane.shape
        chunk_height, chunk_width = (tile, tile) if tile else (7, width)
        padded = (
            np.pad(plane, [(0, -height % tile), (0, -width % tile)], "edge")
            if tile
            else plane
        )
        chunks = []
        for y, x in np.ndindex(-(-height // chunk_height), -(-width // chunk_width)):
            pixels = padded[
                y * chunk_height : (y + 1) * chunk_height,
                x * chunk_width : (x + 1) * chunk_width,
            ]
            pixels = np.diff(pixels, axis=1, prepend=0) if differenced else pixels
            raw = pixels.astype(plane.dtype.newbyteorder(order)).tobytes()
            chunks.append(zlib.compress(raw) if compression == 8 else raw)
        offsets = [append_bytes(chunk) for chunk in chunks]
        byte_counts = [len(chunk) for chunk in chunks]
        tags = {
            256: [width],
            257: [height],
            258: [8 * plane.itemsize],
            259: [compression],
        }
        tags |= {270: ome.encode() + b"\0", 317: [2 if differenced else 1]}
        if tile:
            tags |= {322: [tile], 323: [tile], 324: offsets, 325: byte_counts}
        else:
            tags |= {273: offsets, 278: [chunk_height], 279: byte_counts}
        entries = b"".join(encode_ifd_entry(tag, tags[tag]) for tag in sorted(tags))
        ifd_offset = append_bytes(
            struct.pack(offset_format if big else order + "H", len(tags))
            + entries
            + bytes(offset_size)
        )
        struct.pack_into(offset_format, buffer, ifd_pointer_pos, ifd_offset)
        ifd_pointer_pos = len(buffer) - offset_size
    return bytes(buffer)
