"""Single-band 16-bit TIFF reading and writing, from the public TIFF 6.0 specification.

Only what thermal tiles use is accepted: either byte order, the first image
directory, 16 bits per sample, one sample per pixel, strips, and compression 1
(none) or 8 (Deflate, zlib stream). Anything else raises :class:`TiffError`
with a short reason, so callers can quarantine the record.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np


class TiffError(ValueError):
    """Raised when bytes are not a TIFF this reader accepts."""


# TIFF field types and their sizes in bytes (TIFF 6.0, section 2)
_TYPE_SIZES = {1: 1, 2: 1, 3: 2, 4: 4, 5: 8, 6: 1, 7: 1, 8: 2, 9: 4, 10: 8, 11: 4, 12: 8, 16: 8}
_UNSIGNED_FORMATS = {1: "B", 3: "H", 4: "I", 16: "Q"}

# baseline tag numbers
TAG_WIDTH = 256
TAG_LENGTH = 257
TAG_BITS = 258
TAG_COMPRESSION = 259
TAG_PHOTOMETRIC = 262
TAG_STRIP_OFFSETS = 273
TAG_SAMPLES = 277
TAG_ROWS_PER_STRIP = 278
TAG_STRIP_COUNTS = 279
TAG_PREDICTOR = 317


def read_tiff(buf) -> tuple[int, int, np.ndarray]:
    """Return ``(height, width, pixels)``; pixels is row-major ``uint16`` of length height*width.

    ``height`` is the number of rows (tag 257) and ``width`` the number of columns (tag 256).
    """
    if buf is None:
        raise TiffError("no image")
    data = bytes(buf)
    if len(data) < 8:
        raise TiffError("too short for a TIFF header")
    if data[:2] == b"II":
        end = "<"
    elif data[:2] == b"MM":
        end = ">"
    else:
        raise TiffError("no TIFF byte order mark")
    magic, ifd = struct.unpack_from(end + "HI", data, 2)
    if magic != 42:
        raise TiffError("bad TIFF magic number")
    if ifd < 8 or ifd + 2 > len(data):
        raise TiffError("image directory out of range")
    (count,) = struct.unpack_from(end + "H", data, ifd)
    if ifd + 2 + 12 * count > len(data):
        raise TiffError("truncated image directory")
    tags: dict[int, list[int]] = {}
    for i in range(count):
        tag, ftype, n, raw = struct.unpack_from(end + "HHI4s", data, ifd + 2 + 12 * i)
        if ftype not in _UNSIGNED_FORMATS:
            continue
        size = _TYPE_SIZES[ftype] * n
        if size <= 4:
            blob = raw[:size]
        else:
            (off,) = struct.unpack(end + "I", raw)
            if off + size > len(data):
                raise TiffError(f"tag {tag} values out of range")
            blob = data[off:off + size]
        tags[tag] = list(struct.unpack(end + _UNSIGNED_FORMATS[ftype] * n, blob))

    def one(tag: int, default: int | None = None) -> int:
        values = tags.get(tag)
        if not values:
            if default is None:
                raise TiffError(f"missing tag {tag}")
            return default
        return values[0]

    width = one(TAG_WIDTH)
    height = one(TAG_LENGTH)
    if width <= 0 or height <= 0:
        raise TiffError("empty image")
    bits = tags.get(TAG_BITS, [1])
    if any(b != 16 for b in bits):
        raise TiffError("not 16 bits per sample")
    if one(TAG_SAMPLES, 1) != 1:
        raise TiffError("more than one sample per pixel")
    compression = one(TAG_COMPRESSION, 1)
    if compression not in (1, 8):
        raise TiffError(f"unsupported compression {compression}")
    offsets = tags.get(TAG_STRIP_OFFSETS)
    counts = tags.get(TAG_STRIP_COUNTS)
    if not offsets or not counts or len(offsets) != len(counts):
        raise TiffError("missing or inconsistent strips")
    chunks = []
    for off, n in zip(offsets, counts):
        if off + n > len(data):
            raise TiffError("strip out of range")
        chunk = data[off:off + n]
        if compression == 8:
            try:
                chunk = zlib.decompress(chunk)
            except zlib.error as exc:
                raise TiffError("bad Deflate strip") from exc
        chunks.append(chunk)
    body = b"".join(chunks)
    if len(body) != 2 * width * height:
        raise TiffError("strips do not hold height x width pixels")
    pixels = np.frombuffer(body, dtype=end + "u2").astype(np.uint16)
    if one(TAG_PREDICTOR, 1) == 2:
        pixels = np.cumsum(pixels.reshape(height, width), axis=1, dtype=np.uint16).ravel()
    return height, width, pixels


def write_tiff(height: int, width: int, pixels, deflate: bool = False) -> bytes:
    """Write a little-endian single-strip 16-bit grayscale TIFF."""
    values = np.asarray(pixels, dtype="<u2")
    if values.size != height * width:
        raise ValueError("pixel count does not match height x width")
    body = values.tobytes()
    if deflate:
        body = zlib.compress(body)
    entries = [
        (TAG_WIDTH, 4, width),
        (TAG_LENGTH, 4, height),
        (TAG_BITS, 3, 16),
        (TAG_COMPRESSION, 3, 8 if deflate else 1),
        (TAG_PHOTOMETRIC, 3, 1),
        (TAG_STRIP_OFFSETS, 4, 0),
        (TAG_SAMPLES, 3, 1),
        (TAG_ROWS_PER_STRIP, 4, height),
        (TAG_STRIP_COUNTS, 4, len(body)),
    ]
    ifd_size = 2 + 12 * len(entries) + 4
    strip_at = 8 + ifd_size
    out = bytearray(b"II" + struct.pack("<HI", 42, 8))
    out += struct.pack("<H", len(entries))
    for tag, ftype, value in entries:
        if tag == TAG_STRIP_OFFSETS:
            value = strip_at
        if ftype == 3:
            out += struct.pack("<HHIHH", tag, ftype, 1, value, 0)
        else:
            out += struct.pack("<HHII", tag, ftype, 1, value)
    out += struct.pack("<I", 0)
    out += body
    return bytes(out)
