"""MessagePack and TIFF codecs against bytes written by hand from the public specifications."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest
from tilewatch.functions.tiff import TiffError, read_tiff, write_tiff


def _hand_tiff(order: str, h: int, w: int, values, compression: int = 1) -> bytes:
    """A one-strip TIFF laid out by hand: header, 8-entry directory, then the strip."""
    e = "<" if order == "II" else ">"
    body = np.asarray(values, dtype=e + "u2").tobytes()
    if compression == 8:
        body = zlib.compress(body)
    entries = [(256, 3, w), (257, 3, h), (258, 3, 16), (259, 3, compression), (262, 3, 1),
               (273, 4, 0), (277, 3, 1), (279, 4, len(body))]
    start = 8 + 2 + 12 * len(entries) + 4
    out = order.encode() + struct.pack(e + "HI", 42, 8) + struct.pack(e + "H", len(entries))
    for tag, ftype, value in entries:
        value = start if tag == 273 else value
        if ftype == 3:
            out += struct.pack(e + "HHIH", tag, ftype, 1, value) + b"\0\0"
        else:
            out += struct.pack(e + "HHII", tag, ftype, 1, value)
    return out + struct.pack(e + "I", 0) + body


@pytest.mark.parametrize("order", ["II", "MM"])
@pytest.mark.parametrize("compression", [1, 8])
def test_tiff_hand_written(order, compression):
    values = [0, 4999, 5000, 5001, 60001, 64999, 65000, 65535]
    h, w, px = read_tiff(_hand_tiff(order, 2, 4, values, compression))
    assert (h, w) == (2, 4)
    assert px.tolist() == values


def test_tiff_rejects():
    good = _hand_tiff("II", 2, 4, range(8))
    for bad in (b"PK\x03\x04", good[:40], good.replace(b"\x10\x00", b"\x08\x00", 1), good[:-2]):
        with pytest.raises(TiffError):
            read_tiff(bad)


def test_tiff_writer_round_trip():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 65536, 35 * 21)
    for deflate in (False, True):
        assert read_tiff(write_tiff(35, 21, values, deflate))[2].tolist() == values.tolist()
