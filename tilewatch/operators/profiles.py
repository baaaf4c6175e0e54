"""Neighbourhood profiles of the temperature-deviation query.

For a top-layer pixel, a neighbour cell lies ``dz`` layers below (0 is the top
layer) at planar offset ``(dx, dy)``. Cells at distance ``d <= 2`` form the near
ring (the pixel itself included) and cells at ``2 < d <= 4`` the far ring.

* ``box`` (default): masked values, planar reach 2, ``d = dz + |dx| + |dy|``; cells
  outside the raster are left out of sums and counts; deviation is the absolute
  difference of the ring means.
* ``diamond``: raw values, planar reach 4, same ``d``; cells outside count as 0 and
  the divisors are fixed (19 and 60); only pixels with 5000 < v < 65000 are centres;
  clusters are numbered in column-major scan order.
* ``boxsum``: masked values on a grid padded by 2, reach 2, only the top two layers,
  ``d = (1 - dz) + |dx| + |dy|``; deviation is the absolute difference of ring sums.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache


@dataclass(frozen=True)
class Profile:
    name: str
    reach: int  # planar reach of the offsets
    depth_used: int  # how many layers (from the top) the rings use
    masked: bool  # whether values are range-masked first
    padded_positions: bool  # boxsum: positions cover the raster padded by ``reach``
    scan: str  # cluster numbering order: "xy" (row-major) or "yx" (column-major)
    near_count: int | None = None  # fixed divisors (diamond), else None
    far_count: int | None = None
    low: int = 5000
    high: int = 65000


BOX = Profile("box", reach=2, depth_used=3, masked=True, padded_positions=False, scan="xy")
DIAMOND = Profile("diamond", reach=4, depth_used=3, masked=False, padded_positions=False, scan="yx",
                  near_count=19, far_count=60)
BOXSUM = Profile("boxsum", reach=2, depth_used=2, masked=True, padded_positions=True, scan="xy")
PROFILES = {p.name: p for p in (BOX, DIAMOND, BOXSUM)}


def neighbour_offsets(profile: Profile) -> list[tuple[int, int, int, str]]:
    """``(dz, dx, dy, ring)`` for every cell of the near and far rings."""
    out = []
    r = profile.reach
    for dz in range(profile.depth_used):
        for dx in range(-r, r + 1):
            for dy in range(-r, r + 1):
                lift = (1 - dz) if profile.name == "boxsum" else dz
                d = lift + abs(dx) + abs(dy)
                if d <= 2:
                    out.append((dz, dx, dy, "near"))
                elif d <= 4:
                    out.append((dz, dx, dy, "far"))
    return out


@lru_cache
def ring_rows(profile: Profile) -> list[list[tuple[int, int, int]]]:
    """For each layer from the top, ``(dx, near, both)``: how far the near ring and both rings reach in ``dy``.

    A reach of -1 means that the ring has no cell in that row.
    """
    rows = [dict() for _ in range(profile.depth_used)]
    for dz, dx, dy, ring in neighbour_offsets(profile):
        near, both = rows[dz].get(dx, (-1, -1))
        rows[dz][dx] = (max(near, dy) if ring == "near" else near, max(both, dy))
    return [[(dx, *reaches) for dx, reaches in layer.items()] for layer in rows]
