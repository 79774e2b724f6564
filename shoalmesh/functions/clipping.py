"""Clipping of convex polygons against triangles, run on executors with NumPy.

Points are complex numbers x + iy. All polygons and triangles have counter-clockwise winding.
"""

from collections.abc import Iterator

import numpy as np

# Polygons thinner than this many degrees are floating-point slivers along a shared edge.
_SLIVER_TOLERANCE_DEG = 1e-12


def intersection_areas(triangles: np.ndarray, clip_triangles: np.ndarray) -> np.ndarray:
    """Return the intersection area of each row-wise pair of triangles."""
    rings = triangles - clip_triangles[:, :1]
    clip_rings = clip_triangles - clip_triangles[:, :1]
    for start, end in zip(
        clip_rings.T[..., None], np.roll(clip_rings, -1, axis=1).T[..., None]
    ):
        # Vertices outside the clip edge are moved onto it, where they add no area. This keeps all
        # rings the same length, so the clipping is vectorized without special cases.
        offset = _cross(end - start, rings - start)
        offset_delta = offset - np.roll(offset, -1, axis=1)
        crosses = (offset < 0) != np.roll(offset < 0, -1, axis=1)
        fraction = np.divide(
            offset, offset_delta, out=np.zeros_like(offset), where=crosses
        )
        clamped = np.where(offset < 0, start, rings)
        crossings = np.where(
            crosses, rings + (np.roll(rings, -1, axis=1) - rings) * fraction, clamped
        )
        rings = np.stack([clamped, crossings], axis=2).reshape(len(rings), -1)
    return np.maximum(_cross(rings, np.roll(rings, -1, axis=1)).sum(axis=1) / 2, 0)


def subtract_triangles(
    triangle: np.ndarray, clip_triangles: np.ndarray
) -> Iterator[np.ndarray]:
    """Subtract `clip_triangles` from a triangle and yield the remaining area as triangles."""
    stack = [(triangle, clip_triangles)]
    while stack:
        ring, clip_triangles = stack.pop()
        clip_triangles = clip_triangles[_overlaps(ring, clip_triangles)]
        if not len(clip_triangles):
            triangle_fan = (ring[[0, i, i + 1]] for i in range(1, len(ring) - 1))
            yield from filter(_has_area, triangle_fan)
            continue
        middle = len(clip_triangles) // 2
        clip_ring = clip_triangles[middle]
        remaining = np.delete(clip_triangles, middle, axis=0)
        for start, end in zip(clip_ring, np.roll(clip_ring, -1)):
            ring, outside = _split_ring(ring, start, end)
            if _has_area(outside):
                stack.append((outside, remaining))


def _cross(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    return u.real * v.imag - u.imag * v.real


def _has_area(ring: np.ndarray) -> bool:
    edges = np.roll(ring, -1) - ring
    return (
        len(ring) > 2
        and _cross(ring - ring[0], edges).sum()
        > _SLIVER_TOLERANCE_DEG * abs(edges).sum()
    )


def _overlaps(ring: np.ndarray, triangles: np.ndarray) -> np.ndarray:
    """Return a mask of the triangles that overlap the ring, using the separating axis test."""

    def has_no_separating_edge(rings: np.ndarray, points: np.ndarray) -> np.ndarray:
        edges = np.roll(rings, -1, axis=-1) - rings
        max_offset = _cross(
            edges[..., None], points[..., None, :] - rings[..., None]
        ).max(axis=-1)
        return ((max_offset > 0) | (abs(edges) < _SLIVER_TOLERANCE_DEG)).all(axis=-1)

    return has_no_separating_edge(triangles, ring) & has_no_separating_edge(
        ring, triangles
    )


def _split_ring(
    ring: np.ndarray, start: complex, end: complex
) -> tuple[np.ndarray, np.ndarray]:
    """Split a ring along a directed line and return the left and right parts."""
    offsets = _cross(end - start, ring - start)
    left = []
    right = []
    edges = zip(ring, offsets, np.roll(ring, -1), np.roll(offsets, -1))
    for point, offset, next_point, next_offset in edges:
        if offset >= 0:
            left.append(point)
        if offset <= 0:
            right.append(point)
        if offset * next_offset < 0:
            left.append(point + (next_point - point) * offset / (offset - next_offset))
            right.append(left[-1])
    return np.array(left, dtype=complex), np.array(right, dtype=complex)
