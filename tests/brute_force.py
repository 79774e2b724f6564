"""Brute-force reference implementations, on plain tuples, of results that SQL cannot express."""

import heapq
import io
import math
import zipfile
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np

from shoalmesh.operators.arrays import FACES, LAT, LON, TIME


def is_valid_measure(value) -> bool:
    return value is not None and 0 <= value < math.inf


def haversine_m(p, q) -> float:
    (x1, y1), (x2, y2) = np.radians(p), np.radians(q)
    haversine = (
        math.sin((y2 - y1) / 2) ** 2
        + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    )
    return 2 * 6371008.8 * math.asin(math.sqrt(min(abs(haversine), 1)))


def triangle_area(a, b, c) -> float:
    return abs(np.linalg.det(np.subtract([b, c], a))) / 2


def bounding_box(positions) -> tuple:
    xs, ys = zip(*positions)
    return min(xs), min(ys), max(xs), max(ys)


def get_latest_revisions(fields) -> dict:
    """Return the measures of the highest revision per (node_id, time_id)."""
    return {
        record[:2]: record[3:7]
        for record in sorted(fields, key=lambda record: record[2])
    }


def edge_counts(faces) -> Counter:
    return Counter(
        tuple(sorted(edge))
        for _, a, b, c in faces
        if len({a, b, c}) == 3
        for edge in ((a, b), (b, c), (c, a))
    )


def boundary_edges(faces) -> set:
    return {edge for edge, count in edge_counts(faces).items() if count == 1}


def find_meridian_crossings(faces, lon: float) -> list[float]:
    """Return the latitudes at which a meridian enters and leaves the union of the faces.

    Each face must include its vertex coordinates.
    """
    intervals, crossings = [], []
    for xs, ys in ((face[4::2], face[5::2]) for face in faces):
        if min(xs) < lon < max(xs):
            crossed_edges = [
                (i, i - 1) for i in range(3) if (xs[i] < lon) != (xs[i - 1] < lon)
            ]
            lats = [
                ys[i] + (ys[j] - ys[i]) * (lon - xs[i]) / (xs[j] - xs[i])
                for i, j in crossed_edges
            ]
            intervals.append(sorted(lats))
    for south, north in sorted(intervals):
        if crossings and south <= crossings[-1] + 1e-7:
            crossings[-1] = max(crossings[-1], north)
        elif north > south + 1e-7:
            crossings += [south, north]
    return crossings


def build_adjacency(edges) -> dict[int, set]:
    adjacency = defaultdict(set)
    for p, q in edges:
        adjacency[p].add(q)
        adjacency[q].add(p)
    return adjacency


def groups(vertices, adjacency) -> list[list]:
    """Return the connected components of the subgraph induced by `vertices`."""
    unvisited, result = set(vertices), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += adjacency[node] & unvisited
            unvisited -= adjacency[node]
        result.append(component)
    return result


def components(nodes, faces) -> list[tuple]:
    node_groups = groups(
        (node[0] for node in nodes), build_adjacency(edge_counts(faces))
    )
    return [
        (node, component_id, len(group))
        for group in node_groups
        for component_id in [min(group)]
        for node in group
    ]


def outlines(faces) -> list[tuple]:
    adjacency = build_adjacency(boundary_edges(faces))
    records = []
    for group in groups(adjacency, adjacency):
        start_node, ring_index = min(group), {}
        if all(len(adjacency[node]) == 2 for node in group):
            node = start_node
            while node is not None:
                ring_index[node] = len(ring_index)
                node = min(
                    (
                        neighbor
                        for neighbor in adjacency[node]
                        if neighbor not in ring_index
                    ),
                    default=None,
                )
        records += [
            (node, start_node, len(group), ring_index.get(node)) for node in group
        ]
    return records


def boundary_costs(faces, weight_fn) -> dict:
    adjacency = build_adjacency(edge_counts(faces))
    costs = {}
    queue = sorted((0, node) for edge in boundary_edges(faces) for node in edge)
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in costs:
            costs[node] = cost
            for neighbor in adjacency[node]:
                heapq.heappush(queue, (cost + weight_fn(node, neighbor), neighbor))
    return costs


def water_bodies(nodes, faces) -> list[tuple]:
    positions = {node: (lon, lat) for node, lon, lat in nodes}
    adjacency = build_adjacency(edge_counts(faces))
    coast_edges = boundary_edges(faces)
    records = []
    for body in map(set, groups(adjacency, adjacency)):
        triangles = (
            face[1:] for face in faces if len(body.intersection(face[1:])) == 3
        )
        areas = [triangle_area(*map(positions.get, triangle)) for triangle in triangles]
        body_coast_edges = [edge for edge in coast_edges if edge[0] in body]
        coast_adjacency = build_adjacency(body_coast_edges)
        counts = len(body), len(areas), len(groups(coast_adjacency, coast_adjacency))
        coast_m = sum(
            haversine_m(positions[p], positions[q]) for p, q in body_coast_edges
        )
        records.append(
            (
                min(body),
                *counts,
                sum(areas),
                coast_m,
                *bounding_box(map(positions.get, body)),
            )
        )
    return records


def find_high_wave_patches(fields, faces, positions) -> list[tuple[int, dict]]:
    """Return (time_id, {node_id: hs}) for each connected component of high-wave nodes."""
    adjacency = build_adjacency(edge_counts(faces))
    high_waves_by_time = defaultdict(dict)
    for (node, time_id), (hs, *_) in get_latest_revisions(fields).items():
        if is_valid_measure(hs) and hs >= 3 and node in positions:
            high_waves_by_time[time_id][node] = hs
    return [
        (time_id, {node: heights[node] for node in group})
        for time_id, heights in high_waves_by_time.items()
        for group in groups(heights, adjacency)
    ]


def footprints(fields, faces, nodes) -> list[tuple]:
    positions = {node: (lon, lat) for node, lon, lat in nodes}
    return [
        (
            time_id,
            min(patch),
            len(patch),
            max(patch.values()),
            *bounding_box(map(positions.get, patch)),
        )
        for time_id, patch in find_high_wave_patches(fields, faces, positions)
    ]


def storm_tracks(fields, faces, nodes, times) -> list[tuple]:
    positions = {node: (lon, lat) for node, lon, lat in nodes}
    timestamps = dict(times)
    patches = {
        (timestamps[time_id], min(patch)): patch
        for time_id, patch in find_high_wave_patches(fields, faces, positions)
        if time_id in timestamps
    }
    patch_lookup = {
        (key[0], node): key for key, patch in patches.items() for node in patch
    }
    edges = [
        (key, next_key)
        for (timestamp, node), key in patch_lookup.items()
        if (next_key := patch_lookup.get((timestamp + timedelta(hours=1), node)))
    ]
    records = []
    for track in groups(patches, build_adjacency(edges)):
        node_ids, heights = zip(
            *(value for key in track for value in patches[key].items())
        )
        stats = len(track), len(node_ids), max(heights)
        records.append(
            (
                *min(track),
                max(track)[0],
                *stats,
                *bounding_box(map(positions.get, node_ids)),
            )
        )
    return records


def fill_missing_values(fields, faces) -> list[tuple]:
    adjacency = build_adjacency(edge_counts(faces))
    values = get_latest_revisions(fields)
    known = {key: hs for key, (hs, *_) in values.items() if is_valid_measure(hs)}
    missing_keys, records, layer = set(values) - set(known), [], 0
    while True:
        layer += 1
        neighbor_heights = {
            (node, time_id): [
                known[neighbor, time_id]
                for neighbor in adjacency[node]
                if (neighbor, time_id) in known
            ]
            for node, time_id in missing_keys
        }
        imputed = {
            key: sum(heights) / len(heights)
            for key, heights in neighbor_heights.items()
            if heights
        }
        if not imputed:
            return records + [(*key, None, None) for key in missing_keys]
        records += [(*key, hs, layer) for key, hs in imputed.items()]
        known |= imputed
        missing_keys -= set(imputed)


def try_decode_archive(content: bytes | None) -> dict | None:
    """Return the archive's matrices by name, or None if it is unreadable."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return {
                name.removesuffix(".npy"): np.load(
                    io.BytesIO(archive.read(name))
                ).astype(float)
                for name in archive.namelist()
            }
    except zipfile.BadZipFile:
        return None


def delivery_status(node_file: bytes | None, time_file: bytes | None) -> str:
    variables = try_decode_archive(node_file)
    if variables is None:
        return "unreadable"
    if not {LON, LAT, FACES} <= set(variables):
        return "missing_variable"
    if variables[LON].size != variables[LAT].size:
        return "length_mismatch"
    if variables[FACES].shape[1] not in (3, 4):
        return "bad_shape"
    return "ok" if TIME in (try_decode_archive(time_file) or {}) else "no_time"


def value_range(matrix: np.ndarray) -> tuple:
    values = matrix[~np.isnan(matrix)].tolist()
    return min(values, default=None), max(values, default=None)
