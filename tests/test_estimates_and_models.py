"""Check error bounds and invariants for queries that have no single exact result."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shoalmesh.jobs.correction import train_and_evaluate
from shoalmesh.operators.coarsening import coarsen
from shoalmesh.operators.estimation import estimate_counts, build_node_histogram
from shoalmesh.operators.mesh import with_corners
from shoalmesh.operators.overlay import find_overlapping_pairs
from shoalmesh.operators.repair import split_valid_triangles
from shoalmesh.operators.sea_states import typical_states
from shoalmesh.operators.tiling import sample_per_cell
from shoalmesh.operators.variability import compute_leading_modes
from shoalmesh.plans.scratch import materialize
from shoalmesh.queries import maps, ranges, wave_series
from shoalmesh.queries.shared_sql import WAVE_VALUES_CTE
from shoalmesh.session import session_settings
from shoalmesh.sources.inputs import read_mesh
from tests import brute_force
from tests.builders import BASE_TIME, at_hour, make_grid_mesh, read_records, table
from tests.compare import rows, run_sql

BOX_SCHEMA = "box_id long, xmin double, ymin double, xmax double, ymax double"


def assert_estimates_are_close(estimates: dict, true_counts: dict, n_nodes: int):
    assert estimates.keys() == true_counts.keys()
    for box_id, count in true_counts.items():
        assert 0 <= estimates[box_id] <= n_nodes
        assert abs(estimates[box_id] - count) <= 0.05 * count + 0.001 * n_nodes + 2


def test_box_estimates_are_close_to_true_counts(spark, data_dir):
    counts = run_sql(data_dir, ranges.BOX_METHOD_COUNTS_SQL).to_pylist()
    true_counts = {
        row["box_id"]: row["n_nodes"] for row in counts if row["method"] == "tabular"
    }

    estimates = dict(ranges.estimate_box_counts(spark, data_dir).collect())

    assert_estimates_are_close(
        estimates, true_counts, len(read_records(data_dir, "mesh_nodes"))
    )


def test_estimates_are_within_bounds_for_mesh_larger_than_histogram(spark):
    # A third of the nodes form a regular grid, a third cluster near a point, and a third coincide.
    nodes = spark.range(450_000).selectExpr(
        "id AS node_id",
        "CASE id % 3 WHEN 0 THEN (id div 3) % 400 / 40"
        " WHEN 1 THEN 5 + pow(rand(1) * 2, 3) ELSE 2 END AS lon",
        "CASE id % 3 WHEN 0 THEN (id div 1200) / 40"
        " WHEN 1 THEN 5 - pow(rand(2) * 2, 3) ELSE 2 END AS lat",
    )
    lon, lat = (
        column.to_numpy() for column in nodes.select("lon", "lat").toArrow().columns
    )
    rng = np.random.default_rng(3)
    corners = rng.uniform(0, 8, (300, 2))
    bounds = np.hstack([corners, corners + 10 ** rng.uniform(-2, 1, (300, 2))]).tolist()
    bounds += [[2, 2, 2, 2], [3, -9, 3, 19], [-9, 3, 19, 3], [-99, -99, 99, 99]]
    bounds += [[6, 6, 1, 1], [50, 50, 60, 60]]
    true_counts = {
        index: int(
            ((lon >= xmin) & (lon <= xmax) & (lat >= ymin) & (lat <= ymax)).sum()
        )
        for index, (xmin, ymin, xmax, ymax) in enumerate(bounds)
    }
    boxes = table(
        spark, BOX_SCHEMA, [(index, *box) for index, box in enumerate(bounds)]
    )

    histogram = materialize(build_node_histogram(nodes))
    estimates = dict(estimate_counts(boxes, histogram).collect())

    assert histogram.count() <= 100_000
    assert_estimates_are_close(estimates, true_counts, len(lon))
    assert estimates[len(bounds) - 1] == estimates[len(bounds) - 2] == 0


def test_estimates_are_within_bounds_for_thin_boxes_along_collinear_nodes(spark):
    rng = np.random.default_rng(4)
    line_coords = np.arange(1.0, 9.0)
    lon, lat = rng.uniform(0, 10, (2, 400_000))
    lon[:8000], lat[8000:16_000] = np.repeat(line_coords, 1000), np.repeat(
        line_coords, 1000
    )
    lat[16_000:100_000] = lon[16_000:100_000]
    nodes = spark.createDataFrame(
        pa.table({"node_id": range(len(lon)), "lon": lon, "lat": lat})
    )
    bounds = [(coord - 1e-4, 0, coord + 1e-4, 10) for coord in line_coords]
    bounds += [(0, coord, 10, coord) for coord in line_coords] + [
        (coord, 0, 10, coord) for coord in line_coords
    ]
    boxes = table(
        spark, BOX_SCHEMA, [(index, *box) for index, box in enumerate(bounds)]
    )

    estimates = dict(
        estimate_counts(boxes, materialize(build_node_histogram(nodes))).collect()
    )

    for index, (xmin, ymin, xmax, ymax) in enumerate(bounds):
        count = ((lon >= xmin) & (lon <= xmax) & (lat >= ymin) & (lat <= ymax)).sum()
        assert abs(estimates[index] - count) <= 0.0005 * len(lon) + 1


def test_monthly_sketches_are_within_error_bounds(spark, data_dir):
    month_by_step = {
        step: f"{timestamp:%Y-%m}"
        for step, timestamp in read_records(data_dir, "time_steps")
    }
    groups = defaultdict(list)
    for node_id, time_id, _, hs, *_ in read_records(data_dir, "wave_fields"):
        if brute_force.is_valid_measure(hs) and time_id in month_by_step:
            groups[month_by_step[time_id]].append((node_id, hs))
            groups["all"].append((node_id, hs))

    profile = wave_series.approx_monthly_wave_profile(spark, data_dir).collect()

    assert sorted(row.year_month for row in profile) == sorted(groups)
    for label, n_rows, n_nodes, *percentiles in profile:
        node_ids, heights = zip(*groups[label])
        assert n_rows == len(heights)
        assert abs(n_nodes - len(set(node_ids))) <= 0.05 * len(set(node_ids)) + 2
        assert percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert np.less(heights, estimate).sum() <= (quantile + 0.005) * n_rows + 1
            assert (
                np.less_equal(heights, estimate).sum()
                >= (quantile - 0.005) * n_rows - 1
            )


def test_map_sample_caps_cells_at_twenty_and_weights_preserve_counts(spark, data_dir):
    nodes = read_records(data_dir, "mesh_nodes")
    cell_counts = Counter(
        (math.floor(lon * 16), math.floor(lat * 16)) for _, lon, lat in nodes
    )

    sample = maps.sample_nodes_for_map(spark, data_dir).collect()

    sample_counts = Counter((row.cell_x, row.cell_y) for row in sample)
    assert len({row[:3] for row in sample} & set(nodes)) == len(sample)
    assert sample_counts == {
        cell: min(count, 20) for cell, count in cell_counts.items()
    }
    assert all(
        row.weight == cell_counts[row[3:5]] / sample_counts[row[3:5]] for row in sample
    )


def test_map_sample_is_unbiased_and_depends_only_on_seed(spark):
    nodes = spark.range(20_000).selectExpr(
        "id AS node_id", "double(id div 200) AS lon", "0D AS lat"
    )

    sample = rows(sample_per_cell(nodes), "node_id")

    relative_ranks = [(node_id % 200 + 0.5) / 200 for (node_id,) in sample]
    assert abs(np.mean(relative_ranks) - 0.5) <= 1.5 / math.sqrt(len(relative_ranks))
    assert rows(sample_per_cell(nodes.repartition(5)), "node_id") == sample
    assert rows(sample_per_cell(nodes, seed=1), "node_id") != sample


def test_sea_state_clusters_converge_and_beat_quantile_binning(spark, data_dir):
    sql = f"WITH {WAVE_VALUES_CTE} SELECT hs, tp FROM valid WHERE tp IS NOT NULL ORDER BY hs, tp"
    values = run_sql(data_dir, sql).to_pandas().to_numpy()
    points = values / values.std(axis=0)
    baseline_bins = [
        half
        for tercile in np.array_split(points, 3)
        for half in np.array_split(tercile[tercile[:, 1].argsort()], 2)
    ]

    states = rows(wave_series.cluster_sea_states(spark, data_dir))

    centroids = np.array([state[1:3] for state in states]) / values.std(axis=0)
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert [state[0] for state in states] == [1, 2, 3, 4, 5, 6]
    assert centroids.tolist() == sorted(centroids.tolist())
    assert [state[3] for state in states] == np.bincount(
        sq_distances.argmin(axis=1)
    ).tolist()
    for index, centroid in enumerate(centroids):
        assert (
            math.dist(
                centroid, points[sq_distances.argmin(axis=1) == index].mean(axis=0)
            )
            <= 0.05
        )
    assert sq_distances.min(axis=1).sum() <= sum(
        len(group) * group.var(axis=0).sum() for group in baseline_bins
    )


@pytest.mark.parametrize(
    "values, expected_counts",
    [
        ([(1.0, 5.0)] * 95 + [(2.0 + n, 6.0) for n in range(5)], [95, 1, 1, 1, 1, 1]),
        ([(0.1 * n, 0.3 * n) for n in range(5)] * 7, []),
        ([(1.0, float(n)) for n in range(9)], []),
        ([], []),
    ],
)
def test_sea_states_require_six_distinct_values_and_have_no_empty_clusters(
    spark, values, expected_counts
):
    states = typical_states(table(spark, "hs double, tp double", values))

    assert [state[3] for state in rows(states)] == expected_counts


def as_matrix(records, keys) -> np.ndarray:
    """Pivot (key, mode_no, value) records to a matrix with a row per key and a column per mode."""
    row_index = {key: index for index, key in enumerate(keys)}
    matrix = np.zeros((len(row_index), max(record[1] for record in records)))
    for key, mode_no, value in records:
        matrix[row_index[key], mode_no - 1] = value
    return matrix


def test_modes_match_dense_svd(spark):
    rng = np.random.default_rng(5)
    signal = rng.normal(size=(40, 3)) * [3, 2, 1] @ rng.normal(size=(3, 60))
    heights = 30 + signal + rng.normal(0, 0.1, signal.shape)
    records = [(node, time, hs) for (node, time), hs in np.ndenumerate(heights)]
    anomalies = heights - heights.mean(axis=1, keepdims=True)
    u, singular_values, vt = np.linalg.svd(anomalies)

    patterns, series = compute_leading_modes(
        table(spark, "node_id long, time_id long, hs double", records)
    )

    reconstructed = (
        as_matrix(rows(patterns, "node_id", "mode_no", "value"), range(40))
        @ as_matrix(rows(series, "time_id", "mode_no", "value"), range(60)).T
    )
    variance_ratios = [
        ratio
        for _, ratio in rows(series.select("mode_no", "explained_share").distinct())
    ]
    np.testing.assert_allclose(
        reconstructed, u[:, :3] * singular_values[:3] @ vt[:3], atol=1e-4
    )
    np.testing.assert_allclose(
        variance_ratios, singular_values[:3] ** 2 / (anomalies**2).sum(), rtol=1e-6
    )


def test_mode_count_does_not_exceed_matrix_rank(spark):
    schema = "node_id long, time_id long, hs double"
    rank_one_records = [
        (node, time, float(node * time)) for node in (1, 2) for time in (1, 2, 3)
    ]

    assert rows(
        compute_leading_modes(table(spark, schema, rank_one_records))[0], "mode_no"
    ) == [(1,), (1,)]
    assert compute_leading_modes(table(spark, schema, [(1, 1, 2.0), (1, 2, 2.0)]))[
        0
    ].isEmpty()


def test_archive_modes_are_orthonormal_and_match_reported_explained_variance(
    spark, data_dir
):
    sql = f"""WITH {WAVE_VALUES_CTE}
        SELECT node_id, time_id, hs - avg(hs) OVER (PARTITION BY node_id) AS anomaly
        FROM timed SEMI JOIN mesh_nodes USING (node_id)"""
    node, time, anomaly = (
        column.to_numpy() for column in run_sql(data_dir, sql).columns
    )
    (node_ids, node), (time_ids, time) = (
        np.unique(ids, return_inverse=True) for ids in (node, time)
    )

    modes = wave_series.wave_variability_modes(spark, data_dir)

    patterns = as_matrix(
        rows(modes.where("part = 'pattern'"), "node_id", "mode_no", "value"), node_ids
    )
    series = as_matrix(
        rows(modes.where("part = 'series'"), "time_id", "mode_no", "value"), time_ids
    )
    variance_ratios = [
        ratio
        for _, ratio in rows(modes.select("mode_no", "explained_share").distinct())
    ]
    projection = np.zeros_like(series)
    np.add.at(projection, time, anomaly[:, None] * patterns[node])
    np.testing.assert_allclose(patterns.T @ patterns, np.eye(3), atol=1e-8)
    np.testing.assert_allclose(series, projection, atol=1e-8)
    np.testing.assert_allclose(
        series.T @ series / (anomaly**2).sum(), np.diag(variance_ratios), atol=1e-8
    )
    assert variance_ratios == sorted(variance_ratios, reverse=True)


def test_bias_correction_trained_on_earlier_pairs_reduces_holdout_rmse(spark, tmp_path):
    rng = np.random.default_rng(6)
    records = [
        (at_hour(hour), hs, 1.3 * hs - 0.4 + rng.normal(0, 0.05))
        for hour, hs in enumerate(rng.uniform(0.5, 5, 400), start=-200)
    ]
    pairs = table(
        spark,
        "observed_at timestamp, hs double, hs_obs double",
        [*records, (at_hour(999), 0.0, 0.0)],
    )

    corrected = train_and_evaluate(pairs, BASE_TIME, str(tmp_path))

    report = spark.read.csv(
        f"{tmp_path}/correction_report", header=True, inferSchema=True
    ).first()
    assert report.n_pairs == 201
    assert report.rmse_after < 0.06 < 0.4 < report.rmse_before
    assert corrected.where("hs = 0").first().corrected_hs == 0


def test_heights_are_unchanged_when_regression_cannot_be_fitted(spark, tmp_path):
    records = [(at_hour(-2), 2.0, 3.0), (at_hour(-1), 2.0, 4.0), (at_hour(0), 1.5, 9.0)]
    pairs = table(spark, "observed_at timestamp, hs double, hs_obs double", records)

    assert rows(
        train_and_evaluate(pairs, BASE_TIME, str(tmp_path)), "corrected_hs"
    ) == [(1.5,)]


def doubled_areas(faces) -> np.ndarray:
    xa, ya, xb, yb, xc, yc = np.array([face[4:] for face in faces]).T
    return (xb - xa) * (yc - ya) - (xc - xa) * (yb - ya)


def assert_same_mesh_domain(coarse, fine):
    assert doubled_areas(coarse).min() > 0
    assert doubled_areas(coarse).sum() == pytest.approx(
        doubled_areas(fine).sum(), rel=1e-10
    )
    coarse, fine = ([face[:4] for face in faces] for faces in (coarse, fine))
    assert max(brute_force.edge_counts(coarse).values()) <= 2
    assert brute_force.boundary_edges(coarse) == brute_force.boundary_edges(fine)


def test_simplified_mesh_is_smaller_and_covers_same_domain(spark, data_dir, tmp_path):
    nodes, faces = read_mesh(spark, data_dir)
    raw = rows(with_corners(faces, nodes))

    simplified = maps.simplify_mesh_for_map(spark, data_dir, output_dir=str(tmp_path))

    coarse = rows(simplified)
    removed = dict(rows(spark.read.parquet(f"{tmp_path}/removed_faces")))
    assert len(coarse) < 0.8 * len(raw) and doubled_areas(coarse).min() > 0
    assert find_overlapping_pairs(simplified).isEmpty()
    assert removed and removed.keys().isdisjoint(face[0] for face in coarse)
    sampled_faces = raw[:: len(raw) // 300 + 1] + [
        face for face in raw if face[0] in removed
    ]
    for lon in (sum(face[4::2]) / 3 + 1e-9 for face in sampled_faces):
        expected_crossings = brute_force.find_meridian_crossings(raw, lon)
        assert brute_force.find_meridian_crossings(coarse, lon) == pytest.approx(
            expected_crossings, abs=1e-7
        )


def test_repair_removes_only_overlapping_area(spark):
    # Face 2 overlaps face 1 by an area of 1/4. Face 3 lies inside face 1, face 4 duplicates it,
    # and face 5 is degenerate.
    corners = [
        (0, 0),
        (4, 0),
        (0, 4),
        (1, 0.5),
        (-1, -1.5),
        (3, -1.5),
        (1, 1),
        (2, 1),
        (1, 2),
    ]
    nodes = table(
        spark,
        "mesh_nodes",
        [(node_id, *coords) for node_id, coords in enumerate(corners)],
    )
    faces = [(1, 0, 1, 2), (2, 3, 5, 4), (3, 6, 7, 8), (4, 2, 1, 0), (5, 0, 0, 1)]

    valid, removed = split_valid_triangles(table(spark, "mesh_faces", faces), nodes)

    assert doubled_areas(rows(valid)).sum() / 2 == pytest.approx(8 + 4 - 0.25)
    assert find_overlapping_pairs(valid).isEmpty()
    assert rows(removed) == [
        (2, "trimmed"),
        (3, "covered"),
        (4, "duplicate"),
        (5, "flat"),
    ]


def test_tiled_coarsening_preserves_domain_with_islands_regardless_of_config_or_row_order(
    spark,
):
    nodes, faces = make_grid_mesh(30, 30, land={(10, 10), (11, 10), (20, 5)})
    fine = with_corners(
        table(spark, "mesh_faces", faces), table(spark, "mesh_nodes", nodes)
    )
    small_task_conf = {
        "spark.shoalmesh.taskRows": "150",
        "spark.sql.shuffle.partitions": "3",
    }

    coarse = rows(coarsen(fine, spacing_deg=5, tile_faces=150))
    with session_settings(spark, small_task_conf):
        coarse_repartitioned = rows(
            coarsen(fine.repartition(3), spacing_deg=5, tile_faces=150)
        )

    assert len(coarse) < len(faces) / 3 and coarse_repartitioned == coarse
    assert_same_mesh_domain(coarse, rows(fine))
