"""Tests for column expressions using hand-written and generated inputs."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoalmesh.functions import geometry, instants, numeric, text
from shoalmesh.functions.boxes import Box, bbox_overlaps, float32_search_box
from shoalmesh.functions.sphere import distance_m
from tests.builders import INF, NAN, at_hour, table

FINITE_FLOATS = st.floats(allow_nan=False, allow_infinity=False)


def evaluate(spark, schema, records, expression) -> list:
    records = [record if isinstance(record, tuple) else (record,) for record in records]
    return [
        value for (value,) in table(spark, schema, records).select(expression).collect()
    ]


def float32_bounds(value: float) -> tuple[float, float]:
    with np.errstate(over="ignore"):
        nearest = np.float32(value)
        candidates = [
            float(np.nextafter(nearest, np.float32(direction)))
            for direction in (-INF, nearest, INF)
        ]
    return max(x for x in candidates if x <= value), min(
        x for x in candidates if x >= value
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(FINITE_FLOATS | st.floats(-360, 360), min_size=30, max_size=60))
def test_bbox_overlaps_rounds_both_boxes_outward_to_float32(spark, bounds):
    cases = []
    for bound in [
        *bounds,
        0.0,
        1.0,
        -1.0,
        128.0,
        -128.0,
        2.0**-126,
        1e-50,
        114.65022,
        1e39,
        -1e39,
    ]:
        low, high = float32_bounds(bound)
        neighbors = (
            float32_bounds(math.nextafter(low, -INF))[0],
            float32_bounds(math.nextafter(high, INF))[1],
        )
        edge_values = [
            math.nextafter(x, direction)
            for x in (bound, low, high, *neighbors)
            for direction in (-INF, x, INF)
        ]
        cases += [(bound, x) for x in edge_values if math.isfinite(x)]
    predicate = bbox_overlaps(Box("x", 0.0, "x", 0.0), Box("bound", 0.0, "bound", 0.0))

    assert evaluate(spark, "bound double, x double", cases, predicate) == [
        float32_bounds(x)[0] <= float32_bounds(bound)[1]
        and float32_bounds(bound)[0] <= float32_bounds(x)[1]
        for bound, x in cases
    ]


def test_float32_search_box_is_same_for_literals_and_columns(spark):
    bounds = [
        0.0,
        1.0,
        -1.0,
        114.25,
        114.65022,
        -22.030046,
        1e-50,
        2.0**-126,
        1e39,
        -1e39,
    ]
    search_box = F.struct(*float32_search_box(Box(*["bound"] * 4)))

    assert evaluate(spark, "bound double", bounds, search_box) == [
        float32_search_box(Box(*[bound] * 4)) for bound in bounds
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(-4000, 4000)), min_size=30
    )
)
def test_rounded_ratio_is_exact_and_rounds_half_away_from_zero(spark, pairs):
    pairs = [*pairs, (1001, 2000), (-1001, 2000), (1001, -2000), (1, 0), (-1, 10**6)]

    def expected(dividend, divisor):
        exact = Fraction(dividend, divisor)
        return math.copysign(
            math.floor(abs(exact) * 1000 + Fraction(1, 2)) / 1000, exact
        )

    actual = evaluate(
        spark, "a long, b long", pairs, numeric.rounded_ratio(F.col("a"), F.col("b"), 3)
    )

    assert actual == [expected(*pair) if pair[1] else None for pair in pairs]


def test_parse_decimal_accepts_only_plain_finite_decimals(spark):
    valid = {
        "1": 1,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "5.": 5,
        "1.1417E+2": 114.17,
        "1e-999": 0,
    }
    malformed = [
        None,
        "",
        " ",
        "NaN",
        "inf",
        "1e999",
        "1,5",
        "1d",
        "1f",
        "0x1p3",
        "1\n",
        "٣",
        "e5",
    ]

    parsed = evaluate(
        spark, "t string", [*valid, *malformed], numeric.parse_decimal("t")
    )

    assert parsed == [*valid.values(), *[None] * len(malformed)]


def test_truncate_to_long_returns_null_for_overflow_and_non_finite_values(spark):
    cases = {
        2.9: 2,
        -2.9: -2,
        -(2.0**63): -(2**63),
        2.0**63: None,
        -1e19: None,
        NAN: None,
        INF: None,
    }

    actual = evaluate(spark, "v double", cases, numeric.truncate_to_long(F.col("v")))

    assert actual == list(cases.values())


def test_label_rank_ranks_unlisted_labels_last(spark):
    ranks = evaluate(
        spark, "t string", ["b", "a", "A", None], numeric.label_rank("t", ["b", "a"])
    )

    assert ranks == [1, 2, 3, 3]


def test_format_size_switches_unit_when_rounded_value_reaches_10240(spark):
    cases = {
        0: "0 bytes",
        10239: "10239 bytes",
        10240: "10 kB",
        10752: "11 kB",
        10240 * 1024 - 513: "10239 kB",
        10240 * 1024 - 512: "10 MB",
        90 * 1024**3: "90 GB",
        20000 * 1024**4: "20000 TB",
    }

    assert evaluate(spark, "n long", cases, text.format_size("n")) == list(
        cases.values()
    )


def test_wkt_has_seven_decimals_and_no_exponent(spark):
    point = text.wkt_point(text.wkt_position("x", "y"))

    assert evaluate(
        spark, "x double, y double", [(1e-4, -12345678.12345679)], point
    ) == ["POINT(0.0001000 -12345678.1234568)"]


def test_wkt_position_rounds_apparent_ties_by_exact_binary_value(spark):
    ties = [
        float(f"{int_part}.{n:07d}5")
        for int_part in ("0", "114", "-22")
        for n in range(200)
    ]
    values = [*ties, 2.0**-8, 3 * 2.0**-8, -1e-9, 0.0, 2.0**40]

    formatted = evaluate(spark, "x double", values, text.wkt_position("x", "x"))

    assert formatted == [f"{x:.7f} {x:.7f}" for x in values]


def test_geometry_constructors_preserve_coordinates_and_winding_order(spark):
    a, b, c = (
        geometry.make_point(x, y) for x, y in ((3.0, 1.0), (0.0, 2.0), (5.0, 7.0))
    )
    geometries = spark.range(1).select(
        geometry.set_srid(a, 3857),
        geometry.make_point(F.lit(None).cast("double"), 1.0),
        geometry.make_polygon(geometry.make_line(a, b, c, a)),
        geometry.make_envelope(Box(5.0, 1.0, 0.0, 7.0)),
    )

    assert geometries.first() == (
        (3, 1, 3857),
        None,
        ([(3, 1), (0, 2), (5, 7), (3, 1)], (0, 1, 5, 7), 4326),
        (0, 1, 5, 7, 4326),
    )


def test_calendar_fields_use_utc_regardless_of_session_time_zone(spark):
    base_hour = at_hour(0).timestamp() / 3600
    fields = F.struct(
        instants.month_label(instants.utc_month_start("t")),
        instants.epoch_hour("t") - base_hour,
        instants.nearest_epoch_hour("t") - base_hour,
        instants.elapsed_ms(F.lit(at_hour(0)), "t"),
    )

    assert evaluate(
        spark,
        "t timestamp",
        [at_hour(0), at_hour(-1 / 3.6e9), at_hour(0.5), at_hour(-base_hour - 0.75)],
        fields,
    ) == [
        ("2015-01", 0, 0, 0),
        ("2014-12", -1, 0, -0.001),
        ("2015-01", 0, 1, 1_800_000),
        ("1969-12", -base_hour - 1, -base_hour - 1, -(base_hour + 0.75) * 3.6e6),
    ]


def test_distance_m_returns_great_circle_meters(spark):
    pairs = [
        (114.1, 22.3, 114.1, 22.3),
        (179.5, 0.0, -179.5, 0.0),
        (10.0, 20.0, -170.0, -20.0),
    ]
    meters_per_degree = math.radians(6371008.8)

    actual = evaluate(
        spark, "a double, b double, c double, d double", pairs, distance_m(*"abcd")
    )

    assert actual == [
        0,
        pytest.approx(meters_per_degree),
        pytest.approx(180 * meters_per_degree),
    ]
