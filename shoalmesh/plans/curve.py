"""Hilbert curve sort key that preserves spatial locality."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 30
_BITS_PER_STEP = 3
_HALF_SPAN_DEG = 256


def with_hilbert_index(
    df: DataFrame, output_col: str, x: str = "lon", y: str = "lat"
) -> DataFrame:
    """Add a Hilbert index column with about 5 cm resolution. `x` and `y` are SQL expressions.

    The curve is continuous, so any index range covers a compact area. Ranges with equal row counts
    are small where the mesh is fine and large where it is coarse, so there is no cell size to tune.
    Each step is a separate projection because Spark has no codegen for a fold over an array.
    """
    grid_size = 2**_BITS_PER_STEP
    entries = ",".join(
        str(_hilbert_step(*key))
        for key in product(range(4), range(grid_size), range(grid_size))
    )
    lookup_sql = f"cast(split('{entries}', ',') AS array<bigint>)"
    # The accumulator holds the partial index in its high bits and the orientation in the low two.
    indexed = df.selectExpr(
        "*",
        f"{_quantize_sql(x)} AS _column",
        f"{_quantize_sql(y)} AS _row",
        "0L AS _so_far",
    )
    for shift in range(_BITS - _BITS_PER_STEP, -1, -_BITS_PER_STEP):
        column, row = (
            f"(shiftright({name}, {shift}) & {grid_size - 1})"
            for name in ("_column", "_row")
        )
        key = f"int(_so_far & 3) * {grid_size**2} + {column} * {grid_size} + {row}"
        next_state = (
            f"shiftleft(_so_far & -4, {2 * _BITS_PER_STEP}) | {lookup_sql}[{key}]"
        )
        indexed = indexed.withColumn("_so_far", F.expr(next_state))
    return indexed.select(*df.columns, F.shiftright("_so_far", 2).alias(output_col))


def _quantize_sql(degrees: str) -> str:
    quantized = (
        f"floor(({degrees} + {_HALF_SPAN_DEG}) * {2**_BITS // (2 * _HALF_SPAN_DEG)})"
    )
    return f"int(least(greatest({quantized}, 0), {2**_BITS - 1}))"


def _hilbert_step(orientation: int, column: int, row: int) -> int:
    """Encode the next index digits and the resulting orientation for one step's bits of each axis."""
    mirrored, transposed = divmod(orientation, 2)
    digits = 0
    for bit in reversed(range(_BITS_PER_STEP)):
        x_bit = (column >> bit & 1) ^ mirrored
        y_bit = (row >> bit & 1) ^ mirrored
        if transposed:
            x_bit, y_bit = y_bit, x_bit
        digits = 4 * digits + (3 * x_bit ^ y_bit)
        if not y_bit:
            mirrored = mirrored ^ x_bit
            transposed = transposed ^ 1
    return 4 * digits + 2 * mirrored + transposed
