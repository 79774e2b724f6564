"""Named longitude/latitude ranges used in reports."""

from shoalmesh.functions.boxes import Box

# The standard ranges as xmin, ymin, xmax, ymax. Each is contained in the next.
STANDARD_RANGES = {
    "A_tiny": Box(114.10, 22.25, 114.25, 22.35),
    "B_small": Box(113.90, 22.15, 114.40, 22.50),
    "C_hk_region": Box(113.650220, 22.030046, 114.659994, 22.699814),
    "D_medium_GBA": Box(112.5, 21.5, 115.5, 23.5),
    "E_large_coastal": Box(110.0, 18.0, 120.0, 26.0),
}

# The name of the unbounded range, which contains every node.
FULL_MESH = "F_full_mesh"

EXAMPLE_REGION = STANDARD_RANGES["C_hk_region"]
