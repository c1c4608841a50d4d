"""Sample data location and shared test configuration."""

import os
from pathlib import Path

from tidetable.plans.sampling import HOT_ROWS_SETTING

LOW_SKEW_THRESHOLD_CONF = {HOT_ROWS_SETTING: "12"}
"""Lowers the hot key threshold to 12 rows so that small inputs exercise the skew-handling paths."""


def sample_dir(scale: str = "sf0.001") -> str:
    """Return the sample data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)
