"""Where the test tables lie."""

from __future__ import annotations

import os


def data_dir(scale: str = "sf0.01") -> str:
    """The tables of one scale below the folder that TEST_DATA_DIR names (sf0.001, sf0.01 or sf0.1)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
