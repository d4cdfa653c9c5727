"""Where the test tables lie."""

from __future__ import annotations

import os


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 data folders."""
    return os.environ["TEST_DATA_DIR"]
