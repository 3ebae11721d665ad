"""Locating a test-table folder below TEST_DATA_DIR."""

from __future__ import annotations

from pathlib import Path

import pytest


def dataset(root: Path, name: str) -> str:
    path = root / name
    if not path.is_dir():
        pytest.skip(f"{path} is missing")
    return str(path)
