"""Folders of tables that the tests read."""

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dirs() -> list[str]:
    """The small scales plus the copy with nulls, repeated rows and keys."""
    root = data_root()
    return [os.path.join(root, n) for n in ("sf0.001", "sf0.01", "odd") if os.path.isdir(os.path.join(root, n))]
