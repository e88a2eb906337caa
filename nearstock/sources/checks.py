"""Input validation that fails fast and names the missing path or columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from nearstock.files import Files


class InputError(ValueError):
    """Raised when an input is missing or lacks a required column."""


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise :class:`InputError` if it does not exist."""
    if not Files(spark).exists(path):
        raise InputError(f"{path} does not exist")
    return path


def require_columns(
    source_name: str, actual_cols: Iterable[str], required_cols: Iterable[str]
) -> None:
    """Raise :class:`InputError` if a required column is missing. Matching is case-insensitive, as in Spark."""
    available_cols = {name.lower() for name in actual_cols}
    missing_cols = [
        name for name in required_cols if name.lower() not in available_cols
    ]
    if missing_cols:
        raise InputError(f"{source_name} lacks the columns {', '.join(missing_cols)}")
