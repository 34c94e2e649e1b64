"""Helpers for converting between column expressions and SQL strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name or SQL expression to a Column; return a Column unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def quoted(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def identifier(name: str) -> str:
    """Escape and quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
