"""Splitting delimited records without quoting or trimming."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(line: Column | str, sep: str = "#") -> Column:
    """ARRAY<STRING> of every field, empty ones included (a blank line gives one field)."""
    col = F.col(line) if isinstance(line, str) else line
    return F.split(col, re.escape(sep), -1)


def field(parts: Column, index: int) -> Column:
    """The 0-based ``index``-th field, or null when the record is shorter."""
    return F.get(parts, index)
