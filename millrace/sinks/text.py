"""``key<TAB>value`` text results, sorted by key.

The rows are range-partitioned by key and sorted, so the part files, read in name order, hold
the keys in ascending binary order; no single task has to hold the whole result.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.sinks.guards import refuse_input_overlap


def format_set(values: Column | str) -> Column:
    """Render a sorted ARRAY<STRING> as ``[a, b, c]``."""
    col = F.col(values) if isinstance(values, str) else values
    return F.concat(F.lit("["), F.array_join(col, ", "), F.lit("]"))


def write_kv_text(df: DataFrame, key: Column | str, value: Column | str, path: str,
                  mode: str = "errorifexists", inputs: Iterable[str] = ()) -> None:
    """Write ``key<TAB>value`` lines to the folder ``path``, ascending by key.

    A ``path`` that holds or lies inside one of ``inputs`` is refused; without ``inputs`` the
    DataFrame's own input files are checked (a list the driver has to hold, so jobs pass their
    input folders instead).  The default fails if the folder exists; ``mode="overwrite"`` is
    the caller's request to have Spark replace it.
    """
    if mode not in ("overwrite", "errorifexists"):
        raise ValueError(f"unsupported mode {mode!r}")
    inputs = list(inputs)
    refuse_input_overlap(path, inputs if inputs else df.inputFiles())
    key_col = F.col(key) if isinstance(key, str) else key
    value_col = F.col(value) if isinstance(value, str) else value
    out = df.select(key_col.cast("string").alias("_k"), value_col.cast("string").alias("_v"))
    (out.orderBy("_k")
        .select(F.concat_ws("\t", "_k", "_v").alias("value"))
        .write.mode(mode).text(path))
