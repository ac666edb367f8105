"""'#'-delimited user records: splitting, quarantine, versioning and number cleaning.

Splitting and cleaning are projections in generated code.  "Latest version per id" and
"versions per id" are grouped aggregates with map-side partial steps (``max_by`` and counts
merge), so an id repeated across a large share of the rows is combined inside each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.delimited import field, split_fields
from millrace.functions.numbers import float_rule, int_rule, long_rule

RECORD_FIELDS = ("id", "name", "age", "remark")


def split_records(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (),
                  names: tuple[str, ...] = RECORD_FIELDS, sep: str = "#") -> DataFrame:
    """``keep..., line, n_fields, <names>...``: every field as split, with no trimming."""
    parts = split_fields(line_col, sep)
    return (lines.select(*keep, F.col(line_col).alias("line"), parts.alias("_parts"))
            .select(*keep, "line", F.size("_parts").cast("int").alias("n_fields"),
                    *[field(F.col("_parts"), i).alias(n) for i, n in enumerate(names)]))


def well_formed_records(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (),
                        names: tuple[str, ...] = RECORD_FIELDS, sep: str = "#") -> DataFrame:
    """``keep..., <names>...`` for lines with at least as many fields as ``names``; fields
    beyond those are ignored."""
    split = split_records(lines, line_col, keep, names, sep)
    return split.where(F.col("n_fields") >= len(names)).select(*keep, *names)


def malformed_records(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (),
                      n_required: int = len(RECORD_FIELDS), sep: str = "#") -> DataFrame:
    """``keep..., line, n_fields`` for lines with fewer than ``n_required`` fields."""
    split = split_records(lines, line_col, keep, (), sep)
    return split.where(F.col("n_fields") < n_required).select(*keep, "line", "n_fields")


def document_json(records: DataFrame, names: tuple[str, ...] = RECORD_FIELDS) -> Column:
    """The JSON object of the named fields; empty strings stay members."""
    return F.to_json(F.struct(*[F.col(n) for n in names]))


def latest_by_key(records: DataFrame, key: str, order: list[str], value_cols: list[str]) -> DataFrame:
    """One row per ``key``: the values of its row with the greatest ``order`` tuple."""
    winner = F.max_by(F.struct(*value_cols, *order), F.struct(*order))
    return (records.groupBy(key).agg(winner.alias("_w"))
            .select(key, *[F.col("_w")[c].alias(c) for c in [*value_cols, *order]]))


def version_history(records: DataFrame, key: str, order: list[str], value_cols: list[str]) -> DataFrame:
    """Every version of each ``key``: ``version`` from 1, the values, the ``order`` columns of the record that starts it,
    which values ``changed`` against the version before, and whether it ``is_current``.

    A record starts a version unless all its values equal those of the key's record just before it.  One shuffle by key
    and one sort serve all steps, which read a key's records one after the other and spill when there are many.
    """
    in_order = Window.partitionBy(key).orderBy(*order)
    before = F.lag(F.struct(*value_cols)).over(in_order)
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in value_cols]))
    first = F.col("_before").isNull()
    starts = (records.withColumn("_before", before)
              .withColumn("changed", F.when(first, F.array().cast("array<string>")).otherwise(changed))
              .where(first | (F.size("changed") > 0)))
    return starts.select(key, F.row_number().over(in_order).alias("version"), *value_cols, *order, "changed",
                         F.lead(F.lit(False), 1, True).over(in_order).alias("is_current"))


def conflicting_keys(records: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """``key, n_versions, n_rows`` for keys seen with at least two distinct value tuples.

    Rows are first counted per (key, values), which spreads a hot key over many groups, and
    only the much smaller distinct versions are grouped by key.
    """
    versions = records.groupBy(key, *value_cols).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n_versions"), F.sum("_n").alias("n_rows"))
            .where(F.col("n_versions") >= 2))


def coerce_columns(df: DataFrame, rules: dict[str, tuple[str, str]]) -> DataFrame:
    """Add cleaned number columns: ``{out: (source_col, type)}`` with type ``int``, ``bigint``
    or ``float``; text that does not parse, and nulls, become 0."""
    makers = {"int": int_rule, "bigint": long_rule, "float": float_rule}
    return df.withColumns({out: makers[t](F.col(src)) for out, (src, t) in rules.items()})


def flatten_map(df: DataFrame, map_col: str, spec: dict[str, str], keep: tuple[str | Column, ...] = (),
                paths: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Typed columns from a MAP<STRING, STRING>: ``{key: type}`` with type ``string``, ``int``,
    ``bigint`` or ``float``.  Keys are looked up exactly; an absent key or null value gives null
    for strings and 0 for numbers.

    For maps within maps, ``paths`` gives the keys that lead to a column's value, outermost first."""
    makers = {"int": int_rule, "bigint": long_rule, "float": float_rule}
    cols = []
    for key, type_name in spec.items():
        value = F.col(map_col)
        for part in (paths or {}).get(key, (key,)):
            value = F.try_element_at(value, F.lit(part))
        cols.append((value if type_name == "string" else makers[type_name](value)).alias(key))
    return df.select(*keep, *cols)
