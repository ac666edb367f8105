"""Record-export queries over ``user_records`` and ``doc_fields``, and the export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import records as ops
from millrace.session import scratch_path
from millrace.sinks.guards import refuse_overlaps
from millrace.sinks.documents import export_documents
from millrace.sinks.index_writer import Index
from millrace.sources.files import numbered_lines
from millrace.sources.tables import read_table

_KEEP = ("source_file", "byte_offset")


def _lines(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_records").select(*cols)


def document_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four-field documents the export loads: one per well-formed record, fields as split."""
    return ops.well_formed_records(_lines(spark, tables_dir, "line"))


def document_bulk_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each well-formed record as the JSON document a bulk load sends."""
    records = ops.well_formed_records(_lines(spark, tables_dir, *_KEEP, "line"), keep=_KEEP)
    return records.select(*_KEEP, ops.document_json(records).alias("doc"))


def malformed_user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record lines with fewer than four fields, kept aside with their field count."""
    return ops.malformed_records(_lines(spark, tables_dir, *_KEEP, "line"), keep=_KEEP)


def latest_user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each record by id: later files, then later offsets, win."""
    records = ops.well_formed_records(_lines(spark, tables_dir, *_KEEP, "line"), keep=_KEEP)
    return ops.latest_by_key(records, "id", list(_KEEP), ["name", "age", "remark"])


def document_export_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index's documents after a repeatable, id-keyed export: the latest record per id."""
    return latest_user_records(spark, tables_dir).select(*ops.RECORD_FIELDS)


def conflicting_user_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids seen with more than one distinct (name, age, remark)."""
    records = ops.well_formed_records(_lines(spark, tables_dir, "line"))
    return ops.conflicting_keys(records, "id", ["name", "age", "remark"])


def user_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each user record, what changed in it, and which one is current."""
    records = ops.well_formed_records(_lines(spark, tables_dir, *_KEEP, "line"), keep=_KEEP)
    return ops.version_history(records, "id", list(_KEEP), ["name", "age", "remark"])


def user_field_coercion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric id and age of each well-formed record, 0 where the text does not parse."""
    records = ops.well_formed_records(_lines(spark, tables_dir, *_KEEP, "line"), keep=_KEEP)
    cleaned = ops.coerce_columns(records.withColumnsRenamed({"id": "id_text", "age": "age_text"}),
                                 {"id": ("id_text", "bigint"), "age": ("age_text", "int"),
                                  "age_float": ("age_text", "float")})
    return cleaned.select(*_KEEP, "id", "age", "age_float")


# Typed columns taken from each document map.
DOC_FIELD_TYPES = {"id": "bigint", "name": "string", "age": "int", "visits": "bigint",
                   "score": "float", "remark": "string"}


def doc_field_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """String maps flattened into typed columns."""
    docs = read_table(spark, tables_dir, "doc_fields")
    return ops.flatten_map(docs, "fields", DOC_FIELD_TYPES, keep=("doc_key",))


def document_export_job(spark: SparkSession, input_path: str, resource: str,
                        nodes: str | None = None, bulk_path: str | None = None,
                        quarantine: str | None = None, upsert: bool = False,
                        mode: str = "errorifexists", index: Index | None = None) -> str:
    """Export '#'-delimited record files to a search index, and return where the malformed lines are.

    Malformed lines are always kept, with their files and line numbers, as Parquet in ``quarantine``:
    by default a folder beside ``bulk_path``, or a new one below the session's checkpoint folder
    if there are no bulk files.

    Without ``upsert`` every record becomes a document of its own, known by its file and line.  With it the record id is the
    document id and only each id's latest record (greatest file, then greatest line number within it) is loaded.  Either
    way, reruns and restarted tasks replace documents instead of duplicating them.
    """
    if not (nodes or bulk_path or index):
        raise ValueError("give index nodes, a bulk file path, or both")
    quarantine = quarantine or (bulk_path.rstrip("/") + "-malformed" if bulk_path else scratch_path(spark, "malformed-records"))
    refuse_overlaps([bulk_path, quarantine], [input_path])
    place = ("source_file", "line_no")
    lines = numbered_lines(spark, input_path)
    ops.malformed_records(lines, keep=place).write.mode(mode).parquet(quarantine)
    records = ops.well_formed_records(lines, keep=place)
    if upsert:
        docs = ops.latest_by_key(records, "id", [*place], ["name", "age", "remark"]).select(*ops.RECORD_FIELDS)
        export_documents(docs, resource, nodes=nodes, bulk_path=bulk_path, id_col="id", mode=mode, index=index)
    else:
        export_documents(records, resource, nodes=nodes, bulk_path=bulk_path, mode=mode, place_cols=place, index=index)
    return quarantine


_SPLIT_SQL = """
WITH s AS (SELECT source_file, byte_offset, line, string_split(line, '#') AS parts FROM user_records),
rec AS (SELECT source_file, byte_offset, line, CAST(len(parts) AS INTEGER) AS n_fields,
               parts[1] AS id, parts[2] AS name, parts[3] AS age, parts[4] AS remark FROM s),
ok AS (SELECT * FROM rec WHERE n_fields >= 4)
"""

DOCUMENT_EXPORT_SQL = _SPLIT_SQL + "SELECT id, name, age, remark FROM ok"

MALFORMED_USER_RECORDS_SQL = _SPLIT_SQL + """
SELECT source_file, byte_offset, line, n_fields FROM rec WHERE n_fields < 4
"""

LATEST_USER_RECORDS_SQL = _SPLIT_SQL + """
SELECT id, name, age, remark, source_file, byte_offset FROM ok
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file DESC, byte_offset DESC) = 1
"""

DOCUMENT_EXPORT_UPSERT_SQL = _SPLIT_SQL + """
SELECT id, name, age, remark FROM ok
QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file DESC, byte_offset DESC) = 1
"""

USER_RECORD_HISTORY_SQL = _SPLIT_SQL + """,
b AS (SELECT *, lag(id) OVER w IS NULL AS is_first, lag(name) OVER w AS name0, lag(age) OVER w AS age0,
             lag(remark) OVER w AS remark0
      FROM ok WINDOW w AS (PARTITION BY id ORDER BY source_file, byte_offset)),
v AS (SELECT * FROM b WHERE is_first OR (name, age, remark) <> (name0, age0, remark0))
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, name, age, remark, source_file, byte_offset,
       list_filter([CASE WHEN name <> name0 THEN 'name' END, CASE WHEN age <> age0 THEN 'age' END,
                    CASE WHEN remark <> remark0 THEN 'remark' END], lambda x: x IS NOT NULL) AS changed,
       lead(id) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY id ORDER BY source_file, byte_offset)
"""

CONFLICTING_USER_IDS_SQL = _SPLIT_SQL + """
SELECT id, CAST(count(DISTINCT (name, age, remark)) AS BIGINT) AS n_versions,
       CAST(count(*) AS BIGINT) AS n_rows
FROM ok GROUP BY id HAVING count(DISTINCT (name, age, remark)) >= 2
"""


def _int_sql(expr: str, type_name: str) -> str:
    return (f"coalesce(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({expr} AS {type_name}) END, 0)")


def _float_sql(expr: str) -> str:
    trimmed = f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    pattern = "(NaN|[+-]?Infinity|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"
    return (f"coalesce(CASE WHEN regexp_full_match({trimmed}, '{pattern}') "
            f"THEN TRY_CAST(regexp_replace({trimmed}, '[fFdD]$', '') AS FLOAT) END, CAST(0 AS FLOAT))")


USER_FIELD_COERCION_SQL = _SPLIT_SQL + f"""
SELECT source_file, byte_offset, {_int_sql('id', 'BIGINT')} AS id,
       {_int_sql('age', 'INTEGER')} AS age, {_float_sql('age')} AS age_float
FROM ok
"""

DOC_FIELD_FLATTEN_SQL = f"""
WITH d AS (
  SELECT doc_key, map_extract(fields, 'id')[1] AS id, map_extract(fields, 'name')[1] AS name,
         map_extract(fields, 'age')[1] AS age, map_extract(fields, 'visits')[1] AS visits,
         map_extract(fields, 'score')[1] AS score, map_extract(fields, 'remark')[1] AS remark
  FROM doc_fields)
SELECT doc_key, {_int_sql('id', 'BIGINT')} AS id, name, {_int_sql('age', 'INTEGER')} AS age,
       {_int_sql('visits', 'BIGINT')} AS visits, {_float_sql('score')} AS score, remark
FROM d
"""

DOCUMENT_BULK_LINES_SQL = _SPLIT_SQL + """
SELECT source_file, byte_offset,
       CAST(to_json({'id': id, 'name': name, 'age': age, 'remark': remark}) AS VARCHAR) AS doc
FROM ok
"""
