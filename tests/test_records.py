"""User records and document maps: splitting, number rules, versions, export files."""

from __future__ import annotations

import json
import math
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.functions.numbers import float_rule, int_rule, long_rule
from millrace.operators import records as ops
from millrace.plans import records as plans
from tests.oracle import assert_same


def test_split_and_documents(spark):
    # Made-up records in the export layout.
    lines = ["1#user_a#27#java", "2##30#", "3#user_c#25#sql#extra", "4#user_d", "", "5#a#b#c\r"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    docs = [tuple(r) for r in ops.well_formed_records(df).collect()]
    assert docs == [("1", "user_a", "27", "java"), ("2", "", "30", ""), ("3", "user_c", "25", "sql"),
                    ("5", "a", "b", "c\r")]
    bad = [(r.line, r.n_fields) for r in ops.malformed_records(df).collect()]
    assert bad == [("4#user_d", 2), ("", 1)]
    rows = ops.well_formed_records(df)
    parsed = [json.loads(r[0]) for r in rows.select(ops.document_json(rows)).collect()]
    assert parsed[1] == {"id": "2", "name": "", "age": "30", "remark": ""}


@pytest.mark.parametrize("raw,as_int,as_long,as_float", [
    ("12", 12, 12, 12.0), ("+7", 7, 7, 7.0), (" 12 ", 0, 0, 12.0), ("1.5", 0, 0, 1.5),
    ("1.5f", 0, 0, 1.5), ("1e3", 0, 0, 1000.0), ("2147483648", 0, 2147483648, 2147483648.0),
    ("NaN", 0, 0, float("nan")), ("inf", 0, 0, 0.0), ("nan", 0, 0, 0.0), ("abc", 0, 0, 0.0),
    ("", 0, 0, 0.0), (None, 0, 0, 0.0), ("007", 7, 7, 7.0), ("٣٤", 0, 0, 0.0),
    ("-Infinity", 0, 0, float("-inf")), (".5", 0, 0, 0.5), ("1.", 0, 0, 1.0), ("+-1", 0, 0, 0.0),
])
def test_number_rules(spark, raw, as_int, as_long, as_float):
    df = spark.createDataFrame([(raw,)], "raw string")
    got = df.select(int_rule("raw"), long_rule("raw"), float_rule("raw")).first()
    assert got[0] == as_int and got[1] == as_long
    if math.isnan(as_float):
        assert math.isnan(got[2])
    else:
        assert got[2] == pytest.approx(as_float)


def test_flatten_map_absent_and_exact_keys(spark):
    df = spark.createDataFrame([("d1", {"id": "1", "Age": "5", "name": None}), ("d2", {})],
                               "doc_key string, fields map<string,string>")
    got = {r.doc_key: r for r in ops.flatten_map(df, "fields", plans.DOC_FIELD_TYPES, ("doc_key",)).collect()}
    assert got["d1"].id == 1 and got["d1"].age == 0 and got["d1"].name is None
    assert got["d2"].id == 0 and got["d2"].score == 0.0 and got["d2"].remark is None


def test_latest_and_conflicts(spark):
    rows = [("b1", 0, "1#a#1#x"), ("b1", 10, "1#a#2#x"), ("b0", 99, "1#z#9#z"), ("b1", 10, "1#a#2#x"),
            ("b0", 5, "2#q#1#r")]
    df = spark.createDataFrame(rows, "source_file string, byte_offset bigint, line string")
    recs = ops.well_formed_records(df, keep=("source_file", "byte_offset"))
    latest = {r.id: (r.age, r.source_file, r.byte_offset)
              for r in ops.latest_by_key(recs, "id", ["source_file", "byte_offset"], ["name", "age", "remark"]).collect()}
    assert latest == {"1": ("2", "b1", 10), "2": ("1", "b0", 5)}
    conflicts = [tuple(r) for r in ops.conflicting_keys(recs, "id", ["name", "age", "remark"]).collect()]
    assert conflicts == [("1", 3, 4)]


@pytest.mark.parametrize("name", ["document_export", "document_bulk_lines", "malformed_user_records",
                                  "latest_user_records", "document_export_upsert",
                                  "conflicting_user_ids", "user_field_coercion", "doc_field_flatten",
                                  "user_record_history"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_duckdb(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    assert_same(getattr(plans, name)(spark, tables), tables, getattr(plans, name.upper() + "_SQL"))


def test_export_job_bulk_files(spark, tmp_dir):
    src = os.path.join(tmp_dir, "users")
    os.makedirs(src)
    with open(os.path.join(src, "batch-0.txt"), "w") as f:
        f.write("1#a#1#x\n2#b\n1#a#2#y\n")
    bulk, bad = os.path.join(tmp_dir, "bulk"), os.path.join(tmp_dir, "bad")
    plans.document_export_job(spark, src, "users/doc", bulk_path=bulk, quarantine=bad, upsert=True)
    text = "".join(open(os.path.join(bulk, p)).read() for p in os.listdir(bulk) if p.startswith("part-"))
    lines = text.splitlines()
    assert json.loads(lines[0]) == {"index": {"_index": "users", "_id": "1"}}
    assert json.loads(lines[1]) == {"id": "1", "name": "a", "age": "2", "remark": "y"}
    assert len(lines) == 2
    assert spark.read.parquet(bad).count() == 1
    with pytest.raises(ValueError):
        plans.document_export_job(spark, src, "users/doc")


def int_rule_in_python(text, bits):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return 0
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else 0


def float_rule_in_python(text):
    if text is None:
        return 0.0
    body = text.strip("".join(chr(c) for c in range(0x21)))
    if body == "NaN" or re.fullmatch(r"[+-]?Infinity", body):
        return float(body.replace("Infinity", "inf"))
    if re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?", body):
        return float(np.float32(float(body.rstrip("fFdD"))))
    return 0.0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="0123456789+-.eEfdNaInity \t", max_size=8), min_size=1, max_size=30))
def test_number_rules_match_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = df.select("raw", int_rule("raw"), long_rule("raw"), float_rule("raw")).collect()
    for raw, as_int, as_long, as_float in got:
        assert as_int == int_rule_in_python(raw, 32) and as_long == int_rule_in_python(raw, 64), raw
        want = float_rule_in_python(raw)
        assert (math.isnan(as_float) and math.isnan(want)) or as_float == pytest.approx(want, rel=1e-6), raw


def test_a_line_end_is_no_part_of_a_number(spark):
    df = spark.createDataFrame([("12\r",), ("12\n",), ("12",)], "x string")
    assert [r[0] for r in df.select(int_rule("x")).collect()] == [0, 0, 12]


def test_history_returns_to_earlier_content(spark):
    rows = [("b0", 0, "1#a#1#x"), ("b0", 9, "1#a#1#x"), ("b0", 20, "1#b#1#y"), ("b0", 20, "1#b#1#y"), ("b1", 0, "1#a#1#x")]
    df = spark.createDataFrame(rows, "source_file string, byte_offset bigint, line string")
    recs = ops.well_formed_records(df, keep=("source_file", "byte_offset"))
    got = ops.version_history(recs, "id", ["source_file", "byte_offset"], ["name", "age", "remark"]).orderBy("version").collect()
    assert [(r.version, r.name, r.byte_offset, r.changed, r.is_current) for r in got] == [
        (1, "a", 0, [], False), (2, "b", 20, ["name", "remark"], False), (3, "a", 0, ["name", "remark"], True)]


def test_flatten_maps_within_maps(spark):
    df = spark.createDataFrame([("d1", {"stats": {"visits": "7"}, "profile": {"name": None}}), ("d2", {}), ("d3", None)],
                               "doc_key string, doc map<string, map<string, string>>")
    flat = ops.flatten_map(df, "doc", {"name": "string", "visits": "bigint"}, ("doc_key",),
                           {"name": ("profile", "name"), "visits": ("stats", "visits")})
    assert [tuple(r) for r in flat.orderBy("doc_key").collect()] == [("d1", None, 7), ("d2", None, 0), ("d3", None, 0)]
