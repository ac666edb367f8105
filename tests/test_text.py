"""Token statistics: tokeniser rules, small goldens, and agreement with DuckDB on real tables."""

from __future__ import annotations

import os

import pytest

from millrace.operators import text as ops
from millrace.operators.templates import line_templates, template_of
from millrace.plans import text as plans
from millrace.sinks.text import write_kv_text
from tests.oracle import assert_same, duck_rows


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_word_count_golden(spark):
    df = lines_df(spark, ["red kite", "Kite red red", "owl"])
    got = sorted(tuple(r) for r in ops.word_count(df).collect())
    assert got == [("Kite", 1), ("kite", 1), ("owl", 1), ("red", 3)]


def test_tokeniser_separators_and_kept_characters(spark):
    # Vertical tab, no-break space and U+3000 stay inside tokens; case and punctuation are kept.
    df = lines_df(spark, ["", "   ", "a\tb\r\nc\fd", "x\u000by", "p q r　s",
                          "Order order order= Order", " lead trail \r"])
    got = dict(tuple(r) for r in ops.word_count(df).collect())
    assert got == {"a": 1, "b": 1, "c": 1, "d": 1, "x\u000by": 1, "p q": 1, "r　s": 1,
                   "Order": 2, "order": 1, "order=": 1, "lead": 1, "trail": 1}


def test_top_words_ranks_ties_by_word(spark):
    df = lines_df(spark, ["b a", "a b", "c", "d d"])
    got = [tuple(r) for r in ops.top_words(df, 3).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "d", 2)]


def test_word_file_index_sorted_distinct(spark):
    df = spark.createDataFrame([("f2", "x y"), ("f1", "x"), ("f2", "x")], "log_file string, line string")
    got = {r.word: (list(r.files), r.n_files) for r in ops.word_file_index(df, "log_file").collect()}
    assert got == {"x": (["f1", "f2"], 2), "y": (["f2"], 1)}


def test_frequent_words_threshold_is_exact(spark):
    # 200 tokens: "a" is exactly 1%, "b" just below.
    df = lines_df(spark, ["a a", "b"] + ["z"] * 197)
    got = dict(tuple(r) for r in ops.frequent_words(df, 100).collect())
    assert got == {"a": 2, "z": 197}


def test_templates_mask_variable_tokens(spark):
    df = spark.createDataFrame([("2026-03-20 04:33:48.815 ERROR [t-1] svc - order=OD12 amt=3.5 failed",)],
                               "line string")
    assert df.select(template_of("line")).first()[0] == "svc - order=<*> amt=<*> failed"
    two = spark.createDataFrame([("f", "2026-03-20 04:33:48.815 INFO  [a] x id=1"),
                                 ("g", "2026-03-21 04:33:48.815 INFO  [b] x id=2")],
                                "log_file string, line string")
    row = line_templates(two).first()
    assert (row.template, row.n_lines, row.n_files) == ("x id=<*>", 2, 2)


@pytest.mark.parametrize("name", ["word_count", "top_words", "word_count_by_file", "word_file_index"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_duckdb(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    assert_same(getattr(plans, name)(spark, tables), tables, getattr(plans, name.upper() + "_SQL"))


def test_approx_distinct_within_two_percent(spark, sf_small):
    exact = duck_rows(sf_small, f"SELECT count(*) FROM ({plans.WORD_COUNT_SQL}) t")[1][0][0]
    est = plans.approx_distinct_words(spark, sf_small).first()[0]
    assert abs(est - exact) <= 0.02 * exact


def test_approx_top_words_meets_bounds(spark, sf_small):
    _, rows = duck_rows(sf_small, plans.WORD_COUNT_SQL)
    total = sum(n for _, n in rows)
    exact = dict(rows)
    got = dict(tuple(r) for r in plans.approx_top_words(spark, sf_small).collect())
    heavy = {w for w, n in exact.items() if n * 100 >= total}
    assert heavy <= set(got)
    assert all(abs(n - exact[w]) * 1000 <= total for w, n in got.items())


def test_word_count_job_writes_sorted_text_and_guards_inputs(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("b a\nc b\n")
    out = os.path.join(tmp_dir, "out")
    plans.word_count_job(spark, [src, src], out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    text = "".join(open(os.path.join(out, p)).read() for p in parts)
    assert text == "a\t2\nb\t4\nc\t2\n"
    with pytest.raises(ValueError):
        plans.word_count_job(spark, src, src)
    counts = ops.word_count(lines_df(spark, ["x"]))
    write_kv_text(counts, "word", "n", out, mode="overwrite")
    with pytest.raises(Exception):
        write_kv_text(counts, "word", "n", out)


def test_templates_keep_words_around_ids(spark):
    # Made-up log lines mixing Chinese text with ids.
    df = spark.createDataFrame([("2026-03-20 00:41:54.473 WARN  [api-2] 订单OD0000000346状态异常，等待重试",),
                                ("\tat c.ex.order.OrderService.handle(OrderService.java:391)",)], "line string")
    got = [r[0] for r in df.select(template_of("line")).collect()]
    assert got == ["订单<*>状态异常，等待重试", "at c.ex.order.OrderService.handle(OrderService.java:<*>)"]
