"""Priority substring matching: both strategies against a brute-force scan on random input."""

from __future__ import annotations

import contextlib
import io
import os
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.operators.matching import first_contained, hash_bitmap, may_hold
from millrace.plans import reconcile

@contextlib.contextmanager
def broadcasts_off(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


ALPHABET = "ab订\n"
texts_st = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=12)
patterns_st = st.lists(st.text(alphabet=ALPHABET, max_size=4), min_size=1, max_size=8)


def brute_force(texts, patterns):
    best = {}
    for pos, p in enumerate(patterns):
        if p and p not in best:
            best[p] = pos
    ordered = sorted(best, key=best.get)
    out = []
    for t in texts:
        hit = next((p for p in ordered if p in t), None)
        out.append((t, hit, best.get(hit)))
    return Counter(out)


@settings(max_examples=10, deadline=None)
@given(texts_st, patterns_st)
def test_strategies_match_brute_force(spark, texts, patterns):
    t_df = spark.createDataFrame([(t,) for t in texts], "t string")
    p_df = spark.createDataFrame(list(enumerate(patterns)), "pos bigint, p string")
    want = brute_force(texts, patterns)
    for strategy in ("inline", "join"):
        got = first_contained(t_df, "t", p_df, "p", "pos", keep_unmatched=True, strategy=strategy,
                              inline_limit=100)
        assert Counter(tuple(r) for r in got.select("t", "p", "pos").collect()) == want, strategy
    placed = t_df.withColumn("place", F.when(F.length("t") > 3, 1))  # rows share places, or have none
    with broadcasts_off(spark):
        for keep in (True, False):
            got = first_contained(placed, "t", p_df, "p", "pos", keep_unmatched=keep, strategy="join", place_cols=("place",))
            expected = want if keep else Counter({row: n for row, n in want.items() if row[1] is not None})
            assert Counter(tuple(r) for r in got.select("t", "p", "pos").collect()) == expected


def test_equal_priorities_pick_smallest_text(spark):
    texts = spark.createDataFrame([("xaby",)], "t string")
    pats = spark.createDataFrame([(1, "b"), (1, "a"), (2, "ab")], "pos bigint, p string")
    for strategy in ("inline", "join"):
        got = first_contained(texts, "t", pats, "p", "pos", strategy=strategy).first()
        assert (got.p, got.pos) == ("a", 1), strategy


def test_bitmap_keeps_all_values_and_drops_most_others(spark):
    numbers = spark.range(20_000).selectExpr("concat('id', id) AS v")
    bitmap = hash_bitmap(numbers.where("substring(v, 3) < 10000"), "v")
    held = numbers.where("substring(v, 3) < 10000").where(may_hold(bitmap, F.col("v"))).count()
    others = numbers.where("substring(v, 3) >= 10000").where(may_hold(bitmap, F.col("v"))).count()
    assert held == 10_000 and others < 200


def test_lines_stay_behind_while_a_long_list_is_looked_up(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")  # its list is too long to be tested key by key
    expected = Counter(tuple(r) for r in reconcile.order_log_matches(spark, tables).collect())
    with broadcasts_off(spark):
        df = reconcile.order_log_matches(spark, tables)
        assert Counter(tuple(r) for r in df.collect()) == expected
        printed = io.StringIO()
        with contextlib.redirect_stdout(printed):
            df.explain(mode="formatted")
    nodes = re.split(r"\n(?=\(\d+\) )", printed.getvalue())
    shuffles = [re.search(r"Input(?: \[\d+\])?: \[(.*)\]", node).group(1) for node in nodes if re.match(r"\(\d+\) Exchange", node)]
    candidates = [columns for columns in shuffles if "_match_candidate" in columns]
    assert candidates and not any(re.search(r"\bline#", columns) for columns in candidates)
