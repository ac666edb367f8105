"""Friend graphs: fixture goldens, laws between the pair queries, and agreement with DuckDB."""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.operators import components
from millrace.operators import graph as ops
from millrace.plans import graph as plans
from tests.oracle import assert_same

# Five people; every listing is returned.
SYMMETRIC = ["p q r s", "q p r t", "r p q s t", "s p r", "t q r"]


def parsed_of(spark, lines, partitions=None):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    if partitions:
        df = df.repartition(partitions)
    return ops.parse_lines(df)


def pairs(df):
    return {(r.person_a, r.person_b): list(r.common) for r in df.collect()}


def test_symmetric_fixture(spark):
    p = parsed_of(spark, SYMMETRIC)
    e = ops.edges(p)
    cf = pairs(ops.common_friends(e))
    assert cf == {("p", "q"): ["r"], ("p", "r"): ["q", "s"], ("p", "s"): ["r"], ("p", "t"): ["q", "r"], ("q", "r"): ["p", "t"],
                  ("q", "s"): ["p", "r"], ("q", "t"): ["r"], ("r", "s"): ["p"], ("r", "t"): ["q"], ("s", "t"): ["r"]}
    assert pairs(ops.common_listers(p)) == cf
    # s and t list too few others.
    mf = pairs(ops.mutual_friends(e, ops.adjacency(p)))
    assert mf == {("p", "q"): ["r"], ("p", "r"): ["q", "s"], ("q", "r"): ["p", "t"]}


@pytest.mark.parametrize("lines,j3,j4,j5", [
    (["k m n o", "m k o s"], {("k", "m"): ["o"]}, 6, {("k", "m"): ["o"]}),
    (["A B C", "B A C", "C A B"], {("A", "B"): ["C"], ("A", "C"): ["B"], ("B", "C"): ["A"]}, 3, {}),
    (["A B C D", "B A E F"], {}, 6, {("A", "B"): []}),
    (["A B", "A C", "D B C"], {("A", "D"): ["B", "C"]}, 1, {}),
])
def test_directed_fixtures(spark, lines, j3, j4, j5):
    p = parsed_of(spark, lines)
    e = ops.edges(p)
    assert pairs(ops.common_friends(e)) == j3
    assert len(pairs(ops.common_listers(p))) == j4
    assert pairs(ops.mutual_friends(e, ops.adjacency(p))) == j5


def test_multi_character_ids_and_partitions(spark):
    lines = [" ".join(x.lower() * 3 + "_1" for x in line.split()) for line in SYMMETRIC]
    one = pairs(ops.mutual_friends(ops.edges(parsed_of(spark, lines)), ops.adjacency(parsed_of(spark, lines))))
    many_p = parsed_of(spark, lines, partitions=6)
    many = pairs(ops.mutual_friends(ops.edges(many_p), ops.adjacency(many_p)))
    assert one == many and len(one) == 3


graphs = st.dictionaries(st.sampled_from("abcdefg"), st.sets(st.sampled_from("abcdefg"), max_size=6),
                         min_size=1, max_size=7)


@settings(max_examples=8, deadline=None)
@given(graphs)
def test_laws_on_random_graphs(spark, adjacency):
    lines = [" ".join([owner, *sorted(friends)]) for owner, friends in adjacency.items()]
    p = parsed_of(spark, lines)
    e = ops.edges(p)
    cf = pairs(ops.common_friends(e))
    counts = {(r.person_a, r.person_b): r.n_common for r in ops.common_friend_counts(e).collect()}
    assert counts == {k: len(v) for k, v in cf.items()}
    # Listers of a one-line-per-owner graph equal shared friends of its transpose.
    transpose = {}
    for owner, friends in adjacency.items():
        for f in friends - {owner}:
            transpose.setdefault(f, set()).add(owner)
    t_lines = [" ".join([o, *sorted(fs)]) for o, fs in transpose.items()]
    t_pairs = pairs(ops.common_friends(ops.edges(parsed_of(spark, t_lines)))) if t_lines else {}
    assert pairs(ops.common_listers(p)) == t_pairs
    for (a, b), common in pairs(ops.mutual_friends(e, ops.adjacency(p), 1, False)).items():
        assert set(common) <= set(cf[(a, b)])


def test_audit_counts_irregular_lines(spark):
    lines = ["a b  c", "a\tb a", "b c ", "   ", "c"]
    got = {r.person: tuple(r)[1:] for r in ops.list_audit(parsed_of(spark, lines)).collect()}
    assert got == {"a": (2, 4, 2, True, 2), "b": (1, 1, 1, False, 1), "c": (1, 0, 0, False, 0)}


def test_circles_on_chains(spark):
    lines = ["e d", "d c", "c b", "b a", "z y", "q"]
    got = {r.person: r.circle for r in ops.connected_components(
        ops.undirected_links(parsed_of(spark, lines)), ops.nodes(parsed_of(spark, lines))).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "y": "y", "z": "y", "q": "q"}


def test_page_rank_matches_power_iteration(spark, sf_small):
    lines = pd.read_parquet(os.path.join(sf_small, "friend_lists.parquet")).line
    out, nodes = {}, set()
    for line in lines:
        t = re.findall(r"[^ \t\n\r\f]+", line)
        if t:
            out.setdefault(t[0], set()).update(x for x in t[1:] if x != t[0])
            nodes.update(t)
    names = sorted(nodes)
    idx = {p: i for i, p in enumerate(names)}
    n = len(names)
    r = np.full(n, 1 / n)
    for _ in range(500):
        new = np.full(n, 0.15 / n) + 0.85 * sum(r[idx[p]] for p in names if not out.get(p)) / n
        for p, fs in out.items():
            for f in fs:
                new[idx[f]] += 0.85 * r[idx[p]] / len(fs)
        r = new
    got = {row.person: row.rank for row in plans.friend_rank(spark, sf_small).collect()}
    assert set(got) == set(names)
    assert max(abs(got[p] - r[idx[p]]) / r[idx[p]] for p in names) < 1e-3


@pytest.mark.parametrize("name", ["friend_adjacency", "friend_index", "common_friends",
                                  "common_friend_counts", "common_listers", "mutual_friends",
                                  "one_way_listings", "person_degrees", "mutual_triangles",
                                  "friend_suggestions", "friend_list_audit", "similar_friend_lists",
                                  "friend_circles", "degrees_of_separation"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_duckdb(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    assert_same(getattr(plans, name)(spark, tables), tables, getattr(plans, name.upper() + "_SQL"))


def test_pair_jobs_write_text(spark, tmp_dir):
    src = os.path.join(tmp_dir, "social")
    os.makedirs(src)
    with open(os.path.join(src, "lists.txt"), "w") as f:
        f.write("\n".join(SYMMETRIC) + "\n")
    out = os.path.join(tmp_dir, "cf")
    plans.common_friends_job(spark, src, out)
    text = "".join(open(os.path.join(out, p)).read() for p in sorted(os.listdir(out)) if p.startswith("part-"))
    assert text.splitlines()[:2] == ["p&q\t[r]", "p&r\t[q, s]"] and len(text.splitlines()) == 10
    cl = os.path.join(tmp_dir, "cl")
    plans.common_listers_job(spark, src, cl)
    listers = "".join(open(os.path.join(cl, p)).read() for p in sorted(os.listdir(cl)) if p.startswith("part-"))
    assert listers.splitlines() == text.splitlines()
    mf = os.path.join(tmp_dir, "mf")
    plans.mutual_friends_job(spark, src, mf)
    with pytest.raises(Exception):
        plans.mutual_friends_job(spark, src, mf)


def test_rank_of_nobody_is_empty(spark):
    p = parsed_of(spark, [""])
    assert ops.page_rank(ops.edges(p), ops.nodes(p)).count() == 0


def test_pairs_of_a_famous_person_are_spread(spark):
    """One made-up account that 3,000 owners list: its pairs come from several tasks, and none is lost."""
    edges = spark.range(3000).select(F.format_string("p%04d", "id").alias("person"), F.lit("star").alias("friend"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shared = ops.shared_friend_pairs(edges)
        by_task = [r["count"] for r in shared.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(by_task) == 3000 * 2999 // 2
    assert len(by_task) > 1


def test_distances_on_a_ring(spark):
    # b is listed most; x and y belong to nobody's chain.
    p = parsed_of(spark, ["a b", "c b d", "d e", "e a", "x y"])
    start = ops.most_listed(ops.edges(p))
    assert [r.person for r in start.collect()] == ["b"]
    got = {r.person: r.hops for r in ops.hops_from(start, ops.undirected_links(p)).collect()}
    assert got == {"b": 0, "a": 1, "c": 1, "d": 2, "e": 2}
    nobody = parsed_of(spark, ["a a", "b"])
    assert ops.hops_from(ops.most_listed(ops.edges(nobody)), ops.undirected_links(nobody)).count() == 0


def test_communities_split_at_a_bridge(spark):
    def clique(names):
        return [" ".join([a, *(b for b in names if b != a)]) for a in names]

    # Two groups joined by one returned listing, and a famous account that everyone lists.
    lines = clique("abcde") + clique("vwxyz") + ["e v", "v e", "solo"] + [f"{p} star" for p in "abcdevwxyz"]
    p = parsed_of(spark, lines)
    got = {r.person: (r.community, r.n_members) for r in ops.communities(ops.edges(p), ops.nodes(p)).collect()}
    assert got == {**{x: ("a", 5) for x in "abcde"}, **{x: ("v", 5) for x in "vwxyz"}, "solo": ("solo", 1), "star": ("star", 1)}
    with pytest.raises(RuntimeError, match="settle"):
        ops.communities(ops.edges(p), ops.nodes(p), max_rounds=1)


def test_any_number_of_links_can_be_marked(spark):
    links = spark.range(1 << 25).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    mark = components._mark(links)
    assert mark[0] == 1 << 25 and mark != components._mark(links.withColumn("v", F.col("v") + (F.col("u") == 5).cast("int")))


def test_pairs_of_long_lists_are_spread_over_tasks(spark):
    short = spark.createDataFrame([(1, [f"p{i:02}" for i in range(23)]), (2, ["x", "y"]), (3, ["x"]), (4, []), (5, None)], "k int, m array<string>")
    for block in (4, 23, 512):
        got = sorted(tuple(r) for r in ops.member_pairs(short, "m", ("k",), block).collect())
        assert got == sorted((r.k, a, b) for r in short.collect() for i, a in enumerate(r.m or []) for b in r.m[i + 1:])
    long = spark.range(1).select(F.sequence(F.lit(1), F.lit(20_000)).alias("m"))
    by_task = ops.member_pairs(long, "m").groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in by_task) == 20_000 * 19_999 // 2
    assert len(by_task) >= 6 and max(r["count"] for r in by_task) < 0.3 * 20_000 * 19_999 / 2
