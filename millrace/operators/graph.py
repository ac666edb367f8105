"""Friend-list graphs: adjacency, inverted index, shared and mutual friends, degrees,
triangles, suggestions, similarity, circles, communities, distances and rank.

Input lines are ``owner friend friend ...`` separated by runs of space, tab, carriage return,
line feed or form feed; blank lines are skipped.  ``F(x)`` is the set of distinct people listed
on all of ``x``'s lines, without ``x`` itself, and the directed edge table holds one row per
``(person, friend)`` with ``friend`` in ``F(person)``.

Scale notes.  Degrees are skewed: a few accounts are listed by a large share of all owners.
Pair queries are therefore written as equi-joins on the shared person (adaptive execution splits
a skewed join key over several tasks) instead of gathering a person's whole list into one row
and expanding it there.  Per-group collections (``collect_list``) are only used where a row of
the result must hold that list, and are preceded by map-side partial aggregation.  Iterative
algorithms cut their lineage with reliable checkpoints in the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.text import tokens
from millrace.operators.components import component_roots
from millrace.session import checkpoint_root, scratch_path


# --------------------------------------------------------------------------- parsing

def parse_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep..., line, person, listed``: owner and raw listed tokens of each non-blank line."""
    toks = tokens(line_col)
    return (lines.select(*keep, F.col(line_col).alias("line"), toks.alias("_t"))
            .where(F.size("_t") > 0)
            .select(*keep, "line", F.get(F.col("_t"), 0).alias("person"),
                    F.slice(F.col("_t"), 2, F.greatest(F.size("_t") - 1, F.lit(1))).alias("listed"),
                    F.col("_t").alias("tokens")))


def edges(parsed: DataFrame) -> DataFrame:
    """Distinct ``person, friend`` with ``friend`` in ``F(person)``."""
    return (parsed.select("person", F.explode("listed").alias("friend"))
            .where(F.col("friend") != F.col("person")).distinct())


def owners(parsed: DataFrame) -> DataFrame:
    """Distinct ``person`` owning at least one non-blank line."""
    return parsed.select("person").distinct()


def nodes(parsed: DataFrame) -> DataFrame:
    """Distinct ``person`` owning a line or listed by someone."""
    listed = parsed.select(F.explode("listed").alias("person"))
    return parsed.select("person").unionByName(listed).distinct()


# --------------------------------------------------------------------------- lists

def adjacency(parsed: DataFrame) -> DataFrame:
    """``person, friends, n_lines``: one row per owner, friends sorted and distinct."""
    others = F.array_remove(F.col("listed"), F.col("person"))
    return (parsed.groupBy("person")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(others)))).alias("friends"),
                 F.count(F.lit(1)).alias("n_lines")))


def friend_index(edge_df: DataFrame) -> DataFrame:
    """``friend, listed_by``: for each listed person, the sorted owners listing them."""
    return edge_df.groupBy("friend").agg(F.array_sort(F.collect_list("person")).alias("listed_by"))


def list_audit(parsed: DataFrame) -> DataFrame:
    """Per owner: lines, friend tokens, distinct friends, self-listing and irregular lines."""
    others = F.array_remove(F.col("listed"), F.col("person"))
    irregular = F.col("line") != F.array_join(F.col("tokens"), " ")
    return (parsed.groupBy("person")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum(F.size("listed")).cast("bigint").alias("n_tokens"),
                 F.size(F.array_distinct(F.flatten(F.collect_list(others)))).cast("bigint").alias("n_friends"),
                 F.max(F.array_contains(F.col("listed"), F.col("person"))).alias("lists_self"),
                 F.count_if(irregular).alias("n_irregular")))


# --------------------------------------------------------------------------- pairs

def _pair_cols(a: Column, b: Column) -> list[Column]:
    return [a.alias("person_a"), b.alias("person_b")]


def join_in_blocks(left: DataFrame, right: DataFrame, key: str, block_rows: int = 1_000) -> DataFrame:
    """``left.join(right, key)`` for keys whose pairs outgrow a task.

    The pairs of a key grow with the product of its rows while adaptive execution looks at input sizes only.  So the left
    rows of a crowded key are dealt to blocks of about ``block_rows``, and its right rows are copied to each block.
    """
    blocks = left.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("_blocks"))
    crowded = blocks.where("_blocks > 1")
    n_blocks = F.coalesce("_blocks", F.lit(1))
    dealt = left.join(crowded, key, "left").withColumn("_block", F.pmod(F.xxhash64(*left.columns), n_blocks).cast("int"))
    copied = right.join(crowded, key, "left").withColumn("_block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    return dealt.drop("_blocks").join(copied.drop("_blocks"), [key, "_block"]).drop("_block")


def shared_friend_pairs(edge_df: DataFrame) -> DataFrame:
    """``person_a, person_b, friend`` for owners a < b that both list ``friend``.

    A self equi-join on the friend: each listed person pairs up its listers, those of a famous one
    in many tasks.
    """
    e1 = edge_df.select(F.col("person").alias("a"), "friend")
    e2 = edge_df.select(F.col("person").alias("b"), "friend")
    return (join_in_blocks(e1, e2, "friend").where(F.col("a") < F.col("b"))
            .select(*_pair_cols(F.col("a"), F.col("b")), "friend"))


def common_friends(edge_df: DataFrame) -> DataFrame:
    """``person_a, person_b, common``: owners' shared friends, sorted."""
    return (shared_friend_pairs(edge_df).groupBy("person_a", "person_b")
            .agg(F.array_sort(F.collect_list("friend")).alias("common")))


def common_friend_counts(edge_df: DataFrame) -> DataFrame:
    """``person_a, person_b, n_common``: how many friends two owners share."""
    return (shared_friend_pairs(edge_df).groupBy("person_a", "person_b")
            .agg(F.count(F.lit(1)).alias("n_common")))


def member_pairs(lists: DataFrame, list_col: str, keep: tuple[str, ...] = (), block: int = 512) -> DataFrame:
    """``keep..., a, b``: each two members, in the list's order, of every array in ``list_col``.

    The triangle of a list's pairs is cut into blocks of ``block`` by ``block`` members.  A block's row holds no other
    members, and blocks are spread over tasks before any pair is formed, so a long list burdens no task.
    """
    last = F.ceil(F.size(list_col) / block).cast("int") - 1
    rows = (lists.where(F.size(list_col) >= 2).select(*keep, list_col, F.explode(F.sequence(F.lit(0), last)).alias("_row"), last.alias("_last"))
            .select("*", F.explode(F.sequence("_row", "_last")).alias("_column")))
    n_tasks = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (rows.select(*keep, "_row", "_column", *(F.slice(list_col, F.col(at) * block + 1, block).alias(side) for at, side in (("_row", "_own"), ("_column", "_others"))))
              .repartition(n_tasks, "_row", "_column", "_own"))
    firsts = blocks.select(*keep, (F.col("_row") == F.col("_column")).alias("_same"), "_others", F.posexplode("_own").alias("_i", "a"))
    partners = F.when(F.col("_same"), F.slice("_others", F.col("_i") + 2, block)).otherwise(F.col("_others"))
    return firsts.select(*keep, "a", F.explode(partners).alias("b"))


def common_listers(parsed: DataFrame) -> DataFrame:
    """``person_a, person_b, common``: for two people named together on a line, the sorted
    owners of such lines.  Lines of one owner are not merged.

    Pairs are formed within each line's sorted distinct members, so each unordered pair appears
    once per line.
    """
    members = F.array_sort(F.array_distinct(F.array_remove(F.col("listed"), F.col("person"))))
    pairs = member_pairs(parsed.select("person", members.alias("m")), "m", ("person",))
    return (pairs.groupBy(F.col("a").alias("person_a"), F.col("b").alias("person_b"))
            .agg(F.array_sort(F.collect_set("person")).alias("common")))


def mutual_edges(edge_df: DataFrame) -> DataFrame:
    """``person_a, person_b`` with a < b listing each other."""
    fwd = edge_df.where(F.col("person") < F.col("friend"))
    rev = edge_df.select(F.col("friend").alias("person"), F.col("person").alias("friend"))
    return fwd.join(rev, ["person", "friend"], "left_semi").select(
        *_pair_cols(F.col("person"), F.col("friend")))


def mutual_friends(edge_df: DataFrame, adj: DataFrame, min_others: int = 2,
                   keep_empty: bool = True) -> DataFrame:
    """``person_a, person_b, common`` for mutual pairs whose other friends number at least
    ``min_others`` on each side: common = (F(a) - {b}) intersected with (F(b) - {a}).

    Only the shorter list of each pair is expanded, and its members are looked up among the other's
    listings, so a famous account's long list is never copied to its many pairs."""
    sizes = adj.select("person", F.size("friends").alias("n"))
    pairs = (mutual_edges(edge_df)
             .join(sizes.select(F.col("person").alias("person_a"), F.col("n").alias("na")), "person_a")
             .join(sizes.select(F.col("person").alias("person_b"), F.col("n").alias("nb")), "person_b")
             # Both list each other, so each has one friend more than it has others.
             .where(F.least("na", "nb") > min_others))
    a_shorter = F.col("na") <= F.col("nb")
    pairs = pairs.select("person_a", "person_b", F.when(a_shorter, F.col("person_a")).otherwise(F.col("person_b")).alias("short"),
                         F.when(a_shorter, F.col("person_b")).otherwise(F.col("person_a")).alias("long"))
    members = (pairs.join(adj.select(F.col("person").alias("short"), "friends"), "short")
               .select("person_a", "person_b", "long", F.explode("friends").alias("friend")))
    listed = edge_df.select(F.col("person").alias("long"), "friend", F.lit(True).alias("both"))
    found = members.join(listed, ["long", "friend"], "left")
    out = (found.groupBy("person_a", "person_b")
           .agg(F.array_sort(F.collect_list(F.when(F.col("both"), F.col("friend")))).alias("common")))
    return out if keep_empty else out.where(F.size("common") > 0)


def one_way_listings(edge_df: DataFrame, owner_df: DataFrame) -> DataFrame:
    """``person, friend, friend_has_line`` for listings not returned."""
    rev = edge_df.select(F.col("friend").alias("person"), F.col("person").alias("friend"))
    one_way = edge_df.join(rev, ["person", "friend"], "left_anti")
    has_line = owner_df.select(F.col("person").alias("friend"), F.lit(True).alias("friend_has_line"))
    return (one_way.join(has_line, "friend", "left")
            .select("person", "friend", F.coalesce("friend_has_line", F.lit(False)).alias("friend_has_line")))


def person_degrees(edge_df: DataFrame, owner_df: DataFrame, node_df: DataFrame) -> DataFrame:
    """Per person: people listed, listers, returned listings, and whether they own a line.

    One row per edge end is tagged and everything is summed in a single grouped aggregate.
    """
    rev = edge_df.select(F.col("friend").alias("person"), F.col("person").alias("friend"),
                         F.lit(1).alias("_m"))
    tagged = edge_df.join(rev, ["person", "friend"], "left")
    out_side = tagged.select("person", F.lit(1).alias("o"), F.lit(0).alias("i"),
                             F.coalesce("_m", F.lit(0)).alias("m"), F.lit(False).alias("h"))
    in_side = edge_df.select(F.col("friend").alias("person"), F.lit(0).alias("o"), F.lit(1).alias("i"),
                             F.lit(0).alias("m"), F.lit(False).alias("h"))
    own = owner_df.select("person", F.lit(0).alias("o"), F.lit(0).alias("i"), F.lit(0).alias("m"),
                          F.lit(True).alias("h"))
    every = node_df.select("person", F.lit(0).alias("o"), F.lit(0).alias("i"), F.lit(0).alias("m"),
                           F.lit(False).alias("h"))
    return (out_side.unionByName(in_side).unionByName(own).unionByName(every)
            .groupBy("person")
            .agg(F.sum("o").cast("bigint").alias("n_lists"),
                 F.sum("i").cast("bigint").alias("n_listed_by"),
                 F.sum("m").cast("bigint").alias("n_mutual"),
                 F.max("h").alias("has_line")))


def mutual_triangles(edge_df: DataFrame) -> DataFrame:
    """``person, n_mutual, n_triangles`` for people with a mutual edge.

    Edges are oriented from the endpoint with the smaller (degree, id) to the larger, so each
    person only pairs up its higher-ranked neighbours: at most about sqrt(2m) of them.  Each
    oriented wedge is closed by an equi-join against the edge set, and each triangle found once
    credits its three corners.
    """
    m = mutual_edges(edge_df)
    deg = _mutual_degrees(m)
    corners = _triangles(m, deg).select(F.explode(F.array("src", "x", "y")).alias("person"))
    tri = corners.groupBy("person").agg(F.count(F.lit(1)).alias("n_triangles"))
    return (deg.join(tri, "person", "left")
            .select("person", "n_mutual", F.coalesce("n_triangles", F.lit(0)).cast("bigint").alias("n_triangles")))


def _mutual_degrees(m: DataFrame) -> DataFrame:
    ends = m.select(F.col("person_a").alias("person")).unionAll(m.select(F.col("person_b").alias("person")))
    return ends.groupBy("person").agg(F.count(F.lit(1)).alias("n_mutual"))


def _triangles(m: DataFrame, deg: DataFrame) -> DataFrame:
    """``src, x, y`` with x < y: each triangle of mutual edges once."""
    da = deg.select(F.col("person").alias("person_a"), F.col("n_mutual").alias("da"))
    db = deg.select(F.col("person").alias("person_b"), F.col("n_mutual").alias("db"))
    ranked = m.join(da, "person_a").join(db, "person_b")
    a_first = F.struct("da", "person_a") < F.struct("db", "person_b")
    oriented = ranked.select(F.when(a_first, F.col("person_a")).otherwise(F.col("person_b")).alias("src"),
                             F.when(a_first, F.col("person_b")).otherwise(F.col("person_a")).alias("dst"))
    w1 = oriented.select("src", F.col("dst").alias("x"))
    w2 = oriented.select("src", F.col("dst").alias("y"))
    wedges = w1.join(w2, "src").where(F.col("x") < F.col("y"))
    return wedges.join(m, (F.col("x") == F.col("person_a")) & (F.col("y") == F.col("person_b")), "left_semi")


def friend_suggestions(edge_df: DataFrame, k: int = 10) -> DataFrame:
    """``person, rank, candidate, n_common``: per owner, the ``k`` people it does not list who
    are listed by most of its friends (ties by candidate).

    Friends-of-friends come from one equi-join through the friend, in blocks of its listers; counts are partially
    aggregated; the top-k uses a ranked window that Spark limits per group before the shuffle.
    """
    first = edge_df.select("person", F.col("friend").alias("via"))
    second = edge_df.select(F.col("person").alias("via"), F.col("friend").alias("candidate"))
    counts = (join_in_blocks(first, second, "via").where(F.col("candidate") != F.col("person"))
              .groupBy("person", "candidate").agg(F.count(F.lit(1)).alias("n_common")))
    known = edge_df.select("person", F.col("friend").alias("candidate"))
    fresh = counts.join(known, ["person", "candidate"], "left_anti")
    w = Window.partitionBy("person").orderBy(F.col("n_common").desc(), F.col("candidate").asc())
    return (fresh.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("person", F.col("rank").cast("int"), "candidate", "n_common"))


# --------------------------------------------------------------------------- similarity

def similar_lists(adj: DataFrame, threshold: float = 0.5, min_friends: int = 3) -> DataFrame:
    """``person_a, person_b, jaccard`` for owners whose friend sets have Jaccard similarity of
    at least ``threshold``; exact.

    Prefix filtering: order every set's members by global frequency, rarest first.  Two sets
    with similarity at least t share a member within their first ``|x| - ceil(t |x|) + 1``
    members, so candidate pairs come from an equi-join on prefix members only.  Frequent
    members (the famous accounts) sort last and rarely fall in a prefix, which keeps the join
    small; candidates are checked exactly with a size filter and set intersection.
    """
    sets = (adj.select("person", "friends", F.size("friends").alias("n"))
            .where(F.col("n") >= min_friends))
    members = sets.select("person", "n", F.explode("friends").alias("friend"))
    freq = members.groupBy("friend").agg(F.count(F.lit(1)).alias("df"))
    w = Window.partitionBy("person").orderBy("df", "friend")
    prefix_len = F.col("n") - F.ceil(F.col("n") * F.lit(threshold)) + 1
    prefixes = (members.join(freq, "friend").withColumn("pos", F.row_number().over(w))
                .where(F.col("pos") <= prefix_len).select("person", "n", "friend"))
    p1 = prefixes.select(F.col("person").alias("person_a"), F.col("n").alias("na"), "friend")
    p2 = prefixes.select(F.col("person").alias("person_b"), F.col("n").alias("nb"), "friend")
    size_ok = (F.least("na", "nb") >= F.ceil(F.greatest("na", "nb") * F.lit(threshold)))
    cands = (p1.join(p2, "friend").where((F.col("person_a") < F.col("person_b")) & size_ok)
             .select("person_a", "person_b").distinct())
    sa = sets.select(F.col("person").alias("person_a"), F.col("friends").alias("fa"))
    sb = sets.select(F.col("person").alias("person_b"), F.col("friends").alias("fb"))
    inter = F.size(F.array_intersect("fa", "fb"))
    union = F.size("fa") + F.size("fb") - inter
    scored = (cands.join(sa, "person_a").join(sb, "person_b")
              .select("person_a", "person_b", inter.alias("i"), union.alias("u")))
    return (scored.where(F.col("i") >= F.col("u") * F.lit(threshold))
            .select("person_a", "person_b", (F.col("i") / F.col("u")).cast("double").alias("jaccard")))


# --------------------------------------------------------------------------- iterative

def undirected_links(parsed: DataFrame) -> DataFrame:
    """Distinct ``u < v`` links between an owner and each person on its lines."""
    e = (parsed.select("person", F.explode("listed").alias("friend"))
         .where(F.col("friend") != F.col("person")))
    return e.select(F.least("person", "friend").alias("u"), F.greatest("person", "friend").alias("v")).distinct()


def connected_components(links: DataFrame, node_df: DataFrame) -> DataFrame:
    """``person, circle``: the smallest id connected to each person by a chain of links ``u, v``."""
    roots = component_roots(links)
    return (node_df.join(roots, F.col("person") == F.col("node"), "left")
            .select("person", F.coalesce("root", "person").alias("circle")))


def most_listed(edge_df: DataFrame) -> DataFrame:
    """``person``: the one person listed by most owners, the smallest id of several; no row without listings."""
    listers = edge_df.groupBy(F.col("friend").alias("person")).agg(F.count(F.lit(1)).alias("n"))
    return listers.orderBy(F.col("n").desc(), "person").limit(1).select("person")


def hops_from(start: DataFrame, links: DataFrame) -> DataFrame:
    """``person, hops``: everyone that chains of links ``u, v`` join to the people in ``start``, with the length of the
    shortest chain.

    Each round joins the people reached last with their links.  Their neighbours lie at most one step nearer to the
    start, so only the last two layers are needed to tell who is new.  Layers are written to the shared
    folder, one partition for each distance, and read together at the end.
    """
    spark = links.sparkSession
    path = scratch_path(spark, "hops")
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v"))).checkpoint()

    def layer(people: DataFrame, hops: int) -> DataFrame:
        people.write.parquet(f"{path}/hops={hops}")
        return spark.read.schema("person string").parquet(f"{path}/hops={hops}")

    last = layer(start.select("person").distinct(), 0)
    known, hops = last, 0
    while not last.isEmpty():
        near = both.join(last.withColumnRenamed("person", "u"), "u").select(F.col("v").alias("person")).distinct()
        hops += 1
        before, last = last, layer(near.join(known, "person", "left_anti"), hops)
        known = before.unionByName(last)
    return spark.read.schema("person string, hops int").parquet(path)


def communities(edge_df: DataFrame, node_df: DataFrame, max_rounds: int = 30) -> DataFrame:
    """``person, community, n_members``: close-knit groups, named by their smallest id.

    Two people who list each other are tied, as strongly as the number of mutual friends they share; a tie without any
    is left out, so chance listings and famous accounts don't hold groups together.  Labels then spread over the
    ties: everyone takes the label with the greatest total strength around them, the smallest of several.
    People take turns in two halves, picked anew in each round by a hash, as neighbours that switch at the same time could
    swap labels for ever.  It ends with a round in which neither half changes anything.  People without ties form groups
    of their own.  Raises when labels still move after ``max_rounds``.
    """
    checkpoint_root(edge_df.sparkSession)
    mutual = mutual_edges(edge_df).checkpoint()
    sides = _triangles(mutual, _mutual_degrees(mutual)).select(F.explode(F.array(
        F.struct(F.col("src").alias("p"), F.col("x").alias("q")), F.struct(F.col("src").alias("p"), F.col("y").alias("q")),
        F.struct(F.col("x").alias("p"), F.col("y").alias("q")))).alias("side"))
    ties = (sides.groupBy(F.least("side.p", "side.q").alias("u"), F.greatest("side.p", "side.q").alias("v"))
            .agg(F.count(F.lit(1)).alias("strength")))
    ties = ties.unionByName(ties.select(F.col("v").alias("u"), F.col("u").alias("v"), "strength")).checkpoint()
    labels = ties.select(F.col("u").alias("person"), F.col("u").alias("label")).distinct().checkpoint()
    quiet = False
    for step in range(2 * max_rounds):
        around = (ties.join(labels.withColumnRenamed("person", "v"), "v").groupBy(F.col("u").alias("person"), "label")
                  .agg(F.sum("strength").alias("total")))
        best = around.groupBy("person").agg(F.min_by("label", F.struct(-F.col("total"), F.col("label"))).alias("best"))
        turn = F.pmod(F.xxhash64("person", F.lit(step // 2)), F.lit(2)) == step % 2
        moved = (labels.join(best, "person")
                 .select("person", F.when(turn, F.col("best")).otherwise(F.col("label")).alias("label"),
                         (turn & (F.col("best") != F.col("label"))).alias("changed")).checkpoint())
        # Each round has halves of its own, so only both of one round cover everyone.
        quiet = (step % 2 == 0 or quiet) and moved.where("changed").isEmpty()
        labels = moved.drop("changed")
        if quiet and step % 2:
            break
    else:
        raise RuntimeError(f"communities didn't settle in {max_rounds} rounds")
    named = labels.groupBy("label").agg(F.min("person").alias("community"), F.count(F.lit(1)).alias("n_members"))
    return (node_df.join(labels.join(named, "label"), "person", "left")
            .select("person", F.coalesce("community", "person").alias("community"),
                    F.coalesce("n_members", F.lit(1)).alias("n_members")))


def page_rank(edge_df: DataFrame, node_df: DataFrame, damping: float = 0.85,
              tol: float = 5e-5, max_iter: int = 500, checkpoint_every: int = 3) -> DataFrame:
    """``person, rank``: PageRank with uniform teleport; people who list nobody spread their
    rank evenly over all nodes.

    Each iteration is one join of the edges with the current ranks and one grouped sum, cached
    together with each node's relative change; every ``checkpoint_every`` iterations the ranks
    are written to the shared checkpoint folder, so a lost executor recomputes at most that many
    iterations.  Iteration stops when the largest relative change is below ``tol``; the
    iteration contracts by ``damping`` per step, so the remaining error is about
    ``tol * damping / (1 - damping)`` (3e-4 at the defaults).
    """
    checkpoint_root(edge_df.sparkSession)
    # The edges are read once per iteration, so they are materialised once, up front.
    edge_df = edge_df.select("person", "friend").checkpoint()
    n = node_df.count()
    if not n:
        return node_df.select("person", F.lit(0.0).alias("rank"))
    out_deg = edge_df.groupBy("person").agg(F.count(F.lit(1)).alias("deg"))
    base = (node_df.join(out_deg, "person", "left")
            .select("person", F.coalesce("deg", F.lit(0)).alias("deg")).checkpoint())
    ranks = base.select("person", "deg", F.lit(1.0 / n).alias("rank"))
    dangling = base.agg(F.count_if(F.col("deg") == 0)).first()[0] / n
    for step in range(1, max_iter + 1):
        share = ranks.where(F.col("deg") > 0).select("person", (F.col("rank") / F.col("deg")).alias("s"))
        contrib = (edge_df.join(share, "person")
                   .groupBy(F.col("friend").alias("person")).agg(F.sum("s").alias("c")))
        rank = (F.lit((1 - damping) / n)
                + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n)))
        new = (ranks.select("person", "deg", F.col("rank").alias("old"))
               .join(contrib, "person", "left")
               .select("person", "deg", "old", rank.alias("rank"))
               .withColumn("change", F.abs(F.col("rank") - F.col("old")) / F.col("rank"))
               .drop("old"))
        new = new.checkpoint() if step % checkpoint_every == 0 else new.cache()
        # One small action per iteration: the stopping test and the next dangling mass.
        change, dangling = new.agg(F.max("change"), F.coalesce(
            F.sum(F.when(F.col("deg") == 0, F.col("rank"))), F.lit(0.0))).first()
        ranks.unpersist()
        ranks = new
        if change < tol:
            break
    else:
        raise RuntimeError(f"ranks didn't settle in {max_iter} iterations")
    # The result is written to the checkpoint folder so the cached iterate can be released.
    result = ranks.select("person", "rank").checkpoint()
    ranks.unpersist()
    return result
