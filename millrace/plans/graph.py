"""Friend-graph queries over ``friend_lists``, and the three pair jobs that write text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import graph as ops
from millrace.sinks.text import format_set, write_kv_text
from millrace.sources.files import read_text_lines
from millrace.sources.tables import read_table


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_lines(read_table(spark, tables_dir, "friend_lists").select("line"))


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.edges(_parsed(spark, tables_dir))


def friend_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean row per owner: sorted distinct friends and the number of lines."""
    return ops.adjacency(_parsed(spark, tables_dir))


def friend_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each listed person, the owners who list them."""
    return ops.friend_index(_edges(spark, tables_dir))


def common_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two owners, the people both of them list."""
    return ops.common_friends(_edges(spark, tables_dir))


def common_friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two owners with friends in common, how many they share."""
    return ops.common_friend_counts(_edges(spark, tables_dir))


def common_listers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two people named together on a line, the owners of such lines."""
    return ops.common_listers(_parsed(spark, tables_dir))


def mutual_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For two people who list each other, the other people both of them list."""
    parsed = _parsed(spark, tables_dir)
    return ops.mutual_friends(ops.edges(parsed), ops.adjacency(parsed))


def one_way_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that are not returned."""
    parsed = _parsed(spark, tables_dir)
    return ops.one_way_listings(ops.edges(parsed), ops.owners(parsed))


def person_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person: how many they list, how many list them, how many listings are returned."""
    parsed = _parsed(spark, tables_dir)
    return ops.person_degrees(ops.edges(parsed), ops.owners(parsed), ops.nodes(parsed))


def mutual_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per person, mutual edges and closed triangles among mutual friends."""
    return ops.mutual_triangles(_edges(spark, tables_dir))


def friend_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner, ten people to suggest: listed by most of its friends, not yet listed."""
    return ops.friend_suggestions(_edges(spark, tables_dir), 10)


def friend_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner, irregularities in its raw friend-list lines."""
    return ops.list_audit(_parsed(spark, tables_dir))


def similar_friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of owners whose friend sets overlap with Jaccard similarity of at least 0.5."""
    return ops.similar_lists(friend_adjacency(spark, tables_dir), 0.5, 3)


def friend_circles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone grouped into circles joined by chains of listings, named by the smallest id."""
    parsed = _parsed(spark, tables_dir)
    return ops.connected_components(ops.undirected_links(parsed), ops.nodes(parsed))


def friend_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everyone in close-knit communities of people who list each other and share mutual friends."""
    edges = _edges(spark, tables_dir)
    return ops.communities(edges, ops.nodes(_parsed(spark, tables_dir)))


def degrees_of_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many steps of acquaintance separate each person from the most-listed one."""
    parsed = _parsed(spark, tables_dir)
    return ops.hops_from(ops.most_listed(ops.edges(parsed)), ops.undirected_links(parsed))


def friend_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of the directed listing graph with damping 0.85."""
    parsed = _parsed(spark, tables_dir)
    return ops.page_rank(ops.edges(parsed), ops.nodes(parsed), 0.85)


def _pair_job(result: DataFrame, output: str, mode: str, inputs: Sequence[str]) -> None:
    key = F.concat_ws("&", "person_a", "person_b")
    write_kv_text(result, key, format_set("common"), output, mode=mode, inputs=inputs)


def common_friends_job(spark: SparkSession, inputs: str | Sequence[str], output: str,
                       mode: str = "errorifexists") -> None:
    """Writes ``a&b<TAB>[c, d]`` lines ascending by pair; ``mode="overwrite"`` replaces an existing
    ``output`` unless it holds an input."""
    paths = [inputs] if isinstance(inputs, str) else list(inputs)
    _pair_job(ops.common_friends(ops.edges(ops.parse_lines(read_text_lines(spark, paths)))),
              output, mode, paths)


def common_listers_job(spark: SparkSession, inputs: str | Sequence[str], output: str,
                       mode: str = "errorifexists") -> None:
    """Writes ``a&b<TAB>[owners]`` lines ascending by pair; ``mode="overwrite"`` replaces an
    existing ``output`` unless it holds an input."""
    paths = [inputs] if isinstance(inputs, str) else list(inputs)
    _pair_job(ops.common_listers(ops.parse_lines(read_text_lines(spark, paths))), output, mode, paths)


def mutual_friends_job(spark: SparkSession, inputs: str | Sequence[str], output: str) -> None:
    """Writes ``a&b<TAB>[c, d]`` lines ascending by pair; fails if ``output`` already exists."""
    paths = [inputs] if isinstance(inputs, str) else list(inputs)
    parsed = ops.parse_lines(read_text_lines(spark, paths))
    _pair_job(ops.mutual_friends(ops.edges(parsed), ops.adjacency(parsed)), output,
              "errorifexists", paths)


_PARSE_SQL = """
WITH t AS (SELECT line, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS tok FROM friend_lists),
p AS (SELECT line, tok, tok[1] AS person, tok[2:] AS listed FROM t WHERE len(tok) > 0),
e AS (SELECT DISTINCT person, friend FROM (SELECT person, unnest(listed) AS friend FROM p) x
      WHERE friend <> person),
o AS (SELECT DISTINCT person FROM p),
mu AS (SELECT e1.person AS a, e1.friend AS b FROM e e1
       JOIN e e2 ON e1.person = e2.friend AND e1.friend = e2.person WHERE e1.person < e1.friend)
"""

FRIEND_ADJACENCY_SQL = _PARSE_SQL + """
SELECT n.person, coalesce(a.friends, CAST([] AS VARCHAR[])) AS friends, n.n_lines
FROM (SELECT person, CAST(count(*) AS BIGINT) AS n_lines FROM p GROUP BY person) n
LEFT JOIN (SELECT person, list_sort(list(friend)) AS friends FROM e GROUP BY person) a
  ON a.person = n.person
"""

FRIEND_INDEX_SQL = _PARSE_SQL + """
SELECT friend, list_sort(list(person)) AS listed_by FROM e GROUP BY friend
"""

COMMON_FRIENDS_SQL = _PARSE_SQL + """
SELECT e1.person AS person_a, e2.person AS person_b, list_sort(list(e1.friend)) AS common
FROM e e1 JOIN e e2 ON e1.friend = e2.friend AND e1.person < e2.person
GROUP BY e1.person, e2.person
"""

COMMON_FRIEND_COUNTS_SQL = _PARSE_SQL + """
SELECT e1.person AS person_a, e2.person AS person_b, CAST(count(*) AS BIGINT) AS n_common
FROM e e1 JOIN e e2 ON e1.friend = e2.friend AND e1.person < e2.person
GROUP BY e1.person, e2.person
"""

COMMON_LISTERS_SQL = _PARSE_SQL + """,
lm AS (SELECT row_number() OVER () AS lid, person,
              list_distinct(list_filter(listed, lambda x: x <> person)) AS m FROM p),
mem AS (SELECT lid, person, unnest(m) AS x FROM lm)
SELECT m1.x AS person_a, m2.x AS person_b, list_sort(list(DISTINCT m1.person)) AS common
FROM mem m1 JOIN mem m2 ON m1.lid = m2.lid AND m1.x < m2.x
GROUP BY m1.x, m2.x
"""

MUTUAL_FRIENDS_SQL = _PARSE_SQL + """,
adj AS (SELECT person, list(friend) AS fr FROM e GROUP BY person),
sides AS (SELECT mu.a, mu.b, list_filter(fa.fr, lambda x: x <> mu.b) AS ra,
                 list_filter(fb.fr, lambda x: x <> mu.a) AS rb
          FROM mu JOIN adj fa ON fa.person = mu.a JOIN adj fb ON fb.person = mu.b)
SELECT a AS person_a, b AS person_b,
       list_sort(list_filter(ra, lambda x: list_contains(rb, x))) AS common
FROM sides WHERE len(ra) >= 2 AND len(rb) >= 2
"""

ONE_WAY_LISTINGS_SQL = _PARSE_SQL + """
SELECT e.person, e.friend, e.friend IN (SELECT person FROM o) AS friend_has_line
FROM e WHERE NOT EXISTS (SELECT 1 FROM e r WHERE r.person = e.friend AND r.friend = e.person)
"""

PERSON_DEGREES_SQL = _PARSE_SQL + """,
nodes AS (SELECT person FROM o UNION SELECT friend FROM (SELECT unnest(listed) AS friend FROM p) x),
od AS (SELECT person, count(*) AS c FROM e GROUP BY person),
id AS (SELECT friend AS person, count(*) AS c FROM e GROUP BY friend),
md AS (SELECT person, count(*) AS c FROM (SELECT a AS person FROM mu UNION ALL SELECT b FROM mu) x
       GROUP BY person)
SELECT n.person, CAST(coalesce(od.c, 0) AS BIGINT) AS n_lists,
       CAST(coalesce(id.c, 0) AS BIGINT) AS n_listed_by,
       CAST(coalesce(md.c, 0) AS BIGINT) AS n_mutual,
       n.person IN (SELECT person FROM o) AS has_line
FROM nodes n LEFT JOIN od ON od.person = n.person LEFT JOIN id ON id.person = n.person
LEFT JOIN md ON md.person = n.person
"""

MUTUAL_TRIANGLES_SQL = _PARSE_SQL + """,
deg AS (SELECT person, count(*) AS n FROM (SELECT a AS person FROM mu UNION ALL SELECT b FROM mu) x
        GROUP BY person),
tri AS (SELECT x.a AS p1, x.b AS p2, y.b AS p3 FROM mu x JOIN mu y ON x.a = y.a AND x.b < y.b
        JOIN mu z ON z.a = x.b AND z.b = y.b),
tc AS (SELECT person, count(*) AS c FROM (SELECT p1 AS person FROM tri UNION ALL SELECT p2 FROM tri
       UNION ALL SELECT p3 FROM tri) x GROUP BY person)
SELECT deg.person, CAST(deg.n AS BIGINT) AS n_mutual, CAST(coalesce(tc.c, 0) AS BIGINT) AS n_triangles
FROM deg LEFT JOIN tc ON tc.person = deg.person
"""

FRIEND_SUGGESTIONS_SQL = _PARSE_SQL + """,
cand AS (SELECT e1.person, e2.friend AS candidate, count(*) AS n_common
         FROM e e1 JOIN e e2 ON e1.friend = e2.person WHERE e2.friend <> e1.person
         GROUP BY e1.person, e2.friend),
fresh AS (SELECT * FROM cand c WHERE NOT EXISTS
          (SELECT 1 FROM e WHERE e.person = c.person AND e.friend = c.candidate))
SELECT person, CAST(rk AS INTEGER) AS rank, candidate, CAST(n_common AS BIGINT) AS n_common
FROM (SELECT *, row_number() OVER (PARTITION BY person ORDER BY n_common DESC, candidate) AS rk
      FROM fresh) r
WHERE rk <= 10
"""

FRIEND_LIST_AUDIT_SQL = _PARSE_SQL + """
SELECT person, CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(len(listed)) AS BIGINT) AS n_tokens,
       CAST(len(list_distinct(flatten(list(list_filter(listed, lambda x: x <> person))))) AS BIGINT)
         AS n_friends,
       bool_or(list_contains(listed, person)) AS lists_self,
       CAST(count(*) FILTER (WHERE line <> array_to_string(tok, ' ')) AS BIGINT) AS n_irregular
FROM p GROUP BY person
"""

SIMILAR_FRIEND_LISTS_SQL = _PARSE_SQL + """,
s AS (SELECT person, count(*) AS n FROM e GROUP BY person HAVING count(*) >= 3),
c AS (SELECT e1.person AS a, e2.person AS b, count(*) AS i
      FROM e e1 JOIN e e2 ON e1.friend = e2.friend AND e1.person < e2.person
      GROUP BY e1.person, e2.person)
SELECT a AS person_a, b AS person_b, CAST(i AS DOUBLE) / (sa.n + sb.n - i) AS jaccard
FROM c JOIN s sa ON sa.person = c.a JOIN s sb ON sb.person = c.b
WHERE 2 * i >= sa.n + sb.n - i
"""

FRIEND_CIRCLES_SQL = _PARSE_SQL + """,
nodes AS (SELECT person FROM o UNION SELECT friend FROM (SELECT unnest(listed) AS friend FROM p) x),
links AS (SELECT person AS u, friend AS v FROM e UNION SELECT friend, person FROM e),
lab AS (SELECT person, min(circle) AS circle FROM (
  WITH RECURSIVE r(person, circle) AS (
    SELECT person, person FROM nodes
    UNION
    SELECT l.v, r.circle FROM r JOIN links l ON l.u = r.person)
  SELECT * FROM r) x GROUP BY person)
SELECT person, circle FROM lab
"""

# People further than 30 steps away would be missing.
DEGREES_OF_SEPARATION_SQL = _PARSE_SQL + """,
links AS (SELECT person AS u, friend AS v FROM e UNION SELECT friend, person FROM e),
top AS (SELECT friend AS person FROM e GROUP BY friend ORDER BY count(*) DESC, friend LIMIT 1)
SELECT person, min(hops) AS hops FROM (
  WITH RECURSIVE r(person, hops) AS (
    SELECT person, 0 FROM top
    UNION
    SELECT l.v, r.hops + 1 FROM r JOIN links l ON l.u = r.person WHERE r.hops < 30)
  SELECT * FROM r) x GROUP BY person
"""
