"""Priority substring matching: for each text row, the highest-priority pattern it contains.

This is a join on "pattern occurs in text" (no word boundaries, case-sensitive), where each text
row keeps only the matching pattern with the smallest priority.  Two physical strategies give
the same rows:

``inline``
    When the distinct patterns number at most ``inline_limit`` (checked by fetching at most
    ``inline_limit + 1`` of them), they are placed in the plan as a constant array ordered by
    priority and every row is tested with ``filter(patterns, p -> contains(text, p))``.  The text
    rows are never shuffled: the whole match is one pipelined projection.  Its cost grows with
    the number of patterns per row, so it suits short lists such as failure-reason rules.

``join``
    For any number of patterns.  Every pattern occurring in a text starts at some position and
    has one of the patterns' lengths, so each row's candidate substrings are generated, one
    regular-expression pass per distinct pattern length, starting only where a pattern's first two
    characters occur.  Candidates are equi-joined to the patterns: Spark broadcasts the pattern
    side when it is small and otherwise shuffles both sides, splitting skewed keys adaptively.
    Before that shuffle a bitmap of the patterns' hashes drops nearly all candidates that are no
    pattern.  Then the matches of each row are reduced to the one with the
    smallest priority.  Only the rows with a match travel through that final shuffle.

    Where the patterns outgrow a broadcast and the rows have places of their own (``place_cols``),
    only places travel with the candidates; the rows that may match are joined to the result last.

``auto`` picks ``inline`` when the size check passes and ``join`` otherwise.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import checkpoint_root

_ROW_ID = "_match_row_id"
_CAND = "_match_candidate"
_TEXT_HASH = "_match_text_hash"
#: Words of 64 bits in the bitmap of pattern hashes: 256 KB, which still drops most candidates for some million patterns.
_WORDS = 1 << 15


def distinct_patterns(patterns: DataFrame, pattern_col: str, priority_col: str,
                      payload: Sequence[str] = ()) -> DataFrame:
    """One row per distinct non-empty pattern text, carrying its smallest priority."""
    usable = patterns.where(F.col(pattern_col).isNotNull() & (F.length(pattern_col) > 0))
    if not payload:
        # A plain minimum keeps the aggregate in the hash-based, generated-code path.
        return usable.groupBy(pattern_col).agg(F.min(priority_col).alias(priority_col))
    best = F.min_by(F.struct(F.col(priority_col), *[F.col(c) for c in payload]), F.col(priority_col))
    return (usable.groupBy(pattern_col).agg(best.alias("_best"))
            .select(pattern_col, *[F.col("_best")[c].alias(c) for c in (priority_col, *payload)]))


@dataclass(frozen=True)
class PreparedPatterns:
    """A pattern list made ready once for many matches (for example one per micro-batch).

    ``inline_rows`` holds the sorted patterns when the list is short; otherwise ``table`` is the
    de-duplicated pattern table (checkpointed by ``prepare_patterns``) with its distinct
    ``lengths`` and the one or two characters that patterns start with.
    """

    table: DataFrame
    pattern_col: str
    priority_col: str
    payload: tuple[str, ...]
    inline_rows: list | None
    lengths: list[int]
    starts: list[str]
    bitmap: DataFrame | None = None


def hash_bitmap(values: DataFrame, value_col: str) -> DataFrame:
    """One row ``bitmap``: an array of words in which the bit of each value's hash is set."""
    spread = values.select(F.xxhash64(value_col).alias("h"))
    bit = F.expr("shiftleft(1L, cast(h & 63 AS int))")
    words = spread.groupBy(F.shiftright("h", 6).bitwiseAND(_WORDS - 1).alias("id")).agg(F.bit_or(bit).alias("bits"))
    whole = values.sparkSession.range(0, _WORDS, 1, 1).join(words, "id", "left").select("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    return whole.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "bits"))), lambda word: word["bits"]).alias("bitmap"))


def may_hold(bitmap: DataFrame, value: F.Column) -> F.Column:
    """False only for values that aren't among those of the bitmap."""
    h = F.xxhash64(value)
    word = F.get(bitmap.scalar(), F.shiftright(h, 6).bitwiseAND(_WORDS - 1).cast("int"))
    return F.getbit(word, h.bitwiseAND(63).cast("int")) == 1


def prepare_patterns(patterns: DataFrame, pattern_col: str, priority_col: str,
                     payload: Sequence[str] = (), strategy: str = "auto",
                     inline_limit: int = 64, materialize: bool = False) -> PreparedPatterns:
    """Decide the strategy and gather everything the match needs, once.

    With ``materialize`` the join strategy's de-duplicated table is checkpointed to the shared
    checkpoint folder, so repeated matches (one per micro-batch) read it instead of
    re-deriving it; a single match leaves it to the plan.
    """
    if strategy not in ("auto", "inline", "join"):
        raise ValueError(f"unknown strategy {strategy!r}")
    usable = patterns.where(F.col(pattern_col).isNotNull() & (F.length(pattern_col) > 0))
    pats = distinct_patterns(usable, pattern_col, priority_col, payload)
    if strategy in ("auto", "inline"):
        # Size check on the raw list, stopping after inline_limit + 1 rows: a raw list within
        # the limit has at most that many distinct patterns, which are then fetched.
        if usable.limit(inline_limit + 1).count() <= inline_limit:
            rows = pats.orderBy(priority_col, pattern_col).collect()
            return PreparedPatterns(pats, pattern_col, priority_col, tuple(payload), rows, [], [])
        if strategy == "inline":
            raise ValueError(f"more than {inline_limit} patterns; use strategy='join'")
    # Pattern lengths and starts are small metadata, bounded by the longest pattern and by the
    # pairs of characters in use rather than by the number of patterns; one aggregate fetches both.
    meta = usable.agg(F.collect_set(F.length(pattern_col)).alias("lengths"),
                      F.collect_set(F.substring(pattern_col, 1, 2)).alias("starts"),
                      F.sum(F.length(pattern_col)).alias("n_chars")).first()
    # A broadcast join looks candidates up where they are; only a shuffled one needs the bitmap.
    bitmap = hash_bitmap(usable, pattern_col) if _outgrows_broadcast(patterns.sparkSession, meta["n_chars"] or 0) else None
    if materialize:
        checkpoint_root(patterns.sparkSession)
        pats, bitmap = pats.checkpoint(), bitmap and bitmap.checkpoint()
    return PreparedPatterns(pats, pattern_col, priority_col, tuple(payload), None,
                            sorted(meta["lengths"]), sorted(meta["starts"]), bitmap)


def _char_class(chars: Iterable[str]) -> str:
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in sorted(chars)) + "]"


def _candidate_regex(starts: list[str], length: int) -> str:
    """Finds, at every place, the substring of ``length`` characters if it begins with one of ``starts``."""
    if length == 1:
        return f"(?s)({_char_class({s for s in starts if len(s) == 1})})"
    seconds = defaultdict(set)
    for start in starts:
        if len(start) == 2:
            seconds[start[0]].add(start[1])
    # First characters that the same ones follow share a class, so ids of digits need only one.
    firsts = defaultdict(set)
    for first, following in seconds.items():
        firsts[frozenset(following)].add(first)
    pairs = "|".join(sorted(_char_class(group) + _char_class(following) for following, group in firsts.items()))
    return f"(?s)(?=((?:{pairs}).{{{length - 2}}}))"


def first_contained(texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str,
                    priority_col: str, payload: Sequence[str] = (), keep_unmatched: bool = False,
                    strategy: str = "auto", inline_limit: int = 64,
                    carry: Sequence[str] | None = None,
                    row_id: str | None = None,
                    prepared: PreparedPatterns | None = None,
                    place_cols: Sequence[str] = ()) -> DataFrame:
    """``carry`` columns of ``texts`` (all by default) plus ``pattern_col``, ``priority_col`` and
    ``payload`` of the matching pattern with the smallest priority (the smallest text among
    patterns of equal priority).

    Rows without a match are dropped, or kept with nulls when ``keep_unmatched``.  Empty and null
    patterns never match.  Repeated text rows give repeated output rows.  Naming only the
    columns a caller needs keeps the text out of the join strategy's shuffle.

    The join strategy regroups each row's matches by a row id.  ``row_id`` names an existing
    unique id column; without one, ids are numbered here, which is only repeatable when
    ``texts`` comes straight from a file scan.  Input that was shuffled (for example spread over
    more partitions) must bring ids numbered before the shuffle, so a recomputed task gives every
    row the same id again.  ``prepared`` (from ``prepare_patterns``) reuses work done once for
    many calls; ``patterns`` is then ignored.  ``place_cols`` tell where a row stands; several rows
    may share a place.
    """
    carry = [c for c in texts.columns if c != row_id] if carry is None else list(carry)
    prepared = prepared or prepare_patterns(patterns, pattern_col, priority_col, payload,
                                            strategy, inline_limit)
    pattern_col, priority_col = prepared.pattern_col, prepared.priority_col
    payload = prepared.payload
    if prepared.inline_rows is not None:
        types = {f.name: f.dataType for f in prepared.table.schema.fields}
        return _inline(texts, text_col, prepared.inline_rows, pattern_col, priority_col, payload,
                       keep_unmatched, types).select(*carry, pattern_col, priority_col, *payload)
    if prepared.bitmap and prepared.lengths and set(carry) - {*place_cols} and place_cols:
        return _join_by_place(texts, text_col, prepared, keep_unmatched, carry, list(place_cols))
    return _join(texts, text_col, prepared, keep_unmatched, carry, row_id)


def _outgrows_broadcast(spark: SparkSession, n_chars: int) -> bool:
    """Whether Spark won't broadcast patterns of so many characters."""
    most = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    size, unit = re.fullmatch(r"(-?\d+)\s*([kmgt]?)i?b?", most.strip().lower()).groups()
    return n_chars > int(size) << 10 * " kmgt".index(unit or " ")


def _inline(texts: DataFrame, text_col: str, rows: list, pattern_col: str, priority_col: str,
            payload: Sequence[str], keep_unmatched: bool, types: dict) -> DataFrame:
    pat_values = [r[pattern_col] for r in rows]
    cols = [priority_col, *payload]
    if not pat_values:
        out = texts.select("*", *[F.lit(None).cast("string").alias(pattern_col)],
                           *[F.lit(None).cast(types[c]).alias(c) for c in cols])
        return out if keep_unmatched else out.where(F.lit(False))
    arr = F.lit(pat_values)
    text = F.col(text_col)
    hit = F.get(F.filter(arr, lambda p: text.contains(p)), 0)
    out = texts.withColumn(pattern_col, hit)
    idx = F.array_position(arr, F.col(pattern_col)) - 1
    extra = {c: F.get(F.lit([r[c] for r in rows]), idx.cast("int")).cast(types[c]) for c in cols}
    out = out.withColumns(extra)
    return out if keep_unmatched else out.where(F.col(pattern_col).isNotNull())


def _candidates(text_col: str, prepared: PreparedPatterns) -> F.Column:
    """The distinct substrings of a text that may be patterns."""
    per_length = [F.regexp_extract_all(F.col(text_col), F.lit(_candidate_regex(prepared.starts, n)), 1)
                  for n in sorted(prepared.lengths)]
    return F.array_distinct(F.concat(*per_length) if len(per_length) > 1 else per_length[0])


def _join_by_place(texts: DataFrame, text_col: str, prepared: PreparedPatterns, keep_unmatched: bool,
                   carry: list[str], place_cols: list[str]) -> DataFrame:
    """As ``_join``, but the text stays behind while candidates are looked up.

    Rows of one place and text have the same match, so a place and a hash of the text stand for them.
    """
    pattern_col, result_cols = prepared.pattern_col, (prepared.pattern_col, prepared.priority_col, *prepared.payload)
    placed = texts.withColumns({_TEXT_HASH: F.xxhash64(text_col), _CAND: _candidates(text_col, prepared)})
    place = [*place_cols, _TEXT_HASH]
    matched = (placed.select(*place, F.explode(_CAND).alias(_CAND)).where(may_hold(prepared.bitmap, F.col(_CAND)))
               .join(prepared.table, F.col(_CAND) == F.col(pattern_col)))
    best = matched.groupBy(*place).agg(F.min_by(F.struct(*result_cols), F.struct(prepared.priority_col, pattern_col)).alias("_b"))
    best = best.select(*[F.col(c).alias(f"_at_{c}") for c in place], "_b")
    same = [F.col(c).eqNullSafe(F.col(f"_at_{c}")) for c in place]
    rows = placed if keep_unmatched else placed.where(F.size(_CAND) > 0)
    return (rows.drop(_CAND).join(best, same, "left" if keep_unmatched else "inner")
            .select(*carry, *[F.col("_b")[c].alias(c) for c in result_cols]))


def _join(texts: DataFrame, text_col: str, prepared: PreparedPatterns, keep_unmatched: bool,
          carry: list[str], row_id: str | None) -> DataFrame:
    pats, lengths = prepared.table, prepared.lengths
    pattern_col, priority_col, payload = prepared.pattern_col, prepared.priority_col, prepared.payload
    ids = F.col(row_id) if row_id else F.monotonically_increasing_id()
    base = texts.withColumn(_ROW_ID, ids)
    out_cols = carry
    result_cols = (*out_cols, pattern_col, priority_col, *payload)
    if not lengths:
        empty = texts.select(*out_cols, F.lit(None).cast("string").alias(pattern_col),
                             F.lit(None).cast("bigint").alias(priority_col),
                             *[F.lit(None).cast("string").alias(c) for c in payload])
        return empty if keep_unmatched else empty.where(F.lit(False))
    cands = _candidates(text_col, prepared)
    # Each row is evaluated once: with keep_unmatched, rows without candidates survive the
    # explode and rows without a matching candidate survive the left join, so the row id is
    # never recomputed for a second branch.
    explode = F.explode_outer if keep_unmatched else F.explode
    exploded = base.select("*", explode(cands).alias(_CAND))
    if prepared.bitmap:
        held = may_hold(prepared.bitmap, F.col(_CAND))
        exploded = exploded.withColumn(_CAND, F.when(held, F.col(_CAND))) if keep_unmatched else exploded.where(held)
    matched = exploded.join(pats, exploded[_CAND] == pats[pattern_col],
                            "left" if keep_unmatched else "inner").drop(_CAND)
    # Matches sort by priority, then text for equal priorities; a row without any match keeps
    # one all-null match.
    order = F.struct(F.col(priority_col).isNull(), F.col(priority_col), F.col(pattern_col))
    best = F.min_by(F.struct(*[F.col(c) for c in result_cols]), order)
    return (matched.groupBy(_ROW_ID).agg(best.alias("_b"))
            .select(*[F.col("_b")[c].alias(c) for c in result_cols]))
