"""Reconciling application logs against a list of wanted order ids.

A log row is *credited* to the wanted id with the smallest list position that occurs anywhere in
its line (substring, case-sensitive, no word boundaries), so a parent id listed before its
sub-orders takes their lines.  Crediting is computed once (``credit_lines``) and feeds every
report: the last line per id, the missing list entries, counts, activity and failure reasons.

Per-id reports are grouped aggregates with partial steps in each task (``max_by``, counts,
min/max), so the stuck order that appears in a large share of all lines is combined before the
shuffle and never gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.charsets import decode_text
from millrace.operators.matching import (PreparedPatterns, distinct_patterns, first_contained,
                                         prepare_patterns)

UNKNOWN_REASON = "unknown"


def wanted_keys(spark: SparkSession, raw_keys: DataFrame, charset: str = "GBK",
                pos_col: str = "key_pos", raw_col: str = "raw_key") -> DataFrame:
    """``key_pos, order_id``: the key list decoded verbatim, empty entries dropped, repeats kept."""
    decoded = raw_keys.select(F.col(pos_col).alias("key_pos"),
                              decode_text(spark, raw_col, charset).alias("order_id"))
    return decoded.where(F.length("order_id") > 0)


def credit_lines(lines: DataFrame, keys: DataFrame, keep_uncredited: bool = False,
                 strategy: str = "auto", inline_limit: int = 64,
                 carry: list[str] | None = None, row_id: str | None = None,
                 prepared: PreparedPatterns | None = None, place_cols: tuple[str, ...] = ()) -> DataFrame:
    """``carry`` columns of ``lines`` (all but ``row_id`` by default) plus ``order_id`` and
    ``key_pos`` of the key each row is credited to.  ``row_id`` names a unique id column
    numbered before any shuffle of ``lines`` (see ``first_contained``); ``prepared`` comes from
    ``prepare_keys`` when many batches are credited against the same list.  With ``place_cols``, which tell
    where a line stands, the lines don't travel with a long list's candidates."""
    return first_contained(lines, "line", keys, "order_id", "key_pos",
                           keep_unmatched=keep_uncredited, strategy=strategy,
                           inline_limit=inline_limit, carry=carry, row_id=row_id,
                           prepared=prepared, place_cols=place_cols)


def prepare_keys(keys: DataFrame, strategy: str = "auto", inline_limit: int = 64) -> PreparedPatterns:
    """The wanted-id list made ready once, and materialised, for crediting many batches."""
    return prepare_patterns(keys, "order_id", "key_pos", (), strategy, inline_limit, materialize=True)


def prepare_rules(rules: DataFrame) -> PreparedPatterns:
    """The reason rules made ready once for labelling many batches."""
    return prepare_patterns(rules, "phrase", "rule_pos", ("label",), materialize=True)


def label_reasons(lines: DataFrame, rules: DataFrame, strategy: str = "auto", row_id: str | None = None,
                  prepared: PreparedPatterns | None = None) -> DataFrame:
    """``lines`` plus ``reason``: the label of the rule with the smallest ``rule_pos`` whose
    phrase occurs in the line, else ``unknown``.  ``row_id`` names a unique id column numbered before
    any shuffle of ``lines``; it is kept."""
    labelled = first_contained(lines, "line", rules, "phrase", "rule_pos", payload=("label",),
                               keep_unmatched=True, strategy=strategy, carry=lines.columns, row_id=row_id,
                               prepared=prepared)
    return (labelled.withColumn("reason", F.coalesce(F.col("label"), F.lit(UNKNOWN_REASON)))
            .drop("phrase", "rule_pos", "label"))


def last_line_per_key(credited: DataFrame) -> DataFrame:
    """``order_id, log_file, byte_offset, line`` of each id's row with the greatest
    (log_file, byte_offset)."""
    order = F.struct("log_file", "byte_offset")
    best = F.max_by(F.struct("log_file", "byte_offset", "line"), order)
    return (credited.groupBy("order_id").agg(best.alias("_b"))
            .select("order_id", "_b.log_file", "_b.byte_offset", "_b.line"))


def last_credited_lines(lines: DataFrame, keys: DataFrame, row_id: str | None = None,
                        prepared: PreparedPatterns | None = None) -> DataFrame:
    """``last_line_per_key`` of the credited ``lines``, where a file and offset always stand for the same line.

    Credited lines travel with their places: few lines are credited, so that moves less than looking the last ones up
    among all lines.  An id whose last line has no file or offset is left out."""
    credited = credit_lines(lines, keys, carry=["log_file", "byte_offset", "line"], row_id=row_id, prepared=prepared)
    return last_line_per_key(credited).where(F.col("log_file").isNotNull() & F.col("byte_offset").isNotNull())


def credited_ids(credited: DataFrame) -> DataFrame:
    """Distinct ids credited with at least one row."""
    return credited.select("order_id").distinct()


def missing_entries(keys: DataFrame, credited: DataFrame) -> DataFrame:
    """``key_pos, order_id`` of list entries whose id is never credited; repeats stay."""
    return keys.join(credited_ids(credited), "order_id", "left_anti").select("key_pos", "order_id")


def reconcile_counts(keys: DataFrame, credited: DataFrame) -> DataFrame:
    """One row: list entries, distinct ids found, and entries missing (repeats counted)."""
    found = credited_ids(credited).withColumn("_hit", F.lit(True))
    joined = keys.join(found, "order_id", "left")
    return joined.agg(F.count(F.lit(1)).alias("n_keys"),
                      F.count_distinct(F.when(F.col("_hit"), F.col("order_id"))).alias("n_found"),
                      F.count_if(F.col("_hit").isNull()).alias("n_missing"))


def key_activity(credited: DataFrame) -> DataFrame:
    """Per credited id: rows, distinct files and the first and last arrival."""
    return (credited.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("log_file").alias("n_files"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received")))


def latest_reason_per_key(credited_with_reason: DataFrame) -> DataFrame:
    """``order_id, reason``: the reason of the id's latest row that has one, else ``unknown``."""
    known = F.col("reason") != F.lit(UNKNOWN_REASON)
    order = F.when(known, F.struct("log_file", "byte_offset"))
    return (credited_with_reason.groupBy("order_id")
            .agg(F.max_by(F.when(known, F.col("reason")), order).alias("_r"))
            .select("order_id", F.coalesce("_r", F.lit(UNKNOWN_REASON)).alias("reason")))


def reason_counts(labelled: DataFrame, credited_labelled: DataFrame) -> DataFrame:
    """Per reason: rows with it (from all labelled rows), and distinct ids credited among them
    (from the credited rows only), joined as two small aggregates."""
    lines = labelled.groupBy("reason").agg(F.count(F.lit(1)).alias("n_lines"))
    orders = credited_labelled.groupBy("reason").agg(F.count_distinct("order_id").alias("n_orders"))
    return (lines.join(orders, "reason", "left")
            .select("reason", "n_lines", F.coalesce("n_orders", F.lit(0)).alias("n_orders")))


def shadowed_keys(keys: DataFrame, strategy: str = "auto", inline_limit: int = 64) -> DataFrame:
    """Ids that can never be credited because an earlier, different id occurs inside them.

    Each distinct id is matched against the whole list as if it were a log line: the earliest
    listed id it contains is either itself (not shadowed) or the earlier id shadowing it.
    """
    ids = distinct_patterns(keys, "order_id", "key_pos")
    as_text = ids.select(F.col("order_id").alias("line"), F.col("key_pos").alias("own_pos"))
    matched = first_contained(as_text, "line", keys, "order_id", "key_pos",
                              strategy=strategy, inline_limit=inline_limit)
    return (matched.where(F.col("order_id") != F.col("line"))
            .select(F.col("line").alias("order_id"), F.col("own_pos").alias("key_pos"),
                    F.col("order_id").alias("shadowing_key"),
                    F.col("key_pos").alias("shadowing_pos")))


def arrival_lag(credited: DataFrame, event_time_col: str = "event_time") -> DataFrame:
    """Per credited id: lines with an event time, and the min, approximate median and max of
    the delay in seconds between each line's event time and its arrival.

    The median comes from a fixed-size quantile sketch, so an id credited with a large share of
    all lines still aggregates in bounded memory.
    """
    lag = F.timestamp_diff("MICROSECOND", F.col(event_time_col), F.col("received_at")) / F.lit(1_000_000.0)
    timed = credited.where(F.col(event_time_col).isNotNull()).withColumn("_lag", lag)
    return (timed.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.min("_lag").alias("min_lag_s"),
                 F.percentile_approx("_lag", 0.5, 10_000).alias("p50_lag_s"),
                 F.max("_lag").alias("max_lag_s")))


def key_list_audit(keys: DataFrame) -> DataFrame:
    """Per list entry (``key_pos, order_id``, empty entries included): whether it is empty, has
    white space or a carriage return at either end, repeats an earlier entry exactly, or
    differs from some earlier entry only by case.

    Entries are grouped by their lower-cased text; within a group only the first position of
    each distinct spelling matters, so the groups stay small even when one id is listed many
    times.
    """
    entries = keys.select("key_pos", "order_id", F.lower("order_id").alias("_folded"))
    spellings = entries.groupBy("_folded", "order_id").agg(F.min("key_pos").alias("_first"))
    # The two earliest spellings of each folded text decide every entry's case flag.
    w = Window.partitionBy("_folded").orderBy("_first", "order_id")
    ranked = spellings.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= 2)
    firsts = (ranked.groupBy("_folded")
              .agg(F.min_by(F.struct("order_id", "_first"), F.col("_rank")).alias("_a"),
                   F.max_by(F.struct("order_id", "_first"), F.col("_rank")).alias("_b")))
    own_first = spellings.select("_folded", "order_id", "_first")
    joined = entries.join(own_first, ["_folded", "order_id"]).join(firsts, "_folded")
    other_first = F.when(F.col("_a.order_id") != F.col("order_id"), F.col("_a._first")) \
        .when(F.col("_b.order_id") != F.col("order_id"), F.col("_b._first"))
    return joined.select(
        "key_pos", "order_id",
        (F.length("order_id") == 0).alias("is_empty"),
        F.col("order_id").rlike("^[ \\t\\r\\n]|[ \\t\\r\\n]$").alias("has_padding"),
        (F.col("_first") < F.col("key_pos")).alias("repeats_earlier"),
        F.coalesce(other_first < F.col("key_pos"), F.lit(False)).alias("case_variant_of_earlier"))


TRAIL_END = "(end)"


def service_of(log_file: str = "log_file") -> Column:
    """The service that writes a log file: its name up to the first dot."""
    return F.substring_index(F.substring_index(log_file, "/", -1), ".", 1)


def service_moves(credited: DataFrame) -> DataFrame:
    """``from_service, to_service, n_moves, n_orders``: how often the trail of an order passes from one service to another.

    A trail is an order's credited rows (``order_id, event_time, log_file, byte_offset``) by time, file and offset;
    its last service moves to ``(end)``.  Repeated rows lie next to each other and make no move.

    A stuck order's trail can hold a large share of all rows, so trails are cut by the hour.  Moves within
    an hour are found there, those between hours from each hour's first and last service.
    """
    rows = credited.select("order_id", F.date_trunc("hour", "event_time").alias("hour"), service_of().alias("service"),
                           F.struct("event_time", "log_file", "byte_offset").alias("at"))
    following = F.lead("service").over(Window.partitionBy("order_id", "hour").orderBy("at"))
    within = (rows.withColumn("to_service", following).where(F.col("to_service") != F.col("service"))
              .select("order_id", F.col("service").alias("from_service"), "to_service"))
    hours = rows.groupBy("order_id", "hour").agg(F.min_by("service", "at").alias("first"), F.max_by("service", "at").alias("last"))
    following = F.lead("first", 1, TRAIL_END).over(Window.partitionBy("order_id").orderBy("hour"))
    between = (hours.select("order_id", F.col("last").alias("from_service"), following.alias("to_service"))
               .where(F.col("to_service") != F.col("from_service")))
    per_order = within.unionByName(between).groupBy("from_service", "to_service", "order_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_order.groupBy("from_service", "to_service")
            .agg(F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_orders")))


# "OD", ten digits and maybe the number of a sub-order.  Possessive, so that an id is never cut short to make it fit.
ORDER_ID_PATTERN = "(?<![A-Za-z0-9])OD[0-9]{10}(?:-[0-9]++)?+(?![A-Za-z0-9])"


def unlisted_orders(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """``order_id, n_lines, last_received`` of each order id that ``lines`` name and no wanted key occurs in.

    Rows are counted per id first, so only distinct ids are compared with the list."""
    named = F.array_distinct(F.regexp_extract_all("line", F.lit(ORDER_ID_PATTERN), 0))
    ids = (lines.select(F.explode(named).alias("named_id"), "received_at").groupBy("named_id")
           .agg(F.count(F.lit(1)).alias("n_lines"), F.max("received_at").alias("last_received")))
    compared = first_contained(ids, "named_id", keys, "order_id", "key_pos", keep_unmatched=True,
                               carry=["named_id", "n_lines", "last_received"], row_id="named_id")
    return compared.where(F.col("order_id").isNull()).select(F.col("named_id").alias("order_id"), "n_lines", "last_received")
