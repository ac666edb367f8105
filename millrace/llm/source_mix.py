"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a share of the mix by its weight, but no more than ``most_epochs`` times its own size.  A source whose
target exceeds its size is taken whole, as often as it fits; what is left of the target is drawn by
Efraimidis and Spirakis: every document gets an exponential key scaled by its quality weight, and the documents
with the smallest keys are taken until their sizes reach the target.

The draw needs only each source's last key.  It is found in two steps: keys are added up in ranges, whose running
totals show where the target falls, and only the documents of that range are sorted.  So no task ever sorts a whole
source, and texts aren't shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.text_sql import word_count
from millrace.session import checkpoint_root


def prose_share(text: Column) -> Column:
    """A quality weight from 0.1 to 1: low where signs and markup crowd out the prose."""
    signs = F.regexp_count(text, F.lit(r"[#*$%&|<>{}\[\]\\^~_=+@!]"))
    return F.greatest(F.lit(0.1), F.lit(1.0) - 5 * F.coalesce(signs / F.greatest(F.length(text), F.lit(1)), F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_epochs: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, a row for each source.

    Sources in code point order, null last, take the ``weights`` in turn.  All sizes together are shared out by
    weight.  Where a share exceeds ``most_epochs`` times the source, the excess is shared again among the others, until
    none is above.  That ends where every source has the smaller of its limit and one common rate times its
    weight; the rate is found directly, from the sources sorted by the rate at which each reaches its limit.
    """
    n = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (n % len(weights) + 1).cast("int")))
    ranked = ranked.withColumn("most", most_epochs * F.col("source_size")).withColumn("full_at", F.col("most") / F.col("weight"))
    by_rate = Window.orderBy("full_at", F.col("source").isNull(), "source")
    rest = by_rate.rowsBetween(0, Window.unboundedFollowing)
    full = F.coalesce(F.sum("most").over(by_rate.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    everything = Window.partitionBy()
    rates = (ranked.withColumn("rate", (F.sum("source_size").over(everything) - full) / F.sum("weight").over(rest))
             .withColumn("rate", F.max(F.when(F.col("rate") <= F.col("full_at"), F.col("rate"))).over(everything)))
    return rates.select("source", "source_size", F.least("most", F.coalesce(F.col("rate") * F.col("weight"), "most")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_epochs: float = 3.0, text_col: str = "text",
                source_col: str = "source", id_col: str = "doc_id", seed: int = 17, ranges: int = 4_096) -> DataFrame:
    """``docs`` with a column ``mix``: a struct of the document's ``size`` in words, its source's ``source_size`` and
    ``target``, and ``copies``, how often the mix holds the document.

    The result is the same whenever the same rows are mixed.  Each source comes within half a document of its
    target.  A null source is a source of its own; documents without words aren't taken.  Rows that
    agree in id and text share one draw, and so are taken or left together.  A column named ``mix`` is replaced.
    ``ranges`` is the number of key ranges for each source.
    """
    checkpoint_root(docs.sparkSession)
    size, text = word_count(F.col(text_col)), F.coalesce(F.col(text_col), F.lit(""))
    # Uniform in (0, 1), from what the row holds; the key is -ln(u) / weight, kept as u ** (1 / weight), which is
    # largest where the key is smallest.
    tie = F.xxhash64(F.lit(seed), F.col(id_col), text)
    uniform = (F.shiftrightunsigned(tie, 11) + 0.5) / float(1 << 53)
    draw = F.lit(1.0) - F.pow(uniform, F.lit(1.0) / prose_share(text))
    drawn = docs.drop("mix").withColumn("mix", F.struct(size.alias("size"), draw.alias("draw"), tie.alias("tie")))
    keys = drawn.select(F.col(source_col).alias("source"), "mix.*").checkpoint()

    in_range = F.least(F.floor(F.col("draw") * ranges), F.lit(ranges - 1)).alias("range")
    totals = keys.groupBy("source", in_range).agg(F.sum("size").alias("range_size")).checkpoint()
    targets = source_targets(totals.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, most_epochs)
    targets = (targets.withColumn("epochs", F.floor(F.col("target") / F.greatest("source_size", F.lit(1))))
               .withColumn("left", F.col("target") - F.col("epochs") * F.col("source_size")))
    same_source = F.col("a.source").eqNullSafe(F.col("b.source"))
    before = F.sum("range_size").over(Window.partitionBy("source").orderBy("range")) - F.col("range_size")
    last_range = (totals.withColumn("before", before).alias("a").join(targets.alias("b"), same_source)
                  .where((F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("range_size")))
                  .select("b.*", "range", "before"))
    # In the range where the target falls: documents whose middle still lies below it are taken.
    running = F.sum("size").over(Window.partitionBy("source").orderBy("draw", "tie").rowsBetween(Window.unboundedPreceding, 0))
    last_key = (keys.select("*", in_range).alias("a").join(last_range.alias("b"), same_source & (F.col("a.range") == F.col("b.range")))
                .select("a.source", "size", "draw", "tie", "before", "left")
                .withColumn("middle", F.col("before") + running - F.col("size") / 2).where("middle <= left")
                .groupBy("source").agg(F.max(F.struct("draw", "tie")).alias("last")))
    plan = (last_range.alias("a").join(last_key.alias("b"), same_source, "left")
            .select("a.source", "source_size", "target", "epochs", F.coalesce("last", F.struct(
                (F.col("range") / ranges).alias("draw"), F.lit(-(1 << 63)).alias("tie"))).alias("last")))
    plan = plan.select(F.struct("*").alias("plan")).checkpoint()
    if plan.count() <= 100_000:  # so few sources fit every task; beyond that they are joined by a shuffle
        plan = F.broadcast(plan)
    taken = F.col("plan.epochs") + (F.struct("mix.draw", "mix.tie") <= F.col("plan.last")).cast("long")
    mix = F.struct("mix.size", F.coalesce("plan.source_size", F.lit(0)).alias("source_size"),
                   F.coalesce("plan.target", F.lit(0.0)).alias("target"),
                   F.when(F.col("mix.size") > 0, taken).otherwise(0).alias("copies"))
    return drawn.join(plan, F.col(source_col).eqNullSafe(F.col("plan.source")), "left").withColumn("mix", mix).drop("plan")
