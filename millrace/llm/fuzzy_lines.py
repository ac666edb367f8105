"""Removing lines that repeat, or nearly repeat, lines seen before anywhere in a corpus.

Lines are compared by their character shingles, one from every character on.  MinHash signatures bring lines together
that share a band of values; the shingle sets of such lines are compared exactly; lines that are similar enough are
linked, and of each connected group only the first line stays.

Signatures of long lines are taken from the shingles at the starts of their words, which are longer and so much rarer.  A line
of few different words, such as a web address or a text written without spaces, is signed by the shingles at all its characters.
Lines in between are signed both ways, so that similar lines always have a kind of signature in common.

Every line is first compared with the likeliest of its bands' pivots, one line of each band; then, where a band still holds lines
of different groups, with the likeliest in a random sample of the band.  Similar lines are nearly all in one group by then, however many
there are, and only lines that are still in different groups are compared with each other.
Before texts are fetched, sketches of the shingle sets rule out most lines that aren't similar, and never one that is.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.text_sql import WORD, let
from millrace.operators.components import component_roots
from millrace.session import scratch_path

#: Rows per band and number of bands: lines of similarity 0.8 share a band with probability 0.997, of 0.85 with 0.9998, of 0.1
#: with 0.001.
BAND_ROWS, BANDS = 4, 11
#: Lines of up to ``FEW_WORDS[1]`` different words are signed by all characters, those of ``FEW_WORDS[0]`` and more by words.
FEW_WORDS = 12, 20
#: A sketch has so many numbers of 64 bits.
SKETCH_PARTS = 16
#: Lines in each random sample of a crowded band.
SAMPLE_ROWS = 64
SHINGLES, WORD_STARTS = r"(?s)(?=(.{5}))", r"(?s)(?=(.{8}))[^ ]+"


def normal_text(line: Column) -> Column:
    """Lower case, with one space for each run of white space and none at the ends."""
    uneven = line.contains("  ")
    for space in "\t\x0B\f\r":
        uneven |= line.contains(space)
    return F.trim(F.lower(F.when(uneven, F.regexp_replace(line, r"\s{2,}|[\t\x0B\f\r]", " ")).otherwise(line)))


def corpus_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text_hash, place, line, check, text`` for each line with a word; ``text`` is normalised, ``line`` and ``check`` are its hashes."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n", -1)).alias("place", "text"))
            .where(F.col("text").rlike(WORD)).withColumn("text", normal_text(F.col("text")))
            .select("id", "text_hash", "place", F.xxhash64("text").alias("line"), F.hash("text").alias("check"), "text"))


def shingles(text: Column) -> Column:
    """The 5 characters from each place of a text on; a shorter text is one shingle."""
    return F.when(F.char_length(text) < 5, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(SHINGLES), F.lit(1)))


def signed_lines(lines: DataFrame) -> DataFrame:
    """``line, bands`` of each line: one number for each band of its signature.

    Lines that are signed both ways have two rows.
    """
    made = random.Random(11)
    orders = [made.randrange(-1 << 31, 1 << 31) for _ in range(BANDS * BAND_ROWS)]
    words = F.regexp_extract_all("text", F.lit(WORD_STARTS), F.lit(1))
    sets = let(F.array_distinct(words), lambda own: F.array(F.when(F.size(own) <= FEW_WORDS[1], shingles(F.col("text"))),
                                                            F.when(F.size(own) >= FEW_WORDS[0], own)))
    # All rows of a line are in one partition before its text is cut up, so the many values of a signature aren't shuffled.
    texts = lines.select("line", "text").repartition("line").distinct()
    hashes = (texts.select("line", F.posexplode(sets).alias("kind", "shingles")).select("line", "kind", F.explode("shingles").alias("shingle"))
              .select("line", "kind", *(F.hash("shingle", F.lit(k)).alias(f"h{k}") for k in range(BAND_ROWS))))
    values = [F.min(F.col(f"h{k % BAND_ROWS}").bitwiseXOR(F.lit(order))).alias(f"v{k}") for k, order in enumerate(orders)]
    bands = [F.xxhash64("kind", F.lit(k), *(f"v{k * BAND_ROWS + i}" for i in range(BAND_ROWS))) for k in range(BANDS)]
    return hashes.groupBy("line", "kind").agg(*values).select("line", F.array(*bands).alias("bands"))


def line_bands(signed: DataFrame) -> DataFrame:
    """``band, line`` for each band of each line."""
    return signed.select(F.explode("bands").alias("band"), "line")


def crowded_lines(signed: DataFrame) -> DataFrame:
    """``band, line, pivot, crowd`` of all lines that share a band: its smallest line, and how many it has."""
    bands = line_bands(signed).repartition("band")
    crowds = bands.groupBy("band").agg(F.min("line").alias("pivot"), F.count("*").alias("crowd")).where("crowd > 1")
    return bands.join(crowds.hint("shuffle_hash"), "band")


def sketched_lines(texts: DataFrame) -> DataFrame:
    """``line, sketch`` of distinct ``line, text``: the number of different shingles, and 1,024 bits.

    A bit is the parity of the shingles that fall on it, so two sketches differ in no more bits than the sets in shingles.
    """
    spots = (texts.select("line", F.explode(F.array_distinct(shingles(F.col("text")))).alias("shingle"))
             .select("line", F.xxhash64("shingle").alias("spot")))
    part, bit = F.shiftright("spot", 6).bitwiseAND(F.lit(SKETCH_PARTS - 1)), F.expr("shiftleft(1L, cast(spot & 63 as int))")
    parts = [F.bit_xor(F.when(part == k, bit).otherwise(F.lit(0).cast("long"))).alias(f"part{k}") for k in range(SKETCH_PARTS)]
    return spots.groupBy("line").agg(F.count("*").alias("size"), *parts).select(
        "line", F.struct("size", *(f"part{k}" for k in range(SKETCH_PARTS))).alias("sketch"))


def least_difference(a: str, b: str) -> Column:
    """A lower bound, from two sketches, of the shingles in one set only, as a share of both sets' sizes."""
    bits = sum((F.bit_count(F.col(f"{a}.part{k}").bitwiseXOR(F.col(f"{b}.part{k}"))) for k in range(SKETCH_PARTS)), F.lit(0))
    return bits / (F.col(f"{a}.size") + F.col(f"{b}.size"))


def most_difference(similarity: float) -> float:
    """The largest such share that sets of this Jaccard similarity can have."""
    return (1 - similarity) / (1 + similarity) + 1e-9


def likeliest_pairs(crowded: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """``u, v``: each line ``v`` with the likeliest of its bands' pivots, if it may be similar to any."""
    pairs = crowded.where("line != pivot").select(F.col("pivot").alias("u"), F.col("line").alias("v")).distinct()
    return (pairs.join(sketches.toDF("u", "a"), "u").join(sketches.toDF("v", "b"), "v")
            .select("u", "v", least_difference("a", "b").alias("apart")).where(F.col("apart") <= most_difference(similarity))
            .groupBy("v").agg(F.min(F.struct("apart", "u")).alias("best")).select("best.u", "v"))


def lines_apart(crowded: DataFrame, roots: DataFrame) -> DataFrame:
    """``band, line, crowd, root`` of the bands that hold lines of different groups."""
    grouped = (crowded.select("band", "line", "crowd").join(roots, F.col("line") == F.col("node"), "left")
               .select("band", "line", "crowd", F.coalesce("root", "line").alias("root")))
    apart = grouped.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most").select("band")
    return grouped.join(apart, "band", "left_semi")


def likeliest_pairs_in_samples(apart: DataFrame, sketches: DataFrame, similarity: float, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``u, v``: each line ``v`` with the likeliest line of another group, if any may be similar, from ``lines_apart``.

    The lines of a band are dealt at random to cells of about ``rows`` lines, and only those of one cell are compared.
    """
    cell = F.pmod(F.xxhash64("line", "band"), F.ceil(F.col("crowd") / rows))
    cells = apart.join(sketches, "line").select(F.xxhash64("band", cell).alias("cell"), "line", "sketch", "root")
    a, b = cells.toDF("cell", "u", "a", "a_root"), cells.toDF("cell", "v", "b", "b_root")
    near = (F.col("u") < F.col("v")) & (F.col("a_root") != F.col("b_root")) & (least_difference("a", "b") <= most_difference(similarity))
    return (a.join(b, (a["cell"] == b["cell"]) & near).groupBy("v")
            .agg(F.min(F.struct(least_difference("a", "b").alias("apart"), "u")).alias("best")).select("best.u", "v"))


def likely_pairs_between_groups(apart: DataFrame, sketches: DataFrame, similarity: float, part_rows: int = 2_000) -> DataFrame:
    """Pairs ``u, v`` of lines that share a band but not a ``root`` and may be similar, from ``lines_apart``.

    The lines of a crowded band are dealt to parts, and each two parts are compared by themselves.
    """
    parts = F.ceil(F.col("crowd") / part_rows).cast("int")
    cells = (apart.join(sketches, "line").withColumn("own", F.pmod(F.xxhash64("line"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .select(F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "line", "sketch", "root"))
    a, b = cells.toDF("cell", "u", "a", "a_root"), cells.toDF("cell", "v", "b", "b_root")
    near = (F.col("u") < F.col("v")) & (F.col("a_root") != F.col("b_root")) & (least_difference("a", "b") <= most_difference(similarity))
    return a.join(b, (a["cell"] == b["cell"]) & near).select("u", "v").distinct()


def alike(a: Column, b: Column, similarity: float) -> Column:
    """Whether two texts' sets of shingles have at least this Jaccard similarity."""
    sets = F.struct(F.array_distinct(shingles(a)).alias("a"), F.array_distinct(shingles(b)).alias("b"))
    return let(sets, lambda own: let(F.size(F.array_intersect(own["a"], own["b"])),
                                     lambda both: both >= similarity * (F.size(own["a"]) + F.size(own["b"]) - both)))


def similar_pairs(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Those of the stored ``pairs`` of lines ``u, v`` whose shingle sets have at least this Jaccard similarity."""
    wanted = pairs.select(F.explode(F.array("u", "v")).alias("line")).distinct()
    texts = lines.select("line", "text").join(wanted, "line", "left_semi").dropDuplicates(["line", "text"])
    return (pairs.join(texts.toDF("u", "a"), "u").join(texts.toDF("v", "b"), "v")
            .where(alike(F.col("a"), F.col("b"), similarity)).select("u", "v").distinct())


def stored(table: DataFrame, purpose: str) -> DataFrame:
    """The table, written below the session's checkpoint folder and read from there; smaller than a checkpoint of it.

    What was shuffled to make it is deleted once it is written, not only when Spark's driver next collects garbage.
    """
    spark, clean = table.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    path, before = scratch_path(spark, purpose), spark.conf.get(clean)
    spark.conf.set(clean, "true")
    try:
        table.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(clean, before)
    return spark.read.schema(table.schema).parquet(path)


def similar_line_roots(lines: DataFrame, similarity: float) -> DataFrame:
    """``node, root``: the groups of similar lines among stored ``corpus_lines``."""
    crowded = stored(crowded_lines(stored(signed_lines(lines), "line-signatures")), "crowded-lines")
    texts = stored(lines.select("line", "text").join(crowded.select("line").distinct(), "line", "left_semi").dropDuplicates(["line", "text"]), "line-texts")
    sketches = stored(sketched_lines(texts), "line-sketches")

    def similar(pairs: DataFrame) -> DataFrame:
        return stored(similar_pairs(stored(pairs, "likely-pairs"), texts, similarity), "similar-lines")

    def merged(roots: DataFrame, links: DataFrame) -> DataFrame:
        return component_roots(roots.select(F.col("root").alias("u"), F.col("node").alias("v")).unionByName(links))

    roots = component_roots(similar(likeliest_pairs(crowded, sketches, similarity)))
    apart = stored(lines_apart(crowded, roots), "lines-apart")
    roots = merged(roots, similar(likeliest_pairs_in_samples(apart, sketches, similarity)))
    rest = similar(likely_pairs_between_groups(stored(lines_apart(apart, roots), "lines-apart"), sketches, similarity))
    return roots if rest.isEmpty() else merged(roots, rest)


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated and near-repeated lines taken out of the text, and a column ``removed_lines`` with the
    places of those lines in the old text, counted from 0 (null where nothing was removed).

    Of each group of similar lines the first stays: that of the smallest id, then of the smallest place.  Lines without a
    word are never removed.  A null text stays null.  Rows that agree in id and text count as one document and come out
    alike.  Other columns are kept as they are; one named ``removed_lines`` is replaced.
    """
    lines = stored(corpus_lines(docs, id_col, text_col), "lines")
    roots = similar_line_roots(lines, similarity)
    held = lines.select("id", "text_hash", "place", "line", "check")
    grouped = held.join(roots, F.col("line") == F.col("node"), "left").withColumn("root", F.coalesce("root", "line"))
    spot = F.struct("id", "text_hash", "place")
    firsts = (grouped.groupBy("root").agg(F.min(F.struct("id", "text_hash", "place", "line", "check")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    is_first = spot == F.struct("first.id", "first.text_hash", "first.place")
    # Different lines may share a hash, if rarely; another one tells them apart.
    differs = (F.col("line") == F.col("first.line")) & (F.col("check") != F.col("first.check"))
    removed = stored(grouped.join(firsts, "root").where(~is_first & ~differs).groupBy("id", "text_hash")
                     .agg(F.sort_array(F.collect_set("place")).alias("removed_lines")).select(F.struct("*").alias("removed")), "removed-lines")
    if (removed.agg(F.sum(F.size("removed.removed_lines") + 6)).first()[0] or 0) <= 4_000_000:  # numbers, so 32 MB
        removed = F.broadcast(removed)
    text = F.col(text_col)
    same = text.isNotNull() & F.col(id_col).eqNullSafe(F.col("removed.id")) & (F.xxhash64(text) == F.col("removed.text_hash"))
    left = let(F.split(text, "\n", -1), lambda own: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(own) - 1), F.col("removed.removed_lines")), lambda k: own[k]), "\n"))
    return (docs.drop("removed_lines").join(removed, same, "left")
            .withColumn(text_col, F.when(F.col("removed").isNull(), text).otherwise(left))
            .withColumn("removed_lines", F.col("removed.removed_lines")).drop("removed"))

