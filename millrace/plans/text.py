"""Token queries over the application logs (``log_lines``), and the word-count job.

Each query function takes a session and the folder holding the tables.  The ``*_SQL`` constants
state the same results in DuckDB SQL over views named after the tables; tests compare them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import text as ops
from millrace.operators.templates import line_templates
from millrace.sinks.text import write_kv_text
from millrace.sources.files import read_text_lines
from millrace.sources.tables import read_table, spread_rows


def _log_lines(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return spread_rows(read_table(spark, tables_dir, "log_lines").select(*cols))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each whitespace-delimited token occurs across all log lines."""
    return ops.word_count(_log_lines(spark, tables_dir, "line"))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent tokens, ranked by count, ties by token."""
    return ops.top_words(_log_lines(spark, tables_dir, "line"), 100)


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per log file."""
    return ops.word_count_by_key(_log_lines(spark, tables_dir, "log_file", "line"), "log_file")


def word_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inverted index: for each token, the sorted log files containing it."""
    return ops.word_file_index(_log_lines(spark, tables_dir, "log_file", "line"), "log_file")


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tokens in the logs."""
    return ops.approx_distinct_words(_log_lines(spark, tables_dir, "line"))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens making up at least one percent of all tokens, with their counts."""
    return ops.frequent_words(_log_lines(spark, tables_dir, "line"), 100)


def log_line_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message templates learnt from the log lines, with how many lines and files use each."""
    return line_templates(_log_lines(spark, tables_dir, "log_file", "line"))


def word_count_job(spark: SparkSession, inputs: str | Sequence[str], output: str,
                   mode: str = "errorifexists") -> None:
    """The word-count job over text folders: reads every input as one bag of lines and writes
    ``word<TAB>n`` lines ascending by word.  ``mode="overwrite"`` lets Spark replace an existing
    ``output``; an output that holds or lies inside an input is always refused."""
    paths = [inputs] if isinstance(inputs, str) else list(inputs)
    counts = ops.word_count(read_text_lines(spark, paths))
    write_kv_text(counts, "word", F.col("n"), output, mode=mode, inputs=paths)


_TOKENS_SQL = "SELECT unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM log_lines"

WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM ({_TOKENS_SQL}) t
GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({WORD_COUNT_SQL}) c
ORDER BY n DESC, word
LIMIT 100
"""

WORD_COUNT_BY_FILE_SQL = """
SELECT log_file, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT log_file, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word
      FROM log_lines) t
GROUP BY log_file, word
"""

WORD_FILE_INDEX_SQL = """
SELECT word, list_sort(list(DISTINCT log_file)) AS files,
       CAST(count(DISTINCT log_file) AS BIGINT) AS n_files
FROM (SELECT log_file, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word
      FROM log_lines) t
GROUP BY word
"""
