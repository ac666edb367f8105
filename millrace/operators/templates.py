"""Message templates learnt from raw log lines.

A template is the message with its variable parts masked: the leading event time, level and
thread are cut off, and every run that holds a digit (ids, amounts, counters, trace ids, order
ids) becomes ``<*>``.  Lines sharing a template are instances of one log statement, so failures
can be grouped by template instead of by hand-written phrases.  Everything runs as generated
column expressions and one partially aggregated group-by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import tokens

# Event time, level and thread at the start of a line: ``2026-03-20 04:33:48.815 ERROR [t-1] ``.
HEADER_PATTERN = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}[ \\t]+[A-Za-z]+[ \\t]+"
    "(\\[[^\\]]*\\][ \\t]*)?"
)
PLACEHOLDER = "<*>"
# A variable part: an optional run of ASCII letters followed by a digit and then any letters,
# digits or id punctuation, as in ``OD0000000346``, ``21e2415e``, ``25428.42`` or ``E007``.
VARIABLE_PATTERN = "[A-Za-z]*[0-9][A-Za-z0-9._:-]*"


def template_of(line: Column | str) -> Column:
    """The template of one line: header removed, variable parts masked, single spaces.

    Masking works inside tokens, so ``order=OD12`` becomes ``order=<*>`` and a message glued to
    an id, such as ``订单OD12状态异常``, keeps its words: ``订单<*>状态异常``.
    """
    col = F.col(line) if isinstance(line, str) else line
    message = F.regexp_replace(col, HEADER_PATTERN, "")
    masked = F.regexp_replace(message, VARIABLE_PATTERN, PLACEHOLDER)
    return F.array_join(tokens(masked), " ")


def line_templates(lines: DataFrame, line_col: str = "line", file_col: str = "log_file") -> DataFrame:
    """``template, n_lines, n_files, example``: every template with its usage.

    ``example`` is the smallest line with that template, so the result is deterministic.
    """
    return (lines.select(template_of(line_col).alias("template"), file_col, line_col)
            .groupBy("template")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct(file_col).alias("n_files"),
                 F.min(line_col).alias("example")))
