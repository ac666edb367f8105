"""Lenient number cleaning: text that does not parse becomes 0.

Integer rule: the whole text is an optional ``+`` or ``-`` followed by ASCII digits, with no
spaces, and the value fits the type.  Float rule: after trimming characters up to U+0020 from
both ends, an ASCII decimal number with optional sign, fraction, exponent and one ``f``, ``F``,
``d`` or ``D`` suffix, or ``NaN``, or an optionally signed ``Infinity``; the value is rounded to
single precision.  Null input gives 0 as well.

``try_cast`` alone is too lenient (it trims spaces and accepts ``inf`` and ``nan``), so each
rule is guarded by a regular expression first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``\\z`` is the very end; ``$`` would also match before a final line end.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
FLOAT_PATTERN = (
    "^(NaN|[+-]?Infinity|[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)\\z"
)
# Characters U+0000 to U+0020 at either end, as removed by a Java-style trim.
_EDGE_CONTROLS = "^[\\x{0}-\\x{20}]+|[\\x{0}-\\x{20}]+$"


def _col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _integer(value: Column | str, type_name: str) -> Column:
    text = _col(value)
    parsed = F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))
    return F.coalesce(parsed, F.lit(0).cast(type_name))


def int_rule(value: Column | str) -> Column:
    """INT by the integer rule; 0 for anything else."""
    return _integer(value, "int")


def long_rule(value: Column | str) -> Column:
    """BIGINT by the integer rule; 0 for anything else."""
    return _integer(value, "bigint")


def float_rule(value: Column | str) -> Column:
    """FLOAT by the float rule; 0.0 for anything else."""
    text = F.regexp_replace(_col(value), _EDGE_CONTROLS, "")
    number = F.regexp_replace(text, "[fFdD]$", "")
    parsed = F.when(text.rlike(FLOAT_PATTERN), number.try_cast("float"))
    return F.coalesce(parsed, F.lit(0.0).cast("float"))
