"""Column expressions shared by the operators; all are built-in Spark SQL functions."""

from millrace.functions.charsets import decode_text
from millrace.functions.delimited import field, split_fields
from millrace.functions.numbers import float_rule, int_rule, long_rule
from millrace.functions.text import TOKEN_SEPARATORS, tokens
from millrace.functions.weather import WeatherLayout, weather_fields

__all__ = [
    "TOKEN_SEPARATORS", "WeatherLayout", "decode_text", "field", "float_rule", "int_rule",
    "long_rule", "split_fields", "tokens", "weather_fields",
]
