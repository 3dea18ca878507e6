"""Column expressions used by the cleaning and feature jobs (all JVM built-ins)."""

from shopspark.functions.nulls import fill_constant, fill_from_column, nan_to_null
from shopspark.functions.text import title_case, upper_case
from shopspark.functions.times import add_micros, parse_timestamp, to_micros, whole_days

__all__ = [
    "add_micros",
    "fill_constant",
    "fill_from_column",
    "nan_to_null",
    "parse_timestamp",
    "title_case",
    "to_micros",
    "upper_case",
    "whole_days",
]
