"""Column expressions shared by the loads and reports (all JVM-side built-ins)."""

from strata.functions.parsing import parse_money, parse_time, strip_white
from strata.functions.text import clean_city, declared_length, trim_spaces
from strata.functions.decimals import money_sum, truncated_ratio
from strata.functions.runlog import elapsed_seconds, run_summary

__all__ = [
    "parse_money",
    "parse_time",
    "strip_white",
    "clean_city",
    "declared_length",
    "trim_spaces",
    "money_sum",
    "truncated_ratio",
    "elapsed_seconds",
    "run_summary",
]
