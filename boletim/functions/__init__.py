"""Column expressions shared by the jobs; all run JVM-side except ``nfc_trim``."""

from boletim.functions.dates import report_date, utc_day, week_start
from boletim.functions.rates import bounded_decimal, exact_rate, scaled_ratio
from boletim.functions.json import json_columns, json_row
from boletim.functions.text import nfc_trim

__all__ = [
    "report_date", "utc_day", "week_start", "bounded_decimal", "exact_rate",
    "scaled_ratio", "json_columns", "json_row", "nfc_trim",
]
