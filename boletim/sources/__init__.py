"""Readers: staged panel tables, raw extract files and lines, update messages."""

from boletim.sources.tables import read_table, table_scan
from boletim.sources.csv import csv_scan, csv_infer_schema

__all__ = ["read_table", "table_scan", "csv_scan", "csv_infer_schema"]
