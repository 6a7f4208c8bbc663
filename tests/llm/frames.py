"""Reading of small tables for comparisons with plain Python."""

from __future__ import annotations

import os

import duckdb


def table_rows(data_root: str, scale: str, table: str, columns: str) -> list[tuple]:
    path = os.path.join(data_root, scale, f"{table}.parquet")
    return duckdb.sql(f"SELECT {columns} FROM '{path}'").fetchall()


def by_id(frame) -> dict:
    """Rows as dictionaries by their first column."""
    return {row[0]: row.asDict(recursive=True) for row in frame.collect()}
