"""Helpers to compare a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = [
    "archive_files", "message_columns", "handle", "chat", "chat_handle_join", "chat_message_join", "message",
    "message_replies", "attachment", "message_attachment_join", "backup_files",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_bag(rows, cols) -> Counter:
    return Counter(tuple(norm(r[c]) if isinstance(r, dict) else norm(r[i]) for i, c in enumerate(cols)) for r in rows)


def spark_bag(df, cols) -> Counter:
    return Counter(tuple(norm(row[c]) for c in cols) for row in df.select(*cols).collect())


def bag_diff(left: Counter, right: Counter, n: int = 5) -> str:
    only_l = list((left - right).elements())[:n]
    only_r = list((right - left).elements())[:n]
    return f"only in spark ({sum((left - right).values())}): {only_l}\nonly in duckdb ({sum((right - left).values())}): {only_r}"
