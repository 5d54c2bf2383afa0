"""Running reference SQL in DuckDB and comparing it with Spark results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

SOURCE_TABLES = (
    "charges_a", "charges_b", "charge_details_b", "ledger", "loan_snapshots", "loans", "loan_referential",
    "merchants", "adjudications", "portfolio_snapshots", "payment_plans",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for table in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 2)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def diff(spark_rows, ref_rows, digits: int = 9) -> str:
    """Empty when both multisets of rows agree; otherwise a short description."""
    a, b = normalized(spark_rows, digits), normalized(ref_rows, digits)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    lines = [f"spark rows {sum(a.values())}, reference rows {sum(b.values())}"]
    lines += [f"  spark only: {r}" for r in list(only_a)[:5]]
    lines += [f"  reference only: {r}" for r in list(only_b)[:5]]
    return "\n".join(lines)
