"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "tagloom" / "plans" / "sql"

TABLES = [
    "shop_orders", "order_lines", "shop_users", "user_actions", "goods_reviews", "user_tag_feed",
    "action_tag_counts", "goods", "tag_dict", "action_dim", "crowds", "tag_changes",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=repr)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    from collections import Counter

    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return f"spark={len(spark_rows)} duck={len(duck_rows)} only_spark={only_spark} only_duck={only_duck}"


def same(spark_rows, duck_rows) -> bool:
    if len(spark_rows) != len(duck_rows):
        return False
    for x, y in zip(spark_rows, duck_rows):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-6, abs_tol=1e-6):
                    return False
            elif u != v:
                return False
    return True
