"""Order-free comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime
import decimal
import functools
import math
import tempfile
from collections import Counter

import duckdb
from pyspark.sql import SparkSession

from churnwise.plans import jobs

TABLES = ("sub_txn", "ledger_fixes", "plan_catalog")


@functools.cache
def stored_views(data_dir: str) -> dict[str, str]:
    """Clean ledger and customer summary of a folder, stored for statements that start there;
    the rules that make them are tested on hand-worked rows."""
    spark, folder = SparkSession.getActiveSession(), tempfile.mkdtemp(prefix="views-")
    jobs.clean_ledger(spark, data_dir).write.parquet(f"{folder}/clean")
    jobs.customer_summary(spark, data_dir).write.parquet(f"{folder}/summary")
    return {name: f"{folder}/{name}/*.parquet" for name in ("clean", "summary")}


def run_reference(data_dir: str, sql: str):
    con = duckdb.connect()
    for name, files in stored_views(data_dir).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, float):
        return None if math.isnan(v) else repr(round(v, 6))
    if isinstance(v, decimal.Decimal):
        return repr(round(float(v), 6))
    if isinstance(v, int):
        return repr(round(float(v), 6))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return str(v)


def spark_rows(df):
    cols = df.columns
    out = []
    for r in df.collect():
        vals = []
        for c in cols:
            v = r[c]
            if isinstance(v, datetime.datetime) and v.tzinfo is None:
                # Spark returns session-local naive timestamps; compare in UTC.
                v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
            vals.append(v)
        out.append(vals)
    return cols, out


def same_rows(df, data_dir: str, sql: str) -> tuple[bool, str]:
    cols, got = spark_rows(df)
    ref_cols, ref = run_reference(data_dir, sql)
    if cols != ref_cols:
        return False, f"columns differ: {cols} vs {ref_cols}"
    a = Counter(tuple(norm(v) for v in r) for r in got)
    b = Counter(tuple(norm(v) for v in r) for r in ref)
    if a == b:
        return True, ""
    return False, f"only spark: {list((a - b).items())[:5]} only reference: {list((b - a).items())[:5]}"
