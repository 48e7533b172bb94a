"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime
import decimal
import math

import duckdb

RAW_TABLES = ("title_basics", "name_basics", "title_crew", "title_episode", "title_principals", "title_ratings",
              "title_akas", "rating_feed", "landing_lines")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows):
    return [tuple(_norm(x) for x in r) for r in rows]


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def same_rows(left, right) -> tuple[bool, str]:
    a, b = sorted(normalise(left), key=repr), sorted(normalise(right), key=repr)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    return False, f"{len(a)} vs {len(b)} rows; only left: {list(sa - sb)[:3]}; only right: {list(sb - sa)[:3]}"
