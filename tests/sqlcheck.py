"""DuckDB views over the test tables, and order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), places)
    return v


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in res.fetchall()]


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_same(got, want, label=""):
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    if g == w:
        return
    gs, ws = set(map(repr, g)), set(map(repr, w))
    only_g = [x for x in g if repr(x) not in ws][:5]
    only_w = [x for x in w if repr(x) not in gs][:5]
    raise AssertionError(f"{label}: {len(g)} rows vs {len(w)} expected\nonly spark: {only_g}\nonly duckdb: {only_w}")


TABLES = ["lead_inbox", "lead_scores", "hotel_requests", "audience_requests", "model_replies", "companies", "contacts",
          "crm_interactions", "crawled_pages", "social_posts", "hotels", "hotel_reviews", "hotel_activity", "run_replies"]


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con
