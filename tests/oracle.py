"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

import math
import os

import duckdb

RAW_TABLES = [
    "access_log", "user_profiles", "ip_regions", "post_rows", "articles", "stop_words",
    "follow_edges", "view_messages", "movie_catalog", "movie_ratings", "record_ids",
]


def duck(table_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(table_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def rows_of_spark(df, places=6):
    return sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql, places=6):
    return sorted((tuple(_norm(v, places) for v in r) for r in con.sql(sql).fetchall()), key=_key)


def assert_same_rows(df, con, sql, places=6):
    got = rows_of_spark(df, places)
    want = rows_of_sql(con, sql, places)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
