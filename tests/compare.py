"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["bronze_pages", "fetch_responses", "feed_sections", "emotion_lexicon", "emotion_model", "labelled_texts",
          "silver_articles", "silver_content", "silver_sections", "silver_authors", "silver_tags",
          "silver_article_authors", "silver_article_tags", "pages"]


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    """Run SQL over the folder's tables, each registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        # Dates arrive as dates from Spark and as midnight timestamps from DuckDB.
        return v.date().isoformat() if v == v.normalize() else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return "|".join(sorted(str(_norm(x)) for x in v))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            try:
                missing = v is pd.NaT or (not isinstance(v, (list, tuple)) and not hasattr(v, "tolist")
                                          and pd.isna(v))
            except (TypeError, ValueError):
                missing = False
            row.append(None if missing else _norm(v))
        out.append(tuple(row))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    """Same columns and the same rows in any order (doubles to 9 decimals)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a, b = normalized_rows(got, cols), normalized_rows(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} expected"
    for x, y in zip(a, b):
        assert x == y, f"\nspark:    {x}\nexpected: {y}"
