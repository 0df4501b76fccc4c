"""Shared test helpers: DuckDB comparison and small page tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("crawl_runs", "alert_prefs", "index_pages", "detail_pages", "listing_history", "orders")


def _norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        raise TypeError("timestamps are compared as epoch microseconds")
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=repr)


def duck_rows(folder: str, sql: str, columns: list[str], ts_columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    select = ", ".join(f"epoch_us({c}) AS {c}" if c in ts_columns else c for c in columns)
    rows = con.execute(f"SELECT {select} FROM ({sql}) q").fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    ts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)]
    got = spark_rows(df)
    want = duck_rows(folder, sql, df.columns, ts)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want


# Page markup of the site, used to build small page tables.
def index_html(items: list[str]) -> str:
    body = "".join(f'<div class="listing__item">{i}</div>' for i in items)
    return f"<html><body><div class='listing-container'>{body}</div></body></html>"


def card(href: str | None, text: str = "x") -> str:
    if href is None:
        return f'<a class="card">{text}</a>'
    return f'<a class="card" href="{href}">{text}</a>'


def detail_html(address: str, title: str, price: str, features: list[str], desc_title: str = "Luminoso",
                content: str | None = "Frente.", location: list[str] | None = None) -> str:
    parts = [
        f'<h2 class="titlebar__address">{address}</h2>',
        f'<h2 class="titlebar__title">{title}</h2>',
        f'<h3 class="section-description--title">{desc_title}</h3>',
        f'<p class="titlebar__price">{price}</p>',
    ]
    if content is not None:
        parts.append(f'<div class="section-description--content">{content}</div>')
    if location is not None:
        parts.append('<div class="location-container">' + "".join(f"<p>{p}</p>" for p in location) + "</div>")
    parts.append('<ul class="property-features">' + "".join(f"<li>{f}</li>" for f in features) + "</ul>")
    return "<html><body>" + "".join(parts) + "</body></html>"


INDEX_SCHEMA = (
    "page_fetch_id long, run_id long, search_id long, page_no int, url string, fetched_at timestamp, "
    "status int, html string, error string"
)
DETAIL_SCHEMA = (
    "fetch_id long, run_id long, search_id long, page_no int, card_pos int, url string, fetched_at timestamp, "
    "landed_at timestamp, status int, html string, error string"
)
RUNS_SCHEMA = "run_id long, started_at timestamp, trigger_kind string, first_page int, last_page int"
