"""Fetching pages into a snapshot table, as a Spark job over a URL table.

Fetching has side effects and task retries repeat requests, so fetched pages
are written as snapshot rows first and parsed later from the stored table.
The transport is a function url -> (status, html, error) passed in by the
caller; concurrency is bounded by the number of partitions, one request at a
time per task.
"""

from __future__ import annotations

import sys
import urllib.error
import urllib.request
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Transport = Callable[[str], tuple]


def http_transport(timeout: float = 20.0, user_agent: str = "casafeed") -> Transport:
    """A transport over HTTP with a timeout; errors become a NULL status and the error text."""

    def get(url: str):
        request = urllib.request.Request(url, headers={"User-Agent": user_agent})
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as e:
            return e.code, None, str(e)
        except Exception as e:
            return None, None, f"{type(e).__name__}: {e}"

    return get


FETCH_FIELDS = [
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("html", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
]


#: Pages that a task holds before it hands them on.
GROUP = 16


def fetch_snapshots(urls: DataFrame, transport: Transport, partitions: int, url_col: str = "url") -> DataFrame:
    """Every row of urls with fetched_at, status, html and error of one request.

    The rows are spread round-robin over `partitions` tasks, which bounds how
    many requests run at once. Write the result before parsing it.
    """
    import datetime as dt

    out_schema = T.StructType(list(urls.schema.fields) + FETCH_FIELDS)
    names = urls.columns

    def run(batches):
        for batch in (part.slice(i, GROUP) for part in batches for i in range(0, part.num_rows, GROUP)):
            targets = batch.column(url_col).to_pylist()
            stamps, statuses, bodies, errors = [], [], [], []
            for url in targets:
                status, html, error = transport(url)
                stamps.append(dt.datetime.now(dt.timezone.utc))
                statuses.append(status)
                bodies.append(html)
                errors.append(error)
            cols = [batch.column(n) for n in names] + [
                pa.array(stamps, type=pa.timestamp("us", tz="UTC")),
                pa.array(statuses, type=pa.int32()),
                pa.array(bodies, type=pa.string()),
                pa.array(errors, type=pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(cols, names=names + [f.name for f in FETCH_FIELDS])

    return urls.repartition(partitions).mapInArrow(run, out_schema)


# Ship this module to Python workers with the functions that use it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
