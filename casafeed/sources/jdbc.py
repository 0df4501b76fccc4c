"""History kept in a warehouse table, through Spark's JDBC source and sink.

The same jobs run on a JDBC history table: read it with read_history_jdbc (or
any query with read_sql), and append with append_jdbc. Spark's connector
handles connections; reads are split on a numeric column when one is given,
and writes are batched per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casafeed.schemas import CLEAN_SCHEMA


def _reader(spark: SparkSession, url: str, properties: dict | None):
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader


def read_sql(spark: SparkSession, url: str, query: str, properties: dict | None = None) -> DataFrame:
    """Run a query in the warehouse; column names and types come from its result."""
    return _reader(spark, url, properties).option("query", query).load()


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, bounds: tuple[int, int] | None = None,
               partitions: int = 8) -> DataFrame:
    """A whole table, read in `partitions` slices of a numeric column when given."""
    reader = _reader(spark, url, properties).option("dbtable", table)
    if partition_column and bounds:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", bounds[0])
                  .option("upperBound", bounds[1]).option("numPartitions", partitions))
    return reader.load()


def table_columns(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> T.StructType:
    """The target table's columns and types, in its order, without reading rows."""
    return read_sql(spark, url, f"SELECT * FROM {table} WHERE 1 = 0", properties).schema


def read_history_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """The history table with the declared schema; ids are read as text."""
    df = read_table(spark, url, table, properties)
    lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in CLEAN_SCHEMA.fields:
        src = lower.get(f.name.lower())
        cols.append((F.col(src) if src else F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 1000, partitions: int | None = None) -> None:
    """Append rows to a warehouse table; each partition writes in batches of batch_size."""
    out = rows if partitions is None else rows.coalesce(partitions)
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()
