"""Writing loads: appends to the history table, row-level quarantine, rejects.

Every write is staged first. The rows to append are usually computed from
the very table they are appended to (known ids), and Spark evaluates lazily,
so an unstaged plan run after the append would see its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from casafeed import profile
from casafeed.schemas import CLEAN_SCHEMA, NON_NEGATIVE_COLUMNS, REJECT_SCHEMA, REQUIRED_COLUMNS
from casafeed.session import materialize

PARTITION_COLUMN = "process_dt"


def for_write(rows: DataFrame, partition: str = PARTITION_COLUMN) -> DataFrame:
    """Rows laid out for a partitioned write: few, evenly sized files per date.

    The rebalance hint shuffles by the partition column and lets AQE merge
    small partitions and split a large date over several tasks.
    """
    return rows.hint("rebalance", partition)


def stage(rows: DataFrame) -> DataFrame:
    """Compute rows once into the shared checkpoint folder and read them from there."""
    return materialize(rows)


def append_rows(rows: DataFrame, path: str, partition: str = PARTITION_COLUMN) -> DataFrame:
    """Append staged rows to the Parquet table at path, partitioned by load date.

    Returns the staged rows, which stay valid after the write.
    """
    staged = stage(rows)
    for_write(staged, partition).write.mode("append").partitionBy(partition).parquet(path)
    return staged


def load_checks(limits=None) -> list[tuple[str, Column]]:
    """(reason, failed condition) of every check a row must pass to be loaded.

    A reason names the column and what it breaks: required, max_chars,
    min_value or max_value.
    """
    limits = limits or {
        "title_address": profile.TITLE_LIMIT,
        "title_desc_short": profile.TITLE_LIMIT,
        "description_content": profile.DESCRIPTION_LIMIT,
    }
    checks = [(f"{c}:required", F.col(c).isNull()) for c in REQUIRED_COLUMNS]
    checks += [(f"{c}:max_chars", F.char_length(c) > n) for c, n in limits.items()]
    checks += [(f"{c}:min_value", F.col(c) < 0) for c in NON_NEGATIVE_COLUMNS]
    return checks


def limit_checks(limits: DataFrame) -> list[tuple[str, Column]]:
    """The checks that a table of limits asks for, in the form of load_checks.

    limits holds column_name, required, max_chars, min_value and max_value. The
    strictest limit of a column holds; names that are no clean column are
    ignored, so at most one row per clean column is collected. Lengths are
    checked on text and values on numbers; NULL fails only what is required.
    """
    strictest = limits.where(F.col("column_name").isin(*CLEAN_SCHEMA.names)).groupBy("column_name").agg(
        F.max("required").alias("required"), F.min("max_chars").alias("max_chars"),
        F.max("min_value").alias("min_value"), F.min("max_value").alias("max_value"),
    )
    checks = []
    for r in strictest.collect():
        name, c = r["column_name"], F.col(r["column_name"])
        kind = CLEAN_SCHEMA[name].dataType
        if r["required"]:
            checks.append((f"{name}:required", c.isNull()))
        if r["max_chars"] is not None and isinstance(kind, T.StringType):
            checks.append((f"{name}:max_chars", F.char_length(c) > r["max_chars"]))
        if r["min_value"] is not None and isinstance(kind, T.NumericType):
            checks.append((f"{name}:min_value", c < r["min_value"]))
        if r["max_value"] is not None and isinstance(kind, T.NumericType):
            checks.append((f"{name}:max_value", c > r["max_value"]))
    return checks


def reasons(checks: list[tuple[str, Column]]) -> Column:
    """The distinct reasons of the checks that a row fails, in order; empty when it can be loaded."""
    failed = F.array(*[F.when(F.coalesce(fails, F.lit(False)), F.lit(reason)) for reason, fails in checks])
    return F.array_sort(F.array_distinct(F.array_compact(failed)))


def split_loadable(rows: DataFrame, limits=None) -> DataFrame:
    """rows plus reasons (array) and loaded (no reason)."""
    r = reasons(load_checks(limits))
    return rows.withColumn("reasons", r).withColumn("loaded", F.size("reasons") == 0)


def append_with_rejects(rows: DataFrame, path: str, rejects_path: str, limits=None,
                        partition: str = PARTITION_COLUMN) -> DataFrame:
    """Append rows that pass every check; write the others with their reasons.

    A bad row is set aside on its own and never blocks the rest. Returns
    listing_id, loaded, reasons for every input row.
    """
    checked = stage(split_loadable(rows, limits))
    for_write(checked.where("loaded").select(*rows.columns), partition).write.mode("append").partitionBy(partition).parquet(path)
    checked.where(~F.col("loaded")).write.mode("append").parquet(rejects_path)
    return checked.select("listing_id", "loaded", "reasons")


def write_rejects(rejects: DataFrame, path: str, batch: int = -1) -> None:
    """Write rejected pages and links (run_id, stage, url, reasons) to the rejects table.

    The table is partitioned by batch, the number of the load. Writing those of
    a load again replaces them, so a repeated load adds none twice.
    """
    rows = rejects.select(*[F.col(f.name).cast(f.dataType) for f in REJECT_SCHEMA.fields], F.lit(batch).alias("batch"))
    replace_partitions(rows, path, "batch")


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The rejects table, which has no file while nothing was rejected."""
    return spark.read.schema(T.StructType([*REJECT_SCHEMA.fields, T.StructField("batch", T.IntegerType())])).parquet(path)


def replace_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Write rows in place of all partitions of the table that they fall in.

    Rows are gathered by partition first; otherwise each task would write a file for every partition.
    """
    (rows.hint("rebalance", *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path))


class ColumnTypeError(ValueError):
    """Rows whose types differ from the table's, which would make the table unreadable."""


def check_types(rows: DataFrame, path: str) -> None:
    """Refuse rows whose columns have other types than the table at path, if there is one."""
    try:
        target = dict(rows.sparkSession.read.parquet(path).dtypes)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return
        raise
    wrong = [f"{name} is {kind}, not {target[name]}" for name, kind in rows.dtypes if target.get(name, kind) != kind]
    if wrong:
        raise ColumnTypeError(f"{path}: {'; '.join(wrong)}")
