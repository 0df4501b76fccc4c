"""Session helpers: the shared folder for checkpoints and staged tables, parallelism."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (spark.checkpoint.dir).

    A local session that names none gets a fresh folder, so later calls share it.
    On a cluster that is an error: executors would each write to their own disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="casafeed-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder, for a table this run writes."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute df once into a Parquet table in the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, survives the loss of an
    executor, and computes the plan a single time (a reliable RDD checkpoint
    of an unpersisted plan computes it twice). Readers of the staged table get
    column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core before Python parsing.

    Large inputs already arrive in many splits and are left alone, so raw pages
    are not shuffled; a small file with a single row group is spread out.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def spread_files(df: DataFrame, source: DataFrame) -> DataFrame:
    """Like spread, but also for a few large files of one row group each; source is the table that df reads.

    Spark plans many splits for such files, but a row group is read whole by
    one of them and the others stay empty. Many files are left alone.
    """
    splits, target = df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    if splits < target:
        return df.repartition(target)
    # A micro-batch of a stream does not list its files, but its rows know theirs.
    files = len(source.inputFiles()) or source.select(F.input_file_name()).distinct().count()
    return df.repartition(splits) if files < target else df
