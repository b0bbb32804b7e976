"""Reading the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def input_state(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Names, sizes and times of an input table's files; it changes when files land or are replaced."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{name}.parquet")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))


def spread(df: DataFrame) -> DataFrame:
    """Deal a table's rows evenly over the cluster, whatever its files and keys.

    Row groups can differ a lot in size, and one large row group is scanned by
    one task, as would be everything up to the first shuffle.  Costly work on
    single rows, such as parsing, is therefore put behind one even shuffle.
    """
    return df.hint("repartition")
