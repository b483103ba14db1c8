"""Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None,
               all_columns: bool = False) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet``; with ``schema``, absent columns read as null.

    ``all_columns`` is for files whose columns differ, such as register years: the table has the columns of
    all files, null where a file lacks one. Spark then reads every file's footer first.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("mergeSchema", all_columns)
    return reader.parquet(os.path.join(data_dir, f"{name}.parquet"))


def read_declared(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                  year: int | None = None) -> DataFrame:
    """``name`` under a declared schema, its columns in declared order, optionally for one year.

    Declared columns the files lack read as null; other file columns are not returned. The year
    filter reaches the Parquet reader.
    """
    df = read_table(spark, data_dir, name, schema).select(*schema.fieldNames())
    return df.where(df["year"] == int(year)) if year is not None else df


def files_of_table(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """The folder that a stream of the table ``name`` watches, and the pattern of its file names.

    A table is one file in ``data_dir`` or a folder of files there; a stream can only watch a folder.
    """
    path = os.path.join(data_dir, f"{name}.parquet")
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath)
    return (path, "*") if status.isDirectory() else (data_dir, f"{name}.parquet")
