"""Partitioned Parquet writes shared by the jobs."""

from __future__ import annotations

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F


def write_partitions(df: DataFrame, path: str, partition_by: list[str], rebalance: bool = True) -> None:
    """Write ``df`` under ``path``, replacing only the partitions ``df`` has rows for.

    Dynamic partition overwrite leaves every other partition, and a target with no new rows,
    untouched; re-running the same job gives the same dataset. The ``rebalance`` hint lets adaptive
    execution gather each output partition's rows into a few tasks of the advisory size (splitting
    a large partition, merging small ones), so each folder gets a few well-sized files rather than
    one file per upstream task. Without adaptive execution the hint would become a plain hash
    repartition that puts each output partition in one task, so it is applied only when adaptive
    execution is on.
    """
    adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
    out = df.hint("rebalance", *partition_by) if rebalance and adaptive else df
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _partition_files(spark: SparkSession, path: str, depth: int) -> dict[tuple[str, ...], frozenset[str]]:
    """File names of each partition folder ``depth`` levels below ``path``, listed without a job."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = {(): root} if fs.exists(root) else {}
    for _ in range(depth):
        below = [(names, st.getPath()) for names, folder in folders.items() for st in fs.listStatus(folder) if st.isDirectory()]
        folders = {(*names, sub.getName()): sub for names, sub in below if "=" in sub.getName()}
    return {names: frozenset(st.getPath().getName() for st in fs.listStatus(folder)) for names, folder in folders.items()}


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Paths of the folders directly below ``path`` that hold data, in text order, listed without a job."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    return sorted(st.getPath().toString() for st in found if st.isDirectory() and not st.getPath().getName().startswith(("_", ".")))


def replace_owned(df: DataFrame, path: str, partition_by: list[str], owner: str,
                  owned: Collection | None = None, whole: bool = False) -> None:
    """``write_partitions``, after which ``df`` is all that its owners have under ``path``.

    ``owner`` is the partition column that says whose data a partition holds, such as the year or the source
    of a delivery. Partitions of the values in ``owned`` (default: those ``df`` has rows for) that got no new
    rows are overwritten with none; other owners' partitions stay, unless ``df`` is the ``whole`` dataset. A
    stopped run can be repeated.
    """
    spark, level = df.sparkSession, partition_by.index(owner)
    before = _partition_files(spark, path, len(partition_by))
    write_partitions(df, path, partition_by)
    if not before:
        return
    after = _partition_files(spark, path, len(partition_by))

    def value(names: tuple[str, ...]) -> str:
        return unquote(names[level].split("=", 1)[1])

    if whole:
        mine = {value(n) for n in before}
    else:
        mine = {value(n) for n, files in after.items() if before.get(n) != files} if owned is None else {str(v) for v in owned}
    # Only a folder that was emptied before has its own success marker.
    stale = [n for n, files in before.items() if after.get(n) == files and value(n) in mine and "_SUCCESS" not in files]
    for names in stale:
        df.limit(0).drop(*partition_by).write.mode("overwrite").parquet("/".join([path.rstrip("/"), *names]))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (checked through Hadoop, so any scheme works)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the ``column=value`` sub-folders of ``path``, listed without running a job."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    return [st.getPath().getName()[len(prefix):] for st in fs.listStatus(hpath)
            if st.isDirectory() and st.getPath().getName().startswith(prefix)]


def remove_stage(spark: SparkSession, stage: str) -> None:
    """Delete a stage folder that ``merge_by_keys`` wrote for this run and that no replay can need."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(stage)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def merge_by_keys(spark: SparkSession, table: str, updates: DataFrame, keys: list[str],
                  partition_col: str, stage: str, touched: DataFrame | None = None,
                  parts: list | None = None) -> bool:
    """Replace the rows of ``table`` whose ``keys`` appear in ``touched`` with ``updates``.

    ``touched`` (default: the keys of ``updates``) may name keys that have no update; their rows are
    removed. Only partitions holding a touched key are rewritten. Spark cannot overwrite files it
    is reading, so the new content of those partitions is first written to ``stage`` and then
    replaces the partitions by dynamic overwrite. ``stage`` should be fixed per logical batch: a
    completed stage left by an interrupted run is reused as it is, so a replayed merge rewrites
    the same content instead of recomputing it from a half-replaced table. ``parts`` lists the
    touched partition values when the caller knows them; otherwise they are collected (one value
    per partition, a small list). Returns whether this call wrote the stage.
    """
    fresh = not path_exists(spark, f"{stage}/_SUCCESS")
    if fresh:
        touched = touched if touched is not None else updates.select(*keys)
        touched = touched.select(*keys).distinct()
        if parts is None:
            parts = [r[0] for r in touched.select(partition_col).distinct().collect()]
        if not parts:
            return False
        if path_exists(spark, table):
            current = spark.read.parquet(table).where(F.col(partition_col).isin(parts))
            kept = current.join(touched, keys, "left_anti")
            content = kept.unionByName(updates.select(*current.columns))
        else:
            content = updates
        content.write.mode("overwrite").partitionBy(partition_col).parquet(stage)
    staged = spark.read.parquet(stage)
    columns = spark.read.parquet(table).columns if path_exists(spark, table) else staged.columns
    write_partitions(staged.select(*columns), table, [partition_col], rebalance=False)
    return fresh
