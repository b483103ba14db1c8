"""Jobs that read a source, transform it and write a partitioned dataset.

Every job takes its input DataFrame and its target paths as arguments. Writes replace only what
they own, such as a year or one source's deliveries, so a re-run, or a restart after a lost executor or a
stopped job, leaves the same dataset, and everything else is kept. Read-backs give the
schema explicitly, so an empty target reads as an empty table.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from firmpanel.operators import panel, presence, quality, registry, statements, support
from firmpanel.plans.writes import replace_owned, subfolders, write_partitions
from firmpanel.schemas import COHORT_COLUMNS, SNAPSHOT_COLUMNS, SNAPSHOT_CORE, SNAPSHOT_WIDE
from firmpanel.sources.archives import read_archives

INGEST_SCHEMA = T.StructType(list(SNAPSHOT_CORE.fields) + [T.StructField("source_tag", T.StringType())])
REJECTS_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()), T.StructField("member", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("error", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("source_tag", T.StringType()),
])


WIDE_INGEST_SCHEMA = T.StructType(list(SNAPSHOT_WIDE.fields) + [T.StructField("source_tag", T.StringType())])


def _ingest(spark: SparkSession, members: DataFrame, rows_path: str, rejects_path: str, schema: T.StructType,
            wide: bool) -> DataFrame:
    outcomes = registry.member_outcomes(members).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tags = [r[0] for r in outcomes.select("source_tag").distinct().collect()]
        rows = registry.accepted_rows(outcomes, wide=wide).select(*schema.fieldNames())
        replace_owned(rows, rows_path, ["year", "month", "source_tag"], "source_tag", tags)
        replace_owned(registry.rejects(outcomes), rejects_path, ["source_tag"], "source_tag", tags)
    finally:
        outcomes.unpersist()
    return spark.read.schema(schema).parquet(rows_path).select(*schema.fieldNames())


def ingest_registry(spark: SparkSession, members: DataFrame, rows_path: str, rejects_path: str) -> DataFrame:
    """Members to the typed monthly dataset and a rejects table; returns the dataset as written.

    Rows are partitioned by ``year``, ``month`` and ``source_tag``, rejects by ``source_tag``. A run replaces
    all rows and rejects of the source tags it delivers, months it no longer covers included, and no
    others; archives that share a tag must therefore be delivered in one run. Members without kept records
    write nothing. Each member is parsed once: the parsed member table is kept (memory, then disk) while
    both outputs are written.
    """
    return _ingest(spark, members, rows_path, rejects_path, INGEST_SCHEMA, wide=False)


def ingest_registry_wide(spark: SparkSession, members: DataFrame, rows_path: str, rejects_path: str) -> DataFrame:
    """``ingest_registry`` in the wide layout: region and main and secondary industry codes added.

    Region is the location child's region code, the main industry code is the main code element's
    code and the secondary codes are those of the additional code elements, in document order.
    This is the layout the firm-year roll-up reads for its region and industry modes.
    """
    return _ingest(spark, members, rows_path, rejects_path, WIDE_INGEST_SCHEMA, wide=True)


def ingest_archives(spark: SparkSession, folder: str, rows_path: str, rejects_path: str) -> DataFrame:
    """``ingest_registry`` of every ZIP archive directly in ``folder``, which may lie on any storage that Spark reads.

    A member that cannot be unpacked is rejected alone; a file that is no readable archive stops the job before
    anything is written. Later deliveries may come in a folder of their own: only the source tags of the archives found are replaced.
    """
    return ingest_registry(spark, read_archives(spark, folder), rows_path, rejects_path)


def stack_years(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Stack the yearly datasets below ``folder`` into one, written by year and month.

    Each subfolder is a dataset with columns of its own. Columns match by name; the result has those of all years, null
    where a year lacks one, first the register's own in their usual order. Columns of one name must have types that Spark
    can widen to a common one. Each year's layout is read from one of its files, so the number of files does not matter.
    """
    years = [spark.read.option("basePath", folder).parquet(path) for path in subfolders(spark, folder)]
    if not years:
        raise ValueError(f"no yearly datasets below {folder}")
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), years)
    usual = [c for c in SNAPSHOT_COLUMNS if c in rows.columns]
    rows = rows.select(*usual, *sorted(set(rows.columns) - set(usual)))
    replace_owned(rows, target, ["year", "month"], "year", whole=True)
    return spark.read.schema(rows.schema).parquet(target).select(*rows.columns)


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """The rejects table written by ``ingest_registry``."""
    return spark.read.schema(REJECTS_SCHEMA).parquet(rejects_path).select(*REJECTS_SCHEMA.fieldNames())


def strict_cast(col: str, source: T.DataType, dtype: T.DataType) -> Column:
    """``col`` cast from ``source`` to ``dtype``; a non-null value that does not convert exactly fails the job."""
    c = F.col(col)
    lost = c.isNotNull() & c.try_cast(dtype).isNull()
    if isinstance(source, T.NumericType) and isinstance(dtype, T.NumericType):
        lost |= c.isNotNull() & (c.try_cast(dtype).cast(source) != c)
    message = F.concat(F.lit(f"value of {col} does not convert to {dtype.simpleString()}: "), c.cast("string"))
    return F.when(lost, F.raise_error(message).cast(dtype)).otherwise(c.cast(dtype)).alias(col)


def _of_years(snapshots: DataFrame, years: list[int] | None) -> DataFrame:
    return snapshots if years is None else snapshots.where(F.col("year").isin([int(y) for y in years]))


def conform_snapshots(spark: SparkSession, snapshots: DataFrame, target: str, years: list[int] | None = None) -> DataFrame:
    """Keep the nine core columns with their declared types and write them by year and month.

    The target then holds what ``snapshots`` does: a year or month that is gone from it goes from the target too. With
    ``years`` only these are read and replaced.
    """
    rows = _of_years(snapshots, years)
    conformed = rows.select(*[strict_cast(f.name, rows.schema[f.name].dataType, f.dataType) for f in SNAPSHOT_CORE.fields])
    replace_owned(conformed, target, ["year", "month"], "year", years, whole=years is None)
    return spark.read.schema(SNAPSHOT_CORE).parquet(target).select(*SNAPSHOT_CORE.fieldNames())


def deduplicate_snapshots(spark: SparkSession, snapshots: DataFrame, target: str,
                          years: list[int] | None = None) -> DataFrame:
    """Write a copy of the register with one row per firm-month; returns the written years.

    The input is only read. Only the years written are replaced in the target, each as a whole.
    """
    scoped = snapshots.where(F.col("year").isin([int(y) for y in years])) if years is not None else snapshots
    clean = quality.deduplicate(scoped, ["year", "month", "inn"])
    replace_owned(clean, target, ["year", "month"], "year", years)
    out = spark.read.schema(snapshots.schema).parquet(target).select(*snapshots.columns)
    return out.where(F.col("year").isin([int(y) for y in years])) if years is not None else out


def fill_register_gaps(spark: SparkSession, snapshots: DataFrame, target: str, max_gap: int = 3) -> DataFrame:
    """The register with short gaps filled, see ``operators.presence.fill_gaps``, written by year and month.

    The input is only read, so ``target`` must be another dataset, whose last contents are replaced.
    """
    rows = presence.fill_gaps(snapshots, max_gap)
    replace_owned(rows, target, ["year", "month"], "year", whole=True)
    return spark.read.schema(rows.schema).parquet(target).select(*rows.columns)


def firm_year_panel(spark: SparkSession, snapshots: DataFrame, target: str) -> DataFrame:
    """One row per firm-month, rolled up to firm-year and written by year."""
    result = panel.firm_year_panel(snapshots)
    write_partitions(result, target, ["year"])
    return spark.read.schema(result.schema).parquet(target).select(*result.columns)


def refresh_statements(spark: SparkSession, statements_df: DataFrame, target: str,
                       years: list[int] | None = None) -> DataFrame:
    """Write the cohort of the requested years, replacing only those years; returns the target.

    A requested year with no cohort rows writes nothing and keeps its old data.
    """
    years = list(years) if years is not None else list(range(2017, 2025))
    cohort = statements.select_cohort(statements_df, years)
    write_partitions(cohort, target, ["year"])
    return spark.read.schema(cohort.schema).parquet(target).select(*COHORT_COLUMNS)


def quarantine_snapshots(spark: SparkSession, snapshots: DataFrame, valid_path: str,
                         quarantine_path: str, years: list[int] | None = None) -> DataFrame:
    """Validate rows and write passing and failing rows to separate datasets; returns both, marked.

    Each input row is then in one of the two: rows that were corrected or removed since the last run leave the dataset
    that held them. With ``years`` only these are read and replaced.
    """
    checked = quality.validate(_of_years(snapshots, years))
    for rows, path in ((checked.where("valid"), valid_path), (checked.where("NOT valid"), quarantine_path)):
        replace_owned(rows, path, ["year", "month"], "year", years, whole=years is None)
    schema = checked.schema
    return (spark.read.schema(schema).parquet(valid_path)
            .unionByName(spark.read.schema(schema).parquet(quarantine_path))
            .select(*checked.columns))


def support_panel(spark: SparkSession, snapshots: DataFrame, statements_df: DataFrame, measures: DataFrame, target: str) -> DataFrame:
    """The support study's panel, see ``operators.support``, written by year in place of the last one."""
    rows = support.support_panel(panel.firm_year(snapshots), statements_df, measures)
    replace_owned(rows, target, ["year"], "year", whole=True)
    return spark.read.schema(rows.schema).parquet(target).select(*support.PANEL_COLUMNS)


# DuckDB SQL over ``registry_snapshots``: the nine core columns as declared.
CONFORM_SNAPSHOTS_SQL = """
SELECT inn, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(inclusion_date AS DATE) AS inclusion_date,
       category, sign_new, sign_social, CAST(headcount AS DOUBLE) AS headcount, license
FROM registry_snapshots
"""
