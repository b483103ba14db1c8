"""The firm-year roll-up maintained while register rows stream in.

The roll-up is a streaming aggregation in update mode: Spark keeps one aggregation buffer per
``(inn, year)`` in the state store and, each micro-batch, emits the firm-years whose buffers
changed, late rows for old months included. ``foreachBatch`` merges those rows into a Parquet table
partitioned by year, rewriting only the touched years. A replayed micro-batch emits the same rows
and the merge replaces keys, so a restart neither loses nor double-counts rows. Each batch's
merge is staged under ``_staging/batch-<id>`` beside the checkpoint and reused if a replay finds
it complete; it is deleted when a later batch of the same run begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmpanel.operators.panel import firm_year
from firmpanel.plans.writes import merge_by_keys, remove_stage
from firmpanel.schemas import FIRM_YEAR_COLUMNS, SNAPSHOT_WIDE

KEYS = ["inn", "year"]


def snapshot_stream_from_folder(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                                files_per_trigger: int | None = None) -> DataFrame:
    """Register rows landing as Parquet files in ``folder``, as a stream."""
    reader = spark.readStream.schema(SNAPSHOT_WIDE).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def start_firm_year_stream(spark: SparkSession, snapshots: DataFrame, root: str, available_now: bool = True,
                           processing_time: str | None = None):
    """Run the streaming roll-up of ``snapshots`` into ``{root}/firm_year``; returns the query."""
    root = root.rstrip("/")
    table, staging = f"{root}/firm_year", f"{root}/_staging"

    staged: list[str] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        stage = f"{staging}/batch-{batch_id}"
        # A new batch starts only after the one before has been committed, so no replay needs its stage.
        while staged and staged[0] != stage:
            remove_stage(batch.sparkSession, staged.pop(0))
        if merge_by_keys(batch.sparkSession, table, batch, KEYS, "year", stage):
            staged.append(stage)

    writer = (firm_year(snapshots).writeStream.outputMode("update")
              .option("checkpointLocation", f"{root}/_checkpoints/firm_year").foreachBatch(merge))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_firm_year_table(spark: SparkSession, root: str) -> DataFrame:
    """The firm-year table maintained by the stream."""
    return spark.read.parquet(f"{root.rstrip('/')}/firm_year").select(*FIRM_YEAR_COLUMNS)
