"""Keep the daily sales table current as snapshots arrive, however late.

Snapshots arrive as files in upload order and are read with Structured
Streaming. There is no watermark: a watermark would drop backfilled or late
captures, and no state store is needed. Each micro-batch

1. writes its rows into the stream's copy of the fact, partitioned by
   (captured_date, batch_id) with dynamic partition overwrite, so a replayed
   batch replaces exactly its own rows;
2. collects the capture days it touched (a list bounded by the days of the
   span) and recomputes the daily rows of those days from everything stored,
   reading only those day partitions;
3. overwrites just those day partitions of the daily table.

The result after the stream drains equals the batch daily-sales job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.columns import utc_date
from salesloom.operators import snapshots as snap
from salesloom.schemas import SNAPSHOTS


class DailyRefresh:
    """``foreachBatch`` handler that maintains a day-partitioned daily table."""

    def __init__(self, spark: SparkSession, fact_path: str, daily_path: str):
        self.spark = spark
        self.fact_path = fact_path
        self.daily_path = daily_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*SNAPSHOTS.columns).withColumn("captured_date",
                                                            utc_date("captured_at"))
        (rows.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("captured_date", "batch_id").parquet(self.fact_path))
        days = [r[0] for r in rows.select("captured_date").distinct().collect()]
        if not days:
            return
        stored = (self.spark.read.parquet(self.fact_path)
                  .filter(F.col("captured_date").isin(days))
                  .select(*SNAPSHOTS.columns))
        daily = snap.daily_sales(stored)
        (daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("captured_date").parquet(self.daily_path))


def run_daily_refresh(spark: SparkSession, landing_path: str, work_path: str,
                      files_per_batch: int = 1) -> DataFrame:
    """Drain the snapshot files under ``landing_path``; return the daily table.

    Progress is checkpointed under ``work_path``; rerunning after a stop
    resumes from the last committed batch and gives the same final table.
    """
    fact_path = f"{work_path}/fact"
    daily_path = f"{work_path}/daily"
    stream = (spark.readStream.schema(SNAPSHOTS.schema)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_path))
    query = (stream.writeStream
             .foreachBatch(DailyRefresh(spark, fact_path, daily_path))
             .option("checkpointLocation", f"{work_path}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_daily(spark, daily_path)


def read_daily(spark: SparkSession, daily_path: str) -> DataFrame:
    return spark.read.parquet(daily_path).select(
        "course_id", "captured_date", "price", "sold_num", "revenue")
