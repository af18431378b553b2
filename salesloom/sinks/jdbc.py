"""JDBC exchange: range-split reads and batched inserts.

Reads split a table into ranges of a numeric column; Spark adds rows below
the lower and above the upper bound to the first and last range, so with the
bounds taken from the table itself nothing is lost or repeated. Inserts go
out in JDBC batches of ``batch_size`` rows; each Spark partition is one
transaction, so a failing batch fails its task, the job stops, and
partitions committed before it remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def embedded_url(name: str) -> str:
    """URL of an in-memory embedded Derby database visible only to this process."""
    return f"jdbc:derby:memory:{name};create=true"


DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def _props(driver: str | None) -> dict[str, str]:
    return {"driver": driver} if driver else {}


def create_table_like(df: DataFrame, url: str, table: str, driver: str | None = None) -> None:
    """Create an empty table with ``df``'s columns; fails when it exists."""
    df.limit(0).write.jdbc(url, table, mode="errorifexists", properties=_props(driver))


def batched_insert(df: DataFrame, url: str, table: str, batch_size: int = 5000,
                   driver: str | None = None) -> None:
    """Append ``df`` to an existing table in batches of at most ``batch_size`` rows."""
    props = {**_props(driver), "batchsize": str(batch_size), "isolationLevel": "READ_COMMITTED"}
    df.write.jdbc(url, table, mode="append", properties=props)


def read_ranges(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                driver: str | None = None) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of ``column``."""
    props = _props(driver)
    bounds = spark.read.jdbc(
        url, f'(SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {table}) b',
        properties=props).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, partitions), properties=props)
