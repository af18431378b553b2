"""Defaults shared by the jobs: run stamps, the catalogue's base URL, table access."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from salesloom.session import apply_settings, read_table

# Base URL of the catalogue's public pages, used to build course and article links.
BASE_URL = "https://courses-sample.test"

# Default run stamp of the batch jobs (UTC). Jobs take ``as_of`` so that a
# rerun of the same input gives the same output.
DEFAULT_AS_OF = dt.datetime(2025, 1, 11, 0, 0, 0, tzinfo=dt.timezone.utc)

# Default "today" of the snapshot span (the last capture day).
DEFAULT_TODAY = dt.date(2024, 12, 31)


def tables(spark: SparkSession, tables_dir: str):
    """Session prepared for a job, plus a reader of the input tables."""
    apply_settings(spark)

    def load(name: str) -> DataFrame:
        return read_table(spark, tables_dir, name)

    return load
