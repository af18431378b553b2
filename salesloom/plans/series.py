"""Jobs over keyed range responses: flatten, keep the latest per key, coverage."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from salesloom.plans.common import tables
from salesloom.session import work_path
from salesloom.sinks import csv as csvio
from salesloom.sources import series as src

log = logging.getLogger(__name__)

_REC = """
WITH s AS (
  SELECT request_id, data_id AS key, requested_at, status_code,
         CASE WHEN json_valid(body) THEN json_extract(body, '$.data') END AS arr,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.msg') END AS msg
  FROM series_responses),
ok AS (SELECT * FROM s WHERE status_code = 200 AND json_type(arr) = 'ARRAY'),
e AS (SELECT request_id, key, requested_at, msg, unnest(CAST(arr AS JSON[])) AS rec FROM ok),
r AS (SELECT request_id, key, requested_at, msg,
             TRY_CAST(json_extract_string(rec, '$.date') AS DATE) AS date,
             json_extract_string(rec, '$.data_id') AS data_id,
             TRY_CAST(json_extract(rec, '$.open') AS DOUBLE) AS open,
             TRY_CAST(json_extract(rec, '$.max') AS DOUBLE) AS max,
             TRY_CAST(json_extract(rec, '$.min') AS DOUBLE) AS min,
             TRY_CAST(json_extract(rec, '$.close') AS DOUBLE) AS close,
             TRY_CAST(TRY_CAST(json_extract(rec, '$.volume') AS DOUBLE) AS BIGINT) AS volume
      FROM e)
"""

# Records of every successful response.
KEYED_RANGE_SCAN_SQL = _REC + """
SELECT request_id, date, data_id, open, max, min, close, volume FROM r
"""

# Records of the latest successful response per key.
LOAD_KEYED_SERIES_SQL = _REC + """,
latest AS (SELECT key, arg_max(request_id, (requested_at, request_id)) AS request_id
           FROM ok WHERE msg = 'success' GROUP BY key)
SELECT r.key AS data_id, date, r.request_id, open, max, min, close, volume
FROM r JOIN latest l ON l.key = r.key AND l.request_id = r.request_id
"""

# Date coverage and overlap per key.
SERIES_COVERAGE_SQL = _REC + """
SELECT ok.key AS data_id, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS days, count(DISTINCT ok.request_id) AS requests,
       count(r.request_id) AS records
FROM ok LEFT JOIN r ON r.request_id = ok.request_id GROUP BY ok.key
"""

# Weekly bars per key from the last record of every date.
WEEKLY_PRICE_BARS_SQL = """
WITH s AS (
  SELECT request_id, data_id, requested_at, CASE WHEN json_valid(body) THEN json_extract(body, '$.data') END AS arr
  FROM series_responses WHERE status_code = 200),
e AS (SELECT *, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS position FROM s WHERE json_type(arr) = 'ARRAY'),
r AS (SELECT *, json_extract(arr, '$[' || position || ']') AS rec FROM e),
d AS (SELECT data_id, TRY_CAST(json_extract_string(rec, '$.date') AS DATE) AS date, rec FROM r
      WHERE TRY_CAST(json_extract_string(rec, '$.date') AS DATE) IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY data_id, TRY_CAST(json_extract_string(rec, '$.date') AS DATE)
                                 ORDER BY requested_at DESC, request_id DESC, position DESC) = 1),
v AS (SELECT data_id, date, TRY_CAST(json_extract(rec, '$.open') AS DOUBLE) AS o, TRY_CAST(json_extract(rec, '$.max') AS DOUBLE) AS h,
             TRY_CAST(json_extract(rec, '$.min') AS DOUBLE) AS l, TRY_CAST(json_extract(rec, '$.close') AS DOUBLE) AS c,
             TRY_CAST(TRY_CAST(json_extract(rec, '$.volume') AS DOUBLE) AS BIGINT) AS n FROM d)
SELECT data_id, CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS days,
       first(o ORDER BY date) FILTER (WHERE o IS NOT NULL) AS open, max(h) AS max, min(l) AS min,
       last(c ORDER BY date) FILTER (WHERE c IS NOT NULL) AS close, CAST(sum(n) AS BIGINT) AS volume
FROM v GROUP BY 1, 2
"""

# Requests that failed, with the message of the response.
FAILED_SERIES_REQUESTS_SQL = """
SELECT request_id, data_id, start_date, end_date, status_code,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.msg') END AS msg
FROM series_responses
WHERE NOT coalesce(status_code = 200 AND json_valid(body)
                   AND json_type(json_extract(body, '$.data')) = 'ARRAY', false)
"""


def keyed_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every successful range response flattened to daily records; failed requests are stored."""
    load = tables(spark, tables_dir)
    recs, errors = src.keyed_range_scan(load("series_responses"))
    _store_failures(spark, errors)
    return recs


def _store_failures(spark: SparkSession, errors: DataFrame) -> str:
    """Write failed requests with their status and message to a new folder, and name it in the log."""
    path = work_path(spark, "failed-requests")
    errors.write.parquet(path)
    log.info("failed range requests are listed in %s", path)
    return path


def failed_series_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests to send again: those that failed, with the message each response gave."""
    load = tables(spark, tables_dir)
    return src.keyed_range_scan(load("series_responses"))[1]


def load_keyed_series(spark: SparkSession, tables_dir: str,
                      export_path: str | None = None) -> DataFrame:
    """Latest successful series per key, written as one CSV per key."""
    load = tables(spark, tables_dir)
    recs, errors = src.latest_series(load("series_responses"))
    _store_failures(spark, errors)
    path = export_path or work_path(spark, "series-csv")
    csvio.write_csv(recs, path, partition_by=["data_id"], one_file_per_key=True)
    return recs


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: covered date range, distinct days, requests and records."""
    load = tables(spark, tables_dir)
    return src.series_coverage(load("series_responses"))


def weekly_price_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All price responses of a key merged into one series, as weekly bars for charts."""
    load = tables(spark, tables_dir)
    return src.weekly_bars(load("series_responses"))
