"""Keyed range responses of a daily price-series API.

Each request asks for one key's records over a date range; the response is
``{"msg": ..., "status": ..., "data": [{date, data_id, open, max, min, close,
volume}, ...]}`` on success and carries no ``data`` on failure. Responses are
landed as rows (``request_id, dataset, data_id, start_date, end_date,
requested_at, status_code, body``) and flattened here with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.schemas import SERIES_ENVELOPE

RECORD_COLUMNS = ["date", "data_id", "open", "max", "min", "close", "volume"]


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Responses with ``envelope``, the body parsed under the declared schema."""
    return responses.withColumn("envelope", F.from_json("body", SERIES_ENVELOPE))


def succeeded(parsed: DataFrame, require_success_msg: bool = False) -> DataFrame:
    """Status 200 with a data array (and, if asked, body msg 'success')."""
    ok = (F.col("status_code") == 200) & F.col("envelope.data").isNotNull()
    if require_success_msg:
        ok = ok & (F.col("envelope.msg") == "success")
    return parsed.filter(ok)


def failed(parsed: DataFrame, require_success_msg: bool = False) -> DataFrame:
    """Failed requests with their status and message."""
    ok = (F.col("status_code") == 200) & F.col("envelope.data").isNotNull()
    if require_success_msg:
        ok = ok & (F.col("envelope.msg") == "success")
    return parsed.filter(~F.coalesce(ok, F.lit(False))).select(
        "request_id", "data_id", "start_date", "end_date", "status_code",
        F.col("envelope.msg").alias("msg"))


def records(parsed_ok: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per record of each response's data array, typed."""
    keep = keep or ["request_id"]
    rec = F.col("rec")
    return (parsed_ok.select(*keep, F.posexplode("envelope.data").alias("position", "rec"))
            .select(*keep, "position",
                    rec["date"].try_cast("date").alias("date"),
                    rec["data_id"].alias("record_data_id"),
                    rec["open"].alias("open"), rec["max"].alias("max"),
                    rec["min"].alias("min"), rec["close"].alias("close"),
                    rec["volume"].try_cast("bigint").alias("volume")))


def keyed_range_scan(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records of every successful response, failed requests with their message)."""
    p = parsed_responses(responses)
    recs = records(succeeded(p)).select(
        "request_id", "date", F.col("record_data_id").alias("data_id"),
        "open", "max", "min", "close", "volume")
    return recs, failed(p)


def latest_series(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of the latest successful response per key, and failed requests.

    The latest response per ``data_id`` (greatest requested_at, then
    request_id) is chosen on the small request columns first; only the
    chosen bodies are unnested.
    """
    p = parsed_responses(responses)
    ok = succeeded(p, require_success_msg=True)
    latest = ok.groupBy("data_id").agg(
        F.max_by("request_id", F.struct("requested_at", "request_id")).alias("request_id"))
    chosen = ok.join(latest, ["data_id", "request_id"], "left_semi")
    recs = records(chosen, ["data_id", "request_id"]).select(
        "data_id", "date", "request_id", "open", "max", "min", "close", "volume")
    return recs, failed(p, require_success_msg=True)


def weekly_bars(responses: DataFrame) -> DataFrame:
    """One bar per key and week, Monday to Sunday, from all successful responses.

    Where requests overlap, the last response decides a date whole, NULLs
    included; within a response its last record of the date does. A bar skips
    NULLs, and is NULL where its week has no value.
    """
    recs = records(succeeded(parsed_responses(responses)), ["data_id", "requested_at", "request_id"])
    values = ["open", "max", "min", "close", "volume"]
    daily = (recs.where(F.col("date").isNotNull()).groupBy("data_id", "date")
             .agg(F.max_by(F.struct(*values), F.struct("requested_at", "request_id", "position")).alias("last"))
             .select("data_id", "date", "last.*"))
    return (daily.groupBy("data_id", F.date_trunc("week", "date").cast("date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.min_by("open", F.when(F.col("open").isNotNull(), F.col("date"))).alias("open"),
                 F.max("max").alias("max"), F.min("min").alias("min"),
                 F.max_by("close", F.when(F.col("close").isNotNull(), F.col("date"))).alias("close"),
                 F.sum("volume").alias("volume")))


def series_coverage(responses: DataFrame) -> DataFrame:
    """Per request key: first and last date, distinct days, requests and records.

    A response with an empty array is a request without records.
    """
    ok = succeeded(parsed_responses(responses))
    recs = ok.select("data_id", "request_id", F.explode_outer("envelope.data").alias("rec")).select(
        "data_id", "request_id", "rec", F.col("rec.date").try_cast("date").alias("date"))
    return recs.groupBy("data_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("days"),
        F.count_distinct("request_id").alias("requests"),
        F.count("rec").alias("records"))
