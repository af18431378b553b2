"""CSV exports: one file per key with a byte-order mark, rows as the latest crawl gives."""

from __future__ import annotations

import json
import os
import tempfile

from helpers import duck, tables_dir
from salesloom.plans import catalog, catalog_sql, series


def _tags(text):
    if text is None:
        return None
    return json.dumps([{k: v for k, v in t.items() if v is not None} for t in json.loads(text)],
                      sort_keys=True, ensure_ascii=False)


def _files(root):
    out = {}
    for folder, _, names in os.walk(root):
        parts = [n for n in names if n.endswith(".csv")]
        if parts:
            out[os.path.relpath(folder, root)] = [os.path.join(folder, n) for n in parts]
    return out


def test_raw_catalog_export_matches_latest_crawl(spark):
    folder = tables_dir("odd")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "raw")
    got = catalog.export_raw_catalog_csv(spark, folder, export_path=path).collect()
    want = duck(folder).sql(catalog_sql.LATEST_CRAWL_ITEMS_SQL).fetchall()
    def norm(rows):
        return sorted((tuple(r[:8]) + (_tags(r[8]),) for r in rows), key=str)
    assert norm(got) == norm(want)
    files = _files(path)
    keys = {(r.kind, r.category) for r in got}
    assert len(files) == len(keys)
    for parts in files.values():
        assert len(parts) == 1
        with open(parts[0], "rb") as fh:
            assert fh.read(3) == b"\xef\xbb\xbf"


def test_keyed_series_one_file_per_key(spark):
    folder = tables_dir("sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "series")
    rows = series.load_keyed_series(spark, folder, export_path=path).collect()
    files = _files(path)
    assert len(files) == len({r.data_id for r in rows})
    assert all(len(parts) == 1 for parts in files.values())


def test_rewriting_one_category_replaces_only_its_files(spark):
    from pyspark.sql import functions as F

    from salesloom.sinks import csv as csvio
    orders = spark.read.parquet(f"{tables_dir('sf0.001')}/order_sheets.parquet")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "orders")
    csvio.write_csv(orders, path, partition_by=["product_category"])
    before = {k: sorted(v) for k, v in _files(path).items()}
    first = sorted(r.product_category for r in orders.select("product_category").distinct()
                   .collect() if r.product_category is not None)[0]
    changed = orders.filter(F.col("product_category") == first).withColumn("quantity", F.lit(1.0))
    csvio.write_csv(changed, path, partition_by=["product_category"])
    after = {k: sorted(v) for k, v in _files(path).items()}
    assert set(after) == set(before)
    for key in before:
        if key.endswith(first) or first in key:
            continue
        assert after[key] == before[key]
    back = csvio.read_csv(spark, path, orders.schema, ["product_category"])
    rewritten = back.filter(F.col("product_category") == first)
    assert rewritten.count() == changed.count()
    assert rewritten.filter(F.col("quantity") != 1.0).count() == 0
    assert back.count() == orders.count()


def test_csv_keeps_empty_text_nulls_and_microseconds(spark):
    import datetime as dt

    from salesloom.sinks import csv as csvio
    rows = spark.createDataFrame(
        [("a", "", dt.datetime(2024, 5, 1, 2, 3, 4, 123456)), ("b", None, None), ("", " x,\"y\"\n", None)],
        "k string, t string, at timestamp")
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "odd")
    csvio.write_csv(rows, path)
    assert sorted(csvio.read_csv(spark, path, rows.schema).collect()) == sorted(rows.collect())
