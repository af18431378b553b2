"""Column expressions: timestamp text, tag lists, whole numbers, seeded draws."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesloom.functions.columns import (flatten_tag_names, null_safe_greatest,
                                         parse_iso_timestamp, seeded_uniform, whole_int,
                                         zero_padded_code)
from salesloom.schemas import ARTICLE_ITEM


def test_parse_iso_timestamp(spark):
    cases = {
        "2021-04-27T04:00:20.656Z": dt.datetime(2021, 4, 27, 4, 0, 20),
        "2021-04-27T04:00:20Z": dt.datetime(2021, 4, 27, 4, 0, 20),
        "2021-04-27T04:00:20.999+08:00": dt.datetime(2021, 4, 27, 4, 0, 20),
        "2021-4-7T4:0:2Z": dt.datetime(2021, 4, 7, 4, 0, 2),
        "2021-04-27T04:00:20+08:00": None,
        "2021-04-27": None,
        "2021-02-30T00:00:00Z": None,
        "0000-00-00T00:00:00Z": None,
        "junk": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "raw string")
    got = {r.raw: r.parsed for r in df.select("raw", parse_iso_timestamp("raw").alias("parsed"))
           .collect()}
    for raw, want in cases.items():
        assert got[raw] == want, raw
    assert got[None] is None


def test_flatten_tag_names(spark):
    # Made-up tag lists for the test.
    bodies = ['[{"name":"更多A"},{},{"name":"B更多"}]', "[]", None,
              '[{"name":null},{"name":"x"},{"name":"x"}]']
    tags_type = ARTICLE_ITEM["productTags"].dataType
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, b string")
    out = df.select("i", flatten_tag_names(F.from_json("b", tags_type)).alias("t")).collect()
    got = {r.i: r.t for r in out}
    assert got == {0: "A,,B", 1: "", 2: None, 3: ",x,x"}


def test_whole_int_accepts_whole_floats_only(spark):
    df = spark.createDataFrame([(3.0,), (3.5,), (None,), (float("nan"),), (1e12,)], "x double")
    assert [r[0] for r in df.select(whole_int("x")).collect()] == [3, None, None, None, None]


def test_seeded_uniform_matches_digest(spark):
    df = spark.createDataFrame([("c1", 1), ("c1", 2), ("zz", 1000)], "k string, s int")
    got = [r[0] for r in df.select(seeded_uniform(42, "k", "s")).collect()]
    want = [int(hashlib.md5(f"42:{k}:{s}".encode()).hexdigest()[:8], 16) / 2 ** 32
            for k, s in [("c1", 1), ("c1", 2), ("zz", 1000)]]
    assert got == want


def test_null_safe_greatest_and_codes(spark):
    df = spark.createDataFrame([(1, 2), (None, 2), (5, 3)], "a int, b int")
    assert [r[0] for r in df.select(null_safe_greatest("a", "b")).collect()] == [2, None, 5]
    n = spark.createDataFrame([(7,), (1234,)], T.StructType([T.StructField("n", T.IntegerType())]))
    assert [r[0] for r in n.select(zero_padded_code("O", "n")).collect()] == ["O007", "O1234"]
