"""File scans: loose JSON-lines records and CSV with a header.

Both find columns and types when no schema is given, as a data-frame library
does for loose records; a declared schema skips that pass over the files, which
is what a production job on large inputs should pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesloom.sinks import csv as csvio

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def records_scan(spark: SparkSession, path: str, schema: T.StructType | None = None
                 ) -> DataFrame:
    """A table from JSON-lines records; absent keys are NULL, unknown keys ignored."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A CSV table with a header, its column types found from all values unless a schema is given.

    A column is ``bigint`` if every value is a whole number, ``double`` if every
    value is a number, and text otherwise, so that times and codes stay as
    written. Empty fields are NULL; a column without any value is text.
    """
    if schema is not None:
        return csvio.read_csv(spark, path, schema)
    texts = csvio.read_text_csv(spark, path)
    names = [f"`{c.replace('`', '``')}`" for c in texts.columns]
    checks = []
    for i, name in enumerate(names):
        whole = F.when(F.col(name).isNotNull(), F.col(name).rlike(WHOLE_NUMBER) & F.col(name).try_cast("bigint").isNotNull())
        checks += [F.min(whole).alias(f"whole_{i}"), F.min(F.col(name).rlike(NUMBER)).alias(f"number_{i}")]
    found = texts.agg(*checks).first()
    types = ["bigint" if found[f"whole_{i}"] else "double" if found[f"number_{i}"] else "string" for i in range(len(names))]
    return texts.select(*[F.col(name).cast(kind).alias(column) for name, kind, column in zip(names, types, texts.columns)])
