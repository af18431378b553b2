"""CSV exchange: header, UTF-8 byte-order mark, one file set per key.

Spark has no ``utf-8-sig`` encoding, so the byte-order mark is written by
prefixing the first header name with U+FEFF; every part file then starts with
it, and Spark's reader strips it again. Whitespace trimming is turned off so
text round-trips unchanged, and records may span lines (quoted line breaks).
Per-key files are written with dynamic partition overwrite, so rewriting one
key replaces only that key's files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = "\ufeff"

# Files hold nothing for NULL and "" for empty text. Spark's reader takes both as NULL unless
# empty text has a value of its own; this noncharacter stands for it until the rows are read.
EMPTY = "\uffff"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "encoding": "UTF-8",
    "timestampFormat": TIME_FORMAT,
}

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": TIME_FORMAT,
    "emptyValue": EMPTY,
}

PARTITION_SUFFIX = "_key"


def _with_bom_header(df: DataFrame, first: str) -> DataFrame:
    return df.withColumnRenamed(first, BOM + first)


def _with_empty_text(df: DataFrame) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(f"`{c}`") == EMPTY, "").otherwise(F.col(f"`{c}`")) for c in texts})


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
              one_file_per_key: bool = False, mode: str = "overwrite") -> None:
    """Write ``df`` as CSV with a BOM and header.

    With ``partition_by``, each key gets its own directory while the key
    columns also stay in the files (partitioning runs on ``<key>_key``
    copies). ``one_file_per_key`` routes each key to one task so its
    directory holds a single file. Overwrites replace only the keys written.
    """
    out = df
    keys = partition_by or []
    copies = [k + PARTITION_SUFFIX for k in keys]
    for k, c in zip(keys, copies):
        out = out.withColumn(c, F.col(k))
    if keys and one_file_per_key:
        out = out.repartition(*copies)
    data_cols = [c for c in out.columns if c not in copies]
    out = _with_bom_header(out.select(*data_cols, *copies), data_cols[0])
    writer = out.write.mode(mode).options(**WRITE_OPTIONS)
    if copies:
        writer = writer.partitionBy(*copies).option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             partition_by: list[str] | None = None) -> DataFrame:
    """Read CSV written by ``write_csv``; with no schema, types are inferred."""
    reader = spark.read.options(**READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    copies = [k + PARTITION_SUFFIX for k in (partition_by or [])]
    first = df.columns[0]
    if first.startswith(BOM):
        df = df.withColumnRenamed(first, first[len(BOM):])
    return _with_empty_text(df.drop(*[c for c in copies if c in df.columns]))


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every column of a CSV with a header as text, unchanged; empty fields are NULL."""
    df = spark.read.options(**{k: v for k, v in READ_OPTIONS.items() if k != "emptyValue"}).csv(path)
    first = df.columns[0]
    return df.withColumnRenamed(first, first.removeprefix(BOM))


def write_indexed_csv(df: DataFrame, path: str, label: str = "label") -> None:
    """CSV whose first column is a row label under an empty header name."""
    cols = [label] + [c for c in df.columns if c != label]
    df.select(*cols).withColumnRenamed(label, BOM).write.mode("overwrite") \
        .options(**WRITE_OPTIONS).csv(path)


def read_indexed_csv(spark: SparkSession, path: str, schema: T.StructType,
                     label: str = "label") -> DataFrame:
    """Read ``write_indexed_csv`` output with ``label`` (bigint) then ``schema``'s columns."""
    full = T.StructType([T.StructField(label, T.LongType())] + list(schema.fields))
    return _with_empty_text(spark.read.options(**READ_OPTIONS).schema(full).csv(path))
