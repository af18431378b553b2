"""Cleaning of hand-kept sheets: missing values, fills, casts, flags and order.

"Missing" means NULL, or NaN in a floating column. Comparisons with a missing
value are false (as in a data-frame library), so NaN is turned into NULL
before any comparison or mean: in Spark ``NaN > 80`` is true and NaN would
poison ``avg``. Means are whole-table aggregates computed once and applied as
literals, never by pairing every row with an aggregate row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from salesloom.functions.columns import is_missing, nan_to_null


def _floating(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType,
                                                                        T.FloatType))]


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Every floating column with NaN turned into NULL; other columns unchanged."""
    floats = set(_floating(df))
    return df.select(*[nan_to_null(c).alias(c) if c in floats else F.col(c)
                       for c in df.columns])


def any_missing(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when any of ``columns`` (default: all) is missing."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = columns or df.columns
    cond = F.lit(False)
    for c in cols:
        cond = cond | is_missing(c, types[c])
    return cond


def null_rows(df: DataFrame, flag_column: str | None = None) -> DataFrame:
    """Rows missing a value in any column, plus ``<flag_column>_missing`` if named."""
    out = df.filter(any_missing(df))
    if flag_column:
        types = {f.name: f.dataType for f in df.schema.fields}
        out = out.withColumn(f"{flag_column}_missing", is_missing(flag_column, types[flag_column]))
    return out


def drop_missing(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no missing value in ``columns`` (default: all), unchanged."""
    return df.filter(~any_missing(df, columns))


def flag_above(df: DataFrame, column: str, threshold: float, flag: str = "passed") -> DataFrame:
    """``flag`` = column > threshold; false, never NULL, when the value is missing."""
    return df.withColumn(flag, F.coalesce(nan_to_null(column) > F.lit(threshold),
                                          F.lit(False)))


def fill_constants(df: DataFrame, numbers: float = 0, timestamp: dt.datetime | None = None,
                   text: str | None = "0") -> DataFrame:
    """Fill missing values with one constant per type: number, timestamp, text."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.NumericType):
            filled = F.coalesce(nan_to_null(c) if f.name in _floating(df) else c,
                                F.lit(numbers).cast(f.dataType))
        elif isinstance(f.dataType, T.TimestampType) and timestamp is not None:
            filled = F.coalesce(c, F.lit(timestamp).cast(f.dataType))
        elif isinstance(f.dataType, T.StringType) and text is not None:
            filled = F.coalesce(c, F.lit(text))
        else:
            filled = c
        out.append(filled.alias(f.name))
    return df.select(*out)


def column_mean(df: DataFrame, column: str) -> float | None:
    """Mean of the present values (NaN skipped) over the whole table."""
    return df.agg(F.avg(nan_to_null(column))).first()[0]


def fill_with_mean(df: DataFrame, column: str, truncate: bool = False) -> DataFrame:
    """Missing values of ``column`` replaced by its mean (truncated toward zero if asked)."""
    mean = column_mean(df, column)
    if mean is not None and truncate:
        mean = float(int(mean))
    fill = F.lit(mean).cast("double")
    return df.withColumn(column, F.coalesce(nan_to_null(column), fill))


def nullable_int(df: DataFrame, column: str) -> DataFrame:
    """Integer cast that keeps missing values and refuses fractions."""
    x = nan_to_null(column)
    bad = x.isNotNull() & (x != F.floor(x))
    checked = F.when(bad, F.raise_error(
        F.concat(F.lit(f"{column} has a fractional value: "), x.cast("string"))))
    return df.withColumn(column, F.coalesce(checked.cast("bigint"), x.cast("bigint")))


def strict_int(df: DataFrame, column: str) -> DataFrame:
    """Integer cast that truncates fractions and refuses missing values."""
    x = F.col(column)
    missing = x.isNull() | F.isnan(x) if column in _floating(df) else x.isNull()
    checked = F.when(missing, F.raise_error(F.lit(f"{column} has a missing value")))
    return df.withColumn(column, F.coalesce(checked.cast("bigint"), x.cast("bigint")))


def sheet_order(df: DataFrame, first: list[Column]) -> list[Column]:
    """``first`` followed by every column ascending, making the order total up to
    rows identical in every column (which are interchangeable)."""
    return first + [F.col(c).asc_nulls_last() for c in df.columns]


def ranked_top(top: DataFrame, order: list[Column], rank: str = "rank") -> DataFrame:
    """1-based ranks over an already limited (top-n) frame of at most n rows."""
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
