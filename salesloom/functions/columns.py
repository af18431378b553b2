"""Column expressions shared by the jobs.

Each function returns a native Spark ``Column``; nothing here runs Python per
row, so every expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesloom.schemas import PRICE

# The marker the catalogue appends or prepends to tag names ("more").
TAG_MORE_MARKER = "更多"

# Price value the catalogue uses for a hidden course.
HIDDEN_PRICE = 999999


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c: str | Column) -> Column:
    """Catalogue time text to a whole-second UTC timestamp.

    'T' becomes a space, 'Z' is deleted and everything from the first '.' is
    cut, then 'year-month-day hour:minute:second' is read. Fractions are
    therefore truncated and an offset after a fraction is dropped; an offset
    without a fraction, a bare date, a zero or invalid date, empty text or any
    other text gives NULL.
    """
    text = F.substring_index(F.translate(col(c), "TZ", " "), ".", 1)
    return F.try_to_timestamp(text, F.lit("yyyy-M-d H:m:s"))


def flatten_tag_names(tags: str | Column) -> Column:
    """Comma-joined tag names with the 'more' marker removed from each.

    Order and duplicates are kept, a tag without a name leaves an empty slot,
    an empty list gives '' and a NULL list gives NULL.
    """
    names = F.transform(col(tags), lambda t: F.replace(F.coalesce(t["name"], F.lit("")),
                                                       F.lit(TAG_MORE_MARKER), F.lit("")))
    return F.array_join(names, ",")


def whole_int(c: str | Column) -> Column:
    """A JSON number as int: whole values (also '3.0') convert, others are NULL."""
    x = col(c)
    return F.when(~F.isnan(x) & (x == F.floor(x)), x.try_cast(T.IntegerType()))


def to_price(c: str | Column) -> Column:
    """A JSON number as DECIMAL(10,2); NULL when absent or out of range."""
    return col(c).try_cast(PRICE)


def entity_link(base_url: str, path: str, key: str | Column) -> Column:
    """``base_url + path + key``; an absent key is written as 'None'."""
    return F.concat(F.lit(base_url.rstrip("/") + path), F.coalesce(col(key), F.lit("None")))


def utc_date(c: str | Column) -> Column:
    """UTC calendar day of a timestamp (sessions run in UTC)."""
    return F.to_date(col(c))


def nan_to_null(c: str | Column) -> Column:
    """NULL for NaN in a floating column, the value otherwise."""
    return F.nanvl(col(c), F.lit(None).cast(T.DoubleType()))


def is_missing(c: str | Column, data_type: T.DataType) -> Column:
    """NULL, or NaN when the column is floating."""
    x = col(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return x.isNull() | F.isnan(x)
    return x.isNull()


def seeded_uniform(seed: int | str, *parts: str | Column) -> Column:
    """A repeatable draw in [0, 1) from ``md5('seed:part1:part2...')``.

    The first eight hex digits of the digest are read as an integer and divided
    by 2^32, so the value depends only on the seed and the parts, never on
    partitioning or execution order.
    """
    pieces: list[Column] = [F.lit(str(seed))]
    for p in parts:
        pieces.extend([F.lit(":"), col(p).cast("string")])
    digest = F.md5(F.concat(*pieces))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def positive_or_zero(c: str | Column) -> Column:
    """The value when positive; zero for NULL, zero and negative values."""
    x = col(c)
    return F.when(x > 0, x).otherwise(F.lit(0))


def null_safe_greatest(*cols: str | Column) -> Column:
    """GREATEST that returns NULL when any input is NULL (Spark's skips NULLs)."""
    cs = [col(c) for c in cols]
    any_null = cs[0].isNull()
    for c in cs[1:]:
        any_null = any_null | c.isNull()
    return F.when(~any_null, F.greatest(*cs))


def zero_padded_code(prefix: str, number: str | Column, width: int = 3) -> Column:
    """``prefix`` plus the number padded to ``width`` digits; longer numbers stay whole."""
    return F.format_string(f"{prefix}%0{width}d", col(number).cast("long"))
