"""Declared table layouts and the JSON payload schemas of the catalogue API.

A ``TableSpec`` states a stored table once: column types, key, columns that
must be filled, character limits and zero defaults for omitted counters, and
the partition column. Writers conform rows to it; readers can rely on it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    zero_defaults: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self, defaults: bool = False) -> str:
        """Columns and types; with ``defaults``, as a table declares them, with what omitted columns hold."""
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                         + (" DEFAULT 0" if defaults and f.name in self.zero_defaults else "") for f in self.schema.fields)


_SIMPLE = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "timestamp": T.TimestampType(), "date": T.DateType(),
    "boolean": T.BooleanType(), "decimal(10,2)": T.DecimalType(10, 2),
}


def _struct(spec: str) -> T.StructType:
    """A flat struct from ``"name type, name type"`` with the types above."""
    fields = []
    for part in spec.split(", "):
        name, kind = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _SIMPLE[kind.strip()]))
    return T.StructType(fields)


def nested_struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_S, _D = T.StringType(), T.DoubleType()

PRICE = T.DecimalType(10, 2)

COURSES = TableSpec(
    name="courses",
    schema=_struct(
        "id string, category string, uniquename string, title string, status string, "
        "link string, price decimal(10,2), preordered_price decimal(10,2), "
        "average_rating double, num_rating int, owner_name string, sold_num int, "
        "bookmark_count int, meta_description string, cover_image string, "
        "incubate_time timestamp, publish_time timestamp, video_length int, "
        "uploaded_at timestamp"),
    key=("id",),
    required=("id", "uploaded_at"),
    # Character limits of the course table's text columns.
    max_lengths={"id": 50, "category": 100, "uniquename": 255, "title": 500,
                 "status": 50, "link": 500, "owner_name": 255, "cover_image": 1000},
    zero_defaults=("num_rating", "sold_num", "bookmark_count"),
)

ARTICLES = TableSpec(
    name="articles",
    schema=_struct(
        "id string, category string, type string, title string, group_title string, "
        "group_uniquename string, subgroup_title string, subgroup_uniquename string, "
        "link string, tags string, creator_name string, view_count int, clap_total int, "
        "preview_description string, cover_image string, created_at timestamp, "
        "updated_at timestamp, publish_at timestamp, uploaded_at timestamp"),
    key=("id",),
    required=("id", "uploaded_at"),
    # Character limits of the article table's text columns.
    max_lengths={"id": 50, "category": 100, "type": 50, "title": 500,
                 "group_title": 255, "group_uniquename": 255, "subgroup_title": 255,
                 "subgroup_uniquename": 255, "link": 500, "creator_name": 255,
                 "cover_image": 1000},
    zero_defaults=("view_count", "clap_total"),
)

SNAPSHOTS = TableSpec(
    name="course_snapshots",
    schema=_struct(
        "id bigint, course_id string, price decimal(10,2), sold_num int, "
        "captured_at timestamp, uploaded_at timestamp"),
    key=("id",),
    required=("id", "course_id", "captured_at", "uploaded_at"),
    max_lengths={"course_id": 50},
    zero_defaults=("sold_num",),
    partition_by=("captured_date",),
)

# Item payloads. Every numeric field is read as double so that counters sent
# as "3.0" survive parsing; conversions to int and decimal happen afterwards.
COURSE_ITEM = nested_struct(
    ("_id", _S), ("uniquename", _S), ("title", _S), ("status", _S), ("type", _S),
    ("price", _D), ("preOrderedPrice", _D), ("averageRating", _D), ("numRating", _D),
    ("owner", nested_struct(("name", _S), ("_id", _S))), ("numSoldTickets", _D),
    ("bookmarkCount", _D), ("metaDescription", _S),
    ("coverImage", nested_struct(("url", _S), ("width", _D))), ("incubateTime", _S),
    ("publishTime", _S), ("totalVideoLengthInSeconds", _D))

ARTICLE_ITEM = nested_struct(
    ("_id", _S), ("type", _S), ("title", _S),
    ("group", nested_struct(("title", _S), ("uniquename", _S),
                      ("subGroup", nested_struct(("title", _S), ("uniquename", _S))))),
    ("productTags", T.ArrayType(nested_struct(("_id", _S), ("name", _S)))),
    ("creator", nested_struct(("name", _S))), ("viewCount", _D), ("clapTotal", _D),
    ("previewDescription", _S), ("coverImage", nested_struct(("url", _S))),
    ("createdAt", _S), ("updatedAt", _S), ("publishedAt", _S))

PAGE_METADATA = nested_struct(("limit", _D), ("count", _D), ("offset", _D))

PAGE_ENVELOPE = nested_struct(
    ("_metadata", PAGE_METADATA),
    ("data", nested_struct(
        ("courseData", nested_struct(("products", T.ArrayType(COURSE_ITEM)))),
        ("articleData", nested_struct(("products", T.ArrayType(ARTICLE_ITEM)))))))

PROBE_ENVELOPE = nested_struct(("_metadata", PAGE_METADATA))

SERIES_RECORD = nested_struct(
    ("date", _S), ("data_id", _S), ("open", _D), ("max", _D), ("min", _D), ("close", _D),
    ("volume", _D))

SERIES_ENVELOPE = nested_struct(("msg", _S), ("status", T.LongType()),
                          ("data", T.ArrayType(SERIES_RECORD)))
