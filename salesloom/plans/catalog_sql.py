"""The catalogue jobs stated in SQL over the landed pages, parsed independently.

Each statement reads ``api_pages`` (and the dimensions or the fact where the
job does) with DuckDB's JSON functions, so a test comparing a job with its
statement checks the Spark parsing against a separate reading of the bodies.
"""

from __future__ import annotations

from salesloom.plans.common import BASE_URL, DEFAULT_AS_OF
from salesloom.schemas import ARTICLES, COURSES

_AS_OF = f"TIMESTAMPTZ '{DEFAULT_AS_OF.strftime('%Y-%m-%d %H:%M:%S')}+00'"


def _items(kind: str, once_per_page: bool, tag: str = "") -> str:
    """CTEs ending in ``x<tag>``: one row per item with its page keys and position."""
    path = "courseData" if kind == "course" else "articleData"
    pages = f"SELECT * FROM api_pages WHERE kind = '{kind}' AND status_code = 200"
    if once_per_page:
        pages = (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
                 f"(PARTITION BY run_id, page ORDER BY page_id) AS rn FROM ({pages})) "
                 f"WHERE rn = 1")
    return f"""
pg{tag} AS ({pages}),
arr{tag} AS (SELECT page_id, run_id, category, page, captured_at,
               CASE WHEN json_valid(body) THEN json_extract(body, '$.data.{path}.products') END AS a
        FROM pg{tag}),
it{tag} AS (SELECT *, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS position
       FROM arr{tag} WHERE json_type(a) = 'ARRAY'),
x{tag} AS (SELECT page_id, run_id, category, page, captured_at,
             CAST(position AS INTEGER) AS position,
             json_extract(a, '$[' || position || ']') AS item FROM it{tag})"""


def _num(path: str) -> str:
    return (f"CASE WHEN json_type(item, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract(item, '{path}') AS DOUBLE) END")


def _int(path: str) -> str:
    n = _num(path)
    return f"CASE WHEN {n} = floor({n}) THEN TRY_CAST({n} AS INTEGER) END"


def _price(path: str) -> str:
    return f"TRY_CAST({_num(path)} AS DECIMAL(10,2))"


def _text(path: str) -> str:
    return f"json_extract_string(item, '{path}')"


def _time(path: str) -> str:
    cut = f"split_part(replace(replace({_text(path)}, 'T', ' '), 'Z', ''), '.', 1)"
    return f"try_strptime({cut}, '%Y-%m-%d %H:%M:%S')"


def _link(route: str) -> str:
    return f"'{BASE_URL}{route}' || coalesce({_text('$._id')}, 'None')"


_COURSE_SELECT = f"""
  {_text('$._id')} AS id, category, {_text('$.uniquename')} AS uniquename,
  {_text('$.title')} AS title, {_text('$.status')} AS status, {_link('/courses/')} AS link,
  {_price('$.price')} AS price, {_price('$.preOrderedPrice')} AS preordered_price,
  {_num('$.averageRating')} AS average_rating, {_int('$.numRating')} AS num_rating,
  {_text('$.owner.name')} AS owner_name, {_int('$.numSoldTickets')} AS sold_num,
  {_int('$.bookmarkCount')} AS bookmark_count, {_text('$.metaDescription')} AS meta_description,
  {_text('$.coverImage.url')} AS cover_image, {_time('$.incubateTime')} AS incubate_time,
  {_time('$.publishTime')} AS publish_time,
  {_int('$.totalVideoLengthInSeconds')} AS video_length, {_AS_OF} AS uploaded_at"""

_TAGS = ("CASE WHEN json_type(item, '$.productTags') = 'ARRAY' THEN array_to_string("
         "list_transform(CAST(json_extract(item, '$.productTags') AS JSON[]), "
         "lambda t: replace(coalesce(json_extract_string(t, '$.name'), ''), '更多', '')), ',') END")

_ARTICLE_SELECT = f"""
  {_text('$._id')} AS id, category, {_text('$.type')} AS type, {_text('$.title')} AS title,
  {_text('$.group.title')} AS group_title, {_text('$.group.uniquename')} AS group_uniquename,
  {_text('$.group.subGroup.title')} AS subgroup_title,
  {_text('$.group.subGroup.uniquename')} AS subgroup_uniquename,
  {_link('/contents/articles/')} AS link, {_TAGS} AS tags,
  {_text('$.creator.name')} AS creator_name, {_int('$.viewCount')} AS view_count,
  {_int('$.clapTotal')} AS clap_total, {_text('$.previewDescription')} AS preview_description,
  {_text('$.coverImage.url')} AS cover_image, {_time('$.createdAt')} AS created_at,
  {_time('$.updatedAt')} AS updated_at, {_time('$.publishedAt')} AS publish_at,
  {_AS_OF} AS uploaded_at"""

# Article items of good pages, each page once, as common table expressions that end in x; and their counters.
ARTICLE_ITEMS = _items("article", True)
ARTICLE_COUNTERS = f"{_text('$._id')} AS article_id, {_int('$.viewCount')} AS view_count, {_int('$.clapTotal')} AS clap_total"

# Every course item on good pages as the typed course columns.
NORMALIZE_COURSES_SQL = f"WITH {_items('course', False)}\nSELECT page_id, position, {_COURSE_SELECT} FROM x"

# Every article item on good pages as the typed article columns.
NORMALIZE_ARTICLES_SQL = f"WITH {_items('article', False)}\nSELECT page_id, position, {_ARTICLE_SELECT} FROM x"

# Course items in raw form: values as sent, times as text.
RAW_EXTRACT_SQL = f"""WITH {_items('course', False)}
SELECT page_id, position, {_text('$._id')} AS id, category, {_text('$.uniquename')} AS uniquename,
  {_text('$.title')} AS title, {_text('$.status')} AS status, {_link('/courses/')} AS link,
  {_num('$.price')} AS price, {_num('$.preOrderedPrice')} AS preordered_price,
  {_num('$.averageRating')} AS average_rating, {_num('$.numRating')} AS num_rating,
  {_text('$.owner.name')} AS owner_name, {_num('$.numSoldTickets')} AS sold_num,
  {_num('$.bookmarkCount')} AS bookmark_count, {_text('$.metaDescription')} AS meta_description,
  {_text('$.coverImage.url')} AS cover_image, {_text('$.incubateTime')} AS incubate_time,
  {_text('$.publishTime')} AS publish_time, {_num('$.totalVideoLengthInSeconds')} AS video_length
FROM x"""

# Tag lists of article items.
FLATTEN_TAGS_SQL = f"WITH {_items('article', False)}\nSELECT page_id, position, {_TAGS} AS tags FROM x"

# Distinct time texts of items on good pages with their parsed values.
PARSE_TIMESTAMPS_SQL = f"""WITH {_items('course', False)},{_items('article', False, '_a')},
c AS (SELECT unnest([{_text('$.incubateTime')}, {_text('$.publishTime')}]) AS raw FROM x),
a AS (SELECT unnest([{_text('$.createdAt')}, {_text('$.updatedAt')}, {_text('$.publishedAt')}])
        AS raw FROM x_a),
t AS (SELECT raw FROM c UNION SELECT raw FROM a)
SELECT raw, try_strptime(split_part(replace(replace(raw, 'T', ' '), 'Z', ''), '.', 1),
                         '%Y-%m-%d %H:%M:%S') AS parsed
FROM t WHERE raw IS NOT NULL"""

_CAPTURED = f"""
cap AS (SELECT (SELECT max(id) FROM course_snapshots)
                 + row_number() OVER (ORDER BY captured_at, category, run_id, page, position) AS id,
               {_text('$._id')} AS course_id, {_price('$.price')} AS price,
               {_int('$.numSoldTickets')} AS sold_num, captured_at, {_AS_OF} AS uploaded_at
        FROM x WHERE length({_text('$._id')}) <= 50)"""

# Snapshots appended for every course item on good pages.
CAPTURE_SALES_SNAPSHOTS_SQL = f"WITH {_items('course', True)},{_CAPTURED}\nSELECT * FROM cap"

def _rules(spec, columns_checked) -> str:
    checks = ["id IS NOT NULL"] + [f"(length({c}) <= {n} OR {c} IS NULL)"
                                   for c, n in spec.max_lengths.items() if c in columns_checked]
    return " AND ".join(checks)


def _accepted(kind: str, spec, select: str, checked: list[str]) -> str:
    """CTEs ending in ``ok``: items that meet the rules, with their order as o1 to o5."""
    return f"""{_items(kind, True)},
r AS (SELECT {select}, captured_at AS o1, category AS o2, run_id AS o3, page AS o4, position AS o5
      FROM x),
ok AS (SELECT * FROM r WHERE {_rules(spec, checked)})"""


# Course items that the course dimension accepts, as common table expressions.
ACCEPTED_COURSES = _accepted("course", COURSES, _COURSE_SELECT, list(COURSES.max_lengths))


def _ingest(kind: str, spec, select: str, checked: list[str], table: str) -> str:
    cols = ", ".join(spec.columns)
    return f"""WITH {_accepted(kind, spec, select, checked)},
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY o1 DESC, o2 DESC,
                                                   o3 DESC, o4 DESC, o5 DESC) AS rn FROM ok)
      WHERE rn = 1)
SELECT {cols} FROM {table} WHERE id NOT IN (SELECT id FROM w)
UNION ALL SELECT {cols} FROM w"""


# The course dimension after ingesting the course pages.
INGEST_COURSE_PAGES_SQL = _ingest("course", COURSES, _COURSE_SELECT, list(COURSES.max_lengths),
                                  "courses")

# The article dimension after ingesting the article pages.
INGEST_ARTICLE_PAGES_SQL = _ingest("article", ARTICLES, _ARTICLE_SELECT, ["id"], "articles")

# The daily table rebuilt over the fact plus the captured snapshots.
SCHEDULED_CRAWL_REFRESH_SQL = f"""WITH {_items('course', True)},{_CAPTURED},
f AS (SELECT id, course_id, price, sold_num, captured_at FROM course_snapshots
      UNION ALL SELECT id, course_id, price, sold_num, captured_at FROM cap),
s AS (SELECT *, CAST(timezone('UTC', captured_at) AS DATE) AS captured_date FROM f
      WHERE price < 999999),
k AS (SELECT *, row_number() OVER (PARTITION BY course_id, captured_date
        ORDER BY sold_num DESC NULLS LAST, captured_at DESC, id DESC) AS rk FROM s)
SELECT course_id, captured_date, price, sold_num,
       CAST(price * sold_num AS DECIMAL(21,2)) AS revenue FROM k WHERE rk = 1"""

# Raw rows of the latest crawl with a good page per (kind, category); tags are the
# productTags JSON as DuckDB prints it (compare tags as parsed JSON).
LATEST_CRAWL_ITEMS_SQL = f"""
WITH good AS (SELECT * FROM api_pages WHERE status_code = 200),
latest AS (SELECT kind, category, arg_max(run_id, (captured_at, run_id)) AS run_id
           FROM good GROUP BY kind, category),
pg AS (SELECT * EXCLUDE (rn) FROM (
         SELECT g.*, row_number() OVER (PARTITION BY g.run_id, g.page ORDER BY g.page_id) AS rn
         FROM good g JOIN latest l USING (kind, category, run_id)) WHERE rn = 1),
arr AS (SELECT kind, category, page,
               CASE WHEN json_valid(body) THEN
                 CASE kind WHEN 'course' THEN json_extract(body, '$.data.courseData.products')
                           ELSE json_extract(body, '$.data.articleData.products') END END AS a
        FROM pg),
it AS (SELECT *, unnest(range(CAST(json_array_length(a) AS BIGINT))) AS pos
       FROM arr WHERE json_type(a) = 'ARRAY'),
x AS (SELECT kind, category, page, CAST(pos AS INTEGER) AS position,
             json_extract(a, '$[' || pos || ']') AS item FROM it)
SELECT kind, category, page, position, {_text('$._id')} AS id, {_text('$.title')} AS title,
       '{BASE_URL}' || CASE kind WHEN 'course' THEN '/courses/' ELSE '/contents/articles/' END
         || coalesce({_text('$._id')}, 'None') AS link,
       CASE kind WHEN 'course' THEN {_text('$.publishTime')} ELSE {_text('$.publishedAt')} END
         AS time_text,
       CASE WHEN kind = 'article' AND json_type(item, '$.productTags') = 'ARRAY'
            THEN CAST(json_extract(item, '$.productTags') AS VARCHAR) END AS tags
FROM x
"""
