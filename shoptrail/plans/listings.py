"""Listing jobs: status labels, accepted attempts, page prefixes, products and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import iso_year as iso_year_of
from shoptrail.functions.columns import listing_url, week_label
from shoptrail.operators import listings as L
from shoptrail.operators.categories import category_names, mark_done
from shoptrail.operators.html_stage import parse_pages
from shoptrail.operators.status import parse_and_label
from shoptrail.session import checkpoint_root, work_dir
from shoptrail.sources.sinks import write_snapshot, write_table
from shoptrail.sources.tables import distinct_captures, read_captures, read_table

API_KINDS = ("listing_json",)
BROWSER_KINDS = ("listing_html",)
DEFAULT_BASE_URL = "https://search.shopping.test/api/search/category/"


def response_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct capture labelled ok or by its first failure."""
    captures = read_captures(spark, tables_dir).select("capture_id", "kind", "status", "body")
    labelled = parse_and_label(captures, common_only=True)
    return distinct_captures(labelled.select("capture_id", "kind", "status_label"))


def _accepted(spark: SparkSession, tables_dir: str, kinds=L.LISTING_KINDS) -> DataFrame:
    return L.accepted_pages(L.labelled_listings(read_captures(spark, tables_dir), kinds))


def accepted_attempt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category run and listing page, the first successful attempt."""
    labelled = L.labelled_listings(read_captures(spark, tables_dir)).drop("body", "page")
    return L.accepted_pages(labelled).select(*L.PAGE_KEY, "capture_id", "attempt")


def valid_page_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category run, the accepted pages before the first missing or unusable page."""
    facts = L.page_facts(L.labelled_listings(read_captures(spark, tables_dir)))
    return L.kept_pages(L.accepted_pages(facts)).select(*L.PAGE_KEY, "capture_id")


def listing_products(spark: SparkSession, tables_dir: str, product_set: str | None = None) -> DataFrame:
    """One row per product element of each accepted listing API page (optionally of one product set)."""
    captures = L.product_set_filter(read_captures(spark, tables_dir), product_set)
    accepted = L.accepted_pages(L.labelled_listings(captures, API_KINDS))
    products = L.explode_products(L.with_json_shape(accepted))
    return products.select(
        "capture_id", *L.RUN, "page_index", "pos", "total", "product_id", "title", "price", "product"
    )


def crawl_date_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each capture's crawl time: a listing run's end time, or the capture day.

    The run's end time is a partially aggregated maximum joined back on the run
    key, so even a run holding a large share of the captures is reduced
    map-side instead of being gathered into one window partition.
    """
    captures = read_captures(spark, tables_dir).select("capture_id", "kind", "captured_at", *L.RUN)
    is_listing = F.coalesce(F.col("kind").isin(*L.LISTING_KINDS), F.lit(False))
    listing = L.join_on_run(captures.where(is_listing), L.run_crawl_time(captures), "left") \
        .withColumnRenamed("crawling_date", "crawl_ts")
    others = captures.where(~is_listing).withColumn("crawl_ts", F.lit(None).cast("timestamp_ntz"))
    stamped = listing.unionByName(others).withColumn(
        "crawl_date", F.to_date(F.coalesce("crawl_ts", "captured_at"))
    )
    return distinct_captures(stamped.select("capture_id", "kind", "crawl_ts", "crawl_date"))


def page_count(spark: SparkSession, tables_dir: str, paging_size: int = L.PAGING_SIZE,
               page_limit: int = L.API_PAGE_LIMIT) -> DataFrame:
    """Each listing API run's page count from its reported product total."""
    captures = read_captures(spark, tables_dir)
    runs = captures.where(F.col("kind") == "listing_json").select(*L.RUN).distinct()
    accepted = L.accepted_pages(L.page_facts(L.labelled_listings(captures, API_KINDS)))
    totals = (
        accepted.where(F.col("total").isNotNull())
        .groupBy(*L.RUN)
        .agg(F.min_by("total", "page_index").alias("total"))
    )
    joined = L.join_on_run(runs, totals, "left")
    return joined.withColumn("n_pages", L.page_count("total", paging_size, page_limit))


def page_manifest(spark: SparkSession, tables_dir: str, product_set: str = "model",
                  page_limit: int = L.API_PAGE_LIMIT, paging_size: int = L.PAGING_SIZE,
                  sort: str = L.SORT, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Listing page requests, pages 1 to ``page_limit``, for each category of a set."""
    categories = read_table(spark, tables_dir, "categories")
    cats = (
        categories.where(F.col("product_set") == product_set)
        .select("id", "ctg_param1", "ctg_param2")
        .distinct()
    )
    if page_limit < 1:
        cats = cats.where(F.lit(False))
    expanded = cats.select("*", F.explode(F.sequence(F.lit(1), F.lit(max(page_limit, 1)))).alias("page_index"))
    return expanded.select(
        "id",
        F.lit(product_set).alias("product_set"),
        "page_index",
        listing_url(base_url, F.col("ctg_param1"), F.col("ctg_param2"), F.col("page_index"),
                    paging_size, product_set, sort).alias("url"),
    )


UNION_FIXED = [*L.RUN, "page_index", "pos", "capture_id"]


def union_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All listing products of every run as one wide table, a column per product key.

    Keys missing from an element and JSON nulls are NULL; repeated products stay.
    A key whose values are all whole numbers or strings of digits is a bigint
    column, one with other numbers too a double, one with only booleans a
    boolean.  Everything else is text: strings as they are, lists and objects as
    JSON.  Only the table of keys and types reaches the Spark driver; it grows
    with the key vocabulary, not with the data.
    """
    checkpoint_root(spark)
    products = L.explode_products(L.with_json_shape(_accepted(spark, tables_dir, API_KINDS))).select(
        *UNION_FIXED, F.try_variant_get("p", "$", "map<string, variant>").alias("m")
    )
    texts = F.transform_values("m", lambda _, v: F.try_variant_get(v, "$", "string"))
    quoted = F.transform_values("m", lambda _, v: F.schema_of_variant(v) == "BOOLEAN")
    products = products.select(*UNION_FIXED, texts.alias("m"), quoted.alias("flags")).checkpoint()
    value = F.col("value")
    keys = (
        products.select(F.explode("m").alias("key", "value"), "flags").where(value.isNotNull())
        .groupBy("key").agg(
            F.bool_and(value.rlike(r"^-?[0-9]{1,18}$")).alias("bigint"),
            F.bool_and(value.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$")).alias("double"),
            F.bool_and(F.col("flags")[F.col("key")]).alias("boolean"),
        ).collect()
    )
    columns = []
    for row in sorted(keys, key=lambda r: r["key"]):
        kind = next((t for t in ("bigint", "double", "boolean") if row[t]), "string")
        name = row["key"] if row["key"] not in UNION_FIXED else f"product_{row['key']}"
        columns.append(F.col("m")[row["key"]].cast(kind).alias(name))
    return products.select(*UNION_FIXED, *columns)


def listing_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which top-level keys listing products carry, how often, and with which JSON types."""
    accepted = _accepted(spark, tables_dir, API_KINDS)
    products = L.explode_products(L.with_json_shape(accepted)).select("p")
    entries = products.select(
        F.explode(F.try_variant_get("p", "$", "map<string, variant>")).alias("key_name", "value")
    )
    first = F.substring(F.to_json("value"), 1, 1)
    json_type = (
        F.when(first == "{", "object").when(first == "[", "array").when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean").when(first == "n", "null").otherwise("number")
    )
    return entries.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("products"),
        F.array_join(F.sort_array(F.collect_set(json_type)), ",").alias("types"),
    )


def listing_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product entries of accepted browser listing pages, in page order."""
    accepted = _accepted(spark, tables_dir, BROWSER_KINDS)
    return L.entries_with_items(accepted).select(
        "capture_id", "run_id", "category_id", "page_index", "pos", "title", "product_url", "has_thumbnail"
    )


def listing_page_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item count and pagination of every ok-status browser listing page."""
    captures = read_captures(spark, tables_dir)
    pages = (
        captures.where((F.col("kind") == "listing_html") & (F.col("status") == 200))
        .select("capture_id", "kind", "run_id", "page_index", "body")
    )
    return distinct_captures(L.page_stats(parse_pages(pages)))


def browser_visit_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pages to open per browser run, in listing order over its kept pages."""
    accepted = _accepted(spark, tables_dir, BROWSER_KINDS)
    kept = L.kept_pages(L.with_json_shape(accepted), browser_limit=L.BROWSER_PAGE_LIMIT)
    entries = L.entries_with_items(kept).where(F.col("product_url").isNotNull())
    w = Window.partitionBy(*L.RUN).orderBy("page_index", "pos")
    return entries.select(
        *L.RUN, F.row_number().over(w).cast("long").alias("visit"),
        "page_index", "pos", "product_url", "title",
    )


def capture_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category run: captures, failures, pages tried, accepted and kept, attempts."""
    facts = L.page_facts(L.labelled_listings(read_captures(spark, tables_dir)))
    # Three aggregates read the labels: keep a narrow copy (no bodies) instead of
    # labelling the pages three times.
    checkpoint_root(spark)
    labelled = facts.checkpoint()
    label = F.col("status_label")
    per_run = labelled.groupBy(*L.RUN).agg(
        F.count_distinct("capture_id").alias("captures"),
        F.count_distinct(F.when(label == "ok", F.col("capture_id"))).alias("ok_captures"),
        F.count_distinct(F.when(label == "blocked", F.col("capture_id"))).alias("blocked"),
        F.count_distinct(F.when(label == "gateway_error", F.col("capture_id"))).alias("gateway_errors"),
        F.count_distinct("page_index").alias("pages_tried"),
        F.max("attempt").alias("max_attempt"),
        F.min("captured_at").alias("first_at"),
        F.max("captured_at").alias("last_at"),
    )
    accepted = L.accepted_pages(labelled)
    acc = accepted.groupBy(*L.RUN).agg(F.count(F.lit(1)).alias("accepted_pages"))
    kept = L.kept_pages(accepted).groupBy(*L.RUN).agg(F.count(F.lit(1)).alias("kept_pages"))
    out = L.join_on_run(L.join_on_run(per_run, acc, "left"), kept, "left")
    return out.select(
        *L.RUN, "captures", "ok_captures", "blocked", "gateway_errors", "pages_tried",
        F.coalesce("accepted_pages", F.lit(0)).cast("long").alias("accepted_pages"),
        F.coalesce("kept_pages", F.lit(0)).cast("long").alias("kept_pages"),
        "max_attempt", "first_at", "last_at",
    )


# Categories may share a romanized name, so their id separates their partitions.
SNAPSHOT_PARTITIONS = ["product_set", "category", "year", "week", "day", "category_id"]
SNAPSHOT_COLUMNS = [
    "run_id", "category_id", "product_set", "category", "ctg_fullname", "year", "week", "day",
    "page_index", "pos", "product_id", "product", "crawling_date",
]


def snapshot_rows(labelled: DataFrame, captures: DataFrame, categories: DataFrame,
                  iso_year: bool = False) -> DataFrame:
    """Weekly snapshot rows from labelled listing API captures.

    Products of each run's kept pages, stamped with the run's end time (the
    latest listing API capture of the run in ``captures``, failed attempts
    included), its year and two-digit ISO week, and the category's names.
    The year is the calendar year by default, so 2024-12-30 files under 2024,
    week 01; ``iso_year=True`` uses the ISO week-based year (2025) instead.
    """
    accepted = L.with_json_shape(L.accepted_pages(labelled))
    products = L.explode_products(L.kept_pages(accepted))
    stamped = L.join_on_run(products, L.run_crawl_time(captures, kinds=("listing_json",)), "left")
    names = category_names(categories).select(
        F.col("id").alias("_id"), F.col("product_set").alias("_set"), "category", "ctg_fullname"
    )
    joined = stamped.join(
        names,
        (stamped["category_id"] == names["_id"]) & (stamped["product_set"] == names["_set"]),
        "left",
    )
    return joined.select(
        *L.RUN, "category", "ctg_fullname",
        (iso_year_of("crawling_date") if iso_year else F.year("crawling_date")).alias("year"),
        week_label("crawling_date").alias("week"),
        F.to_date("crawling_date").alias("day"),
        "page_index", "pos", "product_id", "product", "crawling_date",
    )


def listing_weekly_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            product_set: str | None = None, iso_year: bool = False) -> DataFrame:
    """Captured listing API pages as weekly snapshot rows, written and published.

    Writes the snapshot partitioned by product set, category, year, week and day
    (a rerun replaces only that category's day), then writes the work list with
    the categories marked done that either listing path has finished.  Returns the snapshot table as written:
    in a fresh ``out_dir`` exactly this run's rows; in a reused one, also the
    partitions earlier runs left in place.
    """
    out = out_dir or work_dir(spark, "listing_snapshot")
    captures = L.product_set_filter(read_captures(spark, tables_dir), product_set)
    categories = read_table(spark, tables_dir, "categories")
    rows = snapshot_rows(L.labelled_listings(captures, API_KINDS), captures, categories, iso_year)
    write_snapshot(rows, f"{out}/snapshot", SNAPSHOT_PARTITIONS)
    write_table(mark_done(categories, L.finished_pairs(L.labelled_listings(captures))), f"{out}/categories")
    return read_snapshot(spark, f"{out}/snapshot", rows.schema)


def read_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a written snapshot back with its declared types (``week`` stays text)."""
    return spark.read.schema(schema).parquet(path).select(*SNAPSHOT_COLUMNS)


# -- DuckDB statements of the results ----------------------------------------------
# Independent statements of what the listing jobs return, over the tables
# registered as views by name.  Page checks use plain text patterns, which is
# enough for the simple block and gateway pages; tests compare the jobs with them.

_NUMERIC_JSON = "('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')"


def listing_flow_sql(kinds: tuple[str, ...] = L.LISTING_KINDS) -> str:
    """CTEs ``labelled``, ``accepted``, ``kept`` and ``products`` for listing captures of ``kinds``."""
    kind_list = ", ".join(f"'{k}'" for k in kinds)
    return f"""
WITH c AS (SELECT DISTINCT ON (capture_id) * FROM captures),
labelled AS (
  SELECT *, CASE
    WHEN status IS NULL OR status <> 200 THEN 'http_error'
    WHEN body IS NULL OR body = '' THEN 'empty'
    WHEN regexp_extract(body, '<title[^>]*>([^<]*)</title>', 1)
         IN ('504 Gateway Timeout', 'ERROR: The requested URL could not be retrieved') THEN 'gateway_error'
    WHEN regexp_extract(body, '<div class="head">([^<]*)</div>', 1)
         IN ('비정상적 요청이 감지되었습니다.', '부적절한 요청입니다.')
      OR regexp_extract(body, '<div class="desc">([^<]*)</div>', 1)
         = '부적절한 요청으로 서비스 연결이 일시적으로 제한 되었습니다.' THEN 'blocked'
    WHEN kind = 'listing_html' AND NOT regexp_matches(body, '<span[^>]*class="[^"]*subFilter_num') THEN 'no_counter'
    WHEN kind = 'listing_json' AND NOT json_valid(body) THEN 'invalid_json'
    ELSE 'ok' END AS status_label,
    CASE WHEN kind = 'listing_json' AND json_valid(body) THEN body END AS jbody
  FROM c),
accepted AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, category_id, product_set, page_index
                                 ORDER BY attempt NULLS LAST, captured_at, capture_id) AS rn
    FROM labelled WHERE kind IN ({kind_list}) AND status_label = 'ok')
  WHERE rn = 1),
usable AS (
  SELECT * FROM accepted
  WHERE page_index BETWEEN 1 AND (CASE WHEN kind = 'listing_json' THEN 10 ELSE 21 END)
    AND (kind <> 'listing_json' OR (json_type(jbody, '$.shoppingResult.total') IN {_NUMERIC_JSON}
                                    AND json_type(jbody, '$.shoppingResult.products') = 'ARRAY'))),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, category_id, product_set
                                               ORDER BY page_index) AS k FROM usable)
  WHERE page_index = k),
products AS (
  SELECT a.capture_id, a.run_id, a.category_id, a.product_set, a.page_index, CAST(g.i AS INTEGER) AS pos,
    CASE WHEN json_type(a.jbody, '$.shoppingResult.total') IN {_NUMERIC_JSON}
         THEN CAST(json_extract(a.jbody, '$.shoppingResult.total') AS BIGINT) END AS total,
    json_extract_string(e.p, '$.id') AS product_id,
    json_extract_string(e.p, '$.productTitle') AS title,
    CASE WHEN json_type(e.p, '$.price') IN {_NUMERIC_JSON} THEN CAST(json_extract(e.p, '$.price') AS BIGINT)
         WHEN json_type(e.p, '$.price') = 'VARCHAR'
              AND regexp_matches(json_extract_string(e.p, '$.price'), '^[0-9]+$')
         THEN TRY_CAST(json_extract_string(e.p, '$.price') AS BIGINT) END AS price,
    e.p AS product, a.captured_at
  FROM (SELECT * FROM accepted WHERE json_type(jbody, '$.shoppingResult.products') = 'ARRAY') a,
    LATERAL (SELECT unnest(generate_series(1, json_array_length(a.jbody, '$.shoppingResult.products')::BIGINT)) AS i) g,
    LATERAL (SELECT json_extract(a.jbody, '$.shoppingResult.products[' || (g.i - 1) || ']')::VARCHAR AS p) e)
"""


RESPONSE_STATUS_SQL = listing_flow_sql() + "SELECT capture_id, kind, status_label FROM labelled"

ACCEPTED_ATTEMPT_SQL = listing_flow_sql() + """
SELECT run_id, category_id, product_set, page_index, capture_id, attempt FROM accepted"""

VALID_PAGE_PREFIX_SQL = listing_flow_sql() + """
SELECT run_id, category_id, product_set, page_index, capture_id FROM kept"""

LISTING_PRODUCTS_SQL = listing_flow_sql() + """
SELECT capture_id, run_id, category_id, product_set, page_index, pos, total, product_id, title, price, product
FROM products"""

CRAWL_DATE_STAMP_SQL = """
WITH c AS (SELECT DISTINCT ON (capture_id) * FROM captures),
runs AS (SELECT run_id, category_id, product_set, max(captured_at) AS t FROM c
         WHERE kind IN ('listing_json', 'listing_html') GROUP BY ALL)
SELECT c.capture_id, c.kind,
  CASE WHEN c.kind IN ('listing_json', 'listing_html') THEN r.t END AS crawl_ts,
  CAST(CASE WHEN c.kind IN ('listing_json', 'listing_html') THEN r.t ELSE c.captured_at END AS DATE) AS crawl_date
FROM c LEFT JOIN runs r
  ON c.kind IN ('listing_json', 'listing_html') AND c.run_id IS NOT DISTINCT FROM r.run_id
 AND c.category_id IS NOT DISTINCT FROM r.category_id AND c.product_set IS NOT DISTINCT FROM r.product_set"""

PAGE_COUNT_SQL = listing_flow_sql() + f"""
, runs AS (SELECT DISTINCT run_id, category_id, product_set FROM labelled WHERE kind = 'listing_json'),
t AS (SELECT run_id, category_id, product_set,
             arg_min(CAST(json_extract(jbody, '$.shoppingResult.total') AS BIGINT), page_index) AS total
      FROM accepted WHERE kind = 'listing_json' AND json_type(jbody, '$.shoppingResult.total') IN {_NUMERIC_JSON}
      GROUP BY ALL)
SELECT r.run_id, r.category_id, r.product_set, t.total,
  CAST(CASE WHEN t.total IS NOT NULL THEN LEAST(CEIL(t.total / 80.0), 10) END AS INTEGER) AS n_pages
FROM runs r LEFT JOIN t ON r.run_id IS NOT DISTINCT FROM t.run_id
  AND r.category_id IS NOT DISTINCT FROM t.category_id AND r.product_set IS NOT DISTINCT FROM t.product_set"""

PAGE_MANIFEST_SQL = """
SELECT c.id, 'model' AS product_set, CAST(g.page_index AS INTEGER) AS page_index,
  'https://search.shopping.test/api/search/category/' || c.ctg_param1 || '?catId=' || c.ctg_param2
  || '&eq=&iq=&pagingIndex=' || g.page_index || '&pagingSize=80&productSet=model&sort=rel&viewType=list&xq=' AS url
FROM (SELECT DISTINCT id, ctg_param1, ctg_param2 FROM categories WHERE product_set = 'model') c,
     range(1, 11) g(page_index)"""

LISTING_KEY_PROFILE_SQL = listing_flow_sql(("listing_json", "listing_html")) + """
, keyed AS (SELECT unnest(json_keys(product)) AS key_name, product FROM products
            WHERE json_type(product) = 'OBJECT'),
typed AS (SELECT key_name, CASE json_type(product, '$."' || key_name || '"')
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS t FROM keyed)
SELECT key_name, count(*) AS products, string_agg(DISTINCT t, ',' ORDER BY t) AS types
FROM typed GROUP BY key_name"""

CAPTURE_HEALTH_REPORT_SQL = listing_flow_sql() + """
, per_run AS (
  SELECT run_id, category_id, product_set, count(*) AS captures,
    count(*) FILTER (WHERE status_label = 'ok') AS ok_captures,
    count(*) FILTER (WHERE status_label = 'blocked') AS blocked,
    count(*) FILTER (WHERE status_label = 'gateway_error') AS gateway_errors,
    count(DISTINCT page_index) AS pages_tried, max(attempt) AS max_attempt,
    min(captured_at) AS first_at, max(captured_at) AS last_at
  FROM labelled WHERE kind IN ('listing_json', 'listing_html') GROUP BY ALL),
acc AS (SELECT run_id, category_id, product_set, count(*) AS n FROM accepted GROUP BY ALL),
kep AS (SELECT run_id, category_id, product_set, count(*) AS n FROM kept GROUP BY ALL)
SELECT p.run_id, p.category_id, p.product_set, p.captures, p.ok_captures, p.blocked, p.gateway_errors,
  p.pages_tried, coalesce(a.n, 0) AS accepted_pages, coalesce(k.n, 0) AS kept_pages,
  p.max_attempt, p.first_at, p.last_at
FROM per_run p
LEFT JOIN acc a ON p.run_id IS NOT DISTINCT FROM a.run_id AND p.category_id IS NOT DISTINCT FROM a.category_id
  AND p.product_set IS NOT DISTINCT FROM a.product_set
LEFT JOIN kep k ON p.run_id IS NOT DISTINCT FROM k.run_id AND p.category_id IS NOT DISTINCT FROM k.category_id
  AND p.product_set IS NOT DISTINCT FROM k.product_set"""

_SNAPSHOT_SELECT = """
, crawl AS (SELECT run_id, category_id, product_set, max(captured_at) AS crawling_date
            FROM labelled WHERE kind = 'listing_json' GROUP BY ALL),
names AS (SELECT id, product_set, min(ctg_name_eng) AS category, min(ctg_fullname) AS ctg_fullname
          FROM categories GROUP BY ALL),
snap AS (
  SELECT p.run_id, p.category_id, p.product_set, n.category, n.ctg_fullname,
    CAST(year(cr.crawling_date) AS INTEGER) AS year,
    lpad(CAST(weekofyear(cr.crawling_date) AS VARCHAR), 2, '0') AS week,
    CAST(cr.crawling_date AS DATE) AS day, p.page_index, p.pos, p.product_id, p.product, cr.crawling_date
  FROM products p
  JOIN kept k ON p.capture_id = k.capture_id
  JOIN crawl cr ON p.run_id IS NOT DISTINCT FROM cr.run_id AND p.category_id IS NOT DISTINCT FROM cr.category_id
    AND p.product_set IS NOT DISTINCT FROM cr.product_set
  LEFT JOIN names n ON n.id = p.category_id AND n.product_set = p.product_set)
"""

LISTING_WEEKLY_SNAPSHOT_SQL = listing_flow_sql(("listing_json",)) + _SNAPSHOT_SELECT + "SELECT * FROM snap"
