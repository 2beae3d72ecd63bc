"""Market jobs: seller shares, price indices and alerts, brands and product histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import iso_week, iso_year
from shoptrail.operators import prices as PR
from shoptrail.operators import products as P
from shoptrail.plans.common import accepted_products, ok_pages
from shoptrail.plans.prices import CHART_COLUMNS
from shoptrail.session import work_dir
from shoptrail.sources.sinks import write_table
from shoptrail.sources.tables import read_captures, read_table

CATEGORY = ["ctg_1", "ctg_2", "ctg_3", "ctg_4"]


def _week(date: str) -> Column:
    """The Monday of a date's ISO week."""
    return F.date_trunc("week", date).cast("date").alias("monday")


def seller_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seller store's share of six-month sales, per product and per category.

    Of the repeated observations of a seller page and option, the latest counts,
    the largest on a tie.  Totals are joined back rather than taken over a
    window, so a category with most of the sales is reduced before it is shuffled.
    """
    sales = read_table(spark, tables_dir, "new_prd_sales").unionByName(read_table(spark, tables_dir, "prd_sales_archive"))
    latest = sales.groupBy("id", "url", "option_name").agg(
        F.max(F.struct("crawling_date", "sales_6months"))["sales_6months"].alias("sales_6months"))
    store = F.substring_index("url", "/products/", 1).alias("store")
    by_product = latest.groupBy("id", store).agg(F.sum("sales_6months").alias("sales_6months"))
    products = read_table(spark, tables_dir, "product_info").select("id", *CATEGORY)
    placed = by_product.join(products.withColumn("listed", F.lit(True)), "id", "left")

    def shares(rows: DataFrame, keys: list[str], level: str) -> DataFrame:
        totals = rows.groupBy(*keys).agg(F.sum("sales_6months").alias("total"))
        share = F.when(F.col("total") != 0, F.col("sales_6months") / F.col("total"))
        return rows.join(totals, keys).select(
            F.lit(level).alias("level"), "id", *CATEGORY, "store", "sales_6months", share.alias("share"))

    by_category = placed.where("listed").groupBy(*CATEGORY, "store").agg(F.sum("sales_6months").alias("sales_6months"))
    return shares(placed, ["id"], "product").unionByName(
        shares(by_category.withColumn("id", F.lit(None).cast("long")), CATEGORY, "category"))


def category_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A chained weekly price index per category, from products priced in both neighbouring weeks."""
    products = read_table(spark, tables_dir, "product_info").select("id", *CATEGORY)
    daily = PR.gap_fill(read_table(spark, tables_dir, "lowest_price_info").join(products, "id", "left_semi"))
    weekly = daily.groupBy("id", _week("date")).agg(F.min("lowest_price").alias("price")).where("price > 0")
    before = Window.partitionBy("id").orderBy("monday")
    last = F.when(F.lag("monday").over(before) == F.date_sub("monday", 7), F.lag("price").over(before))
    moves = weekly.withColumn("log_change", F.log(F.col("price") / last)).join(products, "id")
    weeks = moves.groupBy(*CATEGORY, "monday").agg(
        F.count(F.lit(1)).alias("products"), F.count("log_change").alias("matched"), F.avg("log_change").alias("log_change"))
    so_far = Window.partitionBy(*CATEGORY).orderBy("monday")  # one row per week
    return weeks.select(
        *CATEGORY, iso_year("monday").alias("iso_year"), iso_week("monday").alias("iso_week"), "products", "matched",
        F.exp("log_change").alias("change"),
        (100 * F.exp(F.sum(F.coalesce("log_change", F.lit(0.0))).over(so_far))).alias("price_index"))


def product_price_alerts(spark: SparkSession, tables_dir: str, min_drop: float = 0.1) -> DataFrame:
    """Products whose captured lowest price fell by more than ``min_drop`` from one ISO week to the next."""
    charts = ok_pages(read_captures(spark, tables_dir), "chart", [*CHART_COLUMNS, "category_id"])
    points = PR.chart_points(charts).where(F.col("product_url").isNotNull())
    weekly = points.groupBy("category_id", "product_url", _week("date")).agg(F.min("price").alias("price"))
    before = Window.partitionBy("category_id", "product_url").orderBy("monday")
    last = F.when(F.lag("monday").over(before) == F.date_sub("monday", 7), F.lag("price").over(before))
    drop = (F.col("prev_price") - F.col("price")) / F.col("prev_price")
    falls = weekly.withColumn("prev_price", last).where("prev_price > 0").withColumn("drop_share", drop)
    return falls.where(F.col("drop_share") > min_drop).select(
        "category_id", "product_url", iso_year("monday").alias("iso_year"), iso_week("monday").alias("iso_week"),
        "prev_price", "price", "drop_share")


def _words(text: str) -> Column:
    """Lower-case words between white space of any kind."""
    return F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda w: w != "")


def brand_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored products with unknown brands filled in from known brands that their names mention.

    The brand that starts earliest in the name wins, the longest of those.  Names
    meet brands through an equi-join on runs of words as long as brands have.
    """
    products = read_table(spark, tables_dir, "product_info").select("id", "name", "brand")
    unknown = F.size(_words("brand")) == 0
    brands = (
        products.where(~unknown).groupBy("brand").count().withColumn("words", _words("brand"))
        .groupBy("words").agg(F.min_by("brand", F.struct(-F.col("count"), "brand")).alias("found"))
    )
    sizes = F.array(*[F.lit(r[0]) for r in brands.select(F.size("words")).distinct().orderBy(F.size("words")).collect()] or [F.lit(0)])
    names = products.where(unknown).select("name").distinct().withColumn("words", _words("name"))
    runs = (
        names.select("name", "words", F.posexplode("words").alias("start", "_")).select("*", F.explode(sizes).alias("size"))
        .where("size > 0 and start + size <= size(words)")
        .select("name", "start", "size", F.slice("words", F.col("start") + 1, F.col("size")).alias("words"))
    )
    filled = runs.join(brands, "words").groupBy("name").agg(
        F.min_by("found", F.struct("start", -F.col("size"))).alias("found"))
    return products.join(filled, "name", "left").select(
        "id", "name", F.when(~unknown, F.col("brand")).otherwise(F.coalesce("found", F.lit(""))).alias("brand"),
        (unknown & F.col("found").isNotNull()).alias("imputed"))


VERSION_VALUES = ["url", "registration_date", "company", "brand", "heart", "rate", "review_cnt", "prd_price", *CATEGORY]


def product_change_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every product's record history: one version per change, with the dates it was valid.

    The stored record comes first, then the captured ones by capture time.  The
    history is written below ``out_dir`` and returned as written.
    """
    columns = ["name", "crawling_date", *VERSION_VALUES]
    stored = read_table(spark, tables_dir, "product_info").groupBy("name").agg(
        F.min_by(F.struct(*columns[1:]), "id").alias("r")).select("name", "r.*")
    captured = P.records(accepted_products(read_captures(spark, tables_dir)))
    never = F.lit(None)
    records = stored.select(*columns, never.cast("timestamp_ntz").alias("captured_at"), never.cast("long").alias("capture_id")) \
        .unionByName(captured.select(*columns, "captured_at", "capture_id"))
    order = Window.partitionBy("name").orderBy(F.col("captured_at").asc_nulls_first(), "capture_id")
    values = F.struct(*VERSION_VALUES)
    fresh = F.row_number().over(order) == 1
    changed = fresh | ~F.lag(values).over(order).eqNullSafe(values)
    numbered = records.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(order).cast("int"))
    place = F.struct(F.col("captured_at").isNotNull(), "captured_at", "capture_id")
    versions = numbered.groupBy("name", "version").agg(
        F.min_by("crawling_date", place).alias("valid_from"), F.max_by("crawling_date", place).alias("last_seen"),
        F.min_by(values, place).alias("v"))
    ended = F.lead("valid_from").over(Window.partitionBy("name").orderBy("version"))
    history = versions.select("name", "version", "valid_from", ended.alias("valid_to"), "last_seen", "v.*")
    path = write_table(history, f"{out_dir or work_dir(spark, 'product_history')}/product_history")
    return spark.read.schema(history.schema).parquet(path)


# -- DuckDB statements of the results ----------------------------------------------

SELLER_SHARE_SQL = """
WITH o AS (SELECT * FROM new_prd_sales UNION ALL SELECT * FROM prd_sales_archive),
l AS (SELECT id, url, sales_6months AS s FROM o
      QUALIFY row_number() OVER (PARTITION BY id, url, option_name ORDER BY crawling_date DESC, sales_6months DESC) = 1),
p AS (SELECT id, split_part(url, '/products/', 1) AS store, sum(s) AS s FROM l GROUP BY ALL),
c AS (SELECT i.ctg_1, i.ctg_2, i.ctg_3, i.ctg_4, store, sum(s) AS s FROM p JOIN product_info i USING (id) GROUP BY ALL)
SELECT 'product', p.id, i.ctg_1, i.ctg_2, i.ctg_3, i.ctg_4, store, CAST(s AS BIGINT),
  CAST(s AS DOUBLE) / nullif(sum(s) OVER (PARTITION BY p.id), 0)
FROM p LEFT JOIN product_info i ON p.id = i.id
UNION ALL
SELECT 'category', NULL, ctg_1, ctg_2, ctg_3, ctg_4, store, CAST(s AS BIGINT),
  CAST(s AS DOUBLE) / nullif(sum(s) OVER (PARTITION BY ctg_1, ctg_2, ctg_3, ctg_4), 0) FROM c"""
