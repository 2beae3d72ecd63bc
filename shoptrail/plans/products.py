"""Product page jobs: rejects, details, attributes, options, records and identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import products as P
from shoptrail.operators.graph import url_name_components
from shoptrail.operators.html_stage import parse_pages
from shoptrail.plans.common import accepted_products, product_pages
from shoptrail.session import work_dir
from shoptrail.sources.sinks import write_table
from shoptrail.sources.tables import distinct_captures, read_captures, read_table


def product_capture_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every product capture with its reject reason (NULL when accepted).

    Rejected pages are written, with their reason and envelope, to a quarantine
    table so they can be inspected and replayed rather than lost.
    """
    labelled = product_pages(read_captures(spark, tables_dir)).select(
        "capture_id", "url", "captured_at", "status_label", "reject_reason"
    )
    out = out_dir or work_dir(spark, "product_capture_rejects")
    written = spark.read.schema(labelled.schema).parquet(write_table(labelled, f"{out}/labels"))
    write_table(written.where(F.col("reject_reason").isNotNull()), f"{out}/quarantine")
    return written.select("capture_id", "reject_reason")


def product_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, URL, lowest price, category levels, rating and review count per accepted page."""
    pages = P.details(accepted_products(read_captures(spark, tables_dir)))
    return pages.select(
        "capture_id", "name", "url", "prd_price", "ctg_1", "ctg_2", "ctg_3", "ctg_4", "rate", "review_cnt"
    )


def product_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration month, maker, brand and hearts per accepted product page."""
    pages = P.attributes(accepted_products(read_captures(spark, tables_dir)))
    return pages.select("capture_id", "registration_date", "company", "brand", "heart")


def product_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Options with prices of each accepted product page, up to the first broken one."""
    pages = P.options(accepted_products(read_captures(spark, tables_dir)))
    return pages.select("capture_id", "name", "pos", "option_name", "option_price")


def product_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed, defaulted product record per accepted product page."""
    return P.records(accepted_products(read_captures(spark, tables_dir)))


def resolve_product_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored product id behind each product, chart and review page's floating-tab name."""
    captures = read_captures(spark, tables_dir)
    pages = captures.where(
        F.col("kind").isin("product", "chart", "review") & (F.col("status") == 200)
    ).select("capture_id", "kind", "body")
    names = distinct_captures(parse_pages(pages, common_only=True)).select(
        "capture_id", "kind", F.col("page.float_name").alias("lookup_name")
    )
    resolved = P.resolve(names, "lookup_name", read_table(spark, tables_dir, "product_info"))
    return resolved.select("capture_id", "kind", "lookup_name", "id")


def _pieces(size: Column, parts: int) -> Column:
    """``size`` characters cut into ``parts`` pieces: number, first character (from 0) and length of each."""
    return F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.struct(
        i.alias("piece"), F.floor(i * size / parts).cast("int").alias("at"),
        (F.floor((i + 1) * size / parts) - F.floor(i * size / parts)).cast("int").alias("length")))


def near_names(wanted: DataFrame, stored: DataFrame, max_edits: int) -> DataFrame:
    """``(lookup_name, name, edits)`` for all names within ``max_edits`` inserted, deleted or replaced characters.

    A stored name is cut into one piece more than edits are allowed, so one piece
    stands unchanged in every name in reach, moved by the edits at most.  Names
    that share such a piece meet in an equi-join; only those are compared.
    """
    edits, size = F.lit(max_edits), F.length("name")
    pieces = stored.select("name", size.alias("size"), F.explode(_pieces(size, max_edits + 1)).alias("p")).select(
        "name", "size", "p.piece", F.substring(F.col("name"), F.col("p.at") + 1, F.col("p.length")).alias("part"))
    length = F.length("lookup_name")
    sizes = wanted.select("lookup_name", F.explode(F.sequence(F.greatest(length - edits, F.lit(0)), length + edits)).alias("size"))
    places = sizes.select("lookup_name", "size", F.explode(_pieces(F.col("size"), max_edits + 1)).alias("p"))
    moved = places.select("lookup_name", "size", "p.*", F.explode(
        F.sequence(F.greatest(F.col("p.at") - edits, F.lit(0)), F.col("p.at") + edits)).alias("start"))
    parts = moved.select("lookup_name", "size", "piece", F.substring(F.col("lookup_name"), F.col("start") + 1, F.col("length")).alias("part"))
    pairs = parts.distinct().join(pieces, ["size", "piece", "part"]).select("lookup_name", "name").distinct()
    compared = pairs.withColumn("edits", F.levenshtein("lookup_name", "name", max_edits))
    return compared.where("edits >= 0")


def product_name_matches(spark: SparkSession, tables_dir: str, max_edits: int = 2) -> DataFrame:
    """Stored products whose name is nearly that of captured pages without an exact match.

    The pages' prices and reviews are lost unless someone accepts a match, so all
    products in reach are listed, with the number of captures that wait for them.
    """
    lost = resolve_product_id(spark, tables_dir).where("lookup_name is not null and id is null")
    wanted = lost.groupBy("lookup_name").agg(F.countDistinct("capture_id").alias("captures"))
    products = read_table(spark, tables_dir, "product_info").select("id", "name").distinct()
    found = near_names(wanted.select("lookup_name"), products.select("name").distinct(), max_edits)
    return found.join(wanted, "lookup_name").join(products, "name").select("lookup_name", "id", "name", "edits", "captures")


def product_identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product URLs linked through shared names, grouped into connected components."""
    pages = P.details(accepted_products(read_captures(spark, tables_dir)))
    edges = pages.select("url", "name").where(F.col("url").isNotNull() & F.col("name").isNotNull())
    return url_name_components(edges)
