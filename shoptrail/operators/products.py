"""Product pages: details, header attributes, options, rejects and typed records.

All functions take product captures already parsed by the HTML stage and
labelled (``status_label``), and return column expressions or frames built
from the raw ``page`` fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.columns import (
    UNKNOWN_DATE,
    breadcrumb_parts,
    clean_number,
    clean_won_price,
    month_to_date,
    rating,
)

# Header cell labels in the order they are tried: registered (month), maker,
# brand, hearts.  A cell reading exactly "brand catalogue" carries no label.
CELL_LABELS = ("등록일", "제조사", "브랜드", "찜하기")
BRAND_CATALOGUE = "브랜드 카탈로그"


def cell_label(text: Column) -> Column:
    """The first label a header cell's text contains, NULL for none."""
    expr = F.when(text == BRAND_CATALOGUE, F.lit(None).cast("string"))
    for label in CELL_LABELS:
        expr = expr.when(text.contains(label), F.lit(label))
    return expr


def _labelled_cells() -> Column:
    return F.transform(
        F.coalesce(F.col("page.cells"), F.array()),
        lambda c: F.struct(cell_label(c["text"]).alias("label"), c["em"].alias("em")),
    )


def attribute_value(label: str) -> Column:
    """Value (first ``em`` text) of the last cell carrying ``label``, NULL if none."""
    hits = F.filter(_labelled_cells(), lambda c: c["label"] == label)
    return F.try_element_at(hits, F.lit(-1))["em"]


def reject_reason() -> Column:
    """First reason a product capture is rejected, NULL when it is accepted."""
    page = F.col("page")
    parts = breadcrumb_parts(page["breadcrumb"])
    unvalued = F.exists(_labelled_cells(), lambda c: c["label"].isNotNull() & c["em"].isNull())
    return (
        F.when(F.col("status_label") != "ok", F.lit("bad_status"))
        .when(page["name"].isNull(), F.lit("no_name"))
        .when(clean_won_price(page["price"]).isNull(), F.lit("no_price"))
        .when(page["breadcrumb"].isNull() | (F.size(parts) < 4), F.lit("short_breadcrumb"))
        .when(unvalued, F.lit("attribute_without_value"))
    )


def details(pages: DataFrame) -> DataFrame:
    """Name, URL, lowest price, four category levels, rating and review count."""
    parts = breadcrumb_parts(F.col("page.breadcrumb"))
    return pages.select(
        "*",
        F.col("page.name").alias("name"),
        clean_won_price(F.col("page.price")).alias("prd_price"),
        *[F.get(parts, i).alias(f"ctg_{i + 1}") for i in range(4)],
        rating(F.col("page.grade")).alias("rate"),
        clean_number(F.col("page.review_cnt")).alias("review_cnt"),
    )


def attributes(pages: DataFrame) -> DataFrame:
    """Registration month, maker, brand and heart count from the header cells."""
    registered, maker, brand, hearts = CELL_LABELS
    return pages.select(
        "*",
        month_to_date(attribute_value(registered)).alias("registration_date"),
        attribute_value(maker).alias("company"),
        attribute_value(brand).alias("brand"),
        clean_number(attribute_value(hearts)).alias("heart"),
    )


def records(pages: DataFrame) -> DataFrame:
    """Typed product records with the stored table's defaults for missing values."""
    both = attributes(details(pages))
    return both.select(
        "capture_id", "captured_at", "name", "url",
        F.to_date("captured_at").alias("crawling_date"),
        F.coalesce("registration_date", F.lit(UNKNOWN_DATE).cast("date")).alias("registration_date"),
        F.coalesce("company", F.lit("")).alias("company"),
        F.coalesce("brand", F.lit("")).alias("brand"),
        F.coalesce("heart", F.lit(0).cast("long")).alias("heart"),
        F.coalesce("rate", F.lit(0).cast("decimal(2,1)")).alias("rate"),
        F.coalesce("review_cnt", F.lit(0).cast("long")).alias("review_cnt"),
        "prd_price", "ctg_1", "ctg_2", "ctg_3", "ctg_4",
    )


def options(pages: DataFrame) -> DataFrame:
    """Options of each page, up to (not including) the first broken item.

    An item is broken when it lacks its name or price span, or its price is not
    a number; earlier items stay.
    """
    typed = F.transform(
        F.coalesce(F.col("page.options"), F.array()),
        lambda o: F.struct(o["name"].alias("option_name"), clean_won_price(o["price"]).alias("option_price")),
    )
    broken = F.array_position(
        F.transform(typed, lambda o: o["option_name"].isNull() | o["option_price"].isNull()), True
    )
    valid = F.when(broken > 0, F.slice(typed, 1, broken - 1)).otherwise(typed)
    exploded = pages.select("*", F.posexplode(valid).alias("_pos0", "o"))
    return exploded.select(
        "*",
        F.col("page.name").alias("name"),
        (F.col("_pos0") + 1).cast("int").alias("pos"),
        F.col("o.option_name").alias("option_name"),
        F.col("o.option_price").alias("option_price"),
    ).drop("_pos0", "o")


def name_to_id(product_info: DataFrame) -> DataFrame:
    """The smallest stored id per exact name: ``(name, id)``."""
    return product_info.groupBy("name").agg(F.min("id").alias("id"))


def resolve(rows: DataFrame, name_col: str, product_info: DataFrame) -> DataFrame:
    """Attach ``id``: the smallest stored id whose name equals ``name_col`` exactly.

    A left join keeps unmatched rows (id NULL).  The name map is one row per
    name; adaptive execution broadcasts it when its measured size is small and
    splits a hot name's partition otherwise.  Rows without a name match nothing
    and are spread over the partitions by their values.
    """
    names = name_to_id(product_info).withColumnRenamed("name", "_name")
    spread = F.concat(F.lit("\0"), F.hash(*[F.col(c) for c, t in rows.dtypes if "map" not in t and "variant" not in t]).cast("string"))
    keyed = rows.withColumn("_lookup", F.coalesce(F.col(name_col), spread))
    return keyed.join(names, F.col("_lookup") == F.col("_name"), "left").drop("_lookup", "_name")
