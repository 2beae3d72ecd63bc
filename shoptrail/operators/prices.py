"""Price charts and stored lowest-price series.

Chart pages show two axis ticks (``MM.DD``) and, on hover, one price per point.
Ticks carry no year, so a tick is placed at its latest valid occurrence on or
before the capture day, and the second tick at its next occurrence after the
first; this stays right across a year end and for 29 February.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import clean_number, iso_week, iso_year

# Years searched back (tick 1) or forward (tick 2) for a valid month and day;
# eight years always include a leap year.
_YEARS = 8


def _tick_month_day(tick: Column) -> tuple[Column, Column]:
    pattern = r"^\s*([0-9]{1,2})\.([0-9]{1,2})\.?\s*$"
    month = F.regexp_extract(tick, pattern, 1)
    day = F.regexp_extract(tick, pattern, 2)
    return (F.when(month != "", month.cast("int")), F.when(day != "", day.cast("int")))


def _date_in_year(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), F.lpad(month.cast("string"), 2, "0"),
                       F.lpad(day.cast("string"), 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def _is_leap_day(month: Column, day: Column) -> Column:
    return (month == 2) & (day == 29)


def latest_on_or_before(tick: Column, anchor: Column) -> Column:
    """The latest valid date with the tick's month and day on or before ``anchor``.

    Any other day is this year's or last year's; only 29 February may need a
    search back to the last leap year.
    """
    month, day = _tick_month_day(tick)
    this_year = _date_in_year(F.year(anchor), month, day)
    last_year = _date_in_year(F.year(anchor) - 1, month, day)
    leap = F.try_element_at(
        F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(_YEARS)),
                        lambda k: _date_in_year(F.year(anchor) - k, month, day)),
            lambda d: d <= anchor,
        ),
        F.lit(1),
    )
    return (
        F.when(_is_leap_day(month, day), leap)
        .when(this_year <= anchor, this_year)
        .otherwise(last_year)
    )


def first_after(tick: Column, anchor: Column) -> Column:
    """The first valid date with the tick's month and day after ``anchor``."""
    month, day = _tick_month_day(tick)
    this_year = _date_in_year(F.year(anchor), month, day)
    next_year = _date_in_year(F.year(anchor) + 1, month, day)
    leap = F.try_element_at(
        F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(_YEARS)),
                        lambda k: _date_in_year(F.year(anchor) + k, month, day)),
            lambda d: d > anchor,
        ),
        F.lit(1),
    )
    return (
        F.when(_is_leap_day(month, day), leap)
        .when(this_year > anchor, this_year)
        .otherwise(next_year)
    )


def chart_points(charts: DataFrame, year_rule: str = "latest") -> DataFrame:
    """Date and price of every chart point.

    Ticks are two points apart: point j is ``date1 + floor(j * days / 2)``.  A
    second tick reading ``1`` puts every point on date1.  Points without a
    price are dropped and the rest keep their j; charts whose ticks cannot be
    dated give no rows.

    ``year_rule="latest"`` places tick 1 at its latest occurrence on or before
    the capture day and tick 2 at its next occurrence after that.
    ``year_rule="capture"`` gives both ticks the capture's year, as a naive
    reading of the chart does (last year's ticks then land in the future).
    """
    if year_rule not in ("latest", "capture"):
        raise ValueError(f"unknown year_rule {year_rule!r}")
    tick1 = F.get(F.col("page.ticks"), 0)
    tick2 = F.get(F.col("page.ticks"), 1)
    day = F.to_date("captured_at")
    if year_rule == "capture":
        first = _date_in_year(F.year(day), *_tick_month_day(tick1))
        second = _date_in_year(F.year(day), *_tick_month_day(tick2))
    else:
        first = latest_on_or_before(tick1, day)
        second = first_after(tick2, F.col("date1"))
    dated = charts.withColumn("date1", first)
    dated = dated.withColumn("one", F.coalesce(tick2 == "1", F.lit(False))).withColumn(
        "date2", F.when(~F.col("one"), second)
    )
    dated = dated.where(F.col("date1").isNotNull() & (F.col("one") | F.col("date2").isNotNull()))
    points = dated.select("*", F.posexplode("tooltips").alias("j", "tip"))
    offset = F.when(F.col("one"), F.lit(0)).otherwise(F.floor(F.col("j") * F.datediff("date2", "date1") / 2))
    return (
        points.withColumn("j", F.col("j").cast("int"))
        .withColumn("price", clean_number("tip"))
        .where(F.col("price").isNotNull())
        .withColumn("date", F.date_add("date1", offset.cast("int")))
        .drop("tip", "date1", "date2", "one")
    )


def history(points: DataFrame) -> DataFrame:
    """Distinct (product_url, date, price) with the number of points behind each.

    ``seq`` numbers a product's rows by date, then price as a number.  The
    window runs per product after the aggregation, so a product holds at most
    one row per distinct dated price.
    """
    pairs = points.groupBy("product_url", "date", "price").agg(F.count(F.lit(1)).alias("n_points"))
    w = Window.partitionBy("product_url").orderBy("date", "price")
    return pairs.select(
        "product_url", "date", "price", F.row_number().over(w).cast("int").alias("seq"), "n_points"
    )


def gap_fill(prices: DataFrame) -> DataFrame:
    """Daily series per id from its first to its last stored date, gaps carried forward.

    Each stored day (smallest price of the day) is expanded to the days before
    the next stored day, so no join against a calendar is needed and a product
    only ever holds one row per stored date in the window.
    """
    daily = prices.groupBy("id", "date").agg(F.min("lowest_price").alias("lowest_price"))
    w = Window.partitionBy("id").orderBy("date")
    spans = daily.withColumn("next_date", F.lead("date").over(w))
    last_day = F.coalesce(F.date_sub("next_date", 1), F.col("date"))
    days = spans.select(
        "id", "lowest_price", F.col("date").alias("stored"),
        F.explode(F.sequence("date", last_day)).alias("date"),
    )
    return days.select(
        "id", "date", "lowest_price", (F.col("date") != F.col("stored")).alias("imputed")
    )


def weekly_summary(prices: DataFrame) -> DataFrame:
    """Lowest and highest price, days observed and first and last day per ISO week."""
    return prices.groupBy(
        "id", iso_year("date").alias("iso_year"), iso_week("date").alias("iso_week")
    ).agg(
        F.min("lowest_price").alias("min_price"),
        F.max("lowest_price").alias("max_price"),
        F.count_distinct("date").cast("int").alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
