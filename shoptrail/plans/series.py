"""Jobs over the daily series of single products: prices in force, price levels, review bursts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.columns import UNKNOWN_DATE
from shoptrail.plans.ingest import review_ingest
from shoptrail.sources.tables import read_table

# Costs closer than this are equal.
SAME_COST = 1e-9

LEVEL_SCHEMA = "id long, from_date date, to_date date, points long, price_level double, change double"
BURST_SCHEMA = "prd_id long, first_day date, last_day date, reviews long"


def prices_in_force(observations: DataFrame, prices: DataFrame) -> DataFrame:
    """``observations`` with the ``price`` of the latest price date on or before ``crawling_date``.

    The latest price is carried forward over each product's distinct days only, so
    the window sees no more rows of a product than it has days, however many sellers
    report it.  The result then joins back by product and day.
    """
    priced = prices.groupBy("id", "date").agg(F.min("lowest_price").alias("price"))
    seen = observations.select("id", F.col("crawling_date").alias("date")).distinct()
    days = priced.withColumn("asked", F.lit(False)).unionByName(
        seen.select("id", "date", F.lit(None).cast("long").alias("price"), F.lit(True).alias("asked")))
    known = F.when(~F.col("asked"), F.struct("price", F.col("date").alias("price_date")))
    upto = Window.partitionBy("id").orderBy("date", "asked").rowsBetween(Window.unboundedPreceding, 0)
    in_force = days.withColumn("known", F.last(known, ignorenulls=True).over(upto)).where("asked").select(
        "id", F.col("date").alias("crawling_date"), "known.price", "known.price_date")
    return observations.join(in_force, ["id", "crawling_date"], "left")


def sales_price_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored sales observation with the product's price that day, and what three days' sales were worth."""
    observed = read_table(spark, tables_dir, "new_prd_sales").unionByName(read_table(spark, tables_dir, "prd_sales_archive"))
    priced = prices_in_force(observed.distinct(), read_table(spark, tables_dir, "lowest_price_info"))
    return priced.select("id", "crawling_date", "url", "option_name", "sales_3days", "sales_6months", "price", "price_date",
                         (F.col("sales_3days") * F.col("price")).alias("sales_value"))


def split_levels(values: np.ndarray, penalty: float) -> list[int]:
    """Where the periods of steady values begin, so that spread plus ``penalty`` per period is smallest.

    Solved from the end: the best split from a point on is a first period and the
    best split behind it.  Of equal costs fewer periods win, then earlier borders.
    """
    count = len(values)
    values = values - values.mean()  # keeps the sums of squares small, hence exact
    sums, squares = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values * values))
    cost, periods, following = np.zeros(count + 1), np.zeros(count + 1, int), np.zeros(count + 1, int)
    for i in range(count - 1, -1, -1):
        end = np.arange(i + 1, count + 1)
        spread = np.maximum(squares[end] - squares[i] - (sums[end] - sums[i]) ** 2 / (end - i), 0)
        total = spread + penalty + cost[end]
        equal = np.flatnonzero(total <= total.min() + SAME_COST)
        best = equal[np.argmin(periods[end[equal]])]
        cost[i], periods[i], following[i] = total[best], periods[end[best]] + 1, end[best]
    starts, at = [], 0
    while at < count:
        starts.append(at)
        at = int(following[at])
    return starts


def price_levels(spark: SparkSession, tables_dir: str, penalty: float = 0.02) -> DataFrame:
    """Each stored product's price history, split into periods of steady price.

    Periods are chosen on the logarithm of the daily lowest price, so that ``penalty``
    means the same for cheap and expensive products.  ``price_level`` is a period's
    geometric mean price and ``change`` its ratio to the period before.
    """
    daily = read_table(spark, tables_dir, "lowest_price_info").where("lowest_price > 0").groupBy("id", "date").agg(
        F.min("lowest_price").alias("price"))

    def levels(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        logs = np.log(days["price"].to_numpy(float))
        starts = split_levels(logs, penalty)
        ends = [*starts[1:], len(days)]
        level = pd.Series([float(np.exp(logs[s:e].mean())) for s, e in zip(starts, ends)])
        return pd.DataFrame({
            "id": days["id"].iloc[0], "from_date": days["date"].iloc[starts].to_numpy(),
            "to_date": days["date"].iloc[[e - 1 for e in ends]].to_numpy(), "points": np.diff([*starts, len(days)]),
            "price_level": level, "change": level / level.shift()})

    return daily.groupBy("id").applyInPandas(levels, LEVEL_SCHEMA)


def find_bursts(days: np.ndarray, counts: np.ndarray, factor: float, start_cost: float) -> list[tuple[int, int]]:
    """First and last day of each burst; ``days`` are the numbers of the days with reviews, in order.

    Each day is calm or in a burst, and the cheapest labelling wins.  Days without
    reviews between two others are settled at once: a burst either lasts through
    all of them or ends and starts again.
    """
    base = counts.sum() / (days[-1] - days[0] + 1)
    calm, burst = base - counts * np.log(base), factor * base - counts * np.log(factor * base)

    def better(*options):
        """The cheapest (cost, burst days, state before); equal costs go to fewer burst days."""
        least = min(cost for cost, _, _ in options)
        return min((o for o in options if o[0] <= least + SAME_COST), key=lambda o: o[1])

    # State 0 is calm, 1 a burst that began since the last review day, 2 one that goes on from there.
    states, steps = [(calm[0], 0), (start_cost + burst[0], 1)], []
    for i in range(1, len(days)):
        gap = int(days[i] - days[i - 1]) - 1
        (cost_calm, days_calm), (cost_burst, days_burst) = states
        rest = gap * base
        to_calm = better((cost_calm + rest, days_calm, 0), (cost_burst + rest, days_burst, 1))
        again = [(cost_burst + rest + start_cost, days_burst, 1)] if gap else []
        to_burst = better((cost_calm + rest + start_cost, days_calm, 0), *again, (cost_burst + gap * factor * base, days_burst + gap, 2))
        states = [(to_calm[0] + calm[i], to_calm[1]), (to_burst[0] + burst[i], to_burst[1] + 1)]
        steps.append((to_calm[2], to_burst[2]))
    state = better((*states[0], 0), (*states[1], 1))[2]
    found, last = [], None
    for i in range(len(days) - 1, -1, -1):
        before = steps[i - 1][state] if i else 0
        if state:
            last = days[i] if last is None else last
            if before != 2:
                found.append((int(days[i]), int(last)))
                last = None
        state = min(before, 1)
    return found[::-1]


def review_bursts(spark: SparkSession, tables_dir: str, factor: float = 10.0, start_cost: float = 5.0) -> DataFrame:
    """Periods in which a product got far more reviews than usual, a sign of campaigns or bought reviews.

    A burst day expects ``factor`` times the product's mean number of reviews a day,
    and ``start_cost`` keeps single busy days from counting as bursts.
    """
    daily = (
        review_ingest(spark, tables_dir).where(F.col("review_registration_date") != F.lit(UNKNOWN_DATE).cast("date"))
        .groupBy("prd_id", F.unix_date("review_registration_date").alias("day")).agg(F.count(F.lit(1)).alias("reviews"))
    )

    def bursts(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("day")
        days, counts = table["day"].to_numpy(), table["reviews"].to_numpy()
        found = find_bursts(days, counts, factor, start_cost)
        date = lambda day: (np.datetime64(0, "D") + day).item()
        rows = [(table["prd_id"].iloc[0], date(a), date(b), int(counts[(days >= a) & (days <= b)].sum())) for a, b in found]
        return pd.DataFrame(rows, columns=["prd_id", "first_day", "last_day", "reviews"], dtype=object)

    return daily.groupBy("prd_id").applyInPandas(bursts, BURST_SCHEMA)


SALES_PRICE_ASOF_SQL = """
WITH observed AS (SELECT * FROM new_prd_sales UNION SELECT * FROM prd_sales_archive),
daily AS (SELECT id, date, min(lowest_price) AS price FROM lowest_price_info GROUP BY ALL)
SELECT o.id, o.crawling_date, o.url, o.option_name, o.sales_3days, o.sales_6months, d.price, d.date,
       o.sales_3days * d.price
FROM observed o ASOF LEFT JOIN daily d ON o.id = d.id AND o.crawling_date >= d.date"""
