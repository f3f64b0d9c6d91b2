"""Daily portfolio values: what each portfolio's tokens were worth at the end of every day.

Buys and price bars are first reduced to one row for each day on which something
changed.  Such a row holds until the next one.  Where a holding meets a price, a portfolio's
totals change on the first day and after the last; they are summed up from these changes,
and only the finished totals are repeated for days on which nothing happened.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from folioforge.functions.columns import round_product
from folioforge.plans.buys import accepted_lots, classify, distinct_buys
from folioforge.session import fresh_folder
from folioforge.sources.tables import read_tables

FROM_DAY, TO_DAY = dt.date(2026, 1, 1), dt.date(2026, 6, 30)
# About how many days, counted for each portfolio, one task sums up.
DAYS_PER_TASK = 250_000


def _day(ts: str, from_day: dt.date) -> Column:
    """The day of a time; earlier ones count for the first day."""
    return F.greatest(F.col(ts).cast("date"), F.lit(from_day))


def _held_until(changes: DataFrame, keys: list[str], to_day: dt.date) -> DataFrame:
    """``changes``, at most one row for each of ``keys`` and ``day``, with the last day ``until`` which it holds."""
    next_day = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    return changes.withColumn("until", F.coalesce(F.date_sub(next_day, 1), F.lit(to_day)))


def closing_prices(bars: DataFrame, from_day: dt.date = FROM_DAY, to_day: dt.date = TO_DAY) -> DataFrame:
    """``token_id, day, price, until``: the close of the latest bar up to the end of each day, the largest if
    several; days with the same latest bar share a row, and there is none before a token's first bar."""
    usable = bars.where(F.col("close_price").isNotNull() & (F.col("price_datetime").cast("date") <= F.lit(to_day)))
    latest = usable.groupBy("token_id", _day("price_datetime", from_day).alias("day")).agg(
        F.max(F.struct("price_datetime", "close_price")).alias("bar"))
    return _held_until(latest.select("token_id", "day", F.col("bar.close_price").alias("price")), ["token_id"], to_day)


def sized(df: DataFrame, label: str) -> DataFrame:
    """``df`` written below the checkpoint folder and read back.

    Spark knows the size of such a table, and copies a small one to every task instead
    of moving the rows that it is joined to.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def portfolios_together(rows: DataFrame, label: str, days: int) -> DataFrame:
    """``rows`` with those of a portfolio in one partition, for jobs that give each portfolio up to ``days`` rows.

    The number of partitions follows from these later rows.  Left to itself, Spark merges
    partitions by the size of the few rows that are moved, and tasks run out of memory.
    """
    written = Observation()
    stored = sized(rows.observe(written, F.approx_count_distinct("portfolio_id").alias("portfolios")), label)
    tasks = math.ceil(written.get["portfolios"] * days / DAYS_PER_TASK)
    return stored.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), "portfolio_id")


def daily_holdings(lots: DataFrame, from_day: dt.date = FROM_DAY, to_day: dt.date = TO_DAY) -> DataFrame:
    """``portfolio_id, token_id, day, volume, until``: what has been bought up to the end of each day; days up to
    the next buy share a row.  The rows of a portfolio lie together."""
    bought = (lots.where(F.col("ts").cast("date") <= F.lit(to_day))
              .groupBy("portfolio_id", "token_id", _day("ts", from_day).alias("day"))
              .agg(F.coalesce(F.sum("volume"), F.lit(0)).alias("volume")))
    bought = portfolios_together(bought, "bought", (to_day - from_day).days + 1)
    so_far = F.sum("volume").over(Window.partitionBy("portfolio_id", "token_id").orderBy("day"))
    return _held_until(bought.withColumn("volume", so_far.cast("decimal(25,6)")), ["portfolio_id", "token_id"], to_day)


def daily_values(lots: DataFrame, bars: DataFrame, from_day: dt.date = FROM_DAY, to_day: dt.date = TO_DAY) -> DataFrame:
    """``portfolio_id, day, tokens, unpriced, value`` from a portfolio's first buy (``from_day`` if later) to ``to_day``.

    Tokens without any price yet count as ``unpriced`` and add nothing to the value.
    Buys without a time are left out.
    """
    prices = closing_prices(bars, from_day, to_day)
    first = prices.groupBy("token_id").agg(F.date_sub(F.min("day"), 1).alias("until")).where(F.col("until") >= F.lit(from_day))
    no_price = first.select("token_id", F.lit(from_day).alias("day"), F.lit(None).cast(prices.schema["price"].dataType).alias("price"), "until")
    p = sized(prices.unionByName(no_price), "closing-prices").alias("p")
    h = daily_holdings(lots, from_day, to_day).alias("h")
    meet = (F.col("h.token_id") == F.col("p.token_id")) & (F.col("p.day") <= F.col("h.until")) & (F.col("h.day") <= F.col("p.until"))
    worth = F.coalesce(round_product("volume", "price", 6), F.lit(0)).cast("decimal(38,6)")
    held = h.join(p, meet, "left").select(
        "portfolio_id", F.greatest("h.day", "p.day").alias("day"), F.least("h.until", "p.until").alias("until"),
        F.lit(1).alias("tokens"), F.col("price").isNull().cast("int").alias("unpriced"), worth.alias("value"))
    # Each row adds to the totals on its first day and takes the same away after its last.
    totals = ["tokens", "unpriced", "value"]
    begin = F.struct("day", *totals)
    end = F.struct(F.date_add("until", 1).alias("day"), *[(-F.col(c)).alias(c) for c in totals])
    changes = (held.select("portfolio_id", F.explode(F.array(begin, end)).alias("c")).select("portfolio_id", "c.*")
               .where(F.col("day") <= F.lit(to_day)).groupBy("portfolio_id", "day").agg(*[F.sum(c).alias(c) for c in totals]))
    so_far = Window.partitionBy("portfolio_id").orderBy("day")
    days = _held_until(changes.select("portfolio_id", "day", *[F.sum(c).over(so_far).alias(c) for c in totals]), ["portfolio_id"], to_day)
    return days.select("portfolio_id", F.explode(F.sequence("day", "until")).alias("day"), "tokens", "unpriced",
                       F.col("value").cast("decimal(38,6)").alias("value"))


def run_token_buy_valuation_daily(spark: SparkSession, root: str) -> DataFrame:
    buys, portfolios, pages, bars = read_tables(spark, root, "buy_requests", "portfolios", "asset_pages", "price_bars")
    return daily_values(accepted_lots(classify(distinct_buys(buys), portfolios, pages)), bars)
