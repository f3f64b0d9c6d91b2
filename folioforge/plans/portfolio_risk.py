"""What portfolios could lose in a day, judged by how prices have moved before.

Present holdings are replayed over every past day.  Only days on which a token's price
moved take part in the join; on all others it neither gains nor loses.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioforge.plans.buys import accepted_lots, classify, distinct_buys
from folioforge.plans.portfolio_days import FROM_DAY, TO_DAY, closing_prices, portfolios_together, sized
from folioforge.sources.tables import read_tables


def price_changes(prices: DataFrame) -> DataFrame:
    """``token_id, day, change``: by which part a closing price differs from the one before, where it does."""
    price = F.col("price").cast("double")
    before = F.lag(price).over(Window.partitionBy("token_id").orderBy("day"))
    return (prices.withColumn("before", before).where(F.col("before") != 0)
            .select("token_id", "day", (price / F.col("before") - 1).alias("change")).where("change <> 0"))


def value_at_risk(lots: DataFrame, bars: DataFrame, from_day: dt.date = FROM_DAY, to_day: dt.date = TO_DAY,
                  share: float = 0.05) -> DataFrame:
    """``portfolio_id, value, value_at_risk, expected_shortfall, worst_loss`` of every portfolio with a holding.

    The worst ``share`` of the days after ``from_day`` decides: ``value_at_risk`` is the
    smallest loss among them and ``expected_shortfall`` their mean.  Days without a loss
    count as zero.  Tokens without a price are worth nothing.
    """
    worst = math.ceil(round(share * (to_day - from_day).days, 9))
    prices = closing_prices(bars, from_day, to_day)
    last = prices.where(F.col("until") == F.lit(to_day)).select("token_id", F.col("price").cast("double").alias("price"))
    volume = F.coalesce(F.sum("volume"), F.lit(0)).cast("double")
    held = (lots.groupBy("portfolio_id", "token_id").agg(volume.alias("volume")).join(sized(last, "last-prices"), "token_id", "left")
            .select("portfolio_id", "token_id", F.coalesce(F.col("volume") * F.col("price"), F.lit(0.0)).alias("value")))
    # The rows of a portfolio lie together, so that its losses are added up where they arise.
    held = portfolios_together(held, "holding-values", (to_day - from_day).days)
    losses = (held.where("value <> 0").join(sized(price_changes(prices), "price-changes"), "token_id")
              .groupBy("portfolio_id", "day").agg((-F.sum(F.col("value") * F.col("change"))).alias("loss")).where("loss > 0")
              .groupBy("portfolio_id").agg(F.sort_array(F.collect_list("loss"), asc=False).alias("losses")))  # one for each day at most
    total = held.groupBy("portfolio_id").agg(F.sum("value").alias("value"))
    loss = lambda n: F.coalesce(F.get("losses", F.lit(n)), F.lit(0.0))
    tail = F.aggregate(F.slice("losses", 1, worst), F.lit(0.0), lambda a, b: a + b)
    return total.join(losses, "portfolio_id", "left").select(
        "portfolio_id", "value", loss(worst - 1).alias("value_at_risk"),
        F.coalesce(tail / worst, F.lit(0.0)).alias("expected_shortfall"), loss(0).alias("worst_loss"))


def run_portfolio_value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    buys, portfolios, pages, bars = read_tables(spark, root, "buy_requests", "portfolios", "asset_pages", "price_bars")
    return value_at_risk(accepted_lots(classify(distinct_buys(buys), portfolios, pages)), bars)
