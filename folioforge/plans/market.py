"""Market data: daily bars, returns, VWAP, latest prices and valuations.

Trades and one-minute price bars arrive unordered and with replayed rows
(rows sharing a uuid are identical), so each job first keeps one row per
uuid.  Open and close are chosen by ordering keys inside the aggregate
(``min_by`` / ``max_by``), so a day's trades are reduced in one pass with
partial aggregation rather than sorted per group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioforge.functions.columns import round_product
from folioforge.operators.numbering import exclusive_running_max
from folioforge.plans.buys import POSTING_CTES, accepted_lots, classify, distinct_buys, holdings
from folioforge.sources.tables import read_tables

VOLUME_30 = "decimal(30,11)"


def distinct_trades(trades: DataFrame) -> DataFrame:
    return (trades.distinct()
            .where("transaction_datetime is not null and price is not null"))


def daily_ohlc(trades: DataFrame) -> DataFrame:
    t = distinct_trades(trades).withColumn("day", F.to_date("transaction_datetime"))
    first = F.struct("transaction_datetime", "uuid")
    return t.groupBy("token_id", "day").agg(
        F.min_by("price", first).alias("open"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max_by("price", first).alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0)).cast(VOLUME_30).alias("volume"),
        F.count(F.lit(1)).alias("trade_count"))


TOKEN_DAILY_OHLC_SQL = """
WITH t AS (SELECT DISTINCT ON (uuid) * FROM trades
           WHERE transaction_datetime IS NOT NULL AND price IS NOT NULL)
SELECT token_id, CAST(transaction_datetime AS DATE) AS day,
       arg_min(price, (transaction_datetime, uuid)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (transaction_datetime, uuid)) AS close,
       CAST(coalesce(sum(volume), 0) AS DECIMAL(30,11)) AS volume, count(*) AS trade_count
FROM t GROUP BY 1, 2
"""


def daily_returns(trades: DataFrame) -> DataFrame:
    """Close-to-close return against the token's previous day with a close."""
    closes = daily_ohlc(trades).select("token_id", "day", "close")
    w = Window.partitionBy("token_id").orderBy("day")
    return (closes.withColumn("prev_day", F.lag("day").over(w))
            .withColumn("prev_close", F.lag("close").over(w))
            .where("prev_day is not null")
            .select("token_id", "day", "prev_day", "close", "prev_close",
                    (F.try_divide(F.col("close").cast("double"), F.col("prev_close").cast("double")) - 1)
                    .alias("daily_return")))


TOKEN_DAILY_RETURNS_SQL = """
WITH t AS (SELECT DISTINCT ON (uuid) * FROM trades
           WHERE transaction_datetime IS NOT NULL AND price IS NOT NULL),
c AS (SELECT token_id, CAST(transaction_datetime AS DATE) AS day,
             arg_max(price, (transaction_datetime, uuid)) AS close FROM t GROUP BY 1, 2),
l AS (SELECT *, lag(day) OVER w AS prev_day, lag(close) OVER w AS prev_close FROM c
      WINDOW w AS (PARTITION BY token_id ORDER BY day))
SELECT token_id, day, prev_day, close, prev_close,
       CAST(close AS DOUBLE) / CAST(prev_close AS DOUBLE) - 1 AS daily_return
FROM l WHERE prev_day IS NOT NULL
"""


def daily_vwap(trades: DataFrame) -> DataFrame:
    t = (distinct_trades(trades).where("volume is not null and volume > 0")
         .withColumn("day", F.to_date("transaction_datetime")))
    g = t.groupBy("token_id", "day").agg(
        F.sum(F.col("price") * F.col("volume")).alias("pv"), F.sum("volume").alias("v"),
        F.count(F.lit(1)).alias("trades"))
    return g.select("token_id", "day", (F.col("pv").cast("double") / F.col("v").cast("double")).alias("vwap"),
                    F.col("v").cast("double").alias("total_volume"), "trades")


TRADE_VWAP_DAILY_SQL = """
WITH t AS (SELECT DISTINCT ON (uuid) * FROM trades WHERE transaction_datetime IS NOT NULL
           AND price IS NOT NULL AND volume IS NOT NULL AND volume > 0)
SELECT token_id, CAST(transaction_datetime AS DATE) AS day,
       CAST(sum(price * volume) AS DOUBLE) / CAST(sum(volume) AS DOUBLE) AS vwap,
       CAST(sum(volume) AS DOUBLE) AS total_volume, count(*) AS trades
FROM t GROUP BY 1, 2
"""


def prices_as_of(bars: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per token: the latest bar time (at or before ``as_of``), the largest close
    at that time and the number of distinct bars there."""
    b = bars.where("price_datetime is not null and close_price is not null")
    if as_of is not None:
        b = b.where(F.col("price_datetime") <= F.lit(as_of).cast("timestamp_ntz"))
    per_minute = b.groupBy("token_id", "price_datetime").agg(
        F.max("close_price").alias("close_price"), F.countDistinct("uuid").alias("bars_at_time"))
    return per_minute.groupBy("token_id").agg(
        F.max("price_datetime").alias("price_datetime"),
        F.max_by("close_price", "price_datetime").alias("close_price"),
        F.max_by("bars_at_time", "price_datetime").alias("bars_at_time"))


LATEST_TOKEN_PRICE_SQL = """
WITH b AS (SELECT * FROM price_bars WHERE price_datetime IS NOT NULL AND close_price IS NOT NULL),
m AS (SELECT token_id, price_datetime, max(close_price) AS close_price,
             count(DISTINCT uuid) AS bars_at_time FROM b GROUP BY 1, 2)
SELECT token_id, max(price_datetime) AS price_datetime, arg_max(close_price, price_datetime) AS close_price,
       arg_max(bars_at_time, price_datetime) AS bars_at_time
FROM m GROUP BY token_id
"""

DEFAULT_AS_OF = dt.datetime(2026, 7, 1)


def valuation(lots: DataFrame, bars: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Holdings valued at each token's latest close at or before ``as_of``."""
    h = holdings(lots).select("portfolio_id", "token_id", "total_volume")
    p = prices_as_of(bars, as_of).select("token_id", F.col("close_price").alias("price"),
                                         F.col("price_datetime").alias("price_time"))
    value = round_product("total_volume", "price", 6).cast("decimal(38,6)")
    return h.join(p, "token_id", "left").select("portfolio_id", "token_id", "total_volume", "price",
                                                "price_time", value.alias("value"))


def gains(lots: DataFrame, bars: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cost, value and unrealised gain per portfolio and token.

    A lot costs its volume times the token's latest close when it was bought.  Lots
    without a volume or a time, after ``as_of`` or before the token's first price
    are counted as unpriced and left out of the sums.  The price at each lot's time
    is a running maximum over bars and lots in time order, so a token with very many
    of either is spread over tasks.
    """
    time = F.lit(as_of).cast("timestamp_ntz")
    closes = (bars.where(F.col("close_price").isNotNull() & (F.col("price_datetime") <= time))
              .groupBy("token_id", F.col("price_datetime").alias("at")).agg(F.max("close_price").alias("price"))
              .select("token_id", "at", F.lit(0).alias("bought"), F.struct("at", "price").alias("bar")))
    bought = lots.select("token_id", F.when(F.col("ts") <= time, F.col("ts")).alias("at"), F.lit(1).alias("bought"),
                         "seq", "portfolio_id", "volume")
    priced = (exclusive_running_max(bought.unionByName(closes, allowMissingColumns=True), "bar",
                                    order=["at", "bought", "seq"], groups=["token_id"], out="latest")
              .where("bought = 1").withColumn("cost", round_product("volume", "latest.price", 6)))
    has_price = F.col("cost").isNotNull()
    sums = priced.groupBy("portfolio_id", "token_id").agg(
        F.count_if(has_price).alias("priced_buys"), F.count_if(~has_price).alias("unpriced_buys"),
        F.coalesce(F.sum(F.when(has_price, F.col("volume"))), F.lit(0)).cast("decimal(25,6)").alias("volume"),
        F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(38,6)").alias("cost"))
    last = prices_as_of(bars, as_of).select("token_id", "close_price")
    value = F.when(F.col("priced_buys") > 0, round_product("volume", "close_price", 6)).otherwise(0).cast("decimal(38,6)")
    return (sums.join(last, "token_id", "left").withColumn("value", value)
            .select("portfolio_id", "token_id", "priced_buys", "unpriced_buys", "volume", "cost", "value",
                    (F.col("value") - F.col("cost")).cast("decimal(38,6)").alias("gain")))


PORTFOLIO_GAIN_SQL = POSTING_CTES + """,
p AS (SELECT token_id, price_datetime AS since, max(close_price) AS price FROM price_bars
      WHERE close_price IS NOT NULL AND price_datetime <= TIMESTAMP '2026-07-01' GROUP BY 1, 2),
l AS (SELECT lots.*, CASE WHEN ts <= TIMESTAMP '2026-07-01' AND volume IS NOT NULL THEN price END AS price
      FROM lots ASOF LEFT JOIN p ON lots.token_id = p.token_id AND lots.ts >= p.since),
s AS (SELECT portfolio_id, token_id, count(price) AS priced_buys, count(*) - count(price) AS unpriced_buys,
             coalesce(sum(CASE WHEN price IS NOT NULL THEN volume END), 0) AS volume,
             coalesce(sum(round(volume * price, 6)), 0) AS cost FROM l GROUP BY 1, 2),
v AS (SELECT s.*, CASE WHEN priced_buys > 0 THEN round(CAST(volume AS DECIMAL(18,6)) * t.price, 6) ELSE 0 END AS value
      FROM s LEFT JOIN (SELECT token_id, arg_max(price, since) AS price FROM p GROUP BY 1) t ON s.token_id = t.token_id)
SELECT portfolio_id, token_id, priced_buys, unpriced_buys, CAST(volume AS DECIMAL(25,6)) AS volume,
       CAST(cost AS DECIMAL(38,6)) AS cost, CAST(value AS DECIMAL(38,6)) AS value,
       CAST(value - cost AS DECIMAL(38,6)) AS gain FROM v
"""


def token_correlations(trades: DataFrame) -> DataFrame:
    """Pearson correlation of the daily returns of each pair of tokens.

    Only returns over the same days are compared; pairs with fewer than two of them
    are left out, and the correlation is null where one token's returns never differ.
    The result has a row per pair of tokens; returns of a pair are summed where they
    are joined, before they are shuffled.
    """
    returns = daily_returns(trades).where("prev_close <> 0").select("token_id", "prev_day", "day", "daily_return")
    a = returns.select("prev_day", "day", F.col("token_id").alias("token_a"), F.col("daily_return").alias("x"))
    b = returns.select("prev_day", "day", F.col("token_id").alias("token_b"), F.col("daily_return").alias("y"))
    pairs = a.join(b, ["prev_day", "day"]).where("token_a < token_b").groupBy("token_a", "token_b").agg(
        F.count(F.lit(1)).alias("days"), F.corr("x", "y").alias("r"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("both_vary"))
    correlation = F.when(F.col("both_vary"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("r"))))
    return pairs.where("days >= 2").select("token_a", "token_b", "days", correlation.alias("correlation"))


TOKEN_CORRELATIONS_SQL = f"""
WITH r AS (SELECT * FROM ({TOKEN_DAILY_RETURNS_SQL}) WHERE prev_close <> 0)
SELECT a.token_id AS token_a, b.token_id AS token_b, count(*) AS days,
       CASE WHEN min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
            THEN greatest(-1, least(1, corr(a.daily_return, b.daily_return))) END AS correlation
FROM r a JOIN r b ON a.day = b.day AND a.prev_day = b.prev_day AND a.token_id < b.token_id
GROUP BY ALL HAVING count(*) >= 2
"""


def bar_conflicts(bars: DataFrame) -> DataFrame:
    """Token-minutes with several distinct bars that disagree in their values."""
    b = bars.distinct().where("price_datetime is not null")
    variants = b.groupBy("token_id", "price_datetime", "open_price", "close_price", "trade_volume").agg(
        F.count(F.lit(1)).alias("n"), F.max("close_price").alias("c"))
    return (variants.groupBy("token_id", "price_datetime").agg(
        F.sum("n").cast("long").alias("bars"), F.count(F.lit(1)).alias("variants"),
        F.min("c").alias("min_close"), F.max("c").alias("max_close"))
        .where("bars >= 2 and variants >= 2")
        .select("token_id", "price_datetime", "bars", "min_close", "max_close"))


PRICE_BAR_CONFLICTS_SQL = """
WITH b AS (SELECT DISTINCT ON (uuid) * FROM price_bars WHERE price_datetime IS NOT NULL),
v AS (SELECT token_id, price_datetime, open_price, close_price, trade_volume, count(*) AS n
      FROM b GROUP BY ALL)
SELECT token_id, price_datetime, CAST(sum(n) AS BIGINT) AS bars, min(close_price) AS min_close,
       max(close_price) AS max_close
FROM v GROUP BY 1, 2 HAVING sum(n) >= 2 AND count(*) >= 2
"""


# -- jobs over a data folder ------------------------------------------------

def run_token_daily_ohlc(spark: SparkSession, root: str) -> DataFrame:
    return daily_ohlc(read_tables(spark, root, "trades")[0])


def run_token_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    return daily_returns(read_tables(spark, root, "trades")[0])


def run_trade_vwap_daily(spark: SparkSession, root: str) -> DataFrame:
    return daily_vwap(read_tables(spark, root, "trades")[0])


def run_latest_token_price(spark: SparkSession, root: str) -> DataFrame:
    return prices_as_of(read_tables(spark, root, "price_bars")[0])


def run_price_bar_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return bar_conflicts(read_tables(spark, root, "price_bars")[0])


def run_portfolio_valuation(spark: SparkSession, root: str) -> DataFrame:
    buys, portfolios, pages, bars = read_tables(
        spark, root, "buy_requests", "portfolios", "asset_pages", "price_bars")
    lots = accepted_lots(classify(distinct_buys(buys), portfolios, pages))
    return valuation(lots, bars)


# Reference SQL (DuckDB) for portfolio_valuation, used to check the job.
PORTFOLIO_VALUATION_SQL = POSTING_CTES + """,
h AS (SELECT portfolio_id, token_id, CAST(coalesce(sum(volume), 0) AS DECIMAL(25,6)) AS total_volume
      FROM lots GROUP BY 1, 2),
bm AS (SELECT token_id, price_datetime, max(close_price) AS close_price FROM price_bars
       WHERE price_datetime IS NOT NULL AND close_price IS NOT NULL
         AND price_datetime <= TIMESTAMP '2026-07-01 00:00:00' GROUP BY 1, 2),
px AS (SELECT token_id, max(price_datetime) AS price_time, arg_max(close_price, price_datetime) AS price
       FROM bm GROUP BY token_id)
SELECT h.portfolio_id, h.token_id, h.total_volume, px.price, px.price_time,
       CAST(round(h.total_volume * px.price, 6) AS DECIMAL(38,6)) AS value
FROM h LEFT JOIN px ON h.token_id = px.token_id
"""


def run_portfolio_gain(spark: SparkSession, root: str) -> DataFrame:
    buys, portfolios, pages, bars = read_tables(spark, root, "buy_requests", "portfolios", "asset_pages", "price_bars")
    return gains(accepted_lots(classify(distinct_buys(buys), portfolios, pages)), bars)


def run_token_correlations(spark: SparkSession, root: str) -> DataFrame:
    return token_correlations(read_tables(spark, root, "trades")[0])
