"""Reports over buy requests: per buyer, per token, per day, and data checks.

All of them work on distinct requests (one row per ``seq``), postable or not.
Group-bys use partial aggregation, so the busiest buyer (a tenth of all rows)
is combined on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioforge.operators.numbering import exclusive_running_max
from folioforge.plans.buys import distinct_buys
from folioforge.session import checkpoint_root, cut_lineage
from folioforge.sources.tables import read_tables

TOTAL = "decimal(25,6)"


def _total(c="volume"):
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def user_buy_summary(buy_requests: DataFrame) -> DataFrame:
    b = distinct_buys(buy_requests)
    return b.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("buy_count"), _total().alias("total_volume"),
        F.countDistinct("token_id").alias("token_count"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


USER_BUY_SUMMARY_SQL = """
WITH b AS (SELECT DISTINCT ON (seq) * FROM buy_requests)
SELECT user_id, count(*) AS buy_count, CAST(coalesce(sum(volume), 0) AS DECIMAL(25,6)) AS total_volume,
       count(DISTINCT token_id) AS token_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM b GROUP BY user_id
"""


def token_buy_totals(buy_requests: DataFrame) -> DataFrame:
    b = distinct_buys(buy_requests, "token_id", "user_id", "volume")
    return b.groupBy("token_id").agg(
        F.count(F.lit(1)).alias("buys"), F.countDistinct("user_id").alias("buyers"),
        _total().alias("total_volume"),
        F.count(F.when(F.col("volume").isNull(), 1)).alias("null_volume_buys"))


TOKEN_BUY_TOTALS_SQL = """
WITH b AS (SELECT DISTINCT ON (seq) * FROM buy_requests)
SELECT token_id, count(*) AS buys, count(DISTINCT user_id) AS buyers,
       CAST(coalesce(sum(volume), 0) AS DECIMAL(25,6)) AS total_volume,
       count(*) FILTER (WHERE volume IS NULL) AS null_volume_buys
FROM b GROUP BY token_id
"""


def buyer_retention(buy_requests: DataFrame) -> DataFrame:
    """Per month of a buyer's first buy and each month since: buyers, how many of them bought, and how much.

    Buys are reduced to one row per buyer and month first, so a busy buyer is a few rows.
    """
    checkpoint_root(buy_requests.sparkSession)
    monthly = (distinct_buys(buy_requests, "user_id", "volume", "ts").where("ts is not null")
               .groupBy("user_id", F.trunc("ts", "month").alias("month")).agg(F.sum("volume").alias("v"))
               .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id"))))
    active = cut_lineage(monthly.groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_buyers"), _total("v").alias("volume")))
    cohorts = active.where("month = cohort_month").select("cohort_month", F.col("active_buyers").alias("cohort_size"))
    last = active.agg(F.max("month").alias("m")).scalar()
    months = cohorts.select("*", F.explode(F.sequence("cohort_month", last, F.expr("interval 1 month"))).alias("month"))
    bought = F.coalesce("active_buyers", F.lit(0))
    return months.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", "month", "cohort_size", bought.alias("active_buyers"), (bought / F.col("cohort_size")).alias("retention"),
        F.coalesce("volume", F.lit(0)).cast("decimal(25,6)").alias("volume"))


def daily_buy_activity(buy_requests: DataFrame) -> DataFrame:
    """Per day: buys, buyers, volume and the busiest buyer's count and share.

    Two-level aggregation: (day, user) first, then day; the second level sees
    one row per active user and day.
    """
    b = distinct_buys(buy_requests, "user_id", "volume", "ts").where("ts is not null") \
        .withColumn("day", F.to_date("ts"))
    per_user = b.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("n"),
                                               F.sum("volume").alias("v"))
    return (per_user.groupBy("day").agg(
        F.sum("n").cast("long").alias("buys"), F.count(F.lit(1)).alias("buyers"),
        _total("v").alias("total_volume"), F.max("n").cast("long").alias("top_buyer_buys"))
        .withColumn("top_buyer_share", F.col("top_buyer_buys") / F.col("buys")))


DAILY_BUY_ACTIVITY_SQL = """
WITH b AS (SELECT DISTINCT ON (seq) * FROM buy_requests WHERE ts IS NOT NULL),
u AS (SELECT CAST(ts AS DATE) AS day, user_id, count(*) AS n, sum(volume) AS v FROM b GROUP BY 1, 2)
SELECT day, CAST(sum(n) AS BIGINT) AS buys, count(*) AS buyers,
       CAST(coalesce(sum(v), 0) AS DECIMAL(25,6)) AS total_volume,
       max(n) AS top_buyer_buys, max(n) / sum(n) AS top_buyer_share
FROM u GROUP BY day
"""


def top_buyers_per_token(buy_requests: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the largest requested volume per token.

    ``row_number() <= k`` is planned as a partial top-k on each map partition
    followed by a final one, so a token with millions of buyers sends only k
    rows per partition through the shuffle.
    """
    b = distinct_buys(buy_requests, "token_id", "user_id", "volume").where("volume is not null")
    per_user = b.groupBy("token_id", "user_id").agg(
        F.sum("volume").cast(TOTAL).alias("total_volume"), F.count(F.lit(1)).alias("buys"))
    w = Window.partitionBy("token_id").orderBy(F.desc("total_volume"), F.asc("user_id"))
    return (per_user.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("token_id", F.col("rank").cast("int"), "user_id", "total_volume", "buys"))


TOP_BUYERS_PER_TOKEN_SQL = """
WITH b AS (SELECT DISTINCT ON (seq) * FROM buy_requests WHERE volume IS NOT NULL),
u AS (SELECT token_id, user_id, CAST(sum(volume) AS DECIMAL(25,6)) AS total_volume, count(*) AS buys
      FROM b GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY token_id ORDER BY total_volume DESC, user_id) AS rank
      FROM u)
SELECT token_id, CAST(rank AS INTEGER) AS rank, user_id, total_volume, buys FROM r WHERE rank <= 10
"""


def buy_volume_quantiles_approx(buy_requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of volume per token (rank error
    at most n / accuracy; every answer is a volume of the group)."""
    b = distinct_buys(buy_requests, "token_id", "volume").where("volume is not null")
    q = F.percentile_approx("volume", [0.5, 0.99], accuracy)
    return (b.groupBy("token_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("token_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99")))


def distinct_buyers_approx(buy_requests: DataFrame) -> DataFrame:
    """Distinct buyers per token and day, counted exactly.

    A sketch (HyperLogLog++) misses its error bound on small groups, where a
    single register collision already costs 20% of five buyers, so the count
    is exact: (token, day, user) triples are de-duplicated with map-side
    combining, then counted per (token, day) with partial counts, so a busy
    token-day never gathers its users in one task.
    """
    b = (buy_requests.where("ts is not null")
         .select("token_id", F.to_date("ts").alias("day"), "user_id").distinct())
    return b.groupBy("token_id", "day").agg(F.count("user_id").alias("buyers_estimate"))


def heavy_buyers_approx(buy_requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Users placing at least ``share`` of all distinct buys.

    Counts are exact: requests are de-duplicated by seq, counted per user with
    map-side combining, and compared with a scalar total.  The output is the
    small set of heavy users.
    """
    per_user = (buy_requests.select("user_id", "seq").distinct()
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("buys_estimate")))
    total = buy_requests.select(F.countDistinct("seq")).scalar()
    return per_user.where(F.col("buys_estimate") >= F.lit(share) * total)


def late_buys(buy_requests: DataFrame) -> DataFrame:
    """Buys whose time is earlier than the latest time of any smaller seq."""
    b = (distinct_buys(buy_requests, "user_id", "ts").where("ts is not null and seq is not null")
         .select("seq", "user_id", "ts"))
    return (exclusive_running_max(b, "ts", order=["seq"], out="max_prior_ts")
            .where(F.col("ts") < F.col("max_prior_ts"))
            .select("seq", "user_id", "ts", "max_prior_ts",
                    F.timestamp_diff("SECOND", F.col("ts"), F.col("max_prior_ts")).alias("lag_seconds")))


LATE_BUYS_SQL = """
WITH b AS (SELECT DISTINCT ON (seq) seq, user_id, ts FROM buy_requests WHERE ts IS NOT NULL),
p AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM b)
SELECT seq, user_id, ts, m AS max_prior_ts, CAST(date_diff('second', ts, m) AS BIGINT) AS lag_seconds
FROM p WHERE ts < m
"""


def buy_replay_check(buy_requests: DataFrame) -> DataFrame:
    """Seqs seen more than once, with their copy count and whether all copies
    agree in every column (nulls equal)."""
    variants = buy_requests.groupBy(*buy_requests.columns).agg(F.count(F.lit(1)).alias("n"))
    return (variants.groupBy("seq").agg(F.sum("n").cast("long").alias("copies"),
                                        F.count(F.lit(1)).alias("variants"))
            .where(F.col("copies") >= 2)
            .select("seq", "copies", (F.col("variants") == 1).alias("identical")))


BUY_REPLAY_CHECK_SQL = """
WITH v AS (SELECT seq, user_id, token_id, volume, ts, count(*) AS n FROM buy_requests GROUP BY ALL)
SELECT seq, CAST(sum(n) AS BIGINT) AS copies, count(*) = 1 AS identical FROM v
GROUP BY seq HAVING sum(n) >= 2
"""


def users_without_portfolio(app_users: DataFrame, portfolios: DataFrame,
                            buy_requests: DataFrame) -> DataFrame:
    """Users owning no portfolio, with their number of distinct buys."""
    owners = portfolios.select(F.col("user_id").alias("uuid")).where("uuid is not null").distinct()
    lonely = app_users.select("uuid").where("uuid is not null").distinct().join(owners, "uuid", "left_anti")
    # Counted before the join, so that a user with very many buys is one row there.
    buys = (buy_requests.select(F.col("user_id").alias("uuid"), "seq").where("uuid is not null").distinct()
            .groupBy("uuid").agg(F.count(F.lit(1)).alias("buys")))
    return lonely.join(buys, "uuid", "left").select(
        "uuid", F.coalesce("buys", F.lit(0)).cast("long").alias("buys"))


USERS_WITHOUT_PORTFOLIO_SQL = """
WITH u AS (SELECT DISTINCT uuid FROM app_users WHERE uuid NOT IN (SELECT user_id FROM portfolios)),
b AS (SELECT user_id, count(DISTINCT seq) AS buys FROM buy_requests GROUP BY user_id)
SELECT u.uuid, coalesce(b.buys, 0) AS buys FROM u LEFT JOIN b ON u.uuid = b.user_id
"""


def run_summary(app_users: DataFrame, portfolios: DataFrame, buy_requests: DataFrame) -> DataFrame:
    """One row of totals; each is a scalar aggregate of its own table."""
    u = app_users.select(F.countDistinct("uuid")).scalar()
    p = portfolios.select(F.countDistinct("uuid")).scalar()
    b = buy_requests.agg(F.countDistinct("seq").alias("buys"),
                         F.countDistinct("user_id").alias("buyers"),
                         F.countDistinct("token_id").alias("tokens"),
                         F.count(F.lit(1)).alias("buy_rows"))
    return b.select(u.alias("users"), p.alias("portfolios"), "buys", "buyers", "tokens", "buy_rows")


RUN_SUMMARY_SQL = """
SELECT (SELECT count(DISTINCT uuid) FROM app_users) AS users,
       (SELECT count(DISTINCT uuid) FROM portfolios) AS portfolios,
       count(DISTINCT seq) AS buys, count(DISTINCT user_id) AS buyers,
       count(DISTINCT token_id) AS tokens, count(*) AS buy_rows
FROM buy_requests
"""


# -- jobs over a data folder ------------------------------------------------

def _buys(spark, root):
    return read_tables(spark, root, "buy_requests")[0]


def run_user_buy_summary(spark: SparkSession, root: str) -> DataFrame:
    return user_buy_summary(_buys(spark, root))


def run_token_buy_totals(spark: SparkSession, root: str) -> DataFrame:
    return token_buy_totals(_buys(spark, root))


def run_buyer_retention(spark: SparkSession, root: str) -> DataFrame:
    return buyer_retention(_buys(spark, root))


def run_daily_buy_activity(spark: SparkSession, root: str) -> DataFrame:
    return daily_buy_activity(_buys(spark, root))


def run_top_buyers_per_token(spark: SparkSession, root: str) -> DataFrame:
    return top_buyers_per_token(_buys(spark, root))


def run_buy_volume_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return buy_volume_quantiles_approx(_buys(spark, root))


def run_distinct_buyers_approx(spark: SparkSession, root: str) -> DataFrame:
    return distinct_buyers_approx(_buys(spark, root))


def run_heavy_buyers_approx(spark: SparkSession, root: str) -> DataFrame:
    return heavy_buyers_approx(_buys(spark, root))


def run_late_buys(spark: SparkSession, root: str) -> DataFrame:
    return late_buys(_buys(spark, root))


def run_buy_replay_check(spark: SparkSession, root: str) -> DataFrame:
    return buy_replay_check(_buys(spark, root))


def run_users_without_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return users_without_portfolio(*read_tables(spark, root, "app_users", "portfolios", "buy_requests"))


def run_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return run_summary(*read_tables(spark, root, "app_users", "portfolios", "buy_requests"))

# Reference SQL (DuckDB) for distinct_buyers_approx, which is computed exactly.
DISTINCT_BUYERS_APPROX_SQL = """
SELECT token_id, CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS buyers_estimate
FROM buy_requests WHERE ts IS NOT NULL GROUP BY 1, 2
"""

HEAVY_BUYERS_APPROX_SQL = """
WITH u AS (SELECT user_id, count(DISTINCT seq) AS buys_estimate FROM buy_requests GROUP BY user_id)
SELECT user_id, buys_estimate FROM u
WHERE buys_estimate >= 0.01 * (SELECT count(DISTINCT seq) FROM buy_requests)
"""

BUYER_RETENTION_SQL = """
WITH b AS (SELECT DISTINCT seq, user_id, volume, date_trunc('month', ts)::DATE AS month FROM buy_requests WHERE ts IS NOT NULL),
f AS (SELECT user_id, min(month) AS cohort_month FROM b GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
m AS (SELECT cohort_month, cohort_size, unnest(generate_series(cohort_month::TIMESTAMP, (SELECT max(month) FROM b)::TIMESTAMP,
                                                               INTERVAL 1 MONTH))::DATE AS month FROM s),
a AS (SELECT cohort_month, month, count(DISTINCT user_id) AS n, sum(volume) AS v FROM b JOIN f USING (user_id) GROUP BY ALL)
SELECT cohort_month, month, cohort_size, coalesce(n, 0) AS active_buyers, coalesce(n, 0) / cohort_size AS retention,
       coalesce(v, 0) AS volume FROM m LEFT JOIN a USING (cohort_month, month)
"""
