"""Posting buy requests: portfolio resolution, lots, ledger rows and balances.

A buy request is ``(seq, user_id, token_id, volume, ts)``; ``seq`` is the call
order and identifies the request (replayed rows repeat it).  Posting a table of
buys is a handful of joins instead of four statements per buy:

* the buyer's portfolio is the smallest of the user's portfolio ids;
* a buy is rejected when the user has no portfolio, the token is not listed on
  an 'OK' feed page, or the volume overflows the balance column;
* each accepted buy becomes one position lot and one 'buy' ledger row whose
  ids derive from ``seq`` alone, so separate writes and reruns agree;
* every portfolio of a buyer takes the volume of the buyer's last accepted buy
  (highest ``seq``); balances are overwritten, not summed.

Scale: the buys table is the large, skewed side (one user may place a tenth
of all requests).  It is joined to one row per user, so adaptive execution can
split the hot user's partition; aggregates run partial-then-final so the hot
user is combined on the map side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from folioforge.functions.columns import row_uuid, to_second
from folioforge.session import checkpoint_root, cut_lineage, fresh_folder
from folioforge.sources.asset_pages import listed_token_ids
from folioforge.sources.tables import read_tables

# Ids of lots are md5-derived from this namespace and the buy's seq.
ID_NAMESPACE = "folioforge"
# A balance is DECIMAL(10,2): volumes that round to this or more cannot be stored.
BALANCE_LIMIT = 100_000_000
BUY_COLUMNS = ["seq", "user_id", "token_id", "volume", "ts"]


def distinct_buys(buy_requests: DataFrame, *columns: str) -> DataFrame:
    """One row per seq, with ``seq`` and ``columns`` (all request columns by
    default).

    Rows sharing a seq are exact replays of the same request, so a plain
    ``distinct`` is enough; it plans as a hash aggregate that already drops
    replays on the map side, unlike a keyed ``dropDuplicates``.  Naming only
    the columns a report needs keeps the scan and the shuffle to them: the
    distinct of a subset holding seq still has one row per seq.
    """
    cols = ["seq", *[c for c in columns if c != "seq"]] if columns else BUY_COLUMNS
    return buy_requests.select(*cols).distinct()


def new_buys(buy_requests: DataFrame, posted: DataFrame | None = None) -> DataFrame:
    """As :func:`distinct_buys`, without the seqs that ``posted`` has.

    Only the seqs are compared with each other.  Those that are replayed or posted are
    few as a rule, so whole requests stay where they are instead of being dealt by seq.
    """
    spark, buys = buy_requests.sparkSession, buy_requests.select(*BUY_COLUMNS)
    seqs = buys.select("seq", F.lit(1).alias("mine"))
    if posted is not None:
        seqs = seqs.unionByName(posted.where("seq is not null").select("seq", F.lit(0).alias("mine")))
    met = (seqs.groupBy("seq").agg(F.sum("mine").alias("mine"), F.count("*").alias("all"))
           .where("mine > 0 and all > 1").select("seq", (F.col("all") > F.col("mine")).alias("posted")))
    path = fresh_folder(spark, "met-seqs")  # from the size of its files Spark knows whether it can be broadcast
    met.write.parquet(path)
    met = spark.read.schema(met.schema).parquet(path)
    replayed = met.where("not posted")
    return (buys.join(met, buys["seq"].eqNullSafe(met["seq"]), "left_anti")
            .unionByName(buys.join(replayed, buys["seq"].eqNullSafe(replayed["seq"]), "left_semi").distinct()))


def portfolio_choice(portfolios: DataFrame) -> DataFrame:
    """Per user: the receiving portfolio (smallest uuid) and how many it owns."""
    return (portfolios.where("user_id is not null and uuid is not null")
            .groupBy("user_id")
            .agg(F.min("uuid").alias("portfolio_id"),
                 F.countDistinct("uuid").alias("portfolio_count")))


def resolve_portfolio(buys: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Each buy with its receiving portfolio (null when the user has none)."""
    return (buys.join(portfolio_choice(portfolios), "user_id", "left")
            .select("seq", "user_id", "portfolio_id",
                    F.coalesce("portfolio_count", F.lit(0)).cast("long").alias("portfolio_count")))


def position_id(seq_col="seq"):
    return row_uuid(ID_NAMESPACE, "position", seq_col)


def classify(buys: DataFrame, portfolios: DataFrame, asset_pages: DataFrame) -> DataFrame:
    """Buys with ``portfolio_id`` and ``reason`` (null for accepted buys).

    The reason is the first that applies: no_portfolio, unknown_token,
    volume_overflow.  Null volumes and times are accepted.
    """
    choice = portfolio_choice(portfolios).select("user_id", "portfolio_id")
    listed = listed_token_ids(asset_pages).select("token_id", F.lit(True).alias("__listed"))
    j = buys.join(choice, "user_id", "left").join(listed, "token_id", "left")
    reason = (F.when(F.col("portfolio_id").isNull(), F.lit("no_portfolio"))
              .when(F.col("__listed").isNull(), F.lit("unknown_token"))
              .when(F.round(F.col("volume"), 2) >= BALANCE_LIMIT, F.lit("volume_overflow")))
    return j.select(*BUY_COLUMNS, "portfolio_id", reason.alias("reason"))


def accepted_lots(classified: DataFrame) -> DataFrame:
    """Accepted buys as lots: seq, position_id, portfolio_id, token_id, volume,
    plus user_id and ts for the ledger and balances."""
    return (classified.where("reason is null")
            .select("seq", position_id().alias("position_id"), "portfolio_id", "token_id",
                    "volume", "user_id", "ts"))


def rejected_buys(classified: DataFrame) -> DataFrame:
    return classified.where("reason is not null").select(
        "seq", "user_id", "token_id", "volume", "reason")


def ledger_entries(lots: DataFrame) -> DataFrame:
    """One 'buy' ledger row per lot, at the buy's time cut to whole seconds."""
    return lots.select("seq", "portfolio_id", "position_id",
                       to_second("ts").alias("position_date"), F.lit("buy").alias("action"))


def last_buys(lots: DataFrame) -> DataFrame:
    """Per user: seq and volume of the last accepted buy."""
    return lots.groupBy("user_id").agg(F.max("seq").alias("seq"),
                                       F.max_by("volume", "seq").alias("volume"))


def update_balances(portfolios: DataFrame, last: DataFrame) -> DataFrame:
    """Portfolios with balances overwritten by their user's last buy volume.

    A match flag (not ``coalesce``) decides, so a null last volume also
    overwrites, and so does one that the balance column cannot hold, as null.
    Portfolios of users without buys keep their balance.
    """
    p = portfolios.distinct()
    lb = last.select("user_id", F.col("volume").alias("__v"), F.lit(True).alias("__m"))
    balance = F.when(F.col("__m"), F.round("__v", 2).try_cast("decimal(10,2)")).otherwise(F.col("balance"))
    cols = [c for c in p.columns if c != "balance"]
    return p.join(lb, "user_id", "left").select(*cols, balance.alias("balance"))


def holdings(lots: DataFrame) -> DataFrame:
    """Net holding per (portfolio, token) from accepted lots."""
    return lots.groupBy("portfolio_id", "token_id").agg(
        F.coalesce(F.sum("volume"), F.lit(0)).cast("decimal(25,6)").alias("total_volume"),
        F.count(F.lit(1)).alias("buy_count"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def post_buys(spark: SparkSession, buy_requests: DataFrame, portfolios: DataFrame,
              asset_pages: DataFrame, out: str, batch: int = 0) -> dict[str, str]:
    """Post a batch of buy requests into the tables under ``out``.

    Writes, each partitioned by ``batch``: ``lots`` (the posting journal),
    ``position`` and ``position_transaction`` (the declared tables),
    ``rejects`` (quarantined buys with their reason), a ``portfolio``
    snapshot with updated balances, and ``last`` (per user, the last posted
    buy so far, which the next batch starts from).  Buys whose seq an
    earlier batch already posted are skipped, and a batch's partitions are
    overwritten as a whole, so rerunning a batch after a stop posts nothing
    twice.  Returns the paths.
    """
    paths = {name: f"{out}/{name}" for name in
             ("lots", "position", "position_transaction", "rejects", "portfolio", "last")}
    earlier = [table.where(F.col("batch") != batch).select("seq")
               for table in (_read_or_none(spark, paths[name]) for name in ("lots", "rejects")) if table is not None]
    buys = new_buys(buy_requests, reduce(DataFrame.unionByName, earlier) if earlier else None)

    classified = classify(buys, portfolios, asset_pages).withColumn("batch", F.lit(batch))
    classified = classified.persist()
    lots = accepted_lots(classified).withColumn("batch", F.lit(batch))

    def write(df, name):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy("batch").parquet(paths[name]))

    write(lots, "lots")
    write(rejected_buys(classified).withColumn("batch", F.lit(batch)), "rejects")
    classified.unpersist()
    posted = spark.read.schema(lots.schema).parquet(paths["lots"])  # without lots there is no file to take it from
    this = posted.where(F.col("batch") == batch)
    write(this.select(F.col("position_id").alias("uuid"), "portfolio_id", "token_id", "volume", "batch"),
          "position")
    write(ledger_entries(this).drop("seq").withColumn("batch", F.lit(batch)), "position_transaction")
    last = _carry_last_buys(spark, paths["last"], this, batch)
    write(last.withColumn("batch", F.lit(batch)), "last")
    state = spark.read.schema(last.withColumn("batch", F.lit(batch)).schema).parquet(paths["last"]).where(
        F.col("batch") == batch).drop("batch")
    write(update_balances(portfolios, state).withColumn("batch", F.lit(batch)), "portfolio")
    return paths


def _carry_last_buys(spark: SparkSession, path: str, lots: DataFrame, batch: int) -> DataFrame:
    """Per user: the last accepted buy over this batch's lots and every
    earlier batch, from the newest earlier per-user state plus this batch.

    The work is one row per user plus the batch, whatever the history.  The
    result is written to the checkpoint folder before the state table is
    written, so the state is never overwritten while it is read.
    """
    mine = lots.select("user_id", "seq", "volume")
    stored = _read_or_none(spark, path)
    if stored is not None:
        before = stored.where(F.col("batch") < batch)
        newest = before.agg(F.max("batch")).first()[0]
        if newest is not None:
            prior = before.where(F.col("batch") == newest).select("user_id", "seq", "volume")
            mine = mine.unionByName(prior)
    checkpoint_root(spark)
    return cut_lineage(last_buys(mine))


# -- jobs over a data folder ------------------------------------------------

def _inputs(spark, root):
    return read_tables(spark, root, "buy_requests", "portfolios", "asset_pages")


def run_buy_resolve_portfolio(spark: SparkSession, root: str) -> DataFrame:
    buys, portfolios, _ = _inputs(spark, root)
    return resolve_portfolio(distinct_buys(buys), portfolios)


def run_buy_posting(spark: SparkSession, root: str) -> DataFrame:
    """Post every buy request into a fresh folder and return the posted lots."""
    paths = post_buys(spark, *_inputs(spark, root), out=fresh_folder(spark, "buy-posting"))
    return spark.read.parquet(paths["lots"]).select(
        "seq", "position_id", "portfolio_id", "token_id", "volume")


def run_buy_ledger(spark: SparkSession, root: str) -> DataFrame:
    buys, portfolios, pages = _inputs(spark, root)
    return ledger_entries(accepted_lots(classify(distinct_buys(buys), portfolios, pages)))


def run_buy_balances(spark: SparkSession, root: str) -> DataFrame:
    buys, portfolios, pages = _inputs(spark, root)
    lots = accepted_lots(classify(distinct_buys(buys), portfolios, pages))
    return update_balances(portfolios, last_buys(lots)).select("uuid", "user_id", "balance")


def run_buy_rejects(spark: SparkSession, root: str) -> DataFrame:
    buys, portfolios, pages = _inputs(spark, root)
    return rejected_buys(classify(distinct_buys(buys), portfolios, pages))


def run_portfolio_holdings(spark: SparkSession, root: str) -> DataFrame:
    buys, portfolios, pages = _inputs(spark, root)
    return holdings(accepted_lots(classify(distinct_buys(buys), portfolios, pages)))


# -- reference SQL over the stored tables, used to check the jobs -------------

POSTING_CTES = r"""
WITH b AS (SELECT DISTINCT ON (seq) seq, user_id, token_id, volume, ts FROM buy_requests),
items AS (SELECT unnest(data) AS i FROM asset_pages WHERE status = 'OK'),
listed AS (SELECT DISTINCT regexp_replace(regexp_replace(i.id, '[\r\n]', '', 'g'), '^\s+|\s+$', '', 'g')
             AS token_id FROM items WHERE i.id IS NOT NULL),
choice AS (SELECT user_id, min(uuid) AS portfolio_id, count(DISTINCT uuid) AS portfolio_count
           FROM portfolios GROUP BY user_id),
c AS (SELECT b.*, choice.portfolio_id,
        CASE WHEN choice.portfolio_id IS NULL THEN 'no_portfolio'
             WHEN b.token_id NOT IN (SELECT token_id FROM listed) THEN 'unknown_token'
             WHEN round(b.volume, 2) >= 100000000 THEN 'volume_overflow' END AS reason
      FROM b LEFT JOIN choice ON b.user_id = choice.user_id),
a AS (SELECT *, md5('folioforge:position:' || CAST(seq AS VARCHAR)) AS h FROM c WHERE reason IS NULL),
lots AS (SELECT seq, concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4),
                               substr(h, 17, 4), substr(h, 21, 12)) AS position_id,
                portfolio_id, token_id, volume, user_id, ts FROM a)
"""

BUY_RESOLVE_PORTFOLIO_SQL = POSTING_CTES + """
SELECT b.seq, b.user_id, choice.portfolio_id, coalesce(choice.portfolio_count, 0) AS portfolio_count
FROM b LEFT JOIN choice ON b.user_id = choice.user_id
"""

BUY_POSTING_SQL = POSTING_CTES + """
SELECT seq, position_id, portfolio_id, token_id, volume FROM lots
"""

BUY_LEDGER_SQL = POSTING_CTES + """
SELECT seq, portfolio_id, position_id, date_trunc('second', ts) AS position_date, 'buy' AS action FROM lots
"""

BUY_REJECTS_SQL = POSTING_CTES + """
SELECT seq, user_id, token_id, volume, reason FROM c WHERE reason IS NOT NULL
"""

BUY_BALANCES_SQL = POSTING_CTES + """,
last AS (SELECT user_id, arg_max_null(volume, seq) AS v FROM lots GROUP BY user_id),
p AS (SELECT DISTINCT ON (uuid) uuid, user_id, balance FROM portfolios)
SELECT p.uuid, p.user_id,
       CASE WHEN p.user_id IN (SELECT user_id FROM last) THEN CAST(round(last.v, 2) AS DECIMAL(10,2))
            ELSE p.balance END AS balance
FROM p LEFT JOIN last ON p.user_id = last.user_id
"""

PORTFOLIO_HOLDINGS_SQL = POSTING_CTES + """
SELECT portfolio_id, token_id, CAST(coalesce(sum(volume), 0) AS DECIMAL(25,6)) AS total_volume,
       count(*) AS buy_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM lots GROUP BY portfolio_id, token_id
"""
