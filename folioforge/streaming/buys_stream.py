"""Buy requests as a stream: running per-user totals and continuous posting.

Both jobs drop replayed requests with Structured Streaming's own
de-duplication state (keyed by ``seq``), so a request arriving twice, in the
same batch or days apart, is counted and posted once.  Checkpoints under the
job's folder let a stopped job resume exactly where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioforge.plans.buys import accepted_lots, classify, ledger_entries, rejected_buys, update_balances
from folioforge.session import fresh_folder
from folioforge.sources.tables import read_tables
from folioforge.streaming.common import (file_stream, latest_per_key, run_to_end,
                                         use_rocksdb_state, write_epoch)

BUY_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("user_id", T.StringType()),
    T.StructField("token_id", T.StringType()), T.StructField("volume", T.DecimalType(15, 6)),
    T.StructField("ts", T.TimestampNTZType())])
TOTALS_KEY = ["user_id"]


def start_user_totals(buys: DataFrame, out: str, available_now: bool = True):
    """Start the running per-user totals over a stream of buy requests.

    Streaming state holds the seen seqs and one row per user (with the set of
    tokens bought).  In update mode each micro-batch emits only the users it
    changed; they are stored per epoch under ``out/changes``.
    """
    use_rocksdb_state(buys.sparkSession)
    totals = (buys.dropDuplicates(["seq"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("buy_count"), F.sum("volume").alias("vol"),
        F.collect_set("token_id").alias("tokens"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))

    def sink(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, f"{out}/changes", epoch)

    writer = (totals.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", f"{out}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_user_totals(spark: SparkSession, out: str) -> DataFrame:
    cur = latest_per_key(spark.read.parquet(f"{out}/changes"), TOTALS_KEY)
    return cur.select("user_id", "buy_count",
                      F.coalesce("vol", F.lit(0)).cast("decimal(25,6)").alias("total_volume"),
                      F.size("tokens").cast("long").alias("token_count"), "first_ts", "last_ts")


def start_posting(buys: DataFrame, portfolios: DataFrame, asset_pages: DataFrame, out: str,
                  available_now: bool = True):
    """Start posting a stream of buy requests against static portfolios and
    feed pages.

    The stream itself only drops replays; portfolios and listed tokens are joined
    to each micro-batch, where their size does not matter.

    Per micro-batch: lots (the posting journal), ledger rows and rejects are
    written to the batch's epoch partition, and each buyer's last accepted
    buy in the batch is recorded.  Balances are the portfolios overwritten
    by the buy with the highest seq across all batches, so a late-arriving
    smaller seq never overwrites a later buy.
    """
    use_rocksdb_state(buys.sparkSession)

    def sink(batch: DataFrame, epoch: int) -> None:
        batch = classify(batch, portfolios, asset_pages).persist()
        lots = accepted_lots(batch)
        write_epoch(lots, f"{out}/lots", epoch)
        write_epoch(ledger_entries(lots).drop("seq"), f"{out}/position_transaction", epoch)
        write_epoch(rejected_buys(batch), f"{out}/rejects", epoch)
        last = lots.groupBy("user_id").agg(F.max("seq").alias("seq"),
                                           F.max_by("volume", "seq").alias("volume"))
        write_epoch(last, f"{out}/last_buys", epoch)
        batch.unpersist()

    writer = (buys.dropDuplicates(["seq"]).writeStream.outputMode("append").foreachBatch(sink)
              .option("checkpointLocation", f"{out}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_posted_lots(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/lots").select(
        "seq", "position_id", "portfolio_id", "token_id", "volume")


def read_balances(spark: SparkSession, out: str, portfolios: DataFrame) -> DataFrame:
    updates = spark.read.parquet(f"{out}/last_buys")
    last = updates.groupBy("user_id").agg(F.max("seq").alias("seq"),
                                          F.max_by("volume", "seq").alias("volume"))
    return update_balances(portfolios, last).select("uuid", "user_id", "balance")


# -- jobs over a data folder ------------------------------------------------

def _buy_stream(spark: SparkSession, root: str) -> DataFrame:
    return file_stream(spark, f"{root}/buy_requests.parquet", BUY_SCHEMA)


def run_buy_stream_user_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored buy requests through the running totals job."""
    out = fresh_folder(spark, "buy-stream-totals")
    run_to_end(start_user_totals(_buy_stream(spark, root), out))
    return read_user_totals(spark, out)


def run_buy_stream_posting(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stored buy requests through the posting job."""
    portfolios, pages = read_tables(spark, root, "portfolios", "asset_pages")
    out = fresh_folder(spark, "buy-stream-posting")
    run_to_end(start_posting(_buy_stream(spark, root), portfolios, pages, out))
    read_balances(spark, out, portfolios).write.parquet(f"{out}/balances")
    return read_posted_lots(spark, out)
