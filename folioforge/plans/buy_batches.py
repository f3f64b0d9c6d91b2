"""Posting buys in batches into one stored posting, with resumption after a stop.

Each batch is appended to the lots, ledger and balances of the earlier ones (see
``buys.post_buys``).  A posting writes several tables, so a batch counts as posted only
once its row stands in ``batches``, which is written last.  After a stop, batches without
that row are posted again; they replace what they had written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from folioforge.plans import buys
from folioforge.session import fresh_folder
from folioforge.sources.tables import read_tables

CUTS = tuple(f"2026-{month:02}-01 00:00:00" for month in range(2, 7))
REPORT = ("batch int, buys long, accepted long, rejected long, lots_stored long, balances_changed long, "
          "balance_total decimal(38,2)")


def batch_number(ts: Column, cuts: Sequence[str]) -> Column:
    """Which batch a call time falls into, from 1; a null time into the last."""
    number = F.lit(1)
    for cut in cuts:
        number = number + (ts >= F.lit(cut).cast("timestamp_ntz")).cast("int")
    return F.coalesce(number, F.lit(len(cuts) + 1))


def differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that one side holds more often than the other, with the ``surplus`` of ``left``."""
    signed = left.withColumn("surplus", F.lit(1)).unionByName(right.withColumn("surplus", F.lit(-1)))
    return signed.groupBy(*left.columns).agg(F.sum("surplus").alias("surplus")).where("surplus <> 0")


def same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether both sides hold the same rows equally often, in any order.

    Compares the number of rows and the sums of two 64-bit hashes of each row, so that no
    row has to move.  Both sides need the same columns and types.
    """
    def summed(rows: DataFrame) -> Row:
        values = [*rows.columns, *[F.col(c).isNull() for c in rows.columns]]  # hashes skip nulls
        return rows.agg(F.count("*"), *[F.sum(F.xxhash64(F.lit(start), *values).cast("decimal(20,0)")) for start in (1, 2)]).first()

    return tuple(summed(left)) == tuple(summed(right.select(*left.columns)))


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table of the posting, with its ``batch``; it has no files as long as it has no rows."""
    return spark.read.schema(T.StructType([*schema, T.StructField("batch", T.IntegerType())])).parquet(path)


def deal_by_batch(buy_requests: DataFrame, cuts: Sequence[str], batches: Sequence[int]) -> DataFrame:
    """The requests of ``batches``, stored with a folder for each ``batch``, so that a batch reads only its own.

    Every task writes to all folders at once.  Otherwise Spark would sort its rows by batch first.
    """
    spark, writers = buy_requests.sparkSession, "spark.sql.maxConcurrentOutputFileWriters"
    requests = buy_requests.select(*buys.BUY_COLUMNS)
    path, before = fresh_folder(spark, "requests-by-batch"), spark.conf.get(writers)
    spark.conf.set(writers, len(batches))
    try:
        (requests.withColumn("batch", batch_number(F.col("ts"), cuts)).where(F.col("batch").isin(*batches))
         .write.option("compression", "zstd").partitionBy("batch").parquet(path))
    finally:
        spark.conf.set(writers, before)
    return _stored(spark, path, requests.schema)


def _posted(spark: SparkSession, out: str) -> DataFrame:
    try:
        return spark.read.schema(REPORT).parquet(f"{out}/batches")
    except AnalysisException:  # nothing has been posted yet
        return spark.createDataFrame([], REPORT)


def post_batches(spark: SparkSession, buy_requests: DataFrame, portfolios: DataFrame, pages: DataFrame, out: str,
                 cuts: Sequence[str] = CUTS) -> DataFrame:
    """Post the requests batch by batch into the tables under ``out``.

    ``cuts`` are the times at which a new batch begins.  Calling this again, also after a
    stop, posts what is missing and nothing twice.  Returns one row for each batch: its
    distinct buys, how many were accepted and rejected, the lots then stored, the portfolios
    whose balance it changed, and the sum of the balances then stored.
    """
    # Every batch joins portfolios by user, so they are dealt by user once.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    portfolios = portfolios.repartition(parts, "user_id").distinct().persist()
    done = {r.batch for r in _posted(spark, out).select("batch").collect()}  # one row for each batch
    missing = [batch for batch in range(1, len(cuts) + 2) if batch not in done]
    requests = deal_by_batch(buy_requests, cuts, missing) if missing else None
    before = portfolios.select("uuid", "balance").distinct()
    for batch in range(1, len(cuts) + 2):
        if batch not in done:
            paths = buys.post_buys(spark, requests.where(F.col("batch") == batch), portfolios, pages, out, batch)
        else:
            paths = {name: f"{out}/{name}" for name in ("lots", "rejects", "portfolio")}
        after = _stored(spark, paths["portfolio"], portfolios.schema).where(F.col("batch") == batch).select("uuid", "balance")
        if batch not in done:
            lots, rejects = (_stored(spark, paths[name], T.StructType()).where(F.col("batch") <= batch).agg(
                F.count("*").alias("stored"), F.count_if(F.col("batch") == batch).alias("mine")) for name in ("lots", "rejects"))
            changed = (after.join(before.withColumnRenamed("balance", "old"), "uuid")
                       .agg(F.count_if(~F.col("balance").eqNullSafe(F.col("old"))).alias("changed"),
                            F.coalesce(F.sum("balance"), F.lit(0)).alias("total")))
            row = lots.select("stored", F.col("mine").alias("accepted")).join(
                rejects.select(F.col("mine").alias("rejected"))).join(changed)  # three single rows
            row = row.select(F.lit(batch).alias("batch"), (F.col("accepted") + F.col("rejected")).alias("buys"), "accepted",
                             "rejected", F.col("stored").alias("lots_stored"), F.col("changed").alias("balances_changed"),
                             F.col("total").cast("decimal(38,2)").alias("balance_total"))
            row.coalesce(1).write.mode("append").parquet(f"{out}/batches")
        before = after
    portfolios.unpersist()
    return _posted(spark, out)


def check_against_one_posting(spark: SparkSession, buy_requests: DataFrame, portfolios: DataFrame, pages: DataFrame,
                              out: str, last_batch: int) -> None:
    """Fail if lots, ledger or balances under ``out`` differ from those of all requests posted at once."""
    def check(name: str, rows: DataFrame) -> DataFrame:
        stored = _stored(spark, f"{out}/{name}", rows.schema)
        if name == "portfolio":  # a copy for each batch
            stored = stored.where(F.col("batch") == last_batch)
        stored = stored.drop("batch")
        if not same_rows(stored, rows):
            raise ValueError(f"table {name} of the batches differs from a posting of all buys at once")
        return stored

    # Once the stored lots are known to be right, the other tables follow from them.
    lots = check("lots", buys.accepted_lots(buys.classify(buys.new_buys(buy_requests), portfolios, pages)))
    check("position_transaction", buys.ledger_entries(lots).drop("seq"))
    check("portfolio", buys.update_balances(portfolios, buys.last_buys(lots)))


def run_buy_posting_batches(spark: SparkSession, root: str) -> DataFrame:
    tables = read_tables(spark, root, "buy_requests", "portfolios", "asset_pages")
    out = fresh_folder(spark, "buy-batches")
    report = post_batches(spark, *tables, out)
    check_against_one_posting(spark, *tables, out, len(CUTS) + 1)
    return report
