"""Trades as a stream: hourly bars per token, late and repeated trades included.

Repeated trades are dropped by streaming de-duplication on ``uuid``; the bars
are a streaming aggregation keyed by (token, hour) without a watermark, so a
trade arriving days late still updates its hour.  State is one row per bar
plus the seen trade ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioforge.functions.columns import to_hour
from folioforge.session import fresh_folder
from folioforge.streaming.common import (file_stream, latest_per_key, run_to_end,
                                         use_rocksdb_state, write_epoch)

PRICE = T.DecimalType(20, 11)
TRADE_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()), T.StructField("token_id", T.StringType()),
    T.StructField("transaction_datetime", T.TimestampNTZType()),
    T.StructField("volume", PRICE), T.StructField("price", PRICE)])
BAR_KEY = ["token_id", "window_start"]


def start_hourly_bars(trades: DataFrame, out: str, available_now: bool = True):
    use_rocksdb_state(trades.sparkSession)
    hour = to_hour("transaction_datetime")
    bars = (trades.dropDuplicates(["uuid"]).where("transaction_datetime is not null")
            .groupBy("token_id", hour.alias("window_start")).agg(
                F.count(F.lit(1)).alias("trades"), F.sum("volume").alias("vol"),
                F.min("price").alias("low"), F.max("price").alias("high")))

    def sink(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, f"{out}/changes", epoch)

    writer = (bars.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", f"{out}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_hourly_bars(spark: SparkSession, out: str) -> DataFrame:
    cur = latest_per_key(spark.read.parquet(f"{out}/changes"), BAR_KEY)
    return cur.select("token_id", "window_start", "trades",
                      F.coalesce("vol", F.lit(0)).cast("decimal(30,11)").alias("volume"), "low", "high")


def run_trade_stream_bars(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_folder(spark, "trade-stream-bars")
    run_to_end(start_hourly_bars(file_stream(spark, f"{root}/trades.parquet", TRADE_SCHEMA), out))
    return read_hourly_bars(spark, out)


TRADE_STREAM_BARS_SQL = """
WITH t AS (SELECT DISTINCT * FROM trades WHERE transaction_datetime IS NOT NULL)
SELECT token_id, date_trunc('hour', transaction_datetime) AS window_start, count(*) AS trades,
       CAST(coalesce(sum(volume), 0) AS DECIMAL(30,11)) AS volume, min(price) AS low, max(price) AS high
FROM t GROUP BY 1, 2
"""
