"""Streaming jobs against their batch counterparts, with restarts.

Each stored table is cut into several files written in shuffled order; the
stream first sees half of them, stops, and is restarted on the same
checkpoint after the rest arrive.
"""

import os
import random

import pyarrow.parquet as pq
import pytest

from folioforge.plans import buyers, buys, feed, market
from folioforge.sources.tables import read_tables
from folioforge.streaming import buys_stream, feed_stream, market_stream
from folioforge.streaming.common import file_stream, run_to_end
from tests.compare import rows_of_spark


def _split(root, table, folder, parts, seed=5):
    t = pq.read_table(os.path.join(root, f"{table}.parquet"))
    idx = list(range(t.num_rows))
    random.Random(seed).shuffle(idx)
    chunks = [idx[i::parts] for i in range(parts)]
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, chunk in enumerate(chunks):
        paths.append((os.path.join(folder, f"part-{i:03d}.parquet"), t.take(chunk)))
    return paths


def _run_in_two_goes(spark, paths, folder, schema, start, out):
    half = len(paths) // 2
    for p, tbl in paths[:half]:
        pq.write_table(tbl, p)
    run_to_end(start(file_stream(spark, folder, schema, max_files=1), out))
    for p, tbl in paths[half:]:
        pq.write_table(tbl, p)
    run_to_end(start(file_stream(spark, folder, schema, max_files=2), out))


def test_user_totals_stream_equals_batch(spark, sf001, tmp_path):
    src = str(tmp_path / "in")
    paths = _split(sf001, "buy_requests", src, 6)
    out = str(tmp_path / "out")
    _run_in_two_goes(spark, paths, src, buys_stream.BUY_SCHEMA, buys_stream.start_user_totals, out)
    got = rows_of_spark(buys_stream.read_user_totals(spark, out))
    want = rows_of_spark(buyers.run_user_buy_summary(spark, sf001))
    assert got == want


def test_posting_stream_equals_batch(spark, odd, tmp_path):
    src = str(tmp_path / "in")
    paths = _split(odd, "buy_requests", src, 5)
    portfolios, pages = read_tables(spark, odd, "portfolios", "asset_pages")
    out = str(tmp_path / "out")

    def start(stream, o):
        return buys_stream.start_posting(stream, portfolios, pages, o)

    _run_in_two_goes(spark, paths, src, buys_stream.BUY_SCHEMA, start, out)
    lots = buys_stream.read_posted_lots(spark, out)
    assert rows_of_spark(lots) == rows_of_spark(
        buys.run_buy_posting(spark, odd).select(*lots.columns))
    assert rows_of_spark(buys_stream.read_balances(spark, out, portfolios)) == \
        rows_of_spark(buys.run_buy_balances(spark, odd))


def test_posting_stream_with_tables_too_large_to_broadcast(spark, sf001, tmp_path):
    portfolios, pages = read_tables(spark, sf001, "portfolios", "asset_pages")
    stream = file_stream(spark, f"{sf001}/buy_requests.parquet", buys_stream.BUY_SCHEMA)
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        run_to_end(buys_stream.start_posting(stream, portfolios, pages, str(tmp_path)))
    finally:
        spark.conf.set(limit, before)
    lots = buys_stream.read_posted_lots(spark, str(tmp_path))
    assert rows_of_spark(lots) == rows_of_spark(buys.run_buy_posting(spark, sf001).select(*lots.columns))


def test_trade_bars_stream(spark, odd, tmp_path):
    src = str(tmp_path / "in")
    paths = _split(odd, "trades", src, 4)
    out = str(tmp_path / "out")
    _run_in_two_goes(spark, paths, src, market_stream.TRADE_SCHEMA, market_stream.start_hourly_bars, out)
    got = market_stream.read_hourly_bars(spark, out)
    t = read_tables(spark, odd, "trades")[0].dropDuplicates(["uuid"]).where("transaction_datetime is not null")
    from pyspark.sql import functions as F
    want = (t.groupBy("token_id", F.date_trunc("hour", "transaction_datetime").cast("timestamp_ntz")
                      .alias("window_start"))
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.coalesce(F.sum("volume"), F.lit(0)).cast("decimal(30,11)").alias("volume"),
                 F.min("price").alias("low"), F.max("price").alias("high")))
    assert rows_of_spark(got) == rows_of_spark(want)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feed_stream_equals_batch_upsert(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    src = str(tmp_path / "in")
    # one page per file, failed pages arriving after the pages above them
    t = pq.read_table(os.path.join(root, "asset_pages.parquet"))
    rows = list(range(t.num_rows))
    random.Random(11).shuffle(rows)
    os.makedirs(src, exist_ok=True)
    paths = [(os.path.join(src, f"part-{i:03d}.parquet"), t.take([r])) for i, r in enumerate(rows)]
    out = str(tmp_path / "out")
    from folioforge.sources.asset_pages import PAGE_SCHEMA
    _run_in_two_goes(spark, paths, src, PAGE_SCHEMA, feed_stream.start_token_table, out)
    got = rows_of_spark(feed_stream.read_token_table(spark, out))
    want = rows_of_spark(feed.run_token_upsert_latest(spark, root))
    assert got == want


def test_tables_stored_as_a_file_or_as_a_folder_stream_alike(spark, sf001, tmp_path):
    import os

    from folioforge.streaming.market_stream import run_trade_stream_bars
    spark.read.parquet(os.path.join(sf001, "trades.parquet")).repartition(3).write.parquet(str(tmp_path / "trades.parquet"))
    one, many = (sorted(run_trade_stream_bars(spark, root).collect()) for root in (sf001, str(tmp_path)))
    assert one and one == many


def test_times_are_cut_without_the_session_zone(spark):
    import datetime as dt

    from folioforge.functions.columns import to_hour, to_second
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("select timestamp_ntz '2026-03-08 02:30:15.5' as t").select(to_second("t"), to_hour("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == (dt.datetime(2026, 3, 8, 2, 30, 15), dt.datetime(2026, 3, 8, 2))
