"""Trade timelines and their files."""

import glob
import os
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from folioforge.plans import timelines
from tests.compare import assert_same, duck

TRADES = "uuid string, token_id string, transaction_datetime timestamp_ntz, volume decimal(20,11), price decimal(20,11)"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_lines_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(timelines.run_trade_timeline_export(spark, root), duck(root), timelines.TRADE_TIMELINE_EXPORT_SQL)


def test_files_keep_the_order_and_split_a_busy_token(spark, tmp_path):
    start = datetime(2026, 1, 1)
    rows = [(f"{i * 7919 % 20000:05}", "busy" if i % 10 else "quiet", start + timedelta(seconds=i * 7919 % 20000 // 3),
             Decimal("0.00000000012"), None) for i in range(20000)]
    trades = spark.createDataFrame(rows + rows[:50] + [("x", "busy", None, None, None)], TRADES).repartition(5)
    timelines.export_timelines(spark, trades, str(tmp_path / "out"))
    for token in ("busy", "quiet"):
        files = sorted(glob.glob(str(tmp_path / "out" / "files" / f"token_id={token}" / "part-*")))
        written = "".join(open(f, newline="").read() for f in files).split("\r\n")
        assert written[-1] == "" and written[:-1] == [
            f"{u}|{t}|{at}|0.00000000012|\\N" for at, u, t in sorted((at, u, t) for u, t, at, _, _ in rows if t == token)]
        assert len(files) > 2 or token == "quiet"
    report = spark.read.parquet(str(tmp_path / "out" / "report")).collect()
    assert {r.token_id: r.lines_written for r in report} == {"busy": 18000, "quiet": 2000}
    assert os.path.isdir(tmp_path / "out" / "lines")
    with pytest.raises(ValueError):
        timelines.export_timelines(spark, trades.limit(1).withColumn("uuid", timelines.F.lit("a|b")), str(tmp_path / "bad"))
