"""Posting in batches against one posting of the same requests."""

import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from folioforge.plans import buy_batches, buys
from folioforge.sources.tables import read_tables


def model(requests, portfolios, pages):
    """The report, from plain lists."""
    listed = {re.sub(r"[\r\n]", "", i.id).strip() for p in pages if p.status == "OK" for i in p.data or [] if i.id}
    owners, cent = {}, Decimal("0.01")
    for p in portfolios:
        owners.setdefault(p.user_id, set()).add(p.uuid)
    balances, last, lots, report = {p.uuid: p.balance for p in portfolios}, {}, 0, []
    for batch in range(1, 7):
        mine = {r.seq: r for r in requests if (r.ts.month if r.ts and r.ts.month < 6 else 6) == batch}
        good = [r for r in mine.values() if r.user_id in owners and r.token_id in listed
                and not (r.volume is not None and r.volume.quantize(cent, ROUND_HALF_UP) >= 10 ** 8)]
        before = dict(balances)
        for r in good:
            if r.seq > last.get(r.user_id, (-1,))[0]:
                last[r.user_id] = r.seq, r.volume
        for user, (_, volume) in last.items():
            for p in owners[user]:
                balances[p] = None if volume is None else volume.quantize(cent, ROUND_HALF_UP)
        lots += len(good)
        report.append((batch, len(mine), len(good), len(mine) - len(good), lots, sum(before[p] != balances[p] for p in balances),
                       sum((b for b in balances.values() if b is not None), Decimal(0))))
    return report


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_a_plain_posting(spark, request, which):
    root = request.getfixturevalue(which)
    tables = read_tables(spark, root, "buy_requests", "portfolios", "asset_pages")
    got = buy_batches.run_buy_posting_batches(spark, root).orderBy("batch").collect()
    assert [tuple(r) for r in got] == model(*(t.collect() for t in tables))


def test_a_posting_stopped_at_any_write_is_resumed(spark, request, tmp_path, monkeypatch):
    buys, portfolios, pages = read_tables(spark, request.getfixturevalue("odd"), "buy_requests", "portfolios", "asset_pages")
    buys, cuts, out = buys.where("seq % 20 = 0"), ["2026-03-01 00:00:00"], str(tmp_path / "posting")
    write, allowed, left = DataFrameWriter.parquet, 0, 0

    def limited(self, path, *args, **options):
        nonlocal left
        if path.startswith(out):
            if not left:
                raise InterruptedError(path)
            left -= 1
        write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", limited)
    while True:
        allowed += 1
        left = allowed
        try:
            report = buy_batches.post_batches(spark, buys, portfolios, pages, out, cuts).orderBy("batch").collect()
            break
        except InterruptedError:
            pass
    assert allowed >= 7 and [r.batch for r in report] == [1, 2]
    monkeypatch.undo()
    buy_batches.check_against_one_posting(spark, buys, portfolios, pages, out, 2)
    assert buy_batches.post_batches(spark, buys, portfolios, pages, out, cuts).orderBy("batch").collect() == report
    with pytest.raises(ValueError):
        buy_batches.check_against_one_posting(spark, buys.where("seq % 40 = 0"), portfolios, pages, out, 2)


def test_requests_are_dealt_by_batch(spark, tmp_path):
    columns = ("id AS seq", "'u' AS user_id", "'t' AS token_id", "CAST(NULL AS DECIMAL(15,6)) AS volume",
               "IF(id % 4 = 3, NULL, TIMESTAMP_NTZ '2026-01-15' + make_dt_interval(31 * (id % 4))) AS ts")
    requests = spark.range(40).union(spark.range(8)).selectExpr(*columns)
    requests.write.parquet(path := str(tmp_path / "requests"))
    cuts = ["2026-02-01 00:00:00", "2026-03-01 00:00:00"]
    dealt = buy_batches.deal_by_batch(spark.read.parquet(path), cuts, [2, 3])
    assert all("/batch=" in f and path not in f for f in dealt.inputFiles())
    for batch in (2, 3):  # replayed requests stay, and those without a time go to the last batch
        want = requests.where(buy_batches.batch_number(requests.ts, cuts) == batch)
        assert buy_batches.same_rows(dealt.where(f"batch = {batch}").drop("batch"), want) and want.count() > 10
    assert dealt.where("batch = 1").count() == 0


def test_batches_do_not_read_all_requests_again(spark, request, tmp_path, monkeypatch):
    tables = read_tables(spark, request.getfixturevalue("odd"), "buy_requests", "portfolios", "asset_pages")
    post, files = buys.post_buys, []

    def posted(spark, requests, *args):
        files.append(set(requests.inputFiles()))
        return post(spark, requests.where("seq % 50 = 0"), *args)

    monkeypatch.setattr(buys, "post_buys", posted)
    buy_batches.post_batches(spark, *tables, str(tmp_path / "posting"), ["2026-03-01 00:00:00"])
    assert len(files) == 2 and not any(f & set(tables[0].inputFiles()) for f in files)


def test_new_buys_move_only_replayed_requests(spark):
    requests = spark.range(60).selectExpr("id AS seq", "concat('u', id % 7) AS user_id", "'t' AS token_id",
                                          "CAST(id AS DECIMAL(15,6)) AS volume", "TIMESTAMP_NTZ '2026-01-01' AS ts")
    requests = requests.union(requests.where("seq % 10 < 2"))
    got = buys.new_buys(requests, spark.range(0, 100, 5).toDF("seq"))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.seq for r in got.collect()) == [i for i in range(60) if i % 5]
    assert sorted(buys.new_buys(requests).collect()) == sorted(buys.distinct_buys(requests).collect())
    assert "SortMergeJoin" not in plan and plan.count("Exchange hashpartitioning") == 1  # that of the replayed ones


def test_same_rows_sees_every_difference(spark):
    rows = [(1, None), (None, 1), (2, 3), (2, 3)]
    table = lambda r: spark.createDataFrame(r, "a long, b long")
    assert buy_batches.same_rows(table(rows), table(rows[::-1]))
    for other in (rows[:3], rows[1:] + rows[1:2], rows[:2] + [(2, 3), (3, 2)], []):
        assert not buy_batches.same_rows(table(rows), table(other))
