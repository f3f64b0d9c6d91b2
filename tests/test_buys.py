import datetime as dt
from decimal import Decimal

import pytest

from folioforge.plans import buyers as by
from folioforge.plans import buys as bu
from tests.compare import assert_same, duck, rows_of_spark

CASES = [
    (bu.run_buy_resolve_portfolio, bu.BUY_RESOLVE_PORTFOLIO_SQL),
    (bu.run_buy_posting, bu.BUY_POSTING_SQL),
    (bu.run_buy_ledger, bu.BUY_LEDGER_SQL),
    (bu.run_buy_rejects, bu.BUY_REJECTS_SQL),
    (bu.run_buy_balances, bu.BUY_BALANCES_SQL),
    (bu.run_portfolio_holdings, bu.PORTFOLIO_HOLDINGS_SQL),
    (by.run_user_buy_summary, by.USER_BUY_SUMMARY_SQL),
    (by.run_token_buy_totals, by.TOKEN_BUY_TOTALS_SQL),
    (by.run_daily_buy_activity, by.DAILY_BUY_ACTIVITY_SQL),
    (by.run_top_buyers_per_token, by.TOP_BUYERS_PER_TOKEN_SQL),
    (by.run_late_buys, by.LATE_BUYS_SQL),
    (by.run_buy_replay_check, by.BUY_REPLAY_CHECK_SQL),
    (by.run_users_without_portfolio, by.USERS_WITHOUT_PORTFOLIO_SQL),
    (by.run_run_summary, by.RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


BUY_SCHEMA = "seq long, user_id string, token_id string, volume decimal(15,6), ts timestamp_ntz"
PORT_SCHEMA = "uuid string, user_id string, name string, balance decimal(10,2)"
PAGE_SCHEMA = ("run_id long, run_date date, page int, status string, "
               "data array<struct<id:string,symbol:string,slug:string>>")


def _tables(spark):
    t = dt.datetime(2026, 1, 2, 3, 4, 5, 600000)
    buys = spark.createDataFrame([
        (1, "u1", "T1", Decimal("5.0"), t),
        (2, "u1", "T1", Decimal("0.125"), t),
        (2, "u1", "T1", Decimal("0.125"), t),          # replayed request
        (3, "u1", "TX", Decimal("9.0"), t),            # unknown token
        (4, "u2", "T1", Decimal("1.0"), None),         # user without portfolio
        (5, "u3", "T1", Decimal("123456789.0"), t),    # overflows the balance
        (6, "u3", "T1", None, t),                      # null volume still posts
    ], BUY_SCHEMA)
    ports = spark.createDataFrame([
        ("p2", "u1", "Second", Decimal("3.00")), ("p1", "u1", "Default Portfolio", Decimal("0")),
        ("p3", "u3", "Default Portfolio", Decimal("7.00")), ("p4", "u4", "Default Portfolio", Decimal("1.00")),
    ], PORT_SCHEMA)
    pages = spark.createDataFrame([
        (1, dt.date(2026, 1, 1), 1, "OK", [("T1\r", "ONE", "one")]),
        (1, dt.date(2026, 1, 1), 2, "ERR", None),
    ], PAGE_SCHEMA)
    return buys, ports, pages


def test_posting_rules(spark):
    buys, ports, pages = _tables(spark)
    c = bu.classify(bu.distinct_buys(buys), ports, pages)
    reasons = {r.seq: r.reason for r in c.collect()}
    assert reasons == {1: None, 2: None, 3: "unknown_token", 4: "no_portfolio",
                       5: "volume_overflow", 6: None}
    lots = bu.accepted_lots(c)
    assert {r.portfolio_id for r in lots.collect()} == {"p1", "p3"}
    bal = {r.uuid: r.balance for r in
           bu.update_balances(ports, bu.last_buys(lots)).collect()}
    # both portfolios of u1 take the last volume, rounded half up; u3's last is null
    assert bal == {"p1": Decimal("0.13"), "p2": Decimal("0.13"), "p3": None, "p4": Decimal("1.00")}
    ledger = bu.ledger_entries(lots).collect()
    assert all(r.position_date in (dt.datetime(2026, 1, 2, 3, 4, 5), None) for r in ledger)
    assert len({r.position_id for r in ledger}) == len(ledger)


def test_post_buys_rerun_and_batches(spark, tmp_path):
    buys, ports, pages = _tables(spark)
    out = str(tmp_path / "posting")
    first = buys.where("seq <= 3")
    second = buys.where("seq > 3")
    bu.post_buys(spark, first, ports, pages, out, batch=0)
    bu.post_buys(spark, first, ports, pages, out, batch=0)   # rerun of the same batch
    bu.post_buys(spark, buys, ports, pages, out, batch=1)    # overlapping later batch
    lots = spark.read.parquet(f"{out}/lots")
    assert sorted(r.seq for r in lots.collect()) == [1, 2, 6]
    single = str(tmp_path / "single")
    bu.post_buys(spark, buys, ports, pages, single)
    got = rows_of_spark(lots.drop("batch"))
    want = rows_of_spark(spark.read.parquet(f"{single}/lots").drop("batch"))
    assert got == want
    snap = spark.read.parquet(f"{out}/portfolio").where("batch = 1")
    assert {r.uuid: r.balance for r in snap.collect()}["p1"] == Decimal("0.13")
    assert second.count() == 3


def test_late_buys_with_clustered_seqs(spark):
    import random
    rnd = random.Random(11)
    base = dt.datetime(2026, 1, 1)
    # made-up requests: two far-apart seq clusters, jittered times, one
    # replayed request and a few null times
    seqs = list(range(1, 120)) + list(range(10 ** 12, 10 ** 12 + 60))
    rows = []
    for i, s in enumerate(seqs):
        ts = None if i % 37 == 5 else base + dt.timedelta(seconds=i * 60 - rnd.randint(0, 400))
        rows.append((s, f"user{i % 9}", "tok", Decimal("1.000000"), ts))
    rows.append(rows[10])
    df = spark.createDataFrame(rows, "seq long, user_id string, token_id string, "
                                     "volume decimal(25,6), ts timestamp_ntz")
    got = {r.seq: (r.max_prior_ts, r.lag_seconds) for r in by.late_buys(df).collect()}
    want, best = {}, None
    for s, _, _, _, ts in sorted(set(rows)):
        if ts is None:
            continue
        if best is not None and ts < best:
            want[s] = (best, int((best - ts).total_seconds()))
        best = ts if best is None else max(best, ts)
    assert got == want


def test_post_buys_balances_follow_the_highest_seq_across_batches(spark, tmp_path):
    buys, ports, pages = _tables(spark)
    out = str(tmp_path / "posting")
    # a later batch holding smaller seqs must not move balances backwards
    bu.post_buys(spark, buys.where("seq > 3"), ports, pages, out, batch=0)
    bu.post_buys(spark, buys.where("seq <= 3"), ports, pages, out, batch=1)
    bu.post_buys(spark, buys.where("seq <= 3"), ports, pages, out, batch=1)   # rerun
    single = str(tmp_path / "single")
    bu.post_buys(spark, buys, ports, pages, single)
    snap = spark.read.parquet(f"{out}/portfolio").where("batch = 1").drop("batch")
    want = spark.read.parquet(f"{single}/portfolio").drop("batch")
    assert sorted(snap.collect()) == sorted(want.collect())


def test_buys_are_counted_before_they_meet_users(spark, sf001):
    # A join by user would put all buys of the busiest user into one task.
    plan = by.run_users_without_portfolio(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" not in plan
