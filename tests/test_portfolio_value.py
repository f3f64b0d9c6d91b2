"""Gains, correlations and the portfolio export."""

import datetime as dt
from decimal import Decimal

import pytest

from folioforge.plans import market, portfolio_files
from tests.compare import assert_same, duck

CASES = [
    (market.run_portfolio_gain, market.PORTFOLIO_GAIN_SQL),
    (market.run_token_correlations, market.TOKEN_CORRELATIONS_SQL),
    (portfolio_files.run_portfolio_export_reload, portfolio_files.PORTFOLIO_EXPORT_RELOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_each_lot_is_priced_at_its_own_time(spark):
    day = lambda n: dt.datetime(2026, 6, n)
    lots = spark.createDataFrame(
        [(1, "p", "t", Decimal(2), day(1)), (2, "p", "t", Decimal(3), day(2)), (3, "p", "t", Decimal(1), day(5)),
         (4, "p", "t", None, day(5)), (5, "p", "t", Decimal(1), None), (6, "q", "u", Decimal(1), day(5))],
        "seq long, portfolio_id string, token_id string, volume decimal(15,6), ts timestamp_ntz")
    bars = spark.createDataFrame(
        [("a", "t", day(2), Decimal(10)), ("b", "t", day(2), Decimal(11)), ("c", "t", day(4), Decimal(20)),
         ("d", "t", day(6), None), ("e", "t", dt.datetime(2026, 8, 1), Decimal(99))],
        "uuid string, token_id string, price_datetime timestamp_ntz, close_price decimal(20,11)")
    got = {r.portfolio_id: tuple(r)[2:] for r in market.gains(lots, bars).collect()}
    assert got == {"p": (2, 3, 4, 3 * 11 + 20, 80, 27), "q": (0, 1, 0, 0, 0, 0)}


def test_exported_portfolios_come_back_unchanged(spark, tmp_path):
    rows = [("1", "u", " é x ", Decimal("1.50")), ("2", "", "", None), ("3", None, None, Decimal("-0.05")),
            ("4", "u", "n" * 150, Decimal(0)), ("5", "u", "a|b", None), ("6", "u", "\\N", None), ("7", "u", "a\rb", None),
            ("2", "", "", None)]
    table = spark.createDataFrame(rows, "uuid string, user_id string, name string, balance decimal(10,2)").repartition(3)
    path = portfolio_files.export_portfolios(table, str(tmp_path), "2026-01-01")
    got = sorted(tuple(r) for r in portfolio_files.load_portfolios(spark, path).collect())
    assert got == [rows[0], rows[1], rows[2], ("4", "u", "n" * 140, Decimal(0))]
    assert sorted(r.uuid for r in spark.read.parquet(f"{tmp_path}/unwritable").collect()) == ["5", "6", "7"]
    files = [f.read_text().split("\n")[0] for f in (tmp_path / "portfolio_2026-01-01.csv").glob("part-*")]
    assert set(files) == {"uuid|user_id|name|balance"}
