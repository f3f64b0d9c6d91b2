"""Daily portfolio values against a day-by-day model."""

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from folioforge.plans import portfolio_days
from folioforge.plans.buys import accepted_lots, classify, distinct_buys
from folioforge.sources.tables import read_tables


def model(lots, bars, from_day, to_day):
    prices, bought, values = defaultdict(dict), defaultdict(list), {}
    for b in sorted((b for b in bars if b.price_datetime and b.close_price is not None),
                    key=lambda b: (b.price_datetime, b.close_price)):
        prices[b.token_id][b.price_datetime.date()] = b.close_price
    for lot in lots:
        if lot.ts:
            bought[lot.portfolio_id].append((lot.ts.date(), lot.token_id, lot.volume or 0))
    days = [from_day + dt.timedelta(i) for i in range((to_day - from_day).days + 1)]
    closing = {}
    for token, changes in prices.items():
        last = [p for d, p in changes.items() if d < from_day][-1:] or [None]
        for day in days:
            last = [changes.get(day, last[0])]
            closing[token, day] = last[0]
    with localcontext(prec=60):
        for portfolio, buys in bought.items():
            held, buys = defaultdict(Decimal), sorted(buys, key=lambda b: b[0])
            for day in days:
                while buys and buys[0][0] <= day:
                    _, token, volume = buys.pop(0)
                    held[token] += volume
                if held:
                    worth = {t: closing.get((t, day)) for t in held}
                    values[portfolio, day] = (len(held), sum(p is None for p in worth.values()), sum(
                        ((held[t] * p).quantize(Decimal("0.000001"), ROUND_HALF_UP) for t, p in worth.items() if p is not None), Decimal(0)))
    return values


@pytest.mark.parametrize("which,from_day,to_day", [
    ("odd", portfolio_days.FROM_DAY, portfolio_days.TO_DAY), ("sf001", dt.date(2026, 2, 10), dt.date(2026, 3, 1))])
def test_values_match_a_model_of_every_day(spark, request, which, from_day, to_day):
    buys, portfolios, pages, bars = read_tables(spark, request.getfixturevalue(which), "buy_requests", "portfolios", "asset_pages", "price_bars")
    lots = accepted_lots(classify(distinct_buys(buys), portfolios, pages))
    want = model(lots.collect(), bars.collect(), from_day, to_day)
    got = portfolio_days.daily_values(lots, bars, from_day, to_day).collect()
    assert len(got) == len(want) and {(r.portfolio_id, r.day): tuple(r[2:]) for r in got} == want


def test_days_without_bars_and_prices_before_the_first_day(spark):
    day = lambda d, h=0: dt.datetime(2026, 1, d, h)
    lots = spark.createDataFrame([("p", "a", Decimal(2), day(2)), ("p", "a", None, day(4)), ("p", "b", Decimal(1), day(5)),
                                  ("q", "a", Decimal(1), None), ("r", "a", Decimal(1), day(9))],
                                 "portfolio_id string, token_id string, volume decimal(15,6), ts timestamp_ntz")
    bars = spark.createDataFrame([("a", day(1), Decimal(7)), ("a", day(5, 3), Decimal(9)), ("a", day(5, 3), Decimal(8)), ("b", day(6), Decimal(1))],
                                 "token_id string, price_datetime timestamp_ntz, close_price decimal(20,11)")
    rows = portfolio_days.daily_values(lots, bars, dt.date(2026, 1, 3), dt.date(2026, 1, 6)).orderBy("day").collect()
    assert [(r.portfolio_id, r.day.day, *map(int, r[2:])) for r in rows] == [
        ("p", 3, 1, 0, 14), ("p", 4, 1, 0, 14), ("p", 5, 2, 1, 18), ("p", 6, 2, 0, 19)]


def test_single_days_of_portfolios_are_not_moved(spark, sf001):
    buys, portfolios, pages, bars = read_tables(spark, sf001, "buy_requests", "portfolios", "asset_pages", "price_bars")
    values = portfolio_days.daily_values(accepted_lots(classify(distinct_buys(buys), portfolios, pages)), bars)
    plan = values._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(portfolio_id#\d+, day", plan)


def test_partitions_follow_the_days_of_all_portfolios(spark, monkeypatch):
    lots = spark.range(400).selectExpr("concat('p', id % 200) AS portfolio_id", "'a' AS token_id", "CAST(id AS DECIMAL(15,6)) AS volume",
                                       "TIMESTAMP_NTZ '2026-01-02' AS ts")
    bars = spark.sql("SELECT 'a' AS token_id, TIMESTAMP_NTZ '2026-01-03' AS price_datetime, CAST(2 AS DECIMAL(20,11)) AS close_price")
    few = portfolio_days.daily_values(lots, bars)
    monkeypatch.setattr(portfolio_days, "DAYS_PER_TASK", 1000)
    many = portfolio_days.daily_values(lots, bars)
    tasks = lambda df: int(re.search(r"(\d+)\), REPARTITION_BY_NUM", df._jdf.queryExecution().executedPlan().toString())[1])
    assert tasks(few) == spark.sparkContext.defaultParallelism and 30 <= tasks(many) <= 42  # 200 portfolios, 181 days
    assert sorted(few.collect()) == sorted(many.collect())


def test_no_lots_and_lots_without_portfolio(spark):
    schema = "portfolio_id string, token_id string, volume decimal(15,6), ts timestamp_ntz"
    bars = spark.createDataFrame([], "token_id string, price_datetime timestamp_ntz, close_price decimal(20,11)")
    first = dt.date(2026, 1, 1)
    assert portfolio_days.daily_values(spark.createDataFrame([], schema), bars).collect() == []
    lots = spark.createDataFrame([(None, "a", Decimal(1), dt.datetime(2026, 1, 1)), (None, None, None, dt.datetime(2026, 1, 1))], schema)
    assert [tuple(r) for r in portfolio_days.daily_values(lots, bars, first, first).collect()] == [(None, first, 2, 2, 0)]
