"""Value at risk against a day-by-day replay."""

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from folioforge.plans import portfolio_days, portfolio_risk
from folioforge.plans.buys import accepted_lots, classify, distinct_buys
from folioforge.sources.tables import read_tables


def model(lots, bars, from_day, to_day, worst):
    days = [from_day + dt.timedelta(i) for i in range((to_day - from_day).days + 1)]
    closes, held = defaultdict(dict), defaultdict(lambda: defaultdict(float))
    for b in sorted((b for b in bars if b.price_datetime and b.close_price is not None),
                    key=lambda b: (b.price_datetime, b.close_price)):
        closes[b.token_id][max(b.price_datetime.date(), from_day)] = float(b.close_price)
    prices = {}
    for token, close in closes.items():
        price, prices[token] = None, []
        for day in days:
            price = close.get(day, price)
            prices[token].append(price)
    for lot in lots:
        held[lot.portfolio_id][lot.token_id] += float(lot.volume or 0)
    result = {}
    for portfolio, tokens in held.items():
        value = {t: v * (prices[t][-1] or 0) if t in prices else 0 for t, v in tokens.items()}
        losses = [max(0, -sum(v * (prices[t][i] / prices[t][i - 1] - 1) for t, v in value.items() if v and prices[t][i - 1]))
                  for i in range(1, len(days))]
        losses = sorted(losses, reverse=True)[:worst]
        result[portfolio] = sum(value.values()), losses[-1], sum(losses) / worst, losses[0]
    return result


@pytest.mark.parametrize("which,from_day,to_day,share,worst", [
    ("odd", portfolio_risk.FROM_DAY, portfolio_risk.TO_DAY, 0.05, 9),
    ("sf001", dt.date(2026, 2, 1), dt.date(2026, 3, 1), 0.1, 3)])
def test_matches_a_replay_of_every_day(spark, request, which, from_day, to_day, share, worst):
    buys, portfolios, pages, bars = read_tables(spark, request.getfixturevalue(which), "buy_requests", "portfolios",
                                                "asset_pages", "price_bars")
    lots = accepted_lots(classify(distinct_buys(buys), portfolios, pages))
    want = model(lots.collect(), bars.collect(), from_day, to_day, worst)
    got = {r[0]: tuple(r[1:]) for r in portfolio_risk.value_at_risk(lots, bars, from_day, to_day, share).collect()}
    assert got.keys() == want.keys() and any(w[1] for w in want.values())
    for portfolio, row in want.items():
        assert got[portfolio] == pytest.approx(row, rel=1e-9, abs=1e-6)


def test_single_days_of_portfolios_are_not_moved(spark, sf001):
    buys, portfolios, pages, bars = read_tables(spark, sf001, "buy_requests", "portfolios", "asset_pages", "price_bars")
    risk = portfolio_risk.value_at_risk(accepted_lots(classify(distinct_buys(buys), portfolios, pages)), bars)
    assert not re.search(r"hashpartitioning\(portfolio_id#\d+, day", risk._jdf.queryExecution().executedPlan().toString())


def test_partitions_follow_the_days_of_all_portfolios(spark, monkeypatch):
    lots = spark.range(400).selectExpr("concat('p', id % 200) AS portfolio_id", "'a' AS token_id", "CAST(id AS DECIMAL(15,6)) AS volume")
    bars = spark.sql("SELECT 'a' AS token_id, TIMESTAMP_NTZ '2026-01-03' + make_dt_interval(id) AS price_datetime,"
                     " CAST(9 - id AS DECIMAL(20,11)) AS close_price FROM range(3)")
    few = portfolio_risk.value_at_risk(lots, bars)
    monkeypatch.setattr(portfolio_days, "DAYS_PER_TASK", 1000)
    many = portfolio_risk.value_at_risk(lots, bars)
    tasks = lambda df: {int(n) for n in re.findall(r"(\d+)\), REPARTITION_BY_NUM", df._jdf.queryExecution().executedPlan().toString())}
    assert tasks(few) == {spark.sparkContext.defaultParallelism} and all(30 <= n <= 42 for n in tasks(many))  # 200 portfolios, 180 days
    assert sorted(few.collect()) == sorted(many.collect())


def test_no_lots_and_lots_without_portfolio_or_token(spark):
    schema = "portfolio_id string, token_id string, volume decimal(15,6)"
    bars = spark.createDataFrame([("a", dt.datetime(2026, 1, 2), Decimal(4)), ("a", dt.datetime(2026, 1, 3), Decimal(2))],
                                 "token_id string, price_datetime timestamp_ntz, close_price decimal(20,11)")
    assert portfolio_risk.value_at_risk(spark.createDataFrame([], schema), bars).collect() == []
    lots = spark.createDataFrame([(None, "a", Decimal(1)), ("p", None, Decimal(1)), ("p", "a", None), ("q", "a", Decimal(3))], schema)
    rows = {r[0]: tuple(r[1:]) for r in portfolio_risk.value_at_risk(lots, bars, share=0.005).collect()}
    assert rows == {None: (2, 0, 0, 0), "p": (0, 0, 0, 0), "q": (6, 3, 3, 3)}
