import pytest

from folioforge.plans import feed as fd
from folioforge.plans import market as mk
from folioforge.plans import quality as qa
from tests.compare import assert_same, duck

CASES = [
    (fd.run_scan_asset_pages, fd.SCAN_ASSET_PAGES_SQL),
    (fd.run_listed_assets, fd.LISTED_ASSETS_SQL),
    (fd.run_preferred_assets, fd.PREFERRED_ASSETS_SQL),
    (fd.run_symbol_lookup, fd.SYMBOL_LOOKUP_SQL),
    (fd.run_feed_run_report, fd.FEED_RUN_REPORT_SQL),
    (fd.run_clean_keys, fd.CLEAN_KEYS_SQL),
    (mk.run_token_daily_ohlc, mk.TOKEN_DAILY_OHLC_SQL),
    (mk.run_token_daily_returns, mk.TOKEN_DAILY_RETURNS_SQL),
    (mk.run_trade_vwap_daily, mk.TRADE_VWAP_DAILY_SQL),
    (mk.run_latest_token_price, mk.LATEST_TOKEN_PRICE_SQL),
    (mk.run_price_bar_conflicts, mk.PRICE_BAR_CONFLICTS_SQL),
    (qa.run_user_full_name, qa.USER_FULL_NAME_SQL),
    (qa.run_table_counts, qa.TABLE_COUNTS_SQL),
    (qa.run_duplicate_emails, qa.DUPLICATE_EMAILS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


from folioforge.plans import loading as ld


from folioforge.plans import buyers as by
from folioforge.plans import generate as gn
from folioforge.streaming import market_stream as ms

EVEN_MORE = [
    (ld.run_seed_load, ld.SEED_LOAD_SQL),
    (ld.run_load_warnings, ld.LOAD_WARNINGS_SQL),
    (ld.run_token_incremental_load, ld.TOKEN_INCREMENTAL_LOAD_SQL),
    (ld.run_user_incremental_load, ld.USER_INCREMENTAL_LOAD_SQL),
    (fd.run_token_history, fd.TOKEN_HISTORY_SQL),
    (fd.run_asset_export, fd.ASSET_EXPORT_SQL),
    (qa.run_null_profile, qa.NULL_PROFILE_SQL),
    (qa.run_orphan_report, qa.ORPHAN_REPORT_SQL),
    (qa.run_append_rows, qa.APPEND_ROWS_SQL),
    (qa.run_sink_delimited, qa.SINK_DELIMITED_SQL),
    (qa.run_parameterized_query, qa.PARAMETERIZED_QUERY_SQL),
    (mk.run_portfolio_valuation, mk.PORTFOLIO_VALUATION_SQL),
    (gn.run_default_portfolios, gn.DEFAULT_PORTFOLIOS_SQL),
    (by.run_heavy_buyers_approx, by.HEAVY_BUYERS_APPROX_SQL),
    (by.run_distinct_buyers_approx, by.DISTINCT_BUYERS_APPROX_SQL),
    (ms.run_trade_stream_bars, ms.TRADE_STREAM_BARS_SQL),
]


@pytest.mark.parametrize("job,sql", EVEN_MORE, ids=[c[0].__name__ for c in EVEN_MORE])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_even_more_match_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)
