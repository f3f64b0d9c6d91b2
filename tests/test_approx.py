"""Approximate reports checked against exact answers within their stated error."""

import collections
import math
import os

import pandas as pd
import pytest

from folioforge.plans import buyers


def _rank_ok(values, q, answer):
    """True when ``answer`` is a value of ``values`` holding some rank within
    0.01 * n of the exact rank ceil(q * n) (1-based, ascending)."""
    s = sorted(values)
    n = len(s)
    exact = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(s) if v == answer]
    return bool(ranks) and any(abs(r - exact) <= 0.01 * n for r in ranks)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_buy_volume_quantiles_within_rank_error(spark, request, which):
    root = request.getfixturevalue(which)
    b = pd.read_parquet(os.path.join(root, "buy_requests.parquet")).drop_duplicates("seq")
    groups = collections.defaultdict(list)
    for token, volume in b[["token_id", "volume"]].itertuples(index=False):
        if volume is not None and not pd.isna(volume):
            groups[token].append(volume)
    got = buyers.run_buy_volume_quantiles_approx(spark, root).collect()
    assert {r.token_id for r in got} == set(groups)
    for r in got:
        vals = groups[r.token_id]
        assert r.n == len(vals)
        assert _rank_ok(vals, 0.5, r.p50), r
        assert _rank_ok(vals, 0.99, r.p99), r


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_buyers_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    b = pd.read_parquet(os.path.join(root, "buy_requests.parquet"))
    b = b[b.ts.notna()]
    exact = collections.defaultdict(set)
    for token, ts, user in b[["token_id", "ts", "user_id"]].itertuples(index=False):
        if user is not None:
            exact[(token, ts.date())].add(user)
        else:
            exact.setdefault((token, ts.date()), set())
    got = {(r.token_id, r.day): r.buyers_estimate
           for r in buyers.run_distinct_buyers_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for key, users in exact.items():
        assert abs(got[key] - len(users)) <= 0.05 * len(users), (key, got[key], len(users))
