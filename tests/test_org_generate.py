import collections
import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from folioforge.plans import generate as gen
from folioforge.sources.tables import read_tables


def _pairs(df, a, b):
    return {(x, y) for x, y in df[[a, b]].itertuples(index=False)
            if not pd.isna(x) and not pd.isna(y)}


def _bfs_reach(wp, mp):
    """(above, levels) per employee by breadth-first search over 'managed by'."""
    by_dept = collections.defaultdict(set)
    for e, d in mp:
        by_dept[d].add(e)
    up = collections.defaultdict(set)
    for e, d in wp:
        up[e] |= {x for x in by_dept[d] if x != e}
    want = {}
    for e in {e for e, _ in wp}:
        dist, todo = {}, [e]
        level = 0
        while todo:
            level += 1
            nxt = []
            for x in todo:
                for y in up[x]:
                    if y != e and y not in dist:
                        dist[y] = level
                        nxt.append(y)
            todo = nxt
        want[int(e)] = (len(dist), max(dist.values()) if dist else 0)
    return want


def test_sample_is_exact_distinct_and_stable(spark, odd):
    users = read_tables(spark, odd, "app_users")[0]
    a = gen.sample_users(users, 50, seed=7).collect()
    b = gen.sample_users(users.repartition(13), 50, seed=7).collect()
    assert len(a) == 50 and len({r.uuid for r in a}) == 50
    assert sorted(a) == sorted(b)
    everyone = users.select("uuid").distinct().count()
    assert gen.sample_users(users, 10 ** 6).count() == everyone


def test_default_portfolios_one_per_user(spark, odd):
    users = read_tables(spark, odd, "app_users")[0]
    p = gen.default_portfolios(users, seed=3)
    rows = p.collect()
    assert len(rows) == users.select("uuid").distinct().count()
    ids = {r.uuid for r in rows}
    assert len(ids) == len(rows) and not ids & {r.user_id for r in rows}
    assert {r.name for r in rows} == {"Default Portfolio"} and {str(r.balance) for r in rows} == {"0.00"}


def test_draw_tokens_weights_and_reproducibility(spark, odd):
    pages = read_tables(spark, odd, "asset_pages")[0]
    a = gen.draw_tokens(spark, pages, num_tokens=400, seed=1).collect()
    assert sorted(r.round for r in a) == list(range(1, 401))
    b = gen.draw_tokens(spark, pages.repartition(5), num_tokens=400, seed=1).collect()
    assert sorted(a) == sorted(b)
    counts = collections.Counter(r.symbol for r in a)
    weights = {r.symbol: r.c for r in gen.symbol_weights(pages).collect()}
    assert set(counts) <= set(weights)
    assert "dot" not in counts and " DOT" not in counts


def test_generate_buys_shape(spark, odd):
    users, pages = read_tables(spark, odd, "app_users", "asset_pages")
    buys = gen.generate_buys(spark, users, pages, rounds=4, num_users=30, max_transactions=5, seed=2)
    rows = buys.collect()
    assert len({r.seq for r in rows}) == len(rows)
    per_round = collections.Counter((r.round, r.user_id) for r in rows)
    assert all(1 <= c <= 5 for c in per_round.values())
    assert collections.Counter(r for r, _ in per_round) == {1: 30, 2: 30, 3: 30, 4: 30}
    ordered = sorted(rows, key=lambda r: r.seq)
    assert [r.round for r in ordered] == sorted(r.round for r in ordered)
    again = gen.generate_buys(spark, users.repartition(7), pages, rounds=4, num_users=30,
                              max_transactions=5, seed=2).collect()
    assert sorted(rows) == sorted(again)
    assert all(r.volume is not None and r.volume >= 0 for r in rows)


def _brute_smallest(rows, n):
    by_group = collections.defaultdict(list)
    for g, uuid, u in rows:
        by_group[g].append((u, uuid))
    return {(g, uuid): rank for g, items in by_group.items()
            for rank, (u, uuid) in enumerate(sorted(items)[:n], start=1)}


def test_smallest_draws_matches_sorting(spark):
    import random
    rnd = random.Random(5)
    # made-up keys; a few draws repeat so the uuid tie-break matters
    rows = [(g, f"id{i:05d}", round(rnd.random(), 3)) for g in (1, 2, 3) for i in range(4000)]
    rows += [(4, "a", 0.5), (4, "b", 0.25)]
    df = spark.createDataFrame(rows, "round int, uuid string, u double")
    for n in (40, 3000):
        got = gen.smallest_draws(df, n, "round").collect()
        assert {(r["round"], r.uuid): r.rank for r in got} == _brute_smallest(rows, n)


def test_reach_follows_a_long_chain_to_its_end(spark):
    from folioforge.operators.graph import shortest_reach
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)], "src long, dst long")
    got = {(r.src, r.dst): r.dist for r in shortest_reach(edges).collect()}
    assert got == {(a, b): b - a for a in range(41) for b in range(a + 1, 41)}


def test_round_limit_raises_instead_of_truncating(spark):
    from folioforge.operators.graph import connected_components, shortest_reach
    edges = spark.createDataFrame([(i, i + 1) for i in range(10)], "src long, dst long")
    with pytest.raises(RuntimeError):
        shortest_reach(edges, max_rounds=3)
    nodes = spark.createDataFrame([(i,) for i in range(200)], "node long")
    members = spark.createDataFrame([(i, i) for i in range(199)] + [(i, i + 1) for i in range(199)],
                                    "member long, node long")
    with pytest.raises(RuntimeError):
        connected_components(nodes, members, max_rounds=1)
    comp = {r.component for r in connected_components(nodes, members).collect()}
    assert comp == {0}
