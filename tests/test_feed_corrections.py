"""Feed pages that arrive late, against the tables of all pages at once."""

import datetime
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from folioforge.plans import feed, feed_corrections
from folioforge.sources.asset_pages import PAGE_SCHEMA, page_failed


@pytest.fixture(scope="module")
def pages(spark):
    """Five runs of six pages, invented; some pages failed, one came back empty."""
    rng = random.Random(4)
    bad = {(1, 4): "ERR", (2, 1): "ERR", (3, 5): "OK", (3, 6): "ERR"}
    rows = []
    for run in range(5):
        for page in range(1, 7):
            items = [(f" t{rng.randrange(25)}\n", rng.choice(["A", "B", None]), "s") for _ in range(4)]
            if run == 2 and page == 3:
                items.append(("only-here", "O", None))
            status = bad.get((run, page), "OK")
            rows.append((run, datetime.date(2026, 1, 1 + run // 2), page, status, [] if (run, page) in bad else items))
    return spark.createDataFrame(rows, PAGE_SCHEMA).cache()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def tables(spark, folder):
    return [rows(spark.read.parquet(f"{folder}/{name}")) for name in ("tokens", "history")]


def expected(pages):
    return [rows(feed.token_latest(pages).drop("last_key")), rows(feed.token_history(pages).drop("from_run"))]


def test_late_failures_withdraw_listings(spark, pages, tmp_path):
    good = pages.where(~page_failed())
    first = feed_corrections.deliver_pages(spark, good, str(tmp_path))
    before = tables(spark, first)
    assert before == expected(good)
    second = feed_corrections.deliver_pages(spark, pages.where(page_failed()), str(tmp_path))
    after = tables(spark, second)
    assert after == expected(pages) and after != before
    assert feed_corrections.deliver_pages(spark, pages.union(pages), str(tmp_path)) == second

    want = []
    state = [[{r for r in table if r[0] == token} for table in when] for token in sorted({r[0] for r in before[0]})
             for when in (before, after)]
    for old, new in zip(state[::2], state[1::2]):
        if old != new:
            runs = [next(iter(t[0]))[5] if t[0] else 0 for t in (old, new)]
            want.append((next(iter(old[0]))[0], "corrected" if new[0] else "withdrawn", *runs, len(old[1]), len(new[1])))
    assert rows(spark.read.parquet(f"{second}/changes")) == sorted(want, key=repr)
    assert ("only-here", "withdrawn", 1, 0, 1, 0) in want


def test_any_order_and_a_stop_between_writes(spark, pages, tmp_path, monkeypatch):
    part = F.pmod(F.xxhash64("run_id", "page"), F.lit(3))
    write = DataFrameWriter.parquet

    def stopped(self, path, *args, **kwargs):
        if path.endswith("/history"):
            raise RuntimeError("stopped")
        return write(self, path, *args, **kwargs)

    feed_corrections.deliver_pages(spark, pages.where(part == 2), str(tmp_path))
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(DataFrameWriter, "parquet", stopped)
        feed_corrections.deliver_pages(spark, pages.where(part == 0), str(tmp_path))
    for n in (1, 0):
        last = feed_corrections.deliver_pages(spark, pages.where(part == n), str(tmp_path))
    assert tables(spark, last) == expected(pages)
