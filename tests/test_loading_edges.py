"""Hand-built export lines and feed pages for the loading and feed rules."""

import datetime as dt

from pyspark.sql import functions as F
from decimal import Decimal

from folioforge.plans import feed, loading
from folioforge.sources import delimited

LINE_SCHEMA = "file_name string, line_no long, line string"
PAGE_SCHEMA = ("run_id long, run_date date, page int, status string, "
               "data array<struct<id:string,symbol:string,slug:string>>")


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_scan_skips_headers_blank_lines_and_crlf(spark):
    lines = _lines(spark, [
        ("users_a.csv", 1, "uuid|first_name|last_name|email_address\r"),
        ("users_a.csv", 2, "u1|Ann||\\N\r"),
        ("users_a.csv", 3, "\r"),
        ("assets_a.csv", 1, "t1|ABC|\"x"),
        ("assets_a.csv", 2, ""),
    ])
    got = {(r.file_name, r.line_no): r.fields for r in delimited.scan_lines(lines).collect()}
    assert got == {("users_a.csv", 2): ["u1", "Ann", "", None], ("assets_a.csv", 1): ["t1", "ABC", '"x']}


def test_conform_cuts_coerces_and_counts(spark):
    lines = _lines(spark, [
        ("portfolio_a.csv", 1, "uuid|user_id|name|balance"),
        ("portfolio_a.csv", 2, "p1|u1|" + "n" * 150 + "|abc"),
        ("portfolio_a.csv", 3, "p2|u1"),
        ("portfolio_a.csv", 4, "p3|u1|x|1.005|extra"),
        ("portfolio_a.csv", 5, "p4|u1|x|-2.3449"),
        ("portfolio_a.csv", 6, "p5|u1|x|12345678901.5"),
        ("portfolio_a.csv", 7, "p6|u1|x|99999999.995"),
    ])
    got = {r.uuid: (r.name, r.balance, r.issues) for r in loading.load_conform(lines).collect()}
    assert got["p1"] == ("n" * 140, None, 2)
    assert got["p2"] == (None, None, 1)
    assert got["p3"] == ("x", Decimal("1.01"), 1)
    assert got["p4"] == ("x", Decimal("-2.34"), 0)
    assert got["p5"] == ("x", None, 1)
    assert got["p6"] == ("x", None, 1)


def test_seed_load_rules(spark, tmp_path):
    lines = _lines(spark, [
        ("users_a.csv", 1, "uuid|first_name|last_name|email_address"),
        ("users_a.csv", 2, "u1|A|B|a@b"),
        ("users_a.csv", 3, "u1|A2|B2|a2@b"),           # duplicate key
        ("users_a.csv", 4, "\\N|C|D|c@d"),             # null key
        ("portfolio_a.csv", 1, "uuid|user_id|name|balance"),
        ("portfolio_a.csv", 2, "p1|nobody|x|1"),        # orphan, does not claim p1
        ("portfolio_a.csv", 3, "p1|u1|y|2"),
        ("assets_a.csv", 1, "t1|SYMBOLTOOLONG|slug"),
    ])
    counts = {r.table_name: (r.rows_loaded, r.rows_rejected)
              for r in loading.seed_load(spark, lines, str(tmp_path / "load")).collect()}
    assert counts == {"user": (1, 2), "portfolio": (1, 1), "token": (1, 0)}
    port = spark.read.parquet(str(tmp_path / "load" / "portfolio")).collect()
    assert [(r.uuid, r.user_id, r.name) for r in port] == [("p1", "u1", "y")]
    token = spark.read.parquet(str(tmp_path / "load" / "token")).collect()
    assert token[0].symbol == "SYMBOLTOOL"
    warnings = {(r.line_no, r.column_name, r.code) for r in loading.load_warnings(lines).collect()}
    assert warnings == {(3, "uuid", "duplicate_key"), (4, "uuid", "null_key"),
                        (2, "user_id", "orphan"), (1, "symbol", "truncated")}


def test_incremental_tokens_keep_stored_values(spark):
    stored = spark.createDataFrame([("t1", "OLD", "old")], "uuid string, symbol string, name string")
    lines = _lines(spark, [("assets_b.csv", 1, "t1|NEW|new"), ("assets_b.csv", 2, "t2|TWO|two"),
                           ("assets_b.csv", 3, "t2|DUP|dup")])
    once = loading.incremental_tokens(stored, lines)
    twice = loading.incremental_tokens(once, lines)
    want = {("t1", "OLD", "old"), ("t2", "TWO", "two")}
    assert {tuple(r) for r in once.collect()} == want == {tuple(r) for r in twice.collect()}


def _pages(spark):
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    return spark.createDataFrame([
        (1, d1, 1, "OK", [("a", "DOT", "s1"), ("b", "dot", None), ("c", None, "s3")]),
        (1, d1, 2, "ERR", None),
        (1, d1, 3, "OK", [("d", "LATE", "s4")]),
        (2, d2, 1, "OK", [("a ", "DOT", "s1-new"), ("e\r", " DOT", "s5"), ("f", "", "s6")]),
        (2, d2, 2, "OK", []),
    ], PAGE_SCHEMA)


def test_feed_stop_pages_and_listings(spark):
    pages = _pages(spark)
    scanned = {(r.run_id, r.page, r.position) for r in feed.scan_asset_pages(pages).collect()}
    assert scanned == {(1, 1, 1), (1, 1, 2), (1, 1, 3), (2, 1, 1), (2, 1, 2), (2, 1, 3)}
    listed = {r.id for r in feed.listed_assets(pages).collect()}
    assert listed == {"a", "b", "a ", "e\r"}
    report = {r.run_id: (r.stop_page, r.assets_kept, r.assets_no_symbol, r.assets_after_stop)
              for r in feed.feed_run_report(pages).collect()}
    assert report == {1: (2, 2, 1, 1), 2: (2, 2, 1, 0)}
    preferred = {(r.run_id, r.id) for r in feed.preferred_assets(pages).collect()}
    assert preferred == {(1, "a"), (2, "a ")}
    lookup = {r.symbol: (r.token_id, r.listings) for r in feed.symbol_lookup(pages).collect()}
    assert lookup["DOT"] == ("a", 2) and lookup[" DOT"] == ("e", 1)


def test_token_upsert_run_by_run_equals_all_at_once(spark, tmp_path):
    pages = _pages(spark)
    all_at_once = feed.token_latest(pages).select(*feed.TOKEN_COLUMNS)
    table = str(tmp_path / "tokens")
    for run in (1, 2, 1):                       # the repeated run changes nothing
        target = feed.upsert_runs(spark, pages.where(f"run_id = {run}"), table)
    merged = feed.read_version(spark, target).select(*feed.TOKEN_COLUMNS)
    assert sorted(merged.collect()) == sorted(all_at_once.collect())
    a = {r.token_id: (r.symbol, r.slug, r.runs_listed) for r in merged.collect()}
    assert a["a"] == ("DOT", "s1-new", 2)


def test_token_history_versions_and_merge(spark):
    pages = _pages(spark)
    hist = {(r.token_id, r.version): (r.symbol, r.slug, r.valid_from, r.valid_to)
            for r in feed.token_history(pages).collect()}
    assert hist[("a", 1)] == ("DOT", "s1", dt.date(2026, 1, 1), dt.date(2026, 2, 1))
    assert hist[("a", 2)] == ("DOT", "s1-new", dt.date(2026, 2, 1), None)
    first = feed.token_history(pages.where("run_id = 1"))
    merged = feed.merge_token_history(first, pages.where("run_id = 2"))
    assert sorted(merged.collect()) == sorted(feed.token_history(pages).collect())
    again = feed.merge_token_history(merged, pages.where("run_id = 2"))
    assert sorted(again.collect()) == sorted(merged.collect())


def test_export_writes_one_file_per_run_and_reports_unwritable(spark, tmp_path):
    pages = _pages(spark)
    out = str(tmp_path / "export")
    report = {r.run_id: (r.stop_page, r.rows_written) for r in feed.export_assets(spark, pages, out).collect()}
    assert report == {1: (2, 2), 2: (2, 1)}
    files = sorted(p.name for p in (tmp_path / "export" / "files").iterdir() if not p.name.startswith("."))
    assert files == ["assets_2026-01-01_1.csv", "assets_2026-02-01_2.csv"]
    text = (tmp_path / "export" / "files" / "assets_2026-01-01_1.csv").read_bytes()
    assert text == b"a|DOT|s1\r\nb|dot|\r\n"
    bad = spark.read.parquet(f"{out}/unwritable").collect()
    assert [r.id for r in bad] == ["e\r"]


def test_sink_fails_on_values_needing_quotes(spark, tmp_path):
    import pytest
    users = spark.createDataFrame([("u1", "a|b", "c", None)],
                                  "uuid string, first_name string, last_name string, email_address string")
    with pytest.raises(ValueError):
        delimited.write_delimited(users, str(tmp_path), "users", "2026-01-01")
    assert not list(tmp_path.iterdir())


def test_stored_history_run_by_run_equals_all_at_once(spark, tmp_path):
    pages = _pages(spark)
    table = str(tmp_path / "history")
    for run in (1, 2, 2):                       # the repeated run changes nothing
        target = feed.merge_history_runs(spark, pages.where(f"run_id = {run}"), table)
    merged = feed.read_version(spark, target).select(*feed.token_history(pages).columns)
    assert sorted(merged.collect()) == sorted(feed.token_history(pages).collect())


def test_incremental_token_load_reports_counts_and_reruns_cleanly(spark, tmp_path):
    stored = spark.createDataFrame([("t1", "AAA", "a-slug")], "uuid string, symbol string, name string")
    stored.write.parquet(str(tmp_path / "token"))
    lines = spark.createDataFrame(
        [("assets_x.csv", 1, "t1|ZZZ|changed"), ("assets_x.csv", 2, "t2|BBB|b")],
        "file_name string, line_no long, line string")
    first = loading.load_incremental_tokens(spark, str(tmp_path / "token"), lines, str(tmp_path / "t1"))
    assert first.collect()[0].asDict() == {"tokens_before": 1, "tokens_after": 2, "tokens_added": 1}
    again = loading.load_incremental_tokens(spark, str(tmp_path / "t1"), lines, str(tmp_path / "t2"))
    assert again.collect()[0].tokens_added == 0
    assert sorted(spark.read.parquet(str(tmp_path / "t2")).collect()) == \
        sorted(spark.read.parquet(str(tmp_path / "t1")).collect())


def test_stored_users_repeated_with_changes_keep_one_copy_in_any_order(spark):
    # made-up stored users: u1 is stored twice, once with an upper-cased last name
    rows = [("u1", "Ana", "Lee", "a@x.test"), ("u1", "Ana", "LEE", "a@x.test"), ("u2", "Bo", "Ray", None)]
    ports = spark.createDataFrame([], "uuid string, user_id string, name string, balance decimal(10,2)")
    lines = spark.createDataFrame([], "file_name string, line_no long, line string")
    picks = set()
    for order in (rows, rows[::-1]):
        users = spark.createDataFrame(order, "uuid string, first_name string, last_name string, "
                                             "email_address string").repartition(3)
        merged, _ = loading.merge_users(users, lines)
        got = sorted(tuple(r) for r in merged.collect())
        assert [r[0] for r in got] == ["u1", "u2"]
        picks.add(tuple(got))
    assert len(picks) == 1


def test_export_line_numbers_over_a_long_run_match_brute_force(spark):
    # made-up feed: run 7 has 60 pages (spanning several range partitions),
    # with items lacking a symbol, items holding a '|' and a failed page 45
    d = dt.date(2026, 3, 1)
    rows = []
    for page in range(1, 61):
        items = [(f"id{page}-{k}", None if (page + k) % 7 == 0 else f"S{k}",
                  "bad|slug" if (page * k) % 11 == 0 else f"slug{k}") for k in range(1, 5)]
        rows.append((7, d, page, "ERR" if page == 45 else "OK", None if page == 45 else items))
    rows.append((8, d, 1, "OK", [("solo", "X", None)]))
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    lines, bad = feed.export_lines(pages)
    got = {(r.run_id, r.line_no): (r.id, r.symbol, r.slug) for r in lines.collect()}
    want, bad_want = {}, set()
    for run in (7, 8):
        n = 0
        for run_id, _, page, status, items in sorted(rows, key=lambda r: (r[0], r[2])):
            if run_id != run:
                continue
            if status != "OK" or not items:
                break
            for pos, (i, sym, slug) in enumerate(items, start=1):
                if sym is None or sym == "":
                    continue
                if any(v is not None and ("|" in v or "\r" in v or "\n" in v) for v in (i, sym, slug)):
                    bad_want.add((run, page, pos))
                    continue
                n += 1
                want[(run, n)] = (i, sym, slug)
    assert got == want
    assert {(r.run_id, r.page, r.position) for r in bad.collect()} == bad_want


def test_history_keeps_both_runs_of_one_day(spark, tmp_path):
    day = dt.date(2026, 3, 1)
    rows = [(run, day, 1, "OK", [("t", symbol, "s")]) for run, symbol in ((1, "A"), (2, "B"))]
    pages = spark.createDataFrame(rows, "run_id long, run_date date, page int, status string, "
                                        "data array<struct<id:string,symbol:string,slug:string>>")
    for run in (1, 2):
        target = feed.merge_history_runs(spark, pages.where(f"run_id = {run}"), str(tmp_path / "history"))
    assert sorted((r.version, r.symbol) for r in feed.read_version(spark, target).collect()) == [(1, "A"), (2, "B")]


def test_one_trailing_carriage_return_is_removed(spark):
    lines = spark.createDataFrame([("assets_x.csv", i, "a|b|c" + end) for i, end in enumerate(("", "\r", "\r\r"))]
                                  + [("assets_x.csv", 9, "\r\r")], "file_name string, line_no long, line string")
    got = {r.line_no: r.fields for r in delimited.scan_lines(lines).collect()}
    assert got == {0: ["a", "b", "c"], 1: ["a", "b", "c"], 2: ["a", "b", "c\r"], 9: ["\r"]}
    texts = spark.createDataFrame([("12.5",), ("12.5\r",)], "t string")
    assert [r[0] is None for r in texts.select(delimited.parse_balance(F.col("t"))).collect()] == [False, True]


def test_lines_that_a_later_load_rejects_are_kept(spark, tmp_path):
    # made-up lines: a repeated user, one without an id, an orphan portfolio
    lines = spark.createDataFrame(
        [("users_1.csv", n, x) for n, x in enumerate(["uuid|first_name", "u1|A|B|c", "u2|A|B|c", "u2|X|B|c", "\\N|A|B|c"], 1)]
        + [("portfolio_1.csv", n, x) for n, x in enumerate(["uuid|user_id", "p1|u2|n|1", "p2|gone|n|1"], 1)],
        "file_name string, line_no int, line string")
    users = spark.createDataFrame([("u1", "Old", "B", "c")], "uuid string, first_name string, last_name string, email_address string")
    ports = spark.createDataFrame([("p0", "u1", "n", None)], "uuid string, user_id string, name string, balance decimal(10,2)")
    loading.load_later_users(spark, users, ports, lines, str(tmp_path))
    read = lambda name, *cols: sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/{name}").select(*cols).collect())
    assert read("user", "uuid", "first_name") == [("u1", "Old"), ("u2", "A")]
    assert read("rejected/user", "line_no", "reason") == [(4, "duplicate_key"), (5, "null_key")]
    assert read("portfolio", "uuid") == [("p0",), ("p1",)]
    assert read("rejected/portfolio", "line_no", "reason") == [(3, "orphan")]
