"""History files against a row-by-row load."""

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from folioforge.plans import history
from folioforge.sources.tables import read_table

LAYOUTS = {
    "position": ("lots_", "id id id 15.6", (0,), (("portfolio", 1), ("token", 2))),
    "position_transaction": ("ledger_", "id id time text", (0, 1), (("portfolio", 0), ("position", 1))),
    "transaction": ("trades_", "id id time 20.11 20.11", (0,), (("token", 1),)),
    "intraday_price": ("bars_", "id id time 20.11 20.11 20.11", (0,), (("token", 1),)),
}
VOLUME = {"position": 3, "transaction": 3, "intraday_price": 5}


def convert(text, kind):
    if text is None or kind == "id":
        return text and text[:36]
    if kind == "text":
        return text[:10]
    if kind == "time":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
            return None
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    with localcontext(prec=100):
        value = Decimal(text).quantize(Decimal(1).scaleb(-int(kind.split(".")[1])), ROUND_HALF_UP)
    return value if abs(value) < 10 ** 9 else None


def load(lines, parents):
    """(report, tables, reasons), one line after the other."""
    report, tables, reasons = {}, {}, {}
    for table, (prefix, kinds, key, references) in LAYOUTS.items():
        kinds, taken, kept = kinds.split(), set(), []
        counts = dict.fromkeys(("loaded", "null_key", "orphan", "duplicate_key", "lost"), 0)
        for file, number, line in sorted(x for x in lines if x[0].startswith(prefix)):
            line = line.removesuffix("\r")
            if not line:
                continue
            texts = [None if f == "\\N" else f for f in line.split("|")]
            texts = (texts + [None] * len(kinds))[:len(kinds)]
            row = tuple(map(convert, texts, kinds))
            needed = {*key, *(i for _, i in references)}
            reason = ("null_key" if any(row[i] is None for i in needed)
                      else "orphan" if any(row[i] not in parents[p] for p, i in references)
                      else "duplicate_key" if tuple(row[i] for i in key) in taken else "loaded")
            counts[reason] += 1
            if reason == "loaded":
                taken.add(tuple(row[i] for i in key))
                kept.append(row)
                counts["lost"] += sum(t is not None and v is None for t, v in zip(texts, row))
            else:
                reasons[file, number] = reason
        if table == "position":
            parents["position"] = {r[0] for r in kept}
        volumes = [r[VOLUME[table]] for r in kept if r[VOLUME[table]] is not None] if table in VOLUME else []
        report[table] = (*counts.values(), sum(volumes) if volumes else None)
        tables[table] = sorted(map(repr, kept))
    return report, tables, reasons


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_history_load_matches_a_load_line_by_line(spark, request, which, tmp_path):
    root = request.getfixturevalue(which)
    lines, portfolios, pages = (read_table(spark, root, t) for t in ("history_lines", "portfolios", "asset_pages"))
    listed = {re.sub(r"[\r\n]", "", i.id).strip() for p in pages.where("status = 'OK'").collect() for i in p.data or [] if i.id}
    raw = {(r.file_name, r.line_no, r.line) for r in lines.collect()}
    want = load(raw, {"portfolio": {r.uuid for r in portfolios.collect()}, "token": listed})
    for run in ("first", "second"):
        out = str(tmp_path / run)
        report = history.load_history(spark, lines.distinct(), portfolios, pages, out).collect()
        assert {r[0]: tuple(r[1:]) for r in report} == want[0]
        for table, rows in want[1].items():
            assert sorted(repr(tuple(r)) for r in spark.read.parquet(f"{out}/{table}").collect()) == rows
        rejected = [spark.read.parquet(f"{out}/rejected/{t}").select("file_name", "line_no", "reason") for t in want[1]]
        assert {(r[0], r[1]): r[2] for df in rejected for r in df.collect()} == want[2]
    assert os.path.isdir(tmp_path / "first" / "warnings")


def test_odd_numbers_and_times(spark):
    texts = ["1.0000005", "-0.0000005", "999999999.9999995", "1e3", "5.", ".5", "+007", "1\r", "2026-02-29 00:00:00",
             "2026-02-28 24:00:00", "2026-02-28 23:59:59", "2026-2-28 00:00:00"]
    rows = spark.createDataFrame([("lots_1.csv", i, f"a|b|c|{t}") for i, t in enumerate(texts)]
                                 + [("ledger_1.csv", i, f"a|b|{t}|buy") for i, t in enumerate(texts)],
                                 "file_name string, line_no long, line string")
    lots = history.history_rows(rows, "lots_", history.POSITION).orderBy("line_no").collect()
    assert [r.volume and str(r.volume) for r in lots] == [
        "1.000001", "-0.000001", None, None, None, None, "7.000000", "1.000000", None, None, None, None]
    ledger = history.history_rows(rows, "ledger_", history.POSITION_TRANSACTION).orderBy("line_no").collect()
    assert [r.line_no for r in ledger if r.position_date] == [10]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_ledger_audit_finds_every_misfit(spark, request, which):
    root = request.getfixturevalue(which)
    lines, portfolios, pages = (read_table(spark, root, t) for t in ("history_lines", "portfolios", "asset_pages"))
    listed = {re.sub(r"[\r\n]", "", i.id).strip() for p in pages.where("status = 'OK'").collect() for i in p.data or [] if i.id}
    raw = {(r.file_name, r.line_no, r.line) for r in lines.collect()}
    _, tables, _ = load(raw, {"portfolio": {r.uuid for r in portfolios.collect()}, "token": listed})
    lots = {row[0]: row[1] for row in map(lambda r: eval(r, {"Decimal": Decimal}), tables["position"])}
    fields = [[None if f == "\\N" else f[:36] for f in x[2].removesuffix("\r").split("|")] for x in raw if x[0].startswith("ledger_")]
    pairs = {(f[0], f[1]) for f in fields if len(f) > 1 and None not in f[:2]}
    want = {(p, "no_position", q, None) for q, p in pairs if p not in lots}
    want |= {(p, "other_portfolio", q, lots[p]) for q, p in pairs if p in lots and lots[p] != q}
    want |= {(p, "no_ledger", q, q) for p, q in lots.items() if p not in {x for _, x in pairs}}
    got = history.run_ledger_audit(spark, root).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
