"""Invented users, buyer retention and empty tables."""

import glob
import re
from collections import Counter

import pytest

from folioforge.plans import buyers, generate
from folioforge.sources.tables import DECLARED, create_tables, read_tables
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_retention_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(buyers.run_buyer_retention(spark, root), duck(root), buyers.BUYER_RETENTION_SQL)


def test_invented_users(spark, odd, tmp_path):
    users, portfolios = read_tables(spark, odd, "app_users", "portfolios")
    new = generate.generate_users(spark, users, portfolios, count=3000, seed=5)
    rows = sorted(generate.export_new_users(spark, new, str(tmp_path / "a")).collect())
    ids = [i for r in rows for i in (r.uuid, r.portfolio_id)]
    assert len(rows) == 3000 and len(set(ids)) == 6000 and {len(i) for i in ids} == {36}
    first, last = ({r[c] for r in users.collect()} for c in ("first_name", "last_name"))
    for r in rows:
        name, domain = r.email_address.rsplit("@", 1)
        assert r.first_name in first and r.last_name in last and name == f"{r.first_name}.{r.last_name}"
        assert domain in generate.DOMAINS and not re.search(r"[|\r\n]", r.email_address)
    assert min(Counter(r.email_address.rsplit("@")[-1] for r in rows).values()) > 400
    assert sorted(generate.generate_users(spark, users.repartition(7), portfolios, count=3000, seed=5).collect()) == rows
    files = {kind: sorted(glob.glob(str(tmp_path / "a" / f"{kind}_*.csv" / "part-*"))) for kind in ("users", "portfolio")}
    lines = {kind: "".join(open(p, newline="").read() for p in paths).split("\r\n")[:-1] for kind, paths in files.items()}
    assert lines["users"][0] == "uuid|first_name|last_name|email_address"
    assert sorted(lines["users"][1:]) == sorted("|".join(r[:4]) for r in rows)
    assert sorted(lines["portfolio"]) == sorted(["uuid|user_id|name|balance"] + [f"{r.portfolio_id}|{r.uuid}|Default Portfolio|0" for r in rows])
    # Loaded users of the same seed do not come back.
    loaded = users.select("uuid", "first_name", "last_name").unionByName(new.select("uuid", "first_name", "last_name"))
    again = generate.generate_users(spark, loaded, portfolios, count=3000, seed=5)
    assert again.count() == 3000 and again.join(new, "uuid", "left_semi").isEmpty()
    assert generate.generate_users(spark, users.limit(0), portfolios, count=10).count() == 0


def test_reset_leaves_seven_empty_tables(spark, tmp_path):
    before = spark.catalog.currentDatabase()
    try:
        names = create_tables(spark, "reset_test", str(tmp_path))
        spark.sql("INSERT INTO reset_test.token VALUES ('a', 'b', 'c')")
        assert create_tables(spark, "reset_test", str(tmp_path)) == names and spark.table("reset_test.token").count() == 1
        assert create_tables(spark, "reset_test", str(tmp_path), reset=True) == names and len(names) == len(DECLARED)
        assert all(spark.table(name).count() == 0 for name in names)
    finally:
        spark.catalog.setCurrentDatabase(before)
        spark.sql("DROP DATABASE IF EXISTS reset_test CASCADE")
