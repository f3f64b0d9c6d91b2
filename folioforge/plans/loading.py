"""Loading export files and market data into the declared tables.

Export lines (``file_name, line_no, line``) are scanned, bound by position and
converted to the declared widths and decimals; then the key rules of the
tables are applied as table-wide operators, parents before children:

1. a row with a null key is rejected (``null_key``);
2. a portfolio whose owner is not a loaded user is rejected (``orphan``);
3. of the remaining rows, the first per key in file order wins, the rest are
   rejected (``duplicate_key``).  A rejected row never claims its key.

Every truncated, unparsable, missing or extra field is reported as a warning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge.functions.columns import clean_key
from folioforge.operators.integrity import first_per_key, split_foreign_key
from folioforge.session import fresh_folder
from folioforge.sources import delimited as dl
from folioforge.sources.asset_pages import listed_token_ids, listing_order, scan_items
from folioforge.sources.tables import read_tables

FILE_ORDER = ["file_name", "line_no"]


def conformed(lines: DataFrame, prefix: str, layout) -> DataFrame:
    return dl.conform_fields(dl.scan_lines(dl.of_kind(lines, prefix)), layout)


def users_in(lines):
    return conformed(lines, "users_", dl.USER_FIELDS)


def portfolios_in(lines):
    return conformed(lines, "portfolio_", dl.PORTFOLIO_FIELDS)


def assets_in(lines):
    return conformed(lines, "assets_", dl.ASSET_FIELDS)


def load_conform(lines: DataFrame) -> DataFrame:
    """Portfolio lines in declared types with the number of fields that had to
    be cut, coerced or filled."""
    return portfolios_in(lines).select("file_name", "line_no", "uuid", "user_id", "name", "balance",
                                       F.size("issues").cast("int").alias("issues"))


def check_not_null(lines: DataFrame) -> DataFrame:
    """Portfolio lines lacking a key, with the first missing key column."""
    p = portfolios_in(lines)
    missing = F.when(F.col("uuid").isNull(), F.lit("uuid")).when(F.col("user_id").isNull(), F.lit("user_id"))
    return p.where(missing.isNotNull()).select("file_name", "line_no", missing.alias("column_name"))


def check_foreign_key(lines: DataFrame, app_users: DataFrame) -> DataFrame:
    """Portfolio lines whose owner is neither a stored user nor in a users file."""
    p = portfolios_in(lines).where("uuid is not null and user_id is not null")
    known = (app_users.select("uuid")
             .unionByName(users_in(lines).select("uuid"))
             .where("uuid is not null"))
    _, orphans = split_foreign_key(p, "user_id", known, "uuid")
    return orphans.select("file_name", "line_no", "uuid", "user_id")


def dedupe_users(lines: DataFrame) -> DataFrame:
    """First users line per uuid in file order."""
    u = users_in(lines).where("uuid is not null")
    return first_per_key(u, ["uuid"], FILE_ORDER).select(
        "uuid", "first_name", "last_name", "email_address", "file_name", "line_no")


def _key_rules(df: DataFrame, keys, parent=None, parent_col=None, child_col=None):
    """(accepted, rejected with ``reason`` and ``column_name``)."""
    null_cond = F.lit(False)
    for k in keys:
        null_cond = null_cond | F.col(k).isNull()
    first_null = F.coalesce(*[F.when(F.col(k).isNull(), F.lit(k)) for k in keys])
    rejected = [df.where(null_cond).select("*", F.lit("null_key").alias("reason"),
                                           first_null.alias("column_name"))]
    ok = df.where(~null_cond)
    if parent is not None:
        ok, orphans = split_foreign_key(ok, child_col, parent, parent_col)
        rejected.append(orphans.select("*", F.lit("orphan").alias("reason"),
                                       F.lit(child_col).alias("column_name")))
    first = first_per_key(ok, [keys[0]], FILE_ORDER)
    dups = ok.join(first.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    rejected.append(dups.select("*", F.lit("duplicate_key").alias("reason"),
                                F.lit(keys[0]).alias("column_name")))
    out = rejected[0]
    for r in rejected[1:]:
        out = out.unionByName(r)
    return first, out


def seed_tables(lines: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Accepted and rejected rows of the user, portfolio and token loads."""
    return _seed_tables(_conformed_kinds(lines))


def _conformed_kinds(lines: DataFrame) -> dict[str, DataFrame]:
    return {"user": users_in(lines), "portfolio": portfolios_in(lines), "token": assets_in(lines)}


def _seed_tables(kinds: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, DataFrame]]:
    users, users_rej = _key_rules(kinds["user"], ["uuid"])
    ports, ports_rej = _key_rules(kinds["portfolio"], ["uuid", "user_id"],
                                  parent=users, parent_col="uuid", child_col="user_id")
    tokens, tokens_rej = _key_rules(kinds["token"], ["uuid"])
    return {"user": (users, users_rej), "portfolio": (ports, ports_rej), "token": (tokens, tokens_rej)}


TABLE_COLUMNS = {
    "user": ["uuid", "first_name", "last_name", "email_address"],
    "portfolio": ["uuid", "user_id", "name", "balance"],
    "token": ["uuid", "symbol", "name"],
}


def load_warnings(lines: DataFrame) -> DataFrame:
    """Every truncated, malformed or skipped row of the seed load."""
    kinds = _conformed_kinds(lines)
    return _load_warnings(kinds, _seed_tables(kinds))


def _load_warnings(kinds: dict[str, DataFrame],
                   tables: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    field_issues = None
    for kind in ("user", "portfolio", "token"):
        c = kinds[kind].select("file_name", "line_no", F.explode("issues").alias("i"))
        c = c.select("file_name", "line_no", "i.column_name", "i.code")
        field_issues = c if field_issues is None else field_issues.unionByName(c)
    out = field_issues
    for table, (_, rejected) in tables.items():
        rows = rejected.select("file_name", "line_no", "column_name", F.col("reason").alias("code"))
        if table == "portfolio":
            both = rejected.where("reason = 'null_key' and uuid is null and user_id is null")
            rows = rows.unionByName(both.select("file_name", "line_no", F.lit("user_id").alias("column_name"),
                                                F.lit("null_key").alias("code")))
        out = out.unionByName(rows)
    return out


def seed_load(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Initial load into empty typed tables under ``out``, parents first.

    Writes ``user``, ``portfolio`` and ``token`` (overwritten, so a rerun on
    the same files gives the same tables), the quarantined lines with their
    reason under ``rejected/<table>`` and the warnings.  Returns the counts.
    """
    # each kind of line is split and conformed once for all seven writes
    kinds = {k: df.persist() for k, df in _conformed_kinds(lines).items()}
    parts = _seed_tables(kinds)
    for table, (accepted, rejected) in parts.items():
        accepted.select(*TABLE_COLUMNS[table]).write.mode("overwrite").parquet(f"{out}/{table}")
        rejected.select("file_name", "line_no", *TABLE_COLUMNS[table], "reason", "column_name") \
            .write.mode("overwrite").parquet(f"{out}/rejected/{table}")
    _load_warnings(kinds, parts).write.mode("overwrite").parquet(f"{out}/warnings")
    for df in kinds.values():
        df.unpersist()
    counts = None
    for table in parts:
        loaded = spark.read.parquet(f"{out}/{table}").select(F.count(F.lit(1))).scalar()
        rejected = spark.read.parquet(f"{out}/rejected/{table}").select(F.count(F.lit(1))).scalar()
        row = spark.range(1).select(F.lit(table).alias("table_name"), loaded.alias("rows_loaded"),
                                    rejected.alias("rows_rejected"))
        counts = row if counts is None else counts.unionByName(row)
    return counts


def stored_tokens(pages: DataFrame) -> DataFrame:
    """Token table from the feed: usable-page items with a symbol, cut to the
    declared widths, earliest listing per id."""
    items = (scan_items(pages).where(F.col("id").isNotNull() & F.col("symbol").isNotNull() & (F.col("symbol") != ""))
             .select(F.substring("id", 1, 36).alias("uuid"), F.substring("symbol", 1, 10).alias("symbol"),
                     F.substring("slug", 1, 50).alias("name"), *listing_order()))
    return first_per_key(items, ["uuid"], listing_order()).select("uuid", "symbol", "name")


def incremental_tokens(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored tokens unchanged, plus incoming ids not yet stored."""
    incoming = first_per_key(assets_in(lines).where("uuid is not null"), ["uuid"], FILE_ORDER)
    new = incoming.join(stored.select("uuid"), "uuid", "left_anti").select("uuid", "symbol", "name")
    return stored.select("uuid", "symbol", "name").unionByName(new)


def load_incremental_tokens(spark: SparkSession, stored: str, lines: DataFrame, out: str) -> DataFrame:
    """Write the stored token table at ``stored`` plus the new ids of
    ``lines`` to ``out`` (a new folder, so the stored copy is never read and
    overwritten at once), and a ``<out>_report`` row: tokens before, after
    and added.  Loading the result with the same lines again adds nothing.
    Returns the report.
    """
    before = spark.read.parquet(stored)
    incremental_tokens(before, lines).write.parquet(out)
    n_before = before.count()
    n_after = spark.read.parquet(out).count()
    report = spark.range(1).select(F.lit(n_before).alias("tokens_before"),
                                   F.lit(n_after).alias("tokens_after"),
                                   F.lit(n_after - n_before).alias("tokens_added"))
    report.write.parquet(f"{out}_report")
    return spark.read.parquet(f"{out}_report")


def _one_per_uuid(table: DataFrame) -> DataFrame:
    """One row per uuid: the smallest by the other columns in order."""
    rest = [c for c in table.columns if c != "uuid"]
    return first_per_key(table, ["uuid"], rest)


def _merge(stored: DataFrame, incoming: DataFrame, table: str) -> DataFrame:
    """Stored rows, one per uuid, and incoming ones with new uuids."""
    # stored ids repeat with small differences; the smallest copy wins, so
    # the choice never depends on row order
    columns = TABLE_COLUMNS[table]
    stored = _one_per_uuid(stored.select(*columns))
    return stored.unionByName(incoming.join(stored.select("uuid"), "uuid", "left_anti").select(*columns))


def merge_users(app_users: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(users, rejected user lines) after merging export files; stored keys win."""
    incoming, rejected = _key_rules(users_in(lines), ["uuid"])
    return _merge(app_users, incoming, "user"), rejected


def merge_portfolios(portfolios: DataFrame, lines: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(portfolios, rejected portfolio lines) after merging export files; stored
    keys win, and new portfolios need an owner in ``users``."""
    incoming, rejected = _key_rules(portfolios_in(lines), ["uuid", "user_id"],
                                    parent=users, parent_col="uuid", child_col="user_id")
    return _merge(portfolios, incoming, "portfolio"), rejected


def load_later_users(spark: SparkSession, app_users: DataFrame, portfolios: DataFrame, lines: DataFrame,
                     out: str) -> None:
    """Write the merged tables ``user`` and ``portfolio`` under ``out``, and the
    lines that were not taken, with their reason, under ``rejected``."""
    users, rejected = merge_users(app_users, lines)
    users.write.parquet(f"{out}/user")
    rejected.write.parquet(f"{out}/rejected/user")
    merged, rejected = merge_portfolios(portfolios, lines, spark.read.parquet(f"{out}/user"))
    merged.write.parquet(f"{out}/portfolio")
    rejected.write.parquet(f"{out}/rejected/portfolio")


def market_data(trades: DataFrame, bars: DataFrame, pages: DataFrame):
    """{table: (kept rows, rows with unknown token)} for the two market tables."""
    listed = listed_token_ids(pages)
    out = {}
    for name, df in (("transaction", trades), ("intraday_price", bars)):
        known, unknown = split_foreign_key(df, "token_id", listed, "token_id")
        # repeated trade and bar ids are exact copies, so a plain distinct
        # (hash-aggregated, combined on the map side) keeps one per id
        out[name] = (known.distinct(), unknown, df)
    return out


def market_data_load(spark: SparkSession, trades: DataFrame, bars: DataFrame, pages: DataFrame,
                     out: str | None = None) -> DataFrame:
    """Load trades and bars with token and duplicate checks; with ``out`` the
    tables and quarantined rows are written there.  Returns the counts."""
    rows = None
    for name, (kept, unknown, raw) in market_data(trades, bars, pages).items():
        if out is not None:
            kept.write.mode("overwrite").parquet(f"{out}/{name}")
            unknown.write.mode("overwrite").parquet(f"{out}/rejected/{name}")
            kept = spark.read.parquet(f"{out}/{name}")
            unknown = spark.read.parquet(f"{out}/rejected/{name}")
        loaded = kept.select(F.count(F.lit(1))).scalar()
        rejected = unknown.select(F.count(F.lit(1))).scalar()
        total = raw.select(F.count(F.lit(1))).scalar()
        row = spark.range(1).select(F.lit(name).alias("table_name"), loaded.alias("rows_loaded"),
                                    rejected.alias("rows_rejected"),
                                    (total - loaded - rejected).alias("rows_duplicate"))
        rows = row if rows is None else rows.unionByName(row)
    return rows


# -- jobs over a data folder ------------------------------------------------

def _lines(spark, root):
    return read_tables(spark, root, "feed_lines")[0]


def run_scan_delimited(spark: SparkSession, root: str) -> DataFrame:
    return dl.scan_lines(_lines(spark, root))


def run_load_conform(spark: SparkSession, root: str) -> DataFrame:
    return load_conform(_lines(spark, root))


def run_check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return check_not_null(_lines(spark, root))


def run_check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    return check_foreign_key(*read_tables(spark, root, "feed_lines", "app_users"))


def run_dedupe_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_users(_lines(spark, root))


def run_load_warnings(spark: SparkSession, root: str) -> DataFrame:
    return load_warnings(_lines(spark, root))


def run_seed_load(spark: SparkSession, root: str) -> DataFrame:
    return seed_load(spark, _lines(spark, root), fresh_folder(spark, "seed-load"))


def run_token_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    pages, lines = read_tables(spark, root, "asset_pages", "feed_lines")
    out = fresh_folder(spark, "token-load")
    stored_tokens(pages).write.parquet(f"{out}/token")
    load_incremental_tokens(spark, f"{out}/token", lines, f"{out}/token-next")
    return spark.read.parquet(f"{out}/token-next")


def run_user_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    users, ports, lines = read_tables(spark, root, "app_users", "portfolios", "feed_lines")
    out = fresh_folder(spark, "user-load")
    load_later_users(spark, users, ports, lines, out)
    return spark.read.parquet(f"{out}/portfolio")


def run_market_data_load(spark: SparkSession, root: str) -> DataFrame:
    trades, bars, pages = read_tables(spark, root, "trades", "price_bars", "asset_pages")
    return market_data_load(spark, trades, bars, pages, fresh_folder(spark, "market-load"))


# -- reference SQL over the stored tables, used to check the jobs -------------

_LINES_CTE = r"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM feed_lines
           WHERE NOT (line_no = 1 AND (starts_with(file_name, 'users_')
                                       OR starts_with(file_name, 'portfolio_')))),
s AS (SELECT file_name, line_no,
             list_transform(string_split(t, '|'), lambda f: CASE WHEN f = '\N' THEN NULL ELSE f END) AS fields
      FROM l WHERE t <> ''),
p AS (SELECT file_name, line_no, len(fields) AS n, fields[1] AS f1, fields[2] AS f2, fields[3] AS f3,
             fields[4] AS f4 FROM s WHERE starts_with(file_name, 'portfolio_')),
pb AS (SELECT *, CASE WHEN regexp_matches(f4, '^[+-]?[0-9]+(\.[0-9]+)?$')
                      THEN round(TRY_CAST(f4 AS DECIMAL(38,10)), 2) END AS r FROM p),
pc AS (SELECT file_name, line_no, substr(f1, 1, 36) AS uuid, substr(f2, 1, 36) AS user_id,
              substr(f3, 1, 140) AS name,
              CASE WHEN abs(r) < 100000000 THEN CAST(r AS DECIMAL(10,2)) END AS balance,
              f4, n, f1, f2, f3 FROM pb),
u AS (SELECT file_name, line_no, substr(fields[1], 1, 36) AS uuid, substr(fields[2], 1, 50) AS first_name,
             substr(fields[3], 1, 50) AS last_name, substr(fields[4], 1, 50) AS email_address
      FROM s WHERE starts_with(file_name, 'users_'))
"""

SCAN_DELIMITED_SQL = _LINES_CTE + "SELECT file_name, line_no, fields FROM s\n"

LOAD_CONFORM_SQL = _LINES_CTE + """
SELECT file_name, line_no, uuid, user_id, name, balance,
       CAST((coalesce(length(f1), 0) > 36)::INT + (coalesce(length(f2), 0) > 36)::INT
            + (coalesce(length(f3), 0) > 140)::INT + (f4 IS NOT NULL AND balance IS NULL)::INT
            + (n < 4)::INT + (n > 4)::INT AS INTEGER) AS issues
FROM pc
"""

CHECK_NOT_NULL_SQL = _LINES_CTE + """
SELECT file_name, line_no, CASE WHEN uuid IS NULL THEN 'uuid' ELSE 'user_id' END AS column_name
FROM pc WHERE uuid IS NULL OR user_id IS NULL
"""

CHECK_FOREIGN_KEY_SQL = _LINES_CTE + """
SELECT file_name, line_no, uuid, user_id FROM pc
WHERE uuid IS NOT NULL AND user_id IS NOT NULL
  AND user_id NOT IN (SELECT uuid FROM app_users UNION SELECT uuid FROM u WHERE uuid IS NOT NULL)
"""

DEDUPE_PRIMARY_KEY_SQL = _LINES_CTE + """
SELECT uuid, first_name, last_name, email_address, file_name, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY file_name, line_no) AS rn
  FROM u WHERE uuid IS NOT NULL) WHERE rn = 1
"""

MARKET_DATA_LOAD_SQL = r"""
WITH listed AS (SELECT DISTINCT regexp_replace(regexp_replace(i.id, '[\r\n]', '', 'g'), '^\s+|\s+$', '', 'g')
                  AS token_id FROM (SELECT unnest(data) AS i FROM asset_pages WHERE status = 'OK')),
t AS (SELECT 'transaction' AS table_name, uuid, token_id IN (SELECT token_id FROM listed) AS ok FROM trades
      UNION ALL
      SELECT 'intraday_price', uuid, token_id IN (SELECT token_id FROM listed) FROM price_bars)
SELECT table_name, count(DISTINCT uuid) FILTER (WHERE ok) AS rows_loaded,
       count(*) FILTER (WHERE NOT ok) AS rows_rejected,
       count(*) FILTER (WHERE ok) - count(DISTINCT uuid) FILTER (WHERE ok) AS rows_duplicate
FROM t GROUP BY table_name
"""

SEED_LOAD_SQL = _LINES_CTE + """,
users AS (SELECT DISTINCT uuid FROM u WHERE uuid IS NOT NULL),
a AS (SELECT substr(fields[1], 1, 36) AS uuid FROM s WHERE starts_with(file_name, 'assets_'))
SELECT 'user' AS table_name, count(DISTINCT uuid) AS rows_loaded, count(*) - count(DISTINCT uuid) AS rows_rejected
FROM u
UNION ALL
SELECT 'portfolio', count(DISTINCT uuid) FILTER (WHERE ok), count(*) - count(DISTINCT uuid) FILTER (WHERE ok)
FROM (SELECT uuid, uuid IS NOT NULL AND user_id IS NOT NULL AND user_id IN (SELECT uuid FROM users) AS ok FROM pc)
UNION ALL
SELECT 'token', count(DISTINCT uuid), count(*) - count(DISTINCT uuid) FROM a
"""

LOAD_WARNINGS_SQL = _LINES_CTE + """,
a AS (SELECT file_name, line_no, len(fields) AS n, fields[1] AS f1, fields[2] AS f2, fields[3] AS f3
      FROM s WHERE starts_with(file_name, 'assets_')),
ur AS (SELECT file_name, line_no, len(fields) AS n, fields[1] AS f1, fields[2] AS f2, fields[3] AS f3,
              fields[4] AS f4 FROM s WHERE starts_with(file_name, 'users_')),
users AS (SELECT DISTINCT uuid FROM u WHERE uuid IS NOT NULL),
pk AS (SELECT *, uuid IS NOT NULL AND user_id IS NOT NULL AND user_id IN (SELECT uuid FROM users) AS ok FROM pc),
pr AS (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY file_name, line_no) AS rn FROM pk WHERE ok),
urk AS (SELECT file_name, line_no, substr(f1, 1, 36) AS uuid,
               row_number() OVER (PARTITION BY substr(f1, 1, 36) ORDER BY file_name, line_no) AS rn
        FROM ur WHERE f1 IS NOT NULL),
ak AS (SELECT file_name, line_no, substr(f1, 1, 36) AS uuid,
              row_number() OVER (PARTITION BY substr(f1, 1, 36) ORDER BY file_name, line_no) AS rn
       FROM a WHERE f1 IS NOT NULL)
SELECT file_name, line_no, 'uuid' AS column_name, 'truncated' AS code FROM ur WHERE length(f1) > 36
UNION ALL SELECT file_name, line_no, 'first_name', 'truncated' FROM ur WHERE length(f2) > 50
UNION ALL SELECT file_name, line_no, 'last_name', 'truncated' FROM ur WHERE length(f3) > 50
UNION ALL SELECT file_name, line_no, 'email_address', 'truncated' FROM ur WHERE length(f4) > 50
UNION ALL SELECT file_name, line_no, NULL, 'too_few_fields' FROM ur WHERE n < 4
UNION ALL SELECT file_name, line_no, NULL, 'too_many_fields' FROM ur WHERE n > 4
UNION ALL SELECT file_name, line_no, 'uuid', 'null_key' FROM ur WHERE f1 IS NULL
UNION ALL SELECT file_name, line_no, 'uuid', 'duplicate_key' FROM urk WHERE rn > 1
UNION ALL SELECT file_name, line_no, 'uuid', 'truncated' FROM pc WHERE length(f1) > 36
UNION ALL SELECT file_name, line_no, 'user_id', 'truncated' FROM pc WHERE length(f2) > 36
UNION ALL SELECT file_name, line_no, 'name', 'truncated' FROM pc WHERE length(f3) > 140
UNION ALL SELECT file_name, line_no, 'balance', 'bad_number' FROM pc WHERE f4 IS NOT NULL AND balance IS NULL
UNION ALL SELECT file_name, line_no, NULL, 'too_few_fields' FROM pc WHERE n < 4
UNION ALL SELECT file_name, line_no, NULL, 'too_many_fields' FROM pc WHERE n > 4
UNION ALL SELECT file_name, line_no, 'uuid', 'null_key' FROM pc WHERE uuid IS NULL
UNION ALL SELECT file_name, line_no, 'user_id', 'null_key' FROM pc WHERE user_id IS NULL
UNION ALL SELECT file_name, line_no, 'user_id', 'orphan' FROM pk
          WHERE uuid IS NOT NULL AND user_id IS NOT NULL AND NOT ok
UNION ALL SELECT file_name, line_no, 'uuid', 'duplicate_key' FROM pr WHERE rn > 1
UNION ALL SELECT file_name, line_no, 'uuid', 'truncated' FROM a WHERE length(f1) > 36
UNION ALL SELECT file_name, line_no, 'symbol', 'truncated' FROM a WHERE length(f2) > 10
UNION ALL SELECT file_name, line_no, 'name', 'truncated' FROM a WHERE length(f3) > 50
UNION ALL SELECT file_name, line_no, NULL, 'too_few_fields' FROM a WHERE n < 3
UNION ALL SELECT file_name, line_no, NULL, 'too_many_fields' FROM a WHERE n > 3
UNION ALL SELECT file_name, line_no, 'uuid', 'null_key' FROM a WHERE f1 IS NULL
UNION ALL SELECT file_name, line_no, 'uuid', 'duplicate_key' FROM ak WHERE rn > 1
"""

_STORED_TOKENS_CTE = r""",
st_p AS (SELECT *, min(CASE WHEN status <> 'OK' OR data IS NULL OR len(data) = 0 THEN page END)
                   OVER (PARTITION BY run_id) AS stop FROM asset_pages),
st_i AS (SELECT run_id, run_date, page, unnest(range(1, len(data) + 1)) AS position, unnest(data) AS it
         FROM st_p WHERE stop IS NULL OR page < stop),
st AS (SELECT substr(it.id, 1, 36) AS uuid, substr(it.symbol, 1, 10) AS symbol, substr(it.slug, 1, 50) AS name,
              row_number() OVER (PARTITION BY substr(it.id, 1, 36) ORDER BY run_date, run_id, page, position) AS rn
       FROM st_i WHERE it.symbol IS NOT NULL AND it.symbol <> '' AND it.id IS NOT NULL),
stored AS (SELECT uuid, symbol, name FROM st WHERE rn = 1),
inc AS (SELECT uuid, symbol, name FROM (
          SELECT substr(fields[1], 1, 36) AS uuid, substr(fields[2], 1, 10) AS symbol,
                 substr(fields[3], 1, 50) AS name,
                 row_number() OVER (PARTITION BY substr(fields[1], 1, 36) ORDER BY file_name, line_no) AS rn
          FROM s WHERE starts_with(file_name, 'assets_') AND fields[1] IS NOT NULL) WHERE rn = 1)
"""

TOKEN_INCREMENTAL_LOAD_SQL = _LINES_CTE + _STORED_TOKENS_CTE + """
SELECT uuid, symbol, name FROM stored
UNION ALL
SELECT uuid, symbol, name FROM inc WHERE uuid NOT IN (SELECT uuid FROM stored)
"""

USER_INCREMENTAL_LOAD_SQL = _LINES_CTE + """,
stored_u AS (SELECT DISTINCT uuid FROM app_users),
inc_u AS (SELECT DISTINCT uuid FROM u WHERE uuid IS NOT NULL),
users AS (SELECT uuid FROM stored_u UNION SELECT uuid FROM inc_u),
stored_p AS (SELECT DISTINCT uuid, user_id, name, balance FROM portfolios),
ok AS (SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY file_name, line_no) AS rn FROM pc
       WHERE uuid IS NOT NULL AND user_id IS NOT NULL AND user_id IN (SELECT uuid FROM users))
SELECT uuid, user_id, name, balance FROM stored_p
UNION ALL
SELECT uuid, user_id, name, balance FROM ok WHERE rn = 1 AND uuid NOT IN (SELECT uuid FROM stored_p)
"""
