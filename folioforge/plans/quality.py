"""Data-quality reports and catalog jobs over the stored tables.

Reports: row counts, null profiles, dangling references and shared emails.
Catalog jobs: bulk appends into a declared table, a parameterised lookup and
writing the user table as a delimited export file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge.functions.columns import full_name, lower_key
from folioforge.operators.integrity import orphan_counts
from folioforge.session import fresh_folder
from folioforge.sources import delimited
from folioforge.sources.asset_pages import listed_token_ids
from folioforge.sources.tables import STORED_TABLES, USER, create_tables, read_table, read_tables


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and number of rows (one scan each)."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in tables.items()])


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and row count of every top-level column of every table.

    Each table is scanned once: a single aggregate computes all its column
    counts, and ``stack`` turns that one row into one row per column.
    """
    frames = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                     *[F.count(F.col(f"`{c}`")).alias(f"__n{i}") for i, c in enumerate(cols)])
        pairs = ", ".join(f"'{c}', __n{i}" for i, c in enumerate(cols))
        stacked = agg.selectExpr(f"'{name}' AS table_name", "__rows AS row_count",
                                 f"stack({len(cols)}, {pairs}) AS (column_name, filled)")
        frames.append(stacked.select("table_name", "column_name", "row_count",
                                     (F.col("row_count") - F.col("filled")).alias("null_count")))
    return _union(frames)


# (child table, child column, parent) for every reference between the tables.
REFERENCES = (
    ("portfolios", "user_id", "users"), ("buy_requests", "user_id", "users"),
    ("buy_requests", "token_id", "tokens"), ("trades", "token_id", "tokens"),
    ("price_bars", "token_id", "tokens"), ("works_for", "eid", "employees"),
    ("manages", "eid", "employees"), ("works_for", "did", "departments"),
    ("manages", "did", "departments"),
)


def orphan_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference: rows and distinct values pointing to no parent, and nulls."""
    parents = {
        "users": tables["app_users"].select("uuid"),
        "tokens": listed_token_ids(tables["asset_pages"]),
        "employees": tables["employees"].select("eid"),
        "departments": tables["departments"].select("did"),
    }
    return _union([orphan_counts(tables[child], column, parents[parent])
                   .select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                           "orphan_rows", "orphan_values", "null_rows")
                   for child, column, parent in REFERENCES])


def duplicate_emails(app_users: DataFrame) -> DataFrame:
    """Emails (ignoring case and outer spaces) held by several distinct users."""
    u = (app_users.select(lower_key("email_address").alias("email_key"), "uuid")
         .where("email_key is not null and uuid is not null").distinct())
    return (u.groupBy("email_key").agg(F.count(F.lit(1)).alias("users"),
                                       F.array_sort(F.collect_list("uuid")).alias("uuids"))
            .where(F.col("users") >= 2))


def user_full_names(app_users: DataFrame) -> DataFrame:
    return app_users.select("uuid", full_name("first_name", "last_name").alias("full_name"))


PORTFOLIOS_OF_USER = ("SELECT uuid, user_id, name, balance FROM {portfolios} "
                      "WHERE user_id = :user_id")


def portfolios_of_user(spark: SparkSession, portfolios: DataFrame, user_id: str | None) -> DataFrame:
    """Portfolios of one user, the id bound as a query parameter (never
    pasted into the text, so quotes or SQL in it are just characters)."""
    return spark.sql(PORTFOLIOS_OF_USER, args={"user_id": user_id}, portfolios=portfolios)


def append_users(spark: SparkSession, app_users: DataFrame, database: str, location: str) -> DataFrame:
    """Create the declared tables, append the user rows by position in bulk,
    and return the stored user table."""
    create_tables(spark, database, location)
    target = f"`{database}`.`{USER.name}`"
    app_users.select(*USER.names).write.insertInto(target)
    return spark.table(target)


def sink_users(app_users: DataFrame, folder: str, run_date: str | None = None) -> str:
    """Write the user table as ``users_<UTC date>.csv`` with a header."""
    run_date = run_date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d")
    return delimited.write_delimited(app_users.select(*USER.names), folder, "users", run_date)


# -- jobs over a data folder ------------------------------------------------

def _all(spark, root, names: Sequence[str] = STORED_TABLES):
    return {n: read_table(spark, root, n) for n in names}


def run_table_counts(spark: SparkSession, root: str) -> DataFrame:
    return table_counts(_all(spark, root))


def run_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(_all(spark, root))


def run_orphan_report(spark: SparkSession, root: str) -> DataFrame:
    return orphan_report(_all(spark, root, [t for t in STORED_TABLES if t != "feed_lines"]))


def run_duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_emails(read_table(spark, root, "app_users"))


def run_user_full_name(spark: SparkSession, root: str) -> DataFrame:
    return user_full_names(read_table(spark, root, "app_users"))


def run_parameterized_query(spark: SparkSession, root: str) -> DataFrame:
    """Look up the portfolios of the owner with the most portfolios (ties by id)."""
    portfolios = read_table(spark, root, "portfolios")
    owner = (portfolios.groupBy("user_id").count()
             .orderBy(F.desc("count"), "user_id").select("user_id").first())
    return portfolios_of_user(spark, portfolios, owner.user_id if owner else None)


def run_append_rows(spark: SparkSession, root: str) -> DataFrame:
    location = fresh_folder(spark, "catalog")
    database = "folioforge_" + location.rsplit("-", 1)[-1]
    return append_users(spark, read_table(spark, root, "app_users"), database, location)


def run_sink_delimited(spark: SparkSession, root: str) -> DataFrame:
    path = sink_users(read_table(spark, root, "app_users"), fresh_folder(spark, "users-export"))
    return spark.read.text(path).select(F.col("value").alias("line"))


USER_FULL_NAME_SQL = "SELECT uuid, first_name || ' ' || last_name AS full_name FROM app_users"

TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in STORED_TABLES)

DUPLICATE_EMAILS_SQL = r"""
WITH u AS (SELECT DISTINCT lower(regexp_replace(email_address, '^\s+|\s+$', '', 'g')) AS email_key, uuid
           FROM app_users WHERE email_address IS NOT NULL AND uuid IS NOT NULL)
SELECT email_key, count(*) AS users, list_sort(list(uuid)) AS uuids FROM u
WHERE email_key <> '' GROUP BY email_key HAVING count(*) >= 2
"""

# Columns of the stored tables, for the null-profile reference SQL.
STORED_COLUMNS = {
    "app_users": ("uuid", "first_name", "last_name", "email_address"),
    "portfolios": ("uuid", "user_id", "name", "balance"),
    "buy_requests": ("seq", "user_id", "token_id", "volume", "ts"),
    "asset_pages": ("run_id", "run_date", "page", "status", "data"),
    "feed_lines": ("file_name", "line_no", "line"),
    "trades": ("uuid", "token_id", "transaction_datetime", "volume", "price"),
    "price_bars": ("uuid", "token_id", "price_datetime", "open_price", "close_price", "trade_volume"),
    "employees": ("eid", "name", "age", "salary", "residenceState"),
    "departments": ("did", "floor", "supplyBudget", "stateLocated"),
    "works_for": ("eid", "did"),
    "manages": ("eid", "did"),
}

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) - count(\"{c}\") AS null_count FROM {t}"
    for t, cols in STORED_COLUMNS.items() for c in cols)

_LISTED = r"""(SELECT DISTINCT regexp_replace(regexp_replace(i.id, '[\r\n]', '', 'g'), '^\s+|\s+$', '', 'g')
   FROM (SELECT unnest(data) AS i FROM asset_pages WHERE status = 'OK') WHERE i.id IS NOT NULL)"""

_PARENTS = {
    "users": "(SELECT uuid FROM app_users WHERE uuid IS NOT NULL)",
    "tokens": _LISTED,
    "employees": "(SELECT eid FROM employees WHERE eid IS NOT NULL)",
    "departments": "(SELECT did FROM departments WHERE did IS NOT NULL)",
}

ORPHAN_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{col}' AS child_column, "
    f"count(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN {_PARENTS[parent]}) AS orphan_rows, "
    f"count(DISTINCT {col}) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN {_PARENTS[parent]}) "
    f"AS orphan_values, count(*) FILTER (WHERE {col} IS NULL) AS null_rows FROM {child}"
    for child, col, parent in REFERENCES)

APPEND_ROWS_SQL = "SELECT uuid, first_name, last_name, email_address FROM app_users"

SINK_DELIMITED_SQL = """
SELECT 'uuid|first_name|last_name|email_address' AS line
UNION ALL
SELECT coalesce(uuid, '') || '|' || coalesce(first_name, '') || '|' || coalesce(last_name, '') || '|'
       || coalesce(email_address, '') FROM app_users
"""

PARAMETERIZED_QUERY_SQL = """
WITH o AS (SELECT user_id FROM portfolios GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT uuid, user_id, name, balance FROM portfolios WHERE user_id = (SELECT user_id FROM o)
"""
