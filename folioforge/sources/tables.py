"""The stored tables: where they live, their declared types and the catalog DDL.

Two families of tables exist.  The *stored* tables of a data folder are the raw
extracts the jobs read (``app_users``, ``buy_requests`` and so on).  The
*declared* tables are the seven typed tables of the portfolio application
(``user`` .. ``intraday_price``) that loads and postings write.
"""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The raw extracts of a data folder, one Parquet file or folder each.
STORED_TABLES = (
    "app_users", "portfolios", "buy_requests", "asset_pages", "feed_lines",
    "trades", "price_bars", "employees", "departments", "works_for", "manages",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    width: int | None = None      # character limit of a text column
    required: bool = False        # declared NOT NULL


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...]
    references: tuple[tuple[str, str], ...] = ()   # (column, parent table)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)


S = T.StringType()
NTZ = T.TimestampNTZType()
PRICE = T.DecimalType(20, 11)

# The seven declared tables of the portfolio application, parents first.
USER = TableSpec("user", (
    Column("uuid", S, 36, True), Column("first_name", S, 50),
    Column("last_name", S, 50), Column("email_address", S, 50)), ("uuid",))
PORTFOLIO = TableSpec("portfolio", (
    Column("uuid", S, 36, True), Column("user_id", S, 36, True),
    Column("name", S, 140), Column("balance", T.DecimalType(10, 2))),
    ("uuid",), (("user_id", "user"),))
TOKEN = TableSpec("token", (
    Column("uuid", S, 36, True), Column("symbol", S, 10), Column("name", S, 50)), ("uuid",))
POSITION = TableSpec("position", (
    Column("uuid", S, 36, True), Column("portfolio_id", S, 36, True),
    Column("token_id", S, 36, True), Column("volume", T.DecimalType(15, 6))),
    ("uuid",), (("portfolio_id", "portfolio"), ("token_id", "token")))
POSITION_TRANSACTION = TableSpec("position_transaction", (
    Column("portfolio_id", S, 36, True), Column("position_id", S, 36, True),
    Column("position_date", NTZ), Column("action", S, 10)),
    ("portfolio_id", "position_id"), (("portfolio_id", "portfolio"), ("position_id", "position")))
TRANSACTION = TableSpec("transaction", (
    Column("uuid", S, 36, True), Column("token_id", S, 36, True),
    Column("transaction_datetime", NTZ), Column("volume", PRICE), Column("price", PRICE)),
    ("uuid",), (("token_id", "token"),))
INTRADAY_PRICE = TableSpec("intraday_price", (
    Column("uuid", S, 36, True), Column("token_id", S, 36, True),
    Column("price_datetime", NTZ), Column("open_price", PRICE),
    Column("close_price", PRICE), Column("trade_volume", PRICE)),
    ("uuid",), (("token_id", "token"),))

DECLARED = (USER, PORTFOLIO, TOKEN, POSITION, POSITION_TRANSACTION, TRANSACTION, INTRADAY_PRICE)
SPECS = {t.name: t for t in DECLARED}


def create_tables(spark: SparkSession, database: str, location: str, reset: bool = False) -> list[str]:
    """Create the seven empty typed tables as Parquet tables under ``location``.

    Tables that exist stay as they are.  With ``reset`` they are replaced by empty ones in a
    new folder below ``location``; the files of the old ones are left in place.  The
    database becomes the session's current one.  Returns the qualified names.
    """
    folder = f"{location}/{uuid4().hex}" if reset else location
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    names = []
    for spec in DECLARED:
        cols = ", ".join(f"`{c.name}` {c.dtype.simpleString()}" for c in spec.columns)
        qualified = f"`{database}`.`{spec.name}`"
        if reset:
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}) USING parquet "
                  f"LOCATION '{folder}/{spec.name}'")
        names.append(f"{database}.{spec.name}")
    spark.catalog.setCurrentDatabase(database)
    return names
