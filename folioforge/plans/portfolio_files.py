"""Export the portfolio table to delimited files, and load such files back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge.operators.integrity import first_per_key
from folioforge.session import fresh_folder
from folioforge.sources.delimited import NULL_TEXT, needs_quoting, parse_balance, read_delimited
from folioforge.sources.tables import PORTFOLIO, read_table

TEXTS = ("uuid", "user_id", "name")
# Lower bits of a generated row number: the row's place in its partition.
PLACE_BITS = (1 << 33) - 1


def export_portfolios(portfolios: DataFrame, out: str, run_date: str) -> str:
    """Write every row to ``portfolio_<run_date>.csv`` in ``out``, and return its path.

    The export is a folder of files that each start with the header.  Null is
    written as ``\\N``.  Rows that unquoted text cannot express (a value with '|', CR
    or LF, or exactly ``\\N``) are written to the table ``unwritable`` instead.
    """
    ambiguous = needs_quoting(*TEXTS)
    for c in TEXTS:
        ambiguous = ambiguous | F.coalesce(F.col(c) == NULL_TEXT, F.lit(False))
    portfolios.where(ambiguous).select(*PORTFOLIO.names).write.parquet(f"{out}/unwritable")
    balance = F.col("balance").cast("decimal(10,2)")
    line = F.concat_ws("|", *[F.coalesce(c.cast("string"), F.lit(NULL_TEXT)) for c in (*map(F.col, TEXTS), balance)])
    first = F.monotonically_increasing_id().bitwiseAND(F.lit(PLACE_BITS)) == 0
    header = F.lit("|".join(PORTFOLIO.names) + "\n")
    path = f"{out}/portfolio_{run_date}.csv"
    (portfolios.where(~ambiguous).select(line.alias("line"))
     .select(F.concat(F.when(first, header).otherwise(""), "line")).write.text(path))
    return path


def load_portfolios(spark: SparkSession, path: str) -> DataFrame:
    """The portfolio table in exported files: one row per uuid, names cut to their width."""
    rows = read_delimited(spark, path, PORTFOLIO.names, header=True).where("uuid is not null")
    rows = rows.select("uuid", "user_id", F.substring("name", 1, PORTFOLIO.column("name").width).alias("name"),
                       parse_balance(F.col("balance")).alias("balance"))
    return first_per_key(rows, ["uuid"], ["user_id", "name", "balance"])


def run_portfolio_export_reload(spark: SparkSession, root: str) -> DataFrame:
    """Export all portfolios, load the files into a new table, and return that."""
    out = fresh_folder(spark, "portfolio-export")
    today = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d")
    path = export_portfolios(read_table(spark, root, "portfolios"), out, today)
    load_portfolios(spark, path).write.parquet(f"{out}/portfolio")
    return spark.read.parquet(f"{out}/portfolio")


# What comes back from an export, names cut to 140 characters.
PORTFOLIO_EXPORT_RELOAD_SQL = r"""
SELECT DISTINCT ON (uuid) uuid, user_id, left(name, 140) AS name, balance FROM portfolios
WHERE NOT regexp_matches(concat(uuid, user_id, name), '[|\r\n]') AND name IS DISTINCT FROM '\N'
"""
