"""Loading exported history: position lots, ledger rows, trades and price bars.

Lines of four kinds of export files become typed rows of the four tables that hold
what happened in the portfolios and on the market.  Every line is judged once:

1. a null in a key or in a reference rejects it (``null_key``);
2. so does a portfolio, token or lot that does not exist (``orphan``);
3. of the remaining lines with one primary key, the first in file order wins
   (``duplicate_key``).

Lots are loaded before the ledger, whose rows must belong to a loaded lot.  The order
of the files does not matter for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge.session import fresh_folder
from folioforge.sources import delimited as dl
from folioforge.sources.asset_pages import listed_token_ids
from folioforge.sources.tables import (INTRADAY_PRICE, POSITION, POSITION_TRANSACTION, TRANSACTION, TableSpec,
                                       read_tables)

# File name prefix of each table, parents first, and the column whose sum a load reports.
HISTORY_FILES = (
    ("lots_", POSITION, "volume"),
    ("ledger_", POSITION_TRANSACTION, None),
    ("trades_", TRANSACTION, "volume"),
    ("bars_", INTRADAY_PRICE, "trade_volume"),
)
LOST_CODES = ("bad_number", "bad_time")


def history_rows(lines: DataFrame, prefix: str, spec: TableSpec) -> DataFrame:
    """Typed rows of one kind of file, with their ``issues`` (see ``delimited.conform_fields``)."""
    return dl.conform_fields(dl.scan_lines(dl.of_kind(lines, prefix), header_prefixes=()), dl.layout_of(spec))


def judge(rows: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``reason`` and ``column_name``, both null for rows that are loaded.

    ``parents`` holds, by table name, one column with the keys that exist.
    """
    needed = list(dict.fromkeys([*spec.key, *[c for c, _ in spec.references]]))
    found = rows
    for column, parent in spec.references:
        keys = parents[parent]
        keys = keys.select(F.col(keys.columns[0]).alias("__key")).where("__key is not null").distinct()
        found = found.join(keys, F.col(column) == F.col("__key"), "left").withColumn(
            f"__has_{column}", F.col("__key").isNotNull()).drop("__key")
    null_column = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in needed])
    orphan_column = F.coalesce(F.lit(None).cast("string"),
                               *[F.when(~F.col(f"__has_{c}"), F.lit(c)) for c, _ in spec.references])
    found = (found.withColumn("__null", null_column).withColumn("__orphan", orphan_column)
             .drop(*[f"__has_{c}" for c, _ in spec.references]))
    # The first sound line of each key; one row per key and task is shuffled.
    place = F.struct("file_name", "line_no")
    sound = F.col("__null").isNull() & F.col("__orphan").isNull()
    first = found.where(sound).groupBy(*[F.col(k).alias(f"__k_{k}") for k in spec.key]).agg(F.min(place).alias("__first"))
    same = F.lit(True)
    for k in spec.key:
        same = same & (F.col(k) == F.col(f"__k_{k}"))
    judged = found.join(first, same, "left")
    repeated = sound & (place != F.col("__first"))
    reason = (F.when(F.col("__null").isNotNull(), "null_key").when(F.col("__orphan").isNotNull(), "orphan")
              .when(repeated, "duplicate_key"))
    return judged.select(*rows.columns, reason.alias("reason"), F.coalesce(
        "__null", "__orphan", F.when(repeated, F.lit(spec.key[0]))).alias("column_name"))


def load_history(spark: SparkSession, lines: DataFrame, portfolios: DataFrame, pages: DataFrame, out: str) -> DataFrame:
    """Load all history files into new tables below ``out``, a folder that does not exist yet.

    Writes the typed tables, the rejected lines with reason under ``rejected/<table>``, and
    under ``warnings`` a row for each field that was cut, lost, missing or too many.  The
    same files give the same tables.  Returns one row for each table: lines loaded and
    rejected by reason, numbers and times lost in loaded lines, and the volume loaded.
    """
    parents = {"portfolio": portfolios.select("uuid"), "token": listed_token_ids(pages)}
    report = None
    for prefix, spec, volume in HISTORY_FILES:
        # Judged lines are stored, so that each is parsed and looked up once.
        judge(history_rows(lines, prefix, spec), spec, parents).write.parquet(f"{out}/judged/{spec.name}")
        judged = spark.read.parquet(f"{out}/judged/{spec.name}")
        judged.where("reason is null").select(*spec.names).write.parquet(f"{out}/{spec.name}")
        judged.where("reason is not null").drop("issues").write.parquet(f"{out}/rejected/{spec.name}")
        (judged.select(F.lit(spec.name).alias("table_name"), "file_name", "line_no", F.explode("issues").alias("issue"))
         .select("table_name", "file_name", "line_no", "issue.*").write.mode("append").parquet(f"{out}/warnings"))
        parents[spec.name] = spark.read.parquet(f"{out}/{spec.name}").select(spec.key[0])
        loaded = F.col("reason").isNull()
        lost = F.size(F.filter("issues", lambda i: i["code"].isin(*LOST_CODES)))
        total = F.sum(F.when(loaded, F.col(volume))) if volume else F.lit(None)
        row = judged.agg(
            F.count_if(loaded).alias("loaded"), *[F.count_if(F.col("reason") == reason).alias(name) for reason, name in (
                ("null_key", "null_keys"), ("orphan", "orphans"), ("duplicate_key", "duplicates"))],
            F.coalesce(F.sum(F.when(loaded, lost)), F.lit(0)).cast("long").alias("values_lost"),
            total.cast("decimal(38,11)").alias("volume_total")).select(F.lit(spec.name).alias("table_name"), "*")
        report = row if report is None else report.unionByName(row)
    return report


def audit_ledger(positions: DataFrame, ledger: DataFrame) -> DataFrame:
    """``position_id, finding, portfolio_id, lot_portfolio_id``: lots and ledger rows that do not fit.

    ``positions`` are loaded lots, ``ledger`` any ledger rows.  A buy's lot and ledger row are
    written one after the other, so a stop in between leaves a lot without a ledger row
    (``no_ledger``) or the other way round (``no_position``); ``other_portfolio`` marks ledger
    rows that name another portfolio than their lot.
    """
    lots = positions.select(F.col("uuid").alias("lot_id"), F.col("portfolio_id").alias("lot_portfolio_id"))
    entries = ledger.select("position_id", "portfolio_id").where(
        "position_id is not null and portfolio_id is not null").distinct()
    met = lots.join(entries, F.col("lot_id") == F.col("position_id"), "full")
    finding = (F.when(F.col("position_id").isNull(), "no_ledger").when(F.col("lot_id").isNull(), "no_position")
               .when(F.col("portfolio_id") != F.col("lot_portfolio_id"), "other_portfolio"))
    return met.select(F.coalesce("position_id", "lot_id").alias("position_id"), finding.alias("finding"),
                      F.coalesce("portfolio_id", "lot_portfolio_id").alias("portfolio_id"),
                      "lot_portfolio_id").where("finding is not null")


def run_history_load(spark: SparkSession, root: str) -> DataFrame:
    return load_history(spark, *read_tables(spark, root, "history_lines", "portfolios", "asset_pages"),
                        fresh_folder(spark, "history-load"))


def run_ledger_audit(spark: SparkSession, root: str) -> DataFrame:
    lines, portfolios, pages = read_tables(spark, root, "history_lines", "portfolios", "asset_pages")
    parents = {"portfolio": portfolios.select("uuid"), "token": listed_token_ids(pages)}
    lots = judge(history_rows(lines, "lots_", POSITION), POSITION, parents).where("reason is null")
    return audit_ledger(lots, history_rows(lines, "ledger_", POSITION_TRANSACTION))
