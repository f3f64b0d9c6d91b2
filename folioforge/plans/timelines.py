"""Trade timelines: every token's whole trade history in time order, as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge.operators.numbering import row_numbers
from folioforge.session import fresh_folder
from folioforge.sources import delimited
from folioforge.sources.tables import read_tables

FIELDS = ("uuid", "token_id", "transaction_datetime", "volume", "price")


def timeline_lines(trades: DataFrame) -> DataFrame:
    """``token_id, line_no, line``: each distinct trade with a time, numbered within its token.

    Trades of one moment follow in the order of their ids.  Numbers have 11 decimals, and
    null is written as ``\\\\N``.
    """
    timed = trades.select(*FIELDS).where("transaction_datetime is not null").distinct()
    texts = [F.date_format("transaction_datetime", "yyyy-MM-dd HH:mm:ss") if name == "transaction_datetime"
             else F.col(name).cast("decimal(20,11)").cast("string") if name in ("volume", "price") else F.col(name) for name in FIELDS]
    line = F.concat_ws("|", *[F.when(F.col(name).isNotNull(), text).otherwise(delimited.NULL_TEXT)
                              for name, text in zip(FIELDS, texts)])
    short = timed.select("token_id", "transaction_datetime", "uuid", line.alias("line"))
    return row_numbers(short, ["transaction_datetime", "uuid"], ["token_id"], out="line_no").select(
        "token_id", "line_no", "line")


def export_timelines(spark: SparkSession, trades: DataFrame, out: str) -> DataFrame:
    """Write the timelines below ``out``, a new folder, and return the lines written.

    ``files/token_id=<token>/`` holds a token's files, whose names keep the time order;
    ``report`` has the lines written for each token.  Fails before it writes files if a value
    holds a '|', CR or LF, since the files are unquoted.
    """
    if trades.where(delimited.needs_quoting("uuid", "token_id")).limit(1).count():
        raise ValueError("trade ids need quoting; unquoted output would be ambiguous")
    timeline_lines(trades).write.parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    delimited.write_in_order(lines, "token_id", "line_no", f"{out}/files")
    lines.groupBy("token_id").agg(F.count("*").alias("lines_written")).write.parquet(f"{out}/report")
    return lines


def run_trade_timeline_export(spark: SparkSession, root: str) -> DataFrame:
    return export_timelines(spark, *read_tables(spark, root, "trades"), fresh_folder(spark, "trade-timelines"))


TRADE_TIMELINE_EXPORT_SQL = r"""
SELECT token_id, row_number() OVER (PARTITION BY token_id ORDER BY transaction_datetime, uuid) AS line_no,
       concat_ws('|', uuid, token_id, strftime(transaction_datetime, '%Y-%m-%d %H:%M:%S'),
                 coalesce(CAST(volume AS VARCHAR), '\N'), coalesce(CAST(price AS VARCHAR), '\N')) AS line
FROM (SELECT DISTINCT * FROM trades WHERE transaction_datetime IS NOT NULL)
"""
