"""Asset feed pages: one stored row per fetched page, each holding up to a page
of ``(id, symbol, slug)`` items.

A fetch run walks pages 1, 2, 3, ... and stops at the first page that failed
(status other than 'OK') or came back empty; pages after that stop are not
part of the run's listing.  Items keep their 1-based position in the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioforge.functions.columns import clean_key

ITEM = T.StructType([T.StructField("id", T.StringType()), T.StructField("symbol", T.StringType()),
                     T.StructField("slug", T.StringType())])
PAGE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("run_date", T.DateType()),
    T.StructField("page", T.IntegerType()), T.StructField("status", T.StringType()),
    T.StructField("data", T.ArrayType(ITEM))])

# Preferred symbols of the buy generator, in the order they are usually given.
DEFAULT_SYMBOLS = ("BTC", "ETH", "TRX", "ADA", "DOGE", "XLM", "LTC", "BCH", "DASH", "DOT", "XMR", "NEO")


def page_failed() -> Column:
    """A page that ends its run: not 'OK', or no data, or an empty list."""
    return ((F.col("status") != "OK") | F.col("data").isNull()
            | (F.coalesce(F.size("data"), F.lit(0)) == 0))


def run_stops(pages: DataFrame) -> DataFrame:
    """Per run: ``stop_page``, its lowest failed or empty page (null if none).

    A plain aggregation, combined on the map side, so a run with very many
    pages still ends as one small row.
    """
    return pages.groupBy("run_id").agg(F.min(F.when(page_failed(), F.col("page"))).alias("stop_page"))


def with_stop_page(pages: DataFrame) -> DataFrame:
    """Add ``stop_page`` to every page row (null if its run has none).

    Null run ids form one run.
    """
    stops = run_stops(pages).withColumnRenamed("run_id", "__stop_run")
    joined = pages.join(stops, pages["run_id"].eqNullSafe(stops["__stop_run"]), "left")
    return joined.select(*pages.columns, "stop_page")


def usable_pages(pages: DataFrame) -> DataFrame:
    """Pages numbered below their run's stop page (all pages without a stop)."""
    p = with_stop_page(pages)
    return p.where(F.col("stop_page").isNull() | (F.col("page") < F.col("stop_page"))).drop("stop_page")


def explode_items(pages: DataFrame) -> DataFrame:
    """One row per item: page columns plus ``position`` (1-based), id, symbol, slug."""
    keep = [c for c in pages.columns if c != "data"]
    exploded = pages.select(*keep, F.posexplode("data").alias("pos0", "item"))
    return exploded.select(*keep, (F.col("pos0") + 1).cast("int").alias("position"),
                           F.col("item.id").alias("id"), F.col("item.symbol").alias("symbol"),
                           F.col("item.slug").alias("slug"))


def scan_items(pages: DataFrame) -> DataFrame:
    """Items of each run's usable pages, as given (nothing cleaned)."""
    items = explode_items(usable_pages(pages))
    return items.select("run_id", "run_date", "page", "position", "id", "symbol", "slug")


def ok_items(pages: DataFrame) -> DataFrame:
    """Items of every page with status 'OK', stop pages ignored."""
    return explode_items(pages.where(F.col("status") == "OK")).drop("status")


def listed_token_ids(pages: DataFrame) -> DataFrame:
    """Distinct clean ids listed on any 'OK' page, as ``token_id``.

    This is the reference set that buys, trades and bars are checked against.
    """
    return (ok_items(pages).select(clean_key("id").alias("token_id"))
            .where("token_id is not null").distinct())


def listing_order() -> list[Column]:
    """Feed order of listings: run date, run, page, position."""
    return [F.col("run_date"), F.col("run_id"), F.col("page"), F.col("position")]


def listing_key() -> Column:
    return F.struct(*listing_order())
