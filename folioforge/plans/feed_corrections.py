"""Token table and token history that stay right when feed pages arrive late.

A failed or empty page ends its run's listing, so one that is reported late withdraws
what was listed on the pages above it.  The tables therefore keep, for every run, what it
contributes.  A delivery replaces the contributions of the runs it has new pages of, and
rebuilds only the tokens that those runs list or listed.

Below the table's folder, each delivery has a folder of its own:

* ``pages``: the pages that were new
* ``listings``: the last listing of each token in each run that has new pages; it replaces
  what earlier deliveries hold for these runs
* ``tokens`` and ``history``: both tables as they are after the delivery
* ``touched`` and ``changes``: the tokens that were rebuilt, and those whose rows changed

A delivery counts once its row stands in ``deliveries``, which is written last.  What a
stopped delivery has written is never read, and delivering its pages again completes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from folioforge.plans import feed
from folioforge.plans.buy_batches import differing_rows
from folioforge.session import fresh_folder
from folioforge.sources.asset_pages import listing_key, page_failed
from folioforge.sources.tables import read_table

CHANGES = ("token_id string, change string, runs_before long, runs_after long, versions_before long, "
           "versions_after long")


def _deliveries(spark: SparkSession, table: str) -> list[str]:
    """The folders of all completed deliveries, in order: one small row each."""
    try:
        done = spark.read.schema("number int, folder string").parquet(f"{table}/deliveries")
    except AnalysisException:  # nothing has been delivered yet
        return []
    return [r.folder for r in done.orderBy("number").collect()]


def _read(spark: SparkSession, folders: list[str], name: str, like: DataFrame) -> DataFrame:
    """Table ``name`` of the given deliveries; the schema is stated, since an empty table may have no files."""
    return spark.read.schema(like.schema).parquet(*[f"{f}/{name}" for f in folders]) if folders else like.limit(0)


def deliver_pages(spark: SparkSession, pages: DataFrame, table: str) -> str | None:
    """Add feed pages to the tables below ``table``, in any order and any number of deliveries.

    A page is known by run, number and whether it failed, so delivering one again changes
    nothing; of a page delivered both as good and as failed, the failure counts.  Returns
    the folder of the newest delivery, or None if there has never been a page.
    """
    folders = _deliveries(spark, table)
    target = fresh_folder(spark, "feed-delivery")

    def write(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{target}/{name}")
        return spark.read.schema(df.schema).parquet(f"{target}/{name}")

    pages = pages.withColumns({"failed": F.coalesce(page_failed(), F.lit(False)), "delivery": F.lit(len(folders))})
    page_key = ["run_id", "page", "failed"]
    known = _read(spark, folders, "pages", pages)
    new = write(pages.dropDuplicates(page_key).join(known.select(page_key), page_key, "left_anti"), "pages")
    if new.isEmpty():
        return folders[-1] if folders else None

    runs = new.select("run_id").distinct()
    of_runs = known.unionByName(new).join(runs, "run_id", "left_semi").drop("failed", "delivery")
    last = (feed.token_listings(of_runs).groupBy("token_id", "run_id", "run_date")
            .agg(F.max_by(F.struct("page", "position", "symbol", "slug"), listing_key()).alias("l"))
            .select("token_id", "run_id", "run_date", "l.*", F.lit(len(folders)).alias("delivery")))
    listings = write(last, "listings")

    # What a run contributes stands in the newest delivery that had pages of it.
    newest = known.groupBy("run_id").agg(F.max("delivery").alias("delivery"))
    valid = _read(spark, folders, "listings", listings).join(newest, ["run_id", "delivery"], "left_semi")
    replaced = valid.join(runs, "run_id", "left_semi")
    touched = write(replaced.select("token_id").union(listings.select("token_id")).distinct(), "touched")
    current = (valid.join(runs, "run_id", "left_anti").unionByName(listings)
               .join(touched, "token_id", "left_semi"))

    states = []
    for name, rebuilt in (("tokens", feed.latest_of(current).drop("last_key")),
                          ("history", feed.history_of(current).drop("from_run"))):
        before = _read(spark, folders[-1:], name, rebuilt)
        after = write(before.join(touched, "token_id", "left_anti").unionByName(rebuilt), name)
        states.append([state.join(touched, "token_id", "left_semi") for state in (before, after)])
    write(_changes(*states), "changes")
    (spark.range(1).select(F.lit(len(folders)).alias("number"), F.lit(target).alias("folder"))
     .write.mode("append").parquet(f"{table}/deliveries"))
    return target


def _changes(tokens: list[DataFrame], history: list[DataFrame]) -> DataFrame:
    """Per token with any differing row: whether a listing is left, and its runs and versions.

    Both tables come as they were before and as they are after.
    """
    changed = differing_rows(*tokens).select("token_id").union(differing_rows(*history).select("token_id")).distinct()
    for when, latest, versions in zip(("before", "after"), tokens, history):
        runs = latest.select("token_id", F.col("runs_listed").alias(f"runs_{when}"))
        counts = versions.groupBy("token_id").agg(F.count("*").alias(f"versions_{when}"))
        changed = changed.join(runs, "token_id", "left").join(counts, "token_id", "left")
    return changed.na.fill(0).select(
        "token_id", F.when(F.col("runs_after") == 0, "withdrawn").otherwise("corrected").alias("change"),
        "runs_before", "runs_after", "versions_before", "versions_after")


def run_feed_late_failures(spark: SparkSession, root: str) -> DataFrame:
    """Tokens that change when the failed and empty pages are delivered after all others."""
    pages = read_table(spark, root, "asset_pages")
    table = fresh_folder(spark, "corrected-feed")
    late = F.coalesce(page_failed(), F.lit(False))
    first = deliver_pages(spark, pages.where(~late), table)
    second = deliver_pages(spark, pages.where(late), table)
    if second == first:  # nothing was late
        return spark.createDataFrame([], CHANGES)
    return spark.read.schema(CHANGES).parquet(f"{second}/changes")
