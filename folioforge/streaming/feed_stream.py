"""Feed pages as a stream: keep the latest-wins token table current.

Pages of a run may arrive in any order and batch, and a page only counts if
no lower page of its run failed.  A late failed page can therefore withdraw
listings that were already applied, so the job keeps, per run, the run's
contribution to the token table and recomputes it whenever a page of that
run arrives:

* every micro-batch appends its pages to a page journal partitioned by run;
* the runs touched by the batch are re-read from the journal (partition
  pruning keeps this to those runs), their usable pages re-derived, and their
  per-token contributions rewritten (dynamic overwrite of those runs only);
* the token table is the merge of all run contributions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge.functions.columns import clean_key
from folioforge.plans.feed import TOKEN_COLUMNS
from folioforge.session import fresh_folder
from folioforge.sources.asset_pages import PAGE_SCHEMA, listing_key, scan_items
from folioforge.streaming.common import file_stream, run_to_end


def run_contributions(pages: DataFrame) -> DataFrame:
    """Per (run, token): the run's last listing of the token.  Every run also
    gets one marker row (null token) so that rewriting a run whose listings
    all disappeared still replaces its old rows."""
    p = pages.dropDuplicates(["run_id", "page"])
    items = scan_items(p).withColumn("token_id", clean_key("id")).where("token_id is not null")
    per_token = items.groupBy("run_id", "token_id").agg(
        F.max_by(F.struct("symbol", "slug"), listing_key()).alias("v"),
        F.max(listing_key()).alias("last_key"), F.min("run_date").alias("run_date"))
    markers = p.select("run_id").distinct().select(
        "run_id", F.lit(None).cast("string").alias("token_id"),
        F.lit(None).cast(per_token.schema["v"].dataType).alias("v"),
        F.lit(None).cast(per_token.schema["last_key"].dataType).alias("last_key"),
        F.lit(None).cast("date").alias("run_date"))
    return per_token.unionByName(markers)


def merge_contributions(contrib: DataFrame) -> DataFrame:
    c = contrib.where("token_id is not null")
    return c.groupBy("token_id").agg(
        F.max_by("v", "last_key").alias("v"), F.min("run_date").alias("first_seen"),
        F.max("run_date").alias("last_seen"), F.countDistinct("run_id").alias("runs_listed")
    ).select("token_id", "v.symbol", "v.slug", "first_seen", "last_seen", "runs_listed")


def start_token_table(pages: DataFrame, out: str, available_now: bool = True):
    spark = pages.sparkSession
    journal, contrib = f"{out}/pages", f"{out}/contributions"

    def sink(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        batch.write.mode("append").partitionBy("run_id").parquet(journal)
        touched = batch.select("run_id").distinct()
        runs = spark.read.parquet(journal).join(touched, "run_id", "left_semi")
        (run_contributions(runs).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(contrib))
        batch.unpersist()

    writer = (pages.writeStream.foreachBatch(sink)
              .option("checkpointLocation", f"{out}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_token_table(spark: SparkSession, out: str) -> DataFrame:
    return merge_contributions(spark.read.parquet(f"{out}/contributions")).select(*TOKEN_COLUMNS)


def run_asset_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_folder(spark, "asset-feed-stream")
    run_to_end(start_token_table(file_stream(spark, f"{root}/asset_pages.parquet", PAGE_SCHEMA), out))
    return read_token_table(spark, out)
