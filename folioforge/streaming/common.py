"""Shared pieces of the streaming jobs.

Sinks are ``foreachBatch`` functions that write each micro-batch into its own
``epoch=<id>`` partition with dynamic partition overwrite.  Spark replays an
unfinished epoch with the same input after a restart, so a replay rewrites
the same partition instead of adding rows twice.  Tables kept up to date by
upserts are stored as their change rows per epoch; the current table is the
latest change per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the
    checkpoint) rather than on the JVM heap, unless a provider is configured."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files: int | None = None) -> DataFrame:
    """Parquet files arriving in ``path`` as a stream; ``path`` can also be one file.

    Spark streams a single file only where a pattern finds it, so the last
    character is given as a pattern that fits nothing else.
    """
    reader = spark.readStream.schema(schema)
    path = path.rstrip("/")
    path = f"{path[:-1]}[{path[-1]}]"
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    (df.withColumn("epoch", F.lit(epoch).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(path))


def latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current rows of an upserted table stored as per-epoch change rows."""
    values = [c for c in changes.columns if c not in keys and c != "epoch"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")
