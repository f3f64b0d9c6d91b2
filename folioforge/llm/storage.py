"""Intermediate tables of the corpus operators, written to shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge.session import fresh_folder


def stored(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written as Parquet below ``spark.checkpoint.dir`` and read back.

    The copy cuts the lineage (a lost executor costs a re-read, not a replay),
    pins values such as generated row numbers, and has a known size, from which
    Spark itself chooses between a broadcast and a shuffle join.

    Writers and readers of Parquet hold a hundred rows or more at once.  Where rows are
    very large, ``rows_per_file`` keeps that down; 0 sets no limit.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def first_of_each_group(docs: DataFrame, id_col: str, text_col: str,
                        groups: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that come first in their group, with all their columns.

    ``groups`` takes ``doc_id, text`` and returns ``doc_id, first`` for every row,
    where ``first`` is the smallest ``doc_id`` of its group.  The ids it sees are made
    for this: they order rows by id, those without one last, and tell apart rows that
    repeat an id.  Texts stay where they are; only the numbers of dropped rows travel.
    """
    columns = F.struct(*[F.col(f"`{c}`") for c in docs.columns])  # one column, so that no name can clash
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), columns.alias("doc")), "numbered-documents")
    doc_id = F.col("doc").getField(id_col)
    key = F.struct(doc_id.isNull().alias("last"), doc_id.alias("id"), "row")
    found = groups(rows.select(key.alias("doc_id"), F.col("doc").getField(text_col).alias("text")))
    dropped = stored(found.where("doc_id.row <> first.row").select("doc_id.row"), "dropped-rows")
    return rows.join(dropped, "row", "left_anti").select("doc.*")


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand Python workers at most so many rows at a time, in jobs that run inside this block.

    A task and its worker both hold such a batch, which is much for whole texts.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)
