"""Passages that occur more than once, by a sparse suffix array.

Of the suffixes of all texts, only those are kept that start at a minimiser: the
word run with the smallest hash among its neighbours.  Every passage of ``MIN_WORDS``
words holds a minimiser, and the same one in each copy.  The kept suffixes are
sorted, so that copies become neighbours; comparing neighbours gives how far they
agree to the right, and the words before them how far to the left.

A neighbour can hide a better partner, which agrees for more words to the left but
sorts farther away.  Suffixes that do not agree with a neighbour all the way to the
next minimisers are therefore looked up by every window of ``MIN_WORDS`` words
around them, which misses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from folioforge.llm.storage import stored
from folioforge.sources.tables import read_table

MIN_WORDS = 50
# A minimiser is a run of RUN words, the smallest of NEAR runs in a row; a passage
# of RUN + NEAR - 1 words holds one.
NEAR = 13
RUN = MIN_WORDS - NEAR + 1
# What a passage can have besides its minimiser, on each side.  Each word takes two
# bytes, so one end in some 65,000 is a word too far out.
SIDE = NEAR - 1
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def minimisers(text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first word of each minimiser, and the hashes of all words.

    Words end at ASCII white space.
    """
    words = np.fromiter(map(xxh64_intdigest, (text or b"").split()), np.uint64)
    n = len(words) - RUN + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), words
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(BASE, len(words)), dtype=np.uint64)])
    runs = (sums[RUN:] - sums[:-RUN]) * _powers(INVERSE, n)
    runs ^= runs >> np.uint64(29)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    runs ^= runs >> np.uint64(32)
    if n < NEAR:
        return runs[:0], np.zeros(0, np.int64), words
    near = np.lib.stride_tricks.sliding_window_view(runs, NEAR)
    at = np.unique(near.argmin(axis=1) + np.arange(len(near)))
    return runs[at], at, words


def _keys(docs: DataFrame, text_col: str) -> DataFrame:
    """``key`` of every kept suffix."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [minimisers(text)[0] for text in batch.column(0).to_pylist()]
            if keys:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64))], names=["key"])

    return docs.select(F.col(text_col).cast("binary")).mapInArrow(find, "key long")


def _suffixes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``key, doc_id, at, before, after``: kept suffixes with the words around the minimiser."""
    def sides(around: list[np.ndarray]) -> pa.Array:
        data = np.concatenate(around)
        return pa.FixedSizeBinaryArray.from_buffers(pa.binary(2 * SIDE), len(data), [None, pa.py_buffer(data)]).cast(pa.binary())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places, before, after = [], [], [], []
            for text in batch.column(1).to_pylist():
                key, at, words = minimisers(text)
                # Zeros stand for the words beyond the ends of the text.
                small = np.pad(np.maximum(words & np.uint64(0xFFFF), 1).astype("<u2"), SIDE)
                around = np.lib.stride_tricks.sliding_window_view(small, SIDE)
                keys.append(key.view(np.int64))
                places.append(at)
                before.append(around[at])
                after.append(around[at + SIDE + RUN])
            if keys:
                doc = batch.column(0).take(pa.array(np.repeat(np.arange(len(keys)), list(map(len, keys)))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys)), doc, pa.array(np.concatenate(places)), sides(before), sides(after)],
                    names=["key", "doc_id", "at", "before", "after"])

    return (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary"))
            .mapInArrow(find, "key long, doc_id long, at long, before binary, after binary"))


def _side(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, SIDE)


def _agreeing(same: np.ndarray) -> np.ndarray:
    """How many columns from the left are true."""
    return np.logical_and.accumulate(same, axis=1).sum(axis=1)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``left, right``, the words that a suffix shares with a neighbour beyond the
    minimiser; null if neither neighbour shares a passage that is long enough."""
    for batch in batches:
        n = batch.num_rows
        key = batch.column("key").to_numpy()
        before, after = _side(batch.column("before"))[:, ::-1], _side(batch.column("after"))
        left = _agreeing((before[1:] == before[:-1]) & (before[1:] > 0))
        right = _agreeing((after[1:] == after[:-1]) & (after[1:] > 0))
        enough = (key[1:] == key[:-1]) & (left + right >= SIDE)
        most = np.full((2, n), -1)
        for side, found in zip(most, (left, right)):
            found = np.where(enough, found, -1)
            side[1:] = found
            side[:-1] = np.maximum(side[:-1], found)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *[pa.array(side, pa.int32(), mask=side < 0) for side in most.astype(np.int32)]],
            names=[*batch.schema.names, "left", "right"])


def _open_windows(suffixes: DataFrame) -> DataFrame:
    """``doc_id, at, left, right`` of suffixes that a comparison left open, from the
    windows around them that occur more than once."""
    keys = suffixes.where(f"left is null or left < {SIDE} or right < {SIDE}").select("key").distinct()
    windows = (suffixes.join(keys, "key", "left_semi")
               .select("doc_id", "at", "key", "before", "after", F.explode(F.sequence(F.lit(0), F.lit(SIDE))).alias("left"))
               .select("doc_id", "at", "left", (SIDE - F.col("left")).alias("right"), F.xxhash64(
                   "key", "left", F.expr(f"substring(before, {2 * SIDE} - 2 * left + 1, 2 * left)"),
                   F.expr(f"substring(after, 1, 2 * ({SIDE} - left))")).alias("window"),
                   # Windows that reach beyond the text are none.
                   F.expr(f"instr(hex(substring(before, {2 * SIDE} - 2 * left + 1, 2 * left)), '0000') % 4 = 1 or "
                          f"endswith(hex(substring(after, 1, 2 * ({SIDE} - left))), '0000')").alias("beyond"))
               .where("not beyond").drop("beyond"))
    again = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    return (windows.join(again, "window", "left_semi").groupBy("doc_id", "at")
            .agg(F.max("left").alias("left"), F.max("right").alias("right")))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, first_word, end_word``: all passages of 50 or more words that occur
    again, in the same document or another.

    Words are counted from 0, the end is exclusive, and passages that overlap or
    touch are one.  Null and short texts have none.  Rows that repeat an id count
    as copies of each other, and their passages are listed once; rows without an id
    share a null one.  Other columns are ignored.
    """
    keys = stored(_keys(docs, text_col).groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeated-keys")
    repeated = stored(_suffixes(docs, id_col, text_col).join(keys, "key", "left_semi"), "suffixes")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["key", "after", "before", "doc_id", "at"]
    compared = stored(repeated.repartitionByRange(partitions, *order).sortWithinPartitions(*order).mapInArrow(
        _compare, "key long, doc_id long, at long, before binary, after binary, left int, right int"), "compared")
    found = (compared.where("left is not null").select("doc_id", "at", "left", "right")
             .unionByName(_open_windows(compared)))
    spans = found.select("doc_id", (F.col("at") - F.col("left")).alias("first_word"),
                         (F.col("at") + RUN + F.col("right")).alias("end_word")).distinct()
    # Islands of overlapping spans, within a document.
    earlier = Window.partitionBy("doc_id").orderBy("first_word", "end_word")
    reach = F.max("end_word").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("new", F.when(reach >= F.col("first_word"), 0).otherwise(1))
    islands = starts.withColumn("island", F.sum("new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return (islands.groupBy("doc_id", "island").agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"))
            .drop("island"))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(read_table(spark, folder, "documents"))
