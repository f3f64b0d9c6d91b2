"""Quality classification by importance resampling.

Two generative models over hashed n-grams are fitted: one of the target (texts
labelled good) and one of the raw corpus.  The log ratio of the probabilities that
they give a text is its importance weight.  Documents are then drawn in proportion
to their weight without replacement: with Gumbel noise on the log weights, such a
draw is the top k.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge.llm.storage import stored
from folioforge.sources.tables import read_table

BUCKET_BITS = 16
# Pseudo-observations that draw the ratio of a rare n-gram towards one.
SMOOTHING = 5.0
# Weights are those of a text of this many n-grams, so that a long text is not
# judged more harshly than a short one of the same kind; texts below the second
# number are drawn towards 0.
STANDARD_NGRAMS, FEW_NGRAMS = 1000, 50
# Bytes of a text hashed at a time, which bounds the memory a very long one needs.
BYTES_AT_ONCE = 1 << 20


def ngram_buckets(text: bytes | None) -> Iterator[np.ndarray]:
    """The hash buckets of all runs of four bytes in a text, in pieces."""
    text = text or b""
    for start in range(0, len(text) - 3, BYTES_AT_ONCE):
        n = min(BYTES_AT_ONCE, len(text) - 3 - start)
        grams = np.ndarray((n,), "<u4", text, start, (1,))
        yield (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def ngram_counts(docs: DataFrame, text_col: str) -> np.ndarray:
    """How often each bucket occurs in ``docs``: one array, whatever their number."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            waiting, size = [], 0
            for text in batch.column(0):
                for buckets in ngram_buckets(text.as_py()):
                    waiting.append(buckets)
                    size += len(buckets)
                    if size >= BYTES_AT_ONCE:
                        total += np.bincount(np.concatenate(waiting), minlength=len(total))
                        waiting, size = [], 0
            if waiting:
                total += np.bincount(np.concatenate(waiting), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    rows = (docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(1 << BUCKET_BITS)
    counts[rows["bucket"].to_numpy(np.int64)] = rows["n"]
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of the target's over the raw corpus's probability, by bucket."""
    expected = raw * (target.sum() / max(raw.sum(), 1.0))
    return np.log((target + SMOOTHING) / (expected + SMOOTHING))


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """The log importance weight of a text, at a standard length; 0 for null and
    for less than four bytes."""
    def of(data: bytes | None) -> float:
        total = sum(float(ratios[b].sum()) for b in ngram_buckets(data))
        return total * STANDARD_NGRAMS / (max(0, len(data or b"") - 3) + FEW_NGRAMS)

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        return pa.array((of(t.as_py()) for t in texts), pa.float64())

    return weigh(text.cast("binary"))


def gumbel(*keys: Column) -> Column:
    """Gumbel noise that depends on the given columns only."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*keys), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def best_threshold(scores: np.ndarray, good: np.ndarray) -> float:
    """The cut that separates labelled scores with the fewest errors, midway between two."""
    order = np.argsort(scores, kind="stable")
    scores, good = scores[order], good[order]
    # Errors with everything from place i on accepted.
    errors = np.concatenate([[0], np.cumsum(good)]) + np.concatenate([np.cumsum((1 - good)[::-1])[::-1], [0]])
    apart = np.concatenate([[True], scores[1:] > scores[:-1], [True]])
    errors = np.where(apart, errors, len(scores) + 1)
    best = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([[-np.inf], (scores[1:] + scores[:-1]) / 2, [np.inf]])
    # Of equally good cuts, the one in the widest gap.
    gaps = np.concatenate([[np.inf], np.diff(scores), [np.inf]])
    return float(edges[best[np.argmax(gaps[best])]])


def kth_largest(df: DataFrame, col: str, k: int) -> float:
    """The ``k``-th largest value of a column without nulls, found by ever finer histograms."""
    low, high = df.agg(F.min(col), F.max(col)).first()
    while low < high:
        place = F.floor((F.col(col) - F.lit(low)) / F.lit((high - low) / 4096))
        bins = (df.where(F.col(col).between(low, high)).groupBy(place.alias("bin"))
                .agg(F.count("*").alias("n"), F.min(col).alias("low"), F.max(col).alias("high"))
                .orderBy(F.desc("bin")).collect())  # some 4,000 rows
        for b in bins:
            if k <= b["n"]:
                break
            k -= b["n"]
        if len(bins) == 1:  # neighbouring numbers that no bin can part
            return low
        low, high = b["low"], b["high"]
    return low


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        max_labelled: int = 20_000) -> tuple[np.ndarray, float]:
    """The log ratios, and the log weight that tells good labelled texts from bad ones.

    The target model and the cut are fitted on at most ``max_labelled`` labels,
    chosen by a hash of their id; the raw model counts every document.  Half the
    chosen labels give the target, the other half the cut, so that no text is
    judged by a model that has seen it.  Without both good and bad labels the cut
    is minus infinity.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = stored(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled), "labelled")
    seen = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
                  .join(F.broadcast(sample), "doc_id"), "labelled-texts")
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))
    ratios = log_ratios(ngram_counts(seen.where((half == 0) & (F.col("quality") == 1)), "text"),
                        ngram_counts(docs, text_col))
    judged = seen.where(half == 1).select("quality", log_weight(F.col("text"), ratios).alias("w")).toPandas()
    if judged["quality"].nunique() < 2:
        return ratios, float("-inf")
    return ratios, best_threshold(judged["w"].to_numpy(float), judged["quality"].to_numpy(float))


def resample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             k: int | None = None, max_labelled: int = 20_000) -> DataFrame:
    """``docs`` with ``log_weight`` and ``accepted``, true for the ``k`` rows drawn.

    By default ``k`` is the number of documents whose weight is on the good side of
    the labelled ones.  Rows that tie with the last one drawn are drawn too, so
    repeated rows share their fate.  Null and very short texts weigh as much as in
    the raw corpus (0).  If labels or documents give no target, all rows are
    accepted.  Columns ``log_weight`` and ``accepted`` in the input are replaced.
    """
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in ("log_weight", "accepted")]
    ratios, cut = fit(docs, labels, id_col, text_col, max_labelled)
    weighed = docs.select(*kept, log_weight(F.col(text_col), ratios).alias("log_weight"))
    drawn = F.col("log_weight") + gumbel(F.col(id_col))
    scores = stored(weighed.select("log_weight", drawn.alias("drawn")), "weights")
    if k is None:
        k = scores.where(F.col("log_weight") >= F.lit(cut)).count()
    last = kth_largest(scores, "drawn", k) if 0 < k <= scores.count() else (float("inf") if k <= 0 else float("-inf"))
    return weighed.withColumn("accepted", drawn >= F.lit(last))


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that resampling accepts, with their own columns."""
    return resample(docs, labels, **options).where("accepted").select(*[f"`{c}`" for c in docs.columns])


def run_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document, and whether it is accepted."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return resample(docs, labels).select("doc_id", "log_weight", "accepted")
