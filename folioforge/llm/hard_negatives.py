"""Hard negatives for contrastive training, selected by disjoint score slots.

An anchor's positives are the rows of its label that score highest with it.  Each
positive asks for the best rows of other labels that score at most as much as it
does, and at least a share of that.  These windows overlap, so the upper limits cut
the scores into disjoint slots: slot ``i`` reaches from the ``i``-th positive's
score down to the next one's.  Blocks of rows keep the best few of each slot, and a
positive's answer is read off by merging its own slot with those below it.

Anchors and rows are packed into blocks of a fixed size, and every block of anchors
meets every block of rows once in each of two passes: one finds the positives, the
other fills the slots.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folioforge.llm.storage import stored

BLOCK_ROWS = 4096
# Anchors whose scores with a block are held at a time.
ANCHORS_AT_ONCE = 256
# Up to this size, sums of products in floating point are exact and leave room for a place.
EXACT = 2.0 ** 50
# A block of rows: numbers as bytes, vectors in the narrowest of these kinds or else as text.
BLOCK = {"ids": pa.binary(), "labels": pa.binary(), "limits": pa.binary(), "vectors": pa.binary(), "kind": pa.string()}
KINDS = {"<i2": 2.0 ** 15, "<i4": 2.0 ** 31, "<i8": EXACT}


def _pack(ids: np.ndarray, labels: np.ndarray, vectors: list, limits: np.ndarray) -> dict:
    """One block; vectors are filled up with zeros to the longest."""
    matrix = np.zeros((len(vectors), max(map(len, vectors))))
    for row, v in zip(matrix, vectors):
        row[:len(v)] = np.floor(256 * np.asarray(v, np.float64))
    largest = np.abs(matrix).max(initial=0)
    kind = next((k for k, most in KINDS.items() if largest < most), "text")
    data = " ".join(str(int(x)) for x in matrix.ravel()).encode() if kind == "text" else matrix.astype(kind).tobytes()
    return {"ids": ids.astype("<i8").tobytes(), "labels": labels.astype("<i8").tobytes(),
            "limits": limits.astype("<i8").tobytes(), "vectors": data, "kind": kind}


def _unpack(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ids, labels, limits = (np.frombuffer(block[k], "<i8") for k in ("ids", "labels", "limits"))
    data = (np.array([int(x) for x in block["vectors"].split()], object) if block["kind"] == "text"
            else np.frombuffer(block["vectors"], block["kind"]))
    shape = len(ids), len(data) // len(ids)
    return ids, labels, data.reshape(shape), limits.reshape(len(ids), len(limits) // len(ids))


def packed(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` (``id, label, vector`` and the numbers in ``columns``) in blocks, each with a number."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                limits = np.array([part[c].to_pylist() for c in columns], np.int64).reshape(len(columns), part.num_rows).T
                yield pa.RecordBatch.from_pylist(
                    [_pack(part["id"].to_numpy(), part["label"].to_numpy(), part["vector"].to_pylist(), limits)],
                    pa.schema(BLOCK))

    types = ", ".join(f"{name} {'string' if kind == pa.string() else 'binary'}" for name, kind in BLOCK.items())
    return stored(rows.mapInArrow(pack, types), "vector-blocks")


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    width = min(a.shape[1], b.shape[1])  # what one side lacks counts as zero
    a, b = a[:, :width], b[:, :width]
    if not width:
        return np.zeros((len(a), len(b)), np.int64)
    bound = float(abs(a).max()) * float(abs(b).max()) * width
    if bound < EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a.astype(object) @ b.T.astype(object)


def best(scores: np.ndarray, fits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores that fit, for each row; of equal
    scores the first columns."""
    columns = scores.shape[1]
    # A score and its place in one number, all of them different.
    keys = scores * columns + np.arange(columns - 1, -1, -1)
    least = keys.min(initial=0) - 1
    keys = np.where(fits, keys, least)
    if columns > k:
        keys = (np.sort if keys.dtype == object else lambda x, axis: np.partition(x, columns - k, axis))(keys, axis=1)[:, -k:]
    row, at = np.nonzero(keys > least)
    return row, (columns - 1 - keys[row, at] % columns).astype(np.int64)


Choose = Callable[[np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray]]]


def block_winners(anchors: DataFrame, rows: DataFrame, choose: Choose, k: int) -> DataFrame:
    """``anchor, slot, id, score``: for each anchor, block of rows and slot, the ``k`` best rows.

    ``choose`` gets scores, whether labels agree, and limits; it gives each slot and
    which rows fall into it.
    """
    # Rows are dealt to parts, and anchors copied to every part: a few for each task, however many blocks there are.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(1, min(rows.count(), 4 * tasks))
    dealt = rows.select(F.struct(*BLOCK).alias("rows"), F.pmod(F.xxhash64("ids"), F.lit(parts)).alias("part"))
    copies = anchors.select(F.struct(*BLOCK).alias("anchors"),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels, vectors, limits = _unpack(batch["anchors"][i].as_py())
                if np.abs(limits.astype(np.float64)).max(initial=0) >= EXACT:
                    limits = limits.astype(object)
                row_ids, row_labels, row_vectors, _ = _unpack(batch["rows"][i].as_py())
                order = np.argsort(row_ids, kind="stable")
                row_ids, row_labels, row_vectors = row_ids[order], row_labels[order], row_vectors[order]
                for start in range(0, len(ids), ANCHORS_AT_ONCE):
                    some = slice(start, start + ANCHORS_AT_ONCE)
                    scores = products(vectors[some], row_vectors)
                    same = labels[some, None] == row_labels
                    others = ids[some, None] != row_ids
                    for slot, fits in choose(scores, same, limits[some]):
                        row, column = best(scores, fits & others, k)
                        yield pa.RecordBatch.from_pydict({
                            "anchor": ids[some][row], "slot": np.full(len(row), slot, np.int32),
                            "id": row_ids[column], "score": pa.array(scores[row, column].tolist(), pa.int64())})

    # Spark takes the copies for as small as one of them, and would gather them all on the driver to send them out.
    return copies.hint("merge").join(dealt, "part").select("anchors", "rows").mapInArrow(score, "anchor long, slot int, id long, score long")


def _first(df: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of each group, highest scores first, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "embedding", positives: int = 5, negatives: int = 5,
                   low_percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows for which ``is_anchor`` holds.  Scores are inner products of
    the vectors in whole 256ths, rounded down; of equal scores the smaller id comes
    first.  A negative scores at most as much as the positive, and at least
    ``low_percent`` of that, so a positive with a negative score has none.  Windows
    with fewer negatives give all they have, empty ones no row.

    Rows without id, label or vector take no part, nor do those with a component that
    is null or not finite.  Of rows that repeat an id, the one with the smallest label
    and vector counts.  Shorter vectors end in zeros.  Scores beyond 64 bits fail.
    Other columns are ignored, and an empty table gives an empty result.
    """
    finite = F.forall(F.col(vector_col), lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(256 * x.cast("double")) < F.lit(float("inf"))), F.lit(False)))
    rows = (vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
            .groupBy(F.col(id_col).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector"),
                                is_anchor.alias("anchor"))).alias("row"))
            .select("id", "row.*"))
    rows = stored(rows, "vectors")
    asked = rows.where("anchor")
    blocks = packed(rows, [])
    found = block_winners(packed(asked, []), blocks, lambda scores, same, limits: [(0, same)], positives)
    first = stored(_first(found, ["anchor"], positives).select("anchor", "rank", "id", "score"), "positives")

    # The limits of an anchor: its positives' scores, downwards; missing ones repeat the last.
    scores = first.groupBy("anchor").agg(F.sort_array(F.collect_list("score"), asc=False).alias("scores"))
    limits = [F.coalesce(F.get("scores", F.lit(i)), F.element_at("scores", -1)).alias(f"limit{i}") for i in range(positives)]
    limited = (asked.drop("anchor").join(scores, asked["id"] == scores["anchor"])
               .select("id", "label", "vector", *limits))

    def slots(scores: np.ndarray, same: np.ndarray, limits: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for i in range(positives):
            top = limits[:, i, None]
            fits = ~same & (scores <= top) & (100 * scores >= low_percent * top)
            if i + 1 < positives:
                fits &= scores > limits[:, i + 1, None]
            yield i + 1, fits

    filled = block_winners(packed(limited, [f"limit{i}" for i in range(positives)]), blocks, slots, negatives)
    # A few rows for each slot, so an anchor's are a short list, best first.
    lists = (_first(filled, ["anchor", "slot"], negatives).groupBy("anchor")
             .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("down"), "id", "slot"))).alias("found")))
    window = F.slice(F.filter("found", lambda x: (x["slot"] >= F.col("rank"))
                              & (-100 * x["down"] >= low_percent * F.col("score"))), 1, negatives)
    return (first.join(lists, "anchor").select("anchor", "id", "score", F.posexplode(window).alias("at", "negative"))
            .select(F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), (F.col("at") + 1).alias("rank"),
                    F.col("negative.id").alias("negative_id"), F.col("score").alias("positive_score"),
                    (-F.col("negative.down")).alias("negative_score")))
