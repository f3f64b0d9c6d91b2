"""SentencePiece encoding and decoding, also of giant texts in parallel.

A text is cut into its best-scoring sequence of vocabulary pieces, and that search
is a product of matrices: where pieces may reach over a boundary, the state there
is how far the last one reaches, and a chunk of text has a matrix with the best
score from each state at its start to each state at its end.  Matrices multiply
with (max, +), which is associative, so chunks are scored in parallel and combined;
the best states then let every chunk be traced back on its own.

The library finds the best pieces inside a chunk.  It adds scores in single
precision, so chunks are short enough for every sum to be exact.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from folioforge.llm.storage import stored
from folioforge.sources.tables import read_table

SPACE = "▁"
CHUNK_CHARS = 480
# Texts beyond this length are spread over tasks in parts of this size.
PART_CHARS = 1 << 16
# Some pieces are practically barred by a score of minus a thousand million, which
# would leave single precision no digits for the others.
LOWEST_SCORE = -32768.0
# The library's penalty for a character without a piece, below the worst score.
UNKNOWN_PENALTY = 10.0
# Characters of its neighbours that a part takes along; no piece is longer.
CONTEXT_CHARS = 256
# Pieces that a task gathers before it hands rows on, which bounds its memory.
PIECES_AT_ONCE = 1 << 20


class Pieces:
    """The vocabulary of one model file with its scores."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.decoder = SentencePieceProcessor(model_proto=model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        for p in spec.pieces:
            p.score = max(p.score, LOWEST_SCORE)
        self.known = {p.piece for p in spec.pieces if p.type == kinds.NORMAL}
        self.scores = [p.score for p in spec.pieces]
        self.unknown = min(p.score for p in spec.pieces if p.type == kinds.NORMAL) - UNKNOWN_PENALTY
        # Bytes spell a character without a piece; its first byte carries the score.
        for i, p in enumerate(spec.pieces):
            if p.type == kinds.BYTE:
                self.scores[i] = 0.0 if 0x80 <= int(p.piece[1:-1], 16) < 0xC0 else self.unknown
        self.longest = max(map(len, self.known))
        # Whether pieces can go on after the end of a word.
        self.phrases = any(SPACE in piece.lstrip(SPACE) for piece in self.known)
        spec.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
        spec.normalizer_spec.add_dummy_prefix = False
        self.best = SentencePieceProcessor(model_proto=spec.SerializeToString())

    def states(self, text: str, at: int) -> list[int]:
        """How far pieces that cover a boundary reach beyond it; 0 if one ends there."""
        if not self.phrases and text[at:at + 1] == SPACE != text[at - 1:at]:
            return [0]
        reach = {0}
        for start in range(max(0, at - self.longest + 1), at):
            for end in range(at + 1, min(len(text), start + self.longest) + 1):
                if end - at not in reach and text[start:end] in self.known:
                    reach.add(end - at)
        return sorted(reach)

    def cuts(self, text: str, start: int, stop: int) -> list[int]:
        """Chunk boundaries, at the start of a word where there is one."""
        at = [start]
        while stop - at[-1] > CHUNK_CHARS + self.longest:
            cut = at[-1] + CHUNK_CHARS
            word = text.rfind(SPACE, cut - CHUNK_CHARS // 4, cut)
            at.append(word if word > 0 else cut)
        return at + [stop] * (stop > start)

    def chunk_matrix(self, text: str, start: int, first: list[int], stop: int, last: list[int]) -> np.ndarray:
        """Best score from each state at the start of a chunk to each at its end."""
        ids = [self.best.encode(text[start + i:stop + j]) for i in first for j in last]
        return np.array([sum(self.scores[x] for x in some) for some in ids]).reshape(len(first), len(last))

    def matrix(self, text: str, start: int, first: list[int], stop: int, last: list[int]) -> np.ndarray:
        """The same for any length: the (max, +) product over its chunks."""
        cuts = self.cuts(text, start, stop)
        states = [first, *(self.states(text, c) for c in cuts[1:-1]), last]
        total = None
        for k in range(len(cuts) - 1):
            chunk = self.chunk_matrix(text, cuts[k], states[k], cuts[k + 1], states[k + 1])
            total = chunk if total is None else multiply(total, chunk)
        return total

    def encode(self, text: str, start: int, stop: int) -> list[int]:
        """Ids of the best pieces of ``text[start:stop]``."""
        cuts = self.cuts(text, start, stop)
        states = [[0], *(self.states(text, c) for c in cuts[1:-1]), [0]]
        ends = [start]
        k = 0
        while k < len(cuts) - 1:
            # Up to the next boundary that no piece covers, chunks depend on each other.
            to = next(i for i in range(k + 1, len(cuts)) if len(states[i]) == 1)
            if to > k + 1:
                steps = [self.chunk_matrix(text, cuts[i], states[i], cuts[i + 1], states[i + 1]) for i in range(k, to)]
                ends += [cuts[i] + states[i][s] for i, s in zip(range(k + 1, to), best_path(steps))]
            ends.append(cuts[to])
            k = to
        return [x for a, b in zip(ends, ends[1:]) for x in self.best.encode(text[a:b])]


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The (max, +) product of two matrices."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def best_path(matrices: list[np.ndarray]) -> list[int]:
    """The state between each two matrices on the best way through all of them."""
    score, came = matrices[0][0], []
    for m in matrices[1:]:
        ways = score[:, None] + m
        came.append(ways.argmax(axis=0))
        score = ways.max(axis=0)
    path = [int(score.argmax())]
    for step in reversed(came):
        path.append(int(step[path[-1]]))
    return path[:0:-1]


@lru_cache(maxsize=4)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def _broadcast(spark: SparkSession, model: str) -> Broadcast[bytes]:
    with open(model, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def _to_arrow(lists: Iterable[list[int] | None], most: int | None = None) -> pa.Array:
    """An array of lists, of which one at a time is held as Python numbers.

    With ``most``, it ends with the list that brings it to so many numbers.
    """
    values, ends, missing = array("i"), array("i", [0]), []
    for ids in lists:
        values.extend(ids or ())
        ends.append(len(values))
        missing.append(ids is None)
        if most is not None and len(values) >= most:
            break
    numbers = pa.Array.from_buffers(pa.int32(), len(values), [None, pa.py_buffer(values)])
    offsets = pa.Array.from_buffers(pa.int32(), len(ends), [None, pa.py_buffer(ends)])
    return pa.ListArray.from_arrays(offsets, numbers, mask=pa.array(missing, pa.bool_()))


def _from_arrow(lists: pa.Array) -> Iterable[list[int] | None]:
    """The lists of an array, one at a time."""
    return (None if x is None else x.tolist() for x in lists.to_numpy(zero_copy_only=False))


def encode(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, pieces`` of every row: the ids of the best-scoring pieces of its text.

    ``model`` is the path of a SentencePiece model file on the driver.  The best
    sequence has the largest sum of the model's scores; characters without a piece
    are spelled in bytes.  Null texts have null pieces and empty ones none.  Rows
    that repeat are all returned, and other columns are ignored.
    """
    shared = _broadcast(docs.sparkSession, model)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(shared.value)
        for batch in batches:
            one_by_one = (t.as_py() for t in batch.column(1))
            lists = (None if t is None else pieces.encode(t, 0, len(t)) for t in one_by_one)
            done = 0
            while done < batch.num_rows:
                some = _to_arrow(lists, PIECES_AT_ONCE)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(some)), some], names=["doc_id", "pieces"])
                done += len(some)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    giant = F.coalesce(F.length("text") > PART_CHARS, F.lit(False))
    spaced = F.when(F.col("text") == "", "").otherwise(F.concat(F.lit(SPACE), F.replace("text", F.lit(" "), F.lit(SPACE))))
    schema = T.StructType([rows.schema["doc_id"], T.StructField("pieces", T.ArrayType(T.IntegerType()))])
    short = rows.where(~giant).select("doc_id", spaced).mapInArrow(whole, schema)
    return short.unionByName(_encode_giants(rows.where(giant).withColumn("text", spaced), shared))


def _encode_giants(rows: DataFrame, shared: Broadcast[bytes]) -> DataFrame:
    """``doc_id, pieces`` of texts that are spread over tasks in parts."""
    @F.arrow_udf("struct<first:array<int>,last:array<int>,scores:array<double>>")
    def score(before: pa.Array, part: pa.Array, after: pa.Array) -> pa.Array:
        pieces, out = _pieces(shared.value), []
        for b, t, a in zip(before.to_pylist(), part.to_pylist(), after.to_pylist()):
            text, start, stop = b + t + a, len(b), len(b) + len(t)
            first, last = pieces.states(text, start), pieces.states(text, stop)
            scores = pieces.matrix(text, start, first, stop, last)
            out.append({"first": first, "last": last, "scores": scores.ravel().tolist()})
        return pa.array(out, pa.struct([("first", pa.list_(pa.int32())), ("last", pa.list_(pa.int32())),
                                        ("scores", pa.list_(pa.float64()))]))

    @F.arrow_udf("array<struct<at:int,enter:int,leave:int>>")
    def route(scored: pa.Array) -> pa.Array:
        out = []
        for parts in scored.to_pylist():
            matrices = [np.array(p["m"]["scores"]).reshape(len(p["m"]["first"]), -1) for p in parts]
            path = [0, *best_path(matrices), 0]
            reach = [p["m"]["first"][s] for p, s in zip(parts, path)] + [0]
            out.append([{"at": p["at"], "enter": reach[k], "leave": reach[k + 1]} for k, p in enumerate(parts)])
        return pa.array(out, pa.list_(pa.struct([("at", pa.int32()), ("enter", pa.int32()), ("leave", pa.int32())])))

    @F.arrow_udf("array<int>")
    def trace(part: pa.Array, after: pa.Array, enter: pa.Array, leave: pa.Array) -> pa.Array:
        pieces = _pieces(shared.value)
        one_by_one = ([x.as_py() for x in row] for row in zip(part, after, enter, leave))
        return _to_arrow(pieces.encode(t + a, i, len(t) + j) for t, a, i, j in one_by_one)

    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PART_CHARS}}}"), F.lit(0))
    near = F.lit(CONTEXT_CHARS)
    parts = F.transform("cut", lambda part, at: F.struct(
        at.alias("at"), part.alias("part"),
        F.when(at > 0, F.right(F.get("cut", at - 1), near)).otherwise("").alias("before"),
        F.coalesce(F.left(F.get("cut", at + 1), near), F.lit("")).alias("after")))
    parts = stored(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", cut.alias("cut"))
                   .select("row", "doc_id", F.inline(parts)).repartition("row", "at"), "text-parts")
    # One small matrix per part meets in a row, however long the text is.
    routes = (parts.select("row", F.struct("at", score("before", "part", "after").alias("m")).alias("scored"))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("scored.at", "scored.m"))).alias("scored"))
              .select("row", F.inline(route("scored"))))
    return (parts.join(routes, ["row", "at"])
            .select("row", "doc_id", F.struct("at", trace("part", "after", "enter", "leave").alias("ids")).alias("some"))
            .groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list("some")).alias("all"))
            .select("doc_id", F.flatten("all.ids").alias("pieces")))


def decode(encoded: DataFrame, model: str, pieces_col: str = "pieces") -> DataFrame:
    """``encoded`` with ``text``, what its pieces spell; null where they are null.

    Decoding an encoded text gives it back exactly, but for the sign U+2581, which
    stands for a space in the vocabulary.  A column ``text`` in the input is replaced.
    """
    shared = _broadcast(encoded.sparkSession, model)

    @F.arrow_udf("string")
    def spell(ids: pa.Array) -> pa.Array:
        decoder = _pieces(shared.value).decoder
        return pa.array((None if i is None else decoder.decode(i) for i in _from_arrow(ids)), pa.string())

    return encoded.withColumn("text", spell(pieces_col))


def run_encode_decode(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Pieces of every document, with the SHA-256 of the text that they decode to.

    ``model`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode(read_table(spark, folder, "documents"), model)
    return decode(encoded, model).select("doc_id", "pieces", F.sha2("text", 256).alias("decoded_sha256"))
