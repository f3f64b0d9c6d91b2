"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes of 64 bits are cut into ``m`` segments and indexed by each.  A code that
differs from a query in at most ``m * (r + 1) - 1`` bits differs in at most ``r``
bits in some segment, so looking up all segment values within radius ``r`` finds
it.  The radius grows until that distance covers a query's k-th neighbour.

Codes are indexed once however many rows share them, so a very common vector costs
no more than a rare one.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioforge.llm.storage import stored
from folioforge.sources.tables import read_table

BITS = 64
# Parts in which the ids of one code are ranked before they meet.
ID_PARTS = 64


def binary_code(vector: Column) -> Column:
    """64 bits: on which side of as many planes a vector lies.

    The planes are the axes for up to 64 dimensions; longer vectors are turned by
    a fixed random matrix first.  Null and empty vectors have no code, and a number
    that is null or not a number counts as 0.
    """
    @F.arrow_udf("long")
    def sides(vectors: pa.Array) -> pa.Array:
        turns: dict[int, np.ndarray] = {}
        codes = []
        for v in vectors.to_pylist():
            if not v:
                codes.append(None)
                continue
            x = np.nan_to_num(np.array(v, np.float64))
            if len(x) > BITS:
                if len(x) not in turns:
                    turns[len(x)] = np.random.default_rng(len(x)).standard_normal((len(x), BITS))
                x = x @ turns[len(x)]
            bits = np.zeros(BITS, bool)
            bits[:len(x)] = x > 0
            codes.append(int(np.packbits(bits, bitorder="little").view("<i8")[0]))
        return pa.array(codes, pa.int64())

    return sides(vector)


def segment_bounds(codes: int) -> list[int]:
    """Where a code is cut: segments have 8 to 22 bits, and no more values than there are
    codes, since looking up values that no code has costs more than sharing a few."""
    segments = min(8, max(3, math.ceil(BITS / math.log2(max(codes, 2)))))
    return [i * BITS // segments for i in range(segments + 1)]


def _segments(code: Column, bounds: list[int]) -> Column:
    return F.array(*[F.shiftrightunsigned(code, low).bitwiseAND((1 << (high - low)) - 1).cast("int")
                     for low, high in zip(bounds, bounds[1:])])


def _flips(bounds: list[int], radius: int) -> Column:
    """For each segment, all numbers with ``radius`` bits."""
    def of(width: int) -> Column:  # one text, since thousands of single literals take long to plan
        flips = (sum(1 << bit for bit in bits) for bits in combinations(range(width), radius))
        return F.split(F.lit(" ".join(map(str, flips))), " ").cast("array<int>")

    return F.array(*[of(high - low) for low, high in zip(bounds, bounds[1:])])


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))).cast("int")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query, code, distance``: for each query code the nearest codes that hold ``k`` rows.

    ``codes`` has distinct ``code`` values with their number of rows ``n``;
    ``queries`` has distinct values in ``query``.  All codes at the last distance
    needed are returned.
    """
    bounds = segment_bounds(codes.count())
    segments, width = len(bounds) - 1, max(high - low for low, high in zip(bounds, bounds[1:]))
    index = stored(codes.select("code", "n", F.posexplode(_segments(F.col("code"), bounds)).alias("segment", "value")), "code-index")
    # The limit is the distance of the k-th row found so far.
    left, found, done = queries.withColumn("limit", F.lit(BITS)), None, []
    for radius in range(width + 1):
        # All values that differ in this many bits from a segment's.
        probes = (left.withColumn("flips", _flips(bounds, radius))
                  .select("query", "limit", "flips", F.posexplode(_segments(F.col("query"), bounds)).alias("segment", "own"))
                  .select("query", "limit", "segment", "own", F.explode(F.col("flips")[F.col("segment")]).alias("flip"))
                  .select("query", "limit", "segment", F.col("own").bitwiseXOR(F.col("flip")).alias("value")))
        # Spark takes the probes for as few as the queries, and would broadcast them without the hint.
        hits = (probes.hint("merge").join(index, ["segment", "value"]).withColumn("distance", _distance("query", "code"))
                .where("distance <= limit").select("query", "code", "n", "distance").distinct())
        if found is not None:
            hits = found.join(left, "query", "left_semi").unionByName(hits).distinct()
        # Rows at each distance, and how many are at least as near.
        near = Window.partitionBy("query").orderBy("distance")
        needed = (hits.groupBy("query", "distance").agg(F.sum("n").alias("n"))
                  .withColumn("before", F.coalesce(F.sum("n").over(near.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                  .where(F.col("before") < k))
        found = stored(hits.join(needed.select("query", "distance"), ["query", "distance"], "left_semi")
                       .select("query", "code", "n", "distance"), "near-codes")
        covered = segments * (radius + 1) - 1
        kth = found.groupBy("query").agg(F.sum("n").alias("n"), F.max("distance").alias("kth"))
        states = stored(left.join(kth, "query", "left").select(
            "query", F.when(F.col("n") >= k, F.col("kth")).otherwise(BITS).alias("limit"),
            (F.coalesce((F.col("n") >= k) & (F.col("kth") <= covered), F.lit(False)) | F.lit(radius == width)).alias("ready")),
            "query-states")
        done.append(found.join(states.where("ready"), "query", "left_semi"))
        left = states.where("not ready").select("query", "limit")
        if left.isEmpty():
            break
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select("query", "code", "distance")


def search(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """``query_id, neighbour_id, distance, rank``: for each row of ``queries`` the ``k``
    rows of ``vectors`` whose codes differ in the fewest bits.

    Ties go to the smaller id.  A query that is itself in ``vectors`` finds itself
    too.  Rows without an id or a vector are neither found nor asked for; rows that
    repeat an id and a vector are one.  With fewer than ``k`` rows all are returned.
    Other columns are ignored.
    """
    def coded(df: DataFrame, label: str) -> DataFrame:
        rows = df.select(F.col(id_col).alias("id"), binary_code(F.col(vector_col)).alias("code"))
        return stored(rows.where("id is not null and code is not null").distinct(), label)

    rows, asked = coded(vectors, "codes"), coded(queries, "query-codes")
    codes = stored(rows.groupBy("code").agg(F.count("*").alias("n")), "distinct-codes")
    near = nearest_codes(codes, asked.select(F.col("code").alias("query")).distinct(), k)
    # Of each code at most k ids can be needed: ranked in parts first, as one code may have most rows.
    part = F.pmod(F.xxhash64("id"), F.lit(ID_PARTS))
    ids = rows
    for keys in (("code", "part"), ("code",)):
        ids = (ids.withColumn("part", part).withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("id")))
               .where(F.col("place") <= k).drop("place"))
    ids = stored(ids.select("id", "code"), "first-ids")
    ranked = Window.partitionBy("query").orderBy("distance", "id")
    best = (near.join(ids, "code").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k))
    return asked.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(best, "query").select(
        "query_id", F.col("id").alias("neighbour_id"), "distance", "rank")


def run_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, folder, "embeddings")
    return search(vectors, vectors.where("vec_id % 100 = 0"))
