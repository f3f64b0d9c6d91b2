"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most ``max_distance`` bits.  Linked pairs are found with covering
locality-sensitive hashing: every bit position gets a non-zero code of
``max_distance + 1`` bits, and mask ``v`` keeps the positions whose code has an
odd number of bits in common with ``v``.  Any ``max_distance`` codes leave some
``v`` that is even with all of them, so for every pair within the distance at
least one mask skips all differing bits: the pair surely shares a bucket there.

Fingerprints in one bucket are not compared pair by pair.  Each names the points
halfway to its possible partners, and those that meet in a point are linked to
one of them.  At most a few dozen fingerprints can meet in a point, so a bucket
of any size costs a number of rows in proportion to its members.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from folioforge.llm.storage import first_of_each_group, stored
from folioforge.operators.graph import connected_components
from folioforge.sources.tables import read_table

BITS = 64
HASH_SEED = 42
# Shingles hashed at a time, which bounds the memory a very long text needs.
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number.

    A-Z are lower-cased and words end at ASCII white space.  Each run of
    ``shingle_words`` words is hashed, repeats included (a shorter text is one
    shingle), and a bit is set if over half the hashes have it.  Null and blank
    texts give 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start:start + SHINGLES_AT_ONCE + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit number) of every row."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t.as_py(), shingle_words) for t in texts), pa.int64())

    return docs.select(F.col(id_col).alias("doc_id"), of(F.col(text_col).cast("binary")).alias("fingerprint"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def covering_masks(max_distance: int) -> list[int]:
    """Bit masks of which, for any ``max_distance`` positions, one skips them all."""
    codes = (1 << (max_distance + 1)) - 1
    return [sum(1 << i for i in range(BITS) if (v & (1 + i % codes)).bit_count() % 2)
            for v in range(1, codes + 1)]


def links(prints: DataFrame, max_distance: int) -> DataFrame:
    """``center, fingerprint`` rows that connect all fingerprints within the distance.

    ``prints`` holds distinct values in ``fingerprint``.  The rows are a subset
    of the true links that leaves the same groups connected.
    """
    masks = covering_masks(max_distance)
    buckets = prints.select("fingerprint", F.posexplode(F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("mask", "bucket"))
    shared = buckets.groupBy("mask", "bucket").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    members = buckets.join(shared, ["mask", "bucket"], "left_semi")
    # Points between two members of a bucket: the near ones are within half the
    # distance, the far ones take the odd bit that is left.
    near, far = max_distance // 2, max_distance - max_distance // 2
    flips = []
    for m in masks:
        free = [i for i in range(BITS) if not m >> i & 1]
        flips.append(F.array(*[
            F.struct(F.lit(_signed(sum(1 << i for i in some))).alias("flip"), F.lit(n <= near).alias("near"))
            for n in range(far + 1) for some in combinations(free, n)]))
    points = (members.select("fingerprint", F.explode(F.element_at(F.array(*flips), F.col("mask") + 1)).alias("f"))
              .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("f.flip")).alias("point"), "f.near")
              .distinct())
    met = (points.groupBy("point")
           .agg(F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("center"),
                F.collect_set("fingerprint").alias("met"))
           .where((F.size("met") > 1) & F.col("center").isNotNull()))
    return met.select("center", F.explode("met").alias("fingerprint")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is written as 16 hexadecimal digits; ``component_id`` is the
    smallest id that can be reached over links, the document's own included.
    Null, empty and blank texts all have fingerprint zero and are linked like any
    others.  Rows that repeat an id are all returned; a row without an id takes
    part in the links, and gets a null component only if no linked row has an id.
    Other columns are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = stored(links(distinct.select("fingerprint"), max_distance), "links")
    linked = connected_components(found.select(F.col("fingerprint").alias("node")),
                                  found.select(F.col("center").alias("member"), F.col("fingerprint").alias("node")))
    labels = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    firsts = labels.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = labels.join(firsts, "component").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row of ``docs`` for each group, with all its columns.

    The row with the smallest id stays; rows without an id come last, and of rows
    that repeat the id too, one stays.
    """
    return first_of_each_group(docs, id_col, text_col, lambda texts: near_duplicate_groups(texts, **options).select(
        "doc_id", F.col("component_id").alias("first")))


def run_near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
