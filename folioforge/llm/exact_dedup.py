"""Exact duplicates by deterministic block naming.

Each text is cut into blocks of a fixed size.  The distinct blocks of the corpus
are sorted, and the place of a block is its name; then adjacent names are paired,
and the distinct pairs are sorted and named in the same way, until one name stands
for a whole text.  Two texts have the same final name exactly when they are equal,
and names depend on the texts alone, not on how rows are spread over tasks.

Blocks travel once.  They are sorted, and looked up by documents, by two 64-bit
hashes; the naming step checks that no two different blocks share both, and takes
other hashes if any do.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge.llm.storage import first_of_each_group, stored
from folioforge.operators.numbering import row_numbers
from folioforge.sources.tables import read_table

BLOCK_CHARS = 4096


def normalised(text: Column) -> Column:
    """Each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _blocks(text: Column, chars: int) -> Column:
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chars}}}"), F.lit(0))
    return F.when(text == "", F.array(F.lit(""))).otherwise(cut)


def _name_blocks(texts: DataFrame, chars: int) -> DataFrame:
    """``row, doc_id, text_sha256, at, name``: the named blocks of every row."""
    for attempt in count():
        keys = [F.xxhash64(F.lit(2 * attempt + i), F.col("block")).alias(k) for i, k in enumerate(("h1", "h2"))]
        blocks = stored(texts.select(F.explode(_blocks(F.col("text"), chars)).alias("block"))
                        .select(*keys, "block").distinct().select("h1", "h2"), "distinct-blocks")
        if blocks.groupBy("h1", "h2").count().where("count > 1").isEmpty():
            break
    names = row_numbers(blocks, ["h1", "h2"], out="name")
    # The row numbers are stored with the blocks, so that they stay what they are.
    rows = stored(texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
                  .select("row", "doc_id", F.sha2("text", 256).alias("text_sha256"),
                          F.posexplode(_blocks(F.col("text"), chars)).alias("at", "block"))
                  .select("row", "doc_id", "text_sha256", "at", *keys), "text-blocks")
    return rows.join(names, ["h1", "h2"]).drop("h1", "h2")


def text_identities(docs: DataFrame, id_col: str, text_col: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``row, doc_id, text_sha256, level, name``: one row per row of ``docs``.

    Texts are equal exactly if their ``(level, name)`` is.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), normalised(F.col(text_col)).alias("text"))
    named = stored(_name_blocks(texts, block_chars), "named-blocks")
    heads = named.where("at = 0").select("row", "doc_id", "text_sha256")
    longest = named.agg(F.max("at")).first()[0] or 0
    parts = named.select("row", "at", "name")
    whole = []
    level = 0
    while longest:
        # Rows with a second part go on; the name of the others is final.
        more = parts.where("at = 1").select("row")
        whole.append(parts.join(more, "row", "left_anti").select("row", F.lit(level).alias("level"), "name"))
        pairs = (parts.join(more, "row", "left_semi")
                 .groupBy("row", F.shiftright("at", 1).alias("at"))
                 .agg(F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right")))
        pairs = stored(pairs, "name-pairs")
        names = row_numbers(pairs.select("left", "right").distinct(), ["left", "right"], out="name")
        parts = stored(pairs.join(names, ["left", "right"]).select("row", "at", "name"), "named-pairs")
        longest, level = longest // 2, level + 1
    whole.append(parts.select("row", F.lit(level).alias("level"), "name"))
    ids = whole[0]
    for more in whole[1:]:
        ids = ids.unionByName(more)
    return heads.join(ids, "row")


def exact_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts that differ only in white space are equal, and null counts as empty.
    Of equal texts the row with the smallest id stays; rows without an id come
    last, and of rows that repeat the id too, one stays.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    ids = stored(text_identities(docs, id_col, text_col, block_chars), "text-identities")
    groups = ids.groupBy("level", "name").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("keep"))
    return ids.join(groups, ["level", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each text, with all its columns: the one that
    :func:`exact_duplicate_groups` keeps."""
    return first_of_each_group(docs, id_col, text_col, lambda texts: exact_duplicate_groups(texts).select(
        "doc_id", F.col("keep_id").alias("first")))


def run_exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-duplicate group of every document."""
    return exact_duplicate_groups(read_table(spark, folder, "documents"))
