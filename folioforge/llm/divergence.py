"""How far sources differ in the words they use, priced on shared segment trees.

For each language, every source has a tree over the language's terms whose leaves are
the source's counts.  Subtrees with equal counts are one node, whatever source or
stretch of terms they belong to.  Two sources are compared by walking their trees
together: each pair of nodes is opened once, with the number of places where the two
meet, and a price is worked out once for each pair of counts.

Terms are dealt to trees of a bounded size, so one task holds one stretch of terms of
all sources; the prices of a pair of sources are added up over the stretches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioforge.llm.storage import stored
from folioforge.llm.texts import stretches
from folioforge.sources.tables import read_table

SCALE = 1_000_000_000
# Terms of a language for each tree, on average.
TERMS_PER_TREE = 4096
# Distinct terms that a task holds.
TERMS_AT_ONCE = 500_000
# A-Z become lower case; other ASCII characters that are no letters end a term.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
BREAKS = bytes(b for b in range(256) if LETTERS[b] == 32)


def terms_of(text: bytes) -> Counter:
    """How often each term occurs in a text."""
    found: Counter = Counter()
    for part in stretches(text, BREAKS):
        found.update(part.translate(LETTERS).split())
    return found


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents of each term in a group.

    ``docs`` has ``lang, source, text``.  A row with a null term stands for each group.
    """
    columns = {"lang": pa.string(), "source": pa.string(), "term": pa.string(), "n": pa.int64(), "docs": pa.int64()}

    def rows(held: dict[tuple, tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, seen) in held.items():
            terms = [None, *(t.decode() for t in n)]
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang] * len(terms), "source": [source] * len(terms), "term": terms,
                 "n": [0, *n.values()], "docs": [0, *map(seen.__getitem__, n)]}, pa.schema(columns))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            for lang, source, text in zip(*(batch[c] for c in ("lang", "source", "text"))):
                n, seen = held.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                before, found = len(n), terms_of(text.as_py())
                n.update(found)
                seen.update(found.keys())
                size += len(n) - before
                if size > TERMS_AT_ONCE:
                    yield from rows(held)
                    held, size = {}, 0
        yield from rows(held)

    return (docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        count, "lang string, source string, term string, n long, docs long")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def shared_trees(counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Segment trees over the rows of ``counts`` in which equal subtrees are one node.

    Gives the distinct counts (the leaves), the nodes of each level upwards as pairs
    of nodes of the level below, and the root of each row.
    """
    width = 1 << max(0, counts.shape[1] - 1).bit_length()
    leaves, nodes = np.unique(np.pad(counts, ((0, 0), (0, width - counts.shape[1])), constant_values=-1),
                              return_inverse=True)
    nodes, levels = nodes.reshape(len(counts), width), []
    while nodes.shape[1] > 1:
        most = int(nodes.max()) + 1
        pairs, ids = np.unique(nodes[:, 0::2] * most + nodes[:, 1::2], return_inverse=True)
        levels.append(np.stack([pairs // most, pairs % most]))
        nodes = ids.reshape(len(counts), -1)
    return leaves, levels, nodes[:, 0]


def met_counts(levels: list[np.ndarray], a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of leaves that stand at the same place of two trees, each once with its
    number of places."""
    left, right, places = np.array([a]), np.array([b]), np.array([1])
    for level in reversed(levels):
        left, right = level[:, left].ravel(), level[:, right].ravel()
        most = int(right.max()) + 1
        pairs, which = np.unique(left * most + right, return_inverse=True)
        places = np.bincount(which, np.tile(places, 2)).astype(np.int64)
        left, right = pairs // most, pairs % most
    return left, right, places


def scaled(count: int, total: int, terms: int) -> int:
    """The smoothed share of a term, in billionths and one more."""
    return 1 + SCALE * (count + 1) // (total + terms)


def tree_prices(table: pa.Table) -> pa.Table:
    """``lang, source, item, value``: what one stretch of terms adds to each ordered pair of sources.

    ``table`` has a row with a null term, the group's ``total`` and the language's number of
    ``terms`` for each source, and the counts above zero.
    """
    terms = table["term"].combine_chunks().dictionary_encode()
    groups = [(s, t, v) for s, t, v, term in zip(*(table[c].to_pylist() for c in ("source", "total", "terms", "term")))
              if term is None]
    at = {s: i for i, (s, _, _) in enumerate(groups)}
    places = terms.indices.to_numpy(zero_copy_only=False)
    rows = np.array([at[s] for s in table["source"].to_pylist()])
    some = np.array(terms.is_valid())
    counts = np.zeros((len(groups), len(terms.dictionary)), np.int64)
    counts[rows[some], places[some].astype(np.int64)] = table["n"].to_numpy()[some]
    # Neighbours with similar counts let more subtrees be equal.
    leaves, levels, roots = shared_trees(counts[:, np.lexsort(counts)])
    # A share once for each group and count; the filling behind the last term has none.
    shares = [[scaled(n, total, v) if n >= 0 else 0 for n in leaves.tolist()] for _, total, v in groups]
    found: dict[str, list] = {"source": [], "item": [], "value": []}
    for a in range(len(groups)):
        for b in range(a + 1, len(groups)):
            values = [0, 0]
            for i, j, n in zip(*(x.tolist() for x in met_counts(levels, roots[a], roots[b]))):
                p, q = shares[a][i], shares[b][j]
                if q:
                    square = (p - q) * (p - q)
                    values[0] += n * (square // q)
                    values[1] += n * (square // p)
            for (x, y), value in zip(((a, b), (b, a)), values):
                found["source"].append(groups[x][0])
                found["item"].append(groups[y][0])
                found["value"].append(value)
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])
    return pa.table({"lang": [table["lang"][0].as_py()] * len(found["value"]), **found}, schema)


def _share(n: Column, total: Column, terms: Column) -> Column:
    wide = (n.cast("decimal(19,0)") + 1) * F.lit(SCALE).cast("decimal(10,0)")
    return F.call_function("div", wide, (total + terms).cast("decimal(20,0)")) + 1


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200, lang_col: str = "lang",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets the sources of a language apart.

    Terms are runs of letters (A-Z in lower case) and characters beyond ASCII; a
    language keeps those in at least ``min_docs`` of its documents.  With ``p`` the
    smoothed share of a term in a source and ``q`` in what it is compared with, both
    in billionths, a term adds ``(p - q)^2 / q``, rounded down.  Part ``pair`` sums this
    over all terms for every other source of the language; part ``term`` lists the
    ``top_terms`` terms that the source uses more than its language does.

    Null text, language and source count as empty; a group without terms still has its
    pairs, and a language without any gives the value 0.  Repeated rows count each time,
    ties rank by the item's bytes, other columns are ignored, and an empty table gives an
    empty result.  All arithmetic is exact.
    """
    text = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = stored(term_counts(text), "term-counts")
    kept = stored(counts.where("term is not null").groupBy("lang", "term")
                  .agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
                  .drop("docs"), "kept-terms")
    known = stored(counts.drop("docs").join(kept, ["lang", "term"]), "kept-counts")
    langs = (counts.select("lang").distinct()
             .join(kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total")), "lang", "left")
             .na.fill(0))
    totals = known.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    # One row for each language and source.
    groups = stored(counts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").na.fill(0)
                    .join(langs, "lang"), "term-groups")

    trees = F.floor(F.col("terms") / TERMS_PER_TREE) + 1
    dealt = (known.join(langs.select("lang", trees.alias("trees")), "lang")
             .select("lang", F.pmod(F.xxhash64("term"), F.col("trees")).alias("tree"), "source", "term", "n",
                     F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("terms")))
    heads = groups.where("terms > 0").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("long"), trees - 1)).alias("tree"), "source",
        F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"), "total", "terms")
    prices = (dealt.unionByName(heads).groupBy("lang", "tree")
              .applyInArrow(tree_prices, "lang string, source string, item string, value long")
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    others = groups.select("lang", F.col("source").alias("item"))
    empty = (groups.where("terms = 0").select("lang", "source").join(others, "lang").where("source <> item")
             .select("lang", "source", "item", F.lit(0).cast("long").alias("value")))
    order = [F.desc("value"), F.col("item").cast("binary")]
    pairs = prices.unionByName(empty).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))

    p = _share(F.col("n"), F.col("total"), F.col("terms"))
    q = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    words = (known.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
             .where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value"))
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))
             .where(F.col("rank") <= top_terms))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).select(*columns)
            .unionByName(words.withColumn("part", F.lit("term")).select(*columns)))


def run_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return source_divergence(read_table(spark, folder, "documents"))
