"""Source divergence, hard negatives and text scores against brute-force versions, on small made-up rows."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from folioforge.llm import divergence, hard_negatives

DOCS = "doc_id long, text string, source string, lang string, term string, n long, value string"


def table(spark, rows):
    """``(text, source, lang)`` rows, with columns whose names the operators use as well."""
    return spark.createDataFrame([(i, *r, "x", 7, "y") for i, r in enumerate(rows)], DOCS)


def text_of(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


def test_divergence_matches_all_terms(spark, monkeypatch):
    monkeypatch.setattr(divergence, "TERMS_PER_TREE", 5)
    monkeypatch.setattr(divergence, "TERMS_AT_ONCE", 10)
    rng = random.Random(1)
    words = [f"{a}{b}" for a in ("Ab", "é", "漢", "zz-y") for b in "cdefgh"]
    rows = [(text_of(rng, words[rng.randrange(9):], 30), f"s{i % 4}", "en" if i % 3 else "de") for i in range(60)]
    rows += [(None, "empty", "en"), ("", None, None), ("1 2 3", "digits", None), ("once", "s1", "xx")]
    rows += [("hot " * 50, "s1", "en")] * 20  # repeated rows
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, source, lang in rows:
        found = Counter(re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
        groups[lang or "", source or ""].update(found)
        docs[lang or ""].update(found.keys())
    want = set()
    for lang, seen in docs.items():
        kept = [t for t, n in seen.items() if n >= 3]
        mine = {s: c for (x, s), c in groups.items() if x == lang}

        def shares(count):
            return {t: 1 + 10 ** 9 * (count[t] + 1) // (sum(count[t] for t in kept) + len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in mine.items()}, shares(sum(mine.values(), Counter()))
        for s, c in mine.items():
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in mine if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t) for t in kept if c[t] and p[s][t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ordered = sorted(items, key=lambda x: (x[0], x[1].encode()))[:None if part == "pair" else 4]
                want |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ordered, 1)}
    got = divergence.source_divergence(table(spark, rows), top_terms=4).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert divergence.source_divergence(table(spark, [])).count() == 0


def test_equal_subtrees_are_one_node():
    leaves, levels, roots = divergence.shared_trees(np.array([[1, 0, 1, 0], [1, 0, 1, 0], [1, 0, 0, 0]]))
    assert roots[0] == roots[1] != roots[2] and levels[0].shape[1] == 2 and levels[1].shape[1] == 2
    left, right, places = divergence.met_counts(levels, roots[0], roots[2])
    assert {(leaves[i], leaves[j]): n for i, j, n in zip(left, right, places)} == {(1, 1): 1, (0, 0): 2, (1, 0): 1}


@pytest.mark.parametrize("scale", [1.0, 1e6])  # the second gives scores beyond what floating point holds
def test_hard_negatives_match_all_scores(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 3)
    rng = np.random.default_rng(2)
    # few different numbers, so that scores tie
    rows = [(i, int(rng.integers(3)), (rng.integers(-1, 4, 3 if i % 5 else 2) / 4).tolist()) for i in range(90)]
    rows = [(i, label, [x * scale for x in v]) for i, label, v in rows]
    odd = [(90, None, [1.0]), (91, 1, None), (92, 1, [float("nan")]), (93, 1, [None, 1.0]), (94, 1, [float("inf")]), (None, 1, [1.0]),
           (95, 2, []), rows[0], rows[3]]
    vectors = spark.createDataFrame([(*r, 5) for r in rows + odd], "vec_id long, label int, embedding array<double>, score int")
    known = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows + [odd[6]]]
    want = set()
    for anchor, label, v in known:
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, other, w in known if i != anchor)
        for top, positive, _ in [s for s in scores if s[2] == label][:5]:
            fits = [s for s in scores if s[2] != label and 80 * -top <= 100 * -s[0] <= 100 * -top][:5]
            want |= {(anchor, positive, rank, i, -top, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert want and len(got) == len(want) and {tuple(r) for r in got} == want
    assert hard_negatives.hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_copies_of_anchors_do_not_pass_through_the_driver(spark):
    vectors = spark.range(300).select(F.col("id"), (F.col("id") % 3).alias("label"), F.array(F.col("id") / 300).alias("vector"))
    blocks = hard_negatives.packed(vectors, [])
    found = hard_negatives.block_winners(blocks, blocks, lambda scores, same, limits: [(0, same)], 2)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
