"""The corpus operators against brute-force versions, on small made-up texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

import corpus_pipeline
from folioforge.llm import (exact_dedup, hamming_search, mixing, pieces, quality, repeats, secrets, simhash, url_filter,
                            warc)

DOCS = "doc_id long, text string, source string, lang string, fingerprint string, row int"


def docs(spark, texts, source=lambda i: "s"):
    """Rows with the given texts, and columns whose names the operators use as well."""
    return spark.createDataFrame([(i, t, source(i), "en", "x", 0) for i, t in enumerate(texts)], DOCS)


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def by_id(df, *columns):
    return {r[0]: tuple(r[1:]) if len(columns) > 1 else r[1] for r in df.select("doc_id", *columns).collect()}


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(1)
    base = words(rng, 400).split()
    texts = [None, "", " \t", "One", "one ", words(rng, 30)]
    for _ in range(60):  # near copies, some linked only through others
        base[rng.randrange(len(base))] = "changed"
        texts.append(" ".join(base))

    def fingerprint(text):
        w = (text or "").lower().split()
        shingles = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(g for p, g in zip(prints, group) if (p ^ q).bit_count() <= 2) for q in prints]
    got = by_id(simhash.near_duplicate_groups(docs(spark, texts)), "fingerprint", "component_id")
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}
    assert simhash.near_duplicate_groups(docs(spark, [])).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rng = random.Random(7)
    a, b, c = (words(rng, 60) for _ in range(3))
    # made-up ids that repeat or are missing; upper case gives the same fingerprint
    rows = [(1, a), (1, a.upper()), (5, a + " "), (5, b), (None, b.upper()), (None, c), (None, c.upper())]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = simhash.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert Counter((r.doc_id, r.text.lower()) for r in kept.collect()) == Counter([(1, a), (5, b), (None, c)])


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_some_mask_skips_any_differing_bits(distance):
    masks, rng = simhash.covering_masks(distance), random.Random(2)
    for _ in range(2000):
        differing = sum(1 << b for b in rng.sample(range(64), distance))
        assert any(not m & differing for m in masks)


def test_exact_duplicates(spark):
    long = "é b" * 9
    texts = [long, None, long.replace(" ", "\t\n"), "", " ", "  ", long + "x", "x" + long, "aaaa", "aaaaaaaa", "aaaa"]
    table = docs(spark, texts)
    got = by_id(exact_dedup.exact_duplicate_groups(table, block_chars=4), "keep_id", "group_size", "kept")
    assert got == {0: (0, 2, True), 1: (1, 2, True), 2: (0, 2, False), 3: (1, 2, False), 4: (4, 2, True), 5: (4, 2, False),
                   6: (6, 1, True), 7: (7, 1, True), 8: (8, 2, True), 9: (9, 1, True), 10: (8, 2, False)}
    kept = exact_dedup.drop_exact_duplicates(table.union(table))
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 6, 7, 8, 9]
    assert exact_dedup.exact_duplicate_groups(docs(spark, [])).count() == 0


def test_mix_keeps_every_source_within_a_block_of_its_target(spark):
    table = docs(spark, [f"t{i}" for i in range(900)], lambda i: None if i % 90 == 0 else "hot" if i % 3 else f"s{i % 4}")
    weights = {"hot": 5.0, "s0": 2.0, "s1": 1.0, "s2": 1.0, "s3": 1.0}
    rows = mixing.mix_sources(table, weights=weights, slots=20, block_rows=1).collect()
    assert sorted(r.mix_position for r in rows) == list(range(900)) and len({r.doc_id for r in rows}) == 900
    order = [r.source for r in sorted(rows, key=lambda r: r.mix_position)]
    left, share = Counter(order), Counter(order[:order.index(None) + 1])
    first_out = min(max(i for i, s in enumerate(order) if s == name) for name in left)
    period = next(n for n in range(1, 60) if order[:n] == order[n:2 * n])
    share = Counter(order[:period])
    seen = Counter()
    for i, s in enumerate(order[:first_out // period * period], 1):
        seen[s] += 1
        assert all(abs(seen[x] - i * share[x] / period) < 1 for x in share)
    ordered = [r.doc_id for r in mixing.in_mix_order(table, rows_per_file=100, block_rows=1, slots=20, weights=weights).collect()]
    assert ordered == [r.doc_id for r in sorted(rows, key=lambda r: r.mix_position)]
    assert mixing.mix_sources(docs(spark, [])).count() == 0


def test_mix_keeps_to_the_given_weights_over_many_blocks(spark):
    table = spark.range(100_000).selectExpr("id doc_id", "if(id % 3 = 0, 'a', 'b') source")
    order = [r.source for r in mixing.mix_sources(table, weights={"a": 1, "b": 2}, block_rows=1).orderBy("mix_position").collect()]
    placed = 0
    for i, source in enumerate(order[:99_990], 1):
        placed += source == "a"
        assert abs(placed - i / 3) < 1
    assert Counter(order) == {"a": 33_334, "b": 66_666}


def test_names_of_texts_do_not_depend_on_the_partitioning(spark):
    table = docs(spark, ["abcdefgh" * (i % 5) + str(i % 7) for i in range(60)])
    names = [by_id(exact_dedup.text_identities(t, "doc_id", "text", 4), "level", "name")
             for t in (table.coalesce(1), table.repartition(7, "text"))]
    assert names[0] == names[1] and len(set(names[0].values())) == 35


def test_rows_keep_columns_with_any_name(spark):
    table = docs(spark, ["a b c d", "a b c d", None]).selectExpr("*", "1 __row", "2 doc", "3 `a.b`", "4 first")
    for drop in (exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates):
        kept = drop(table)
        assert kept.columns == table.columns
        assert sorted(kept.collect()) == sorted(table.where("doc_id <> 1").collect())


def test_secrets(spark):
    # made-up credentials
    live, copied, token = "abcdef0123456789abcdef0123", "Zz9" * 5, "Qw3rtyUiopAsdfGhjkLzxc"
    texts = [f"é password = '{live}'", f"TOKEN:{copied} secret=token:abcdefg", f"api_key={copied}", "AKIA" + "A1" * 10,
             None, "", f"see {token} here"]
    got = by_id(secrets.find_secrets(docs(spark, texts, lambda i: f"s{i}")), "n_assign", "n_access", "n_hex", "spans", "n_live", "n_copied")
    assert got[0] == (1, 0, 1, "assign:2:40,hex:14:40", 2, 0)
    assert got[1] == (1, 0, 0, "assign:0:21", 0, 1)  # the value "token" is too short, and ends the search there
    assert got[3][:3] == (0, 1, 0) and got[4] == got[5] == (0, 0, 0, "", 0, 0)
    assert got[6] == (0, 0, 0, "owned:4:26", 1, 0)
    table = secrets.find_secrets(docs(spark, [None]))
    assert table.first().base_sha256 == hashlib.sha256(b"").hexdigest()


def test_quality_on_held_out_labels(spark):
    rng = random.Random(3)
    texts = [words(rng, 80) if i % 4 else " ".join(f"{w}$$$" for w in words(rng, 80).split()) for i in range(400)] + [None, "", "ab"]
    table = docs(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    accepted = by_id(quality.resample(table, labels), "accepted")
    assert sum(accepted[i] == (i % 4 > 0) for i in range(200, 400)) >= 195 and len(accepted) == len(texts)
    assert quality.resample(table, labels, k=50).where("accepted").count() == 50
    assert quality.keep_good(table, labels.limit(0)).count() == len(texts)
    assert quality.resample(docs(spark, []), labels).count() == 0


@pytest.fixture
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_are_the_best_and_decode_exactly(spark, model, monkeypatch):
    monkeypatch.setattr(pieces, "PART_CHARS", 700)
    rng = random.Random(4)
    texts = [None, "", " ", " a  b\n\t", "漢字𠀀 é" * 50, "internationalisation" * 200, words(rng, 900), "x" * 5000]
    encoded = pieces.encode(docs(spark, texts), model)
    assert by_id(pieces.decode(encoded, model), "text") == dict(enumerate(texts))
    with open(model, "rb") as file:
        p = pieces.Pieces(file.read())
    price = {p.decoder.id_to_piece(i): s for i, s in enumerate(p.scores) if p.decoder.id_to_piece(i) in p.known}
    for i, ids in by_id(encoded, "pieces").items():
        text = "▁" + (texts[i] or "").replace(" ", "▁")
        best = [0.0]
        for end in range(1, len(text) + 1):
            best.append(max([best[s] + price[text[s:end]] for s in range(max(0, end - p.longest), end) if text[s:end] in price]
                            or [best[-1] + p.unknown]))
        assert not texts[i] or sum(p.scores[x] for x in ids) == best[-1]


def test_encoded_corpus_keeps_the_order_of_the_mix(spark, model, tmp_path):
    texts = [f"text {i}" for i in range(60)]
    texts[7] = "very long " * 7000  # encoded apart from the others
    table = docs(spark, texts, lambda i: f"s{i % 3}")
    want = [r.doc_id for r in mixing.mix_sources(table).orderBy("mix_position").collect()]
    corpus_pipeline.mix(spark, table, "").write.parquet(str(tmp_path / "mixed"))
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(str(tmp_path / "mixed")), "")
    assert encoded.columns == ["doc_id", "mix_position", "pieces"]
    assert [r.doc_id for r in encoded.orderBy("mix_position").collect()] == want
    assert by_id(encoded, "pieces") == by_id(pieces.encode(table, model), "pieces")


def test_repeated_passages_match_all_windows(spark):
    rng = random.Random(5)
    shared = words(rng, 70, 10 ** 6)
    texts = [None, "", "a", shared, shared[:len(shared) // 2]]
    texts += [f"{words(rng, rng.randrange(90), 10 ** 6)} {shared} {words(rng, rng.randrange(90), 10 ** 6)}" for _ in range(20)]
    split = [(t or "").split() for t in texts]
    # partial copies that sort nearer to a suffix than full ones
    texts += [" ".join(shared.split()[k:k + 45] + [f"end{k}"]) for k in range(0, 25, 3)]
    split = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i:i + 50]) for w in split for i in range(len(w) - 49))
    want = defaultdict(set)
    for d, w in enumerate(split):
        for i in range(len(w) - 49):
            if seen[tuple(w[i:i + 50])] > 1:
                want[d] |= set(range(i, i + 50))
    got = defaultdict(set)
    for r in repeats.repeated_passages(docs(spark, texts)).collect():
        got[r.doc_id] |= set(range(r.first_word, r.end_word))
    assert got == want


def test_search_is_exact(spark):
    rng = np.random.default_rng(6)
    vectors = [rng.standard_normal(64).tolist() for _ in range(150)]
    vectors += [vectors[0]] * 40 + [None, []]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = hamming_search.search(table, table.where("vec_id in (0, 7, 190)"), k=5).collect()
    codes = np.array([np.array(v) > 0 for v in vectors[:190]])
    for q in (0, 7):
        distance = (codes != codes[q]).sum(axis=1)
        want = np.lexsort((np.arange(190), distance))[:5].tolist()
        assert [r.neighbour_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == want
    assert {r.query_id for r in found} == {0, 7}


def test_url_rules_and_words(spark):
    urls = ["https://WWW.Example.com/en/1?x#y", "http://a.example.com/en/", "http://example.com", "x://shop.net/es/a", None, "no scheme",
            "http://b.org/a://c.net/es/", "http://notcom/x"]
    table = spark.createDataFrame([(i, u, "<p>spam farm the farm spam</p>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.judge_urls(table).collect()}
    assert got == {0: ("www.example.com", "/en/1", "www.example.com/en/"), 1: ("a.example.com", "/en/", "example.com/en/"),
                   2: ("example.com", "", None), 3: ("shop.net", "/es/a", "net/es/"), 4: ("", "", None), 5: ("", "", None),
                   6: ("b.org", "/a://c.net/es/", None), 7: ("notcom", "/x", None)}
    assert url_filter.split_words("spamfarm", {"spam": 5, "farm": 5, "far": 1}, 11) == ["spam", "farm"]


def test_archives_give_every_payload_back(spark, tmp_path):
    big = "é" * 60
    html = ["x\r\n\r\ny", None, "\r\n", "a\r", "\r\n\r\n\r\n", big, big, "WARC/1.1\r\n\r\n\r", "short", "short"]
    table = spark.createDataFrame([(i, "http://a/ b\n" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(table, str(tmp_path / "w"))
    captures = warc.assemble_captures(warc.read_archives(spark, str(tmp_path / "w"))).collect()
    got = {int(c.metadata.fields["page"]): c for c in captures}
    assert {i: c.response.payload for i, c in got.items()} == {i: None if i == 6 else (h or "").encode() for i, h in enumerate(html)}
    assert got[6].response.type == "revisit" and got[6].metadata.fields["refers-to-page"] == "5"
    assert got[6].response.payload_digest == got[5].response.payload_digest and got[6].response.payload_bytes == 120
    assert all(c.request.record_id for c in captures)
