"""Allow or block urls by rules, and by the words in them where no rule applies.

Site names run words together.  A Viterbi search over unigram frequencies, counted
in the text of the pages, splits them; multinomial naive Bayes then scores the
words of host and path.  Its training rows are the urls that the rules decide.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioforge.llm.storage import stored
from folioforge.sources.tables import read_table

TOKEN_BUCKETS = 1 << 16
LONGEST_WORD = 20


@dataclass(frozen=True)
class Rule:
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""
    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"),
)


def split_words(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable words of a run of letters.

    An unknown word is the less probable the longer it is.
    """
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        ways = []
        for start in range(max(0, end - LONGEST_WORD), end):
            count = counts.get(name[start:end])
            cost = math.log(total / count) if count else math.log(10 * total) + (end - start) * math.log(10)
            ways.append((best[start][0] + cost, start))
        best.append(min(ways))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


@F.arrow_udf(T.ArrayType(T.StringType()))
def _host_words(names: pa.Array, known: pa.Array, total: pa.Array) -> pa.Array:
    """The words in all names of a host."""
    rows = zip(names.to_pylist(), known.to_pylist(), total.to_pylist())
    return pa.array([[word for name in some for word in split_words(name, {w["word"]: w["n"] for w in words}, n)]
                     for some, words, n in rows], pa.list_(pa.string()))


def parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a url; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def _ruled(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``rule, verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.text), len(r.host))):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _word_counts(pages: DataFrame, text_col: str) -> DataFrame:
    """``word, n``: lower-case words in the visible text of the pages."""
    visible = F.lower(F.regexp_replace(F.col(text_col), "<[^>]*>", " "))
    return (pages.select(F.explode(F.split(visible, "[^a-z]+")).alias("word"))
            .where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n")))


def _segmented(hosts: DataFrame, words: DataFrame) -> DataFrame:
    """``host, tokens``: hosts with the words in their names.

    The last part of a host says nothing about a site and is left out.  Only
    words that occur in a name are looked up, so no task holds the vocabulary.
    """
    names = F.regexp_extract_all(F.regexp_replace("host", r"\.?[^.]*$", ""), F.lit("[a-z]+"), F.lit(0))
    hosts = hosts.select("host", names.alias("names"))
    inside = F.flatten(F.transform("names", lambda name: F.flatten(F.transform(
        F.sequence(F.lit(1), F.length(name)), lambda start: F.transform(
            F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length(name) - start + 1)),
            lambda size: F.substring(name, start, size))))))
    known = (hosts.select("host", F.explode(F.array_distinct(inside)).alias("word")).join(words, "word")
             .groupBy("host").agg(F.collect_list(F.struct("word", "n")).alias("known")))
    total = words.agg(F.sum("n")).first()[0] or 1
    none = F.array().cast("array<struct<word:string,n:bigint>>")
    return hosts.join(known, "host", "left").select(
        "host", _host_words("names", F.coalesce("known", none), F.lit(total)).alias("tokens"))


def _buckets(kind: str, tokens: Column) -> Column:
    return F.transform(tokens, lambda t: F.pmod(F.xxhash64(F.lit(kind), t), F.lit(TOKEN_BUCKETS)).cast("int"))


def _scores(buckets: Column, ratios: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def add(rows: pa.Array) -> pa.Array:
        return pa.array((float(ratios[row].sum()) if row else 0.0 for row in rows.to_pylist()), pa.float64())

    return add(buckets)


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, id_col: str = "page_id", url_col: str = "url",
               text_col: str = "html") -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``.

    ``rule`` is the longest rule that fits, and ``verdict`` then follows it.  Other
    urls are blocked if ``score``, the log odds that their words are those of
    blocked urls, is above 0.  Without both allowed and blocked urls to learn from,
    and for urls without words, the score is 0.  A url that is null or has no
    ``://`` has an empty host and path.  ``rules`` is a list of up to some
    hundreds.  Rows that repeat are all returned, other columns are ignored.
    """
    host, path = parts(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    tokens = F.filter(F.split(F.regexp_replace(F.lower("path"), "[0-9]+", "0"), "[^\\p{L}0-9]+"), lambda t: t != "")
    urls = stored(urls.select("*", _ruled(F.col("host"), F.col("path"), rules).alias("by"),
                              _buckets("path", tokens).alias("in_path")), "urls")
    hosts = stored(_segmented(urls.select("host").distinct(), stored(_word_counts(pages, text_col), "words"))
                   .select("host", _buckets("host", F.col("tokens")).alias("in_host")), "hosts")

    # Hosts are counted before their words are joined to them, as one may have most urls.
    seen = urls.where("by is not null").withColumn("block", F.col("by.verdict") == "block")
    sites = seen.groupBy("host", "block").agg(F.count("*").alias("n")).join(hosts, "host")
    counts = (sites.select("block", F.explode("in_host").alias("bucket"), "n")
              .unionByName(seen.select("block", F.explode("in_path").alias("bucket"), F.lit(1).cast("long").alias("n")))
              .groupBy("block", "bucket").agg(F.sum("n").alias("n")).toPandas())  # two numbers a bucket at most
    classes = {row["block"]: row["n"] for row in seen.groupBy("block").agg(F.count("*").alias("n")).collect()}
    ratios, prior = np.zeros(TOKEN_BUCKETS), 0.0
    if len(classes) == 2:
        found = np.zeros((2, TOKEN_BUCKETS))
        found[counts["block"].to_numpy(int), counts["bucket"].to_numpy(int)] = counts["n"]
        known = found.sum(axis=0) > 0  # other words tell nothing
        smooth = found[:, known] + 1
        ratios[known] = np.log(smooth[1] / smooth[1].sum()) - np.log(smooth[0] / smooth[0].sum())
        prior = math.log(classes[True] / classes[False])

    sites = stored(hosts.select("host", _scores(F.col("in_host"), ratios).alias("host_score"),
                                F.size("in_host").alias("host_words")), "host-scores")
    words = F.size("in_path") + F.col("host_words") > 0
    score = F.when(words, F.col("host_score") + F.col("path_score") + prior).otherwise(0.0)
    return (urls.withColumn("path_score", _scores(F.col("in_path"), ratios)).join(sites, "host")
            .select("page_id", "host", "path", "by", score.alias("score"))
            .select("page_id", "host", "path", F.col("by.rule").alias("rule"),
                    F.coalesce("by.verdict", F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score"))


def run_judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judge_urls(read_table(spark, folder, "pages"))
