"""Secrets in texts, judged by who else in the corpus owns the same value.

Patterns find credentials by their shape.  A value that many owners and
repositories carry is an example copied from some manual; one that a single owner
has looks live.  The same count tells apart random-looking tokens that no pattern
explains: those of a single owner are reported too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folioforge.llm.storage import stored
from folioforge.sources.tables import read_table


@dataclass(frozen=True)
class Pattern:
    kind: str
    regex: str
    value: int      # the group that holds the secret
    shortest: int   # matches with a shorter value are dropped


# In the order in which findings at one place are listed.
PATTERNS = (
    Pattern("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Pattern("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Pattern("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
)
# Long tokens of mixed characters: secrets only if one owner alone has them.
UNEXPLAINED = Pattern("owned", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}", 0, 20)
MIXED = r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"


def _spans(text: Column, pattern: Pattern, rank: int) -> Column:
    """``start, rank, end, kind, value`` of each match, left to right.

    Splitting at the same pattern gives what stands between the matches, and so
    the places: code points from 0, the end exclusive.
    """
    found = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern.regex), F.lit(pattern.value))
    pieces = F.arrays_zip(F.slice(F.split(text, pattern.regex, -1), 1, F.size(found)).alias("gap"),
                          found.alias("match"), values.alias("value"))
    empty = F.lit(None).cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")
    none = F.coalesce(empty, F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>"))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(pattern.kind).alias("kind"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    placed = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    long_enough = F.filter(placed, lambda s: F.length(s["value"]) >= pattern.shortest)
    return F.when(text.rlike(pattern.regex), long_enough).otherwise(none)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span in order, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository: Column | None = None, max_owners: int = 1, max_repositories: int = 3) -> DataFrame:
    """Secrets of every row of ``docs``.

    Returns ``doc_id``; ``n_assign, n_access, n_hex``, the findings per pattern;
    ``spans``, all findings as ``kind:start:end`` joined by commas, with
    ``base_sha256``, the SHA-256 of the same list without tokens that only their
    ownership shows; ``n_live`` and ``n_copied``, the findings whose value at most
    ``max_owners`` owners in at most ``max_repositories`` repositories have, and
    the others.  ``repository`` names the repository of a row (default: its owner).

    Null counts as the empty text.  A missing owner is an owner of its own.  Rows
    that repeat are all returned.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    owner = F.coalesce(F.col(owner_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), owner.alias("owner"),
                       F.coalesce(repository, owner).alias("repository") if repository is not None
                       else owner.alias("repository"), text.alias("text"))
    rows = rows.select("*", F.concat(*[_spans(F.col("text"), p, i) for i, p in enumerate(PATTERNS)]).alias("base"),
                       _spans(F.col("text"), UNEXPLAINED, len(PATTERNS)).alias("tokens"))
    # A token that overlaps a finding is part of it.
    tokens = F.filter("tokens", lambda t: t["value"].rlike(MIXED) & ~F.exists(
        "base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    rows = rows.select("doc_id", "owner", "repository", "text", "base", tokens.alias("tokens"))
    found = F.size("base") + F.size("tokens") > 0
    # Rows with the same id and text have the same findings, so this names them.  Rows
    # without findings go by their id alone, which spreads them in the join.
    rows = stored(rows.select("doc_id", "owner", "repository", "base", "tokens",
                              F.when(found, F.sha2(F.concat_ws(":", "doc_id", "text"), 256))
                              .otherwise(F.col("doc_id").cast("string")).alias("row")), "findings")
    findings = (rows.select("row", "owner", "repository", F.explode(F.concat("base", "tokens")).alias("span"))
                .withColumn("value", F.sha2("span.value", 256)))
    # One row per value and place first, so that a value found everywhere is
    # reduced before it is shuffled.
    places = findings.select("value", "owner", "repository").distinct()
    owners = places.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    ownership = owners.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    live = ownership.select("value", ((F.col("owners") <= max_owners)
                                      & (F.col("repositories") <= max_repositories)).alias("live"))
    owned = F.col("live") & (F.col("span.kind") == UNEXPLAINED.kind)
    base = F.col("span.kind") != UNEXPLAINED.kind
    judged = (findings.select("row", "span", "value").distinct().join(live, "value").groupBy("row")
              .agg(F.count_if("live").alias("n_live"), F.count_if(~F.col("live") & base).alias("n_copied"),
                   F.collect_list(F.when(owned, F.col("span"))).alias("added")))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    none = F.array().cast(judged.schema["added"].dataType)
    return rows.join(judged, "row", "left").select(
        "doc_id", *[count(p.kind).alias(f"n_{p.kind}") for p in PATTERNS],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.concat("base", F.coalesce("added", none))).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"))


def run_find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document; a source's texts in one language are a repository."""
    return find_secrets(read_table(spark, folder, "documents"), repository=F.concat_ws("/", "source", "lang"))
