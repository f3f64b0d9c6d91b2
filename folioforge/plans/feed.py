"""Token feed jobs: listings, symbol lookups, run reports, token tables, export.

The jobs keep to the shape that holds when one run carries a large share of
all pages: explode items once, group by a key with map-side combining, and
number lines with running sums over one row per page instead of a window
over a whole run; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from folioforge.functions.columns import clean_key, upper_key
from folioforge.operators.numbering import exclusive_running_sum
from folioforge.session import fresh_folder
from folioforge.sources import delimited
from folioforge.sources.asset_pages import (DEFAULT_SYMBOLS, explode_items, listing_key,
                                             ok_items, page_failed, scan_items, usable_pages,
                                             with_stop_page)
from folioforge.sources.tables import read_tables

ITEM_COLUMNS = ["run_id", "page", "position", "id", "symbol", "slug"]


def has_symbol():
    return F.col("symbol").isNotNull() & (F.col("symbol") != "")


def scan_asset_pages(pages: DataFrame) -> DataFrame:
    return scan_items(pages).select(*ITEM_COLUMNS)


SCAN_ASSET_PAGES_SQL = """
WITH p AS (SELECT *, min(CASE WHEN status <> 'OK' OR data IS NULL OR len(data) = 0 THEN page END)
                     OVER (PARTITION BY run_id) AS stop FROM asset_pages),
u AS (SELECT * FROM p WHERE stop IS NULL OR page < stop),
i AS (SELECT run_id, page, unnest(range(1, len(data) + 1)) AS position, unnest(data) AS it FROM u)
SELECT run_id, page, CAST(position AS INTEGER) AS position, it.id, it.symbol, it.slug FROM i
"""


def listed_assets(pages: DataFrame) -> DataFrame:
    """Usable-page items that have a symbol (a symbol of spaces counts)."""
    return scan_items(pages).where(has_symbol()).select(*ITEM_COLUMNS)


LISTED_ASSETS_SQL = (SCAN_ASSET_PAGES_SQL.rstrip()
                     + " WHERE it.symbol IS NOT NULL AND it.symbol <> ''\n")


def preferred_assets(pages: DataFrame, symbols: Sequence[str] = DEFAULT_SYMBOLS) -> DataFrame:
    """Items of 'OK' pages whose raw symbol is exactly one of ``symbols``."""
    return ok_items(pages).where(F.col("symbol").isin(list(symbols))).select(*ITEM_COLUMNS)


PREFERRED_ASSETS_SQL = """
WITH i AS (SELECT run_id, page, unnest(range(1, len(data) + 1)) AS position, unnest(data) AS it
           FROM asset_pages WHERE status = 'OK')
SELECT run_id, page, CAST(position AS INTEGER) AS position, it.id, it.symbol, it.slug FROM i
WHERE it.symbol IN ('BTC', 'ETH', 'TRX', 'ADA', 'DOGE', 'XLM', 'LTC', 'BCH', 'DASH', 'DOT', 'XMR', 'NEO')
"""


def symbol_lookup(pages: DataFrame) -> DataFrame:
    """One token id per exact symbol: the clean id of its last listing."""
    items = ok_items(pages).where("symbol is not null")
    return items.groupBy("symbol").agg(
        F.max_by(clean_key("id"), listing_key()).alias("token_id"),
        F.count(F.lit(1)).alias("listings"))


SYMBOL_LOOKUP_SQL = r"""
WITH i AS (SELECT run_date, run_id, page, unnest(range(1, len(data) + 1)) AS position,
                  unnest(data) AS it FROM asset_pages WHERE status = 'OK')
SELECT it.symbol AS symbol,
       arg_max_null(regexp_replace(regexp_replace(it.id, '[\r\n]', '', 'g'), '^\s+|\s+$', '', 'g'),
                    (run_date, run_id, page, position)) AS token_id,
       count(*) AS listings
FROM i WHERE it.symbol IS NOT NULL GROUP BY it.symbol
"""


def feed_run_report(pages: DataFrame) -> DataFrame:
    """Per run: pages, stop page, and items kept, without symbol, or after the stop.

    Items are counted from the arrays directly (``size`` and ``filter``),
    without exploding them.
    """
    p = with_stop_page(pages)
    n_items = F.when(F.col("data").isNull(), 0).otherwise(F.size("data"))
    n_sym = F.coalesce(F.size(F.filter("data", lambda x: x["symbol"].isNotNull() & (x["symbol"] != ""))),
                       F.lit(0))
    before = F.col("stop_page").isNull() | (F.col("page") < F.col("stop_page"))
    after = F.col("stop_page").isNotNull() & (F.col("page") > F.col("stop_page"))
    return p.groupBy("run_id").agg(
        F.min("run_date").alias("run_date"),
        F.count(F.lit(1)).alias("pages"),
        F.min("stop_page").alias("stop_page"),
        F.sum(F.when(before, n_sym).otherwise(0)).cast("long").alias("assets_kept"),
        F.sum(F.when(before, n_items - n_sym).otherwise(0)).cast("long").alias("assets_no_symbol"),
        F.sum(F.when(after, n_items).otherwise(0)).cast("long").alias("assets_after_stop"))


FEED_RUN_REPORT_SQL = """
WITH p AS (SELECT *, min(CASE WHEN status <> 'OK' OR data IS NULL OR len(data) = 0 THEN page END)
                     OVER (PARTITION BY run_id) AS stop,
                  coalesce(len(data), 0) AS n,
                  coalesce(len(list_filter(data, lambda x: x.symbol IS NOT NULL AND x.symbol <> '')), 0) AS ns
           FROM asset_pages)
SELECT run_id, min(run_date) AS run_date, count(*) AS pages, min(stop) AS stop_page,
       CAST(sum(CASE WHEN stop IS NULL OR page < stop THEN ns ELSE 0 END) AS BIGINT) AS assets_kept,
       CAST(sum(CASE WHEN stop IS NULL OR page < stop THEN n - ns ELSE 0 END) AS BIGINT) AS assets_no_symbol,
       CAST(sum(CASE WHEN stop IS NOT NULL AND page > stop THEN n ELSE 0 END) AS BIGINT) AS assets_after_stop
FROM p GROUP BY run_id
"""


def clean_keys(pages: DataFrame) -> DataFrame:
    """Distinct raw ids of all items with their clean form."""
    ids = explode_items(pages).select(F.col("id").alias("raw_id")).where("raw_id is not null").distinct()
    return ids.select("raw_id", clean_key("raw_id").alias("clean_id")).withColumn(
        "changed", F.col("clean_id") != F.col("raw_id"))


CLEAN_KEYS_SQL = r"""
WITH i AS (SELECT DISTINCT unnest(data).id AS raw_id FROM asset_pages)
SELECT raw_id, c AS clean_id, c <> raw_id AS changed FROM (
  SELECT raw_id, regexp_replace(regexp_replace(raw_id, '[\r\n]', '', 'g'), '^\s+|\s+$', '', 'g') AS c
  FROM i WHERE raw_id IS NOT NULL)
"""


def symbol_conflicts(pages: DataFrame) -> DataFrame:
    """Symbols (ignoring case and outer spaces) held by several token ids."""
    items = (ok_items(pages).where("symbol is not null")
             .select(upper_key("symbol").alias("symbol_key"), clean_key("id").alias("token_id"), "symbol")
             .where("symbol_key is not null"))
    return (items.groupBy("symbol_key").agg(
        F.countDistinct("token_id").alias("id_count"),
        F.array_sort(F.collect_set("token_id")).alias("token_ids"),
        F.array_sort(F.collect_set("symbol")).alias("spellings"))
        .where(F.col("id_count") >= 2))


def token_listings(pages: DataFrame) -> DataFrame:
    """Usable-page items keyed by clean token id, in feed order columns."""
    return (scan_items(pages).withColumn("token_id", clean_key("id"))
            .where("token_id is not null"))


TOKEN_COLUMNS = ["token_id", "symbol", "slug", "first_seen", "last_seen", "runs_listed"]


def token_latest(pages: DataFrame) -> DataFrame:
    """Latest-wins token table, with a hidden ``last_key`` (the feed position of
    the winning listing) that later merges compare against."""
    return latest_of(token_listings(pages))


def latest_of(listings: DataFrame) -> DataFrame:
    """The token table of the given listings."""
    return listings.groupBy("token_id").agg(
        F.max_by(F.struct("symbol", "slug"), listing_key()).alias("v"),
        F.max(listing_key()).alias("last_key"),
        F.min("run_date").alias("first_seen"), F.max("run_date").alias("last_seen"),
        F.countDistinct("run_id").alias("runs_listed")).select(
        "token_id", "v.symbol", "v.slug", "first_seen", "last_seen", "runs_listed", "last_key")


def merge_token_latest(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert a token table built from runs not yet merged into a stored one.

    Matched ids take the values of whichever listing is later in feed order
    and widen their seen-range; new ids are inserted.  Because the two sides
    cover disjoint runs, their run counts add up.
    """
    both = stored.unionByName(incoming)
    return (both.groupBy("token_id").agg(
        F.max_by(F.struct("symbol", "slug"), "last_key").alias("v"),
        F.max("last_key").alias("last_key"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("runs_listed").cast("long").alias("runs_listed"))
        .select("token_id", "v.symbol", "v.slug", "first_seen", "last_seen", "runs_listed", "last_key"))


def upsert_runs(spark: SparkSession, pages: DataFrame, table: str) -> str:
    """Merge feed runs into the stored latest-wins token table at ``table``.

    Runs already recorded in the newest version are skipped, so merging a run
    twice changes nothing.  Each merge writes a new version folder and never
    overwrites a folder it reads from; the newest version is the table.
    Returns the folder of the new version.
    """
    versions = _versions(spark, f"{table}/tokens")
    last = f"{table}/tokens/v={versions[-1]}" if versions else None
    pages, runs = _unmerged(spark, pages, last)
    incoming = token_latest(pages)
    merged = merge_token_latest(read_version(spark, last), incoming) if last else incoming
    return _write_version(merged, runs, f"{table}/tokens/v={(versions[-1] + 1) if versions else 0}")


def _unmerged(spark: SparkSession, pages: DataFrame, last: str | None) -> tuple[DataFrame, DataFrame]:
    """Pages of runs that the version at ``last`` lacks, and all runs with them."""
    runs = pages.select("run_id").distinct()
    if last is None:
        return pages, runs
    done = spark.read.parquet(last).where("merged_run is not null").select(F.col("merged_run").alias("run_id"))
    return pages.join(done, "run_id", "left_anti"), runs.union(done).distinct()


def _write_version(tokens: DataFrame, runs: DataFrame, target: str) -> str:
    """Write a version and the runs merged into it in one job, so that a stop leaves
    both or neither; files that a stopped job left uncommitted are not read."""
    marks = runs.select(F.col("run_id").alias("merged_run"))
    tokens.unionByName(marks, allowMissingColumns=True).write.mode("append").parquet(target)
    return target


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The tokens of a version, without its list of runs."""
    return spark.read.parquet(path).where("merged_run is null").drop("merged_run")


def _versions(spark: SparkSession, table: str) -> list[int]:
    try:
        found = spark.read.parquet(table).select("v").distinct().collect()
    except AnalysisException:
        return []
    return sorted(r.v for r in found)


def token_history(pages: DataFrame) -> DataFrame:
    """Versioned (SCD type 2) token history across runs.

    Per token and run the last listing counts; a new version starts whenever
    (symbol, slug) differs from the token's previous listed run.  The window
    is per token, so its groups hold one row per run listing it.
    """
    return history_of(token_listings(pages))


def history_of(listings: DataFrame) -> DataFrame:
    """The versioned history of the given listings."""
    per_run = listings.groupBy("token_id", "run_id", "run_date").agg(
        F.max_by(F.struct("symbol", "slug"), F.struct("page", "position")).alias("v"))
    w = Window.partitionBy("token_id").orderBy("run_date", "run_id")
    prev = F.lag("v").over(w)
    flagged = per_run.withColumn("new", prev.isNull() | ~F.col("v").eqNullSafe(prev))
    versioned = flagged.withColumn("version", F.sum(F.col("new").cast("int")).over(w))
    starts = versioned.where("new").select(
        "token_id", F.col("version").cast("int"), "v.symbol", "v.slug",
        F.col("run_date").alias("valid_from"), F.col("run_id").alias("from_run"))
    nxt = Window.partitionBy("token_id").orderBy("version")
    return starts.withColumn("valid_to", F.lead("valid_from").over(nxt))


def merge_token_history(history: DataFrame, pages: DataFrame) -> DataFrame:
    """Merge newer feed runs into a stored history: close the current version
    of a changed token and add the new one; unchanged tokens stay as they are.

    Runs up to the one that began a token's current version, by date and then
    run id (``from_run``), change nothing for it,
    so re-merging a run that is already in the history is a no-op.
    """
    fresh = token_history(pages)
    current = history.where("valid_to is null")
    start = F.struct("valid_from", "from_run")
    first_new = (fresh.join(current.select("token_id", start.alias("cur_from")), "token_id", "left")
                 .where(F.col("cur_from").isNull() | (start > F.col("cur_from"))))
    w = Window.partitionBy("token_id").orderBy("version")
    cand = (first_new.join(current.select("token_id", F.col("symbol").alias("cs"),
                                          F.col("slug").alias("cg"), F.col("version").alias("cv")),
                           "token_id", "left")
            .withColumn("rn", F.row_number().over(w)))
    same_as_current = (F.col("rn") == 1) & F.col("cv").isNotNull() & \
        F.col("symbol").eqNullSafe(F.col("cs")) & F.col("slug").eqNullSafe(F.col("cg"))
    added = (cand.where(~same_as_current)
             .withColumn("k", F.row_number().over(w))
             .select("token_id", (F.coalesce("cv", F.lit(0)) + F.col("k")).cast("int").alias("version"),
                     "symbol", "slug", "valid_from", "from_run"))
    all_rows = history.select("token_id", "version", "symbol", "slug", "valid_from", "from_run").unionByName(added)
    nxt = Window.partitionBy("token_id").orderBy("version")
    return all_rows.withColumn("valid_to", F.lead("valid_from").over(nxt))


def merge_history_runs(spark: SparkSession, pages: DataFrame, table: str) -> str:
    """Merge feed runs into the stored token history at ``table``.

    Runs already recorded in the newest version are skipped; the rest close
    the current version of each changed token and add the new one
    (:func:`merge_token_history`).  Each merge writes a new version folder
    and never overwrites a folder it reads from; the newest version is the
    table.  Returns the folder of the new version.
    """
    versions = _versions(spark, f"{table}/history")
    last = f"{table}/history/v={versions[-1]}" if versions else None
    pages, runs = _unmerged(spark, pages, last)
    history = merge_token_history(read_version(spark, last), pages) if last else token_history(pages)
    return _write_version(history, runs, f"{table}/history/v={(versions[-1] + 1) if versions else 0}")


def export_lines(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines to write per run, items that cannot be written unquoted).

    Lines are numbered 1.. per run in page then position order, over the
    writable items only.  Each page's writable items are filtered inside its
    array, so a line number is the count of writable items on the run's
    earlier pages (a distributed running sum over one row per page) plus the
    item's place among its page's writable items.  No task ever holds a
    whole run.
    """
    tagged = F.transform("data", lambda x, i: F.struct(
        (i + 1).cast("int").alias("position"), x["id"].alias("id"), x["symbol"].alias("symbol"),
        x["slug"].alias("slug")))

    def listed(x: Column) -> Column:
        return x["symbol"].isNotNull() & (x["symbol"] != "")

    def unquotable(x: Column) -> Column:
        return (F.coalesce(x["id"].rlike("[|\r\n]"), F.lit(False))
                | F.coalesce(x["symbol"].rlike("[|\r\n]"), F.lit(False))
                | F.coalesce(x["slug"].rlike("[|\r\n]"), F.lit(False)))

    per_page = usable_pages(pages).select(
        "run_id", "run_date", "page", tagged.alias("__items")).select(
        "run_id", "run_date", "page",
        F.filter("__items", lambda x: listed(x) & ~unquotable(x)).alias("__ok"),
        F.filter("__items", lambda x: listed(x) & unquotable(x)).alias("__bad"))
    counts = per_page.select("run_id", "page", F.size("__ok").cast("long").alias("__n"))
    offsets = (exclusive_running_sum(counts, "__n", order=["page"], groups=["run_id"], out="__lines_before")
               .select(F.col("run_id").alias("__orun"), F.col("page").alias("__opage"), "__lines_before"))
    placed = per_page.join(offsets, per_page["run_id"].eqNullSafe(offsets["__orun"])
                           & (per_page["page"] == offsets["__opage"]), "left")
    item_cols = [F.col("__it.position").alias("position"), F.col("__it.id").alias("id"),
                 F.col("__it.symbol").alias("symbol"), F.col("__it.slug").alias("slug")]
    lines = placed.select("run_id", "run_date", "page", "__lines_before",
                          F.posexplode("__ok").alias("__i", "__it")).select(
        "run_id", "run_date", "page", *item_cols,
        (F.col("__lines_before") + F.col("__i") + 1).cast("long").alias("line_no"))
    bad = per_page.select("run_id", "run_date", "page", F.explode("__bad").alias("__it")).select(
        "run_id", "run_date", "page", *item_cols)
    return lines, bad


def export_assets(spark: SparkSession, pages: DataFrame, out: str) -> DataFrame:
    """Write one unheaded ``assets_<run_date>_<run_id>.csv`` file per run under
    ``out``, plus ``unwritable`` and ``report`` tables.  Returns the report:
    per run, the stop page and the number of rows written."""
    lines, unwritable = export_lines(pages)
    lines = lines.persist()
    text = lines.select(
        F.concat(F.lit("assets_"), F.date_format("run_date", "yyyy-MM-dd"), F.lit("_"),
                 F.col("run_id").cast("string"), F.lit(".csv")).alias("file_name"),
        "line_no", delimited.join_fields("id", "symbol", "slug").alias("line"))
    delimited.write_named_files(spark, text, f"{out}/files")
    lines.select("run_id", "line_no", "id", "symbol", "slug").write.parquet(f"{out}/written")
    unwritable.write.parquet(f"{out}/unwritable")
    report = (with_stop_page(pages).groupBy("run_id").agg(F.min("stop_page").alias("stop_page"))
              .join(lines.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_written")), "run_id", "left")
              .select("run_id", "stop_page", F.coalesce("rows_written", F.lit(0)).alias("rows_written")))
    report.write.parquet(f"{out}/report")
    lines.unpersist()
    return spark.read.parquet(f"{out}/report")


# -- jobs over a data folder ------------------------------------------------

def _pages(spark, root):
    return read_tables(spark, root, "asset_pages")[0]


def run_scan_asset_pages(spark: SparkSession, root: str) -> DataFrame:
    return scan_asset_pages(_pages(spark, root))


def run_listed_assets(spark: SparkSession, root: str) -> DataFrame:
    return listed_assets(_pages(spark, root))


def run_preferred_assets(spark: SparkSession, root: str) -> DataFrame:
    return preferred_assets(_pages(spark, root))


def run_symbol_lookup(spark: SparkSession, root: str) -> DataFrame:
    return symbol_lookup(_pages(spark, root))


def run_feed_run_report(spark: SparkSession, root: str) -> DataFrame:
    return feed_run_report(_pages(spark, root))


def run_clean_keys(spark: SparkSession, root: str) -> DataFrame:
    return clean_keys(_pages(spark, root))


def run_symbol_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return symbol_conflicts(_pages(spark, root))


def run_token_upsert_latest(spark: SparkSession, root: str) -> DataFrame:
    """Merge every feed run into a fresh token table in one upsert."""
    target = upsert_runs(spark, _pages(spark, root), fresh_folder(spark, "token-latest"))
    return read_version(spark, target).select(*TOKEN_COLUMNS)


def run_token_history(spark: SparkSession, root: str) -> DataFrame:
    """Build a stored history from the earliest run, then merge every run
    into it (the earliest is skipped as already merged)."""
    pages = _pages(spark, root)
    table = fresh_folder(spark, "token-history")
    first = pages.select(F.min(F.struct("run_date", "run_id")).alias("k")).scalar()
    merge_history_runs(spark, pages.where(F.struct("run_date", "run_id") == first), table)
    target = merge_history_runs(spark, pages, table)
    return read_version(spark, target).select(
        "token_id", "version", "symbol", "slug", "valid_from", "valid_to")


def run_asset_export(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_folder(spark, "asset-export")
    export_assets(spark, _pages(spark, root), out)
    return spark.read.parquet(f"{out}/written")


SYMBOL_CONFLICTS_SQL = r"""
WITH i AS (SELECT unnest(data) AS it FROM asset_pages WHERE status = 'OK'),
k AS (SELECT upper(regexp_replace(it.symbol, '^\s+|\s+$', '', 'g')) AS symbol_key,
             regexp_replace(regexp_replace(it.id, '[\r\n]', '', 'g'), '^\s+|\s+$', '', 'g') AS token_id,
             it.symbol AS symbol FROM i WHERE it.symbol IS NOT NULL)
SELECT symbol_key, count(DISTINCT token_id) AS id_count, list_sort(list(DISTINCT token_id)) AS token_ids,
       list_sort(list(DISTINCT symbol)) AS spellings
FROM k WHERE symbol_key <> '' GROUP BY symbol_key HAVING count(DISTINCT token_id) >= 2
"""

TOKEN_UPSERT_LATEST_SQL = r"""
WITH p AS (SELECT *, min(CASE WHEN status <> 'OK' OR data IS NULL OR len(data) = 0 THEN page END)
                     OVER (PARTITION BY run_id) AS stop FROM asset_pages),
u AS (SELECT * FROM p WHERE stop IS NULL OR page < stop),
i AS (SELECT run_id, run_date, page, unnest(range(1, len(data) + 1)) AS position, unnest(data) AS it FROM u),
l AS (SELECT *, regexp_replace(regexp_replace(it.id, '[\r\n]', '', 'g'), '^\s+|\s+$', '', 'g') AS token_id
      FROM i WHERE it.id IS NOT NULL)
SELECT token_id, arg_max_null(it.symbol, (run_date, run_id, page, position)) AS symbol,
       arg_max_null(it.slug, (run_date, run_id, page, position)) AS slug,
       min(run_date) AS first_seen, max(run_date) AS last_seen, count(DISTINCT run_id) AS runs_listed
FROM l GROUP BY token_id
"""

_USABLE_LISTINGS = r"""
WITH p AS (SELECT *, min(CASE WHEN status <> 'OK' OR data IS NULL OR len(data) = 0 THEN page END)
                     OVER (PARTITION BY run_id) AS stop FROM asset_pages),
i AS (SELECT run_id, run_date, page, unnest(range(1, len(data) + 1)) AS position, unnest(data) AS it
      FROM p WHERE stop IS NULL OR page < stop)
"""

TOKEN_HISTORY_SQL = _USABLE_LISTINGS + r""",
l AS (SELECT *, regexp_replace(regexp_replace(it.id, '[\r\n]', '', 'g'), '^\s+|\s+$', '', 'g') AS token_id
      FROM i WHERE it.id IS NOT NULL),
r AS (SELECT token_id, run_id, run_date, arg_max_null(it.symbol, (page, position)) AS symbol,
             arg_max_null(it.slug, (page, position)) AS slug FROM l GROUP BY token_id, run_id, run_date),
f AS (SELECT *, row_number() OVER w = 1
                OR symbol IS DISTINCT FROM lag(symbol) OVER w OR slug IS DISTINCT FROM lag(slug) OVER w AS new
      FROM r WINDOW w AS (PARTITION BY token_id ORDER BY run_date, run_id)),
v AS (SELECT *, sum(new::INT) OVER (PARTITION BY token_id ORDER BY run_date, run_id) AS version FROM f)
SELECT token_id, CAST(version AS INTEGER) AS version, symbol, slug, run_date AS valid_from,
       lead(run_date) OVER (PARTITION BY token_id ORDER BY version) AS valid_to
FROM v WHERE new
"""

ASSET_EXPORT_SQL = _USABLE_LISTINGS + r""",
w AS (SELECT * FROM i WHERE it.symbol IS NOT NULL AND it.symbol <> ''
      AND NOT coalesce(regexp_matches(it.id, '[|\r\n]'), false)
      AND NOT coalesce(regexp_matches(it.symbol, '[|\r\n]'), false)
      AND NOT coalesce(regexp_matches(it.slug, '[|\r\n]'), false))
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY page, position) AS line_no,
       it.id AS id, it.symbol AS symbol, it.slug AS slug FROM w
"""
