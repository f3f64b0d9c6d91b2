"""Reproducible generation of portfolios, samples and buy requests.

Randomness comes from :func:`folioforge.functions.columns.draw`, a hash of
(seed, tag, key), so every table is the same for the same seed whatever the
partitioning, and a retried task regenerates exactly the rows it lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from itertools import count as counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioforge.functions.columns import clean_key, draw, email_address, exp_volume, rand_int, row_uuid
from folioforge.operators.numbering import exclusive_running_sum, row_numbers
from folioforge.session import checkpoint_root, cut_lineage, fresh_folder
from folioforge.sources.asset_pages import DEFAULT_SYMBOLS, listing_key, ok_items
from folioforge.sources.delimited import NULL_TEXT, needs_quoting, write_delimited
from folioforge.sources.tables import read_tables

# Draws are counted in 2 ** CELL_BITS cells, and again within one of them.
CELL_BITS = 15
# Domains of invented email addresses.
DOMAINS = ("gmail.com", "yahoo.com", "msn.com", "aol.com", "mozilla.com", "hotmail.com")


def default_portfolios(app_users: DataFrame, seed: int = 0) -> DataFrame:
    """One 'Default Portfolio' with balance 0 per distinct user id."""
    users = app_users.select(F.col("uuid").alias("user_id")).where("user_id is not null").distinct()
    return users.select("user_id", row_uuid(seed, "portfolio", "user_id").alias("uuid"),
                        F.lit("Default Portfolio").alias("name"),
                        F.lit(0).cast("decimal(10,2)").alias("balance"))


def _distinct_users(app_users: DataFrame) -> DataFrame:
    """One row per uuid; names come from its smallest (first, last) pair, so
    the choice does not depend on row order."""
    return (app_users.where("uuid is not null").groupBy("uuid")
            .agg(F.min(F.struct("first_name", "last_name")).alias("n"))
            .select("uuid", "n.first_name", "n.last_name"))


def with_smallest_draws(keyed: DataFrame, n: int, group: str) -> DataFrame:
    """Per value of ``group``, the ``n`` rows with the smallest draw ``u`` (ties by
    ``uuid``); every row of a group smaller than n.

    The draw of the n-th row is narrowed down by counting rows in cells, twice, and
    everything below it is kept.  Draws are uniform, so its last cell has next to no
    other rows, and no task ever holds a whole sample.
    """
    if n < 1:
        return keyed.where(F.lit(False))
    cells = keyed.withColumn("__cell", F.floor(F.col("u") * float(1 << 2 * CELL_BITS)))

    def cell_of_nth(rows: DataFrame, cell: Column, before: Column) -> DataFrame:
        """``__group, __last, __before``: the cell with the n-th row, and how many rows come before it."""
        counts = rows.groupBy(F.col(group).alias("__group"), cell.alias("__last")).agg(
            F.count("*").alias("__n"), F.min(before).alias("__start"))
        earlier = Window.partitionBy("__group").orderBy("__last").rowsBetween(Window.unboundedPreceding, -1)
        counts = counts.withColumn("__before", F.col("__start") + F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
        return cut_lineage(counts.where((F.col("__before") < n) & (F.col("__before") + F.col("__n") >= n))
                           .select("__group", "__last", "__before"))

    checkpoint_root(keyed.sparkSession)
    coarse = F.shiftright("__cell", CELL_BITS)
    first = cell_of_nth(cells, coarse, F.lit(0).cast("long"))
    second = cell_of_nth(cells.join(first, (F.col(group) == F.col("__group")) & (coarse == F.col("__last"))).drop("__group", "__last"),
                         F.col("__cell"), F.col("__before"))
    placed = cells.join(second, F.col(group) == F.col("__group"), "left")
    below = placed.where(F.col("__last").isNull() | (F.col("__cell") < F.col("__last")))
    order = Window.partitionBy(group).orderBy("u", "uuid")
    level = (placed.where(F.col("__cell") == F.col("__last")).withColumn("__place", F.row_number().over(order))
             .where(F.col("__place") + F.col("__before") <= n))
    return below.select(*keyed.columns).unionByName(level.select(*keyed.columns))


def smallest_draws(keyed: DataFrame, n: int, group: str, out: str = "rank") -> DataFrame:
    """The rows of :func:`with_smallest_draws`, numbered 1..n in ``out`` by their draw."""
    return row_numbers(with_smallest_draws(keyed, n, group), ["u", "uuid"], [group], out)


def sample_users(app_users: DataFrame, n: int = 100, seed: int = 0) -> DataFrame:
    """Exactly min(n, users) distinct users, uniformly without replacement.

    Each user gets a seeded uniform key; the n smallest keys win.
    """
    checkpoint_root(app_users.sparkSession)
    users = cut_lineage(_distinct_users(app_users).select("*", draw(seed, "sample", "uuid").alias("u"), F.lit(0).alias("all")))
    return with_smallest_draws(users, n, "all").select("uuid", "first_name", "last_name")


def numbered_names(app_users: DataFrame, column: str) -> DataFrame:
    """``number, name``: every usable value of a name column, repeats included, from 0.

    Values that a load file could not hold unquoted, and empty ones, are left out.
    """
    name = F.col(column)
    names = (app_users.where(name.isNotNull() & (name != "") & (name != NULL_TEXT) & ~needs_quoting(column))
             .groupBy(name.alias("name")).agg(F.count("*").alias("n")))
    return exclusive_running_sum(names, "n", ["name"], out="first").select(
        F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("number"), "name")


def generate_users(spark: SparkSession, app_users: DataFrame, portfolios: DataFrame, count: int = 20_000, seed: int = 0,
                   domains: Sequence[str] = DOMAINS) -> DataFrame:
    """``count`` invented users: ``uuid, first_name, last_name, email_address, portfolio_id``.

    First and last names are drawn apart from each other, as often as ``app_users`` has
    them.  Ids are new: they stand in neither table, also if users of the same seed were
    loaded before.  Without usable names the result is empty.
    """
    checkpoint_root(spark)
    taken = app_users.select("uuid").unionByName(portfolios.select("uuid"))
    for attempt in counter():
        users = spark.range(count).select("id", *[row_uuid(f"{seed}:{attempt}", kind, "id").alias(column)
                                                  for kind, column in (("user", "uuid"), ("user portfolio", "portfolio_id"))])
        ids = users.select("uuid").unionByName(users.select(F.col("portfolio_id").alias("uuid")))
        if ids.join(taken, "uuid", "left_semi").isEmpty():
            break
    for column in ("first_name", "last_name"):
        names = cut_lineage(numbered_names(app_users, column))
        place = F.floor(draw(seed, column, "id") * F.lit(names.count()))
        users = users.withColumn("number", place).join(names.withColumnRenamed("name", column), "number").drop("number")
    domain = F.array(*map(F.lit, domains))[F.floor(draw(seed, "domain", "id") * len(domains)).cast("int")]
    return users.select("uuid", "first_name", "last_name", email_address("first_name", "last_name", domain).alias("email_address"),
                        "portfolio_id")


def export_new_users(spark: SparkSession, users: DataFrame, out: str) -> DataFrame:
    """Write generated users and their empty portfolios as load files below ``out``, a new folder.

    ``report`` has the users and portfolios written.  Returns the users.
    """
    users.write.parquet(f"{out}/new_users")
    users = spark.read.parquet(f"{out}/new_users")
    today = datetime.now(timezone.utc).date().isoformat()
    write_delimited(users.drop("portfolio_id"), out, "users", today)
    write_delimited(users.select(F.col("portfolio_id").alias("uuid"), F.col("uuid").alias("user_id"),
                                 F.lit("Default Portfolio").alias("name"), F.lit("0").alias("balance")), out, "portfolio", today)
    users.agg(F.count("uuid").alias("users"), F.count("portfolio_id").alias("portfolios")).write.parquet(f"{out}/report")
    return users


def symbol_weights(pages: DataFrame, symbols: Sequence[str] = DEFAULT_SYMBOLS) -> DataFrame:
    """Per listed preferred symbol: its number of candidate listings, the id of
    its last listing, and its slice ``[lo, hi)`` of the cumulative count.

    The result has at most one row per requested symbol.
    """
    cand = ok_items(pages).where(F.col("symbol").isin(list(symbols)))
    per_symbol = cand.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("c"), F.max_by(clean_key("id"), listing_key()).alias("token_id"))
    running = Window.orderBy("symbol").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (per_symbol.withColumn("hi", F.sum("c").over(running))
            .withColumn("lo", F.col("hi") - F.col("c"))
            .withColumn("total", F.sum("c").over(Window.partitionBy())))


def draw_tokens(spark: SparkSession, pages: DataFrame, symbols: Sequence[str] = DEFAULT_SYMBOLS,
                num_tokens: int = 10, seed: int = 0) -> DataFrame:
    """One token per round 1..num_tokens, drawn with replacement, each symbol
    weighted by its number of candidate listings."""
    weights = symbol_weights(pages, symbols)
    rounds = spark.range(1, num_tokens + 1).select(
        F.col("id").cast("int").alias("round"), draw(seed, "round", "id").alias("u"))
    slot = F.floor(F.col("u") * F.col("total"))
    # weights has at most one row per requested symbol
    return (rounds.join(F.broadcast(weights), (slot >= F.col("lo")) & (slot < F.col("hi")))
            .select("round", "symbol", "token_id"))


def generate_buys(spark: SparkSession, app_users: DataFrame, pages: DataFrame, rounds: int = 10,
                  num_users: int = 100, max_transactions: int = 10, seed: int = 0,
                  symbols: Sequence[str] = DEFAULT_SYMBOLS) -> DataFrame:
    """Buy requests: per round a drawn token, a fresh sample of users, and
    1..max_transactions buys per sampled user with exponential volumes.

    Each user is given one seeded key per round and the num_users smallest
    keys of each round are kept (:func:`smallest_draws`), so only about
    rounds * num_users rows are ever sorted.  ``seq`` increases by round,
    then user, then buy.
    """
    if max_transactions < 1:
        raise ValueError("max_transactions must be at least 1")
    checkpoint_root(spark)
    users = cut_lineage(app_users.select("uuid").where("uuid is not null").distinct())
    per_round = users.select("uuid", F.explode(F.sequence(F.lit(1), F.lit(rounds))).alias("round"))
    round_key = F.concat_ws(":", F.col("round").cast("string"), F.col("uuid"))
    per_round = per_round.withColumn("u", draw(seed, "sample", round_key))
    sampled = smallest_draws(per_round, num_users, "round")
    k = rand_int(draw(seed, "count", round_key), 1, max_transactions)
    each = sampled.select("round", "rank", "uuid", F.explode(F.sequence(F.lit(1), k)).alias("j"))
    vol_key = F.concat_ws(":", F.col("round").cast("string"), F.col("uuid"), F.col("j").cast("string"))
    seq = ((F.col("round") - 1) * num_users + (F.col("rank") - 1)) * max_transactions + F.col("j")
    tokens = draw_tokens(spark, pages, symbols, rounds, seed)
    # tokens has one row per round
    return (each.join(F.broadcast(tokens), "round")
            .select(seq.cast("long").alias("seq"), F.col("round").cast("int"),
                    F.col("uuid").alias("user_id"), "token_id",
                    exp_volume(draw(seed, "volume", vol_key)).alias("volume")))


def generation_report(buys: DataFrame) -> DataFrame:
    return buys.agg(F.count(F.lit(1)).alias("buys"), F.countDistinct("user_id").alias("users"),
                    F.countDistinct("token_id").alias("tokens"))


# -- jobs over a data folder ------------------------------------------------

def run_user_generation(spark: SparkSession, root: str) -> DataFrame:
    users = generate_users(spark, *read_tables(spark, root, "app_users", "portfolios"))
    return export_new_users(spark, users, fresh_folder(spark, "new-users"))


def run_default_portfolios(spark: SparkSession, root: str) -> DataFrame:
    return default_portfolios(read_tables(spark, root, "app_users")[0])


def run_sample_users(spark: SparkSession, root: str) -> DataFrame:
    return sample_users(read_tables(spark, root, "app_users")[0])


def run_draw_tokens(spark: SparkSession, root: str) -> DataFrame:
    return draw_tokens(spark, read_tables(spark, root, "asset_pages")[0])


def run_buy_generation(spark: SparkSession, root: str) -> DataFrame:
    """Generate buys with the default parameters, write them and their report."""
    users, pages = read_tables(spark, root, "app_users", "asset_pages")
    out = fresh_folder(spark, "buy-generation")
    generate_buys(spark, users, pages).write.parquet(f"{out}/buys")
    buys = spark.read.parquet(f"{out}/buys")
    generation_report(buys).write.parquet(f"{out}/report")
    return buys


DEFAULT_PORTFOLIOS_SQL = """
WITH u AS (SELECT DISTINCT uuid FROM app_users WHERE uuid IS NOT NULL),
h AS (SELECT uuid, md5('0:portfolio:' || uuid) AS h FROM u)
SELECT uuid AS user_id, concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4),
                                  substr(h, 21, 12)) AS uuid,
       'Default Portfolio' AS name, CAST(0 AS DECIMAL(10,2)) AS balance
FROM h
"""
