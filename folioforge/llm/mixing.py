"""Mix sources to target weights with a proportionally fair schedule.

Each source hands out its rows in blocks.  With the share ``k`` of ``n`` slots,
its block ``i`` may start at slot ``floor(i * n / k)`` and must be placed before
slot ``ceil((i + 1) * n / k)``.  Serving, slot by slot, the released block with the
earliest deadline meets every deadline, so at no point of the mix is a source a
whole block ahead of its target or behind it.

The schedule repeats after one period of slots, so it is computed for a period
only.  A source that runs out leaves its slots to the others: periods in which it
has fewer blocks, or none, get a schedule of their own.  No row is dropped or
repeated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folioforge.llm.storage import stored
from folioforge.sources.tables import read_table

# Rows of a source that one task numbers.
ROWS_PER_BUCKET = 10_000


def _schedule(shares: Column) -> Column:
    """The source (its place in ``shares``) of each slot of one period."""
    slots = F.aggregate(shares, F.lit(0), lambda a, b: a + b)

    def step(done: Column, slot: Column) -> Column:
        def offer(share: Column, source: Column) -> Column:
            served = F.get(done["served"], source)
            ready = (served < share) & (F.floor(served * slots / share) <= slot)
            deadline = F.ceil((served + 1) * slots / share)
            return F.when(ready, F.struct(deadline.alias("deadline"), source.alias("source")))

        chosen = F.array_min(F.transform(shares, offer))["source"]  # skips sources that are not ready
        # A transform over one element, so that the choice is worked out once.
        return F.element_at(F.transform(F.array(chosen), lambda c: F.struct(
            F.transform(done["served"], lambda n, i: n + F.when(i == c, 1).otherwise(0)).alias("served"),
            F.concat(done["order"], F.array(c)).alias("order"))), 1)

    start = F.struct(F.transform(shares, lambda s: F.lit(0)).alias("served"),
                     F.array().cast("array<int>").alias("order"))
    return F.aggregate(F.sequence(F.lit(0), slots - 1), start, step, lambda done: done["order"])


def _period(parts: DataFrame, slots: int) -> int:
    """The fewest slots, up to ``slots``, in which every ``part`` of the whole is a whole
    number of blocks; ``slots`` if there are none."""
    exact = F.col("part") * F.col("n")
    fits = (parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(slots))).alias("n"))
            .groupBy("n").agg(F.min((F.round(exact) >= 1) & (F.abs(exact - F.round(exact)) < 1e-9)).alias("fits")))
    return fits.where("fits").agg(F.min("n")).first()[0] or slots


def _timetable(sizes: DataFrame) -> DataFrame:
    """Where a source's ``turn``-th block of a period goes, in the periods from
    ``first`` up to ``last``.

    ``sizes`` has ``source, share, blocks``.  The periods between two changes are
    alike; a change comes where a source has its last blocks and where it is empty.
    """
    # One row, with as many entries as there are sources.
    plan = sizes.agg(F.sort_array(F.collect_list(F.struct("source", "blocks", "share"))).alias("s")).where("size(s) > 0")
    full = lambda s: F.floor(s["blocks"] / s["share"])
    plan = plan.withColumn("changes", F.array_sort(F.array_distinct(F.concat(
        F.array(F.lit(0).cast("long")), F.transform("s", full), F.transform("s", lambda s: full(s) + 1)))))
    spans = plan.select("s", "changes", F.posexplode("changes").alias("n", "first")).where("n + 1 < size(changes)")
    given = F.transform("s", lambda s: F.greatest(F.lit(0), F.least(s["share"], s["blocks"] - F.col("first") * s["share"]))
                        .cast("int"))
    spans = (spans.select("s", "first", F.expr("changes[n + 1]").alias("last"), given.alias("given"))
             .withColumn("width", F.aggregate("given", F.lit(0), lambda a, b: a + b)).where("width > 0"))
    earlier = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("base", F.coalesce(F.sum(F.expr("(last - first) * width")).over(earlier), F.lit(0)))
    order = spans.select("s", "first", "last", "base", "width", F.posexplode(_schedule(F.col("given"))).alias("slot", "which"))
    turns = Window.partitionBy("first", "which").orderBy("slot")
    return order.select(F.expr("s[which].source").alias("source"), (F.row_number().over(turns) - 1).alias("turn"),
                        "first", "last", "base", "width", "slot")


def mix_sources(docs: DataFrame, source_col: str = "source", weights: Mapping[str, float] | None = None,
                power: float = 0.5, slots: int = 1000, block_rows: int = 16) -> DataFrame:
    """``docs`` with ``mix_position``, the place of each row in the mix.

    ``weights`` gives target weights by source; sources it does not name, or all
    of them without it, weigh their number of rows to the ``power``.  Weights that come
    out even in a period of up to ``slots`` blocks, such as 1 to 2, are kept exactly;
    others are rounded to a ``slots``-th of the whole, one at least.  Within a source, rows
    follow in a shuffled order that depends only on their content.  The number of
    sources should stay in the hundreds; rows are unlimited, and so is the part of
    them that one source has.

    A position is the block's place in the mix times ``block_rows`` plus the row's
    place in its block, so positions skip what the last block of a source lacks.
    Rows without a source form a source of their own, repeated rows get a position
    each, and an empty table gives an empty result.  A column ``mix_position`` in
    the input is replaced.
    """
    kept = [f"`{c}`" for c in docs.columns if c.lower() != "mix_position"]
    hashed = [F.col(f"`{f.name}`") for f in docs.schema.fields
              if f"`{f.name}`" in kept and not any(t in f.dataType.simpleString() for t in ("map<", "variant"))]
    keyed = docs.select(*kept, F.col(source_col).cast("string").alias("__source"), F.xxhash64(*hashed).alias("__order"))
    counts = stored(keyed.groupBy("__source").count(), "source-sizes")
    weight = F.pow("count", F.lit(power))
    if weights:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.coalesce(F.try_element_at(named, F.coalesce("__source", F.lit(""))), weight)
    part = F.col("weight") / F.sum("weight").over(Window.partitionBy())
    parts = stored(counts.withColumn("weight", weight).withColumn("part", part), "source-weights")
    share = F.greatest(F.lit(1), F.round(_period(parts, slots) * F.col("part"))).cast("int")
    sizes = stored(parts.select(
        F.col("__source").alias("source"), share.alias("share"), F.ceil(F.col("count") / block_rows).alias("blocks"),
        F.ceil(F.col("count") / ROWS_PER_BUCKET).alias("buckets")), "source-shares")
    timetable = stored(_timetable(sizes), "timetable")

    # A source's rows are numbered in buckets, so that a large source is spread.
    keyed = (keyed.join(F.broadcast(sizes.select(*[F.col(c).alias(f"__s_{c}") for c in sizes.columns])),
                        F.col("__source").eqNullSafe(F.col("__s_source")))
             .withColumn("__bucket", F.pmod("__order", "__s_buckets")))
    before = Window.partitionBy("__source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(keyed.groupBy("__source", "__bucket").count().select(
        F.col("__source").alias("__o_source"), F.col("__bucket").alias("__o_bucket"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before")), "bucket-offsets")
    inside = Window.partitionBy("__source", "__bucket").orderBy("__order")
    numbered = (keyed.withColumn("__n", F.row_number().over(inside) - 1)
                .join(offsets, F.col("__source").eqNullSafe(F.col("__o_source")) & (F.col("__bucket") == F.col("__o_bucket")))
                .withColumn("__n", F.col("__n") + F.col("__before"))
                .withColumn("__block", F.floor(F.col("__n") / block_rows))
                .withColumns({"__turn": F.pmod("__block", "__s_share"),
                              "__period": F.floor(F.col("__block") / F.col("__s_share"))}))
    # At most (2 * sources + 1) * (slots + sources) rows, however large the input is.
    placed = numbered.join(
        F.broadcast(timetable.select(*[F.col(c).alias(f"__t_{c}") for c in timetable.columns])),
        F.col("__source").eqNullSafe(F.col("__t_source")) & (F.col("__turn") == F.col("__t_turn"))
        & (F.col("__period") >= F.col("__t_first")) & (F.col("__period") < F.col("__t_last")))
    slot = F.col("__t_base") + (F.col("__period") - F.col("__t_first")) * F.col("__t_width") + F.col("__t_slot")
    position = slot * block_rows + F.pmod("__n", F.lit(block_rows))
    return placed.select(*kept, position.cast("long").alias("mix_position"))


def in_mix_order(docs: DataFrame, rows_per_file: int = 20_000, **options) -> DataFrame:
    """``docs`` in the order of the mix: partition after partition, so written files too.

    ``mix_position`` comes with the rows, since readers need not keep the order of files.
    """
    mixed = mix_sources(docs, **options)
    parts = int(docs.count() // rows_per_file) + 1
    part = F.least(F.floor(F.col("mix_position") / rows_per_file), F.lit(parts - 1)).cast("int")
    return mixed.repartitionById(parts, part).sortWithinPartitions("mix_position")


def run_mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mix of the sources, large ones damped."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "source", "mix_position")
