"""Iterative graph operators expressed as DataFrame joins.

Both operators run a loop of joins and aggregations on the executors; the
driver only decides when to stop (one count per round).  Each round's state
is written with a reliable checkpoint, so a lost executor costs one round,
not a replay of the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folioforge.session import checkpoint_root, cut_lineage


def connected_components(nodes: DataFrame, members: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Connected components of nodes linked through shared members.

    ``nodes`` has a ``node`` column; ``members`` has ``(member, node)`` rows
    (for example an employee and a department it works for).  Two nodes are
    linked when one member has rows with both.  No pairs of nodes are ever
    formed: labels flow node -> member -> node, each member taking the least
    label of its nodes and each node the least label of its members, with a
    pointer-jumping step (label of the label) to shorten long chains.
    Returns ``node, component`` where component is the least node id in it.

    Labels only ever decrease, so the loop ends; ``max_rounds`` (none by
    default) turns a longer run into an error instead of a partial answer.
    """
    checkpoint_root(nodes.sparkSession)
    links = members.select("member", "node").where("member is not null and node is not null").distinct()
    links = cut_lineage(links)
    labels = cut_lineage(nodes.select("node").where("node is not null").distinct()
                         .withColumn("label", F.col("node")))
    rounds = 0
    while True:
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")
        member_label = links.join(labels, "node").groupBy("member").agg(F.min("label").alias("ml"))
        pulled = links.join(member_label, "member").groupBy("node").agg(F.min("ml").alias("pl"))
        step = (labels.join(pulled, "node", "left")
                .select("node", F.least("label", F.coalesce("pl", "label")).alias("label")))
        jumped = (step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.node"), "left")
                  .select(F.col("a.node").alias("node"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label")))
                          .alias("label")))
        jumped = cut_lineage(jumped)
        changed = (jumped.alias("n").join(labels.alias("o"), "node")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))


def shortest_reach(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """All pairs ``(src, dst, dist)`` with dst reachable from src, dist >= 1 the
    fewest edges, by breadth-first expansion one level per round.

    ``edges`` has ``(src, dst)``.  Each round extends only the pairs first
    reached in the previous round (semi-naive evaluation) and drops pairs
    already known.  Each level is checkpointed once and the levels are only
    unioned, never rewritten.  Cost grows with the size of the closure, so
    this is meant for graphs whose closure is of manageable size (here:
    departments).  The loop ends after the longest shortest path;
    ``max_rounds`` (none by default) turns a longer run into an error instead
    of a partial answer.
    """
    checkpoint_root(edges.sparkSession)
    e = cut_lineage(edges.select("src", "dst").where("src is not null and dst is not null").distinct())
    levels = [cut_lineage(e.withColumn("dist", F.lit(1)))]
    level = 1
    while True:
        level += 1
        if max_rounds is not None and level > max_rounds + 1:
            raise RuntimeError(f"reach did not settle within {max_rounds} rounds")
        known = _union_all(levels).select("src", "dst")
        step = (levels[-1].select("src", F.col("dst").alias("mid"))
                .join(e.select(F.col("src").alias("mid"), "dst"), "mid")
                .select("src", "dst").distinct()
                .join(known, ["src", "dst"], "left_anti")
                .withColumn("dist", F.lit(level)))
        step = cut_lineage(step)
        if step.limit(1).count() == 0:
            break
        levels.append(step)
    return _union_all(levels)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
