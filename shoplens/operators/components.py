"""Connected components of a graph of links, with no limit on its shape.

The links are rewritten until each component is a star around its smallest
node. One pass has two halves, each an aggregation and a join:

* large star: every node hands its larger neighbours to its smallest
  neighbour;
* small star: every node hands its smaller neighbours, and itself, to the
  smallest of them.

Both keep the components as they are and shorten paths, so a chain of n nodes
takes a number of passes that grows with log(n), not with n. The passes end
when the links no longer change. Each pass is checkpointed to the shared
checkpoint folder, which keeps the plan short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir


def link_components(links: DataFrame) -> DataFrame:
    """``links`` (src, dst) to (id, component): every linked node with the
    smallest node it can reach. Nodes linked to nothing but themselves are
    left out; a null end links nothing."""
    ensure_checkpoint_dir(links.sparkSession)
    edges = _downward(links.select(F.greatest("src", "dst").alias("node"),
                                   F.least("src", "dst").alias("to"))
                      .where(F.col("src").isNotNull() & F.col("dst").isNotNull()))
    seen = None
    while (now := _fingerprint(edges)) != seen:
        seen = now
        edges = _small_star(_large_star(edges)).checkpoint(eager=True)
    roots = edges.select("to").distinct().select(F.col("to").alias("node"), "to")
    return edges.unionByName(roots).select(F.col("node").alias("id"),
                                           F.col("to").alias("component"))


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("node") != F.col("to")).distinct().checkpoint(eager=True)


def _fingerprint(edges: DataFrame) -> tuple:
    """Changes whenever the set of links changes."""
    mixed = F.xxhash64("node", "to")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(mixed),
                           F.sum(F.shiftright(mixed, 20))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("to").alias("node"),
                                          F.col("node").alias("to")))
    smallest = both.groupBy("node").agg(
        F.least(F.min("to"), F.col("node")).alias("smallest"))
    upward = edges.select(F.col("to").alias("node"), F.col("node").alias("larger"))
    return upward.join(smallest, "node").select(
        F.col("larger").alias("node"), F.col("smallest").alias("to")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("node").agg(F.min("to").alias("smallest"))
    handed = edges.join(smallest, "node").where(F.col("to") != F.col("smallest")) \
        .select(F.col("to").alias("node"), F.col("smallest").alias("to"))
    return handed.unionByName(smallest.select("node", F.col("smallest").alias("to"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes`` (id) and ``edges`` (id, key) to (id, component), where the
    component is the smallest id reachable through shared keys."""
    keyed = edges.select("id", "key").where(F.col("key").isNotNull())
    hubs = keyed.groupBy("key").agg(F.min("id").alias("dst"))
    linked = link_components(keyed.join(hubs, "key").select(F.col("id").alias("src"), "dst"))
    return nodes.select("id").distinct().join(linked, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))
