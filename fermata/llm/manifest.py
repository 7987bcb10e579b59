"""Merkle manifest of a dataset: a digest for each row, one root for all, and proofs that tie them together.

Rows are leaves. In each group they stand in order, and while several nodes remain, every ``FAN``
consecutive ones become their digest (the last run may be shorter, even one node). What remains is the
group's subroot; the subroots, in order of their groups, become the root in the same way.

The tree is cut into superblocks of ``FAN ** BLOCK_LEVELS`` leaves. A first pass reduces each superblock to
one node, and joins and grouped digests build the few nodes above. For the proofs, each superblock's
leaves meet the outer nodes that their paths need in one cogrouped task, which reduces the superblock
again, joins proofs from inner and outer siblings, and folds the rows' present digests up to the root.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fermata.llm.storage import stored
from fermata.operators.ranks import numbered

FAN_BITS = 3
FAN = 1 << FAN_BITS
BLOCK_LEVELS = 4
BLOCK_BITS = FAN_BITS * BLOCK_LEVELS

RESULTS = ["leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
PROOF_SCHEMA = ", ".join(f"{name} {'boolean' if name == 'verified' else 'string'}" for name in RESULTS)


def row_digest(*columns: Column) -> Column:
    """SHA-256 in lower-case hex of the columns: ``-`` for null, else UTF-8 byte count, ``:`` and value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _reduce(nodes: list[str], levels: int | None) -> list[list[str]]:
    """The nodes of each level from ``nodes`` up: ``levels`` steps, or until one node remains."""
    out = [nodes]
    while len(out) <= levels if levels is not None else len(out[-1]) > 1:
        last = out[-1]
        out.append([_hash("".join(last[i:i + FAN])) for i in range(0, len(last), FAN)])
    return out


def _siblings(nodes: list[str]) -> list[str]:
    """For each node the others of its run, joined."""
    return ["".join(nodes[i - i % FAN:i] + nodes[i + 1:i - i % FAN + FAN]) for i in range(len(nodes))]


def _block_levels(leaves: pd.DataFrame) -> list[list[str]]:
    """Nodes of one superblock; a group that fits in one superblock ends as soon as one node remains."""
    alone = leaves["_size"].iloc[0] <= 1 << BLOCK_BITS
    return _reduce(leaves.sort_values("_number")["leaf"].tolist(), None if alone else BLOCK_LEVELS)


def _climb(nodes: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """The nodes above ``nodes`` (_tree, _place, _count of the tree's nodes, node).

    Returns the runs on each node's path (_tree, _place, level, own place in the run, nodes of the run),
    and the top of each tree (_tree, node). ``most`` is the largest ``_count``.
    """
    start, paths, width, level = nodes.drop("node"), None, 1, 0
    while width < most:
        up = F.shiftright("_place", FAN_BITS)
        runs = stored(nodes.groupBy("_tree", up.alias("_up"), "_count").agg(
            F.transform(F.sort_array(F.collect_list(F.struct("_place", "node"))), lambda x: x["node"]).alias("nodes")),
            "tree-level")
        unfinished = F.col("_count") > width
        step = (start.filter(unfinished).withColumn("_up", F.shiftright("_place", FAN_BITS * (level + 1)))
                .join(runs.drop("_count"), ["_tree", "_up"])
                .select("_tree", "_place", F.lit(level).alias("level"),
                        F.shiftright("_place", FAN_BITS * level).bitwiseAND(FAN - 1).cast("int").alias("own"), "nodes"))
        paths = step if paths is None else paths.union(step)
        nodes = runs.select("_tree", F.col("_up").alias("_place"), "_count", F.when(
            unfinished, F.sha2(F.array_join("nodes", ""), 256)).otherwise(F.col("nodes")[0]).alias("node"))
        width, level = width * FAN, level + 1
    if paths is None:
        paths = start.select("_tree", "_place", F.lit(0).alias("level"), F.lit(0).alias("own"),
                             F.array(F.lit("")).alias("nodes")).limit(0)
    return paths, nodes.select("_tree", "node")


def with_proofs(rows: DataFrame, key: str, group: str) -> DataFrame:
    """One row (``key``, leaf, subroot, root, proof_sha256, folded_root, verified) for each of ``rows``.

    ``rows`` has ``leaf``, the digest recorded for the row, and ``present``, the digest of the row as it is
    now (null: unchanged); other columns are ignored. Leaves stand in order of ``key``, then of their digests,
    so repeated rows have a defined place. Groups are ordered by their UTF-8 bytes, the null group first.
    ``proof_sha256`` is the digest of the siblings on the path to the root, level by level, left to right.
    ``folded_root`` is what the present digest gives with those siblings: the root, if nothing changed.
    An empty table gives no rows.
    """
    leaves = numbered(rows.select(F.col(key).alias("_key"), F.col(group).alias("_group"), "leaf", "present"),
                      ["_group"], ["_key", "leaf"], "_number", "_size")
    # Groups get numbers, so that nulls need no care in later joins.
    groups = stored(numbered(leaves.filter("_number = 0").select("_group", "_size"), [], ["_group"], "_tree", "_count"),
                    "groups")
    n_groups, largest = groups.agg(F.max("_count"), F.max("_size")).first()
    leaves = stored(leaves.join(groups.select(F.col("_group").alias("_g"), "_tree"), F.col("_group").eqNullSafe(F.col("_g")))
                    .select(F.col("_key").cast("string"), "leaf", "present", "_number", "_size", "_tree",
                            F.shiftright("_number", BLOCK_BITS).alias("_place")), "leaves")

    def top(leaves: pd.DataFrame) -> pd.DataFrame:
        tree, place, size = leaves[["_tree", "_place", "_size"]].iloc[0]
        return pd.DataFrame({"_tree": [tree], "_place": [place], "_count": [-(-size >> BLOCK_BITS)],
                             "node": [_block_levels(leaves)[-1][0]]})

    blocks = stored(leaves.select("_tree", "_place", "_size", "_number", "leaf").groupBy("_tree", "_place")
                    .applyInPandas(top, "_tree long, _place long, _count long, node string"), "superblocks")
    inner, subroots = _climb(blocks, -(-(largest or 0) >> BLOCK_BITS))
    subroots = stored(subroots, "subroots")
    tops = subroots.join(groups.select("_tree", "_count"), "_tree").select(
        F.lit(0).cast("long").alias("_tree"), F.col("_tree").alias("_place"), "_count", "node")
    outer, root = _climb(tops, n_groups or 0)
    found = root.first()
    places = blocks.select("_tree", "_place")
    outer = outer.select(F.col("_place").alias("_tree"), (F.col("level") + 64).alias("level"), "own", "nodes").join(places, "_tree")
    ends = places.join(subroots, "_tree").select("_tree", "_place", F.lit(-1).alias("level"), F.lit(0).alias("own"),
                                                 F.array("node", F.lit(found and found["node"])).alias("nodes"))
    needed = inner.unionByName(outer.select(*inner.columns)).unionByName(ends)

    def prove(leaves: pd.DataFrame, needed: pd.DataFrame) -> pd.DataFrame:
        leaves = leaves.sort_values("_number")
        levels = _block_levels(leaves)[:-1]
        beside = [_siblings(nodes) for nodes in levels]
        (_, _, (subroot, root)), *above = needed.sort_values("level")[["level", "own", "nodes"]].itertuples(index=False)
        above = [("".join(nodes[:own]), "".join(nodes[own + 1:])) for _, own, nodes in above]
        far = "".join(left + right for left, right in above)
        proofs, folded = [], []
        for i, (leaf, present) in enumerate(zip(leaves["leaf"], leaves["present"])):
            node, near = present or leaf, []
            for level, others in enumerate(beside):
                place = i >> FAN_BITS * level
                near.append(others[place])
                cut = 64 * (place % FAN)
                node = _hash(others[place][:cut] + node + others[place][cut:])
            for left, right in above:
                node = _hash(left + node + right)
            proofs.append(_hash("".join(near) + far))
            folded.append(node)
        return pd.DataFrame({"_key": leaves["_key"], "leaf": leaves["leaf"], "subroot": subroot, "root": root,
                             "proof_sha256": proofs, "folded_root": folded, "verified": [x == root for x in folded]})

    return (leaves.groupBy("_tree", "_place").cogroup(needed.groupBy("_tree", "_place"))
            .applyInPandas(prove, f"_key string, {PROOF_SCHEMA}")
            .select(F.col("_key").cast(rows.schema[key].dataType).alias(key), *RESULTS))
