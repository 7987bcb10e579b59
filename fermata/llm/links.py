"""Connected components of links between records, by alternating large-star and small-star steps."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fermata.llm.storage import stored


def forest(n: int, pairs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those of ``pairs`` (numbers below ``n``) that are enough to connect what all of them connect."""
    parent, kept = list(range(n)), []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for a, b in pairs:
        x, y = root(a), root(b)
        if x != y:
            parent[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept


def linked(similar: np.ndarray) -> list[tuple[int, int]]:
    """A spanning forest of the links in a square boolean matrix."""
    a, b = np.nonzero(np.triu(similar, 1))
    return forest(len(similar), zip(a.tolist(), b.tolist()))


def stars(pairs: np.ndarray) -> np.ndarray:
    """(record, least record of its group) for all records in ``pairs`` (rows of two) but the least ones."""
    names, places = np.unique(pairs, return_inverse=True)
    a, b = places.reshape(-1, 2).T
    least, before = np.arange(len(names)), None
    while before is None or (least != before).any():
        before, lower = least, np.minimum(least[a], least[b])
        least = least.copy()
        for end in (a, b, before[a], before[b]):
            np.minimum.at(least, end, lower)
        least = least[least]
    moved = least != np.arange(len(names))
    return np.stack([names[moved], names[least[moved]]], axis=1)


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each record, and with small stars the record itself, to the least of them.

    With ``both_ways`` all neighbours count and the larger ones move; else only the smaller ones do both.
    """
    if both_ways:
        links = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    least = links.groupBy(F.col("a").alias("center")).agg(F.least("center", F.min("b")).alias("least"))
    joined = links.join(least, links["a"] == least["center"]).select("a", "b", "least")
    if both_ways:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.inline(F.array(F.struct("a", F.col("least").alias("b")),
                                               F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))).filter("a <> b")
    return stored(moved.distinct(), "links")


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: long) to one row (node, root) per linked record but the roots themselves.

    The root is the smallest node that links reach. Each step keeps at most as many links as before and
    every record's group; the links end as stars around the roots. A record with very many links is
    never gathered: steps are minima and joins.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = _star(_star(links, True), False)
