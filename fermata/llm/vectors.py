"""Near-duplicate vectors through navigable small-world graphs, one per shard.

A shard's graph has layers: all its vectors at the bottom, a sixteenth of a layer in the one above. A
vector's neighbours are close to it and apart from each other, so greedy steps reach every region. A
search goes down the layers and ends with a beam at the bottom. Every vector searches every shard.

Each task audits its searches: some of its queries are compared with the whole shard, and the beam
widens until they find enough of the true links. Queries in dense regions, whose links would fill any
beam, are compared with the whole shard too. Links are verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.llm.links import components, stars
from fermata.llm.storage import stored
from fermata.llm.words import mix

NEIGHBOURS = 16
LAYER = 16
SHARDS = 8
SHARD_ROWS = 100_000
QUERIES = 512
BEAM = 32
AUDITED = 32
PAIRS = 100_000
CLOSE = 1 << 24  # cosines held at once while a graph is built


@dataclass
class Graph:
    """Layers from top to bottom: vectors' numbers, and each one's neighbours as places in the layer."""

    vectors: np.ndarray
    layers: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, vectors: np.ndarray, ids: np.ndarray) -> Graph:
        order, layers, size = np.argsort(mix(ids.astype(np.uint64)), kind="stable"), [], len(vectors)
        while True:
            members = np.sort(order[:size])
            layers.append((members, cls.neighbours(vectors[members])))
            if size <= LAYER:
                return cls(vectors, layers[::-1])
            size //= LAYER

    @staticmethod
    def neighbours(v: np.ndarray) -> np.ndarray:
        """Up to NEIGHBOURS near and mutually distant ones of each vector, and as many that chose it."""
        n, near = len(v), min(len(v) - 1, 3 * NEIGHBOURS)
        own = np.full((n, NEIGHBOURS), -1, np.int32)
        rows = max(16, min(1024, CLOSE // max(n, 1)))
        for low in range(0, n if near else 0, rows):
            block = np.arange(low, min(n, low + rows))
            close = v[block] @ v.T
            close[np.arange(len(block)), block] = -2
            order = np.argpartition(-close, near - 1, axis=1)[:, :near]
            order = np.take_along_axis(order, np.argsort(-np.take_along_axis(close, order, 1), axis=1, kind="stable"), 1)
            close = np.take_along_axis(close, order, 1)
            among = np.einsum("qid,qjd->qij", v[order], v[order])
            chosen, count = np.zeros(order.shape, bool), np.zeros(len(block), np.int64)
            for i in range(near):  # take one if no earlier choice is closer to it than the vector itself
                good = (count < NEIGHBOURS) & ~(chosen & (among[:, i] > close[:, i:i + 1])).any(axis=1)
                own[block[good], count[good]] = order[good, i]
                chosen[good, i], count[good] = True, count[good] + 1
        source, target = np.nonzero(own >= 0)[0], own[own >= 0]
        closeness = np.einsum("ed,ed->e", v[source], v[target]) if len(source) else np.zeros(0)
        order = np.lexsort((-closeness, target))
        source, target = source[order], target[order]
        rank = np.arange(len(target)) - np.searchsorted(target, target)
        back = np.full((n, NEIGHBOURS), -1, np.int32)
        kept = rank < NEIGHBOURS
        back[target[kept], rank[kept]] = source[kept]
        return np.concatenate([own, back], axis=1)

    def search(self, queries: np.ndarray, beam: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) numbers of all vectors met whose cosine is at least ``least``."""
        start = None
        for depth, (members, near) in enumerate(self.layers):
            v, bottom = self.vectors[members], depth == len(self.layers) - 1
            width = min(beam if bottom else NEIGHBOURS, len(members))
            row = np.arange(len(queries))[:, None]
            seen = np.zeros((len(queries), len(members) + 1), bool)
            seen[:, -1] = True  # what -1 points to
            ids = np.full((len(queries), width), -1, np.int64)
            close, opened = np.full(ids.shape, -2.0, np.float32), np.ones(ids.shape, bool)
            begin = np.tile(np.arange(min(width, len(members))), (len(queries), 1)) if start is None else np.searchsorted(members, start)[:, :width]
            ids[:, :begin.shape[1]], opened[:, :begin.shape[1]] = begin, False
            close[:, :begin.shape[1]] = np.einsum("qkd,qd->qk", v[begin], queries)
            seen[row, begin] = True
            hits, active = [(row.repeat(begin.shape[1], 1)[close[:, :begin.shape[1]] >= least], begin[close[:, :begin.shape[1]] >= least])], row[:, 0]
            while len(active):
                waiting = np.where(opened[active], -2.0, close[active])
                best = waiting.argmax(axis=1)
                more = waiting[np.arange(len(active)), best] > -2
                active, best = active[more], best[more]
                if not len(active):
                    break
                opened[active, best] = True
                next_ = near[ids[active, best]]
                new = ~seen[active[:, None], next_]
                seen[active[:, None], next_] = True
                reached = np.where(new, np.einsum("qkd,qd->qk", v[next_], queries[active]), np.float32(-2))
                q, k = np.nonzero(reached >= least)
                hits.append((active[q], next_[q, k]))
                all_close = np.concatenate([close[active], reached], axis=1)
                order = np.argpartition(-all_close, width - 1, axis=1)[:, :width]
                ids[active] = np.take_along_axis(np.concatenate([ids[active], next_], axis=1), order, 1)
                opened[active] = np.take_along_axis(np.concatenate([opened[active], ~new], axis=1), order, 1)
                close[active] = np.take_along_axis(all_close, order, 1)
            start = members[np.take_along_axis(ids, np.argsort(-close, axis=1)[:, :4], 1)]
        q, k = (np.concatenate(x) for x in zip(*hits))
        pairs = np.unique(q * np.int64(len(members)) + k)
        return pairs // len(members), members[pairs % len(members)]


def _links(graph: Graph, exact: np.ndarray, queries: np.ndarray, least: float, recall: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The verified links of ``queries`` (double precision), in parts.

    A query whose links fill half of its beam lies in a dense region, where a graph search would have to
    open most of it: it is compared with the whole shard. The others search again with a wider beam if
    the audit of their block finds too few of the true links, and are compared with the whole shard if
    the beam cannot widen.
    """
    loose = least - 1e-4

    def sure(q: np.ndarray, k: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = [np.einsum("ed,ed->e", queries[q[i:i + PAIRS]], exact[k[i:i + PAIRS]]) for i in range(0, len(q), PAIRS)]
        real = np.concatenate([np.zeros(0), *parts]) >= least
        return q[real], k[real]

    def whole(asked: np.ndarray, numbers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for i in range(0, len(numbers), AUDITED):
            of, near = np.nonzero(asked[i:i + AUDITED] @ graph.vectors.T >= loose)
            yield sure(numbers[i + of], near)

    for low in range(0, len(queries), QUERIES):
        waiting, beam = np.arange(low, min(len(queries), low + QUERIES)), BEAM
        while len(waiting):
            asked = queries[waiting].astype(np.float32)
            q, k = graph.search(asked, beam, loose)
            full = 2 * np.bincount(q, minlength=len(waiting)) > beam
            yield from whole(asked[full], waiting[full])
            q, k, waiting, asked = (np.cumsum(~full) - 1)[q[~full[q]]], k[~full[q]], waiting[~full], asked[~full]
            step = max(1, len(waiting) // AUDITED)
            truth = (asked[::step] @ graph.vectors.T >= loose).sum()
            if (q % step == 0).sum() >= recall * truth:
                yield sure(waiting[q], k)
                break
            if beam >= len(graph.vectors):
                yield from whole(asked, waiting)
                break
            beam *= 4


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of length one; dividing by the largest component first keeps squares within range."""
    v = column.flatten().to_numpy().reshape(len(column), -1)
    v = v / np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def similar_vectors(vectors: DataFrame, least: float = 0.9, recall: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (smallest vec_id reachable by links), kept.

    ``vectors`` has vec_id and embedding. Vectors that are null, zero, or hold null or non-finite
    components link with nothing, nor do those of another length than most. Equal vectors are searched
    once and link with each other.
    Recall is audited, so a few links may be missing; every reported one is real.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
                    " and exists(embedding, x -> x <> 0)")
    vectors = stored(vectors.withColumn("embedding", F.when(usable, F.col("embedding"))), "vectors")
    usual = vectors.filter("embedding is not null").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    distinct = stored(vectors.filter("vec_id is not null").filter(F.size("embedding") == (usual.n if usual else 0)).groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct")
    shards = max(SHARDS, -(-distinct.count() // SHARD_ROWS))
    own = F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    columns = ["node", "copies", "embedding"]
    both = distinct.select(own, F.lit(0).alias("asks"), *columns).union(distinct.select(every, F.lit(1).alias("asks"), *columns))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows of a shard stand together: first the vectors it holds, then all vectors as queries."""
        shard, held, graph = None, [], None

        def answer(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids, queries = batch.column("node").to_numpy(), _unit(batch.column("embedding"))
            counts, found = np.zeros(len(ids), np.int64), [np.zeros((0, 2), np.int64)]
            for q, k in _links(graph, exact, queries, least, recall):
                other = ids[q] != names[k]
                q, k = q[other], k[other]
                counts += np.bincount(q, copies[k], len(ids)).astype(np.int64)
                found.append(stars(np.stack([ids[q], names[k]], axis=1)))
            groups, some = stars(np.concatenate(found)), np.flatnonzero(counts)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([ids[some], groups[:, 0]])),
                 pa.array([None] * len(some) + groups[:, 1].tolist(), pa.int64()),
                 pa.array(np.concatenate([counts[some], np.zeros(len(groups), np.int64)]))], ["a", "b", "n"])

        for batch in batches:
            for number in dict.fromkeys(batch.column("shard").to_pylist()):
                part = batch.filter(pa.array(batch.column("shard").to_numpy() == number))
                asks = part.column("asks").to_numpy() == 1
                if number != shard:
                    shard, held, graph = number, [], None
                if not asks.all():
                    held.append(part.filter(pa.array(~asks)))
                if asks.any() and held:
                    if graph is None:
                        rows = pa.Table.from_batches(held).combine_chunks()
                        names, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
                        exact = _unit(pa.concat_arrays(rows["embedding"].chunks))
                        graph = Graph.build(exact.astype(np.float32), names)
                    yield answer(part.filter(pa.array(asks)))

    found = stored(both.repartitionById(shards, "shard").sortWithinPartitions("shard", "asks").mapInArrow(
        link, "a long, b long, n long"), "vector-links")
    counts = found.filter("b is null").groupBy("a").agg(F.sum("n").alias("n"))
    roots = components(found.filter("b is not null").select("a", "b"))
    nodes = distinct.join(counts, distinct["node"] == counts["a"], "left").join(roots, "node", "left").select(
        "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root"))
    root = F.coalesce("root", "vec_id")
    return vectors.join(nodes, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), root.alias("component_id"), (root == F.col("vec_id")).alias("kept"))


def similar_vectors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among all rows of ``embeddings``."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
