"""Set-similarity join of documents on word shingles, with partition signatures.

Two documents link when the Jaccard similarity of their sets of distinct word shingles reaches the
threshold. Distinct shingles are counted by 64-bit hash values. Sets of at least ``LARGE`` features are
compared by these too, others by the upper 40 bits, which suffice for them. The join's candidates come from signatures that
partition the feature domain: similar sets of about equal size differ in few features, so if there
are more partitions than differences, at least one partition holds the same features in both, and a
hash of (partition, its features) is a signature that they share.

* Sets are grouped in size bands whose upper bound is four times the lower. A set takes signatures
  in its own band and, if its largest possible partner lies in the next one, in that band too.
* A set with ``k`` possible differences needs only ``k + 1`` of its signatures if all sets order
  them alike. Signatures of rare features come first, so passages that many documents share make no
  candidates unless they make up most of a document.
* Small sets sign with single features instead: the rarest ones, as many as a similar set can't all lack.
* Sets that share a signature meet in the group of the smallest of them, in blocks of bounded size. First
  come parity bitmaps, in which each feature flips one bit: two of them differ in no more bits than the
  sets differ in features, so what they rule out is no link. Only sets with a possible partner follow,
  and all their pairs are verified by counting common features; of the links, a spanning forest goes on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fermata.llm.links import components, linked
from fermata.llm.storage import stored
from fermata.llm.words import chunks, mix, shingles, words

BAND = 4
FEATURES_PER_PARTITION = 1.5
SMALL_BANDS = 2  # bands of sets that sign with single features
COUNT_BITS = 22
FILTER_BITS = 24
BLOCK = 256
LARGE = 1 << 16
SHORT = np.uint64(24)  # a hash shifted right by so many bits is the short form that sets of all sizes have


def pack(values: np.ndarray) -> bytes:
    """The hashes of one set: all eight bytes of each in a large set, the upper five in others."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 0 if len(values) >= LARGE else 3:].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The hashes of one set, with zeros for the bytes that were not kept."""
    kept = 8 if len(packed) >= 8 * LARGE else 5
    out = np.zeros((len(packed) // kept, 8), np.uint8)
    out[:, 8 - kept:] = np.frombuffer(packed, np.uint8).reshape(-1, kept)
    return out.view("<u8").ravel()


def parity(values: np.ndarray) -> bytes:
    """A bitmap with about one bit for each feature of a set, where each feature flips one bit."""
    bits = max(64, 1 << int(len(values)).bit_length())
    slots = (values >> SHORT) & np.uint64(bits - 1)
    return np.packbits(np.bincount(slots.astype(np.int64), minlength=bits) & 1 == 1).tobytes()


def shingle_sets(docs: DataFrame, width: int = 5) -> DataFrame:
    """Per document: doc_id, n_shingles, set_key (equal for equal sets, null if empty), the set and its parity."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found, rows = words(batch.column("text")), []
            for start, end in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
                values = np.unique(shingles(found.hashes[start:end], width))
                key = int(mix(np.array([mix(values).sum() + np.uint64(len(values))])).view(np.int64)[0])
                rows.append((len(values), key if len(values) else None, pack(values), parity(values)))
            sizes, keys, packed, bits = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(packed, pa.binary()), pa.array(bits, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "features", "parity"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sets, "doc_id long, n_shingles long, set_key long, features binary, parity binary")


def frequent_features(sets: DataFrame, bits: int = COUNT_BITS) -> np.ndarray:
    """A table of ``2 ** bits`` slots: the logarithm of how many sets hold a feature of that slot.

    Its size does not depend on the data. A task leaves out slots that hold no more than chance puts
    there. The table only orders signatures, so it affects speed, never results.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << bits, np.int64)
        for batch in batches:
            packed = [x for x in batch.column("features").to_pylist() if x]
            for i in range(0, len(packed), 1000):
                slots = (np.concatenate([unpack(x) for x in packed[i:i + 1000]]) >> SHORT) & np.uint64((1 << bits) - 1)
                np.add.at(seen, slots.astype(np.int64), 1)
        mean = seen.mean()
        slots = np.flatnonzero(seen >= mean + 8 * np.sqrt(mean) + 8)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(seen[slots])], ["slot", "n"])

    rows = sets.select("features").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    table = np.zeros(1 << bits, np.uint8)
    found = rows.toPandas()
    table[found.slot.to_numpy(np.int64)] = np.log2(found.n.to_numpy(np.float64)).astype(np.uint8)
    return table


def signatures(values: np.ndarray, frequency: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of one set of short features for similarities of at least ``percent`` in 100."""
    size = len(values)
    largest = size * 100 // percent
    differences = (size + largest) * (100 - percent) // (100 + percent)
    levels = frequency[(values & np.uint64(len(frequency) - 1)).astype(np.int64)]
    spread, out = mix(values), []
    for band in {int(np.log2(size + 0.5) / np.log2(BAND)), int(np.log2(largest + 0.5) / np.log2(BAND))}:
        if band < SMALL_BANDS:
            rarest = np.lexsort((spread, levels))[:size + 1 + -size * percent // 100]
            out.append(mix(spread[rarest]))
            continue
        partitions = max(2, int(BAND ** (band + 1) / FEATURES_PER_PARTITION))
        part = spread % np.uint64(partitions)
        order = np.argsort(part, kind="stable")
        part = part[order]
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        found = mix(np.add.reduceat(mix(spread[order] + np.uint64(band + 1)), first) + part[first])
        rarity = np.minimum.reduceat(levels[order], first)
        out.append(found[np.lexsort((found, rarity))[:differences + 1]])
        if len(found) <= differences:  # all its partitions may differ from a partner's: they share empty ones
            out.append(mix(np.array([band], np.uint64)))
    return np.concatenate(out)


def signature_rows(sets: DataFrame, frequency: np.ndarray, percent: int) -> DataFrame:
    table = sets.sparkSession.sparkContext.broadcast(frequency)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, packed = batch.column("set_key").to_numpy(zero_copy_only=False), batch.column("features")
            for start in range(0, len(keys), 500):
                own = [signatures(unpack(x.as_py()) >> SHORT, table.value, percent) for x in packed[start:start + 500]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(own).view(np.int64)),
                     pa.array(np.repeat(keys[start:start + 500], [len(x) for x in own]).astype(np.int64))],
                    ["signature", "set_key"])

    return sets.filter("set_key is not null").select("set_key", "features").mapInArrow(sign, "signature long, set_key long")


def common_features(sets: list[np.ndarray]) -> np.ndarray:
    """How many features each two of the sets have in common."""
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets)), [len(x) for x in sets]), times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        i, j = np.searchsorted(column, [low, low + 4096])
        held = np.zeros((len(sets), min(4096, int(column[-1]) + 1 - low)), np.float32)
        held[owner[i:j], column[i:j] - low] = 1
        common += held @ held.T
    return common.astype(np.int64)


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which two of the unpacked sets are similar; two large ones are compared by their whole hashes."""
    sizes = np.array([len(x) for x in sets], np.int64)
    large = np.flatnonzero(sizes >= LARGE)
    common = common_features([x >> SHORT for x in sets]) if len(large) < len(sets) else np.zeros((len(sets), len(sets)), np.int64)
    if len(large):
        common[np.ix_(large, large)] = common_features([sets[i] for i in large])
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def possible(bitmaps: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets may be similar to another one, as far as their sizes and parity bitmaps tell."""
    lengths, out = np.array([len(b) for b in bitmaps]), np.zeros(len(bitmaps), bool)
    for length in np.unique(lengths):
        # Similar sets have bitmaps of the same or twice the length; the longer one folds onto the shorter.
        own = np.flatnonzero((lengths == length) | (lengths == 2 * length))
        rows = np.zeros((len(own), length), np.uint8)
        for row, i in zip(rows, own):
            np.bitwise_xor.reduce(np.frombuffer(bitmaps[i], np.uint8).reshape(-1, length), axis=0, out=row)
        common = np.zeros((len(own), len(own)), np.float32)
        for start in range(0, length, 1024):
            bits = np.unpackbits(rows[:, start:start + 1024], axis=1).astype(np.float32)
            common += bits @ bits.T
        total, n = common.diagonal(), sizes[own]
        apart, both = total[:, None] + total - 2 * common, n[:, None] + n
        near = (apart * (100 + percent) <= both * (100 - percent)) & (np.minimum(n[:, None], n) * 100 >= np.maximum(n[:, None], n) * percent)
        shorter = lengths[own] == length
        near &= shorter[:, None] | shorter
        np.fill_diagonal(near, False)
        out[own] |= near.any(axis=1)
    return out


def by_group(members: DataFrame, columns: list[str], schema: str, judge: Callable[[tuple, list], Iterator[tuple]]) -> DataFrame:
    """What ``judge`` finds among the ``columns`` of each group's rows; groups of one row are left out."""
    kinds = [f.dataType for f in StructType.fromDDL(schema)]
    names = StructType.fromDDL(schema).names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows, found = None, [], []

        def out() -> pa.RecordBatch:
            done = pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], to_arrow_type(kind)) for i, kind in enumerate(kinds)], names)
            found.clear()
            return done

        for batch in batches:
            for pivot, low, high, *row in zip(*[batch.column(c).to_pylist() for c in ("pivot", "low", "high", *columns)]):
                if (pivot, low, high) != group:
                    found.extend(judge(group, rows) if len(rows) > 1 else ())
                    group, rows = (pivot, low, high), []
                rows.append(row)
            yield out()
        found.extend(judge(group, rows) if len(rows) > 1 else ())
        yield out()

    return members.repartition("pivot", "low", "high").sortWithinPartitions("pivot", "low", "high").mapInArrow(run, schema)


def promising(members: DataFrame, percent: int) -> DataFrame:
    """The members (pivot, low, high, set_key) that may have a partner in their group."""
    def judge(group: tuple, rows: list) -> Iterator[tuple]:
        keys, sizes, bitmaps = zip(*rows)
        for i in np.flatnonzero(possible(bitmaps, np.array(sizes), percent)):
            yield *group, keys[i]

    return by_group(members, ["set_key", "n", "parity"], "pivot long, low int, high int, set_key long", judge)


def verified(members: DataFrame, percent: int) -> DataFrame:
    """Links among the sets of each group, as (a, b)."""
    def judge(group: tuple, rows: list) -> Iterator[tuple]:
        for a, b in linked(similar([unpack(packed) for _, packed in rows], percent)):
            yield rows[a][0], rows[b][0]

    return by_group(members, ["set_key", "features"], "a long, b long", judge)


def slot_filter(keys: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A bitmap of ``2 ** bits`` bits, of fixed size, that is set at every key's slot."""
    slot = F.col("set_key").bitwiseAND((1 << bits) - 1)
    rows = keys.groupBy(F.shiftright(slot, 5).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(31).cast("int"))).alias("bits")).toPandas()
    held = np.zeros(1 << (bits - 5), np.uint32)
    held[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return held


def link_components(sets: DataFrame, percent: int) -> DataFrame:
    """(node, root) for each set that links with another one; ``sets`` is a stored table of sets."""
    rows = signature_rows(sets, frequent_features(sets), percent)
    pivot = F.min("set_key").over(Window.partitionBy("signature"))
    members = stored(rows.withColumn("pivot", pivot).filter("pivot <> set_key").select("pivot", "set_key").distinct(),
                     "members")
    members = members.union(members.select("pivot", "pivot").distinct())
    sizes = sets.filter("set_key is not null").groupBy("set_key").agg(F.min("n_shingles").alias("n"))
    near = Window.partitionBy("pivot").orderBy("n")  # sets without a partner of similar size in their group go
    members = members.join(sizes, "set_key").withColumns({"less": F.lag("n").over(near), "more": F.lead("n").over(near)}).filter(
        (F.col("less") * 100 >= F.col("n") * percent) | (F.col("n") * 100 >= F.col("more") * percent)).select("pivot", "set_key")
    members = stored(members, "partners")
    blocks = members.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = members.join(blocks, "pivot").select("pivot", "set_key", block.alias("own"), other.alias("other")).select(
        "pivot", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "set_key")
    bitmaps = sets.select("set_key", F.col("n_shingles").alias("n"), "parity").join(
        members.select("set_key").distinct(), "set_key", "left_semi").dropDuplicates(["set_key"])
    members = stored(promising(members.join(bitmaps, "set_key"), percent), "promising")
    held = sets.sparkSession.sparkContext.broadcast(slot_filter(members.select("set_key")))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("set_key").to_numpy(zero_copy_only=False) & ((1 << FILTER_BITS) - 1)
            yield batch.filter(pa.array((held.value[slot >> 5] >> (slot & 31).astype(np.uint32)) & 1 == 1))

    wanted = sets.filter("set_key is not null").select("set_key", "features").mapInArrow(
        candidates, "set_key long, features binary").dropDuplicates(["set_key"])
    return components(verified(members.join(wanted, "set_key"), percent))


def similar_documents(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (smallest doc_id reachable by links).

    Null, empty and blank texts have no shingles and link with nothing; a text shorter than ``width``
    words is one shingle. Equal sets always link. Repeated rows stay, each with its own row. Other
    columns are ignored. An empty table gives an empty result.
    """
    sets = stored(shingle_sets(docs, width), "sets")
    roots = link_components(sets, percent).withColumnRenamed("node", "set_key")
    rows = sets.select("doc_id", "n_shingles", "set_key").join(roots, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "set_key").alias("root"))
    first = rows.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("first"))
    return rows.join(first, "root", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
