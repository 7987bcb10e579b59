"""Benchmark decontamination by templates, which also finds re-parameterised questions.

Both sides become sequences of words in which numbers, names and units are typed slots. Windows of
these templates join by hash. A run of matching windows at one offset is a copy if the slots agree:
wherever one side repeats a value, the other repeats the value that it has in its place. Items shorter
than a window are found where their words stand as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.llm.jaccard import slot_filter
from fermata.llm.storage import stored
from fermata.llm.words import chunks, shingles, words

WIDTH = 8
FILTER_BITS = 24
BETWEEN = ~np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
SENTENCE_END = np.isin(np.arange(256), [10, 33, 46, 58, 63])
CAPITAL = np.isin(np.arange(256), range(65, 91))
DIGIT = np.isin(np.arange(256), range(48, 58))
#: Units of measure and money that count as such after a number.
UNITS = ("kg g mg t lb km m cm mm l ml s ms h min second seconds minute minutes hour hours day days week weeks month months "
         "year years metre metres meter meters kilometre kilometres mile miles litre litres gram grams kilogram kilograms "
         "euro euros eur dollar dollars usd cent cents pound pounds percent degrees c f w kw v a hz").split()
NUMBER, NAME, UNIT = (np.uint64(x) for x in (1, 2, 3))


def _unit_hashes() -> np.ndarray:
    return words(pa.array([" ".join(UNITS)]), BETWEEN).hashes


def templates(texts: pa.Array, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word its template value (the hash, or a slot's type) and its own hash; bounds of the texts.

    A word that starts with a digit is a number; a unit word after it is a unit; a word with a capital
    A-Z that does not begin a sentence is a name.
    """
    found = words(texts, BETWEEN)
    value = found.hashes.copy()
    if len(value):
        first = found.data[found.starts]
        number = DIGIT[first]
        ended = np.concatenate([[0], np.cumsum(SENTENCE_END[found.data])])
        begins = np.ones(len(value), bool)
        begins[1:] = ended[found.starts[1:]] > ended[found.ends[:-1]]
        begins[found.bounds[:-1][np.diff(found.bounds) > 0]] = True
        unit = np.isin(found.hashes, units)
        unit[1:] &= number[:-1]
        unit[0] = False
        value[CAPITAL[first] & ~begins] = NAME
        value[unit] = UNIT
        value[number] = NUMBER
    return value, found.hashes, found.bounds


def _windows(docs: DataFrame, key: str, full: int, widths: list[int], wanted: np.ndarray | None = None) -> DataFrame:
    """(key, width, at, h, slots, places) of the windows of each of ``widths`` words; ``places`` are those of the slots.

    Windows of ``full`` words are templates, at least half of whose words are no slots. Shorter ones are
    hashed as they stand. With a bitmap ``wanted`` only windows that may match are returned; without it,
    a shorter window is returned only if it is a whole text.
    """
    units = _unit_hashes()
    held = None if wanted is None else docs.sparkSession.sparkContext.broadcast(wanted)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            value, own, bounds = templates(batch.column("text"), units)
            size, slot = np.diff(bounds), value <= UNIT
            slots = np.concatenate([[0], np.cumsum(slot)])
            for width in widths:
                if len(value) < width:
                    continue
                hashes = shingles(value if width == full else own, width)
                text = np.repeat(np.arange(len(size)), size)[:len(hashes)]
                keep = np.arange(len(hashes)) + width <= bounds[text + 1]
                if width == full:
                    keep &= (slots[width:] - slots[:-width]) * 2 <= width
                elif held is None:
                    keep &= size[text] == width
                if held is not None:
                    low = (hashes & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
                    keep &= (held.value[low >> 5] >> (low & 31).astype(np.uint32)) & 1 == 1
                at = np.flatnonzero(keep)
                start = at - bounds[text[at]]
                inside = [np.flatnonzero(slot[i:i + width]) for i in at.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(key).take(pa.array(text[at])), pa.array(np.full(len(at), width)), pa.array(start),
                     pa.array(hashes[at].view(np.int64)),
                     pa.array([own[i + x].view(np.int64) for i, x in zip(at.tolist(), inside)], pa.list_(pa.int64())),
                     pa.array([i + x for i, x in zip(start.tolist(), inside)], pa.list_(pa.int64()))],
                    [key, "width", "at", "h", "slots", "places"])

    return docs.select(F.col(key).cast("long"), F.col("text").cast("string")).mapInArrow(
        windows, f"{key} long, width long, at long, h long, slots array<long>, places array<long>")


def _agreement(both: DataFrame, place: list[str]) -> DataFrame:
    """Per place the lower of two shares, and whether any slot holds another value (``other``).

    Of the slots whose value one side repeats, a share tells how many hold, on the other side, the
    value that stands there most often. It is null where nothing repeats.
    """
    slots = both.select(*place, F.explode(F.arrays_zip("places", "item_slots", "slots")).alias("x")).select(*place, "x.*").distinct()
    ways = F.explode(F.array(F.struct(F.lit(0).alias("way"), F.col("item_slots").alias("value"), F.col("slots").alias("met")),
                             F.struct(F.lit(1).alias("way"), F.col("slots").alias("value"), F.col("item_slots").alias("met"))))
    met = slots.select(*place, ways.alias("x")).groupBy(*place, "x.way", "x.value", "x.met").agg(F.count("*").alias("n"))
    values = met.groupBy(*place, "way", "value").agg(F.sum("n").alias("n"), F.max("n").alias("most"),
                                                     F.max(F.col("value") != F.col("met")).alias("other"))
    repeated = F.col("n") > 1
    return values.groupBy(*place, "way").agg((F.sum(F.when(repeated, F.col("most"))) / F.sum(F.when(repeated, F.col("n")))).alias("share"),
                                             F.max("other").alias("other")).groupBy(*place).agg(
        F.min("share").alias("agreement"), F.max("other").alias("other"))


def leaked_items(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH, least: float = 0.3) -> DataFrame:
    """(doc_id, item_id, share, reworded) for each document that holds a benchmark item.

    ``share`` is the part of the item's template windows found in one place of the document, at least
    ``least``; ``reworded`` tells that slots hold other values. ``benchmark`` has item_id and text.
    An item of fewer than ``width`` words is found wherever the same words follow one another, so one of a
    single word is found in every text with that word. Null texts and those without words match nothing.
    Repeated rows count once.
    """
    items = stored(_windows(benchmark, "item_id", width, list(range(1, width + 1))).distinct(), "items")
    sizes = items.groupBy("item_id").agg(F.countDistinct("at").alias("windows"))
    widths = sorted(r.width for r in items.select("width").distinct().collect())  # at most ``width`` values
    wanted = slot_filter(items.select(F.col("h").alias("set_key")), FILTER_BITS)
    found = _windows(docs, "doc_id", width, widths, wanted).distinct()
    both = found.join(items.select("h", "width", "item_id", F.col("at").alias("item_at"), F.col("slots").alias("item_slots")), ["h", "width"])
    both = stored(both.withColumn("offset", F.col("at") - F.col("item_at")), "matches")
    place = ["doc_id", "item_id", "offset"]
    runs = both.groupBy(*place).agg(F.countDistinct("item_at").alias("n")).join(_agreement(both, place), place, "left").join(sizes, "item_id")
    share = F.col("n") / F.col("windows")
    return runs.filter((share >= least) & (F.coalesce("agreement", F.lit(1.0)) >= 0.8)).groupBy("doc_id", "item_id").agg(
        F.max(share).alias("share"), F.min(F.coalesce("other", F.lit(False))).alias("reworded"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; those without a doc_id stay."""
    return docs.join(leaked_items(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def leaked_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaks of the whole ``benchmark`` table in the whole ``documents`` table."""
    return leaked_items(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark")))
