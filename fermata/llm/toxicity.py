"""Toxicity as an ordinal grade: cumulative-link regression over sparse text features.

Features are hashed words and word beginnings, which inflected forms of a word share. One weight per
feature is shared by all thresholds: P(grade > k) = sigmoid(w . x - t_k), with
t_1 < t_2 < t_3. The expected severity is the sum of these probabilities, from 0 (clean) to 3.

Labels say toxic or not. The grades of toxic documents come from how dense their telling words are:
words that many more toxic than clean labelled documents hold. The densest third has grade 3.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.llm.labelled import odds_ratio, sample_by_class
from fermata.llm.words import BYTE_VALUES, WHITE_SPACE, Words, chunks, mix, words

BITS = 18
GRADES = 3
BEGINNINGS = (4, 5)
MARKS = WHITE_SPACE | np.isin(np.arange(256), [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])


def beginnings(found: Words, length: int) -> np.ndarray:
    """A hash of the first ``length`` bytes of each word, or of the whole word if it is shorter."""
    out = np.full(len(found.starts), length, np.uint64)
    for i in range(length):
        at = np.minimum(found.starts + i, len(found.data) - 1)
        out = mix(out + np.where(found.starts + i < found.ends, BYTE_VALUES[found.data[at]], np.uint64(0)))
    return out


@dataclass
class Sparse:
    """Features of texts: slot and value of each, and where each text's features begin."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Sparse:
        found = words(texts, MARKS)
        hashes = np.concatenate([found.hashes, *[beginnings(found, n) for n in BEGINNINGS]])
        text = np.tile(np.repeat(np.arange(len(texts)), np.diff(found.bounds)), 1 + len(BEGINNINGS))
        pairs, times = np.unique(text << BITS | (hashes >> np.uint64(64 - BITS)).astype(np.int64), return_counts=True)
        return cls(pairs & ((1 << BITS) - 1), np.log1p(times), np.searchsorted(pairs >> BITS, np.arange(len(texts) + 1)))

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, self.values * weights[self.slots], len(self.bounds) - 1)


def grades(x: Sparse, toxic: np.ndarray) -> np.ndarray:
    """0 for clean texts; 1 to 3 for toxic ones by the density of words that tell them from clean ones."""
    bad = toxic[x.owner]
    often = np.bincount(x.slots[bad], minlength=1 << BITS) / max(1, toxic.sum())
    else_ = (np.bincount(x.slots[~bad], minlength=1 << BITS) + 1) / (1 + (~toxic).sum())
    density = x.dot(((often > 0.02) & (often > 5 * else_)).astype(float))
    cuts = np.quantile(density[toxic], np.arange(1, GRADES) / GRADES)
    return np.where(toxic, 1 + np.searchsorted(cuts, density, "right"), 0)


def telling(x: Sparse, toxic: np.ndarray, least: float = 3.0) -> Sparse:
    """``x`` with only the features whose shares in toxic and clean texts differ by ``least`` standard errors."""
    bad = toxic[x.owner]
    a, b = np.bincount(x.slots[bad], minlength=1 << BITS), np.bincount(x.slots[~bad], minlength=1 << BITS)
    n, m = toxic.sum(), (~toxic).sum()
    share = (a + b) / (n + m)
    error = np.sqrt(share * (1 - share) * (1 / n + 1 / m)) + 1e-12
    kept = (np.abs(a / n - b / m) > least * error)[x.slots]
    return Sparse(x.slots[kept], x.values[kept], np.concatenate([[0], np.cumsum(kept)])[x.bounds])


@dataclass
class CumulativeLink:
    weights: np.ndarray
    thresholds: np.ndarray
    odds: float = 1.0  # the odds of toxic texts at large, as a multiple of those in the sample

    @classmethod
    def fit(cls, x: Sparse, grade: np.ndarray, steps: int = 200, rate: float = 0.1, ridge: float = 1e-4) -> CumulativeLink:
        """Adam on the mean log loss of the ordered thresholds, with a ridge penalty on the weights."""
        above = (grade[:, None] > np.arange(GRADES)).astype(float)
        share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
        start = np.log(1 / share - 1)
        state = np.concatenate([np.zeros(1 << BITS), start[:1], np.log(np.maximum(np.diff(start), 0.1))])
        first, second, owner, used = np.zeros(len(state)), np.zeros(len(state)), x.owner, 1 << BITS
        for step in range(1, steps + 1):
            gaps = np.exp(state[used + 1:])
            limits = state[used] + np.concatenate([[0], np.cumsum(gaps)])
            error = (1 / (1 + np.exp(np.clip(limits - x.dot(state[:used])[:, None], -30, 30))) - above) / len(grade)
            slope = np.zeros(len(state))
            slope[:used] = np.bincount(x.slots, x.values * error.sum(axis=1)[owner], used) + ridge * state[:used]
            by_limit = -error.sum(axis=0)
            slope[used], slope[used + 1:] = by_limit.sum(), gaps * np.cumsum(by_limit[::-1])[::-1][1:]
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope * slope
            state -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        return cls(state[:used], state[used] + np.concatenate([[0], np.cumsum(np.exp(state[used + 1:]))]))

    def above(self, x: Sparse) -> np.ndarray:
        """P(grade > k) for k = 0, 1, 2, one row per text."""
        sampled = 1 / (1 + np.exp(np.clip(self.thresholds - x.dot(self.weights)[:, None], -30, 30)))
        return sampled * self.odds / (1 + sampled[:, :1] * (self.odds - 1))


def train(docs: DataFrame, labels: DataFrame, most: int = 6000) -> CumulativeLink | None:
    """Fit on at most ``most`` labelled documents, drawn per class.

    Probabilities are those for the classes' shares among all labels. They are corrected after the fit,
    as weights in it would leave a rare class too little weight against the ridge penalty.

    ``labels`` has doc_id and toxic (0 or 1); null labels don't count, and of several for one id the
    highest counts. Returns None unless at least eight documents of either kind have labels.
    """
    known = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sample, share = sample_by_class(docs, known, "toxic", most)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            x, n = Sparse.of(batch.column("text")), batch.num_rows
            cut = [slice(a, b) for a, b in zip(x.bounds[:-1], x.bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array([x.slots[c].astype("<i4").tobytes() for c in cut], pa.binary()),
                 pa.array([x.values[c].astype("<f4").tobytes() for c in cut], pa.binary())], ["doc_id", "toxic", "slots", "values"])

    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")
    rows = chosen.select("doc_id", "text", "toxic").mapInArrow(features, "doc_id long, toxic int, slots binary, values binary").toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    toxic = rows.toxic.to_numpy() == 1
    if min(toxic.sum(), (~toxic).sum()) < 8:
        return None
    sizes = rows.slots.map(len).to_numpy() // 4
    x = Sparse(np.frombuffer(b"".join(rows.slots), "<i4").astype(np.int64), np.frombuffer(b"".join(rows["values"]), "<f4"),
               np.concatenate([[0], np.cumsum(sizes)]))
    x = telling(x, toxic)
    model = CumulativeLink.fit(x, grades(x, toxic))
    model.odds = odds_ratio(share, toxic.mean())
    return model


def with_severity(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """One row per document: doc_id, severity (0 to 3), grade, toxic (grade > 0).

    ``severity`` is the expected grade; ``grade`` is the highest that has a probability of ``least``.

    Null and empty texts have severity 0. Without enough labels to learn from, severity and grade are
    null and nothing is toxic. Repeated rows are scored alike; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            if model.value is None:
                nothing = pa.nulls(batch.num_rows)
                severity, grade, toxic = nothing.cast(pa.float64()), nothing.cast(pa.int64()), np.zeros(batch.num_rows, bool)
            else:
                x = Sparse.of(batch.column("text"))
                above = model.value.above(x) * (np.diff(x.bounds) > 0)[:, None]
                severity, grade = above.sum(axis=1), (above >= least).sum(axis=1)
                toxic = grade > 0
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(severity), pa.array(grade), pa.array(toxic)],
                                             ["doc_id", "severity", "grade", "toxic"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, severity double, grade long, toxic boolean")


def severity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from ``labels``."""
    return with_severity(*(spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels")))
