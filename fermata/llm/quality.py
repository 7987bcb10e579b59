"""Document quality by co-training: a text-content and a metadata classifier teach each other.

Both are logistic regressions over a few dense features: one sees only the text, the other only the
record's language, source and size. They start from labelled documents. In each round either classifier
scores all unlabelled documents and labels those that it is surest of, and these train the other one.
Labelled documents kept aside then calibrate each view and weigh the two together.

Only the labelled documents are a sample, of a size that a parameter bounds; every document is scored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fermata.llm.labelled import odds_ratio, sample_by_class
from fermata.llm.storage import stored
from fermata.llm.words import chunks, text_bytes, words

LANGUAGES = ("en", "de", "fr", "es")
SOURCES = 16
ROUNDS = 5
GROWTH = 100  # documents that either view labels in a round
SURE = 3.0  # log odds from which a view counts as sure
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
UPPER = np.isin(np.arange(256), range(65, 91))
DIGIT = np.isin(np.arange(256), range(48, 58))
MARK = ~(LETTER | DIGIT | np.isin(np.arange(256), [9, 10, 11, 12, 13, 32]))


def content_features(texts: pa.Array) -> np.ndarray:
    """What the words, lines and characters of each text are like, one row per text.

    The first feature, the share of distinct words, is 0 only for a text without words.
    """
    found = words(texts)
    n = np.diff(found.bounds)
    safe, text = np.maximum(n, 1), np.repeat(np.arange(len(n)), n)

    def share(flags: np.ndarray) -> np.ndarray:
        return np.bincount(text, flags, len(n)) / safe

    def bytes_of(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[found.data])])
        return sums[found.ends] - sums[found.starts]

    again = np.zeros(len(text), bool)
    again[1:] = (found.hashes[1:] == found.hashes[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((found.hashes, text))
    new = np.ones(len(text), bool)
    new[1:] = (found.hashes[order][1:] != found.hashes[order][:-1]) | (text[1:] != text[:-1])
    letters, length = bytes_of(LETTER), found.ends - found.starts
    ends_in_mark = MARK[found.data[found.ends - 1]] if len(text) else np.zeros(0, bool)
    data, offsets = text_bytes(texts)
    size = np.maximum(np.diff(offsets), 1)

    def count(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(table[data])])[offsets])

    lines = count(np.arange(256) == 10) + 1
    return np.stack([share(new), share(again), share(length) / 10, share(letters == 0), share(ends_in_mark),
                     share((letters > 1) & (bytes_of(UPPER) == letters)), np.log(lines), np.log1p(size / lines),
                     count(UPPER) / size, count(MARK) / size, count(DIGIT) / size], axis=1)


def metadata_features(languages: pa.Array, sources: pa.Array, sizes: pa.Array) -> np.ndarray:
    """Language, source (one of SOURCES groups by hash) and size of each record, one row each; no text is read."""
    language = np.array([x or "" for x in languages.to_pylist()], object)
    group = np.array([-1 if x is None else crc32(x.encode()) % SOURCES for x in sources.to_pylist()], np.int64)
    size = pc.fill_null(sizes.cast(pa.float64()), 0.0).to_numpy(zero_copy_only=False)
    return np.stack([np.log1p(np.maximum(size, 0)), *[(language == x).astype(float) for x in LANGUAGES],
                     *[(group == x).astype(float) for x in range(SOURCES)]], axis=1)


@dataclass
class Logistic:
    """Logistic regression over standardised features and their squares, with a ridge penalty."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @staticmethod
    def spread(x: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
        z = np.clip((x - mean) / scale, -8, 8)
        return np.concatenate([z, z * z, np.ones((len(z), 1))], axis=1)

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> Logistic:
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        z = cls.spread(x, mean, scale)
        weights = np.zeros(z.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
            gradient = z.T @ (p - y) + ridge * weights
            change = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(weights)), gradient)
            weights -= change
            if np.abs(change).max() < 1e-6:
                break
        return cls(mean, scale, weights)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.spread(x, self.mean, self.scale) @ self.weights, -30, 30)


@dataclass
class CoTrained:
    views: tuple[Logistic, Logistic]
    together: Logistic

    @classmethod
    def fit(cls, labelled: tuple[np.ndarray, np.ndarray], y: np.ndarray, share: float,
            surest: Callable[[tuple[Logistic, Logistic], float, list[int]], Pseudo]) -> CoTrained:
        """``labelled`` holds both views' features of the same documents; ``share`` of all documents is good.

        ``surest(views, shift, used)`` returns the unlabelled documents that either view is surest of.
        """
        shift = float(np.log(odds_ratio(share, y.mean())))
        aside, used = np.arange(len(y)) % 4 == 0, []
        own = [[x[~aside] for x in labelled] for _ in range(2)]  # what each classifier learns from
        targets = [y[~aside], y[~aside]]
        for turn in range(ROUNDS + 1):
            views = tuple(Logistic.fit(own[v][v], targets[v]) for v in range(2))
            if turn == ROUNDS:
                break
            found = surest(views, shift, used)
            if not len(found.keys):
                break
            for teacher, pupil in ((0, 1), (1, 0)):
                taught = found.teacher == teacher
                own[pupil] = [np.concatenate([own[pupil][v], found.features[v][taught]]) for v in range(2)]
                targets[pupil] = np.concatenate([targets[pupil], found.good[taught]])
            used.extend(found.keys.tolist())
        together = Logistic.fit(np.stack([v.logit(x[aside]) for v, x in zip(views, labelled)], 1), y[aside])
        together.weights[-1] += shift
        return cls(views, together)

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        logits = np.stack([self.views[0].logit(content), self.views[1].logit(metadata)], axis=1)
        return 1 / (1 + np.exp(-self.together.logit(logits)))


@dataclass
class Pseudo:
    """Documents labelled by one view for the other: keys, the view that was sure, its label, and both views' features."""

    keys: np.ndarray
    teacher: np.ndarray
    good: np.ndarray
    features: tuple[np.ndarray, np.ndarray]


def _metadata(batch: pa.RecordBatch) -> np.ndarray:
    """Metadata of a batch of records; columns that it lacks count as null."""
    kinds = {"lang": pa.string(), "source": pa.string(), "n_chars": pa.int64()}
    return metadata_features(*(batch.column(c).cast(kind) if c in batch.schema.names else pa.nulls(batch.num_rows, kind)
                               for c, kind in kinds.items()))


def _features(docs: DataFrame) -> DataFrame:
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            both = [pa.array(x.tolist(), pa.list_(pa.float64())) for x in (content_features(batch.column("text")), _metadata(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *both], ["doc_id", "content", "metadata"])

    record = [c for c in ("lang", "source", "n_chars") if c in docs.columns]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *record).mapInArrow(
        features, "doc_id long, content array<double>, metadata array<double>")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _surest(pool: DataFrame, views: tuple[Logistic, Logistic], shift: float, used: list[int], share: float) -> Pseudo:
    """Of all rows of ``pool``, those that either view is surest of: GROWTH in all per view, split by ``share``.

    Each task passes on no more rows than can be among them.
    """
    most = {1: max(1, round(GROWTH * share)), 0: max(1, round(GROWTH * (1 - share)))}

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {(teacher, good): None for teacher in (0, 1) for good in (0, 1)}
        for batch in batches:
            free = batch.filter(pa.array(~np.isin(batch.column("doc_id").to_numpy(), used)))
            for teacher, name in enumerate(("content", "metadata")):
                logits = views[teacher].logit(_matrix(free.column(name), len(views[teacher].mean))) + shift
                for good in (0, 1):
                    sure = logits if good else -logits
                    best = np.lexsort((free.column("doc_id").to_numpy(), -sure))[:most[good]]
                    rows = pa.Table.from_batches([free.take(pa.array(best[sure[best] > SURE]))])
                    rows = rows.append_column("sure", pa.array(sure[best[sure[best] > SURE]]))
                    if held[teacher, good] is not None:
                        rows = pa.concat_tables([held[teacher, good], rows]).sort_by([("sure", "descending"), ("doc_id", "ascending")])
                    held[teacher, good] = rows.slice(0, most[good])
        for (teacher, good), rows in held.items():
            if rows is not None and len(rows):
                rows = rows.append_column("teacher", pa.array(np.full(len(rows), teacher, np.int32)))
                yield from rows.append_column("good", pa.array(np.full(len(rows), good, np.int32))).combine_chunks().to_batches()

    best = stored(pool.mapInArrow(pick, "doc_id long, content array<double>, metadata array<double>, sure double, teacher int, good int"), "surest")
    parts = [best.filter((F.col("teacher") == teacher) & (F.col("good") == good)).orderBy(F.desc("sure"), "doc_id").limit(n)
             for teacher in (0, 1) for good, n in most.items()]
    rows = reduce(DataFrame.union, parts).toPandas().sort_values(["teacher", "good", "sure", "doc_id"])
    return Pseudo(rows.doc_id.to_numpy(np.int64), rows.teacher.to_numpy(), rows.good.to_numpy(float),
                  tuple(np.array(rows[c].tolist()).reshape(-1, len(v.mean)) for c, v in zip(("content", "metadata"), views)))


def train(docs: DataFrame, labels: DataFrame, most: int = 4000) -> CoTrained | None:
    """Fit on at most ``most`` labelled documents, drawn per class, and the surest of all unlabelled ones.

    ``labels`` has doc_id and quality (0 or 1); null labels don't count, and of several for one id the
    lowest counts. Returns None unless at least eight documents of either class have labels.
    """
    known = labels.filter("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("good"))
    sample, share = sample_by_class(docs, known, "good", most)
    rows = _features(docs.join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi")).join(F.broadcast(sample), "doc_id").toPandas()
    y = rows.good.to_numpy(float)
    if min((y == 0).sum(), (y == 1).sum()) < 8:
        return None
    content, metadata = (np.array(rows[c].tolist()) for c in ("content", "metadata"))
    order = np.lexsort((*metadata.T, *content.T, y))  # the same folds for any order of rows
    pool = stored(_features(docs).filter("doc_id is not null").join(known, "doc_id", "left_anti"), "unlabelled")
    return CoTrained.fit((content[order], metadata[order]), y[order], share,
                         lambda views, shift, used: _surest(pool, views, shift, used, share))


def with_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` with ``quality`` (probability of being good) and ``keep`` (at least ``least``).

    Every document is scored. Null, empty and blank texts get 0 and are not kept. Without enough
    labels to learn from, quality is null and all other documents are kept. Metadata comes from columns
    lang, source and n_chars, as far as ``docs`` has them. Columns named quality or keep are replaced;
    repeated rows are scored alike.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))
    docs = docs.drop("quality", "keep").withColumn("text", F.col("text").cast("string"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            content = content_features(batch.column("text"))
            blank = content[:, 0] == 0
            if model.value is None:
                quality, keep = pa.array(np.where(blank, 0.0, np.nan), from_pandas=True), ~blank
            else:
                values = np.where(blank, 0, model.value.score(content, _metadata(batch)))
                quality, keep = pa.array(values), ~blank & (values >= least)
            yield pa.RecordBatch.from_arrays([*batch.columns, quality, pa.array(keep)], [*batch.schema.names, "quality", "keep"])

    return docs.mapInArrow(score, StructType([*docs.schema]).add("quality", "double").add("keep", "boolean"))


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every row of ``documents``, learned from ``labels``."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    return with_quality(docs, labels).select("doc_id", "quality", "keep")
