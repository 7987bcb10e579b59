"""Language of texts by a convolutional network over their bytes.

A text is cut into windows of ``WINDOW`` bytes. Each byte has a learned vector; filters of several widths
slide over them, each filter keeps its highest answer in the window, and a softmax over these gives the
languages' probabilities. A text's language is the one that its windows favour together.

The network is trained in numpy on the windows of a bounded sample: at most ``PER_LANGUAGE`` labelled texts
of each language and ``PER_TEXT`` windows of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fermata.llm.words import chunks, text_bytes

WINDOW = 128
WIDTHS = (2, 3, 4, 5)
FILTERS = 8  # of each width
BYTE_SIZE = 8
NOTHING = 256  # stands after the end of a text
PER_LANGUAGE, PER_TEXT = 800, 6
PASSES, BATCH, RATE = 8, 64, 0.004
AT_ONCE = 256  # windows answered together, which bounds memory whatever a text's length
UNKNOWN = "und"


def windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes from each start on, ``NOTHING`` from its end on, with room for the widest filter."""
    at = starts[:, None] + np.arange(WINDOW + max(WIDTHS) - 1)
    return np.where(at < np.minimum(ends, starts + WINDOW)[:, None], data[np.minimum(at, len(data) - 1)], NOTHING)


@dataclass
class Network:
    """Weights; ``filters`` has a row for each of a widest filter's inputs, zero where a filter is narrower."""

    languages: list[str]
    letters: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def inputs(self, x: np.ndarray) -> np.ndarray:
        """For each window and position, the vectors of the bytes that a filter there covers."""
        v = self.letters[x]
        n, _, size = v.shape
        step = v.strides[1]
        return np.lib.stride_tricks.as_strided(v, (n, WINDOW, size * max(WIDTHS)), (v.strides[0], step, v.strides[2]))

    def highest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's answers in each window: all of them, and the highest."""
        answers = self.inputs(x).reshape(-1, len(self.filters)) @ self.filters
        answers = answers.reshape(len(x), WINDOW, -1)
        return answers, np.maximum(answers.max(axis=1) + self.bias, 0)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """Log probability of each language for each window."""
        scores = self.highest(x)[1] @ self.out + self.out_bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def train(x: np.ndarray, y: np.ndarray, languages: list[str], seed: int = 1) -> Network:
    """Fit the network to windows ``x`` with language numbers ``y`` by Adam steps on the log loss."""
    rng, width, n = np.random.default_rng(seed), max(WIDTHS), FILTERS * len(WIDTHS)

    def start(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / shape[0] ** 0.5).astype(np.float32)

    covered = np.repeat(np.arange(width)[:, None] < np.repeat(WIDTHS, FILTERS), BYTE_SIZE, axis=0)
    letters = rng.standard_normal((NOTHING + 1, BYTE_SIZE)).astype(np.float32) / 2
    letters[NOTHING] = 0
    net = Network(languages, letters, start(width * BYTE_SIZE, n) * covered, np.zeros(n, np.float32),
                  start(n, len(languages)), np.zeros(len(languages), np.float32))
    weights = [net.letters, net.filters, net.bias, net.out, net.out_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(PASSES):
        order = rng.permutation(len(x))
        for at in range(0, len(x), BATCH):
            some = order[at:at + BATCH]
            answers, high = net.highest(x[some])
            error = np.exp(net.log_odds(x[some]))
            error[np.arange(len(some)), y[some]] -= 1
            error /= len(some)
            back = (error @ net.out.T) * (high > 0)
            # Only the position of a filter's highest answer learns.
            seen = x[some][np.arange(len(some))[:, None, None], answers.argmax(axis=1)[..., None] + np.arange(width)]
            covers = net.letters[seen].reshape(len(some), n, -1)
            to_letters = np.zeros_like(net.letters)
            np.add.at(to_letters, seen, (back[..., None] * net.filters.T).reshape(*seen.shape, BYTE_SIZE))
            to_letters[NOTHING] = 0
            slopes = [to_letters, np.einsum("bf,bfi->if", back, covers) * covered, back.sum(axis=0), high.T @ error, error.sum(axis=0)]
            step += 1
            for w, s, a, b in zip(weights, slopes, first, second):
                a += 0.1 * (s - a)
                b += 0.001 * (s * s - b)
                w -= RATE * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
    return net


def learn(labelled: DataFrame, text: str, language: str) -> Network | None:
    """A network trained on a sample of the rows that have a text and a language; None without such rows.

    Of each language the texts with the lowest hashes are taken, so repeated rows, ties and row order
    don't change the sample. Windows are spread evenly over a text.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).filter("text <> '' and language is not null")
    lowest = Window.partitionBy("language").orderBy("hash")
    chosen = (rows.select("language", F.xxhash64("text", "language").alias("hash")).distinct()
              .withColumn("place", F.row_number().over(lowest)).filter(F.col("place") <= PER_LANGUAGE))
    rows = (rows.withColumn("hash", F.xxhash64("text", "language")).join(F.broadcast(chosen.select("hash")), "hash", "left_semi"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            data, offsets = text_bytes(batch.column("text"))
            starts = [np.unique(np.linspace(a, max(a, b - WINDOW), PER_TEXT).astype(np.int64)) for a, b in zip(offsets, offsets[1:])]
            owner = np.repeat(np.arange(len(starts)), [len(s) for s in starts])
            found = windows(data, np.concatenate(starts), offsets[1:][owner]).astype(np.int16)
            owner = pa.array(owner)
            yield pa.record_batch([batch.column("hash").take(owner), batch.column("language").take(owner),
                                   pa.array([w.tobytes() for w in found], pa.binary())], ["hash", "language", "window"])

    sample = rows.mapInArrow(cut, "hash long, language string, window binary").distinct().toArrow().sort_by(
        [("language", "ascending"), ("hash", "ascending"), ("window", "ascending")])
    if not sample.num_rows:
        return None
    coded = sample.column("language").combine_chunks().dictionary_encode()
    x = np.frombuffer(b"".join(sample.column("window").to_pylist()), np.int16).reshape(sample.num_rows, -1)
    return train(x, coded.indices.to_numpy(), coded.dictionary.to_pylist())


def with_language(docs: DataFrame, key: str, text: str, network: Network | None, *kept: Column) -> DataFrame:
    """``key``, the columns ``kept``, ``lang_pred`` and ``score`` (its probability) for each of ``docs``.

    The language is ``und``, with score 0, for a text that is null or has no letters, and for every text if
    nothing was learned. Whole texts count, each window by its length. Rows are independent of each other.
    """
    rows = docs.select(F.col(key).alias("_key"), *[c.alias(f"_kept{i}") for i, c in enumerate(kept)],
                       F.when(F.col(text).rlike(r"\p{L}") & F.lit(network is not None), F.col(text)).alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            data, offsets = text_bytes(batch.column("text"))
            sizes = np.diff(offsets)
            counts = -(-sizes // WINDOW)
            owner = np.repeat(np.arange(len(sizes)), counts)
            starts = offsets[owner] + WINDOW * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
            total = np.zeros((len(sizes), len(network.languages) if network else 1))
            for at in range(0, len(starts), AT_ONCE):
                some = slice(at, at + AT_ONCE)
                left = np.minimum(offsets[owner[some] + 1] - starts[some], WINDOW)
                np.add.at(total, owner[some], network.log_odds(windows(data, starts[some], offsets[owner[some] + 1])) * left[:, None])
            odds = np.exp(total / np.maximum(sizes, 1)[:, None])
            best = odds.argmax(axis=1)
            score = np.where(sizes > 0, odds[np.arange(len(best)), best] / odds.sum(axis=1), 0)
            names = [network.languages[b] if size else UNKNOWN for b, size in zip(best, sizes)]
            yield pa.record_batch([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(score)],
                                  [*batch.schema.names[:-1], "lang_pred", "score"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    found = rows.mapInArrow(judge, f"{schema}, lang_pred string, score double")
    names = [key, *[docs.select(c).columns[0] for c in kept], "lang_pred", "score"]
    return found.toDF(*names)


def documents_language(spark, sf_dir: str) -> DataFrame:
    """Predicted language of all documents; a fifth of them, by their ids' checksum, is held out from training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out")
    return with_language(docs, "doc_id", "text", learn(docs.filter(~held_out), "text", "lang"), held_out)
