"""Unigram encoding and decoding with a SentencePiece vocabulary.

A text's best segmentation is the one whose pieces have the largest sum of log scores. A double-array
trie over the pieces' bytes finds all pieces that start at a position, and the Viterbi algorithm picks
the best path. As no piece crosses from a word into the space before the next one, each distinct word
of a chunk is segmented once, and all of them advance through trie and path search together.

A space stands for the vocabulary's white-space marker, and one goes before each text. Characters
that no piece covers become byte pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from fermata.llm.words import chunks, text_bytes

MARKER = "▁"
UNKNOWN_PENALTY = 10.0


class Trie:
    """Double-array trie: from state s, byte b leads to t = base[s] + b + 1 if check[t] == s."""

    def __init__(self, entries: dict[bytes, int]):
        size = 4 * sum(len(k) for k in entries) + 1024
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        children: dict[bytes, list[int]] = {}
        for key in entries:
            for i in range(len(key)):
                children.setdefault(key[:i], []).append(key[i])
        taken, free, tail, queue, top = bytearray(size), 257, 257, [(b"", 0)], 514
        for prefix, state in queue:
            self.value[state] = entries.get(prefix, -1)
            following = sorted(set(children.get(prefix, ())))
            if not following:
                continue
            while taken[free]:
                free += 1
            # Single children fill the gaps; larger families go behind the last one, where most places are free.
            at = max(0, (free if len(following) == 1 else tail) - following[0] - 1)
            while any(taken[at + b + 1] for b in following):
                at += 1
            tail = tail if len(following) == 1 else max(tail, at + following[0] + 1)
            self.base[state] = at
            for b in following:
                taken[at + b + 1] = 1
                self.check[at + b + 1] = state
                queue.append((prefix + bytes([b]), at + b + 1))
            top = max(top, at + 257)
        self.base, self.check, self.value = self.base[:top], self.check[:top], self.value[:top]


@dataclass
class Vocabulary:
    """Pieces as bytes, their log scores, and the ids of the pieces that stand for single bytes."""

    pieces: list[bytes]
    scores: np.ndarray
    bytes_at: np.ndarray
    trie: Trie

    @classmethod
    def load(cls, path: str, ranked: bool = True) -> Vocabulary:
        """Read a SentencePiece file.

        The scores of a BPE vocabulary only rank its pieces by merge order (``ranked``). The piece of
        rank r then gets the probability that Zipf's law gives it, 1 / r over the sum of all 1 / r.
        The scores of a unigram vocabulary are log probabilities already.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        single = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        pieces = [model.id_to_piece(i).replace(MARKER, " ").encode() for i in ids]
        usable = {p: i for i, p in enumerate(pieces) if i not in special and not model.is_byte(i)}
        if any(b" " in p.lstrip(b" ") for p in usable) or len(single) != 256:
            raise ValueError("the vocabulary needs all byte pieces, and none that goes on after a space")
        for i in special:
            pieces[i] = b""
        for value, i in single.items():
            pieces[i] = bytes([value])
        scores = np.array([model.get_score(i) for i in ids], np.float32)
        if ranked:
            rank = np.empty(len(scores))
            rank[np.argsort(-scores, kind="stable")] = np.arange(1, len(scores) + 1)
            scores = -np.log(rank * (1 / rank).sum()).astype(np.float32)
        return cls(pieces, scores, np.array([single[b] for b in range(256)], np.int32), Trie(usable))


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def segment(vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the best paths of words ``data[offsets[i]:offsets[i + 1]]``, and how many each word has."""
    trie, n = vocabulary.trie, len(data)
    word = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    character = np.diff(np.append(starts, n))
    at, state, step, edges = starts, np.zeros(len(starts), np.int64), 0, []
    origin = np.arange(len(starts))
    covered = np.zeros(len(starts), bool)
    while len(at):
        following = trie.base[state].astype(np.int64) + data[at] + 1
        follows = trie.check[following] == state
        at, origin, state = at[follows], origin[follows], following[follows]
        step += 1
        piece = trie.value[state]
        found = piece >= 0
        edges.append((origin[found], at[found] + 1, piece[found], vocabulary.scores[piece[found]]))
        covered[origin[found & (character[origin] == step)]] = True
        more = at + 1 < offsets[word[at] + 1]
        at, origin, state = at[more] + 1, origin[more], state[more]
    bare = np.flatnonzero(~covered)
    lowest = np.float32(vocabulary.scores.min() - UNKNOWN_PENALTY)
    edges.append((bare, starts[bare] + character[bare], np.full(len(bare), -1, np.int32), np.full(len(bare), lowest)))
    origin, end, piece, score = (np.concatenate(x) for x in zip(*edges))
    start = starts[origin]
    local = start - offsets[word[start]]
    order = np.argsort(local, kind="stable")
    start, end, piece, score = start[order], end[order], piece[order], score[order]
    slot, before = end + word[start], start + word[start]  # a word has a slot before its first byte and after each byte
    best = np.full(n + len(offsets), -np.inf, np.float32)
    best[offsets[:-1] + np.arange(len(offsets) - 1)] = 0
    back, by = np.zeros(len(best), np.int64), np.full(len(best), -1, np.int32)
    cuts = np.searchsorted(local[order], np.arange(int(local.max(initial=-1)) + 2))
    for i, j in zip(cuts[:-1], cuts[1:]):
        total = best[before[i:j]] + score[i:j]
        better = total > best[slot[i:j]]
        to = slot[i:j][better]
        best[to], back[to], by[to] = total[better], before[i:j][better], piece[i:j][better]
    first = offsets[:-1] + np.arange(len(offsets) - 1)
    place, active, taken = offsets[1:] + np.arange(len(offsets) - 1), np.arange(len(offsets) - 1), []
    while len(active := active[place[active] > first[active]]):
        here = place[active]
        taken.append((active, by[here], back[here] - active, here - back[here]))
        place[active] = back[here]
    if not taken:
        return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
    owner, ids, begin, length = (np.concatenate(x) for x in zip(*taken))
    order = np.argsort(begin, kind="stable")
    owner, ids, begin, length = owner[order], ids[order], begin[order], length[order]
    times = np.where(ids < 0, length, 1)
    ids, single = np.repeat(ids, times), vocabulary.bytes_at[data[_gather(begin, times)]]
    return np.where(ids < 0, single, ids), np.bincount(np.repeat(owner, times), minlength=len(offsets) - 1)


def encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    """Ids of each text; null and empty texts have none. A marker in a text counts as a space."""
    texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), MARKER, " ")
    space, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(space, texts, nothing))
    data, offsets = text_bytes(texts)
    space = data == 32
    cut = np.concatenate([space, [True]])
    cut[1:-1] &= ~space[:-1]
    cut[offsets] = True
    cuts = np.flatnonzero(cut)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [
        None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    coded = words.dictionary_encode()
    distinct = np.frombuffer(coded.dictionary.buffers()[1], np.int64)[:len(coded.dictionary) + 1]
    held = coded.dictionary.buffers()[2]
    ids, sizes = segment(vocabulary, np.frombuffer(held, np.uint8)[:distinct[-1]] if len(data) else data, distinct)
    code = coded.indices.to_numpy()
    begin = np.concatenate([[0], np.cumsum(sizes)])
    ends = np.concatenate([[0], np.cumsum(sizes[code])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(cuts, offsets)]),
                                    pa.array(ids[_gather(begin[code], sizes[code])].astype(np.int32)))


def decode(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """The texts that ids stand for, without the space that encoding puts first."""
    table = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)
    lengths = np.array([len(p) for p in vocabulary.pieces])
    begin = np.cumsum(lengths) - lengths
    flat = ids.flatten().to_numpy().astype(np.int64)
    data = table[_gather(begin[flat], lengths[flat])]
    ends = np.concatenate([[0], np.cumsum(lengths[flat])])[np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())])]
    whole = data.tobytes()
    return pa.array([whole[a:b].decode("utf-8", "replace").removeprefix(" ") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.string())


def with_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``ids`` (array<int>), ``n_ids`` and ``restored``: whether decoding gives the text back.

    ``model`` is the path of a SentencePiece file with byte pieces. Other columns pass through, but for
    ones of these three names, which are replaced. A null text counts as empty. A text with a literal
    white-space marker comes back with a space in its place, so it is not restored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model))
    docs = docs.drop("ids", "n_ids", "restored").withColumn("text", F.col("text").cast("string"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            ids = encode(vocabulary.value, batch.column("text"))
            restored = pc.equal(decode(vocabulary.value, ids), pc.fill_null(batch.column("text").cast(pa.string()), ""))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, pc.list_value_length(ids).cast(pa.int64()), restored],
                                             [*batch.schema.names, "ids", "n_ids", "restored"])

    schema = StructType([*docs.schema]).add("ids", ArrayType(IntegerType())).add("n_ids", "long").add("restored", "boolean")
    return docs.mapInArrow(pieces, schema)


def pieces_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of every row of ``documents`` with ``$TOKENIZER_DIR/piece_bpe_32k.model``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return with_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("text")
