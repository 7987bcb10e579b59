"""Token-id files with keyed access: raw ids per shard, and a minimal perfect hash over document keys.

A shard is two files. ``.ids`` holds the ids of its documents in key order, little-endian unsigned 16
or 32 bits each. ``.index`` (NumPy's npz) maps a key to its document without storing a search
structure: a chain of bit arrays, each of which places the keys that collide with no other and passes
the rest on, gives every key its own slot from 0 to n - 1. The slot holds a 32-bit fingerprint, which
turns away keys the shard does not hold, and the document's number; ``ends`` gives its ids.

Files go to storage that all executors share, by a path that Arrow's file systems can open. A task
that runs again writes new files; the table of shards names those of the tasks that counted.
"""

from __future__ import annotations

import io
import os
import re
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fermata.llm.storage import new_folder, stored
from fermata.llm.words import chunks, mix

NO_KEY = -(1 << 63)  # stands for a null key
MOST_WORDS = 1_000_000


@dataclass
class PerfectHash:
    """Slots 0 to n - 1 for n distinct 64-bit keys; any other key may get any slot or -1.

    A key's slot is the number of set bits before its own one: those before its block of 64 are stored,
    so that a lookup takes the same time in a table of any size.
    """

    sizes: np.ndarray  # bits of each level, a multiple of 64
    blocks: np.ndarray  # the bits of all levels
    before: np.ndarray  # set bits before each block

    @staticmethod
    def places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = [np.zeros(0, bool)]
        while len(keys):
            places = cls.places(keys, len(levels) - 1, size := 64 * -(-len(keys) // 32))
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[places]]
        blocks = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        counts = np.bitwise_count(blocks).astype(np.int64)
        return cls(np.array([len(x) for x in levels[1:]], np.int64), blocks, np.cumsum(counts) - counts)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        out, waiting, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            places = start + self.places(keys[waiting], level, size)
            block, bit = self.blocks[places >> 6], (places & 63).astype(np.uint64)
            found = (block >> bit) & np.uint64(1) == 1
            lower = block & ((np.uint64(1) << bit) - np.uint64(1))
            out[waiting[found]] = (self.before[places >> 6] + np.bitwise_count(lower))[found]
            waiting, start = waiting[~found], start + size
        return out


def _keys(values: np.ndarray) -> np.ndarray:
    return mix(values.astype(np.int64).view(np.uint64))


def index_bytes(keys: np.ndarray, ends: np.ndarray) -> bytes:
    """The index of documents whose sorted ``keys`` may repeat; ``ends`` are their last ids' ends."""
    distinct, first, times = np.unique(keys, return_index=True, return_counts=True)
    table = PerfectHash.build(_keys(distinct))
    slots = table.slots(_keys(distinct))
    out = {"fingerprint": np.zeros(len(distinct), np.uint32), "first": np.zeros(len(distinct), np.int64),
           "times": np.zeros(len(distinct), np.int64)}
    for name, values in (("fingerprint", _keys(distinct) >> np.uint64(32)), ("first", first), ("times", times)):
        out[name][slots] = values
    np.savez(buffer := io.BytesIO(), keys=keys, ends=ends, sizes=table.sizes, blocks=table.blocks, before=table.before, **out)
    return buffer.getvalue()


class Shard:
    """Keyed access to one shard's documents."""

    def __init__(self, path: str, id_bytes: int):
        store, at = fs.FileSystem.from_uri(path)
        with store.open_input_file(f"{at}.index") as file:
            self.index = dict(np.load(io.BytesIO(file.read())))
        self.table = PerfectHash(*(self.index[x] for x in ("sizes", "blocks", "before")))
        self.ids, self.id_bytes = store.open_input_file(f"{at}.ids"), id_bytes

    def documents(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key the number of its first document, -1 if there is none, and how many it has."""
        hashes = _keys(keys)
        slots = self.table.slots(hashes)
        known = (slots >= 0) & (self.index["fingerprint"][slots] == hashes >> np.uint64(32))
        return np.where(known, self.index["first"][slots], -1), np.where(known, self.index["times"][slots], 0)

    def read(self, document: int) -> np.ndarray:
        start, end = int(self.index["ends"][document - 1]) if document else 0, int(self.index["ends"][document])
        data = self.ids.read_at((end - start) * self.id_bytes, start * self.id_bytes)
        return np.frombuffer(data, f"<u{self.id_bytes}").astype("<u4")


class WordEncoder:
    """Ids of whole texts from a tokenizer that drops white space and never joins text across it.

    Such a tokenizer gives a text the ids of its words, so each distinct word is encoded once and kept.
    A word that is letters and then marks is encoded as these two, which the tokenizer separates too.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        same = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in same]
        self.characters = {b: 256 + i for i, b in enumerate(rest)}  # how byte-level models spell the bytes
        self.clear()

    def clear(self) -> None:
        self.rows, self.parts = {}, {}
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)  # ids of row i: starts[i] to starts[i + 1]

    def part(self, text: str) -> list[int]:
        found = self.parts.get(text)
        if found is None:
            lower = text.lower()
            if lower.isalpha() and "Σ" not in text and unicodedata.is_normalized("NFC", text):
                spelt = lower.encode().decode("latin-1").translate(self.characters)
                found = [x.id for x in self.tokenizer.model.tokenize(spelt)]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            self.parts[text] = found
        return found

    def add(self, new: list[str]) -> None:
        """Encode words that have no row yet, and give them the next rows."""
        ids, ends = [], []
        for word in new:
            split = re.fullmatch(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]*)", word)
            for part in filter(None, split.groups() if split else [word]):
                ids.extend(self.part(part))
            ends.append(len(ids))
        self.rows.update(zip(new, range(len(self.starts) - 1, len(self.starts) - 1 + len(new))))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.array(ends, np.int64)])
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids together, and how many each text has."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
        coded = words.flatten().dictionary_encode()
        if len(self.rows) > MOST_WORDS:
            self.clear()
        distinct = coded.dictionary.to_pylist()
        self.add([w for w in distinct if w not in self.rows])
        rows = np.array([self.rows[w] for w in distinct], np.int64)
        starts, ids = self.starts, self.ids
        row = rows[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.int64)
        lengths = starts[row + 1] - starts[row]
        ends = np.cumsum(lengths)
        at = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts[row] - ends + lengths, lengths)
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])]
        return ids[at], np.diff(bounds)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every whole text, write it to ``folder`` in doc_id order, and return the table of shards.

    ``tokenizer`` is the path of a file of the tokenizers library, read on the executors, for a
    tokenizer as ``WordEncoder`` needs it. Each document ends with ``end_id``. Null and empty texts
    hold the end id alone; documents without an id come first; repeated ids follow one another.
    An id takes two bytes, or four if the vocabulary needs them. Other columns are not stored. Returns
    path, id_bytes, first_key, n_docs, n_ids and start (ids in all shards before).
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, lengths = word_encoder(tokenizer), [], []
        id_bytes = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        store, at = fs.FileSystem.from_uri(path := f"{folder}/{uuid4().hex}")
        store.create_dir(os.path.dirname(at), recursive=True)
        with store.open_output_stream(f"{at}.ids") as out:
            for batch in chunks(batches):
                ids, sizes = encoder.encode(batch.column("text"))
                out.write(np.insert(ids, np.cumsum(sizes), end_id).astype(f"<u{id_bytes}").tobytes())
                keys.append(pc.fill_null(batch.column("doc_id"), NO_KEY).to_numpy(zero_copy_only=False))
                lengths.append(sizes + 1)
        if not keys:
            store.delete_file(f"{at}.ids")
            return
        keys, ends = np.concatenate(keys), np.cumsum(np.concatenate(lengths))
        with store.open_output_stream(f"{at}.index") as out:
            out.write(index_bytes(keys, ends))
        yield pa.RecordBatch.from_pylist([{"path": path, "id_bytes": id_bytes, "first_key": int(keys[0]),
                                           "n_docs": len(keys), "n_ids": int(ends[-1])}])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = stored(rows.mapInArrow(write, "path string, id_bytes long, first_key long, n_docs long, n_ids long"), "shards")
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_shards(shards: DataFrame) -> DataFrame:
    """Look up every document by its key and read its ids back: doc_id, start, n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (x for batch in batches for x in batch.to_pylist()):
            shard, rows = Shard(row["path"], row["id_bytes"]), []
            keys = np.unique(shard.index["keys"])
            for key, first, times in zip(keys.tolist(), *(x.tolist() for x in shard.documents(keys))):
                for document in range(first, first + times):
                    ids = shard.read(document)
                    end = row["start"] + int(shard.index["ends"][document])
                    rows.append((None if key == NO_KEY else key, end - len(ids), len(ids), zlib.crc32(ids.tobytes())))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.repartition(max(1, shards.count()), "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode the whole ``documents`` table with ``$TOKENIZER_DIR/word_bpe_49k.json`` and read it back."""
    shards = write_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), new_folder(spark, "token-ids"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return read_shards(shards)
