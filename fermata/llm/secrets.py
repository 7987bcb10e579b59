"""Secret scan through a trigram index: only texts that can match a rule meet its regular expression.

Each rule's expression yields a Boolean query of lower-cased trigrams that every match must contain.
Each segment of documents gets an inverted index of the trigrams that the queries name; a rule's
candidates are the intersection (and union) of their postings, and the expression verifies them. A
rule without mandatory trigrams scans every text. Segments are independent, so the scan needs no shuffle.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fermata.llm.words import chunks, text_bytes


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` of which ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
#: Keys that services issue in a fixed format, and private keys.
KEY_RULES = (
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", "[sr]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", "-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
)
MOST_STRINGS = 64

Query = list[set[frozenset[str]]]  # all clauses hold; a clause holds if all trigrams of one member occur


def _strings(item: tuple) -> set[str] | None:
    """All lower-cased strings that a part of an expression matches, or None if there are many."""
    kind, value = item
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {""}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _sequence(value[-1])
    if kind is op.BRANCH:
        parts = [_sequence(x) for x in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.MAX_REPEAT and value[:2] == (0, 1):
        inner = _sequence(value[2])
        return None if inner is None else inner | {""}
    return None


def _sequence(items: list) -> set[str] | None:
    out = {""}
    for item in items:
        if (more := _strings(item)) is None or len(out) * len(more) > MOST_STRINGS:
            return None
        out = {a + b for a, b in product(out, more)}
    return out


def trigram_query(pattern: str) -> Query:
    """Trigrams that every match of ``pattern`` contains; an empty query says nothing."""
    clauses: Query = []

    def close(run: set[str]) -> None:
        if all(len(x) > 2 for x in run):
            clauses.append({frozenset(x[i:i + 3] for i in range(len(x) - 2)) for x in run})

    def walk(items: list) -> None:
        run = {""}
        for item in items:
            more = _strings(item)
            if more is not None and len(run) * len(more) <= MOST_STRINGS:
                run = {a + b for a, b in product(run, more)}
                continue
            close(run)
            run = more or {""}
            if more is None and item[0] is op.SUBPATTERN:
                walk(item[1][-1])
            elif more is None and item[0] is op.MAX_REPEAT and item[1][0] > 0:
                walk(item[1][2])
        close(run)

    walk(list(_parser.parse(pattern)))
    return clauses


def _code(trigram: str) -> int:
    return int.from_bytes(trigram.encode("latin-1"), "big")


def trigram_index(texts: pa.Array, wanted: np.ndarray) -> dict[int, np.ndarray]:
    """Postings of a segment: for each ``wanted`` trigram that occurs, the sorted numbers of its texts."""
    data, offsets = text_bytes(texts)
    if len(data) < 3:
        return {}
    lower = np.where((data > 64) & (data < 91), data + 32, data).astype(np.uint32)
    codes = (lower[:-2] << 16) | (lower[1:-1] << 8) | lower[2:]
    named = np.zeros(1 << 24, bool)
    named[wanted] = True
    at = np.flatnonzero(named[codes])
    text = np.searchsorted(offsets, at, "right") - 1
    within = at + 2 < offsets[text + 1]
    pairs = np.unique(codes[at[within]].astype(np.int64) << 32 | text[within])
    found, first = np.unique(pairs >> 32, return_index=True)
    return dict(zip(found.tolist(), np.split(pairs & 0xFFFFFFFF, first[1:])))


def candidates(query: Query, index: dict[int, np.ndarray], n: int) -> np.ndarray:
    """Numbers of the segment's ``n`` texts that satisfy ``query``."""
    none = np.zeros(0, np.int64)
    out = np.arange(n)
    for clause in query:
        members = [reduce(np.intersect1d, [index.get(_code(t), none) for t in sorted(one)]) for one in clause]
        out = np.intersect1d(out, reduce(np.union1d, members))
    return out


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """One row per document: doc_id and ``found``, an array of (kind, start, end).

    Positions count code points; the end is exclusive. Matches of a rule do not overlap; they are
    ordered by start, then as the rules are listed. Null and empty texts have none.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    wanted = np.array(sorted({_code(t) for q in queries for clause in q for one in clause for t in one}), np.int64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [re.compile(r.pattern) for r in rules]
        for batch in chunks(batches):
            texts = batch.column("text")
            index, found = trigram_index(texts, wanted), [[] for _ in range(len(texts))]
            plain = texts.to_pylist()
            for number, (rule, expression, query) in enumerate(zip(rules, compiled, queries)):
                for i in candidates(query, index, len(texts)).tolist():
                    found[i].extend((m.start(), number, m.end()) for m in expression.finditer(plain[i] or "")
                                    if len(m[rule.group]) >= rule.least)
            spans = [[{"kind": rules[k].kind, "start": s, "end": e} for s, k, e in sorted(x)] for x in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, found array<struct<kind: string, start: long, end: long>>")


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every row of ``documents``: counts per base kind, a digest of these, and all spans."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"), BASE_RULES + KEY_RULES)
    base = [r.kind for r in BASE_RULES]

    def joined(spans: str) -> str:
        return f"array_join(transform({spans}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')"

    own = f"filter(found, x -> x.kind in ({', '.join(repr(k) for k in base)}))"
    return found.select("doc_id", *[F.expr(f"size(filter(found, x -> x.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in base],
                        F.sha2(F.expr(joined(own)), 256).alias("base_sha256"), F.expr(joined("found")).alias("spans"))
