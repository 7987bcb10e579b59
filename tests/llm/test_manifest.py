"""Manifest proofs against a plain tree built in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fermata.llm.manifest import row_digest, with_proofs

SCHEMA = "doc_id long, lang string, text string, present string, leaf string, node string, _number int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def digest(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def path(nodes, i):
    """The top node, and for each level the run that holds node ``i`` or its parent, and its place there."""
    steps = []
    while len(nodes) > 1:
        steps.append((nodes[i - i % 8:i - i % 8 + 8], i % 8))
        nodes, i = [h(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)], i // 8
    return nodes[0], steps


def expected(rows):
    """{doc_id: results} for (doc_id, lang, text, present digest or None)."""
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = {lang: sorted((r[0], digest(r[0], r[2]), r[3]) for r in rows if r[1] == lang) for lang in langs}
    subroots = [path([leaf for _, leaf, _ in groups[lang]], 0)[0] for lang in langs]
    out = {}
    for g, lang in enumerate(langs):
        leaves = [leaf for _, leaf, _ in groups[lang]]
        root, top = path(subroots, g)
        for i, (doc_id, leaf, present) in enumerate(groups[lang]):
            steps = path(leaves, i)[1] + top
            node = present or leaf
            for run, k in steps:
                node = h(*run[:k], node, *run[k + 1:])
            out[doc_id] = (leaf, subroots[g], root, h(*[x for run, k in steps for x in run[:k] + run[k + 1:]]), node, node == root)
    return out


def proofs(frame, rows):
    df = frame([(*r, "clash", "clash", 1) for r in rows], SCHEMA).withColumn("leaf", row_digest(F.col("doc_id"), F.col("text")))
    return with_proofs(df, "doc_id", "lang").collect()


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 9, None: 1}, {"a": 4100, "Z": 65, None: 8, "é": 1, "": 3}, {f"l{i}": 1 + i % 3 for i in range(70)}])
def test_equals_tree_built_in_memory(frame, sizes):
    rows, i = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            i += 1
            text = [None, "", "Ünï 語 text", f"text {i}"][i % 4]
            rows.append((i * 7919 % 100_003, lang, text, "0" * 64 if i % 5 == 0 else None))
    got = proofs(frame, rows)
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == expected(rows)
    assert len(got) == len(rows)
    assert {r["doc_id"] for r in got if not r["verified"]} == {r[0] for r in rows if r[3]}


def test_repeated_rows_and_null_ids_have_places(frame):
    rows = [(1, "a", "x", None)] * 3 + [(None, "a", "y", None), (2**60 + 1, "a", None, None)]
    got = proofs(frame, rows)
    assert sorted((r["doc_id"] for r in got), key=str) == [1, 1, 1, 2**60 + 1, None]
    assert all(r["verified"] for r in got) and len({r["root"] for r in got}) == 1


def test_empty_table(frame):
    assert proofs(frame, []) == []
