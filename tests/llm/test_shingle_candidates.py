"""Candidates of the similarity join: nothing similar is ruled out, and short texts don't crowd together."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fermata.llm import jaccard


@pytest.mark.parametrize("size", [3, 7, 15, 16, 60, 500, 3000])
def test_similar_sets_share_a_signature_and_stay_possible(size):
    rng = np.random.default_rng(size)
    frequency = np.zeros(1 << 10, np.uint8)
    for _ in range(40):
        a = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2))
        b = a[rng.permutation(len(a))[:rng.integers(-(-3 * len(a) // 4), len(a) + 1)]]
        room = (len(a) * 4 // 3) - len(a) if len(b) == len(a) else 0
        b = np.unique(np.concatenate([b, rng.integers(0, 1 << 63, room).astype(np.uint64) * np.uint64(2)]))
        assert jaccard.similar([a, b], 75)[0, 1]
        signed = [set(jaccard.signatures(x >> jaccard.SHORT, frequency, 75).tolist()) for x in (a, b)]
        assert signed[0] & signed[1]
        assert jaccard.possible([jaccard.parity(x) for x in (a, b)], np.array([len(a), len(b)]), 75).all()


def test_bitmaps_rule_out_sets_that_share_a_passage():
    rng = np.random.default_rng(2)
    shared, own = rng.integers(0, 1 << 63, 100).astype(np.uint64), rng.integers(0, 1 << 63, (40, 400)).astype(np.uint64)
    sets = [np.concatenate([shared, x]) for x in own]
    assert not jaccard.possible([jaccard.parity(x) for x in sets], np.array([500] * 40), 75).any()


def test_short_texts_have_signatures_of_their_own():
    rng = np.random.default_rng(3)
    frequency = np.zeros(1 << 10, np.uint8)
    signed = [jaccard.signatures(rng.integers(0, 1 << 40, 3).astype(np.uint64), frequency, 75) for _ in range(2000)]
    assert len(np.unique(np.concatenate([np.unique(s) for s in signed]))) > 1990


def test_short_texts_equal_brute_force(frame):
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice(["a", "b", "c"], rng.integers(5, 13))) for _ in range(400)]
    got = {r["doc_id"]: r["component_id"] for r in jaccard.similar_documents(
        frame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("lang", F.lit("xx"))).collect()}
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    root = list(range(len(sets)))
    changed = True
    links = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            if root[i] != root[j]:
                root[i] = root[j] = min(root[i], root[j])
                changed = True
    assert got == dict(enumerate(root))
