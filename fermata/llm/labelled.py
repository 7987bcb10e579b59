"""Bounded samples of labelled documents to learn from, drawn per class so that a rare class is not missed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fermata.llm.storage import stored


def sample_by_class(docs: DataFrame, known: DataFrame, label: str, most: int) -> tuple[DataFrame, float]:
    """At most ``most`` rows of ``known`` (doc_id and ``label``, 0 or 1), and the share of label 1 among all.

    Only labels of documents in ``docs`` count. Either class gives half of the sample, or all its rows
    if they are fewer, and then the other one fills up; the rows are those whose ids hash lowest.
    """
    known = stored(known.join(docs.select("doc_id"), "doc_id", "left_semi"), "known-labels")
    counts = {0: 0, 1: 0} | dict(map(tuple, known.groupBy(label).count().collect()))
    zeros, ones = (known.filter(F.col(label) == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max(most // 2, most - counts[1 - c]))
                   for c in (0, 1))
    return zeros.union(ones), counts[1] / max(1, counts[0] + counts[1])


def odds_ratio(share: float, sampled: float) -> float:
    """What the odds of label 1 in the sample must be multiplied by to be those among all labels."""
    return share / (1 - share) * (1 - sampled) / sampled
