"""Repeated passages by minimisers: only chosen positions of each text are kept and compared.

Of the 26 positions at which a window of 50 words has 25 words left, the one whose 25 words have the smallest name is
kept. Equal passages keep equal positions, about one in 13. ``repeats`` compares the words around them by
hash, and single windows where a passage may begin or end.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from casafeed.llm import words as W
from casafeed.llm.repeats import Runs, repeat_report, runs_of, window_starts

WINDOW = 50


def choose(names: np.ndarray, bounds: np.ndarray, window: int) -> Runs:
    """Anchor of each window: its half-window of smallest name, the leftmost if equal."""
    starts, size = window_starts(bounds, window), window // 2
    if not len(starts):
        return Runs(*np.zeros((4, 0), np.int64))
    sums, at = W.prefix_sums(names), np.arange(len(names) - size + 1)
    rank = W.span_names(sums, at, at + size)
    best, span = at, 1
    reach = window - size + 1
    while 2 * span <= reach:  # smallest of ever longer ranges
        near, far = best[:-span], best[span:]
        best, span = np.where(rank[near] <= rank[far], near, far), 2 * span
    near, far = best[starts], best[starts + reach - span]
    first, last, anchor = runs_of(starts, np.where(rank[near] <= rank[far], near, far))
    return Runs(first, last, anchor, anchor + size)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents in passages of at least 50 words that also start earlier, and a digest of the words left."""
    return repeat_report(spark.read.parquet(f"{folder}/documents.parquet"), WINDOW, choose)
