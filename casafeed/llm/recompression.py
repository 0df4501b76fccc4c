"""Repeated passages by recompression: equal passages get equal symbols, which serve as anchors.

In each round the symbols of a text are divided into left and right ones by their names, and every left symbol is
joined with a right one that follows it. The name of a pair comes from the names of its parts, so it is the same in all
documents without any exchange. A symbol therefore depends on a few words around it only, and any 20 equal words hold
the same symbols away from their ends. Runs of one word are never joined, as their ends may lie outside of a window.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from casafeed.llm import words as W
from casafeed.llm.repeats import Runs, repeat_report, runs_of, window_starts

WINDOW = 20


def rounds_for(window: int) -> int:
    """Rounds after which every window still has a symbol that its own words determine."""
    rounds = 0
    while 2 * (2 ** (rounds + 1) - 1) < window:
        rounds += 1
    return rounds


def symbols(names: np.ndarray, bounds: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the symbols after some rounds, and the span of words that determines each.

    A span reaches beyond its text where the text's end decided on a symbol.
    """
    low = np.arange(len(names))
    high = low + 1
    first, last = np.zeros(len(names), bool), np.zeros(len(names), bool)
    full = np.diff(bounds) > 0
    first[bounds[:-1][full]] = last[bounds[1:][full] - 1] = True
    for turn in range(1, rounds + 1):
        if not len(names):
            break
        left = W.mix(names + np.uint64(turn)) >> np.uint64(63) == 1
        joined = np.zeros(len(names), bool)
        joined[:-1] = left[:-1] & ~left[1:] & ~last[:-1]
        second = np.zeros(len(names), bool)
        second[1:] = joined[:-1]
        alone = ~joined & ~second
        # What stays alone does so because of its neighbour, which is part of what determines it.
        new_low, new_high = low.copy(), high.copy()
        before, after = np.flatnonzero(alone & ~left), np.flatnonzero(alone & left)
        new_low[before] = np.where(first[before], low[before] - 1, low[before - 1])
        new_high[after] = np.where(last[after], high[after] + 1, high[np.minimum(after + 1, len(high) - 1)])
        at = np.flatnonzero(joined)
        new_high[at] = high[at + 1]
        new_names, new_last = names.copy(), last.copy()
        new_names[at] = W.mix(names[at] * np.uint64(3) + W.mix(names[at + 1]) + np.uint64(turn))
        new_last[at] = last[at + 1]
        names, low, high, first, last = (x[~second] for x in (new_names, new_low, new_high, first, new_last))
    return names, low, high


def choose(names: np.ndarray, bounds: np.ndarray, window: int) -> Runs:
    """Anchor of each window: of the symbols that it determines, the one with the longest span."""
    starts = window_starts(bounds, window)
    found, low, high = symbols(names, bounds, rounds_for(window))
    if not len(starts):
        return Runs(*np.zeros((4, 0), np.int64))
    # Both ends of the spans grow with the symbols, so each window determines a range of them.
    from_symbol, to_symbol = np.searchsorted(low, starts), np.searchsorted(high, starts + window, "right")
    rank = (np.uint64(63) - np.minimum(high - low, 63).astype(np.uint64)) << np.uint64(58) | W.mix(found) >> np.uint64(6)
    best = [np.arange(len(found))]
    level = np.log2(to_symbol - from_symbol).astype(np.int64)
    for k in range(int(level.max())):
        near, far = best[-1][: -(1 << k)], best[-1][1 << k :]
        best.append(np.where(rank[near] <= rank[far], near, far))
    anchors = np.empty(len(starts), np.int64)
    for k, table in enumerate(best):
        at = np.flatnonzero(level == k)
        near, far = table[from_symbol[at]], table[to_symbol[at] - (1 << k)]
        anchors[at] = np.where(rank[near] <= rank[far], near, far)
    first, last, anchor = runs_of(starts, anchors)
    return Runs(first, last, low[anchor], high[anchor])


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents in windows of 20 that also start earlier, and a digest of the words left."""
    return repeat_report(spark.read.parquet(f"{folder}/documents.parquet"), WINDOW, choose)
