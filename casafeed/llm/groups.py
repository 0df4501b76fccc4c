"""Read sorted Arrow batches group by group, in bounded memory, and follow links within a group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa


def _parts(batches: Iterator[pa.RecordBatch], keys: list[str], least: int) -> Iterator[pa.Table]:
    """Cut batches where a key changes, without groups of under ``least`` rows that lie within a batch."""
    for batch in batches:
        if batch.num_rows:
            change = np.zeros(batch.num_rows - 1, bool)
            for key in keys:
                column = batch[key].to_numpy()
                change |= column[1:] != column[:-1]
            cuts = [0, *(np.flatnonzero(change) + 1), batch.num_rows]
            table = pa.Table.from_batches([batch])
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                if stop - start >= least or not start or stop == len(table):
                    yield table.slice(start, stop - start)


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str], limit: int | None = None, least: int = 1) -> Iterator[tuple[tuple, pa.Table, dict | None]]:
    """Yield (key, rows, opened) for each group of rows sorted by the integer columns ``keys``.

    ``opened`` is None for a whole group. A group of over ``limit`` rows comes in parts; then ``opened`` is the last
    row of the part before, or an empty dict for the first part. Most groups of under ``least`` rows are left out.
    """
    key, held, last = None, [], None
    for part in _parts(batches, keys, least):
        now = tuple(part[k][0].as_py() for k in keys)
        if now != key:
            if held:
                yield key, pa.concat_tables(held), last
            key, held, last = now, [], None
        held.append(part)
        if limit and sum(map(len, held)) > limit:
            whole = pa.concat_tables(held)
            yield key, whole, last or {}
            last, held = {c: whole[c][-1].as_py() for c in whole.column_names}, []
    if held:
        yield key, pa.concat_tables(held), last


def linked_roots(linked: Callable[[int, np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """Root of each of n members, found by walking links; linked(i, rest) says which of rest link with i."""
    root, rest = np.full(n, -1), np.arange(n)
    while len(rest):
        first, rest = rest[0], rest[1:]
        root[first] = first
        queue = [first]
        while queue and len(rest):
            hit = linked(queue.pop(), rest)
            found = rest[hit]
            root[found] = first
            queue.extend(found)
            rest = rest[~hit]
    return root
