"""Blocks of binned rows as NumPy arrays: the work that tasks do on them while trees grow.

A block holds some ten thousand rows. Tasks take one block at a time, so the size of a
task's share of the table doesn't matter to its memory.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

BLOCK_ROWS = 1 << 16
# A cut that no bin reaches: rows stay in a leaf.
NO_CUT = 2 ** 31 - 1
# Sums that follow the histograms of a root pass: loss, hits and rows of training, then of validation.
LOSS_SUMS = 6


@dataclass
class RowBlock:
    """Rows with their bins (features x rows), label, id, role, margin and draw for the current tree."""

    bins: np.ndarray
    label: np.ndarray
    row_id: np.ndarray
    train: np.ndarray
    margin: np.ndarray | None = None
    drawn: np.ndarray | None = None


@dataclass
class Routes:
    """A partial tree in array form; a leaf leads to itself, and a right child follows its left one."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    depth: int

    def nodes(self, bins: np.ndarray) -> np.ndarray:
        """The node that each row (column of ``bins``) reaches."""
        n = bins.shape[1]
        at, flat = np.zeros(n, np.intp), bins.ravel()
        row, start = np.arange(n), self.feature * n
        for _ in range(self.depth):
            # Every index is in range; "clip" saves NumPy's check of it.
            own = flat.take(start.take(at, mode="clip") + row, mode="clip")
            at = self.left.take(at, mode="clip") + (own >= self.cut.take(at, mode="clip"))
        return at


def packed(batches: Iterable[pa.RecordBatch], bin_columns: list[str], kind: str) -> Iterator[pa.RecordBatch]:
    """Arrow batches of single rows as pickled blocks, one per output row."""
    held, size = [], 0

    def block() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        made = RowBlock(np.vstack([rows[c].to_numpy().astype(kind) for c in bin_columns]), rows["__y"].to_numpy(),
                        rows["__rid"].to_numpy(), rows["__train"].to_numpy())
        return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(made, 5)], pa.binary())], ["block"])

    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= BLOCK_ROWS:
            yield block()
            held, size = [], 0
    if size:
        yield block()


def draws(start: int, row_id: np.ndarray) -> np.ndarray:
    """Numbers from 0 to 1, by Spark's ``xxhash64`` of what ``start`` is the hash of, and the row id."""
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turned(x: np.ndarray, by: int) -> np.ndarray:
        return (x << np.uint64(by)) | (x >> np.uint64(64 - by))

    first = np.full(1, start % 2 ** 64, np.uint64) + p5 + np.uint64(8)
    x = turned(first ^ turned(row_id.view(np.uint64) * p2, 31) * p1, 27) * p1 + p4
    x = (x ^ (x >> np.uint64(33))) * p2
    x = (x ^ (x >> np.uint64(29))) * p3
    return ((x ^ (x >> np.uint64(32))) >> np.uint64(11)) / 2.0 ** 53


def moved(block: RowBlock, base: float, routes: Routes | None, steps: np.ndarray | None, share: float, start: int) -> RowBlock:
    """The block before its next tree: margins grown by the last tree's ``steps`` (``base`` before the first) and a new draw."""
    margin = np.full(len(block.label), base) if routes is None else block.margin + steps.take(routes.nodes(block.bins))
    return replace(block, margin=margin, drawn=block.train if share >= 1 else block.train & (draws(start, block.row_id) < share))


def gradients(margin: np.ndarray, label: np.ndarray, logistic: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """First and second derivatives of the loss; None stands for second derivatives of 1."""
    if not logistic:
        return margin - label, None
    chance = 1 / (1 + np.exp(-margin))
    return chance - label, chance * (1 - chance)


def histograms(block: RowBlock, routes: Routes | None, slots: np.ndarray, n_slots: int, n_bins: list[int], logistic: bool) -> np.ndarray:
    """Gradient sums (two rows: first and second) of the drawn rows by feature, slot of their node, and bin."""
    rows = np.flatnonzero(block.drawn)
    bins = block.bins if len(rows) == len(block.drawn) else block.bins.take(rows, axis=1)
    slot = None
    if routes is not None:
        slot = slots.take(routes.nodes(bins))
        kept = np.flatnonzero(slot >= 0)
        rows, bins, slot = rows[kept], bins.take(kept, axis=1), slot[kept]
    g, h = gradients(block.margin[rows], block.label[rows], logistic)
    out = np.empty((2, n_slots * sum(n_bins)))
    low = 0
    for own, n in zip(bins, n_bins):
        cell = own.astype(np.intp) if slot is None else slot * n + own
        high = low + n_slots * n
        out[0, low:high] = np.bincount(cell, g, n_slots * n)
        out[1, low:high] = np.bincount(cell, h, n_slots * n)
        low = high
    return out


def losses(block: RowBlock, logistic: bool) -> np.ndarray:
    """Loss, hits and rows of training, then of validation."""
    m, y = block.margin, block.label
    loss = np.maximum(m, 0) + np.log1p(np.exp(-np.abs(m))) - y * m if logistic else (m - y) ** 2
    hit = (m > 0) == y
    return np.array([part for own in (block.train, ~block.train) for part in (loss[own].sum(), hit[own].sum(), own.sum())], float)
