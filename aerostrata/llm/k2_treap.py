"""A grid of terms by documents as a compressed quadtree of maxima.

A cell stands for a square of the grid and stores the largest impact in it and
which of its quarters hold any. For a query, each of its terms follows its own
row down the tree; together their maxima bound the score of every document in a
range. The ranges with the highest bounds are halved first, until no range left
can reach the best scores known.
"""

from __future__ import annotations

import numpy as np

OPENED = 128  # ranges halved at once


def _spread(value: np.ndarray) -> np.ndarray:
    """The bits of a 31-bit number on the even places of the result."""
    value = value.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        value = (value | value << shift) & mask
    return value


class K2Treap:
    """The tree over points (row, column) with positive impacts, each given once."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.height = int(max(rows.max(initial=0), columns.max(initial=0))).bit_length()
        code = _spread(rows) << 1 | _spread(columns)
        order = np.argsort(code)
        code, best = code[order], impacts[order].astype(np.int64)
        levels = [(np.zeros(len(code), np.uint8), np.zeros(len(code), np.int64), best)]
        for _ in range(self.height):
            first = np.flatnonzero(np.concatenate([[True], code[1:] >> 2 != code[:-1] >> 2]))
            quarters = np.bitwise_or.reduceat(np.uint8(1) << (code & 3).astype(np.uint8), first)
            best = np.maximum.reduceat(best, first)
            code = code[first] >> 2
            levels.append((quarters, first, best))
        levels.reverse()
        # All levels in one array each, from the root; ``first`` is the first filled quarter.
        below = np.cumsum([len(best) for *_, best in levels])
        self.quarters = np.concatenate([quarters for quarters, *_ in levels])
        self.first = np.concatenate([first + start for (_, first, _), start in zip(levels, below)])
        self.best = np.concatenate([best for *_, best in levels])

    def search(self, rows: np.ndarray, weights: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores that hold all of the ``k`` highest scores, equal ones
        included. A score is the sum of weight times impact over ``rows``; lower
        ones than ``least`` are left out."""
        bound = np.array([int((weights * self.best[0]).sum())])
        column, level = np.zeros(1, np.int64), np.zeros(1, np.int64)
        cells = np.zeros((1, len(rows)), np.int64)
        columns, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while True:
            done = level == self.height
            if done.any():
                columns, scores = np.append(columns, column[done]), np.append(scores, bound[done])
                if len(scores) >= k:
                    least = max(least, int(np.partition(scores, -k)[-k]))
                    columns, scores = columns[scores >= least], scores[scores >= least]
            open_ = np.flatnonzero(~done & (bound >= least))
            if not open_.size:
                return columns[scores >= least], scores[scores >= least]
            bound, column, level, cells = bound[open_], column[open_], level[open_], cells[open_]
            if len(bound) > OPENED:
                order = np.argpartition(-bound, OPENED)
                now, later = order[:OPENED], order[OPENED:]
            else:
                now, later = np.arange(len(bound)), np.zeros(0, np.int64)
            parent = cells[now]
            lower = rows >> (self.height - 1 - level[now])[:, None] & 1
            filled = np.where(parent >= 0, self.quarters[parent], 0)
            parts = [(bound[later], column[later], level[later], cells[later])]
            for half in (0, 1):
                quarter = 2 * lower + half
                there = filled >> quarter & 1 != 0
                child = np.where(there, self.first[parent] + np.bitwise_count(filled & (1 << quarter) - 1), -1)
                parts.append((np.where(there, self.best[child] * weights, 0).sum(1),
                              2 * column[now] + half, level[now] + 1, child))
            bound, column, level, cells = (np.concatenate(part) for part in zip(*parts))
