"""An R-tree over count vectors that gives an upper bound on set overlap.

Each element is hashed into one of a fixed number of buckets, and a set is represented by its vector
of bucket counts. The overlap of two sets is at most the sum of their element-wise minima. The
bound against a bounding box's upper corner holds for every set in the box. See Zhang et
al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure Indexes" (2017).
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

FAN_OUT = 16

# The bound is tight when buckets hold few elements, so the bucket count scales with mean set size.
_ELEMENTS_PER_GROUP = 2
_GROUP_RANGE = (16, 4096)


class CountTree:
    """A bulk-loaded, read-only index of non-empty sets of 64-bit hashes."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction) -> None:
        self._threshold = threshold
        self._sizes = np.array([len(hashes) for hashes in sets])
        n_buckets = int(
            np.clip(self._sizes.mean() // _ELEMENTS_PER_GROUP, *_GROUP_RANGE)
        )
        points = np.array(
            [
                np.bincount((hashes % n_buckets).view(np.int64), minlength=n_buckets)
                for hashes in sets
            ]
        )
        self._points = points.astype(np.min_scalar_type(points.max()))
        order = self._packing_order(np.arange(len(sets)))
        # From the leaves up: each box's lower corner, upper corner, min set size and min position.
        self._levels = [
            (self._points[order], self._points[order], self._sizes[order], order)
        ]
        while len(self._levels[-1][0]) > FAN_OUT:
            low, high, min_size, min_pos = self._levels[-1]
            starts = np.arange(0, len(low), FAN_OUT)
            low, min_size, min_pos = (
                np.minimum.reduceat(x, starts) for x in (low, min_size, min_pos)
            )
            self._levels.append(
                (low, np.maximum.reduceat(high, starts), min_size, min_pos)
            )

    def earlier_candidates(self, position: int) -> np.ndarray:
        """Return earlier positions whose sets may meet the threshold, best candidates first."""
        point = self._points[position]
        size = self._sizes[position]
        boxes = np.zeros(1, np.int64)
        for low, high, min_size, min_pos in reversed(self._levels):
            boxes = (boxes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            boxes = boxes[boxes < len(low)]
            boxes = boxes[min_pos[boxes] < position]
            max_overlap = np.minimum(high[boxes], point).sum(axis=1, dtype=np.int64)
            min_union = np.maximum(
                np.maximum(low[boxes], point).sum(axis=1, dtype=np.int64),
                size + min_size[boxes] - max_overlap,
            )
            margin = (
                max_overlap * self._threshold.denominator
                - min_union * self._threshold.numerator
            )
            boxes = boxes[margin >= 0]
            margin = margin[margin >= 0]
        return min_pos[boxes[np.argsort(-margin)]]

    def _packing_order(self, positions: np.ndarray) -> np.ndarray:
        """Order points for locality by recursively splitting on the highest-variance dimension."""
        if len(positions) <= FAN_OUT:
            return positions
        points = self._points[positions]
        positions = positions[
            np.argsort(points[:, points.var(axis=0).argmax()], kind="stable")
        ]
        split = 1 << ((len(positions) - 1).bit_length() - 1)
        return np.concatenate(
            [self._packing_order(part) for part in np.split(positions, [split])]
        )
