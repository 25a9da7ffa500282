"""Numpy helpers for lists of different lengths stored end to end, as Arrow stores them."""

from __future__ import annotations

import numpy as np


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``values[start : start + length]`` end to end, in the order given."""
    lengths = np.asarray(lengths, dtype=np.int64)
    before = np.cumsum(lengths) - lengths
    return values[np.arange(lengths.sum()) + np.repeat(np.asarray(starts) - before, lengths)]


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """List boundaries for the given lengths, starting at 0."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
