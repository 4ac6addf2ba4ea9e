"""Locality-sensitive hashing (LSH) for edit distance, plus an exact distance for verifying candidates.

At each step, the CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) emits the symbol at a pointer and
advances the pointer by a random bit that depends on the step and the symbol. After an edit, two walks with the same
random bits diverge until they realign, so a small edit distance maps to a small Hamming distance. Sampling positions
of the embedding then gives a locality-sensitive hash.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from quern.operators.arrays import pickle_module_by_value

PADDING = 0
SAMPLES_PER_KEY = 4
KEYS_PER_WALK = 8
MAX_WALKS = 1024
_WALKS_PER_TRIAL = 8


def embed(windows: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return CGK embeddings of shape (step, walk, window), given 32-bit ``windows`` and (step, walk) multipliers."""
    num_windows, window_size = windows.shape
    symbols = np.pad(windows, ((0, 0), (0, 1)), constant_values=PADDING).ravel()
    pointers = np.tile(
        np.arange(num_windows) * (window_size + 1), (multipliers.shape[1], 1)
    )
    embeddings = np.empty((*multipliers.shape, num_windows), np.uint32)
    for step_symbols, step_multipliers in zip(embeddings, multipliers):
        step_symbols[:] = symbols.take(pointers)
        # The top bit of the product is the random bit. It is 0 for padding, so the pointer stops there.
        pointers += step_symbols * step_multipliers[:, None] >> 31
    return embeddings


@dataclass(frozen=True)
class WalkHashes:
    """LSH parameters: the CGK random walks, the steps sampled for each hash key, and the factors that mix them."""

    coins: np.ndarray
    sampled: np.ndarray
    factors: np.ndarray

    @classmethod
    def draw(cls, window_size: int, walk_ids: range) -> "WalkHashes":
        """Generate the parameters for the given walk ids and window size. Each walk takes two steps per symbol."""
        multipliers, sampled_steps, factors = [], [], []
        # The first sample is taken before any walk can reach the padding, so no key is all padding.
        step_limits = [window_size] + [2 * window_size] * (SAMPLES_PER_KEY - 1)
        for walk_id in walk_ids:
            rng = np.random.default_rng([window_size, walk_id])
            multipliers.append(
                rng.integers(2**32, size=2 * window_size, dtype=np.uint32)
            )
            sampled_steps.append(
                rng.integers(step_limits, size=(KEYS_PER_WALK, SAMPLES_PER_KEY))
            )
            factors.append(
                rng.integers(
                    2**32, size=(KEYS_PER_WALK, SAMPLES_PER_KEY), dtype=np.uint32
                )
                | 1
            )
        return cls(
            np.array(multipliers).T, np.array(sampled_steps).T, np.array(factors).T
        )

    @classmethod
    def for_recall(
        cls, window_size: int, num_edits: int, recall: float
    ) -> "WalkHashes":
        """Return the fewest walks for which ``recall`` of randomly edited windows share a key with their original."""
        rng = np.random.default_rng([window_size, num_edits])
        originals = rng.integers(
            1,
            2**32,
            size=(math.ceil(10 / (1 - recall)), window_size + num_edits),
            dtype=np.uint32,
        )
        edited = _edit_randomly(originals, window_size, num_edits, rng)
        allowed_misses = (1 - recall) * len(originals)
        for first_walk in range(0, MAX_WALKS, _WALKS_PER_TRIAL):
            hashes = cls.draw(
                window_size, range(first_walk, first_walk + _WALKS_PER_TRIAL)
            )
            has_collision = (
                hashes.keys(originals[:, :window_size])
                == hashes.keys(edited[:, :window_size])
            ).any(axis=0)
            missed = ~np.logical_or.accumulate(has_collision)
            if (meets_recall := missed.sum(axis=1) <= allowed_misses).any():
                return cls.draw(
                    window_size, range(first_walk + meets_recall.argmax() + 1)
                )
            originals = originals[missed[-1]]
            edited = edited[missed[-1]]
        raise ValueError(
            f"A recall of {recall} at {num_edits} edits in {window_size} words needs over {MAX_WALKS} walks."
        )

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return hash keys of shape (key, walk, window). Identical windows match on every key."""
        embeddings = embed(windows, self.coins)
        walk_indices = np.arange(self.coins.shape[1])
        return sum(
            embeddings[steps, walk_indices] * factors[..., None]
            for steps, factors in zip(self.sampled, self.factors)
        )


def _edit_randomly(
    rows: np.ndarray, window_size: int, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply ``num_edits`` random insertions, substitutions or deletions to each row's first ``window_size`` symbols."""
    positions = np.arange(rows.shape[1])
    for _ in range(num_edits):
        edit_pos = rng.integers(window_size, size=(len(rows), 1))
        shift = rng.integers(-1, 2, size=(len(rows), 1))
        rows = np.take_along_axis(
            rows,
            np.minimum(positions + shift * (positions >= edit_pos), positions[-1]),
            axis=1,
        )
        rows = np.where(
            (positions == edit_pos) & (shift <= 0),
            rng.integers(1, 2**32, edit_pos.shape, dtype=np.uint32),
            rows,
        )
    return rows


def infix_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (Myers' 1999 bit-vector algorithm)."""
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos) & full_mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        min_distance = min(min_distance, distance)
    return min_distance


pickle_module_by_value(__name__)
