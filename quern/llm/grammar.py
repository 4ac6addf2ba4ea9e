"""Re-Pair grammar compression of token ids (Larsson and Moffat, "Off-line Dictionary-based Compression", 1999).

Each pass counts all adjacent pairs and replaces the most frequent ones with new symbols. Where two pairs overlap,
the more frequent one takes precedence. Replacing a whole frequency band per pass, rather than a single pair, allows
the work to be vectorised.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quern.llm.batches import lengths_to_offsets
from quern.operators.arrays import pickle_module_by_value

# A rule is stored as two symbols and a length, so it only saves space when used at least four times.
MIN_PAIR_COUNT = 4
# Each pass selects the pairs whose count is within this factor of the highest count.
BAND = 16
# Stop when a pass that considered all frequent pairs shortens the sequence by less than this fraction.
MIN_GAIN = 0.02
# Multiplicative hashing constant that spreads nearby values evenly over the high bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence of token ids.

    Terminal symbol s maps to the id ``alphabet[s]``. Higher symbols are nonterminals defined by ``rules``, and
    ``lengths`` holds the number of ids each one expands to.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _widths(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.alphabet), np.int64), self.lengths])

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._widths.take(self.sequence))

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        first = np.searchsorted(self._offsets, start, "right") - 1
        last = np.searchsorted(self._offsets, stop)
        base_offset = self._offsets[first]
        num_terminals = len(self.alphabet)
        rule_lefts, rule_rights = self.rules.T.astype(np.intp)
        leaves = np.empty(self._offsets[last] - base_offset, np.intp)
        symbols = self.sequence[first:last].astype(np.intp)
        positions = self._offsets[first:last] - base_offset
        while len(symbols):
            leaves[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= num_terminals)
            rule_ids = symbols.take(nonterminal_indices) - num_terminals
            positions = positions.take(nonterminal_indices)
            left_symbols = rule_lefts.take(rule_ids)
            symbols = np.concatenate([left_symbols, rule_rights.take(rule_ids)])
            positions = np.concatenate(
                [positions, positions + self._widths.take(left_symbols)]
            )
        return self.alphabet.take(leaves[start - base_offset : stop - base_offset])


def _frequent_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that occur at least ``MIN_PAIR_COUNT`` times, and their counts."""
    sorted_pairs = np.sort(pairs)
    repeats = sorted_pairs[MIN_PAIR_COUNT - 1 :][
        sorted_pairs[MIN_PAIR_COUNT - 1 :] == sorted_pairs[: 1 - MIN_PAIR_COUNT]
    ]
    run_starts = np.flatnonzero(np.append(True, repeats[1:] != repeats[:-1]))[
        : len(repeats)
    ]
    return (
        repeats[run_starts],
        np.diff(run_starts, append=len(repeats)) + MIN_PAIR_COUNT - 1,
    )


def _lookup_ranks(pairs: np.ndarray, ranked_pairs: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``ranked_pairs``, or -1 if it is absent.

    Most pairs are absent, so a small single-hash Bloom filter is used to skip their lookups.
    """
    hash_bits = min(len(ranked_pairs).bit_length() + 6, 20)

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return values.astype(np.uint32, copy=False) * _HASH_MULTIPLIER >> (
            32 - hash_bits
        )

    bloom_filter = np.zeros(1 << hash_bits, bool)
    bloom_filter[hash_to_slots(ranked_pairs)] = True
    candidate_positions = np.flatnonzero(bloom_filter.take(hash_to_slots(pairs)))
    ranks = np.full(len(pairs), -1, np.int32)
    candidate_ranks = pc.index_in(
        pairs.take(candidate_positions), pa.array(ranked_pairs)
    )
    ranks[candidate_positions] = candidate_ranks.fill_null(-1).to_numpy()
    return ranks


def _non_overlapping_positions(ranks: np.ndarray) -> np.ndarray:
    """Return the positions of non-overlapping pairs, preferring higher ranks. Pairs with rank -1 are excluded."""
    ranks = np.pad(ranks, 1, constant_values=-1)
    # In a run of the same symbol, every pair overlaps an identical one, so drop every second pair.
    ranks[1:-1:2][(ranks[1:-1:2] == ranks[2::2]) | (ranks[1:-1:2] == ranks[:-2:2])] = -1
    selected = np.zeros(len(ranks), bool)
    for _ in range(2):
        selected[1:-1] |= (ranks[1:-1] > ranks[:-2]) & (ranks[1:-1] > ranks[2:])
        ranks[1:-1] |= -(selected[:-2] | selected[2:]).view(np.int8)
    return np.flatnonzero(selected[1:-1])


def compress(ids: np.ndarray) -> Grammar:
    """Losslessly compress non-negative token ``ids`` into a grammar."""
    present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(present)
    sequence = (np.cumsum(present) - 1).astype(np.uint32).take(ids)
    widths = np.ones(len(alphabet), np.uint32)
    rules = [np.empty((0, 2), np.uint32)]
    while len(sequence) > MIN_PAIR_COUNT:
        num_symbols = len(widths)
        pairs = (
            sequence[:-1]
            * (np.uint32 if num_symbols < 2**16 else np.uint64)(num_symbols)
            + sequence[1:]
        )
        frequent_pairs, counts = _frequent_pairs(pairs)
        band_indices = np.flatnonzero(counts * BAND >= counts.max(initial=0))
        ranked_pairs = frequent_pairs[
            band_indices[np.argsort(counts[band_indices], kind="stable")]
        ]
        ranks = _lookup_ranks(pairs, ranked_pairs)
        positions = _non_overlapping_positions(ranks)
        used_mask = np.bincount(ranks.take(positions), minlength=len(ranked_pairs)) > 1
        positions = positions[used_mask.take(ranks.take(positions))]
        rules.append(
            np.column_stack(np.divmod(ranked_pairs[used_mask], num_symbols)).astype(
                np.uint32
            )
        )
        widths = np.concatenate(
            [widths, widths[rules[-1]].sum(axis=1, dtype=np.uint32)]
        )
        sequence[positions] = (np.cumsum(used_mask) + num_symbols - 1).take(
            ranks.take(positions)
        )
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        if len(positions) <= (
            MIN_GAIN * len(sequence) if len(band_indices) == len(counts) else 0
        ):
            break
    return Grammar(
        alphabet.astype(np.uint32),
        np.concatenate(rules),
        widths[len(alphabet) :],
        sequence,
    )


pickle_module_by_value(__name__)
