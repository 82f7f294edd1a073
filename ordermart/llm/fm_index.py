"""A compressed FM-index over one shard's passages, with search vectorized across queries."""

import numpy as np

from ordermart.llm.arrays import lengths_to_offsets, parent_indices

NO_SOURCE = np.iinfo(np.int32).max


class WaveletTree:
    """A symbol sequence that supports rank queries, using space close to its entropy.

    The tree is stored level by level as a wavelet matrix and shaped by a Shannon code, so frequent
    symbols have shallow leaves (Claude, Navarro and Ordóñez, 2015). Every symbol from 0 to the
    maximum must occur in the sequence.
    """

    def __init__(self, sequence: np.ndarray):
        counts = np.bincount(sequence)
        self._depths = np.maximum(np.ceil(np.log2(len(sequence) / counts)), 1).astype(
            np.int8
        )
        self._codes = _leaf_codes(self._depths)
        self._levels = []
        codes = self._codes[sequence]
        for level in range(self._depths.max()):
            bits = (codes & (1 << level)) != 0
            packed = np.packbits(bits, bitorder="little")
            words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
            ones_before = lengths_to_offsets(np.bitwise_count(words)).astype(np.int32)
            self._levels.append((words, ones_before, len(bits) - ones_before[-1]))
            next_level_size = counts[self._depths > level + 1].sum()
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])[
                :next_level_size
            ]
        symbols = np.arange(len(counts))
        self._leaf_starts = self._descend(
            symbols, np.zeros((1, len(counts)), np.int64)
        )[0]

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its position, for each row of `positions`."""
        return self._descend(symbols, positions) - self._leaf_starts[symbols]

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        depths = self._depths[symbols]
        order = np.argsort(-depths, kind="stable")
        n_active = np.searchsorted(
            -depths[order], -np.arange(len(self._levels), dtype=np.int8)
        )
        codes = self._codes[symbols[order]]
        positions = positions.take(order, axis=1)
        for level, (words, ones_before, zeros) in enumerate(self._levels):
            pos = positions[:, : n_active[level]]
            word_idx = pos >> 6
            mask = (np.uint64(1) << (pos & 63).view(np.uint64)) - np.uint64(1)
            ones = ones_before.take(word_idx) + np.bitwise_count(
                words.take(word_idx) & mask
            )
            pos -= ones
            pos += (codes[: pos.shape[1]] >> level & 1) * (zeros + ones - pos)
        leaf_positions = np.empty_like(positions)
        leaf_positions[:, order] = positions
        return leaf_positions


class FMIndex:
    """A passage index that finds matches of up to `limit` symbols and their earliest source.

    Symbols are numbered consecutively from 1; 0 is the passage terminator. `sources` holds each
    passage's zero-based rank. Suffixes are sorted only to the maximum search depth.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, sources: np.ndarray, limit: int
    ):
        text = np.insert(symbols, offsets[1:], 0)
        suffixes, lcp = _build_suffix_array(text, limit + 1)
        self._limit, self._size = limit, len(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._smaller = lengths_to_offsets(np.bincount(text))
        self._common = np.pad(lcp.clip(max=limit + 1), 1).astype(
            np.min_scalar_type(limit + 1)
        )
        self._wider_from = _previous_smaller(self._common)
        self._wider_to = self._size - _previous_smaller(self._common[::-1])[::-1]
        passage_indices = parent_indices(offsets + np.arange(len(offsets)))
        self._sources = _build_min_tree(
            sources.astype(np.int32)[passage_indices][suffixes]
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, source_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and earliest source of the longest match starting at each position.

        Only sources below the query passage's entry in `source_bounds` are eligible. Passages are
        scanned right to left, and each backward search step extends the match by one symbol. If no
        eligible source contains the extended match, the match is truncated on the right and the
        step is retried (Ohlebusch et al., 2010).
        """
        lengths = np.zeros(len(symbols), np.int32)
        sources = np.full(len(symbols), NO_SOURCE, np.int32)
        positions = offsets[1:] - 1
        match_lengths = np.zeros(len(source_bounds), np.int64)
        intervals = np.repeat([[0], [self._size]], len(source_bounds), axis=1)
        while len(active := np.flatnonzero(positions >= offsets[:-1])):
            symbol = symbols[positions[active]]
            extended = self._smaller[symbol] + self._transform.rank(
                symbol, intervals[:, active]
            )
            min_sources = self._first_source(*extended)
            is_match = min_sources < source_bounds[active]
            matched = active[is_match]
            unmatched = active[~is_match]
            intervals[:, matched] = extended[:, is_match]
            match_lengths[matched] += 1
            sources[positions[matched]] = min_sources[is_match]

            capped = matched[match_lengths[matched] > self._limit]
            match_lengths[capped] = self._limit
            capped = capped[
                self._common[intervals[:, capped]].max(axis=0) >= self._limit
            ]
            intervals[:, capped], _ = self._parent(intervals[:, capped])
            sources[positions[capped]] = self._first_source(*intervals[:, capped])
            lengths[positions[matched]] = match_lengths[matched]
            positions[matched] -= 1

            positions[unmatched[match_lengths[unmatched] == 0]] -= 1
            intervals[:, unmatched], match_lengths[unmatched] = self._parent(
                intervals[:, unmatched]
            )
        return lengths, sources

    def _parent(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval and length of each match's longest prefix with more occurrences."""
        low, high = intervals
        bound = np.where(self._common[low] >= self._common[high], low, high)
        return (
            np.stack([self._wider_from[bound], self._wider_to[bound]]),
            self._common[bound],
        )

    def _first_source(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the lowest source in each suffix array interval (a range minimum query)."""
        result = np.full(len(low), NO_SOURCE, np.int32)
        queries = np.arange(len(low))
        for minima in self._sources:
            active = np.flatnonzero(low < high)
            if not len(active):
                break
            queries = queries[active]
            low = low[active]
            high = high[active]
            result[queries] = np.minimum(
                result[queries], np.minimum(minima[low], minima[high - 1])
            )
            low, high = (low + 1) >> 1, high >> 1
        return result


def _leaf_codes(depths: np.ndarray) -> np.ndarray:
    """Encode root-to-leaf paths least significant bit first, placing leaves last on each level."""
    leaf_counts = np.bincount(depths)
    internal_counts = [1]
    for count in leaf_counts[1:]:
        internal_counts.append(2 * internal_counts[-1] - count)
    nodes = np.empty(len(depths), np.int64)
    nodes[np.argsort(depths, kind="stable")] = np.arange(len(depths))
    nodes += (internal_counts - lengths_to_offsets(leaf_counts)[:-1])[depths]
    codes = np.zeros(len(depths), np.int32)
    for level in reversed(range(len(leaf_counts) - 1)):
        is_right_child = (depths > level) & (nodes >= internal_counts[level])
        codes[is_right_child] |= 1 << level
        nodes[is_right_child] -= internal_counts[level]
    return codes


def _build_suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the cyclic suffix array and its longest common prefix (LCP) array.

    Uses prefix doubling to sort the rotations by at least their first `depth` symbols.
    """
    ranks, size = [text.astype(np.int32)], len(text)
    while (span := 1 << len(ranks) - 1) < depth:
        keys = ranks[-1].astype(np.int64) << 32 | np.roll(ranks[-1], -span)
        suffixes = np.argsort(keys)
        ranks.append(np.empty(size, np.int32))
        ranks[-1][suffixes] = np.cumsum(
            np.diff(keys[suffixes], prepend=0) != 0, dtype=np.int32
        )
    lcp = np.zeros(size - 1, np.int64)
    for level in reversed(range(len(ranks))):
        rank = np.resize(ranks[level], size + 2 * span)
        lcp += (rank[suffixes[:-1] + lcp] == rank[suffixes[1:] + lcp]) * (1 << level)
    return suffixes, lcp


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0. `values[0]` must be 0."""
    indices = np.where(values > 0, np.arange(-1, len(values) - 1, dtype=np.int32), 0)
    active = np.flatnonzero(values > 0)
    while len(active := active[values[indices[active]] >= values[active]]):
        indices[active] = indices[indices[active]]
    return indices


def _build_min_tree(values: np.ndarray) -> list[np.ndarray]:
    """Build a segment tree for range minimum queries, as a list of levels from the leaves up."""
    levels = [values]
    while len(level := levels[-1]) > 1:
        levels.append(np.minimum(level[:-1:2], level[1::2]))
    return levels
