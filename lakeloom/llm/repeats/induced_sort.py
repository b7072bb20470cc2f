"""Build suffix arrays and longest common prefix (LCP) arrays by induced sorting (SA-IS) in external memory.

The order of all suffixes is induced from the leftmost S-type (LMS) suffixes, those smaller than both neighbours
(Nong, Zhang and Chan, 2009). LMS suffixes are sorted by recursing on a reduced text of LMS substring ranks. A
disk-backed priority queue replaces the in-memory array (Bingmann, Fischer and Osipov, 2013). Each entry holds a suffix
and its LCP with the previous one, and the LCP values are induced along with the order (Fischer, 2011).

An entry is packed into one integer: the suffix position in the high bits and the LCP in the low byte, where 0 means
not yet computed. Entries are processed a page at a time. The alphabet is also partitioned into pages: a frequent
symbol gets its own page, and rare symbols share a page whose suffixes fit in memory together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from lakeloom.llm.repeats.workspace import SpillingQueue, Workspace, open_spill_file

LCP_BITS = 8
MAX_LCP = 2**LCP_BITS - 1

SYMBOLS_PER_PASS = 4

UP, DOWN = 1, -1
# Suffix type flags: S-type (smaller than the next suffix); predecessor is L-type; predecessor is S-type.
RISING, AFTER_LARGER, AFTER_SMALLER = 1, 2, 4
LMS = RISING | AFTER_LARGER
_INDUCE_FLAGS = {UP: AFTER_LARGER, DOWN: AFTER_SMALLER}


def sort_suffixes(
    text: np.ndarray, depth: int, space: Workspace
) -> Iterator[np.ndarray]:
    """Return packed entries for all suffixes of a byte array in ascending order, with LCPs exact up to ``depth``."""
    if not 0 < depth < MAX_LCP:
        raise ValueError(
            f"common prefixes can be followed for 1 to {MAX_LCP - 1} bytes"
        )
    return _RecursionLevel(text, 256, space).sort(depth) if len(text) else iter(())


class _RecursionLevel:
    """The text and sorting state for one level of the SA-IS recursion."""

    def __init__(self, text: np.ndarray, alphabet_size: int, space: Workspace):
        self.text, self.space = text, space
        self.index_type = np.int32 if len(text) < 2**31 - 1 else np.int64
        self.shapes = self._shapes()
        self.page_of, self.symbols_in_page = self._cut_alphabet(alphabet_size)

    def sort(self, depth: int) -> Iterator[np.ndarray]:
        descending = self._induce(self._sorted_valleys(depth), depth)
        return self._turned(self.space.gather(descending, len(self.text), np.int64))

    def _shapes(self) -> np.ndarray:
        text = self.text
        type_flags = self.space.array(len(self.text), np.uint8)
        for page in reversed(self.space.pages(len(text) - 1)):
            symbols = text[page]
            next_symbols = text[page.start + 1 : page.stop + 1]
            # In a run of equal symbols, every suffix has the same type as the last one in the run.
            run_ends = np.where(
                symbols != next_symbols, np.arange(len(symbols)), len(symbols)
            )
            is_s_type = np.append(
                symbols < next_symbols, type_flags[page.stop] & RISING
            )[np.minimum.accumulate(run_ends[::-1])[::-1]]
            type_flags[page] = is_s_type
            type_flags[page.start + 1 : page.stop + 1] |= AFTER_LARGER << is_s_type
        return type_flags

    def _cut_alphabet(self, alphabet_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Partition the alphabet into pages, isolating symbols whose cumulative count crosses a page size multiple."""
        counts = self.space.array(alphabet_size, np.int64)
        for page in self.space.pages(len(self.text)):
            np.add.at(counts, self.text[page], 1)
        boundaries, running_total = {0, alphabet_size}, 0
        for page in self.space.pages(alphabet_size):
            cumulative_counts = running_total + np.cumsum(counts[page])
            isolated_symbols = page.start + np.flatnonzero(
                cumulative_counts // self.space.page
                > (cumulative_counts - counts[page]) // self.space.page
            )
            boundaries.update(
                isolated_symbols.tolist(), (isolated_symbols + 1).tolist()
            )
            running_total = cumulative_counts[-1]
        sorted_boundaries = np.array(sorted(boundaries))
        symbol_to_page = self.space.array(
            alphabet_size, np.min_scalar_type(len(sorted_boundaries)).type
        )
        for page in self.space.pages(alphabet_size):
            symbol_to_page[page] = (
                np.searchsorted(
                    sorted_boundaries, np.arange(page.start, page.stop), side="right"
                )
                - 1
            )
        return symbol_to_page, np.diff(sorted_boundaries)

    def _sorted_valleys(self, depth: int) -> Iterator[np.ndarray]:
        """Yield the LMS suffixes in ascending order. LCPs in the reduced text give a lower bound on their LCPs."""
        lms_batches = (
            page.start + np.flatnonzero(self.shapes[page] == LMS)
            for page in self.space.pages(len(self.text))
        )
        lms_positions = self.space.gather(
            lms_batches, len(self.text) // 2, self.index_type
        )
        if not len(lms_positions):
            return
        last_position = 0
        for entries in _RecursionLevel(*self._names(lms_positions), self.space).sort(
            (depth + 1) // 2
        ):
            lms_indices = entries >> LCP_BITS
            positions = _at(lms_positions, lms_indices).astype(np.int64)
            min_lcp = np.minimum(
                _at(lms_positions, lms_indices + (entries & MAX_LCP)) - positions, depth
            )
            prev_positions = np.append(last_position or len(self.text), positions[:-1])
            yield positions << LCP_BITS | min_lcp + self._measure(
                positions + min_lcp, prev_positions + min_lcp, depth - min_lcp
            )
            last_position = positions[-1]

    def _names(self, lms_positions: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring (from one LMS position to the next) and the number of distinct ranks."""
        lms_index_lookup = self.space.array(len(self.text) // 2 + 1, self.index_type)
        pages = self.space.pages(len(lms_positions))
        for page in pages:
            lms_index_lookup[lms_positions[page] >> 1] = np.arange(
                page.start, page.stop
            )
        ranks = self.space.array(len(lms_positions), self.index_type)
        num_ranks = 0
        last_position = lms_positions[-1]
        for entries in self._induce(
            (self._by_page(lms_positions[page]) for page in pages), depth=0
        ):
            positions = entries >> LCP_BITS
            positions = np.append(
                last_position,
                positions[np.flatnonzero(_at(self.shapes, positions) == LMS)],
            )
            lms_indices = _at(lms_index_lookup, positions >> 1).astype(np.int64)
            # The last LMS position has no successor. Its substring gets the unique length 1 and matches no other.
            lengths = lms_positions.take(lms_indices + 1, mode="clip") - positions + 1
            compare_lengths = lengths[1:] * (
                (lengths[1:] == lengths[:-1]) & (lengths[1:] > 1)
            )
            is_new_rank = (
                self._measure(positions[1:], positions[:-1], compare_lengths)
                < lengths[1:]
            )
            ranks[lms_indices[1:]] = num_ranks + np.cumsum(is_new_rank)
            num_ranks = num_ranks + int(is_new_rank.sum())
            last_position = positions[-1]
        for page in pages:
            ranks[page] = num_ranks - ranks[page]
        return ranks, num_ranks

    def _by_page(self, positions: np.ndarray) -> np.ndarray:
        order = np.argsort(_at(self.page_of, _at(self.text, positions)), kind="stable")
        return positions[order].astype(np.int64) << LCP_BITS

    def _induce(
        self, lms_batches: Iterable[np.ndarray], depth: int
    ) -> Iterator[np.ndarray]:
        """Return suffixes in descending order, inducing L-types in an upward sweep and S-types in a downward sweep."""
        ascending = self._sweep(lms_batches, UP, depth)
        # When only ranking LMS substrings, an L-type suffix is needed only if it induces an S-type suffix.
        flag_mask, expected_flags = (
            (RISING, 0) if depth else (RISING | AFTER_SMALLER, AFTER_SMALLER)
        )
        l_type_batches = (
            entries[
                np.flatnonzero(
                    _at(self.shapes, entries >> LCP_BITS) & flag_mask == expected_flags
                )
            ]
            for entries in ascending
        )
        return self._sweep(
            self._turned(self.space.gather(l_type_batches, len(self.text), np.int64)),
            DOWN,
            depth,
        )

    def _sweep(
        self, seeds: Iterable[np.ndarray], direction: int, depth: int
    ) -> Iterator[np.ndarray]:
        """Yield suffixes from the priority queue in order, pushing the predecessors that they induce.

        An entry's priority is twice its page index, signed by the sweep direction, plus one for a seed.
        """
        priorities = (
            2 * direction * np.arange(len(self.symbols_in_page), dtype=np.int32)
        )
        with open_spill_file() as spill_file:
            queue = SpillingQueue(spill_file, self.space.memory)
            for entries in seeds:
                queue.push(
                    _at(
                        priorities,
                        _at(self.page_of, _at(self.text, entries >> LCP_BITS)),
                    )
                    + 1,
                    entries,
                )
            if direction == UP:
                queue.push(
                    priorities[self.page_of[self.text[-1:]]],
                    np.array([len(self.text) - 1]) << LCP_BITS,
                )
            last_position = len(self.text)
            while (priority := queue.least()) is not None:
                page = direction * (priority >> 1)
                is_shared_page = self.symbols_in_page[page] > 1
                if is_shared_page:
                    entries = self._order_page(
                        queue.pop(priority & ~1),
                        queue.pop(priority | 1),
                        page,
                        direction,
                    )
                else:
                    entries = queue.pop(priority, self.space.page)
                if depth:
                    self._complete_common(entries, last_position, depth)
                    last_position = entries[-1] >> LCP_BITS
                yield entries
                symbols, induced = self._suffixes_before(entries, direction, depth)
                induced_priorities = _at(priorities, _at(self.page_of, symbols))
                to_enqueue = (
                    induced_priorities > priority if is_shared_page else slice(None)
                )
                queue.push(induced_priorities[to_enqueue], induced[to_enqueue])

    def _order_page(
        self, induced: np.ndarray, seeds: np.ndarray, page: int, direction: int
    ) -> np.ndarray:
        """Sort all suffixes of a multi-symbol page, including those induced within the page.

        For each symbol, suffixes induced by earlier pages come first and seeds last, both in arrival order. Suffixes
        induced within the page go in between, in the order of their source suffixes, resolved by pointer doubling.
        """
        input_entries = np.concatenate([induced, seeds])
        position_batches = [input_entries >> LCP_BITS]
        parent_batches = [np.arange(len(input_entries))]
        offset = 0
        while len(frontier := position_batches[-1]):
            sources = np.flatnonzero(
                _at(self.page_of, _at(self.text, frontier - 1)) == page
            )
            sources = sources[
                self.shapes[frontier[sources]] & _INDUCE_FLAGS[direction] != 0
            ]
            position_batches.append(frontier[sources] - 1)
            parent_batches.append(offset + sources)
            offset += len(frontier)
        positions = np.concatenate(position_batches)
        parent = np.concatenate(parent_batches)
        size = len(positions)
        arrival_order = np.full(size, size)
        arrival_order[: len(input_entries)] = np.append(
            np.arange(len(induced)), np.arange(len(seeds)) + size + 1
        )
        keys = (
            direction * _at(self.text, positions).astype(np.int64) * (2 * size + 1)
            + arrival_order
        )
        ranks = _min_ranks(keys)
        in_page_indices = np.arange(len(input_entries), size)
        for _ in range((len(position_batches) - 2).bit_length()):
            current_ranks = ranks[in_page_indices]
            ranks[in_page_indices] += _min_ranks(
                current_ranks * size + ranks[parent[in_page_indices]]
            ) - _min_ranks(current_ranks)
            parent[in_page_indices] = parent[parent[in_page_indices]]
        sorted_entries = np.empty(size, np.int64)
        sorted_entries[ranks] = np.concatenate(
            [input_entries, positions[in_page_indices] << LCP_BITS]
        )
        return sorted_entries

    def _suffixes_before(
        self, entries: np.ndarray, direction: int, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first symbols and packed entries of the suffixes induced by ``entries``, sorted by first symbol.

        The LCP of two adjacent suffixes with the same first symbol is one plus the minimum LCP between their sources.
        """
        positions = entries >> LCP_BITS
        sources = np.flatnonzero(
            _at(self.shapes, positions) & _INDUCE_FLAGS[direction] != 0
        )
        symbols, sources = _sort_with_positions(
            _at(self.text, positions[sources] - 1), sources
        )
        induced = positions[sources] - 1 << LCP_BITS
        if depth and len(same_symbol := np.flatnonzero(symbols[1:] == symbols[:-1])):
            min_lcp = _range_minima(
                entries.astype(np.uint8),
                sources[same_symbol] + 1,
                sources[same_symbol + 1] + 1,
            )
            induced[same_symbol + 1] |= np.minimum(min_lcp + 1, depth)
        return symbols, induced

    def _complete_common(
        self, entries: np.ndarray, last_position: int, depth: int
    ) -> None:
        """Fill in the few LCPs that were not induced: at symbol or page boundaries and for suffixes induced in-page."""
        missing = np.flatnonzero(entries & MAX_LCP == 0)
        prev_positions = np.where(
            missing > 0, entries[missing - 1] >> LCP_BITS, last_position
        )
        entries[missing] |= self._measure(
            entries[missing] >> LCP_BITS, prev_positions, depth
        )

    def _measure(
        self, left: np.ndarray, right: np.ndarray, max_length: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP for each pair of suffix positions by direct comparison, up to ``max_length``."""
        max_length = np.minimum(max_length, len(self.text) - np.maximum(left, right))
        lcp, active, num_compared = (
            np.zeros(len(left), np.int64),
            np.flatnonzero(max_length > 0),
            0,
        )
        left, right, max_length = left[active], right[active], max_length[active]
        while len(active):
            # Filtering out finished pairs costs more than a comparison, so only do it every few symbols.
            is_match = np.ones(len(active), bool)
            match_lengths = np.zeros(len(active), np.uint8)
            for offset in range(
                num_compared, min(num_compared + SYMBOLS_PER_PASS, max_length.max())
            ):
                is_match &= _at(self.text[offset:], left) == _at(
                    self.text[offset:], right
                )
                match_lengths += is_match
            lcp[active] = np.minimum(max_length, np.int64(num_compared) + match_lengths)
            num_compared += SYMBOLS_PER_PASS
            remaining = np.flatnonzero(is_match & (max_length > num_compared))
            active, left, right, max_length = (
                values[remaining] for values in (active, left, right, max_length)
            )
        return lcp

    def _turned(self, entries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the entries in reverse order, shifting LCPs so that each refers to the previous entry in the output."""
        for page in reversed(self.space.pages(len(entries))):
            realigned = entries[page] & ~MAX_LCP
            next_entries = entries[page.start + 1 : page.stop + 1]
            realigned[: len(next_entries)] |= next_entries & MAX_LCP
            yield realigned[::-1]


def _at(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` twice as fast by skipping bounds checks. Out-of-range indices wrap around."""
    return values.take(indices, mode="wrap")


def _sort_with_positions(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys with their positions, which must be ascending. Sorting packed pairs is much faster than ``argsort``."""
    shift = int(positions[-1]).bit_length() if len(positions) else 0
    packed = keys.astype(np.int64)
    packed <<= shift
    packed |= positions
    packed.sort()
    return packed >> shift, packed & (1 << shift) - 1


def _min_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based rank of each key, defined as the number of strictly smaller keys."""
    positions = np.arange(len(keys))
    sorted_keys, order = _sort_with_positions(keys - keys.min(), positions)
    positions[1:] *= sorted_keys[1:] != sorted_keys[:-1]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.maximum.accumulate(positions)
    return ranks


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries using a sparse table. All ranges must be non-empty."""
    levels = np.frexp((ends - starts).astype(np.float32))[1].astype(np.int64) - 1
    table = np.empty((levels.max() + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    flat_table = table.ravel()
    row_offsets = levels * len(values)
    return np.minimum(
        flat_table[row_offsets + starts], flat_table[row_offsets + ends - (1 << levels)]
    )
