"""Vectorised byte-pair encoding (BPE) merges over batches of words.

The symbols of all words are concatenated in one array. Each iteration finds the lowest-ranked
adjacent pair in every word and merges all its occurrences from left to right. Words with no
mergeable pairs leave the batch. An iteration takes a fixed number of array operations regardless of
the number of words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spindrift.llm.arrays import parent_indices, to_list_array, split_by_size

_NO_MERGE = np.iinfo(np.int32).max
_SYMBOLS_PER_BATCH = 2**18


@dataclass(frozen=True)
class MergeTable:
    """Vocabulary lookup tables that executors use to encode words.

    `pairs` holds each mergeable pair packed as `left << 32 | right`, sorted ascending, with its
    rank at the same index in `ranks`. `merged` maps each rank to the resulting token id. `special`
    tokens map directly to their ids.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special: dict[str, int]

    def encode(self, words: pa.StringArray) -> pa.ListArray:
        """Encode each word as a list of token ids."""
        sizes = pc.binary_length(words).to_numpy()
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for span in split_by_size(sizes, _SYMBOLS_PER_BATCH):
            joined = pc.binary_join(
                to_list_array(words[span], [span.stop - span.start]), ""
            )[0]
            symbols = self.byte_ids[np.frombuffer(joined.as_buffer(), np.uint8)]
            encoded.append(self._merge(symbols, sizes[span]))
        special_ids = pa.array(
            [[token_id] for token_id in self.special.values()], encoded[0].type
        )
        special_indices = pc.index_in(words, pa.array(list(self.special), words.type))
        return pc.coalesce(special_ids.take(special_indices), pa.concat_arrays(encoded))

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        word_ids = parent_indices(lengths)
        ranks = np.empty(len(symbols), np.int32)
        stale = np.arange(len(symbols))
        finished_symbols = [symbols[:0]]
        finished_word_ids = [word_ids[:0]]
        while len(symbols):
            word_ends = np.flatnonzero(np.diff(word_ids, append=-1))
            sizes = np.diff(word_ends, prepend=-1)
            ranks[stale] = self._rank(
                symbols[stale], symbols.take(stale + 1, mode="clip")
            )
            ranks[word_ends] = _NO_MERGE
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, word_ends + 1 - sizes), sizes
            )

            is_active = min_ranks != _NO_MERGE
            finished_symbols.append(symbols[~is_active])
            finished_word_ids.append(word_ids[~is_active])

            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[pair_starts] = self.merged[ranks[pair_starts]]
            is_active[pair_starts + 1] = False
            # Only the two pairs that contain a newly merged symbol need their ranks recomputed.
            ranks[pair_starts] = ranks[pair_starts - 1] = -1
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]
            ranks = ranks[is_active]
            stale = np.flatnonzero(ranks < 0)

        word_ids = np.concatenate(finished_word_ids)
        token_ids = np.concatenate(finished_symbols)[
            np.argsort(word_ids, kind="stable")
        ]
        return to_list_array(token_ids, np.bincount(word_ids, minlength=len(lengths)))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pair_keys).clip(max=len(self.pairs) - 1)
        return np.where(
            self.pairs[indices] == pair_keys, self.ranks[indices], _NO_MERGE
        )


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive start indices, as in `aaaa`."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(starts, prepend=-2) != 1, starts, 0)
    )
    return starts[(starts - run_start) % 2 == 0]
