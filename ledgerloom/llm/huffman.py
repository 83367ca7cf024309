"""Canonical length-limited Huffman coding of token ids with numpy."""

from __future__ import annotations

import numpy as np

LONGEST = 18  # bits of the longest code, and of the decoding table's index
STEP = 256  # ids between two checkpoints of a block


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """The bits of each id's code (0: id does not occur), the best possible with none over ``longest``.

    Package-merge: in each round, pairs of the cheapest items become packages for the next round; an
    id's code is as long as the number of rounds in which it is among the items bought at the end."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights, packages, rounds = counts[used].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(longest):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        rounds.append(order < len(weights))
        items = items[order]
        packages = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
    bought, own = 2 * len(used) - 2, np.zeros(len(used), np.uint8)
    for single in reversed(rounds):
        singles = int(single[:bought].sum())
        own[:singles] += 1
        bought = 2 * (bought - singles)
    lengths[used] = own
    return lengths


class Codec:
    """Encodes and decodes blocks of ids with the canonical code of given lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        spans = np.uint64(1) << (np.uint64(LONGEST) - lengths[order].astype(np.uint64))
        starts = np.concatenate([[np.uint64(0)], np.cumsum(spans)])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = starts[:-1] >> (np.uint64(LONGEST) - lengths[order].astype(np.uint64))
        self.table = np.zeros(1 << LONGEST, np.uint32)
        self.table[: int(starts[-1])] = np.repeat(order, spans.astype(np.int64))

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(32-bit words, bit offset of every ``STEP``-th id)."""
        bits = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(bits)
        at = ends - bits
        shift = (64 - bits - (at & 31)).astype(np.uint64)
        value = self.codes[ids] << shift
        size = (int(ends[-1]) if len(ids) else 0) // 32 + 2
        # Codes never overlap, so adding their parts sets the bits; sums stay below 2**32 and are exact.
        words = np.bincount(at >> 5, value >> np.uint64(32), size) + np.bincount((at >> 5) + 1, value & np.uint64(0xFFFFFFFF), size)
        return words.astype(np.uint32), at[::STEP]

    def decode(self, words: np.ndarray, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """``n`` ids.  Checkpoints do not depend on each other: all stretches between them advance together."""
        words = np.concatenate([words, np.zeros(STEP * LONGEST // 32 + 2, np.uint32)]).astype(np.uint64)
        pairs = words[:-1] << np.uint64(32) | words[1:]
        at, out = checkpoints.astype(np.int64), np.empty((STEP, len(checkpoints)), np.uint32)
        for i in range(STEP):
            shift = (64 - LONGEST - (at & 31)).view(np.uint64)
            out[i] = self.table[(pairs[at >> 5] >> shift & np.uint64((1 << LONGEST) - 1)).view(np.int64)]
            at = at + self.lengths[out[i]]
        return out.T.reshape(-1)[:n]
