"""Token ids in close to as few bits as their frequencies allow: a range asymmetric numeral system.

The coder keeps a number per lane. Encoding a token multiplies the number by about the inverse
of the token's frequency; decoding divides it again. Lanes take turns: token ``i`` belongs to
lane ``i % lanes``, so all lanes advance together in array steps. When a number outgrows its
range, its low 32 bits go to a list of words that all lanes share.
"""

from __future__ import annotations

import numpy as np

#: Numbers stay in [2^31, 2^63), so that one word per step always suffices.
LOW, HIGH_BIT = np.uint64(1 << 31), 63
WORD_BITS = np.uint64(32)
WORD_MASK = np.uint64(0xFFFFFFFF)
MOST_LANES = 2048
#: A lane costs eight bytes, so it should have this many tokens at least.
TOKENS_PER_LANE = 1024


class FrequencyTable:
    """Share of every id among 2^``bits`` slots; every id that was counted has at least one."""

    def __init__(self, counts: np.ndarray):
        counts = np.asarray(counts, np.int64)
        seen = counts > 0
        self.bits = max(12, int(seen.sum()).bit_length() + 4)
        self.slots = slots = 1 << self.bits
        shares = np.where(seen, np.maximum(1, np.floor(counts / max(1, counts.sum()) * slots)), 0).astype(np.int64)
        excess = int(shares.sum()) - slots
        if seen.any() and excess <= 0:
            shares[np.argmax(shares)] -= excess
        elif excess > 0:
            room = np.maximum(shares - 1, 0)
            shares -= (room * (excess / room.sum())).astype(np.int64)
            shares[np.argsort(-shares, kind="stable")[:int(shares.sum()) - slots]] -= 1
        self.share = shares.astype(np.uint64)
        self.start = (np.cumsum(shares) - shares).astype(np.uint64)
        self.id_of_slot = np.repeat(np.arange(len(shares), dtype=np.uint32), shares)


def encode_ids(ids: np.ndarray, table: FrequencyTable) -> tuple[np.ndarray, np.ndarray]:
    """Final number of every lane and the shared words. Every id must have a share in ``table``."""
    lanes = max(1, min(MOST_LANES, len(ids) // TOKENS_PER_LANE))
    numbers, words = np.full(lanes, LOW), []
    bits, room = np.uint64(table.bits), np.uint64(HIGH_BIT - table.bits)
    for at in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
        step = ids[at:at + lanes]
        share, number = table.share[step], numbers[:len(step)]
        full = number >= share << room
        words.append((number[full] & WORD_MASK).astype("<u4"))
        whole, rest = np.divmod(np.where(full, number >> WORD_BITS, number), share)
        numbers[:len(step)] = (whole << bits) + rest + table.start[step]
    return numbers, np.concatenate([np.empty(0, "<u4"), *words[::-1]])


def decode_ids(count: int, numbers: np.ndarray, words: np.ndarray, table: FrequencyTable) -> np.ndarray:
    """The ``count`` ids that ``encode_ids`` was given."""
    ids, numbers, lanes, taken = np.empty(count, np.uint32), numbers.astype(np.uint64), len(numbers), 0
    bits, slot_mask = np.uint64(table.bits), np.uint64(table.slots - 1)
    for at in range(0, count, lanes):
        number = numbers[:count - at]
        slot = number & slot_mask
        step = ids[at:at + lanes] = table.id_of_slot[slot]
        number = table.share[step] * (number >> bits) + slot - table.start[step]
        short = np.flatnonzero(number < LOW)
        number[short] = number[short] << WORD_BITS | words[taken:taken + len(short)]
        taken += len(short)
        numbers[:len(number)] = number
    return ids
