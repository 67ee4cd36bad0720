"""Compress token ids with an adaptive range coder, many blocks side by side.

Ids are cut into blocks that share nothing: each starts with fresh models and carries a
checksum.  Three models predict the next id in a block: the id that last followed the
two ids before it (order 2), the one that last followed the id before it (order 1), and
the frequencies of ids so far (order 0).  How often each was right, mixed over how sure
the first two are, sets the share of the coder's range that each prediction gets.

Coding is sequential within a block, so all blocks of a segment take each step together
as numpy arrays; a block is a lane.  Encoder and decoder run the same model.
"""

from __future__ import annotations

import struct
from zlib import crc32

import numpy as np

BLOCK = 4096
HASH_BITS, GROUPS = 11, 16
SCALE = 15  # frequencies sum to 1 << SCALE
TOTAL = 1 << SCALE
TOP, BOTTOM = np.uint64(1 << 48), np.uint64(1 << 32)
WORD = np.uint64(16)
MAGIC = b"IDS1"


def pack(ids: np.ndarray) -> bytes:
    """A segment: number of ids, then each block's checksum, size and 16-bit words.

    Ids must be below 65536.
    """
    if len(ids) and int(ids.max()) >= 1 << 16:
        raise ValueError("ids must be below 65536")
    lanes = -(-len(ids) // BLOCK)
    steps = min(BLOCK, len(ids))
    laid = np.zeros(lanes * steps, dtype=np.int64)
    laid[:len(ids)] = ids
    laid = laid.reshape(lanes, steps) if lanes else laid.reshape(0, 0)
    coder = _Encoder(laid)
    _run(coder, lanes, steps)
    words, sizes = coder.finish()
    checks = [crc32(ids[i * BLOCK:(i + 1) * BLOCK].astype("<u4").tobytes()) for i in range(lanes)]
    return b"".join((MAGIC, struct.pack("<Q", len(ids)), np.array(checks, dtype="<u4").tobytes(),
                     sizes.astype("<u4").tobytes(),
                     words[np.arange(words.shape[1]) < sizes[:, None]].astype("<u2").tobytes()))


def unpack(data: bytes) -> np.ndarray:
    """The ids of a segment.  A block that does not match its checksum fails."""
    if data[:4] != MAGIC:
        raise ValueError("not a segment of token ids")
    (n,) = struct.unpack_from("<Q", data, 4)
    lanes, steps = -(-n // BLOCK), min(BLOCK, n)
    checks = np.frombuffer(data, "<u4", lanes, 12)
    sizes = np.frombuffer(data, "<u4", lanes, 12 + 4 * lanes).astype(np.int64)
    coder = _Decoder(np.frombuffer(data, "<u2", offset=12 + 8 * lanes), sizes, steps)
    _run(coder, lanes, steps)
    ids = coder.ids.ravel()[:n].astype("<u4")
    for i, check in enumerate(checks):
        if crc32(ids[i * BLOCK:(i + 1) * BLOCK].tobytes()) != check:
            raise ValueError(f"block {i} is damaged")
    return ids


def _run(coder, lanes: int, steps: int) -> None:
    """One turn of the model per step, for all lanes."""
    lane = np.arange(lanes)
    follows = [np.zeros(lanes << HASH_BITS, dtype=np.uint16) for _ in range(2)]
    sure = [np.zeros(lanes << HASH_BITS, dtype=np.int8) for _ in range(2)]
    right = [np.tile(np.array([[4], [2], [8]]), (1, lanes * 4)) for _ in range(2)]
    high, low = _Frequencies(lanes), _Frequencies(lanes * GROUPS)
    before = last = np.zeros(lanes, dtype=np.int64)
    refresh = 16
    for step in range(steps):
        at1 = (lane << HASH_BITS) + (last * 40503 >> 4 & (1 << HASH_BITS) - 1)
        at2 = (lane << HASH_BITS) + ((last * 40503 + before * 30011) >> 5 & (1 << HASH_BITS) - 1)
        guess2, guess1 = follows[1][at2], follows[0][at1]
        row2, row1 = lane * 4 + sure[1][at2], lane * 4 + sure[0][at1]
        counts = right[1].take(row2, axis=1) + right[0].take(row1, axis=1)
        share = (TOTAL - 3) / counts.sum(axis=0)
        ends = (counts[0] * share).astype(np.int64) + 1
        ends = ends, ends + (counts[1] * share).astype(np.int64) + 1
        ids = coder.actual(step)
        which = None if ids is None else np.where(ids == guess2, 0, np.where(ids == guess1, 1, 2))
        which = coder.choose(ends, which)
        missed = np.flatnonzero(which == 2)
        found = np.where(which == 0, guess2, guess1).astype(np.int64)
        if len(missed):
            own = None if ids is None else ids[missed]
            top = coder.byte(missed, high, missed, None if own is None else own >> 8)
            groups = missed * GROUPS + top % GROUPS
            rest = coder.byte(missed, low, groups, None if own is None else own & 255)
            found[missed] = top << 8 | rest
            high.add(missed, top)
            low.add(groups, rest)
        coder.store(step, found)
        for k, (row, at, guess) in enumerate(((row1, at1, guess1), (row2, at2, guess2))):
            right[k][which, row] += 8
            sure[k][at] = np.where(guess == found, np.minimum(sure[k][at] + 1, 3), 0)
            follows[k][at] = found
        before, last = last, found
        if step + 1 == refresh:
            high.refresh()
            low.refresh()
            for counts in right:  # so that late steps weigh more
                counts -= counts >> 1
            refresh = min(refresh * 2, refresh + 512)


class _Frequencies:
    """How often each byte came, in rows; the coder sees the counts of the last refresh."""

    def __init__(self, rows: int):
        self.counts = np.ones((rows, 256), dtype=np.int32)
        self.ends = np.zeros((rows, 257), dtype=np.int32)
        self.refresh()

    def add(self, rows, values):
        self.counts[rows, values] += 24

    def refresh(self):
        for at in range(0, len(self.counts), 4096):
            counts = self.counts[at:at + 4096]
            sums = counts.sum(axis=1, keepdims=True)
            shares = (counts * ((TOTAL - 256) / sums)).astype(np.int32) + 1
            np.cumsum(shares, axis=1, out=self.ends[at:at + 4096, 1:])
        self.ends[:, 256] = TOTAL


class _Coder:
    """A carryless range coder per lane, with 64-bit state and 16-bit words."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, dtype=np.uint64)
        self.range = np.full(lanes, (1 << 64) - 1, dtype=np.uint64)
        self.at = np.zeros(lanes, dtype=np.int64)

    def narrow(self, lanes, start, end):
        part = self.range[lanes] >> np.uint64(SCALE)
        low = self.low[lanes] + part * start.astype(np.uint64)
        size = part * (end - start).astype(np.uint64)
        settled = (low ^ (low + size)) < TOP
        due = np.flatnonzero(settled | (size < BOTTOM))
        while len(due):
            some, width = low[due], size[due]
            width = np.where((some ^ (some + width)) < TOP, width, (~some + np.uint64(1)) & (BOTTOM - np.uint64(1)))
            self.shift(lanes[due], some)
            low[due], size[due] = some << WORD, width << WORD
            due = due[((low[due] ^ (low[due] + size[due])) < TOP) | (size[due] < BOTTOM)]
        self.low[lanes], self.range[lanes] = low, size


class _Encoder(_Coder):
    def __init__(self, ids: np.ndarray):
        super().__init__(len(ids))
        self.ids = np.ascontiguousarray(ids.T)
        self.lanes = np.arange(len(ids))
        self.words = np.zeros((len(ids), ids.shape[1] * 2 + 64), dtype=np.uint16)

    def actual(self, step):
        return self.ids[step]

    def store(self, step, ids):
        pass

    def shift(self, lanes, low):
        if int(self.at[lanes].max()) >= self.words.shape[1]:
            self.words = np.pad(self.words, ((0, 0), (0, self.words.shape[1])))
        self.words[lanes, self.at[lanes]] = low >> np.uint64(48)
        self.at[lanes] += 1

    def choose(self, ends, which):
        start = np.where(which == 0, 0, np.where(which == 1, ends[0], ends[1]))
        end = np.where(which == 0, ends[0], np.where(which == 1, ends[1], TOTAL))
        self.narrow(self.lanes, start, end)
        return which

    def byte(self, lanes, table, rows, values):
        self.narrow(lanes, table.ends[rows, values], table.ends[rows, values + 1])
        return values

    def finish(self):
        for _ in range(4 if len(self.lanes) else 0):
            self.shift(self.lanes, self.low)
            self.low <<= WORD
        return self.words, self.at


class _Decoder(_Coder):
    def __init__(self, words: np.ndarray, sizes: np.ndarray, steps: int):
        super().__init__(len(sizes))
        self.words = np.concatenate((words, np.zeros(8, dtype=words.dtype))).astype(np.uint64)
        self.at = np.cumsum(sizes) - sizes
        self.lanes = np.arange(len(sizes))
        self.code = np.zeros(len(sizes), dtype=np.uint64)
        self.out = np.zeros((steps, len(sizes)), dtype=np.int64)
        for _ in range(4):
            self.shift(self.lanes, None)

    @property
    def ids(self):
        return self.out.T

    def actual(self, step):
        return None

    def store(self, step, ids):
        self.out[step] = ids

    def shift(self, lanes, low):
        # Damaged words may lead past the end; the checksum tells afterwards.
        at = np.minimum(self.at[lanes], len(self.words) - 1)
        self.code[lanes] = self.code[lanes] << WORD | self.words[at]
        self.at[lanes] += 1

    def _value(self, lanes):
        part = self.range[lanes] >> np.uint64(SCALE)
        return np.minimum((self.code[lanes] - self.low[lanes]) // part, np.uint64(TOTAL - 1)).astype(np.int64)

    def choose(self, ends, which):
        value = self._value(self.lanes)
        return _Encoder.choose(self, ends, (value >= ends[0]).astype(np.int64) + (value >= ends[1]))

    def byte(self, lanes, table, rows, values):
        value, flat, start = self._value(lanes), table.ends.ravel(), rows * 257
        found = np.zeros(len(lanes), dtype=np.int64)
        for bit in (128, 64, 32, 16, 8, 4, 2, 1):
            found += bit * (flat[start + found + bit] <= value)
        return _Encoder.byte(self, lanes, table, rows, found)
