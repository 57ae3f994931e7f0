"""Word shingles of texts as sets of 64-bit hashes, worked out for many texts at once."""

from __future__ import annotations

import numpy as np

WORDS = 5
_random = np.random.default_rng(20240703)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE[_SPACE] = 0
_STEP = _random.integers(1, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Shingler:
    """Keeps the tables that hashing needs; one for each task."""

    def __init__(self):
        self.up = self.down = np.empty(0, np.uint64)

    def sets(self, texts: list[str]) -> list[np.ndarray]:
        """The sorted distinct shingle hashes of each text, with A-Z in lower case.

        A text of fewer than ``WORDS`` words has its whole sequence as one
        shingle, a text without words has none. Words end at ASCII white space.
        """
        encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b" ".join([b"", *encoded, b""]), np.uint8)
        if len(data) > len(self.up):
            self.up, self.down = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
        space = _SPACE[data]
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        ends = np.cumsum([len(e) + 1 for e in encoded])
        bounds = np.searchsorted(starts, [0, *(ends + 1).tolist()])
        if not len(starts):
            return [np.empty(0, np.uint64)] * len(texts)
        words = mixed(np.add.reduceat(_BYTE[data] * self.up[: len(data)], starts) * self.down[starts])
        whole = words[: max(0, len(words) - WORDS + 1)] * _STEP[0]
        for k in range(1, WORDS):
            whole = whole + words[k : len(words) - WORDS + 1 + k] * _STEP[k]
        whole = mixed(whole)
        out = []
        for begin, end in zip(bounds, bounds[1:]):
            if end - begin >= WORDS:
                out.append(np.unique(whole[begin : end - WORDS + 1]))
            else:
                short = words[begin:end]
                out.append(mixed((short * _STEP[: len(short)]).sum(keepdims=True) + np.uint64(len(short))) if len(short) else short)
        return out
