"""Word-shingle sets of texts: runs of consecutive words, as sets of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from stratus.llm.text_arrays import SPACED, mix, slices, words

#: Words in a shingle, and the least similarity of near-duplicates in per cent.
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order.

    A text with fewer than ``size`` words has its whole word sequence as its
    only shingle; a text without words has none.
    """
    odd = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for a, b in slices(offsets):
        found = words(data, offsets[a : b + 1], SPACED)
        n = len(found.hash)
        rolled = np.zeros(n, np.uint64)
        for k in range(min(size, n)):
            rolled[: n - k] += found.hash[k:] * odd[k]
        rolled = mix(rolled)
        for lo, hi in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
            if hi - lo >= size:
                own = np.sort(rolled[lo : hi - size + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif hi > lo:  # marked by its length, unlike any full shingle
                yield mix(np.array([(found.hash[lo:hi] * odd[: hi - lo]).sum() + np.uint64(hi - lo)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
