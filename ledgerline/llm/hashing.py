"""Words of many texts as 64-bit hashes, in arrays."""

from __future__ import annotations

from itertools import chain

import numpy as np
from xxhash import xxh3_64_intdigest


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z in lower case, text after text, and the number of words of each text."""
    words = [text.lower().split() if text else [] for text in texts]
    counts = np.fromiter(map(len, words), "i8", len(words))
    return np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(words)), "u8", int(counts.sum())), counts
