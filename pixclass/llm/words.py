"""Token ids of texts put together from the ids of their words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class WordIds:
    """Ids of words that follow a space, as little-endian 32-bit bytes; each is encoded once and then kept.

    ``encode`` gives the ids of words joined by spaces, with one before the
    first; ``starts`` marks the ids whose token begins with a space. It suits
    vocabularies in which no token runs on across a space.
    """

    def __init__(self, encode: Callable[[str], np.ndarray], starts: np.ndarray, most: int = 500_000):
        self.encode, self.starts, self.most = encode, starts, most
        self.known: dict[str, bytes] = {}

    def __call__(self, words: list[str]) -> bytes:
        new = set(words).difference(self.known)
        if new:
            if len(self.known) > self.most:
                self.known.clear()
                new = set(words)
            ids = self.encode(" ".join(new))
            cuts = (4 * np.flatnonzero(self.starts[ids])).tolist()
            raw = ids.tobytes()
            self.known.update(zip(new, [raw[a:b] for a, b in zip(cuts, [*cuts[1:], len(raw)])]))
        return b"".join(map(self.known.__getitem__, words))
