"""Texts as arrays of word numbers, with a bounded store of the words seen."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np


class WordNumbers:
    """Numbers words as they come. ``learn`` is told of new words, in the order of their numbers.

    Beyond ``most`` words the store starts anew before the next texts, and calls ``forget``.
    Words are runs without ASCII white space, or what ``split`` makes of a text.
    """

    def __init__(self, learn: Callable[[list], None], forget: Callable[[], None], most: int = 200_000,
                 split: Callable = bytes.split) -> None:
        self.learn, self.forget, self.most, self.split = learn, forget, most, split
        self.number: dict = {}

    def of(self, texts: list) -> list[np.ndarray]:
        """The numbers of each text's words."""
        if len(self.number) > self.most:
            self.number.clear()
            self.forget()
        words = [self.split(text) for text in texts]
        known = self.number
        new = list(set(chain.from_iterable(words)).difference(known))
        self.learn(new)
        known.update(zip(new, range(len(known), len(known) + len(new))))
        return [np.fromiter(map(known.__getitem__, own), dtype=np.int64, count=len(own)) for own in words]
