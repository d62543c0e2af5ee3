"""What a Python worker has computed lately, in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Hashable


class Recent(dict):
    """Results of ``compute`` by key. When ``most`` are new, they become the older ones and those before are dropped.

    An older result that is asked for again counts as new, so frequent keys
    stay however many rare ones pass by. Keys longer than ``longest`` are not kept.
    """

    def __init__(self, compute: Callable, most: int = 200_000, longest: int = 64):
        self.compute, self.most, self.longest = compute, most, longest
        self.older: dict = {}

    def __missing__(self, key: Hashable):
        result = self.older.get(key)
        if result is None:
            result = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[key] = result
        return result
