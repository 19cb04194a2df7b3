"""A bounded memory of values computed for recurring pieces of text."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from sys import getsizeof

#: What a dictionary needs for an entry, besides the key and the value, in bytes.
ENTRY_BYTES = 100


class RecentValues:
    """Keeps what ``compute`` returned for strings seen before.

    When keys and values take more than ``max_bytes``, only those of the
    strings asked for next stay, common ones among them.  What is forgotten is
    computed again, so the bound never changes a result.  A process keeps the
    values of one object at a time: workers live on from task to task, and those
    that an earlier kind of task left would add up.
    """

    _in_use: RecentValues | None = None

    def __init__(self, compute: Callable[[Sequence[str]], Iterable], max_bytes: int = 160_000_000):
        self._compute, self._max = compute, max_bytes
        self._known: dict[str, object] = {}
        self._bytes = 0

    def covering(self, keys: set[str]) -> dict[str, object]:
        """A mapping that has a value for each of ``keys``; valid until the next call."""
        if RecentValues._in_use is not self:
            if RecentValues._in_use:
                RecentValues._in_use._known, RecentValues._in_use._bytes = {}, 0
            RecentValues._in_use = self
        if self._bytes > self._max:
            self._known = {k: self._known[k] for k in keys if k in self._known}
            self._bytes = self._size(self._known)
        unknown = [*keys.difference(self._known)]
        if unknown:
            self._known.update(zip(unknown, self._compute(unknown), strict=True))
            self._bytes += self._size(unknown)
        return self._known

    def _size(self, keys: Collection[str]) -> int:
        return sum(map(getsizeof, keys)) + sum(map(getsizeof, map(self._known.__getitem__, keys))) + ENTRY_BYTES * len(keys)
