"""What a worker process has computed, kept for the texts to come."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence


class Remembered:
    """Results by key, each computed when it is first met.

    Once `size` keys have been met, those not met again while as many others came are forgotten.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[bytes]], size: int):
        self.compute = compute
        self.size = size
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def of(self, keys: Sequence[str]) -> list[bytes]:
        if len(self.recent) > self.size:
            self.older, self.recent = self.recent, {}
        recent, older = self.recent, self.older
        absent = set(keys).difference(recent)
        new = [key for key in absent if key not in older]
        recent.update((key, older[key]) for key in absent.difference(new))
        if new:
            recent.update(zip(new, self.compute(new)))
        return list(map(recent.__getitem__, keys))
