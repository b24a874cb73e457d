"""Results per distinct word, kept by a task within a fixed number of words."""

from __future__ import annotations

from collections.abc import Callable, Iterable

WORDS = 300_000


class RecentWords(dict):
    """Maps words to their results.  When it is full, it starts anew and takes
    over from its former self what is still asked for, so common words are
    worked out once."""

    def __init__(self, work: Callable[[list[str]], Iterable[tuple[str, bytes]]], limit: int = WORDS):
        super().__init__()
        self.work, self.limit, self.former = work, limit, {}

    def learn(self, texts: list[list[str]]) -> None:
        """Makes sure that every word of ``texts`` has its result."""
        # Word by word: a difference of sets would go through all words kept.
        unknown = {w for w in set().union(*texts) if w not in self}
        if len(self) + len(unknown) > self.limit:
            self.former = dict(self)
            self.clear()
            unknown = set().union(*texts)
        former = self.former
        known = {w: former[w] for w in unknown if w in former}
        self.update(known)
        self.update(self.work(sorted(unknown - known.keys())))
