"""Values that Python workers remember by word, within a bound of bytes."""

from __future__ import annotations

#: Memory that each collection of remembered words may take in a worker.
MOST_BYTES = 80_000_000
#: What an entry takes besides the characters of its word and value.
ENTRY_BYTES = 170


class Remembered(dict):
    """Values by word. Call ``make_room`` between texts, and ``use_only`` when a task begins."""

    every: list[Remembered] = []

    def __init__(self, most: int = MOST_BYTES):
        super().__init__()
        self.most, self.taken = most, 0
        self.every.append(self)

    def keep(self, word, value, size: int = 0):
        self[word] = value
        self.taken += ENTRY_BYTES + len(word) + size
        return value

    def keep_all(self, words: list, values: list) -> None:
        """Keep many words with values of some length."""
        self.update(zip(words, values))
        self.taken += ENTRY_BYTES * len(words) + sum(map(len, words)) + sum(map(len, values))

    def make_room(self) -> None:
        if self.taken > self.most:
            self.clear()

    def clear(self) -> None:
        super().clear()
        self.taken = 0


def use_only(*needed: Remembered) -> None:
    """Forget all other words: Spark uses a worker again for other steps, while tasks of one step share what they know."""
    for memory in Remembered.every:
        if not any(memory is one for one in needed):
            memory.clear()
