"""Encode whole texts through a memo of the words that a task has already encoded."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

# A single space between two characters that aren't white space.
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class WordMemo:
    """Token ids of texts, as little-endian 32-bit integers, put together from those of their words.

    For tokenizers that never join a space with what stands before it. A text is cut
    at its single spaces. ``encode`` turns distinct pieces, each with the space in
    front of it, into the bytes of their ids. Word frequencies are steep, so most
    pieces are in the memo. It is emptied when its pieces exceed ``capacity`` characters.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], capacity: int = 6_000_000):
        self.encode, self.capacity = encode, capacity
        # Keys lack the space in front; a text's first piece is marked by one that it doesn't have.
        self.known: dict[str, bytes] = {}
        self.held = 0

    def ids_of(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text; the new words of all of them are encoded together."""
        split = [text.split(" ") for text in texts]
        for keys in split:
            keys[0] = " " + keys[0]
        ids = [list(map(self.known.get, keys)) for keys in split]
        new = self._missing(split, ids)
        # Pieces that are empty or begin or end with white space come from a longer run of it.
        runs = {key for key in new if not key or key[-1].isspace() or key[0] != " " and key[0].isspace()}
        if runs:
            for i, keys in enumerate(split):
                if not runs.isdisjoint(keys):
                    split[i] = _SINGLE_SPACE.split(texts[i])
                    split[i][0] = " " + split[i][0]
                    ids[i] = list(map(self.known.get, split[i]))
            new = self._missing(split, ids)
        pieces = list(new)
        fresh = dict(zip(pieces, self.encode([key[1:] if key[0] == " " else " " + key for key in pieces])))
        for keys, found in zip(split, ids):
            if None in found:
                found[:] = [fresh[key] if known is None else known for key, known in zip(keys, found)]
        self.held += sum(map(len, pieces))
        if self.held > self.capacity:
            self.known, self.held = {}, sum(map(len, pieces))
        self.known.update(fresh)
        return list(map(b"".join, ids))

    @staticmethod
    def _missing(split: list[list[str]], ids: list[list[bytes | None]]) -> set[str]:
        return {key for keys, found in zip(split, ids) if None in found for key, known in zip(keys, found) if known is None}
