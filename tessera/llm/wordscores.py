"""Scores of texts that are sums over their words, with every distinct word scored once per task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import regex

REMEMBERED_WORDS = 200_000
#: A letter with the letters and marks that follow it; Python and Java read the pattern alike.
WORD = r"\p{L}[\p{L}\p{M}]*"
_WORD = regex.compile(WORD)


class WordScores:
    """Adds up per-word score vectors; ``score`` is asked only for words not met before."""

    def __init__(self, score: Callable[[str], Sequence[float]], width: int):
        self._score = score
        self._rows: dict[str, int] = {}
        self._table = np.zeros((1024, width))

    def _row(self, word: str) -> int:
        row = len(self._rows)
        if row == len(self._table):
            self._table = np.concatenate([self._table, np.zeros_like(self._table)])
        self._table[row] = self._score(word)
        self._rows[word] = row
        return row

    def total(self, text: str | None) -> tuple[np.ndarray, int]:
        """The summed vectors of all words of a text and their number."""
        words = _WORD.findall((text or "").lower())
        if len(self._rows) > REMEMBERED_WORDS:
            self._rows.clear()
        known = self._rows
        rows = [known[w] if w in known else self._row(w) for w in words]
        return self._table[rows].sum(axis=0), len(words)
