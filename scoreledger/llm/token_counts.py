"""Token counts by byte-pair merging, without producing tokens.

A word starts as one symbol a byte. A heap yields the adjacent pair with the lowest rank, a linked list joins
it, and every merge takes one from the count. Words repeat a lot, so each task keeps the counts of the words
it has seen, in a table that starts afresh when it is full. Long words are counted but not kept, which bounds the table's bytes.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from .tables import in_parts

TABLE_WORDS = 500_000
LONGEST_KEPT = 40
_SPACE = regex.compile(r"\p{White_Space}+")
# Separators that str.split() takes for white space, though Unicode does not.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"


def read_tokenizer(path: str | None = None) -> dict:
    """What counting needs from a tokenizer file: ranked merges, word pattern and special strings.

    By default ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR. The file must describe byte-level
    BPE over lower-cased NFC text with a word-end suffix.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        spec = json.load(f)
    kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
    split, level = spec["pre_tokenizer"]["pretokenizers"]
    if kinds != ["NFC", "Replace", "Lowercase"] or level["type"] != "ByteLevel" or not split["invert"]:
        raise ValueError("not a lower-casing byte-level word tokenizer")
    return {
        "merges": [tuple(m) for m in spec["model"]["merges"]],
        "suffix": spec["model"]["end_of_word_suffix"],
        "pattern": split["pattern"]["Regex"],
        "special": [t["content"] for t in spec["added_tokens"]],
    }


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies: itself if it prints, else
    the next code point from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in prints else next(spare)) for b in range(256)]


class TokenCounter:
    def __init__(self, spec: dict, most: int = TABLE_WORDS):
        numbers: dict[str, int] = {}
        number = lambda s: numbers.setdefault(s, len(numbers))
        letters = _byte_letters()
        self.inner = [number(c) for c in letters]
        self.last = [number(c + spec["suffix"]) for c in letters]
        # Rank of each pair of symbols, packed into one integer, and the symbol that each rank makes.
        self.ranks = {number(a) << 32 | number(b): rank for rank, (a, b) in enumerate(spec["merges"])}
        self.made = [number(a + b) for a, b in spec["merges"]]
        self.pattern = regex.compile(spec["pattern"])
        self.special = regex.compile("|".join(map(regex.escape, spec["special"])) or r"(?!)")
        self.most, self.table, self.parts = most, {}, {}

    def merged(self, part: str) -> int:
        """Tokens of one part: its bytes less the merges that apply."""
        data = part.encode("utf-8", "replace")
        symbols = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        n, rank_of, made = len(symbols), self.ranks.get, self.made
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # ranks[i]: rank of the symbol at i with the next one; a heap entry with another rank is out of date.
        ranks = [rank_of(a << 32 | b, -1) for a, b in zip(symbols, symbols[1:])] + [-1]
        heap = [rank << 32 | i for i, rank in enumerate(ranks) if rank >= 0]
        heapq.heapify(heap)
        pop, push = heapq.heappop, heapq.heappush
        count = n
        while heap:
            entry = pop(heap)
            i, rank = entry & 0xFFFFFFFF, entry >> 32
            if ranks[i] != rank:
                continue
            gone = after[i]
            symbols[i] = joined = made[rank]
            after[i] = right = after[gone]
            ranks[gone] = ranks[i] = -1
            count -= 1
            if right < n:
                before[right] = i
                ranks[i] = rank = rank_of(joined << 32 | symbols[right], -1)
                if rank >= 0:
                    push(heap, rank << 32 | i)
            left = before[i]
            if left >= 0:
                ranks[left] = rank = rank_of(symbols[left] << 32 | joined, -1)
                if rank >= 0:
                    push(heap, rank << 32 | left)
        return count

    def word(self, word: str) -> int:
        """Tokens of a run without white space. Special strings inside it are one token each."""
        total = len(self.special.findall(word)) if "<" in word else 0
        for text in self.special.split(word) if total else [word]:
            if not text.isascii():
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
            text = text.lower()
            for part in self.pattern.findall(text):
                if (n := self.parts.get(part)) is None:
                    n = self.merged(part)
                    if len(part) <= LONGEST_KEPT:
                        self.parts[part] = n
                total += n
        return total

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        words = _SPACE.split(text) if any(c in text for c in _NOT_SPACE) else text.split()
        if len(self.table) + len(self.parts) > self.most:
            self.table, self.parts = {}, {}
        found = list(map(self.table.get, words))
        if None in found:
            new = {w: self.word(w) for w in {w for w, n in zip(words, found) if n is None}}
            found = [new[w] if n is None else n for w, n in zip(words, found)]
            self.table.update((w, n) for w, n in new.items() if len(w) <= LONGEST_KEPT)
        return sum(found)


def token_count(text: str | Column, spec: dict) -> Column:
    """Number of tokens in the whole text, without begin and end tokens. A null or blank text has none."""

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(spec)
        for texts in in_parts(batches):
            yield pd.Series([counter(t) for t in texts], dtype="int64")

    return count(text)
