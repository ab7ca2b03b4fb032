"""Fill-in-the-middle samples: a text is cut in two places and its middle part is moved to the end.

A model trained on such texts learns to complete a gap from both sides. The cuts fall between whole words or
lines, at places drawn from a hash of the document's id, so every run makes the same samples.

The places are found with a wavelet matrix over character classes. All texts of a batch lie in one sequence of
bytes; the class of a byte says what it is and what stands before it. Ranks of the classes that begin a new word or
line add up to the number of boundaries before any place, and bisection on that number finds the wanted boundary,
for all texts at once.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a byte is: the first of a visible character, a later one of the same, white space, or a line break.
FIRST, LATER, SPACE, BREAK = range(4)
KINDS = np.full(256, FIRST, np.uint8)
KINDS[0x80:0xC0] = LATER
KINDS[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = SPACE
KINDS[0x0A] = BREAK

# A class is 4 * (kind of the byte before) + kind. These begin the white space after a word, or a new line.
BOUNDARIES = {
    "word": [4 * before + kind for before in (FIRST, LATER) for kind in (SPACE, BREAK)],
    "line": [4 * BREAK + kind for kind in (FIRST, SPACE, BREAK)],
}
LATER_BYTES = [4 * before + LATER for before in range(4)]

# Texts are indexed together until they have this many bytes; a longer text is indexed alone.
PART = 1 << 24

# Marks that stand before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")


class WaveletMatrix:
    """Counts of symbols of four bits before given places of a sequence."""

    def __init__(self, symbols: np.ndarray, bits: int = 4):
        self.levels = []
        for bit in reversed(range(bits)):
            on = (symbols >> bit) & 1 == 1
            packed = np.zeros(8 * (len(on) // 64 + 1), np.uint8)
            packed[: -(-len(on) // 8)] = np.packbits(on, bitorder="little")
            words = packed.view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((bit, words, before))
            symbols = np.concatenate([symbols[~on], symbols[on]])
        self.length = len(symbols)

    def rank(self, symbols: list[int], places: np.ndarray) -> np.ndarray:
        """How many of ``symbols`` stand before each place."""
        total = np.zeros(len(places), np.int64)
        for symbol in symbols:
            at = np.append(places, 0)
            for bit, words, before in self.levels:
                word, rest = at >> 6, (at & 63).astype(np.uint64)
                ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << rest) - np.uint64(1)))
                at = self.length - before[-1] + ones if symbol >> bit & 1 else at - ones
            total += at[:-1] - at[-1]
        return total


def find_cuts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, second: np.ndarray, unit: str) -> tuple[np.ndarray, ...]:
    """Units of each text and, in characters, where its prefix and its middle end.

    Text i is ``data[starts[i]:ends[i]]``. The cuts come after ``first`` and ``second`` units modulo their number
    plus one, the smaller one first.
    """
    kinds = KINDS[data]
    before = np.concatenate([[SPACE], kinds[:-1]]).astype(np.uint8)
    before[starts[starts < len(data)]] = SPACE
    matrix = WaveletMatrix(4 * before + kinds)

    def boundaries(places):
        return matrix.rank(BOUNDARIES[unit], places)

    earlier = boundaries(starts)
    units = boundaries(ends) - earlier + (ends > starts)
    a, b = first % (units + 1), second % (units + 1)

    def end_of(number):
        low, high = starts.copy(), ends.copy()
        while (low < high).any():
            middle = (low + high) >> 1
            reached = (boundaries(np.minimum(middle + 1, ends)) - earlier >= number) & (low < high)
            low, high = np.where(reached | (low >= high), low, middle + 1), np.where(reached, middle, high)
        return np.where(number == 0, starts, np.where(number == units, ends, low))

    def characters(places):
        return places - starts - (matrix.rank(LATER_BYTES, places) - matrix.rank(LATER_BYTES, starts))

    return units, characters(end_of(np.minimum(a, b))), characters(end_of(np.maximum(a, b)))


def cuts(text: Column, first: Column, second: Column, unit: str = "word") -> Column:
    """Struct of ``n`` (units in the text) and the characters before its two cuts, ``start`` and ``stop``.

    A word takes the white space before it along; white space at the end of a text is a unit of its own. A line takes
    its line break along. A null text counts as empty and has no units.
    """

    @F.arrow_udf("struct<n: bigint, start: bigint, stop: bigint>")
    def found(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary())
        _, places, data = texts.buffers()
        offsets = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
        one, two = (c.to_numpy(zero_copy_only=False) for c in (one, two))
        parts, at = [], 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PART, "right")) - 1)
            local = offsets[at : to + 1] - offsets[at]
            parts.append(find_cuts(data[offsets[at] : offsets[to]], local[:-1], local[1:], one[at:to], two[at:to], unit))
            at = to
        columns = [np.concatenate([p[i] for p in parts]) if parts else np.empty(0, np.int64) for i in range(3)]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n", "start", "stop"])

    return found(F.coalesce(text, F.lit("")).cast("binary"), first, second)


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 for each key, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, percent: int = 50, suffix_first: int = 80,
    unit: str = "word", marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """One row per document: key, n, form, output, prefix_chars and middle_chars.

    ``percent`` of the documents are cut, and ``suffix_first`` percent of those have the form ``spm`` (suffix, prefix,
    middle), the others ``psm``. All else is ``plain`` and stays as it is: empty texts, those that hold a mark, and those
    not drawn. A null text counts as empty, a null key as an empty one; repeated rows give equal rows. Other columns of
    the input are left out.
    """
    one, two, three, four = draws(F.col(key), seed)
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = F.lit(False)
    for mark in marks:
        marked = marked | F.contains(whole, F.lit(mark))
    plain = (whole == "") | marked | (three % 100 >= percent)
    form = F.when(plain, "plain").when(four % 100 < suffix_first, "spm").otherwise("psm")
    cut = docs.select(F.col(key).alias("key"), whole.alias("whole"), form.alias("form"), cuts(whole, one, two, unit).alias("cut"))
    start, stop = F.col("cut.start").cast("int"), F.col("cut.stop").cast("int")
    before, middle, after = F.substring("whole", F.lit(1), start), F.substring("whole", start + 1, stop - start), F.substring("whole", stop + 1, F.length("whole"))
    p, s, m = (F.lit(mark) for mark in marks)
    output = F.when(F.col("form") == "spm", F.concat(s, after, p, before, m, middle)).when(F.col("form") == "psm", F.concat(p, before, s, after, m, middle)).otherwise(F.col("whole"))
    moved = F.col("form") != "plain"
    return cut.select(
        F.col("key").alias(key), F.col("cut.n").alias("n"), "form", output.alias("output"),
        F.when(moved, F.col("cut.start")).alias("prefix_chars"), F.when(moved, F.col("cut.stop") - F.col("cut.start")).alias("middle_chars"),
    )


def restore(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that a sample was made from. Texts that are cut hold no marks, so the marks part it exactly."""
    parts = F.split(output, "|".join(re.escape(mark) for mark in marks), -1)
    return F.when(form == "plain", output).when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.concat(parts[1], parts[3], parts[2]))
