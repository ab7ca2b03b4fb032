"""SentencePiece encoding and decoding by a table of distinct marked words.

SentencePiece turns each space into a marker and merges pieces by rank. If no piece of the model has a marker
after other characters, merges never cross from one marked word into the next. Each distinct marked word is
then segmented once, and the ids of a text are those of its words, put together by position. The table lives
in the task that uses it and starts afresh when it is full. Long words, such as whole passages of a language without
spaces, are segmented but not kept, so the table's bytes are bounded too.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .tables import in_parts

MARK = "▁"
TABLE_WORDS = 250_000
LONGEST_KEPT = 40
_MARKED_WORD = re.compile(" *[^ ]+| +")


def read_model(path: str | None = None) -> bytes:
    """The model file's bytes, by default ``piece_bpe_32k.model`` in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


class PieceTable:
    """Encodes texts exactly as the model does, begin and end ids included."""

    def __init__(self, model: bytes, most: int = TABLE_WORDS):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("the model has pieces that cross a white-space marker")
        self.marked = np.array([p.startswith(MARK) for p in pieces])
        self.most, self.table = most, {}
        self.begin, self.end = (np.uint32(i).tobytes() for i in (self.model.bos_id(), self.model.eos_id()))

    def __call__(self, text: str | None) -> np.ndarray:
        text = (text or "").replace(MARK, " ")
        # The model puts one marker in front of a text. Encoding a word without its first space brings it back.
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            words = [w[1:] for w in _MARKED_WORD.findall(f" {text}")] if text else []
        else:
            words = text.split(" ") if text else []
        found = list(map(self.table.get, words))
        if None in found:
            new = self._segment({w for w, ids in zip(words, found) if ids is None})
            found = [new[w] if ids is None else ids for w, ids in zip(words, found)]
            if len(self.table) + len(new) > self.most:
                self.table = {}
            self.table.update((w, ids) for w, ids in new.items() if len(w) <= LONGEST_KEPT)
        return np.frombuffer(b"".join([self.begin, *found, self.end]), np.uint32)

    def _segment(self, new: set[str]) -> dict[str, bytes]:
        """The ids of each word. Those without spaces are segmented in one call; each starts at a marker."""
        plain, segmented = [w for w in new if w and w[0] != " "], {}
        if plain:
            ids = np.array(self.model.encode(" ".join(plain)), np.uint32)
            edges = [*(np.flatnonzero(self.marked[ids]) * 4).tolist(), 4 * len(ids)]
            data = ids.tobytes()
            segmented = {w: data[a:b] for w, a, b in zip(plain, edges[:-1], edges[1:], strict=True)}
        for w in new.difference(plain):
            ids = self.model.encode(w) if w else [self.model.piece_to_id(MARK)]
            segmented[w] = np.array(ids, np.uint32).tobytes()
        return segmented

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


def encoded(batches: Iterator[pa.Array], table: PieceTable, rows: int = 256) -> Iterator[pa.Array]:
    """The ids of each text, in small parts. Texts stay in their Arrow batch until their turn, so that a task
    never holds a second copy of all of them."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield pa.array([table(t.as_py()).view(np.int32) for t in batch[at : at + rows]], pa.list_(pa.int32()))


def encode(text: str | Column, model: bytes) -> Column:
    """The ids of a text as an array<int>, with begin and end ids. A null text counts as empty."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encoded(batches, PieceTable(model))

    return ids(text)


def decode(ids: str | Column, model: bytes) -> Column:
    """The text of an array of ids; null for null."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = PieceTable(model)
        for arrays in in_parts(batches):
            yield pd.Series([None if a is None else table.decode(np.asarray(a)) for a in arrays], dtype=object)

    return text(ids)


def round_trip(text: str | Column, model: bytes) -> Column:
    """Struct of n_tokens, ids_sha256 (ids as little-endian 32-bit integers) and decoded_sha256 (UTF-8)."""

    @F.pandas_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = PieceTable(model)
        for texts in in_parts(batches):
            rows = []
            for t in texts:
                ids = table(t)
                rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(table.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
