"""Chat formatting with a declarative template and a turn-order automaton.

Every turn becomes three segments: an opening mark, the text and a closing mark. Only segments flagged
``loss`` are trained on. Mark strings inside texts are escaped, so that a formatted conversation can be read
back without loss. The automaton records the first turn that is out of order; nothing is dropped.

Conversations are sorted, not gathered: a task reads them turn by turn and holds one batch, so one very long
conversation needs no more memory than many short ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks around each role's text, the roles trained on, and which role may follow which.

    A role without marks of its own is written with ``other`` marks that carry its name. ``order`` maps the
    previous role ("" at the start) to the roles allowed next; a conversation should end with one of ``ends``.
    """

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>"),
    })
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    trained: frozenset[str] = frozenset({"assistant"})
    order: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}), "user": frozenset({"assistant"}), "assistant": frozenset({"user"}),
    })
    ends: frozenset[str] = frozenset({"assistant"})

    def __post_init__(self):
        every = [m for pair in self.marks.values() for m in pair] + list(self.other)
        if len(set(every)) < len(every) or any(len(m) < 2 or "\\" in m for m in every):
            raise ValueError("marks must differ, have two characters or more and no backslash")

    def controls(self) -> re.Pattern:
        every = [m for pair in self.marks.values() for m in pair] + list(self.other)
        return re.compile("|".join(re.escape(m) for m in sorted(every, key=len, reverse=True)))

    def escape(self, text: str, controls: re.Pattern) -> str:
        """Double backslashes and put one behind the first character of every mark."""
        return controls.sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text.replace("\\", "\\\\"))

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(\\?)", r"\1", text)

    def opening(self, role: str, controls: re.Pattern) -> str:
        return self.marks[role][0] if role in self.marks else f"{self.other[0]}{self.escape(role, controls)}{self.other[1]}"

    def closing(self, role: str) -> str:
        return self.marks[role][1] if role in self.marks else self.other[2]


def _named(conv: Column) -> list[Column]:
    """A conversation's id as two columns without nulls, which pandas would turn into inexact numbers."""
    return [conv.isNull().alias("unnamed"), F.coalesce(conv, F.lit(0)).alias("conv_id")]


def _with_null_ids(rows: DataFrame) -> DataFrame:
    return rows.withColumn("conv_id", F.when(~F.col("unnamed"), F.col("conv_id"))).drop("unnamed")


SEGMENTS = "conv_id bigint, turn_no bigint, part int, text string, loss boolean, in_order boolean"


def format_chats(turns: DataFrame, template: Template | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Segments of every conversation, sorted within partitions: conv_id, turn_no (from 0), part (0 to 2), text,
    loss and in_order.

    Turns are ordered by number (null first), then role and text. A null role counts as a role with an empty
    name, a null text as empty; repeated turns are kept. Turns without a conv_id form one conversation, whose
    conv_id is null. ``in_order`` is false from the first turn that the
    order does not allow. The texts of a conversation, joined in order, are its formatted form.
    """
    template = template or Template()

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        controls = template.controls()
        current, number, last, fine = None, 0, "", True
        for batch in batches:
            out = []
            for unnamed, conv_id, who, said in zip(batch["unnamed"], batch["conv_id"], batch["role"], batch["text"]):
                if (unnamed, conv_id) != current:
                    current, number, last, fine = (unnamed, conv_id), 0, "", True
                fine = fine and who in template.order.get(last, ())
                loss = who in template.trained
                for part, value in enumerate((template.opening(who, controls), template.escape(said, controls), template.closing(who))):
                    out.append((unnamed, conv_id, number, part, value, loss and part == 1, fine))
                last, number = who, number + 1
            yield pd.DataFrame(out, columns=["unnamed", "conv_id", "turn_no", "part", "text", "loss", "in_order"])

    rows = turns.select(
        *_named(F.col(conv).cast("bigint")), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("unnamed", "conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return _with_null_ids(ordered.select("unnamed", "conv_id", "role", "text").mapInPandas(segments, f"unnamed boolean, {SEGMENTS}"))


READ_BACK = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint, valid boolean"


def read_back(segments: DataFrame, template: Template | None = None) -> DataFrame:
    """Digest of each conversation, read from its formatted text and loss flags alone.

    Segments may come in any order, such as from a stored table. turns_sha256 covers role, newline, text and newline of
    every turn; loss_chars and loss_sha256 cover the unescaped text under the loss flags; valid is true if all
    turns were in order and the last role may end a conversation.
    """
    template = template or Template()

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib

        openings = {marks[0]: role for role, marks in template.marks.items()}
        closings = {marks[1] for marks in template.marks.values()} | {template.other[2]}
        controls = template.controls()
        current, names = None, ["unnamed", *(c.split()[0] for c in READ_BACK.split(", "))]

        def result():
            return (*current, n, turns.hexdigest(), chars, loss.hexdigest(), length, fine and role in template.ends)

        for batch in batches:
            done = []
            for unnamed, conv_id, text, trained, in_order in zip(batch["unnamed"], batch["conv_id"], batch["text"], batch["loss"], batch["in_order"]):
                if (unnamed, conv_id) != current:
                    if current is not None:
                        done.append(result())
                    current, n, chars, length, fine, role = (unnamed, conv_id), 0, 0, 0, True, ""
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                length += len(text)
                fine = fine and in_order
                if trained:
                    plain = template.unescape(text)
                    chars += len(plain)
                    loss.update(plain.encode())
                at = 0
                for mark in controls.finditer(text):
                    turns.update(template.unescape(text[at : mark.start()]).encode())
                    if mark[0] in openings:
                        role = openings[mark[0]]
                        turns.update(f"{role}\n".encode())
                    elif mark[0] == template.other[0]:
                        role = "other"
                    elif mark[0] == template.other[1]:
                        turns.update(b"\n")
                    elif mark[0] in closings:
                        turns.update(b"\n")
                        n += 1
                    at = mark.end()
                turns.update(template.unescape(text[at:]).encode())
            yield pd.DataFrame(done, columns=names)
        if current is not None:
            yield pd.DataFrame([result()], columns=names)

    named = segments.select(*_named(F.col("conv_id")), "turn_no", "part", "text", "loss", "in_order")
    ordered = named.repartition("conv_id").sortWithinPartitions("unnamed", "conv_id", "turn_no", "part")
    return _with_null_ids(ordered.drop("turn_no", "part").mapInPandas(digests, f"unnamed boolean, {READ_BACK}"))
