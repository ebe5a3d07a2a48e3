"""Chat formatting: a finite-state machine over roles and a declarative template.

A template says which role may follow which, what text opens and closes a turn,
and which roles' texts a model is trained on. Formatting makes one row per turn
and works on any number of machines; only what must read a conversation in order
(its digest, its turn order) brings its turns together, and then as a stream.

Control strings inside a text are escaped, so that no text can pose as a turn,
and ``read_turns`` gives back the exact texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written, and which may follow which."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    # State (the last role, "" at the start) to the roles that may come next.
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )
    last: tuple[str, ...] = ("assistant",)
    trained: tuple[str, ...] = ("assistant",)
    # Control strings start with the first text; a text's own become the second.
    control: str = "<|"
    escape: str = "<\\"

    def escaped(self, text: Column) -> Column:
        """``text`` with no control string left: the escape character is doubled inside it, then the start is broken."""
        return F.replace(F.replace(text, F.lit(self.escape), F.lit(self.escape + "\\")), F.lit(self.control), F.lit(self.escape + "|"))

    def unescaped(self, text: str) -> str:
        return text.replace(self.escape + "|", self.control).replace(self.escape + "\\", self.escape)


CHATML = ChatTemplate()


def format_turns(turns: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """Text segments of every turn: ``conv_id``, ``turn``, ``role`` and ``segments``.

    ``segments`` lists (text, loss): the marks around a turn never count towards
    the loss, its escaped text does where the template trains on the role. A null
    text is empty; a null role is written as an empty one. Repeated turns stay.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    text = template.escaped(F.coalesce(F.col("text").cast("string"), F.lit("")))
    segment = lambda part, loss: F.struct(part.alias("text"), loss.alias("loss"))
    head = F.concat(F.lit(template.opening), template.escaped(role), F.lit(template.after_role))
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        role.alias("role"),
        F.array(segment(head, F.lit(False)), segment(text, role.isin(*template.trained)), segment(F.lit(template.closing), F.lit(False))).alias("segments"),
    )


def read_turns(segments: list[dict], template: ChatTemplate = CHATML) -> tuple[str, str]:
    """Role and text that a turn's segments were made from."""
    whole = "".join(s["text"] for s in segments)
    body = whole.removeprefix(template.opening).removesuffix(template.closing)
    role, _, text = body.partition(template.after_role)
    return template.unescaped(role), template.unescaped(text)


SUMMARY = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, valid boolean"


def summarize_conversations(formatted: DataFrame, template: ChatTemplate = CHATML) -> DataFrame:
    """One row per conversation, read back from its formatted turns.

    ``valid`` says whether the template's state machine accepts the order of
    roles. Turns are read by number, null numbers first, equal numbers by role
    and text. A conversation's turns stream through one task, since a digest
    reads them in order, but only one batch of them is in memory at a time.
    Null ids form one conversation.
    """

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def fresh() -> dict:
            return {"n_turns": 0, "turns": hashlib.sha256(), "loss_chars": 0, "loss": hashlib.sha256(), "chars": 0, "role": "", "valid": True}

        def closed() -> tuple:
            valid = state["valid"] and state["role"] in template.last
            return current, state["n_turns"], state["turns"].hexdigest(), state["loss_chars"], state["loss"].hexdigest(), state["chars"], valid

        for batch in batches:
            done = []
            for conv_id, segments in zip(batch.column("conv_id").to_pylist(), batch.column("segments")):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append(closed())
                    current, state = conv_id, fresh()
                segments = segments.as_py()
                role, text = read_turns(segments, template)
                learnt = template.unescaped("".join(s["text"] for s in segments if s["loss"]))
                state["n_turns"] += 1
                state["turns"].update(f"{role}\n{text}\n".encode())
                state["loss_chars"] += len(learnt)
                state["loss"].update(learnt.encode())
                state["chars"] += sum(len(s["text"]) for s in segments)
                state["valid"] &= role in template.follows.get(state["role"], ())
                state["role"] = role
            if done:
                yield rows(done)
        if state is not None:
            yield rows([closed()])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
        names = [x.split()[0] for x in SUMMARY.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*done), kinds)], names=names)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "segments")
    return ordered.select("conv_id", "segments").mapInArrow(conversations, SUMMARY)
