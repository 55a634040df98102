"""Conversations rebuilt from event logs and rendered for chat training.

A log row is an event of one conversation with a sequence number:

``message``     a new message with its role and text
``delta``       more text at the end of the message it names
``edit``        a new text for the message it names
``regenerate``  the message it names and all later ones are withdrawn

Spark deals the log by conversation and sorts it by sequence; the events of a
conversation are then folded one after another as they stream by, so memory holds
one conversation at a time.

A rendered turn is ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and
a line feed. A backslash follows every ``<`` and ``[`` of a role or text and
doubles every backslash, so no control string of this or another template
(``</s>``, ``[INST]``, ``<<SYS>>``) survives inside a text, and the original can
be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
_ESCAPED = re.compile(r"([<\[\\])\\")

EVENT_KINDS = ("message", "delta", "edit", "regenerate")
RENDERED = "conv_id string, formatted string, loss array<struct<start:long,end:long>>"


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<", "<\\").replace("[", "[\\")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text) if "\\" in text else text


def _escape_role(role: str) -> str:
    return escape(role).replace("\n", "\\n")


def _unescape_role(role: str) -> str:
    return re.sub(r"([<\[])\\|\\(\\)|\\(n)", lambda m: m[1] or m[2] or "\n", role)


def fold(events: list[tuple]) -> list[tuple[str, str]]:
    """Final ``(role, text)`` turns after ``(kind, message, role, text)`` events in order.

    Events for a message that does not exist (any more) change nothing, and so do
    unknown kinds.
    """
    turns: list[list] = []
    place: dict = {}
    for kind, message, role, text in events:
        at = place.get(message)
        if kind == "message":
            if message is not None:
                place[message] = len(turns)
            turns.append([role or "", [text or ""]])
        elif at is None or at >= len(turns):
            continue
        elif kind == "delta":
            turns[at][1].append(text or "")
        elif kind == "edit":
            turns[at][1] = [text or ""]
        elif kind == "regenerate":
            del turns[at:]
            place = {m: i for m, i in place.items() if i < at}
    return [(role, "".join(parts)) for role, parts in turns]


def render(turns: list[tuple[str, str]], learned_role: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """Formatted text of a conversation, and the spans (code points) whose tokens count for the loss."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN_START}{_escape_role(role)}\n", escape(text)
        parts += [head, body, TURN_END]
        if role == learned_role:
            loss.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(TURN_END)
    return "".join(parts), loss


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation."""
    turns = (turn[len(TURN_START) :].partition("\n") for turn in formatted.split(TURN_END)[:-1])
    return [(_unescape_role(role), unescape(text)) for role, _, text in turns]


def format_conversations(events: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, loss)`` for every conversation of an event log.

    ``events`` has the columns ``conv_id, seq, kind, message, role, text``. Events
    with equal sequence numbers are taken by message, role and text, so repeated
    runs agree. Null roles and texts count as empty; rows without a conversation id
    form one conversation with a null id. An empty log gives an empty result.
    """

    def fold_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, log, done, size = None, [], [], 0

        def finish():
            formatted, loss = render(fold(log), learned_role)
            done.append((current, formatted, [{"start": a, "end": b} for a, b in loss]))
            return len(formatted)

        frame = lambda: pd.DataFrame(done, columns=["conv_id", "formatted", "loss"])
        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None)
            for conversation, *event in batch[["conv_id", "kind", "message", "role", "text"]].itertuples(index=False):
                if log and conversation != current:
                    size += finish()
                    log = []
                    if size > 1 << 24:
                        yield frame()
                        done, size = [], 0
                current = conversation
                log.append(event)
        if log:
            finish()
        if done:
            yield frame()

    order = ["conv_id", "seq", "message", "role", "text"]
    return (
        # The id travels as text: pandas would turn whole numbers beside a null into floats.
        events.select(F.col("conv_id").cast("string"), "seq", "kind", F.col("message").cast("string"), "role", "text")
        .repartition("conv_id").sortWithinPartitions(*order)
        .mapInPandas(fold_all, RENDERED)
        .withColumn("conv_id", F.col("conv_id").cast("long"))
    )


def turn_events(turns: DataFrame) -> DataFrame:
    """The event log of stored turns ``(conv_id, turn, role, text)``: one new message for each row."""
    return turns.select(
        "conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), F.lit(None).cast("string").alias("message"), "role", "text"
    )
