"""Formatting logged conversations for chat training.

A log holds events: whole messages, streamed pieces of a message, edits of one and
requests to write one again.  They are folded in their order into the final messages of
each conversation, which a template then renders with a mask over the text to learn.
"""

from __future__ import annotations

import re
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoscope.llm.common import map_rows

START, MIDDLE, END = "<|im_start|>", "\n", "<|im_end|>\n"
# Strings that chat templates use for control, in this template and in other common ones.
CONTROL = ["|im_start|>", "|im_end|>", "|endoftext|>", "s>", "/s>", "<SYS>>", "</SYS>>", "INST]", "/INST]"]
_REST = "|".join(map(re.escape, CONTROL))
_PLAIN, _ESCAPED = re.compile(rf"([<\[])(\\*)(?={_REST})"), re.compile(rf"([<\[])\\(\\*)(?={_REST})")
_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    """Put one more backslash into every control string, so that none is left."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def fold(events: list[dict]) -> list[tuple[str, str]]:
    """The final (role, text) messages of one conversation's ordered events.

    ``message`` adds a turn, ``delta`` extends the last one (or begins one if the role
    changes), ``edit`` replaces the text of turn ``target`` and ``regenerate`` drops
    turn ``target`` and all later ones.  A target that does not exist changes nothing.
    """
    turns: list[list] = []
    for e in events:
        kind, text, role, target = e["kind"] or "message", e["text"] or "", e["role"] or "", e["target"]
        if kind == "delta" and turns and turns[-1][0] == role:
            turns[-1][1].append(text)
        elif kind in ("message", "delta"):
            turns.append([role, [text]])
        elif target is not None and 0 <= target < len(turns):
            if kind == "edit":
                turns[target][1] = [text]
            elif kind == "regenerate":
                del turns[target:]
    return [(role, "".join(parts)) for role, parts in turns]


def render(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of it that hold texts of the role ``learn``."""
    out, at, mask = [], 0, []
    for role, text in turns:
        head = START + escape(role).replace("\\", "\\\\").replace("\n", "\\n") + MIDDLE
        body = escape(text)
        if role == learn:
            mask.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(out), mask


def parse(formatted: str) -> list[tuple[str, str]]:
    """Read the (role, text) turns back from a formatted conversation."""
    def plain(role: str) -> str:
        return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))

    return [(plain(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def formatted_chats(events: DataFrame, learn: str = "assistant") -> DataFrame:
    """Fold and render ``events`` (conv, seq, kind, target, role, text).

    Returns ``conv``, ``formatted`` and ``mask``.  Events without a number come first;
    equal numbers are ordered by kind, role and text, and repeated events all count.
    Null roles and texts are empty.  One conversation is one row of the result, so it is
    put together in one task; different ones spread over all.
    """
    order = ["seq", "kind", "role", "text", "target"]
    logs = events.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct(*order))).alias("events"))

    def write(batch: dict[str, list]) -> dict[str, list]:
        done = [render(fold(log), learn) for log in batch["events"]]
        return {"conv": batch["conv"], "formatted": [text for text, _ in done],
                "mask": [[{"start": a, "end": b} for a, b in mask] for _, mask in done]}

    return map_rows(logs, write, f"conv {dict(events.dtypes)['conv']}, formatted string, mask array<struct<start:long,end:long>>")


def turn_events(turns: DataFrame) -> DataFrame:
    """A table of finished turns (conv_id, turn, role, text) as message events."""
    return turns.select(F.col("conv_id").alias("conv"), F.col("turn").cast("long").alias("seq"), F.lit("message").alias("kind"),
                        F.lit(None).cast("int").alias("target"), "role", "text")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests of what can be read back from ``formatted_chats``: all turns, and the text under the mask."""
    def check(batch: dict[str, list]) -> dict[str, list]:
        turns = [parse(text) for text in batch["formatted"]]
        learnt = ["".join(unescape(text[m["start"] : m["end"]]) for m in mask) for text, mask in zip(batch["formatted"], batch["mask"], strict=True)]
        return {"conv_id": batch["conv"], "n_turns": [len(t) for t in turns],
                "turns_sha256": [digest("".join(f"{role}\n{text}\n" for role, text in t)) for t in turns],
                "loss_chars": [len(x) for x in learnt], "loss_sha256": [digest(x) for x in learnt],
                "formatted_chars": [len(x) for x in batch["formatted"]]}

    return map_rows(chats, check, f"conv_id {dict(chats.dtypes)['conv']}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
