"""Chat formatting: conversations become one training text each, with a loss flag for every segment.

A template declares the markers around a turn, the roles that carry loss and
the order of roles. A finite-state machine reads the turns by that order and
emits text segments with their flags. Control strings inside a text are escaped
so that the formatted text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthmeter.llm.batches import append_results

RESULT = "formatted string, segments array<struct<start: long, stop: long, loss: boolean>>, valid boolean"


@dataclass(frozen=True)
class Template:
    """Markers, trained roles and the order of roles of a chat format.

    ``order``: for each state the roles that may follow; a role is the next
    state. ``ends``: the states in which a conversation may end. ``controls``:
    further strings that a model reads as control, escaped inside texts too.
    """

    open: str = "<|turn|>"
    middle: str = "<|text|>"
    close: str = "<|end|>"
    escape: str = "\\"
    trained: tuple[str, ...] = ("assistant",)
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    ends: tuple[str, ...] = ("assistant",)
    controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>", "<|im_start|>", "<|im_end|>")

    @cached_property
    def special(self) -> re.Pattern:
        """The escape character, or the place after the first character of a control string."""
        strings = sorted({self.open, self.middle, self.close, *self.controls}, key=len, reverse=True)
        return re.compile(f"({re.escape(self.escape)})|" + "|".join(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in strings))

    def hide(self, text: str) -> str:
        """``text`` with the escape character written three times, and once behind the first character of control strings."""
        return self.special.sub(lambda m: m[0] + self.escape * (1 if m[1] is None else 2), text)

    def show(self, text: str) -> str:
        """What ``hide`` was given."""
        e = re.escape(self.escape)
        return re.sub(f"{e}({e}{e})?", lambda m: self.escape if m[1] else "", text)


def format_turns(turns: list[tuple[str, str]], template: Template) -> tuple[str, list[dict], bool]:
    """The formatted text, its segments, and whether the turns follow the template's order."""
    out, at, segments, state, valid = [], 0, [], "", True

    def emit(text: str, loss: bool) -> None:
        nonlocal at
        if text:
            out.append(text)
            segments.append({"start": at, "stop": at + len(text), "loss": loss})
            at += len(text)

    for role, text in turns:
        valid &= role in template.order.get(state, ())
        state = role
        emit(f"{template.open}{template.hide(role)}{template.middle}", False)
        emit(template.hide(text), role in template.trained)
        emit(template.close, False)
    return "".join(out), segments, valid and state in template.ends


def read_turns(formatted: str, template: Template) -> list[tuple[str, str]]:
    """The turns that a formatted text was made from."""
    turns = [x.removeprefix(template.open).split(template.middle, 1) for x in formatted.split(template.close)[:-1]]
    return [(template.show(role), template.show(text)) for role, text in turns]


def format_conversations(conversations: DataFrame, template: Template | None = None) -> DataFrame:
    """One row for each conversation: conv_id and RESULT.

    ``conversations`` has conv_id, turn, role and text. Turns are read in the
    order of ``turn`` (nulls first), then role and text; repeated rows are turns
    of their own. A null role or text is empty. ``valid`` is false where the
    order of roles breaks the template's; such a conversation is formatted all
    the same. Loss covers the texts of the trained roles and no marker.
    """
    template = template or Template()
    turns = F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    whole = conversations.groupBy("conv_id").agg(turns.alias("turns"))

    def make() -> Callable:
        def run(conversation: list) -> list[list]:
            rows = [format_turns([(t["role"], t["text"]) for t in turns], template) for turns in conversation]
            return [list(c) for c in zip(*rows, strict=True)] if rows else [[], [], []]

        return run

    return append_results(whole, make, RESULT, ["turns"], ["conv_id"])


def digests(formatted: DataFrame, template: Template | None = None) -> DataFrame:
    """Counts and digests of turns and trained text, read back from formatted conversations."""
    template = template or Template()

    def make() -> Callable:
        def run(texts: list, segments: list) -> list[list]:
            rows = []
            for text, parts in zip(texts, segments, strict=True):
                turns = read_turns(text, template)
                loss = "".join(template.show(text[p["start"] : p["stop"]]) for p in parts if p["loss"])
                sha = lambda s: hashlib.sha256(s.encode("utf-8", "surrogatepass")).hexdigest()
                rows.append((len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss), len(text)))
            return [list(c) for c in zip(*rows, strict=True)] if rows else [[]] * 5

        return run

    result = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return append_results(formatted, make, result, ["formatted", "segments"], ["conv_id", "valid"])
