"""Chat formatting from a declarative template.

A finite-state machine over the roles checks the order of turns, and each turn
becomes text segments that say whether they count towards the training loss.
The template also holds the marks around roles and texts; how to escape texts
that imitate them follows from the marks.
Everything is built-in expressions; the machine is a fold over the turns whose
state is one short string."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``before_role``, role, ``before_text``, text, ``after_text``.
    Further: roles whose text counts towards the loss, and the moves of the
    state machine, (state, role) -> next state.  Marks that could not be told
    from roles or escaped texts raise a ValueError."""

    before_role: str = "<|"
    before_text: str = "|>\n"
    after_text: str = "<|end|>\n"
    loss_roles: tuple[str, ...] = ("assistant",)
    start: str = "start"
    accepted: tuple[str, ...] = ("answered",)
    moves: dict[tuple[str, str], str] = field(default_factory=lambda: {
        ("start", "system"): "briefed",
        ("start", "user"): "asked",
        ("briefed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    })


    def __post_init__(self):
        marks = (self.before_role, self.before_text, self.after_text)
        plain = re.compile(r"[\w.*+%-]", re.ASCII)  # what an encoded role may hold
        if (any(c in mark for mark in marks for c in "\\%")
                or any(len(mark) < 2 or mark[0] == mark[1] for mark in (self.before_role, self.after_text))
                or not self.before_text or plain.match(self.before_text) or plain.match(self.after_text)
                or self.after_text[0] in self.before_text or self.after_text in self.before_role + self.before_text):
            raise ValueError(f"ambiguous marks: {marks}")

    def guarded(self) -> list[tuple[str, str]]:
        """The first two characters of each mark that a text could imitate."""
        return sorted({(mark[0], mark[1]) for mark in (self.before_role, self.after_text)})


_BROKEN = ""


def escape_text(text: Column, template: ChatTemplate) -> Column:
    r"""Part the first two characters of every mark by a backslash, and add one
    where backslashes part them already: ``<|`` becomes ``<\|``, which becomes
    ``<\\|``."""
    for a, b in template.guarded():
        text = F.regexp_replace(text, rf"(\Q{a}\E)(\\*)(\Q{b}\E)", r"$1\\$2$3")
    return text


def unescape_text(text: Column, template: ChatTemplate) -> Column:
    for a, b in template.guarded():
        text = F.regexp_replace(text, rf"(\Q{a}\E)\\(\\*)(\Q{b}\E)", "$1$2$3")
    return text


def _role_mark(role: Column, template: ChatTemplate) -> Column:
    """The role between its marks, percent-encoded as in web addresses; every
    byte of it where it would otherwise complete the mark after a text."""
    def between(coded):
        return F.concat(F.lit(template.before_role), coded, F.lit(template.before_text))

    usual = between(F.url_encode(role))
    every = between(F.regexp_replace(F.hex(F.encode(role, "UTF-8")), "(..)", "%$1"))
    return F.when(F.contains(usual, F.lit(template.after_text)), every).otherwise(usual)


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row per ``conv_id`` of rows (conv_id, turn, role, text):
    ``segments`` (array of text and loss flag; joined, they are the formatted
    conversation), ``valid`` (the turn order is one the template knows and ends
    in an accepted state) and ``broken_at`` (first turn out of order, from 0).

    Turns are ordered by ``turn``, ties by role and text, nulls first.  A null
    role or text is an empty one; repeated rows are turns of their own.
    Conversations out of order are formatted all the same.  Other columns are
    ignored."""
    template = template or ChatTemplate()
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    moves = F.create_map(*[F.lit(x) for (state, role), to in template.moves.items()
                           for x in (f"{state} {role}", to)])
    machine = F.aggregate(
        "turns", F.struct(F.lit(template.start).alias("state"), F.lit(0).alias("done")),
        lambda at, t: F.when(at["state"] == _BROKEN, at).otherwise(F.struct(
            F.coalesce(F.try_element_at(moves, F.concat_ws(" ", at["state"], t["role"])), F.lit(_BROKEN)).alias("state"),
            (at["done"] + 1).alias("done"))))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    silent = F.lit(False)
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(_role_mark(t["role"], template), silent),
        segment(escape_text(t["text"], template), t["role"].isin(*template.loss_roles)),
        segment(F.lit(template.after_text), silent))))
    return grouped.select("conv_id", segments.alias("segments"), machine.alias("end")).select(
        "conv_id", "segments", F.col("end.state").isin(*template.accepted).alias("valid"),
        F.when(F.col("end.state") == _BROKEN, F.col("end.done") - 1).alias("broken_at"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns (role, text) of a formatted conversation."""
    template = template or ChatTemplate()
    parts = F.split(formatted, rf"\Q{template.after_text}\E", -1)
    start, middle = len(template.before_role), template.before_text

    def turn(part):
        rest = F.substr(part, F.lit(start + 1))
        return F.struct(F.url_decode(F.substring_index(rest, middle, 1)).alias("role"),
                        unescape_text(F.substr(rest, F.instr(rest, middle) + len(middle)), template).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def conversation_digests(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """Format conversations, read them back and digest what was read: the
    turns (role, newline, text, newline each), the text under the loss mask,
    and the length of the formatted text."""
    template = template or ChatTemplate()
    made = format_conversations(turns, template).withColumn("formatted", formatted_text(F.col("segments")))
    read = made.withColumns({
        "turns": read_turns(F.col("formatted"), template),
        "loss_text": F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                              lambda s: unescape_text(s["text"], template)), "")})
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "valid", "broken_at")
