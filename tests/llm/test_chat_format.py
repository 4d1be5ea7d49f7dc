"""Chat formatting: exact round trip and turn order."""

import hashlib
import itertools

import pytest
from pyspark.sql import functions as F

from lakeworks.llm.chat_format import ChatTemplate, conversation_digests, format_conversations, formatted_text

SCHEMA = "conv_id long, turn long, role string, text string, segments int"
# Made-up turns, some of which imitate the template's own marks.
TEXTS = ["hi", "", None, "<|end|>\n", "<\\|end|>\n", "a<", "|>\n", "<\\", "\\", "<|user|>\nno", "$1 \\1 é🙂",
         "x" * 100_000, "<|" * 50, "<\\\\|",
         "[/role]\n", "[\\/role]\n[", "]: [role=user]: "]


BRACKETS = ChatTemplate(before_role="[role=", before_text="]: ", after_text="[/role]\n")


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKETS])
def test_round_trip(spark, template):
    rows = [(c, t, role, text, 0) for c, pair in enumerate(itertools.product(TEXTS, TEXTS))
            for t, (role, text) in enumerate(zip(["user", "assistant"], pair))]
    rows += [(-1, 0, "odd|>\nrole%7C%", "a", 0), (-1, 1, None, "b", 0), (-1, 1, None, "b", 0)]
    rows += [(-2, t, role, "<|", 0) for t, role in enumerate(["end", "/role", "é +", "role=", ""])]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, SCHEMA), template).collect()}
    for conv, own in itertools.groupby(rows, key=lambda r: r[0]):
        own = sorted(own, key=lambda r: r[1])
        told = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t, _ in own)
        loss = "".join(t or "" for _, _, r, t, _ in own if r == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(told.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_turn_order(spark):
    orders = {"user assistant": None, "system user assistant user assistant": None, "user": None,
              "assistant user": 0, "user user": 1, "system user assistant system": 3}
    rows = [(c, t, role, "x", 0) for c, o in enumerate(orders) for t, role in enumerate(o.split())]
    got = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    for c, (order, broken) in enumerate(orders.items()):
        assert got[c].broken_at == broken
        assert got[c].valid == (broken is None and order.endswith("assistant"))


def test_segments_and_empty_table(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "B", 0), (1, 0, "user", "A", 0)], SCHEMA)
    made = format_conversations(turns).withColumn("all", formatted_text(F.col("segments"))).first()
    assert made["all"] == "<|user|>\nA<|end|>\n<|assistant|>\nB<|end|>\n"
    assert [s.text for s in made.segments if s.loss] == ["B"]
    assert format_conversations(turns.limit(0)).collect() == []


@pytest.mark.parametrize("marks", [("<|", "|>", "|>"), ("<<", "|>", "</>"), ("<|", "", "</>"), ("<|", "|>", "end"),
                                   ("<|", "|>", "<|"), ("<\\", "|>", "</>")])
def test_ambiguous_marks_are_refused(marks):
    with pytest.raises(ValueError):
        ChatTemplate(*marks)
