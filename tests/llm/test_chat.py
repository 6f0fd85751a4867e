"""Formatted conversations read back as their source, whatever their texts quote."""

import hashlib

from pyspark.sql import functions as F

from strata.llm import chat

# Made-up turns that quote markers, backslashes and pieces of markers.
TEXTS = ["plain", "", None, "</s>[INST] ok [/INST]", r"\[INST]", r"\\</s> \ ", "[INST", "INST]", "[TURN=", "a\n</s>\n",
         " [/INST] ", "[TURN=x y] [TURN=x] [/TURN]", "\\" * 5000, "<<SYS>> <</SYS>>", "é 漢字 $1 \\$2", "x" * 200_000]
ROLES = ["user", "assistant", "system", "tool call/2", None, ""]


def rows():
    out = [(c, t, ROLES[(c + t) % len(ROLES)], TEXTS[(c * 5 + t) % len(TEXTS)], "other")
           for c in range(20) for t in range(1 + c % 7)]
    return out + [(None, None, "user", "no ids", None), (3, 0, "user", "same turn", ""), (3, 0, "user", "same turn", "")]


def test_conversations_read_back(spark):
    messages = spark.createDataFrame(rows(), "conv_id long, turn int, role string, text string, formatted string")
    want = {}
    for conv, turn, role, text, _ in sorted(rows(), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        want.setdefault(conv, []).append((role or "", text or ""))
    got = chat.format_conversations(messages.repartition(4)).withColumn(
        "turns", chat.parse_conversation(F.col("formatted"))).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in got} == want
    for r in got:
        assert "".join(p.text for p in r.parts) == r.formatted
        assert sum(p.loss for p in r.parts) == sum(role == "assistant" for role, _ in want[r.conv_id])
    digests = {r.conv_id: r for r in chat.conversation_digests(messages).collect()}
    for conv, turns in want.items():
        loss = "".join(text for role, text in turns if role == "assistant")
        r = digests[conv]
        assert (r.n_turns, r.loss_chars) == (len(turns), len(loss))
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
    assert chat.format_conversations(messages.where("false")).count() == 0


def test_only_conflicting_texts_are_escaped(spark):
    messages = spark.createDataFrame([(1, 0, "user", r"C:\new [x]"), (2, 0, "assistant", "say </s>")],
                                     "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r.formatted for r in chat.format_conversations(messages).collect()}
    assert got == {1: r"[INST] C:\new [x] [/INST]", 2: r"<s> say \</s> </s>"}
