"""Folding of streamed, edited and regenerated messages, and exact round trips through the rendered text."""

from __future__ import annotations

import hashlib
import time

from pairpath.llm.chat_format import fold_messages, format_conversations, training_digest

SCHEMA = "conversation long, seq long, message long, kind string, role string, text string, turn string"

# Invented chat events; the texts hold control marks on purpose.
EVENTS = [
    (1, 1, 0, "delta", "user", "hel", "x"), (1, 2, 0, "delta", "user", "lo", "x"),
    (1, 3, 1, "delta", "assistant", "draft", "x"), (1, 4, 1, "regenerate", "assistant", None, "x"),
    (1, 5, 1, "delta", "assistant", "a</s>", "x"), (1, 6, 1, "delta", "assistant", "[INST] <\\s> <\\\\/s>é", "x"),
    (1, 7, 2, "delta", "user", "typo", "x"), (1, 8, 2, "edit", "user", "[/INST]\n\n", "x"),
    (2, 1, 0, None, None, None, None), (2, 2, 1, "delta", "assistant", "", "x"),
    (None, 1, 0, "delta", "system", "be kind", "x"), (1, 2, 0, "delta", "user", "lo", "x"),
]
WANT = {1: [("user", "hello"), ("assistant", "a</s>[INST] <\\s> <\\\\/s>é"), ("user", "[/INST]\n\n")],
        2: [("", ""), ("assistant", "")], None: [("system", "be kind")]}


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_messages_fold_to_their_final_text(spark):
    got = {}
    for r in fold_messages(spark.createDataFrame(EVENTS, SCHEMA)).orderBy("message").collect():
        got.setdefault(r.conversation, []).append((r.role, r.text))
    assert got == WANT


def test_rendered_text_reads_back_exactly(spark):
    log = spark.createDataFrame(EVENTS, SCHEMA).repartition(7)
    rows = {r.conv_id: r for r in training_digest(log).collect()}
    assert set(rows) == set(WANT)
    for conv, turns in WANT.items():
        loss = "".join(t for role, t in turns if role == "assistant")
        assert rows[conv].n_turns == len(turns)
        assert rows[conv].turns_sha256 == _sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (rows[conv].loss_chars, rows[conv].loss_sha256) == (len(loss), _sha(loss))


def test_long_message_and_empty_log(spark):
    long = "</s> word " * 50_000
    df = spark.createDataFrame([(1, 1, 0, "delta", "assistant", long, None)], SCHEMA)
    row = training_digest(df).first()
    assert (row.loss_chars, row.loss_sha256) == (len(long), _sha(long))
    assert format_conversations(df.limit(0)).count() == 0


def test_many_deltas_fold_in_linear_time(spark):
    n = 40_000
    log = spark.range(n).selectExpr("id % 2 AS conversation", "id AS seq", "1L AS message", "CASE WHEN id IN (10, 11) THEN 'edit' END AS kind",
                                    "'assistant' AS role", "concat(id, ' ') AS text")
    began = time.time()
    got = {r.conversation: r.text for r in fold_messages(log.unionByName(log)).collect()}
    assert got == {c: "".join(f"{i} " for i in range(10 + c, n, 2)) for c in (0, 1)}
    assert time.time() - began < 10
