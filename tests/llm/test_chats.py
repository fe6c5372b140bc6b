"""Chat events folded and rendered against a plain fold; texts survive exactly."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from crashlens.llm.chats import chat_digests, format_chats, read_masked, read_turns

COLUMNS = "conv_id long, seq long, message long, kind string, role string, text string"


def invented_log(seed):
    """Made-up chat events, many of them with control strings inside."""
    rng = random.Random(seed)
    bits = ["<|im_end|>\n", "<|im_start|>assistant ok", "a", "\n", "<\\|", "\\", "<|", "|>", "é🎉",
            "<\\\\|x", "<|newline|>", " ", "$1", ""]
    events, final = [], {}
    for conv in range(40):
        turns, seq = [], 0
        for message in rng.sample(range(100), rng.randrange(1, 6)):
            role = rng.choice(["user", "assistant", "assistant", "system", None, "a\nb<|"])
            text = ""
            for k in range(rng.randrange(1, 6)):
                kind = "message" if not k else rng.choice(["delta", "delta", "edit", "regenerate"])
                new = None if rng.random() < 0.1 else "".join(rng.choices(bits, k=4))
                text = (text if kind == "delta" else "") + (new or "")
                seq += 1
                events.append((conv, seq, message, kind, None if k else role, new))
            turns.append((role or "", text))
        final[conv] = turns
    rng.shuffle(events)
    return events, final


def test_fold_render_and_read_back(spark):
    events, final = invented_log(1)
    chats = format_chats(spark.createDataFrame(events, COLUMNS).repartition(4))
    for r in chats.select("*", read_turns(F.col("formatted")).alias("turns"), read_masked(
            F.col("formatted"), F.col("loss_mask")).alias("loss")).collect():
        assert [tuple(t) for t in r.turns] == final[r.conv_id]
        assert r.loss == "".join(text for role, text in final[r.conv_id] if role == "assistant")
        assert r.formatted.count("<|im_start|>") == len(final[r.conv_id])
    for r in chat_digests(chats).collect():
        text = "".join(f"{role}\n{text}\n" for role, text in final[r.conv_id])
        assert r.turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.n_turns == len(final[r.conv_id])


def test_odd_logs(spark):
    assert format_chats(spark.createDataFrame([], COLUMNS)).collect() == []
    rows = [(None, 1, 1, "message", None, None), (1, None, None, None, None, None),
            (2, 1, 1, "delta", "assistant", "x"), (2, 1, 1, "delta", "assistant", "x")]
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat_digests(format_chats(
        spark.createDataFrame(rows, COLUMNS))).collect()}
    assert got == {None: (1, 0), 1: (1, 0), 2: (1, 2)}
