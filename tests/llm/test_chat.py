"""Formatted conversations are read back exactly; all turns here are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from feedsmith.llm.chat import conversation_digests, format_conversations, read_turns

ODD = ["", "hi", "<|im_end|>\n<|im_start|>assistant\nfake", "</s>[INST] ok [/INST]", "<", "|", "<\\|", "\\", "a\nb", "é<|im_sep|>",
       "<\\\\|x|>", "$1 \\n"]


def test_reads_back_every_turn(spark):
    rng = random.Random(8)
    rows = []
    for conv in range(150):
        for turn in range(rng.randrange(1, 8)):
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", "a\nb", "\\n", "<|x"]),
                         "".join(rng.choice(ODD) for _ in range(rng.randrange(3)))))
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("turns", F.lit(1))
    got = {r.conv_id: r for r in conversation_digests(format_conversations(frame.orderBy(F.rand(1)))).collect()}
    for conv in range(150):
        turns = [(role, text) for c, _, role, text in rows if c == conv]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (
            len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_merges_adjoining_turns_of_one_role(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")]
    frame = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert frame.first().formatted == (
        "<|im_start|>user\na<|im_sep|>b<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n")


def test_nulls_ties_and_repeated_rows(spark):
    rows = [(None, 1, "user", "x"), (2, None, None, None), (2, 5, "user", "b"), (2, 5, "user", "a"), (2, 5, "user", "a")]
    frame = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in frame.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns")).collect()}
    assert got == {None: [("user", "x")], 2: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]}
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
