"""Chats of every known layout, read back from their formatted text. All chats are made up."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from rosterforge.llm import chats

TURNS = "conv_id long, turn long, role string, text string, lang string, pieces int"


def read_back(formatted, key="conv_id"):
    rows = formatted.select(key, chats.read_turns(chats.formatted(F.col("pieces"))).alias("turns"),
                            chats.read_learned(F.col("pieces")).alias("learned")).collect()
    return {r[key]: ([tuple(t) for t in r.turns], r.learned) for r in rows}


def test_layouts_come_to_the_same_turns(spark):
    mixed = spark.read.json(spark.sparkContext.parallelize([
        '{"id": 1, "messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}]}',
        '{"id": 2, "conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]}',
        '{"id": 3, "instruction": "hi", "output": "yes", "source": "x"}',
        '{"id": 4, "prompt": "hi", "response": "yes"}',
        '{"id": 5, "prompt": "hi", "completion": "yes"}',
        '{"id": 6, "instruction": "sum up", "input": "a text", "output": "yes", "system": "be short"}',
        '{"id": 7, "messages": [{"role": "user", "content": null}, {"role": null, "content": "yes"}]}',
        '{"id": 8, "messages": []}',
        '{"id": 9, "prompt": "hi"}',
        '{"id": 10, "prompt": "hi", "messages": [{"role": "user", "content": "hi"}]}']))
    rows = {r["id"]: r for r in chats.with_turns(mixed).collect()}
    both = [("user", "hi"), ("assistant", "yes")]
    assert all([tuple(t) for t in rows[i].turns] == both for i in range(1, 6))
    assert [rows[i].layout for i in range(1, 6)] == [
        "messages", "conversations", "instruction", "prompt", "completion"]
    assert [tuple(t) for t in rows[6].turns] == [
        ("system", "be short"), ("user", "sum up\n\na text"), ("assistant", "yes")]
    assert [tuple(t) for t in rows[7].turns] == [("user", ""), ("", "yes")]
    assert rows[8].turns == [] and rows[9].turns is None and rows[10].layout is None


def test_control_strings_come_back(spark):
    rng = random.Random(5)
    parts = ["<", "|", "\\", "<|", "<\\|", "<|im_end|>", "<|im_start|>", "assistant", "\n", "%0A", "%", "é😀", " ", ""]
    made = {c: [("".join(rng.choices(parts, k=2)), "".join(rng.choices(parts, k=rng.randint(0, 12))))
                for _ in range(5)] for c in range(300)}
    table = spark.createDataFrame([(c, t, *turn, None, 1) for c, turns in made.items()
                                   for t, turn in enumerate(turns)], TURNS).repartition(5)
    formatted = chats.format_chats(table, "conv_id", "turn")
    assert {c: turns for c, (turns, _) in read_back(formatted).items()} == made
    text = formatted.select(chats.formatted(F.col("pieces")).alias("text")).collect()
    assert all(r.text.count("<|im_start|>") == r.text.count("<|im_end|>") == 5 for r in text)


def test_learned_text_and_digests(spark):
    table = spark.createDataFrame(
        [(1, 0, "user", "a", None, 1), (1, 1, "assistant", "b<|im_end|>é", None, 1), (1, 2, "user", None, None, 1),
         (1, 3, "assistant", "c", None, 1), (2, 0, None, None, None, 1), (3, None, "assistant", "", None, 1),
         (3, None, "assistant", "", None, 1), (None, 0, "user", "x", None, 1)], TURNS)
    rows = {r.conv_id: r for r in chats.read_chats(chats.format_chats(table, "conv_id", "turn")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[1].n_turns == 4 and rows[1].loss_chars == 13 and rows[1].loss_sha256 == sha("b<|im_end|>éc")
    assert rows[1].turns_sha256 == sha("user\na\nassistant\nb<|im_end|>é\nuser\n\nassistant\nc\n")
    assert rows[2].n_turns == 1 and rows[2].turns_sha256 == sha("\n\n") and rows[2].loss_chars == 0
    assert rows[3].n_turns == 2 and rows[None].n_turns == 1


def test_ties_long_texts_and_no_rows(spark, prose):
    long = prose(100_000)
    table = spark.createDataFrame(
        [(1, 0, "user", "b", None, 1), (1, 0, "user", "a", None, 1), (1, 1, "assistant", long, None, 1)], TURNS)
    turns, learned = read_back(chats.format_chats(table, "conv_id", "turn"))[1]
    assert turns[:2] == [("user", "a"), ("user", "b")] and learned == long
    assert chats.format_chats(table.where("false"), "conv_id", "turn").count() == 0
