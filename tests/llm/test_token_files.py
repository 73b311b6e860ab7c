"""Exact round trips of stored token ids."""

from __future__ import annotations

import os
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rosterforge.llm import grammar, tokens
from rosterforge.llm.grammar import compress, expand, expand_all, read_index, read_range, write_tokens
from rosterforge.llm.separators import count_tokens
from rosterforge.llm.tokens import crc32, encode, encode_all


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(8)
    phrases = [rng.integers(0, 49_000, 30) for _ in range(20)]
    for ids in (np.zeros(0), np.array([5]), np.full(1000, 7), np.concatenate(
            [phrases[i] for i in rng.integers(0, 20, 600)]), rng.integers(0, 9, 5000)):
        ids = ids.astype(np.uint32)
        symbols, rules, sizes = compress(ids)
        assert np.array_equal(expand(symbols, rules), ids)
        assert np.array_equal(expand_all(symbols, rules, sizes), ids)
        for a, b in rng.integers(0, len(ids) + 1, (20, 2)):
            a, b = sorted((int(a), int(b)))
            assert np.array_equal(read_range(symbols, rules, sizes, a, b), ids[a:b])
    assert len(compress(np.tile(phrases[0], 500))[0]) < 5000


def test_index_of_written_tokens(spark, documents, prose, scratch_dir):
    texts = {i * 31 % 97: prose(i) for i in range(1, 60)} | {200: None, 201: "", 202: prose(3000)}
    write_tokens(documents(list(texts.items())), scratch_dir + "/tokens", shard_tokens=500)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    start, want = 0, []
    for doc_id in sorted(texts):
        ids = np.append(encode(path, texts[doc_id]), np.uint32(1))
        want.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert sorted(tuple(r) for r in read_index(spark, scratch_dir + "/tokens").collect()) == want
    write_tokens(documents([]), scratch_dir + "/none")
    assert read_index(spark, scratch_dir + "/none").count() == 0


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_documents_of_flat_files(spark, scratch_dir, block):
    files = {"a.bin": [5, 9, 9, 1, 2, 3, 4, 9], "b.bin": [7, 7, 7, 7, 9, 8, 8], "c.bin": [], "d.bin": [9]}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(os.path.join(scratch_dir, name))
    rows = count_tokens(spark, scratch_dir, separator=9, block_tokens=block).collect()
    assert sorted((os.path.basename(r.file), r.document, r.start, r.n_tokens) for r in rows) == [
        ("a.bin", 0, 0, 1), ("a.bin", 1, 2, 0), ("a.bin", 2, 3, 4),
        ("b.bin", 0, 0, 4), ("b.bin", 1, 5, 2), ("d.bin", 0, 0, 0)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_get_the_ids_of_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    parts = ["a", "B", "the", "Word", "é", "ß", "é", "中", "'", "'s", "'LL", " ", "  ", "\n", "\t", "\r\n", "\xa0",
             ".", ",", "1", "23", "²", "_", "<|", "÷", "İ", "Σ", "[", "\x00"]
    chosen = random.Random(3)
    for _ in range(3000):
        text = "".join(chosen.choices(parts, k=chosen.randint(1, 14)))
        assert encode(path, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("group", [1, 1 << 22])
@pytest.mark.parametrize("special", [True, False])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_many_texts_get_the_ids_of_each(name, special, group, monkeypatch):
    monkeypatch.setattr(tokens, "GROUP_PARTS", group)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not special
    parts = ["a", "B", "the", "Word", "é", "É", "e\u0301", "ß", "中", "'", "'s", "'LL", " ", "  ", "\n", "\t", "\xa0",
             ".", "!", "1", "23", "²", "_", "<|", "<|endoftext|>", "÷", "×", "İ", "Σ", "[", "\x00"]
    chosen = random.Random(5)
    texts = [None] * 130 + ["".join(chosen.choices(parts, k=chosen.randint(0, 14))) for _ in range(3000)] + [""]
    got = [ids.tolist() for ids in encode_all(path, pa.array(texts), special)]
    assert got == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert list(encode_all(path, pa.array([], pa.string()))) == []


def test_stored_texts_share_the_encoding_of_their_parts(prose, monkeypatch):
    calls, plain = [], tokens.encode_whole
    monkeypatch.setattr(tokens, "encode_whole", lambda tokenizer, text: calls.append(text) or plain(tokenizer, text))
    batch = pa.record_batch({"doc_id": range(200), "text": [prose(50) + ", " + prose(50) + "." for _ in range(200)]})
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(grammar.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0))
    assert sum(shard.num_rows for shard in grammar._shards(path, 1, 1 << 20)([batch])) == 1
    assert sorted(calls) == [",", "."]
