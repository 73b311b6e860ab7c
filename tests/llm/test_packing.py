"""Packing plans against the best packing of small cases, and placements against the tokenizer."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from rosterforge.llm.packing import pack_documents, plan_bins, reduce_dominated
from rosterforge.llm.tokens import encode


def fewest(sizes, capacity):
    """Bins of the best packing, by search."""
    @lru_cache(None)
    def bins(left):
        if not left:
            return 0
        rest = left[1:]

        def fill(room, items):
            yield items
            for i, size in enumerate(items):
                if size <= room and (i == 0 or items[i - 1] != size):
                    yield from fill(room - size, items[:i] + items[i + 1:])
        return 1 + min(bins(x) for x in set(fill(capacity - left[0], rest)))
    return bins(tuple(sorted(sizes, reverse=True)))


def test_reduction_keeps_the_best_packing_and_plans_hold_every_piece():
    rng = random.Random(4)
    for _ in range(150):
        sizes = [rng.randint(1, 20) for _ in range(rng.randint(0, 8))]
        fixed, left = reduce_dominated(Counter(sizes), 20)
        assert sum(fixed.values()) + fewest(left.elements(), 20) == fewest(sizes, 20)
        plan = plan_bins(Counter(sizes), 20)
        assert all(sum(pattern) <= 20 for pattern in plan)
        assert sorted(s for pattern in plan.elements() for s in pattern) == sorted(sizes)


def test_memoised_ids_equal_those_of_whole_texts(prose):
    texts = ["", " ", "a", " a b", "a  b", "a \n b", "a\nb c\n", "x\n\n y", "don't We'LL 12 345 é ß",
             "<|endoftext|> a", "a <| b", "a b  c", "İstanbul ΣΑΣ Σ", "é ́a", "\x1ca b",
             "tab\t x", prose(300), "ÀB!!!### c$$$ token=\"ab\""]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        plain = Tokenizer.from_file(path)
        for special in (True, False):
            plain.encode_special_tokens = not special
            for text in texts:
                assert encode(path, text, special).tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_sequences_are_gapless_and_hold_the_documents(documents, prose):
    rng = random.Random(6)
    texts = [None, "", *[prose(rng.randint(1, 60)) for _ in range(80)], prose(400)] + ["same text"] * 40
    rows = pack_documents(documents(list(enumerate(texts))), capacity=64).collect()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in enumerate(texts):
        ids = [*encode(path, text).tolist(), 0]
        pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(ids) // 64)))
        assert all(r.length == 64 for r in pieces[1:])
        assert [r.start for r in pieces] == list(np.cumsum([0] + [r.length for r in pieces])[:-1])
        assert sum(r.length for r in pieces) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())
                   for r in pieces)
    for slots in by_sequence.values():
        end = 0
        for offset, length in sorted(slots):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= 1.05 * sum(r.length for r in rows) / 64 + 1
    assert pack_documents(documents([])).count() == 0
