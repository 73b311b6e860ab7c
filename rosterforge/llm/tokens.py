"""Token ids of texts from the ``tokenizers`` library, each distinct word encoded once a task."""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import Split

#: Words, and parts of words, whose ids a task keeps. Later new ones are encoded each time.
KEPT_WORDS = 400_000

#: Texts in which cutting before single spaces could change the tokens: a space before more white
#: space, white space beyond the usual, or the start of a special token's name.
UNUSUAL = ("  ", " \n", " \t", " \r", "<|")
ODD_SPACE = re.compile("[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
WORD = re.compile(f"[{LETTERS}]+")
#: Stands between words that are encoded together; no letter's form holds it.
MARK = "!"
#: Texts that are cut into parts at a time. Few, since small arrays are much faster.
BLOCK_TEXTS = 64
#: Words in a call of the tokenizer, which needs some hundred bytes for each.
CALL_WORDS = 2048
#: Parts after which those collected are encoded, which bounds memory.
GROUP_PARTS = 1 << 22
#: Where a token surely ends inside a word: between a letter and an ASCII character that is none.
#: An apostrophe or a space may belong to the letters after it, and white space to more of it.
PARTS = re.compile(r"(?<=[%s])(?=[\x00-@\[-`{-\x7f])|(?<!\s\s)(?<=[\x00-\x1f!-&(-@\[-`{-\x7f])(?=[%s])"
                   % (LETTERS, LETTERS))


class _Inside(dict):
    """Ids, as bytes, of parts inside words.

    Parts that are all letters go straight to the tokenizer's model, in the form that its normalizer
    and splitter would give them.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.forms = {c: self._form(chr(c)) for c in range(256) if WORD.match(chr(c))}
        self.space = self._form(" a").removesuffix("a")

    def _form(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(text) if normalizer else text)[0][0]

    def encode(self, part: str, space: str = "") -> bytes:
        if not WORD.fullmatch(part):
            return encode_whole(self.tokenizer, space + part)
        form = part.translate(self.forms)
        return array("I", [t.id for t in self.model.tokenize(self.space + form if space else form)]).tobytes()

    def __missing__(self, part: str) -> bytes:
        ids = self.encode(part)
        if len(self) < KEPT_WORDS:
            self[part] = ids
        return ids


class _AfterSpace(dict):
    """Ids, as bytes, of words that follow a space."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.inside = _Inside(tokenizer)

    def __missing__(self, word: str) -> bytes:
        first, *rest = (word,) if word.isalpha() else PARTS.split(word)
        ids = self[first] + b"".join(map(self.inside.__getitem__, rest)) if rest \
            else self.inside.encode(word, " ")
        if len(self) < KEPT_WORDS:
            self[word] = ids
        return ids


def encode_whole(tokenizer: Tokenizer, text: str) -> bytes:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()


@lru_cache(maxsize=4)
def _loaded(path: str, special: bool) -> tuple[Tokenizer, _AfterSpace]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not special
    return tokenizer, _AfterSpace(tokenizer)


def _is_unusual(text: str) -> bool:
    return any(x in text for x in UNUSUAL) or ODD_SPACE.search(text) is not None


def encode(path: str, text: str | None, special: bool = True) -> np.ndarray:
    """The ids of a whole text under the tokenizer file ``path``; none for NULL. The name of a special
    token in a text gives that token, or is ordinary text if ``special`` is False.

    Both supported splits, byte-level and lower-case words, end a token before a space that follows
    a word. The parts between such spaces are therefore encoded one by one.
    """
    tokenizer, known = _loaded(path, special)
    if not text:
        return np.zeros(0, np.uint32)
    if _is_unusual(text):
        return np.frombuffer(encode_whole(tokenizer, text), np.uint32)
    first, *rest = text.split(" ")
    head = encode_whole(tokenizer, first) if first else b""
    return np.frombuffer(head + b"".join(map(known.__getitem__, rest)), np.uint32)


@lru_cache(maxsize=4)
def _forms_tokenizer(path: str) -> Tokenizer:
    """The model of ``path`` for words in their normalized form, with marks between them."""
    model = json.loads(Tokenizer.from_file(path).to_str())["model"]
    options = {k: v for k, v in model.items() if k not in ("type", "vocab", "merges") and v is not None}
    # Every word comes once, so that a cache would only cost time.
    tokenizer = Tokenizer(BPE(model["vocab"], [tuple(m) for m in model["merges"]], cache_capacity=0, **options))
    tokenizer.pre_tokenizer = Split(MARK, "isolated")
    return tokenizer


def _cuts(text: np.ndarray) -> np.ndarray:
    """Where parts begin in UTF-8 bytes of usual texts: before spaces and at the places of ``PARTS``."""
    letter = (text | 32) - np.uint8(97) < 26
    other = (text < 128) & ~letter
    space = text == 32
    white = space | (text == 9) | (text == 10) | (text == 13)
    # The accented letters have two bytes, of which the first is C3; so have the signs × and ÷.
    accented = (text[:-1] == 0xC3) & (text[1:] != 0x97) & (text[1:] != 0xB7)
    begins, ends = letter.copy(), letter.copy()
    begins[:-1] |= accented
    ends[1:] |= accented
    closed = other & ~space & (text != ord("'"))
    closed[1:] &= ~(white[1:] & white[:-1])
    cuts = space.copy()
    cuts[1:] |= ends[:-1] & other[1:] | closed[:-1] & begins[1:]
    return cuts


def _joined(words: pa.LargeStringArray) -> str:
    """The words with marks between them."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), MARK)[0].as_py()


def _encode_parts(path: str, special: bool, parts: pa.LargeStringArray
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of distinct parts of texts: all ids, and where those of each part start and end."""
    tokenizer, known = _loaded(path, special)
    is_word = pc.match_substring_regex(parts, f"^ ?[{LETTERS}]+$")
    words, others = parts.filter(is_word), parts.filter(pc.invert(is_word)).to_pylist()
    is_word = is_word.to_numpy(zero_copy_only=False)
    starts, ends = np.zeros((2, len(parts)), np.int64)
    ids = np.zeros(0, np.uint32)
    if len(words):
        forms = _joined(words).translate(known.inside.forms | {ord(" "): known.inside.space})
        forms = pc.split_pattern(pa.array([forms], pa.large_string()), MARK).values.dictionary_encode()
        distinct, tokenize = forms.dictionary, _forms_tokenizer(path).encode_batch_fast
        ids = np.concatenate([
            np.array(tokenize([_joined(distinct[i:i + CALL_WORDS]) + MARK], add_special_tokens=False)[0].ids, np.uint32)
            for i in range(0, len(distinct), CALL_WORDS)])
        marks = np.flatnonzero(ids == ids[-1])
        place = forms.indices.to_numpy()
        starts[is_word], ends[is_word] = np.append(0, marks[:-1] + 1)[place], marks[place]
    others = [encode_whole(tokenizer, part) for part in others]
    after = len(ids) + np.cumsum([0, *(len(x) // 4 for x in others)])
    starts[~is_word], ends[~is_word] = after[:-1], after[1:]
    return np.append(ids, np.frombuffer(b"".join(others), np.uint32)), starts, ends


def _parts(texts: list[str | None]) -> tuple[pa.LargeStringArray, np.ndarray]:
    """The parts of all texts, and the number of parts before the end of each text but the last."""
    stored = [(text or "").encode() for text in texts]
    places = np.cumsum([0, *map(len, stored)])
    joined = np.frombuffer(b"".join(stored), np.uint8)
    cuts = _cuts(joined)
    for text, start, end in zip(texts, places.tolist(), places[1:].tolist()):
        if text:
            if _is_unusual(text):
                cuts[start:end] = False
            cuts[start] = True
    bounds = np.append(np.flatnonzero(cuts), len(joined))
    return (pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(joined)),
            np.searchsorted(bounds, places[1:-1]))


def _encode_blocks(path: str, special: bool, blocks: list[tuple[pa.LargeStringArray, np.ndarray]]
                   ) -> Iterator[np.ndarray]:
    parts = pa.concat_arrays([block for block, _ in blocks]).dictionary_encode()
    ids, starts, ends = _encode_parts(path, special, parts.dictionary)
    done = 0
    for block, firsts in blocks:
        which = parts.indices[done:done + len(block)].to_numpy()
        done += len(block)
        begins, sizes = starts[which], ends[which] - starts[which]
        after = np.append(0, np.cumsum(sizes))
        yield from np.split(ids[np.repeat(begins - after[:-1], sizes) + np.arange(after[-1])], after[firsts])


def encode_all(path: str, texts: pa.Array, special: bool = True) -> Iterator[np.ndarray]:
    """What ``encode`` gives for each text. Every distinct part of the texts is encoded once, and
    many words in a call of the tokenizer, so that texts cost less than one by one."""
    blocks, size = [], 0
    for i in range(0, len(texts), BLOCK_TEXTS):
        blocks.append(_parts(texts[i:i + BLOCK_TEXTS].to_pylist()))
        size += len(blocks[-1][0])
        if size >= GROUP_PARTS:
            yield from _encode_blocks(path, special, blocks)
            blocks, size = [], 0
    if blocks:
        yield from _encode_blocks(path, special, blocks)


def crc32(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
