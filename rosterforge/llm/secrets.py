"""Find secrets in texts by pattern and by what zstandard can't compress.

Patterns find assignments to secret-like names, access keys and long hexadecimal strings. Beyond
them, strings near a sensitive word are measured: each is compressed with the surrounding text and
known identifiers as dictionary. Ordinary names cost few bytes then, random strings nearly all.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns with the least length of the group named second; 0 is the whole match.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
KINDS = {"assign": (ASSIGN, 2, 12), "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
         "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16)}
#: A text without any of these has no assignment and no sensitive place.
HINTS = ("passw", "secret", "token", "api", "credential", "bearer", "private")
SENSITIVE = re.compile(r"password|passwd|secret|token|api_?key|credential|bearer|private", re.I | re.A)
STRING = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
#: What may stand between two parts of one secret, and the short last line of a key in lines.
BETWEEN = re.compile(r"(?:[^A-Za-z0-9]|\\[nr]){0,16}")
LAST_LINE = re.compile(r"(?:\s|\\[nr]){1,16}[A-Za-z0-9+/]{1,11}={0,2}(?=(?:\s|\\[nr])*-----END)")
#: Names that often stand near secrets without being any.
IDENTIFIERS = (b"password passwd secret token api_key apikey credential bearer private_key public_key "
               b"access_token refresh_token client_secret client_id authorization authentication "
               b"configuration environment example placeholder username expires_in session_id "
               b"0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ xxxxxxxxxxxxxxxx ")
#: Alphabets of the digits, small letters, capitals and signs in a string; the first that fits counts.
ALPHABETS = ("", "0123456789", "abcdef", "ABCDEF", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "+/_=-")
#: Characters on both sides of a sensitive word that are searched, and those around that prime the dictionary.
REACH, AROUND = 80, 2000

SPANS = "array<struct<kind: string, start: long, end: long>>"


def novelty(candidate: str, before: str, after: str) -> float:
    """Compressed bytes that ``candidate`` adds to its surroundings, over those that random text of
    the same length and alphabet adds."""
    known = zstandard.ZstdCompressionDict(
        IDENTIFIERS + after.encode() + b" " + before.encode(), zstandard.DICT_TYPE_RAWCONTENT)
    tool = zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False)
    alphabet = "".join(next(c for c in ALPHABETS if set(part) <= set(c)) for part in (
        re.sub("[^0-9]", "", candidate), re.sub("[^a-z]", "", candidate),
        re.sub("[^A-Z]", "", candidate), re.sub("[A-Za-z0-9]", "", candidate)))
    chance = "".join(random.Random(len(candidate)).choices(alphabet, k=len(candidate)))
    empty = len(tool.compress(b""))
    return (len(tool.compress(candidate.encode())) - empty) / (len(tool.compress(chance.encode())) - empty)


def find_spans(text: str, least_novelty: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in one text, by start."""
    lower = text.lower()
    hinted = any(hint in lower for hint in HINTS)
    spans = []
    for kind, (pattern, group, length) in KINDS.items():
        if hinted or kind != "assign":
            spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text)
                      if len(m[group]) >= length]
    if hinted:
        # A pattern may hit only a part of a longer secret. An assignment begins after its name does.
        taken = [(0 if kind == "assign" else start, start, end) for start, kind, end in spans]
        words = [(m.start(), m.end()) for m in SENSITIVE.finditer(text)]
        # Strings end where a sensitive word begins, so that a name doesn't hide the value joined to it.
        edges = [0, *(edge for word in words for edge in word), len(text)]
        strings = [m.span() for low, high in zip(edges[::2], edges[1::2])
                   for m in STRING.finditer(text, low, high)]
        starts, ends = [start for start, _ in strings], [end for _, end in strings]
        waiting = sorted({i for low, high in words for i in range(
            bisect_right(ends, low - REACH), bisect_left(starts, high + REACH))}, reverse=True)
        seen = set(waiting)
        while waiting:
            i = waiting.pop()
            start, end = strings[i]
            known = any(least <= start and a < end <= b for least, a, b in taken)
            mixed = re.search("[0-9]", text[start:end]) and re.search("[A-Za-z]", text[start:end])
            if not known and not (mixed and novelty(
                    text[start:end], text[max(start - AROUND, 0):start],
                    text[end:end + AROUND]) >= least_novelty):
                continue
            if not known:
                rest = LAST_LINE.match(text, end)
                spans.append((start, "novel", rest.end() if rest else end))
            # A secret may go on in the strings beside it, until ordinary text follows.
            for k in (i - 1, i + 1):
                if 0 <= k < len(strings) and k not in seen and BETWEEN.fullmatch(
                        text, ends[min(i, k)], starts[max(i, k)]):
                    seen.add(k)
                    waiting.append(k)
    order = [*KINDS, "novel"]
    spans.sort(key=lambda s: (s[0], order.index(s[1])))
    return [(kind, start, end) for start, kind, end in spans]


def find_secrets(docs: DataFrame, least_novelty: float = 0.8) -> DataFrame:
    """``docs`` with the added column ``secrets``: kind, start and end (exclusive) in characters of
    each secret in ``text``. NULL and empty texts have none. The table must not already have that
    column. Kinds are those of ``KINDS`` and ``novel``; only spans of different kinds may overlap.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in
                      find_spans(text.as_py() or "", least_novelty)] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)],
                                             [*batch.schema.names, "secrets"])
    schema = docs.limit(0).select("*", F.lit(None).cast(SPANS).alias("secrets")).schema
    return docs.mapInArrow(run, schema)


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, mark: str = "[secret]", **options) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark`` and ``n_chars`` set to the new
    length. Overlapping secrets get one mark. Rows without secrets stay as they are."""
    # The state is the text so far and the end of the last secret.
    text = F.col("text")
    parts = F.aggregate(
        "secrets", F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct(
            F.when(s["start"] < a["end"], a["done"]).otherwise(F.concat(
                a["done"], F.substring(text, (a["end"] + 1).cast("int"), (s["start"] - a["end"]).cast("int")),
                F.lit(mark))).alias("done"),
            F.greatest(a["end"], s["end"]).alias("end")),
        lambda a: F.concat(a["done"], F.substring(text, (a["end"] + 1).cast("int"), F.length(text))))
    found = find_secrets(docs, **options)
    some = F.size("secrets") > 0
    return found.withColumn("text", F.when(some, parts).otherwise(text)) \
        .withColumn("n_chars", F.when(some, F.length("text").cast("long")).otherwise(F.col("n_chars"))) \
        .select(*docs.columns)
