"""Archives against hashlib and against the bytes of the written WARC files."""

from __future__ import annotations

import base64
import glob
import hashlib

import pytest

from rosterforge.llm.warc import read_index, read_records, write_archive, write_warc_files

PAGES = [(3, "http://a", "<p>é</p>"), (1, "http://b\r\nX: y", "<p>é</p>"), (2, None, None),
         (5, "http://c", ""), (4, "http://d", "WARC/1.1\r\n\r\n"), (9, "http://e", "<p>é</p>"),
         (7, "http://f", "x" * 200000), (6, "http://g", "x")]


@pytest.fixture()
def archive(spark, scratch_dir):
    def build(rows, **options):
        pages = spark.createDataFrame(rows, "page_id long, url string, html string")
        write_archive(pages.selectExpr("*", "1 as address", "'q' as payload"),
                      scratch_dir + "/archive", **options)
        return scratch_dir + "/archive"
    return build


def expected(rows, least=0):
    payloads = {i: (h or "").encode() for i, _, h in rows}
    out = []
    for i, body in payloads.items():
        first = min(j for j, b in payloads.items() if b == body)
        revisit = first != i and len(body) >= least
        out.append((i, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                    "revisit" if revisit else "response", first if revisit else None))
    return sorted(out)


@pytest.mark.parametrize("least", [0, 5])
def test_index_read_back(spark, archive, least):
    index = read_index(spark, archive(PAGES, least_bytes=least))
    assert sorted(tuple(r)[:5] for r in index.collect()) == expected(PAGES, least)


def test_payloads_are_stored_once_and_warc_files_hold_whole_records(spark, archive, scratch_dir):
    folder = archive(PAGES)
    assert spark.read.parquet(folder + "/payloads").count() == 5
    write_warc_files(spark, folder, scratch_dir + "/warc")
    data = b"".join(open(p, "rb").read() for p in sorted(glob.glob(scratch_dir + "/warc/part-*")))
    found = {}
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        size = int(fields[b"Content-Length"])
        found[int(fields[b"WARC-Record-ID"][10:-1])] = rest[:size]
        assert rest[size:size + 4] == b"\r\n\r\n"
        data = rest[size + 4:]
    assert found.keys() == {r[0] for r in PAGES}
    assert found[1].endswith(b"\r\n\r\n<p>\xc3\xa9</p>") and found[3] == found[9] == b""
    assert read_records(spark, folder).count() == len(PAGES)


def test_empty_table(spark, archive):
    assert read_index(spark, archive([])).count() == 0
