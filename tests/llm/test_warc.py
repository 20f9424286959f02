"""Archives: exact round trips, repeated payloads, and damaged files (made for these tests)."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from orderstar.llm import warc
from orderstar.llm.jobs import archive_pages


def test_round_trip_of_odd_payloads():
    rng = random.Random(1)
    payloads = [b"", b"\r\n\r\n", b"WARC/1.1\r\n", rng.randbytes(300_000), b"x" * 2_000_000]
    data = b"".join(warc.format_record(f"urn:a:{i}", "http://é/\r\n", p, None, "2020-01-01T00:00:00Z") for i, p in enumerate(payloads))
    records = list(warc.read_records(io.BytesIO(data)))
    assert [r.payload for r in records] == payloads
    assert all(r.row(True)["intact"] for r in records)
    assert all(gzip.decompress(data[r.offset :]).startswith(b"WARC/1.1") for r in records[-1:])


def test_damage_is_found():
    good = warc.format_record("urn:a:1", "u", b"payload", None, "d")
    with pytest.raises(warc.ArchiveError, match="ends inside"):
        list(warc.read_records(io.BytesIO(good + good[:-20])))
    plain = gzip.decompress(good)
    changed = gzip.compress(plain.replace(b"payload\r\n\r\n", b"pAyload\r\n\r\n"))
    assert [r.row(False)["intact"] for r in warc.read_records(io.BytesIO(changed + good))] == [False, True]
    for text in (b"not a record\r\n\r\n", plain[:-1], plain + b"more", b""):
        with pytest.raises(warc.ArchiveError):
            list(warc.read_records(io.BytesIO(gzip.compress(text))))


def test_pages_and_repeats(spark, tmp_path):
    html = {1: "<p>a</p>", 2: "<p>a</p>", 3: None, 4: "", 5: "é" * 200_000, 9: "<p>a</p>", 7: "once", None: "once"}
    rows = [(i, None if i == 4 else f"http://h/{i}", h, "x") for i, h in html.items()] + [(9, "again", "<p>a</p>", "x")]
    spark.createDataFrame(rows, "page_id long, url string, html string, payload string").write.parquet(f"{tmp_path}/pages.parquet")
    got = sorted(archive_pages(spark, str(tmp_path)).collect(), key=str)
    last = {}
    for i, h in html.items():
        last[h or ""] = max(last.get(h or "", -1), -1 if i is None else i)
    want = []
    for i, _, h, _ in rows:
        p = (h or "").encode()
        first = last[h or ""] == i
        digest = base64.b32encode(hashlib.sha1(p).digest()).decode()
        want.append((i, len(p), digest, "response" if first else "revisit", None if first else last[h or ""], True))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got)


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert archive_pages(spark, str(tmp_path)).collect() == []
