"""Archives are read back; every page's payload must come out unchanged. Pages are made up here."""

import hashlib
import random
import uuid

import zstandard

from eventmetrics.llm import warc
from eventmetrics.runtime import shared_dir


def test_round_trip(spark, monkeypatch):
    rng = random.Random(4)
    noise = "".join(chr(rng.randrange(1, 120)) for _ in range(3000))
    rows = [(i, f"https://example.org/{i}", f"<p>page {i}</p>" * 9) for i in range(40)]
    rows += [(50, None, None), (51, "a\r\nb", "é" * 600), (52, "u", "é" * 600), (53, "u", "é" * 600), (54, "u", "short"), (55, "u", "short"),
             (56, "u", noise + warc.SEPARATOR + noise + warc.SEPARATOR * 3), (None, "u", "é" * 600), (57, "u", "x" * 300_000)]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, digest int").repartition(3)
    path = f"{shared_dir(spark)}/warc-test-{uuid.uuid4().hex}"
    warc.write_warc(warc.plan_records(pages), path)
    got = warc.read_warc(spark, path).withColumn("page", warc.page_of("record_id")).withColumn("to", warc.page_of("refers_to")).collect()
    got = {r.page: r for r in got}
    assert len(got) == len(rows)
    for page, _, html in rows:
        r, payload = got[None if page is None else str(page)], (html or "").encode()
        to = "53" if page in (51, 52, None) else None
        assert (r.payload_bytes, r.payload_digest, r.to, r.record_type) == (len(payload), hashlib.sha1(payload).hexdigest(), to, "revisit" if to else "response")
        assert r.payload is None if to else bytes(r.payload) == payload


def test_separator_never_stands_in_a_frame(spark):
    data = bytes(random.Random(1).randrange(256) for _ in range(5000)) + warc.SEPARATOR.encode() * 2
    frame = warc._frame(data, zstandard.ZstdCompressor(level=3))
    assert warc.SEPARATOR.encode() not in frame and zstandard.ZstdDecompressor().decompressobj().decompress(frame) == data


def test_empty_table(spark):
    path = f"{shared_dir(spark)}/warc-test-{uuid.uuid4().hex}"
    warc.write_warc(warc.plan_records(spark.createDataFrame([], "page_id long, url string, html string")), path)
    assert warc.read_warc(spark, path).count() == 0


def test_the_dictionary_holds_no_separator(spark):
    """Few pages make a dictionary of their own text, which here has the bytes that split archives."""
    half = len(warc.SEPARATOR) // 2
    html = [f"page {warc.SEPARATOR} {i}" if i == 2 else f"page {i}" for i in range(5)] + [warc.SEPARATOR[:half], warc.SEPARATOR[half:] + "x"]
    pages = spark.createDataFrame([(i, warc.SEPARATOR[half:] if i % 2 else "u", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = f"{shared_dir(spark)}/warc-test-{uuid.uuid4().hex}"
    warc.write_warc(warc.plan_records(pages), path)
    assert sorted(bytes(r.payload).decode() for r in warc.read_warc(spark, path).collect()) == sorted(html)
