"""WARC archives of pages, compressed record by record with a shared Zstandard dictionary.

Each file starts with a skippable frame that holds the dictionary, then has one frame per record.
Between frames stands an empty skippable frame, which decoders ignore. It lets Spark's text source
write and split the files, so archives can lie wherever Spark can write, and are committed like
any other table. Files are ordinary .warc.zst content.
"""

from __future__ import annotations

import datetime as dt
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: An empty skippable frame: magic number and a length of zero, as text.
SEPARATOR = "P*M\x18\0\0\0\0"
#: Magic number of the leading frame with the dictionary.
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
SMALLEST_REVISIT = 1000


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, html, digest, refers_to): the page that a page's record revisits, or null.

    Of pages with equal payloads of at least 1000 bytes (null is empty), that with the largest id is
    the response and the others refer to it. Rows that repeat that id are all responses, and null
    ids refer to it like others.
    """
    html = F.coalesce(html_col, F.lit(""))
    pages = pages.select(F.col(id_col).cast("string").alias("page_id"), F.col(id_col).alias("_id"), F.col(url_col).alias("url"), html.alias("html"), F.sha1(html).alias("digest"))
    copies = pages.where(F.octet_length("html") >= SMALLEST_REVISIT).groupBy("digest").agg(F.max("_id").alias("_response"), F.count("*").alias("n")).where("n > 1").drop("n")
    return pages.join(copies, "digest", "left").select("page_id", "url", "html", "digest", F.when(~F.col("_id").eqNullSafe(F.col("_response")), F.col("_response").cast("string")).alias("refers_to"))


def _record(page_id: str | None, url: str | None, html: str, digest: str, refers_to: str | None, date: str) -> bytes:
    payload = html.encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}"]
    head += [f"WARC-Record-ID: <urn:page:{page_id or ''}>", f"WARC-Payload-Digest: sha1:{digest}"]
    if url:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def build_dictionary(records: DataFrame, sample: int = 2000, sample_bytes: int = 16_384, size: int = 65_536) -> bytes:
    """A dictionary from at most ``sample`` records, each up to ``sample_bytes``.

    Too few records to train one give a dictionary of their own text; an empty table gives none. The
    separator, at which readers split archives, never stands in it.
    """
    mark = SEPARATOR.encode()
    rows = records.select("page_id", "url", F.substring("html", 1, sample_bytes // 4).alias("html"), "digest", "refers_to").limit(sample).collect()
    texts = [text for row in rows if mark not in (text := _record(*row, "2000-01-01T00:00:00Z"))]
    try:
        trained = zstandard.train_dictionary(size, texts).as_bytes()
        if mark not in trained:
            return trained
    except zstandard.ZstdError:
        pass
    return b"\n".join(texts)[-size:]  # no part of the separator is a line break, so none arises here


def _frame(data: bytes, compressor: zstandard.ZstdCompressor) -> bytes:
    """One frame, without the separator's bytes inside."""
    frame, mark = compressor.compress(data), SEPARATOR.encode()
    if mark not in frame:
        return frame
    parts, at, stream = [], 0, compressor.compressobj(size=len(data))
    while (found := data.find(mark, at)) >= 0:  # end a block within each such run of the data
        parts += [stream.compress(data[at : found + 4]), stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)]
        at = found + 4
    return b"".join([*parts, stream.compress(data[at:]), stream.flush()])


def write_warc(records: DataFrame, path: str, level: int = 3) -> None:
    """Write the output of ``plan_records`` as archives below ``path``, one file per task."""
    dictionary, date = build_dictionary(records), dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(dictionary))
        first = [DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary]
        for frame in frames:
            for at in range(0, len(frame), 500):
                rows = frame.iloc[at : at + 500].astype(object)
                rows = rows.where(rows.notna(), None).itertuples(index=False)
                yield pd.DataFrame({"frame": first + [_frame(_record(*row, date), compressor) for row in rows]})
                first = []

    frames = records.select("page_id", "url", "html", "digest", "refers_to").mapInPandas(archive, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record_type, target_uri, refers_to, payload_digest, payload_bytes, payload) per record.

    Digest and size of a response are those of the payload read; a revisit has the recorded ones and
    a null payload. Archives may have been written with different trained dictionaries.
    """
    frames = spark.read.option("lineSep", SEPARATOR).text(path).select(F.col("value").cast("binary").alias("frame"))
    leading = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MAGIC)
    dictionaries = {d.dict_id(): d for d in (zstandard.ZstdCompressionDict(bytes(r.frame)[8:]) for r in frames.where(leading).distinct().collect())}
    contents = {k: d.as_bytes() for k, d in dictionaries.items()}

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        readers = {k: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(d)) for k, d in contents.items()}
        for frame in frames:
            for at in range(0, len(frame), 500):
                rows = []
                for data in frame["frame"].iloc[at : at + 500]:
                    record = readers[zstandard.get_frame_parameters(data).dict_id].decompressobj().decompress(data)
                    head, _, block = record.partition(b"\r\n\r\n")
                    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
                    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
                    recorded = int(http.rpartition(b"Content-Length: ")[2].split(b"\r\n")[0])
                    response = fields["WARC-Type"] == "response"
                    rows.append((fields["WARC-Record-ID"], fields["WARC-Type"], fields.get("WARC-Target-URI"), fields.get("WARC-Refers-To"),
                                 fields["WARC-Payload-Digest"].removeprefix("sha1:"), recorded, payload if response else None))
                yield pd.DataFrame(rows, columns=["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload"])

    records = frames.where(~leading).mapInPandas(parse, "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary")
    return records.withColumns({"payload_digest": F.coalesce(F.sha1("payload"), "payload_digest"), "payload_bytes": F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes")})


def page_of(record_id: str) -> Column:
    """The page id in a record id of these archives; null for an empty one."""
    return F.nullif(F.regexp_extract(record_id, "^<urn:page:(.*)>$", 1), F.lit(""))
