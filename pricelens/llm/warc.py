"""Web pages as WARC archives, and a reader that recovers what it can from damaged ones.

The writer stores one record for each page as plain WARC/1.1 files.  A page whose payload
an earlier page has already stored becomes a ``revisit`` record without a body.

The reader checks each record: version line, headers, block length, the blank lines behind
the block, and the digest.  After a failed check it searches for the next version line that
starts a valid record, goes on from there, and logs the bytes in between.  Compressed files
are read by gzip member, each with one record or many; behind a broken member it searches
for the next whole one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import session

BREAK = b"\r\n\r\n"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = re.compile(rb"\x1f\x8b\x08")
CHUNK = 1 << 14
ALGORITHMS = ("md5", "sha1", "sha224", "sha256", "sha384", "sha512")
PAGE = "urn:page:"
RECORDS = (
    "file string, start long, end long, problem string, record_type string, record_id string, refers_to string,"
    " target_uri string, payload binary, payload_bytes long, payload_digest string"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def fits(label: str, data: bytes) -> bool:
    """Whether ``data`` has the digest ``algorithm:value``, in base32, base64 or hexadecimal.

    Without a digest, or with one of an unknown algorithm, there is nothing to check.
    """
    algorithm, _, value = label.rpartition(":")
    algorithm = algorithm.lower().replace("-", "") or "sha1"
    if not value or algorithm not in ALGORITHMS:
        return True
    own, value = hashlib.new(algorithm, data).digest(), value.rstrip("=")
    base64s = (encode(own).decode().rstrip("=") for encode in (base64.b64encode, base64.urlsafe_b64encode))
    return value.upper() == base64.b32encode(own).decode().rstrip("=") or value.lower() == own.hex() or value in base64s


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """A response record, or a revisit of the page ``first``, without the final blank lines."""
    name = f"{PAGE}{'' if page_id is None else page_id}"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = first is not None
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else name,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<{PAGE}{first}>"
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block


def write_archives(
    pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_bytes: int = 0, records_per_file: int = 5000
) -> None:
    """Write a record for each row of ``pages`` (``page_id, url, html``) to files below ``path``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the
    smallest page_id is stored and the others revisit it.  A NULL html is an empty
    payload, a NULL url is replaced by the record's name.  Rows that repeat the smallest
    page_id are stored again.  Equal payloads of rows without page_id only are all stored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = keyed.where(F.octet_length("payload") >= min_bytes).groupBy("digest").agg(
        F.count(F.lit(1)).alias("n"), F.min("page_id").alias("first")
    )
    # stored, so that its size is known: unless it is small, Spark joins by shuffle
    repeated = session.stored(repeated.where("n > 1").drop("n"))
    first = F.when(F.col("page_id").eqNullSafe(F.col("first")), None).otherwise(F.col("first")).alias("first")

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = part.astype(object).where(part.notna(), None).itertuples(index=False)
            whole = lambda x: None if x is None else int(x)
            yield pd.DataFrame({"record": [record(whole(p), u, bytes(b), whole(f), date) for p, u, b, f in rows]})

    records = keyed.join(repeated, "digest", "left").select("page_id", "url", "payload", first).mapInPandas(run, "record binary")
    # the text writer puts the bytes of each row and the line separator, which ends a WARC record
    writer = records.select(F.col("record").cast("string")).write.option("lineSep", BREAK.decode())
    writer.option("maxRecordsPerFile", records_per_file).text(path)


def parse(data: bytes, at: int) -> tuple[int, dict] | str:
    """The end of the record that starts at ``at`` and its fields, or what is wrong with it."""
    if not VERSION.match(data, at):
        return "no version line"
    body = data.find(BREAK, at)
    if body < 0:
        return "headers without end"
    lines = data[at:body].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    if not headers.get("content-length", "").isascii() or not headers.get("content-length", "").isdigit():
        return "no content length"
    body += len(BREAK)
    end = body + int(headers["content-length"])
    if data[end : end + len(BREAK)] != BREAK:
        return "no blank lines behind the block"
    block = data[body:end]
    if not fits(headers.get("warc-block-digest", ""), block):
        return "wrong block digest"
    http, _, payload = block.partition(BREAK) if "application/http" in headers.get("content-type", "") else (b"", b"", block)
    kind = headers.get("warc-type")
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    known = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response" and not fits(headers.get("warc-payload-digest", ""), payload):
        return "wrong payload digest"
    return end + len(BREAK), {
        "record_type": kind,
        "record_id": headers.get("warc-record-id", "").strip("<>"),
        "refers_to": headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
        "target_uri": headers.get("warc-target-uri"),
        "payload": None if kind == "revisit" else payload,
        "payload_bytes": int(length[1]) if kind == "revisit" and length else len(payload),
        "payload_digest": known or digest(payload),
    }


def member(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """What the gzip member at ``at`` holds, where reading it ended, and what is wrong with it."""
    unzip, parts = zlib.decompressobj(31), []
    while at < len(data) and not unzip.eof:
        try:
            parts.append(unzip.decompress(data[at : at + CHUNK]))
        except zlib.error as error:
            return b"".join(parts), at, f"broken gzip member: {error}"
        at = min(at + CHUNK, len(data))
    return b"".join(parts), at - len(unzip.unused_data), None if unzip.eof else "gzip member without end"


def salvage(data: bytes) -> Iterator[dict]:
    """The valid records of an archive and the gaps between them, in order.

    What a gzip member holds has the member's ``start`` and ``end``.  Valid records at the
    head of a broken member are returned, and the member is logged as a gap all the same.
    """
    if VERSION.search(data) and not MEMBER.match(data):
        yield from _records(data)
        return
    at, bad, problem = 0, None, None
    while at < len(data):
        content, end, broken = member(data, at)
        found = [{**r, "start": at, "end": end} for r in _records(content) if not broken or "problem" not in r]
        if bad is not None and (found or not broken):
            yield {"start": bad, "end": at, "problem": problem}
            bad = None
        yield from found
        if broken:
            bad, problem = (at, broken) if bad is None else (bad, problem)
            following = MEMBER.search(data, at + 1)
            end = following.start() if following else len(data)
        at = end
    if bad is not None:
        yield {"start": bad, "end": len(data), "problem": problem}


def _records(data: bytes) -> Iterator[dict]:
    at, bad, problem = 0, None, None
    while at < len(data):
        found = parse(data, at)
        if isinstance(found, str):
            bad, problem = (at, found) if bad is None else (bad, problem)
            following = VERSION.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if bad is not None:
            yield {"start": bad, "end": at, "problem": problem}
            bad = None
        yield {"start": at, "end": found[0], **found[1]}
        at = found[0]
    if bad is not None:
        yield {"start": bad, "end": len(data), "problem": problem}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Return a row for each record of the archives at ``path`` and for each damaged gap.

    ``start`` and ``end`` are byte positions in the file, for compressed records those of
    their gzip member.  A gap has a ``problem`` and no
    record fields.  A revisit has the digest and length of the payload it stands for.
    ``payloads=False`` leaves out the payloads themselves.  One task reads a file whole.
    """
    names = [c.split()[0] for c in RECORDS.split(",")]

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for file, content in part.itertuples(index=False):
                rows = pd.DataFrame([{"file": file, **r} for r in salvage(bytes(content))], columns=names, dtype=object)
                yield rows if payloads else rows.assign(payload=None)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.where("length > 0").select("path", "content").mapInPandas(run, RECORDS)
