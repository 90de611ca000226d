"""Derived records for web archives: metadata and plain text from response records.

Every response record (WARC 1.1, uncompressed) gives a metadata record with its
HTTP status, source headers, digests and links, and, if it holds HTML or plain
text, a conversion record with the text. Both refer to the response by its
identifier and keep its target and date.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm.tables import prepare_text_work

SCHEMA = ("record_type string, record_id string, refers_to string, target_uri string, date string, "
          "source_payload_digest string, block_digest string, record binary")
_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAKS = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav"
                     r"|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^<>]*>", re.I)
# A tag that the next one cuts off is text, so that unclosed tags are not searched to the end of the page.
_TAG = re.compile(r"</?[a-z!?][^<>]*>", re.I)
_LINK = re.compile(r"<a\b[^<>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def digest(data: bytes) -> str:
    """A SHA-1 digest as archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def plain_text(page: str) -> str:
    """The visible text of HTML, one line per block element, without blank lines."""
    text = html.unescape(_TAG.sub("", _BREAKS.sub("\n", _HIDDEN.sub(" ", page))))
    return "\n".join(filter(None, (" ".join(line.split()) for line in text.split("\n"))))


def headers(block: bytes) -> tuple[str, list[tuple[str, str]], bytes] | None:
    """First line, named fields and body of a WARC record or HTTP message."""
    head, end, body = block.partition(b"\r\n\r\n")
    if not end:
        return None
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    fields = [line.partition(":") for line in lines]
    return first, [(name.strip(), value.strip()) for name, _, value in fields], body


def warc_record(kind: str, fields: list[tuple[str, str | None]], content_type: str, block: bytes) -> bytes:
    """A whole record; fields without a value are left out."""
    named = [("WARC-Type", kind), *fields, ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type),
             ("Content-Length", str(len(block)))]
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in named if value is not None)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _payload(body: bytes, http: dict[str, str]) -> bytes:
    if http.get("transfer-encoding", "").lower() == "chunked":
        parts, rest = [], body
        while size := re.match(rb"([0-9a-fA-F]+)[^\r\n]*\r\n", rest):
            length, start = int(size[1], 16), size.end()
            parts.append(rest[start:start + length])
            rest = rest[start + length + 2:]
        body = b"".join(parts) or body
    if http.get("content-encoding", "").lower() in ("gzip", "x-gzip", "deflate"):
        try:
            return zlib.decompressobj(47).decompress(body)
        except zlib.error:
            return body
    return body


def _decoded(payload: bytes, content_type: str) -> str:
    named = re.search(r"charset\s*=\s*[\"']?([\w.:-]+)", content_type, re.I) or re.search(
        r"<meta[^>]*charset\s*=\s*[\"']?([\w.:-]+)", payload[:2048].decode("latin-1"), re.I)
    try:
        return payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def derive(record: bytes | None) -> list[dict]:
    """The metadata and conversion records of one response record."""
    parsed = headers(record or b"")
    fields = {name.lower(): value for name, value in parsed[1]} if parsed else {}
    if fields.get("warc-type") != "response" or "warc-record-id" not in fields:
        return []
    size = fields.get("content-length", "")
    message = headers(parsed[2][:int(size)] if size.isdigit() else parsed[2])
    status, sent, body = message or ("", [], b"")
    http = {name.lower(): value for name, value in sent}
    source, target = fields["warc-record-id"], fields.get("warc-target-uri")
    content_type = http.get("content-type", "")
    payload_digest = fields.get("warc-payload-digest") or digest(body)
    text = links = None
    kind = content_type.partition(";")[0].strip().lower()
    if kind in ("text/html", "application/xhtml+xml", "text/plain"):
        page = _decoded(_payload(body, http), content_type)
        text = page if kind == "text/plain" else plain_text(page)
        links = [] if kind == "text/plain" else [html.unescape("".join(link)) for link in _LINK.findall(page)]

    def identifier(name: str) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source}#{name}').urn}>"

    described = [("http-status", status), *((f"http-header-{name.lower()}", value) for name, value in sent),
                 ("source-payload-digest", payload_digest), ("source-block-digest", fields.get("warc-block-digest")),
                 ("conversion", identifier("conversion") if text is not None else None),
                 *(("outlink", " ".join(link.split())) for link in links or [])]
    blocks = [("metadata", "application/warc-fields",
               "".join(f"{name}: {value}\r\n" for name, value in described if value is not None).encode())]
    if text is not None:
        blocks.append(("conversion", "text/plain; charset=utf-8", text.encode()))
    return [{"record_type": name, "record_id": identifier(name), "refers_to": source, "target_uri": target,
             "date": fields.get("warc-date"), "source_payload_digest": payload_digest, "block_digest": digest(block),
             "record": warc_record(name, [("WARC-Record-ID", identifier(name)), ("WARC-Refers-To", source),
                                          ("WARC-Target-URI", target), ("WARC-Date", fields.get("warc-date"))],
                                   kind, block)} for name, kind, block in blocks]


def derived_records(archive: DataFrame) -> DataFrame:
    """Metadata and conversion records of every response in ``archive``, a table with one
    WARC record per row in ``record``.

    Identifiers follow from the response's own, so a rerun gives the same ones and
    repeated responses repeated rows. Nulls, records that are no responses, and
    records that do not parse give nothing. Other columns are ignored."""
    prepare_text_work(archive.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                found = [row for record in batch.column(0).slice(start, 256) for row in derive(record.as_py())]
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    schema = pa.schema([(column.split()[0], pa.binary() if column.endswith("binary") else pa.string())
                        for column in SCHEMA.split(", ")])
    return archive.select(F.col("record").cast("binary")).mapInArrow(run, SCHEMA)
