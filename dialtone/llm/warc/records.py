"""Serialize WARC 1.1 response and revisit records with Spark expressions; parse them in tasks."""

from dataclasses import dataclass
from urllib.parse import unquote_plus

from pyspark.sql import Column
from pyspark.sql import functions as F

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# WARC-Target-URI is required. These URNs encode null URLs and URLs that are unsafe in a header.
_MISSING_TARGET_URI = "urn:x-page:no-url"
_ESCAPED_TARGET_PREFIX = "urn:x-page:escaped:"


@dataclass(frozen=True)
class Record:
    """A parsed WARC record. A revisit has no payload and references the response that stores it."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    refers_to_record: str | None
    payload: bytes | None


def record_id(*key_columns: Column) -> Column:
    """Build a deterministic, name-based UUID so the id is known before the record is written."""
    digest = F.md5(
        F.to_json(F.array(*[column.cast("string") for column in key_columns]))
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "urn:uuid:$1-$2-3$3-8$4-$5"
    )


def serialize_record(page: Column, captured_at: str) -> Column:
    """Serialize a struct of the :class:`Record` fields and the payload ``digest`` to WARC bytes."""
    is_revisit = page.record_type == "revisit"
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length(page.payload))
    body = F.when(is_revisit, F.lit(b"")).otherwise(page.payload)
    fields = {
        "WARC-Type": page.record_type,
        "WARC-Record-ID": F.concat(F.lit("<"), page.record_id, F.lit(">")),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": _target(page.url),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), page.digest),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.concat(F.lit("<"), page.refers_to_record, F.lit(">")),
        "Page-ID": page.page_id.cast("string"),
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": (F.length(http_header) + F.length(body)).cast("string"),
    }
    # A null field value produces a null line, which concat_ws skips.
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    headers = F.concat_ws("\r\n", F.lit(_VERSION), *lines, F.lit(""), http_header)
    return F.concat(headers.cast("binary"), body, F.lit(_BLANK_LINE))


def _target(url: Column) -> Column:
    is_header_safe = url.rlike(r"^(?!urn:x-page:)[^\x00-\x20\x7f]++\z")
    escaped = F.concat(F.lit(_ESCAPED_TARGET_PREFIX), F.url_encode(url))
    return F.coalesce(
        F.when(is_header_safe, url).otherwise(escaped), F.lit(_MISSING_TARGET_URI)
    )


def parse_record(content: bytes, offset: int) -> Record:
    """Parse the record that starts at ``offset`` in a decompressed frame."""
    header_end = content.index(_BLANK_LINE, offset)
    version, *lines = content[offset:header_end].decode().split("\r\n")
    if version != _VERSION:
        raise ValueError(f"No WARC record starts at offset {offset} of its frame.")
    fields = dict(line.split(": ", 1) for line in lines)
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(fields["Content-Length"])
    payload = content[
        content.index(_BLANK_LINE, block_start) + len(_BLANK_LINE) : block_end
    ]
    return Record(
        record_id=fields["WARC-Record-ID"][1:-1],
        record_type=fields["WARC-Type"],
        page_id=int(fields["Page-ID"]) if "Page-ID" in fields else None,
        url=_decode_target_uri(fields["WARC-Target-URI"]),
        refers_to_record=fields.get("WARC-Refers-To", "")[1:-1] or None,
        payload=payload if fields["WARC-Type"] == "response" else None,
    )


def _decode_target_uri(target_uri: str) -> str | None:
    if target_uri.startswith(_ESCAPED_TARGET_PREFIX):
        return unquote_plus(target_uri.removeprefix(_ESCAPED_TARGET_PREFIX))
    return None if target_uri == _MISSING_TARGET_URI else target_uri
