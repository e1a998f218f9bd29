"""Derivatives of archived web responses: linked metadata and plain-text conversion records.

Each response record yields a metadata record (title, language, links, size)
and a conversion record (the visible text). Both refer to the response by its
record id, keep its address, date and source headers, and carry digests of
their own content and of the payload they were made from.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthmeter.llm.html_blocks import read_page

RECORDS = (
    "record_id string, record_type string, refers_to string, target_uri string, record_date string, content_type string,"
    " source_headers map<string,string>, source_digest string, block_digest string, content_length long, block string, record binary"
)
#: Stands before the name of a source header, and of the source's digest, in a written record.
SOURCE = "X-Source-"
HEADER_NAME = re.compile(r"[A-Za-z0-9!#$%&'*+.^_`|~-]+")
CONVERTED = ("text/html", "application/xhtml+xml", "text/plain")


def digest(data: bytes) -> str:
    """A digest as archives write it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_headers(source: str | None) -> dict[str, str]:
    """Header names in lower case with their values; repeated headers are joined by a comma."""
    out: dict[str, str] = {}
    for line in (source or "").splitlines()[1:]:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            out[name] = f"{out[name]}, {value.strip()}" if name in out else value.strip()
    return out


def write_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """A record in the archive's file format. Line breaks in values become spaces."""
    lines = [f"{k}: {' '.join(v.split())}" for k, v in fields.items() if v]
    return ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def derive(response: dict) -> Iterator[dict]:
    """The metadata record of a response and, where its content is text, the conversion record."""
    payload = response["payload"] or ""
    raw = payload.encode("utf-8", "surrogatepass")
    headers = parse_headers(response["http_headers"])
    kind = headers.get("content-type", "text/html").split(";")[0].strip().lower()
    source = response["payload_digest"] or digest(raw)
    page = read_page(payload) if kind in CONVERTED[:2] else None
    about = {"content-type": kind, "payload-length": len(raw), "title": page.title if page else None, "language": page.lang if page else None, "outlinks": page.links if page else []}
    # A header whose name no record may carry stays in the column alone.
    kept = {f"{SOURCE}{name}": value for name, value in headers.items() if HEADER_NAME.fullmatch(name)}
    made = [("metadata", "application/json", json.dumps(about, ensure_ascii=False))]
    if kind in CONVERTED:
        made.append(("conversion", "text/plain; charset=utf-8", "\n".join(t for _, t in page.blocks) if page else payload))
    for record_type, content_type, block in made:
        data = block.encode("utf-8", "surrogatepass")
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_type} {response["record_id"]} {source}')}>"
        fields = {
            "WARC-Type": record_type, "WARC-Record-ID": own, "WARC-Refers-To": response["record_id"], "WARC-Target-URI": response["target_uri"],
            "WARC-Date": response["record_date"], "WARC-Payload-Digest": digest(data), "WARC-Block-Digest": digest(data), "Content-Type": content_type, "Content-Length": str(len(data)),
            f"{SOURCE}Payload-Digest": source, **kept,
        }
        yield {
            "record_id": own, "record_type": record_type, "refers_to": response["record_id"], "target_uri": response["target_uri"], "record_date": response["record_date"],
            "content_type": content_type, "source_headers": list(headers.items()), "source_digest": source, "block_digest": fields["WARC-Block-Digest"],
            "content_length": len(data), "block": block, "record": write_record(fields, data),
        }


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records (RECORDS) of archived responses.

    ``responses`` has record_id, target_uri, record_date, http_headers (status
    line and headers), payload (decoded text) and payload_digest. Other columns
    are ignored. A null payload is empty; a null digest is computed; a null
    record id leaves ``refers_to`` null. A payload that is neither HTML nor plain
    text has a metadata record only. Repeated responses yield repeated records
    with equal ids.
    """
    schema = StructType.fromDDL(RECORDS)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A few responses at a time: each leaves as three copies of its text.
            for at in range(0, len(batch), 500):
                rows = [r for response in batch.slice(at, 500).to_pylist() for r in derive(response)]
                yield pa.RecordBatch.from_pylist(rows, arrow)

    columns = ["record_id", "target_uri", "record_date", "http_headers", "payload", "payload_digest"]
    return responses.select(*columns).mapInArrow(run, schema)
