"""Parse a single CSV file into records. Runs inside Spark tasks."""

import codecs
import csv
import io
import re
from collections.abc import Iterator

READ_ERRORS = (UnicodeDecodeError, csv.Error)
BLOCK_BYTES = 1 << 20

# Only LF and CRLF terminate a record, but the csv module also treats a bare CR as a terminator. During parsing,
# replace each bare CR with an unpaired surrogate, which cannot occur in decoded text.
_BARE_CR_PATTERN = re.compile(r"\r(?!\n)")
_CR_PLACEHOLDER = chr(0xD800)


def read_records(content: bytes, fallback: str) -> Iterator[tuple]:
    """Yield ``(record_no, encoding, fields)`` in file order, decoding incrementally and skipping empty lines."""
    encoding = "utf-8" if _is_utf8(content) else fallback
    stream = io.TextIOWrapper(
        io.BytesIO(content),
        "utf-8-sig" if encoding == "utf-8" else encoding,
        newline="\n",
    )
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    records = filter(
        None, csv.reader(_BARE_CR_PATTERN.sub(_CR_PLACEHOLDER, line) for line in stream)
    )
    for record_no, fields in enumerate(records, 1):
        yield record_no, encoding, [
            field.replace(_CR_PLACEHOLDER, "\r") for field in fields
        ]


def _is_utf8(content: bytes) -> bool:
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        for start in range(0, len(content), BLOCK_BYTES):
            decoder.decode(
                content[start : start + BLOCK_BYTES],
                final=start + BLOCK_BYTES >= len(content),
            )
    except UnicodeDecodeError:
        return False
    return True
