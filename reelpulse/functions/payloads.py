"""Decode message payloads and serialize rows to JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid multi-byte UTF-8 sequences, from RFC 3629, section 4.
_UTF8_SEQUENCES = (
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"[\xEE-\xEF][\x80-\xBF]{2}",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes rather than replacing them.

    Only invalid payloads are repaired. Decoding them as Latin-1 maps each byte to one character for regex matching.
    """
    text = payload.cast("string")
    repair_pattern = "(" + "|".join(_UTF8_SEQUENCES) + r")|[\x80-\xFF]"
    repaired = F.regexp_replace(F.decode(payload, "ISO-8859-1"), repair_pattern, "$1")
    return F.when(F.is_valid_utf8(text), text).otherwise(
        F.encode(repaired, "ISO-8859-1").cast("string")
    )


def to_json_record(*columns: Column | str) -> Column:
    """Serialize the columns to a single-line JSON object, keeping null fields and leaving non-ASCII text unescaped."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
