"""Extract typed fields from potentially malformed JSON objects.

Accepts RFC 8259 JSON plus ``NaN``, ``Infinity`` and ``-Infinity``. For duplicate keys, the last value is used.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelpulse.functions.reuse import evaluate_once

_CORRUPT_RECORD_COLUMN = "_unreadable"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_JSON_OBJECT_PATTERN = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*\z"
# Matches unquoted infinity literals that Spark's parser accepts but that are not valid JSON.
_NONSTANDARD_INFINITY_PATTERN = (
    r'^(?:[^"I+]++|"(?:[^"\\]++|\\.)*+"|Infinity|\+\d)*+(?:INF|\+I)'
)


@dataclass(frozen=True)
class JsonType:
    """A JSON type, defined by its Spark type, accepted variant types and fast-path regex."""

    spark_type: str
    variant_types: str
    plain: str


STRING = JsonType("string", "STRING", r'"[^"\\\x00-\x1F]*+"')
INTEGER = JsonType("bigint", "BIGINT", r"-?(?:0|[1-9]\d*+)")
NUMBER = JsonType(
    "double", "BIGINT|DECIMAL|DOUBLE", r"(?:-?(?:0|[1-9]\d*+)(?:\.\d++)?|null)"
)


class JsonObjectSchema:
    """The expected fields of a JSON object, in the order the producer writes them.

    Input with exactly these fields and no escapes takes a fast path: it is validated by a single regex and split on
    quotes, which is several times cheaper than parsing. All other input falls back to Spark's JSON parser.
    """

    def __init__(self, **fields: JsonType) -> None:
        self._members = fields
        fields_pattern = ", ?".join(
            f'"{re.escape(name)}": ?{json_type.plain}'
            for name, json_type in fields.items()
        )
        self._plain = rf"^\{{{fields_pattern}\}}\z"

    def read(self, text: Column) -> Column:
        """Parse the fields into a struct, with null for missing or mistyped fields. Return null if not a JSON object."""

        def from_tokens(tokens: Column) -> Column:
            return F.struct(
                *[self._plain_value(tokens, name).alias(name) for name in self._members]
            )

        def from_variants(variants: Column) -> Column:
            return F.struct(
                *[
                    _cast_variant(variants[name], json_type).alias(name)
                    for name, json_type in self._members.items()
                ]
            )

        fast_path = evaluate_once(F.split(text, '"'), from_tokens)
        return F.when(text.rlike(self._plain), fast_path).otherwise(
            _parse_object(text, self._members, from_variants)
        )

    def read_text(
        self, text: Column, name: str, format_variant: Callable[[Column], Column]
    ) -> Column:
        """Extract a string field. On the fallback path, ``format_variant`` converts a value of any type to a string.

        Return null if the input is not a JSON object or the field is missing.
        """
        fast_path = self._plain_value(
            F.split(text, '"', self._piece_of(name) + 2), name
        )
        fallback = _parse_object(
            text, [name], lambda variants: format_variant(variants[name])
        )
        return F.when(text.rlike(self._plain), fast_path).otherwise(fallback)

    def _piece_of(self, name: str) -> int:
        """Return the token index of a field's value after splitting fast-path input on quotes."""
        field_index = list(self._members).index(name)
        num_preceding_strings = list(self._members.values())[:field_index].count(STRING)
        return 2 * (field_index + 1 + num_preceding_strings) + (
            self._members[name] == STRING
        )

    def _plain_value(self, tokens: Column, name: str) -> Column:
        token = tokens[self._piece_of(name)]
        json_type = self._members[name]
        if json_type == STRING:
            return token
        delimiter = "}" if name == list(self._members)[-1] else ","
        number = F.substring_index(F.substr(token, F.lit(2)), delimiter, 1)
        return F.when(~token.contains("null"), number.try_cast(json_type.spark_type))


def _parse_object(
    text: Column, field_names: Iterable[str], extract: Callable[[Column], Column]
) -> Column:
    """Parse the named fields into a struct of variants and apply ``extract``. Return null if not a JSON object."""

    def parse(fields: Iterable[str]) -> Column:
        schema = ", ".join(
            [
                *[f"`{name}` variant" for name in fields],
                f"{_CORRUPT_RECORD_COLUMN} string",
            ]
        )
        return F.from_json(text, schema, _STRICT_JSON_OPTIONS)

    def extract_if_valid(variants: Column) -> Column:
        # Variant parsing rejects nested objects with duplicate keys, so recheck corrupt records with a syntax-only parse.
        return F.when(
            variants[_CORRUPT_RECORD_COLUMN].isNull()
            | parse([])[_CORRUPT_RECORD_COLUMN].isNull(),
            extract(variants),
        )

    return F.when(
        text.rlike(_JSON_OBJECT_PATTERN) & ~text.rlike(_NONSTANDARD_INFINITY_PATTERN),
        evaluate_once(parse(field_names), extract_if_valid),
    )


def _cast_variant(variant: Column, json_type: JsonType) -> Column:
    return F.when(
        F.schema_of_variant(variant).rlike(f"^({json_type.variant_types})"),
        variant.try_cast(json_type.spark_type),
    )
