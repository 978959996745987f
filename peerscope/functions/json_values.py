"""Typed access to loosely typed JSON, on top of Spark's VARIANT type.

Types vary between producers: a counter may be a number or a string, and a list may be missing or
sent as text. ``from_json`` hides these differences or lets one malformed field invalidate the others, so
documents are parsed once to a variant and each field is validated independently.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    get,
    ifnull,
    is_variant_null,
    isnotnull,
    lit,
    map_filter,
    map_values,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    to_json,
    transform,
    try_variant_get,
    when,
)

from peerscope.functions.binding import let
from peerscope.functions.json_depth import (
    STRING_TOKEN,
    VALUE_PATTERN,
    parse_strict_wrapped,
    restore_deep_json,
    collapse_deep_json,
)
from peerscope.functions.text import (
    INTEGER,
    PLAIN_DECIMAL,
    cast_if_matches,
    extract_first_group,
    full_match,
    fill_null,
    trim_whitespace,
)


def parse(text: Column) -> Column:
    """Parse exactly one strict JSON value of any depth for ``Json.of``. Return null for invalid input."""
    return parse_strict_wrapped(text)


def printed(variant: Column) -> Column:
    """Serialize part of a parsed document to JSON, using Spark's formatting."""
    return restore_deep_json(to_json(variant))


def read(text: Column, func: Callable[[Json], Column]) -> Column:
    """Parse JSON text once and apply ``func`` to the document."""
    return let(parse(text), lambda parsed: func(Json.of(parsed, text)))


def minify_json(json_text: Column) -> Column:
    """Remove the whitespace between the tokens of valid JSON."""
    return regexp_replace(json_text, rf"({STRING_TOKEN})|\s+", "$1")


def _null_source() -> Column:
    return lit(None).cast("string")


@dataclass(frozen=True, eq=False)
class Json:
    """The value at ``path`` in the variant column ``root``. Accessors never raise on malformed data.

    A variant loses formatting (1.50, field order, whitespace), so ``source`` extracts the value from the
    original text. It is only evaluated for rows that need the original formatting.
    """

    root: Column
    path: str = "$"
    source: Callable[[], Column] = _null_source

    @classmethod
    def of(cls, parsed: Column, text: Column | None = None) -> Json:
        """Wrap the result of ``parse(text)``. If ``text`` is omitted, values use Spark's formatting."""
        return cls(
            parsed,
            "$[0]",
            (
                _null_source
                if text is None
                else cache(lambda: collapse_deep_json(trim_whitespace(text)))
            ),
        )

    @classmethod
    def of_entry(cls, entry: Column) -> Json:
        """Wrap one element of ``entries()``."""
        return cls(entry["value"], source=lambda: entry["source"])

    def __getitem__(self, name: str) -> Json:
        return Json(
            self.root,
            f'{self.path}["{name}"]',
            lambda: self._member_source(re.escape(name)),
        )

    def qualified(self, name: str) -> Json:
        """Return the field ``name``, with or without a module prefix such as ``mod:``."""
        pattern = f"(?:[^:]*:)?{re.escape(name)}"
        matching_fields = map_filter(
            self.cast("map<string,variant>"), lambda key, _: full_match(key, pattern)
        )
        value = get(map_values(matching_fields), 0)
        return Json(
            value, source=lambda: self._member_source(f'(?:[^":]*:)?{re.escape(name)}')
        )

    def only_member(self) -> Json:
        """Return the field value of a single-field object."""
        field_values = map_values(self.cast("map<string,variant>"))
        value = let(
            field_values, lambda values: when(array_size(values) == 1, values[0])
        )
        return Json(value, source=lambda: self._member_source(STRING_TOKEN[1:-1]))

    def first_present(self, name: str, fallback_name: str) -> Json:
        """Return the field ``name``, falling back to ``fallback_name`` if it is missing or null."""
        primary = self[name]
        fallback = self[fallback_name]
        has_primary = primary.is_present()
        return Json(
            when(has_primary, primary.variant()).otherwise(fallback.variant()),
            source=lambda: when(has_primary, primary.source()).otherwise(
                fallback.source()
            ),
        )

    def cast(self, data_type: str) -> Column:
        """Cast using Spark's variant casting rules. Return null if the cast fails."""
        return try_variant_get(self.root, self.path, data_type)

    def variant(self) -> Column:
        """Return the value as a standalone variant."""
        return self.root if self.path == "$" else self.cast("variant")

    def is_present(self) -> Column:
        """Return whether the value exists and is not null."""
        value = self.variant()
        return isnotnull(value) & ~is_variant_null(value)

    def is_object(self) -> Column:
        """Return whether the value is an object. The result is never null."""
        return isnotnull(self.cast("struct<>"))

    def is_string(self) -> Column:
        """Return whether the value is a string, or null if it is missing."""
        return self._kind() == "STRING"

    def string(self) -> Column:
        """Return the value if it is a string, otherwise null."""
        return when(self.is_string(), self.cast("string"))

    def integer(self) -> Column:
        """Cast a number (truncated toward zero) or an integer string to BIGINT. Return null otherwise."""
        value_type = self._kind()
        from_string = cast_if_matches(self.cast("string"), INTEGER, "bigint")
        return when(value_type == "STRING", from_string).when(
            value_type != "BOOLEAN", self.cast("bigint")
        )

    def numeral(self) -> Column:
        """Return a number or plain decimal string as castable text, or null for any other value."""
        as_string = self.cast("string")
        value_type = self._kind()
        is_number = value_type.isin("BIGINT", "DOUBLE") | value_type.startswith(
            "DECIMAL"
        )
        return when(is_number | full_match(as_string, PLAIN_DECIMAL), as_string)

    def text(self) -> Column:
        """Return a string's content or any other value's raw JSON. Missing and null values return null."""
        as_string = self.cast("string")
        value_type = self._kind()
        is_lossless_cast = (
            (value_type == "STRING")
            | (value_type == "BOOLEAN")
            | ((value_type == "BIGINT") & (as_string != "0"))
        )
        return when(is_lossless_cast, as_string).when(
            value_type != "VOID", self.written()
        )

    def written(self) -> Column:
        """Return the value's raw JSON, exactly as it appears in the document."""
        return restore_deep_json(coalesce(self.source(), to_json(self.variant())))

    def length(self) -> Column:
        """Return the array length, or 0 if the value is not an array."""
        return fill_null(array_size(self.cast("array<struct<>>")), 0)

    def map(self, func: Callable[[Json], Column]) -> Column:
        """Apply ``func`` to each array element. Return null if the value is not an array."""

        def map_element(element: Column, index: Column) -> Column:
            return func(
                Json(element, source=lambda: get(self._element_sources(), index))
            )

        return transform(self.cast("array<variant>"), map_element)

    def entries(self) -> Column:
        """Zip the array's elements with their source text, ready to be exploded."""
        values = self.cast("array<variant>").alias("value")
        return arrays_zip(
            values, ifnull(self._element_sources(), array()).alias("source")
        )

    def _kind(self) -> Column:
        return schema_of_variant(self.variant())

    def _member_source(self, name_pattern: str) -> Column:
        key_pattern = rf'\s*"{name_pattern}"\s*:\s*'
        preceding_fields = (
            rf"(?:(?!{key_pattern})\s*{STRING_TOKEN}\s*:\s*(?:{VALUE_PATTERN})\s*,)*+"
        )
        return extract_first_group(
            self.source(), rf"\A\{{{preceding_fields}{key_pattern}({VALUE_PATTERN})"
        )

    def _element_sources(self) -> Column:
        return regexp_extract_all(
            self.source(), lit(rf"\G(?:\A\[|,)\s*({VALUE_PATTERN})\s*"), 1
        )
