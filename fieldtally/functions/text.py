"""Column expressions for strings."""

import json
import string
from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property.
WHITESPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's default `trim` only removes spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only whitespace. The result is never null."""
    # Fast path: nearly every value starts with a visible ASCII character and can skip the slower strip.
    return text.isNull() | (~text.between("!", "~") & (strip(text) == ""))


def replace_exact_matches(text: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in `replacements`, leaving other values unchanged."""
    if not replacements:
        return text
    lookup = F.create_map(*map(F.lit, chain.from_iterable(replacements.items())))
    return F.coalesce(F.try_element_at(lookup, text), text)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def remove_char_at(text: Column, position: Column) -> Column:
    """Remove the character at a 1-based position. Position 0 is a no-op."""
    return F.concat(F.left(text, position - 1), F.substr(text, position + 1))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an `array<string>` literal, which may be empty."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")
