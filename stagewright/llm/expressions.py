"""Column expressions for tokenisation and array manipulation."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    transform,
    translate,
    when,
    xxhash64,
)

# Java regexes treat only space and the characters from tab to carriage return as whitespace.
WORD_PATTERN = r"\S+"


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of `pattern` in `text`, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once per row.

    Without this, an expression used in a higher-order function's lambda is re-evaluated for every
    element. The same applies to a column whose definition the optimiser has inlined.
    """
    return transform(array(value), body)[0]


def index_range(count: Column) -> Column:
    """Return the integers from 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def ngram_hashes(items: Column, size: int) -> Column:
    """Return a 64-bit hash of each n-gram of `size` elements in an array bound with `bind`."""
    starts = index_range(F.size(items) - size + 1)
    return transform(starts, lambda start: xxhash64(*following(items, start, size)))


def following(items: Column, start: Column, count: int) -> list[Column]:
    """Return `count` consecutive array elements, beginning at index `start`."""
    return [items[start], *[items[start + offset] for offset in range(1, count)]]


def concat_slice(items: Column, start: Column, count: Column, separator: str) -> Column:
    """Concatenate `count` strings from index `start` of an array bound with `bind`.

    Avoids `slice`, which would copy all the elements.
    """
    return concat_ws(
        separator, transform(index_range(count), lambda i: items[start + i])
    )
