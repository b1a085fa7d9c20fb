"""Rearrange texts for fill-in-the-middle training: cut each in three and move the middle to the end.

Cuts fall between units, a unit being a run of letters A-Z, a-z or any other single character. The
text's UTF-8 bytes are read eight at a time as 64-bit numbers, in which every byte that ends a unit
gets its high bit set by plain arithmetic. Counting those bits finds the number a cut falls into,
and clearing its lowest ones finds the byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"
RESULT = "n long, form string, prefix_chars long, middle_chars long, output string"


def _every_byte(value: int) -> np.uint64:
    return np.uint64(int.from_bytes(bytes([value]) * 8, "little"))


_HIGH, _LOW, _CASE = _every_byte(0x80), _every_byte(0x7F), _every_byte(0x20)
_FROM_A, _PAST_Z = _every_byte(0x80 - ord("a")), _every_byte(0x80 - ord("z") - 1)  # these carry letters into the high bit
_ONE, _BYTE, _LAST = np.uint64(1), np.uint64(8), np.uint64(56)


def _next_byte(marks: np.ndarray) -> np.ndarray:
    """Each byte's mark moved to the byte before it."""
    moved = marks >> _BYTE
    moved[:-1] |= marks[1:] << _LAST
    return moved


def unit_ends(text: bytes) -> np.ndarray:
    """The text as 64-bit numbers in which the high bit of each byte tells whether a unit ends there."""
    words = np.frombuffer(text + bytes(-len(text) % 8), "<u8")
    folded = (words | _CASE) & _LOW
    letter = (folded + _FROM_A) & ~(folded + _PAST_Z) & ~words & _HIGH
    continued = words & ~(words << _ONE) & _HIGH  # bytes 10xxxxxx go on with a character
    ends = _HIGH & ~((letter & _next_byte(letter)) | _next_byte(continued))
    if len(text) % 8:
        ends[-1] &= np.uint64((1 << 8 * (len(text) % 8)) - 1)
    return ends


def _cut(ends: np.ndarray, upto: np.ndarray, units: int) -> int:
    """The number of bytes that the first `units` units take; `upto` counts the units up to each number."""
    if not units:
        return 0
    at = int(np.searchsorted(upto, units))
    left = units - (int(upto[at - 1]) if at else 0)
    marks = int(ends[at])
    for _ in range(left - 1):
        marks &= marks - 1
    return 8 * at + (marks & -marks).bit_length() // 8


def rearrange(text: bytes, draws: tuple[int, int, int, int], plain_percent: int, suffix_first_percent: int) -> tuple:
    """One text as `n`, `form`, `prefix_chars`, `middle_chars` and the rearranged bytes."""
    ends = unit_ends(text)
    upto = np.cumsum(np.bitwise_count(ends), dtype="i8")
    n = int(upto[-1]) if len(upto) else 0
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= 100 - plain_percent:
        return n, PLAIN, None, None, text
    first, second = (_cut(ends, upto, units) for units in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < suffix_first_percent:
        form, out = SUFFIX_FIRST, (SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle)
    else:
        form, out = PREFIX_FIRST, (PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)
    return n, form, len(prefix.decode(errors="replace")), len(middle.decode(errors="replace")), b"".join(out)


def fill_in_middle(doc_id: Column | str, text: Column | str, seed: int = 1, plain_percent: int = 10,
                   suffix_first_percent: int = 20) -> Column:
    """A struct of `n` (units), `form`, `prefix_chars`, `middle_chars` and `output`, the rearranged text.

    Cuts and form depend only on `seed` and `doc_id`, so reruns agree and repeated rows get the same.
    Forms: `psm` (prefix, suffix, middle), `spm` (suffix, prefix, middle) and `plain`, the text as it
    was: `plain_percent` of the texts, empty and null texts (null counting as empty) and those that
    hold one of the marks `<P>`, `<S>`, `<M>`, since they could not be taken apart again. Plain texts
    have null character counts. A null `doc_id` counts as an empty one. Each row stands alone, so
    there is no shuffle, and a column name of the caller's choice takes the result.
    """
    def build(ids: list[str | None], texts: list[bytes | None]) -> pa.Array:
        rows = []
        for own, whole in zip(ids, texts):
            digest = hashlib.sha256(f"{seed}:{own or ''}".encode()).digest()
            draws = tuple(int.from_bytes(digest[k:k + 4], "big") for k in (0, 4, 8, 12))
            rows.append(rearrange(whole or b"", draws, plain_percent, suffix_first_percent))
        n, form, prefix, middle, out = zip(*rows) if rows else ((),) * 5
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
             pa.array(out, pa.binary()).cast(pa.string())], names=["n", "form", "prefix_chars", "middle_chars", "output"])

    @F.arrow_udf(RESULT)
    def apply(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, texts in batches:
            yield build(ids.to_pylist(), texts.cast(pa.binary()).to_pylist())

    as_column = lambda c: F.col(c) if isinstance(c, str) else c
    return apply(as_column(doc_id).cast("string"), as_column(text))


def restore_text(output: Column, form: Column) -> Column:
    """The text that `fill_in_middle` rearranged, from its output and form alone."""
    parts = F.split(output, "<[PSM]>", -1)
    return (F.when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .when(form == SUFFIX_FIRST, F.concat(parts[2], parts[3], parts[1]))
            .otherwise(output))
