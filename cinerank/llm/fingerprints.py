"""Winnowed document fingerprints, in built-in expressions only.

Every run of ``GRAM`` words is hashed.  From every ``WINDOW`` successive hashes
the smallest is selected, the rightmost one on ties, together with its position.
Two texts that share ``GRAM + WINDOW - 1`` words in a row therefore share a
selected hash, wherever the passage stands in either.  A word of more than
``PIECE`` characters, as in scripts without spaces, counts as one word per
character, so that it does not matter where a passage begins in it.

A selected hash and its position are one number, ``hash * 2**31 + (2**31 - 1 -
position)``, so that a plain minimum takes the smallest hash and then the
rightmost position.  Window minima are built by doubling: the minimum of 2, 4, 8
... successive values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinerank.llm.words import WORD

GRAM = 3
WINDOW = 4
PIECE = 16
_LAST = 2**31 - 1
_HASH = (2**32 - 1) << 31
_CHARACTER = WORD[:-1]
_UNIT = f"(?<!{_CHARACTER}){_CHARACTER}{{1,{PIECE}}}+(?!{_CHARACTER})|{_CHARACTER}"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _minima(values: Column, window: int) -> Column:
    """The minimum of each ``window`` successive values; of all of them where there are fewer."""
    width = 1
    while width < window:
        step = min(width, window - width)
        values = _let(
            values,
            lambda v: F.zip_with(v, F.slice(v, step + 1, F.size(v)), lambda a, b: F.least(a, b)),
        )
        width += step
    return _let(values, lambda v: F.slice(v, 1, F.greatest(F.size(v) - (window - 1), F.lit(1))))


def fingerprint(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The selected hashes of a text, with their positions, in text order (array of long).

    A text of fewer than ``gram`` words is one run.  A null text or one without
    words has none.  Equal texts have equal fingerprints.
    """

    def hashes(words: Column) -> Column:
        last = F.greatest(F.size(words) - gram, F.lit(0))
        runs = F.transform(
            F.sequence(F.lit(0), last),
            lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(gram)))
            .bitwiseAND(F.lit(_HASH))
            .bitwiseOR(_LAST - i),
        )
        return F.when(F.size(words) > 0, runs).otherwise(F.array().cast("array<long>"))

    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_UNIT), F.lit(0))
    return F.array_distinct(_minima(_let(words, hashes), window))


def positions(selected: Column) -> Column:
    """The word position of each selected hash."""
    return F.transform(selected, lambda x: _LAST - x.bitwiseAND(F.lit(_LAST)))


def as_text(selected: Column) -> Column:
    """The selected hashes as hexadecimal text, eight digits each; empty for an empty text."""
    return F.array_join(F.transform(selected, lambda x: F.substring(F.hex(F.shiftright(x, 31) + F.lit(1 << 32)), 2, 8)), "")


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes as a part of all distinct hashes of two fingerprints, 0 to 1; two empty ones are alike."""
    x, y = (F.transform(side, lambda v: F.shiftright(v, 31)) for side in (a, b))
    total = F.size(F.array_union(x, y))
    return F.when(total == 0, 1.0).otherwise(F.size(F.array_intersect(x, y)) / total)
