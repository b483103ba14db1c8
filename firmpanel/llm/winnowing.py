"""Document fingerprints by winnowing, in Spark's own functions.

Every run of ``GRAM`` characters gets a hash, whatever the text's length or script; white space counts as one space.
Of each ``WINDOW`` consecutive hashes the smallest is chosen, the rightmost at ties, with its position. Any run
of ``GRAM + WINDOW - 1`` characters that two texts share therefore leaves a common hash in both fingerprints.

A chosen hash and its position share one 64-bit number: 40 bits of hash above 24 bits that count down with the position,
so that the plain minimum prefers the right one. The window is a power of two: its minima are then built by doubling,
with each value used once per round. The choice in a window depends on its characters alone, so the minima of a text
whose beginning is known from another one need not be worked out again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

GRAM = 8
WINDOW = 8
# Characters that a window spans.
REACH = GRAM + WINDOW - 1
_PLACES = (1 << 24) - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _doubled(values: Column, length: int) -> Column:
    """The least of each run of ``length`` neighbours, a power of two; all values if there are fewer."""
    def once(values: Column, span: int) -> Column:
        pairs = F.zip_with(F.slice(values, 1, F.size(values) - span), F.slice(values, span + 1, F.size(values)), lambda a, b: F.least(a, b))
        return F.when(F.size(values) > span, pairs).otherwise(values)

    for span in (1 << i for i in range(length.bit_length() - 1)):
        values = let(values, lambda v: once(v, span))
    return values


def single_spaced(text: Column) -> Column:
    """The text with one space for each stretch of white space and none at its ends; empty for a null."""
    return F.trim(F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "))


def minima(text: Column, start: Column | int = 0) -> Column:
    """The chosen hash of every window of a single-spaced text with its position, as an array of longs.

    ``start`` is the position of the first character. An empty text has none; one with fewer than ``GRAM`` characters is
    hashed as a whole, and one with fewer than ``WINDOW`` hashes has one or several of them.
    """
    grams = let(text, lambda t: F.when(F.length(t) >= GRAM, F.regexp_extract_all(t, F.lit(f"(?s)(?=(.{{{GRAM}}})).")))
                .when(t == "", F.array().cast("array<string>")).otherwise(F.array(t)))
    first = F.lit(_PLACES) - (F.lit(start) if isinstance(start, int) else start)
    placed = F.transform(grams, lambda gram, i: F.shiftleft(F.xxhash64(gram), 24).bitwiseOR((first - i).bitwiseAND(F.lit(_PLACES)).cast("long")))
    return _doubled(placed, WINDOW)


def fingerprint(text: Column) -> Column:
    """The chosen hashes of a text with their positions, as an array of longs in text order; empty for a null or blank text.

    Equal texts have equal fingerprints. Positions count characters of the single-spaced text from 0; beyond 16 million
    they start again.
    """
    return F.array_distinct(minima(single_spaced(text)))


def fingerprint_after_edit(before: Column, kept: Column, edited: Column) -> Column:
    """The fingerprint of ``edited``, whose first ``kept`` characters are those of a text with the minima ``before``.

    Both texts are single-spaced. Only windows that reach beyond these characters are worked out.
    """
    known = F.greatest(kept - (REACH - 1), F.lit(0))
    rest = minima(F.when(known > 0, F.substring(edited, known + 1, F.length(edited))).otherwise(edited), known)
    # A rest shorter than a window is not cut into windows of its own: it has none that the known ones lack.
    return F.array_distinct(F.concat(F.slice(before, F.lit(1), known), F.when((known == 0) | (F.length(edited) - known >= REACH), rest).otherwise(
        F.array().cast("array<long>"))))


def marks(prints: Column) -> Column:
    """The fingerprint as an array of ``(hash, position)``."""
    return F.transform(prints, lambda p: F.struct(F.shiftright(p, 24).alias("hash"),
                                                  (F.lit(_PLACES) - p.bitwiseAND(F.lit(_PLACES))).alias("position")))


def distinct_hashes(prints: Column) -> Column:
    """The hashes of a fingerprint without positions, each once."""
    return F.array_distinct(F.transform(prints, lambda p: F.shiftright(p, 24)))


def share_in_common(a: Column, b: Column) -> Column:
    """The share that two arrays of distinct hashes have in common, 0 to 1; two empty ones are alike."""
    both = F.size(F.array_intersect(a, b))
    return let(both, lambda n: F.when(F.size(a) + F.size(b) == 0, F.lit(1.0)).otherwise(n / F.greatest(F.size(a) + F.size(b) - n, F.lit(1))))


def likeness(a: Column, b: Column) -> Column:
    """The share of distinct hashes that two fingerprints have in common, 0 to 1; two empty ones are alike."""
    return let(F.struct(distinct_hashes(a).alias("a"), distinct_hashes(b).alias("b")), lambda x: share_in_common(x["a"], x["b"]))


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, marks`` for each row of ``docs(doc_id, text)``; see ``fingerprint`` for odd texts.

    Rows are taken one by one, so repeated or null ids do no harm. Other columns are ignored.
    """
    return docs.select("doc_id", marks(fingerprint(F.col("text"))).alias("marks"))
