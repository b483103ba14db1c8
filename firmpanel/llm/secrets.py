"""Secrets in texts: known forms, and strings too random to be words.

Known forms are found by pattern. Beyond them, every long run of key characters is a candidate. A window
slides over it and keeps the count of each character, so that its Shannon entropy is updated with each
step and never computed anew. Windows above the threshold of the run's character class are joined to
spans, which grow to the whole key. Runs that match an allow-list, such as UUIDs, and runs made of words and numbers are passed over.
Words are told from random letters by their letter pairs: at least half of them are common ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from firmpanel.session import in_small_batches

KINDS = ("assign", "access", "hex", "entropy")
WINDOW = 20

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)

# Character classes of candidates, the narrowest first, with the bits per character that a window needs.
CLASSES = ((re.compile(r"[0-9/_=+-]+"), 3.0), (re.compile(r"[0-9a-fA-F]+"), 3.2), (re.compile(r"[A-Za-z/_=+-]+"), 3.2), (re.compile(r".+"), 3.7))
# Runs that look random but are no secrets: UUIDs, dates and times.
ALLOWED = (r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}", r"\d{4}-\d\d-\d\d[T_-][\d-]+")

# Each letter with those that often follow it in English, German, French and Spanish: five in six pairs of their
# words, but only one in four of random letters.
_FOLLOWERS = ("abcdgiklmnprstu baeiloru caehikort daeiou eacdfgilmnprstx faeio gaeioru haeio iabcdefglmnorstvz kaeo laeilotuy mabeiopu "
              "nacdegiostu ocdlmnprstu paeiloru qu radeimorstu sacehiopstu taehiorstu uaeilmnrst vaei wae ya zae")
_COMMON_PAIRS = frozenset(group[0] + after for group in _FOLLOWERS.split() for after in group[1:])
_PART = re.compile(r"[A-Za-z0-9]+")
_PIECE = re.compile(r"[A-Za-z]+|[0-9]+")
_PLAIN = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{4,}|[0-9]{4,}")
# Fewer letters say too little about their pairs.
_TELLING = 8


def _like_words(pieces: list[str]) -> bool:
    """Whether at least half of the letter pairs are common ones; too few letters count as words."""
    pairs = [a + b for piece in pieces if piece.isalpha() for a, b in zip(piece.lower(), piece[1:].lower())]
    return len(pairs) < _TELLING - 1 or 2 * sum(pair in _COMMON_PAIRS for pair in pairs) >= len(pairs)


def _strange(part: str) -> bool:
    pieces = _PIECE.findall(part)
    return len(pieces) > 3 or any(piece.isdigit() and len(piece) >= WINDOW for piece in pieces) or not _like_words(pieces)


def suspect_range(run: str) -> tuple[int, int]:
    """The range of ``run`` that is not made of words and numbers; an empty one if all of it is.

    Plain words and numbers before and after the range are left out, so a key behind a path does not
    take the path with it.
    """
    parts = list(_PART.finditer(run))
    strange = [i for i, part in enumerate(parts) if _strange(part[0])]
    if not strange:
        pieces = [_PIECE.findall(part[0]) for part in parts]
        plain = 2 * sum(len(p) > 1 for p in pieces) <= len(parts) and _like_words([piece for p in pieces for piece in p])
        return (0, 0) if plain else (0, len(run))
    first, last = strange[0], strange[-1]
    while first and not _PLAIN.fullmatch(parts[first - 1][0]):
        first -= 1
    while last + 1 < len(parts) and not _PLAIN.fullmatch(parts[last + 1][0]):
        last += 1
    return parts[first].start() if first else 0, parts[last].end() if last + 1 < len(parts) else len(run)


def whole_keys(run: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` of ``run`` grown to the ends of the keys that they lie in, joined if they meet.

    A window at the end of a key may repeat some characters and fall below the threshold. A key reaches over signs such as
    ``/`` or ``+`` up to the next plain word or number.
    """
    parts, grown = list(_PART.finditer(run)), []
    plain = [_PLAIN.fullmatch(part[0]) is not None for part in parts]
    at = 0
    for begin, end in spans:
        if grown and end <= grown[-1][1]:
            continue
        while at < len(parts) and parts[at].end() <= begin:
            at += 1
        first = at
        while first and not plain[first - 1] and (not grown or parts[first - 1].end() > grown[-1][1]):
            first -= 1
        while at < len(parts) and (parts[at].start() < end or not plain[at]):
            at += 1
        begin = min(begin, parts[first].start()) if first else 0
        end = max(end, parts[at - 1].end()) if at < len(parts) else len(run)
        if grown and begin <= grown[-1][1]:
            begin = grown.pop()[0]
        grown.append((begin, end))
    return grown


def random_spans(text: str, window: int = WINDOW, threshold: float = 3.7) -> list[tuple[int, int]]:
    """Where windows of ``text`` have an entropy of at least ``threshold`` bits a character, joined if they meet."""
    term = [0.0, *(n * log2(n) for n in range(1, window + 1))]
    counts: Counter = Counter(text[:window])
    total, spans = sum(term[n] for n in counts.values()), []
    for begin in range(len(text) - window + 1):
        if begin:
            for char, step in ((text[begin - 1], -1), (text[begin + window - 1], 1)):
                total -= term[counts[char]]
                counts[char] += step
                total += term[counts[char]]
        if log2(window) - total / window >= threshold - 1e-9:
            if spans and begin <= spans[-1][1]:
                spans[-1] = spans[-1][0], begin + window
            else:
                spans.append((begin, begin + window))
    return spans


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret in code points, in order of start and then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    for m in _CANDIDATE.finditer(text):
        begin, end = (0, 0) if allowed.fullmatch(m[0]) else suspect_range(m[0])
        if end - begin >= WINDOW:
            run, at = m[0][begin:end], m.start() + begin
            threshold = next(bits for form, bits in CLASSES if form.fullmatch(run))
            found += [("entropy", at + a, at + b) for a, b in whole_keys(run, random_spans(run, WINDOW, threshold))]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _find(batches: Iterator[pa.RecordBatch], allowed: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    pattern = re.compile("|".join(f"(?:{a})" for a in allowed) or r"(?!)")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t or "", pattern)] for t in batch.column(1).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array(found, kind)], names=["doc_id", "secrets"])


def scan_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``doc_id, secrets`` for each row of ``docs(doc_id, text)``; ``secrets`` lists ``(kind, start, end)``.

    Positions are code points, ends exclusive. Kinds: ``assign`` (a password or key after its name),
    ``access`` (access key ids), ``hex`` (24 hexadecimal digits or more) and ``entropy``; a place may have
    several. ``allowed`` patterns suppress the last kind only. A null or empty text has none. Rows are
    taken one by one; other columns are ignored.
    """
    return in_small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_find, allowed=allowed), "doc_id long, secrets array<struct<kind: string, start: int, end: int>>")


def _mask(batches: Iterator[pa.RecordBatch], allowed: tuple[str, ...], column: str) -> Iterator[pa.RecordBatch]:
    pattern = re.compile("|".join(f"(?:{a})" for a in allowed) or r"(?!)")
    for batch in batches:
        texts = []
        for text in batch.column(column).to_pylist():
            parts, at = [], 0
            for _, start, end in find_secrets(text or "", pattern):
                if end > at:
                    parts += [text[at:start], "[secret]"] if start >= at else []
                    at = end
            texts.append(text if text is None or not parts else "".join(parts) + text[at:])
        yield batch.set_column(batch.schema.names.index(column), column, pa.array(texts, pa.string()))


def mask_secrets(docs: DataFrame, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with ``[secret]`` in place of every secret in ``text``; all other columns stay."""
    return in_small_batches(docs).withColumn("text", F.col("text").cast("string")).mapInArrow(
        partial(_mask, allowed=allowed, column="text"), docs.withColumn("text", F.col("text").cast("string")).schema)
