"""Counts over whole texts that tell prose from junk."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from firmpanel.llm.word_arrays import WHITE_SPACE, blocks, run_hashes

REPEAT_WINDOW = 5

_CLASSES = {
    "n_chars": lambda b: (b & 0xC0) != 0x80,
    "word_chars": lambda b: ((b & 0xC0) != 0x80) & ~WHITE_SPACE,
    "n_symbols": lambda b: np.isin(b, np.frombuffer(b"#*$%&|<>", np.uint8)),
    "n_bars": lambda b: b == ord("|"),
    "n_upper": lambda b: (b >= 65) & (b <= 90),
    "n_lower": lambda b: (b >= 97) & (b <= 122),
    "n_digits": lambda b: (b >= 48) & (b <= 57),
    "n_stops": lambda b: np.isin(b, np.frombuffer(b".,;:!?", np.uint8)),
    "n_exclaims": lambda b: b == ord("!"),
    "n_newlines": lambda b: b == 10,
}
_MEMBERS = np.stack([f(np.arange(256)) for f in _CLASSES.values()], axis=1).astype(np.int64)
COUNTS = [*_CLASSES, "n_words", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_twins", "n_short_words"]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for block in blocks(batch.column(1)):
            hashes, sizes = block.word_hashes(), block.ends - block.starts
            twins = np.r_[False, hashes[1:] == hashes[:-1]]
            for i, (a, b) in enumerate(zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist())):
                text = block.data[block.offsets[i]:block.offsets[i + 1]]
                lines = [x for x in text.tobytes().split(b"\n") if x.strip()]
                repeated = 0
                if b - a >= REPEAT_WINDOW:
                    own = run_hashes(hashes[a:b], np.arange(b - a - REPEAT_WINDOW + 1), REPEAT_WINDOW)
                    _, place, count = np.unique(own, return_inverse=True, return_counts=True)
                    steps = np.zeros(b - a + 1, np.int64)
                    again = np.flatnonzero(count[place] > 1)
                    steps[again] += 1
                    steps[again + REPEAT_WINDOW] -= 1
                    repeated = int(np.count_nonzero(np.cumsum(steps)))
                rows.append([*(np.bincount(text, minlength=256) @ _MEMBERS).tolist(), b - a, len(lines) - len(set(lines)), repeated,
                             len(np.unique(hashes[a:b])), int(twins[a + 1:b].sum()), int((sizes[a:b] <= 3).sum())])
        table = np.array(rows, np.int64).reshape(-1, len(COUNTS))
        yield pa.record_batch([batch.column(0), *(pa.array(c) for c in table.T.copy())], names=["doc_id", *COUNTS])


def text_statistics(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``doc_id`` and the counts in ``COUNTS`` for each row of ``docs(doc_id, text)``.

    Words are runs of characters other than ASCII white space. ``word_chars`` counts characters in words,
    ``n_dup_lines`` lines with a word that equal an earlier line, ``n_repeat_words`` words covered by a
    5-word window found twice or more in the text, ``n_twins`` words equal to the one before. A null text
    counts as empty, with zeros throughout. Other columns are ignored.
    """
    schema = ", ".join(f"{c} long" for c in ["doc_id", *COUNTS])
    return docs.select(F.col(id_column).cast("long"), F.col("text").cast("string")).mapInArrow(_measure, schema)


def features() -> dict[str, Column]:
    """Ratios of the counts that do not depend on a text's length, and the length itself."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    shares = {
        "symbol_share": F.col("n_symbols") / chars, "bar_share": F.col("n_bars") / chars, "upper_share": F.col("n_upper") / chars,
        "letter_share": (F.col("n_upper") + F.col("n_lower")) / chars, "digit_share": F.col("n_digits") / chars,
        "stop_share": F.col("n_stops") / words, "exclaim_share": F.col("n_exclaims") / words, "dup_lines": F.col("n_dup_lines") / words,
        "line_words": words / (F.col("n_newlines") + 1), "repeat_share": F.col("n_repeat_words") / words,
        "distinct_share": F.col("n_distinct_words") / words, "twin_share": F.col("n_twins") / words,
        "short_share": F.col("n_short_words") / words, "word_length": F.col("word_chars") / words}
    return {**{k: v.cast("double") for k, v in shares.items()}, "words": F.col("n_words").cast("double")}
