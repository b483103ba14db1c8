"""Fingerprints and the order of rows against plain Python versions. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from firmpanel.llm import winnowing
from firmpanel.llm.succession import Succession


def prints(text: str | None) -> list[int]:
    text = re.sub(r"[\x20\x09-\x0D]+", " ", text or "").strip(" ")
    grams = [text[i:i + winnowing.GRAM] for i in range(len(text) - winnowing.GRAM + 1)] or [text][:len(text)]
    hashes = [(xxhash.xxh64_intdigest(g.encode(), 42) << 24) % (1 << 64) | ((1 << 24) - 1 - i) for i, g in enumerate(grams)]
    hashes = [h - (1 << 64) if h >> 63 else h for h in hashes]
    return list(dict.fromkeys(min(hashes[i:i + winnowing.WINDOW]) for i in range(len(hashes) - winnowing.WINDOW + 1)))


def texts() -> list[str | None]:
    chance = random.Random(7)
    made = ["".join(chance.choices("abcde  \n\té漢\U0001F600", k=chance.randint(15, 300))) for _ in range(80)]
    return [None, "", " \n", *made, "x" * 400]


def test_fingerprints_hold_the_least_hash_of_each_window(spark):
    rows = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    found = {r.doc_id: r.p for r in rows.select("doc_id", winnowing.fingerprint(F.col("text")).alias("p")).collect()}
    for i, text in enumerate(texts()):
        # Texts with fewer hashes than a window has no more than a promise of some.
        if len(re.sub(r"\s+", " ", text or "").strip()) >= winnowing.REACH or not (text or "").strip():
            assert found[i] == prints(text)
        else:
            assert found[i]
    placed = winnowing.fingerprints(rows).where("doc_id = 5").first().marks
    assert [m.position for m in placed] == [(1 << 24) - 1 - (p & ((1 << 24) - 1)) for p in prints(texts()[5])]


def test_fingerprints_after_an_edit_equal_new_ones(spark):
    chance, rows = random.Random(8), []
    for text in texts():
        text = re.sub(r"[\x20\x09-\x0D]+", " ", text or "").strip()
        for kept in (0, len(text), chance.randint(0, len(text))):
            rows.append((text, kept, (text[:kept] + "".join(chance.choices("abcde", k=chance.choice([0, 1, 40]))))))
    table = spark.createDataFrame(rows, "text string, kept int, edited string").withColumn("edited", winnowing.single_spaced(F.col("edited")))
    table = table.withColumn("kept", F.least("kept", F.length("edited")))
    again = winnowing.fingerprint_after_edit(winnowing.minima(F.col("text")), F.col("kept"), F.col("edited"))
    assert table.where(again != winnowing.fingerprint(F.col("edited"))).count() == 0


@pytest.mark.parametrize("ids", [[], [4], [4, 4, 4], [None, None], [*range(100, 40, -1), 50, 50, None, None, *([77] * 9)]])
def test_each_row_sees_the_one_after_it(spark, ids):
    table = spark.createDataFrame([(i, str(i), "x") for i in ids], "id long, name string, place string").repartition(3)
    order = Succession(table, "id")
    rows = order.rows.withColumn("next", order.following("name")).withColumn("after", order.following("next"))
    found = sorted(((r.id, r.next, r.after) for r in Succession.finished(rows).collect()), key=repr)
    known = sorted(i for i in ids if i is not None)
    assert [r[0] for r in found] == sorted(ids, key=lambda i: repr((i,)))
    assert all(r[1] is None for r in found if r[0] is None)
    # Of rows that repeat an id, the last has the next id after it and the others their own.
    assert sorted((r[0], r[1]) for r in found if r[0] is not None) == sorted((i, str(known[(n + 1) % len(known)])) for n, i in enumerate(known))
