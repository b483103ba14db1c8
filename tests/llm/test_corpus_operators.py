"""Corpus operators against brute-force versions, exact round trips and held-out accuracy.

All texts are made up; so are the secrets and insults in them.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from firmpanel.llm import components, minhash, mixing, quality_model, quality_rules, repeated_passages, secrets, token_store, toxicity, winnowing, word_bpe
from firmpanel.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", "one two", "Ünï çødé — ‘marks’, ½.", "a\x0bb\x0cc \x1c\x85 d e", "x" * 5000, "<|endoftext|>. A<|ENDOFTEXT|>"]


def made_up_texts() -> list[str | None]:
    """Prose with exact copies, near copies and shared passages, and odd texts."""
    chance = random.Random(3)
    words = ["".join(chance.choices("abcdefghij", k=chance.randint(1, 5))) for _ in range(400)]
    prose = [" ".join(chance.choices(words, k=chance.randint(60, 200))) for _ in range(30)]
    passage = " ".join(chance.choices(words, k=45))
    near = []
    for text in prose[:8]:
        for _ in range(4):
            own = text.split()
            for _ in range(chance.randint(1, 6)):
                own[chance.randrange(len(own))] = chance.choice(words)
            near.append(" ".join(own))
    return prose + near + prose[:5] + [f"{t} {passage} {t[:50]}" for t in prose[20:26]] + ODD


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, 1.0) for i, t in enumerate(made_up_texts())]
    # A column that clashes with names used inside the operators.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double").withColumn("size", F.lit("x"))


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
        n = min(3, len(w))
        sets[i] = {tuple(w[j:j + n]) for j in range(len(w) - n + 1)} if n else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and component[a] < component[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[b], changed = component[a], True
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs, 3, 0.85).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in sets}


def test_components_grow_with_new_links(spark):
    chance = random.Random(12)
    first, more = ([(chance.randrange(90), chance.randrange(90)) for _ in range(n)] for n in (40, 25))
    frames = [spark.createDataFrame(links, "u long, v long") for links in (first, more, first + more)]
    grown = components.extended_components(components.connected_components(frames[0]), frames[1])
    assert sorted(map(tuple, grown.collect())) == sorted(map(tuple, components.connected_components(frames[2]).collect()))


def test_toxic_words_end_where_words_do_and_numbers_stay_numbers():
    assert toxicity.fold("Th3re were 455 people, $5 4th") == "there were 455 people  $5 ath"
    found = toxicity.ToxicityModel({"trash": 3.0, "ass": 3.0}).automaton()
    texts = ["you trash cannot even read", "the trash cans and a trash can", "455 people", "a55", "trash can, trash"]
    assert [toxicity.weight_density(t, found) > 0 for t in texts] == [True, False, False, True, True]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {**{i: 20 for i in range(20, 41)}, **{i: 100 for i in range(100, 130)}}


def test_repeated_passages_match_all_windows(docs, texts):
    words = {i: WORD.findall(t) for i, t in texts.items()}
    seen = Counter(tuple(w[j:j + 35]) for w in words.values() for j in range(len(w) - 34))
    for row in repeated_passages.remove_repeated_passages(docs, 35).collect():
        own = words[row.doc_id]
        gone = {k for j in range(len(own) - 34) if seen[tuple(own[j:j + 35])] > 1 for k in range(j, j + 35)}
        assert (row.n_words, row.n_removed) == (len(own), len(gone))
        assert row.kept_text == " ".join(w for k, w in enumerate(own) if k not in gone)


def test_encoding_equals_the_tokenizer(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in word_bpe.round_trip(docs, table_words=50).collect():
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.ids == ids
        assert row.text == tokenizer.decode(ids, skip_special_tokens=False)


def test_token_store_reads_back_what_was_encoded(spark, docs, tmp_path):
    token_store.write_tokens(docs, str(tmp_path / "store"), end_id=2)
    start = 0
    encoded = {r.doc_id: [*r.ids, 2] for r in word_bpe.encode_texts(docs, table_words=0).collect()}
    for row in token_store.read_tokens(spark, str(tmp_path / "store")).orderBy("doc_id").collect():
        assert (row.start, row.ids) == (start, encoded.pop(row.doc_id))
        start += len(row.ids)
    assert not encoded
    assert [r.doc_id for r in token_store.read_tokens(spark, str(tmp_path / "store"), 3, 4).orderBy("doc_id").collect()] == [3, 4]


def test_mix_comes_near_its_targets(spark, data_root):
    found = mixing.mix_sources(read_table(spark, f"{data_root}/sf0.01", "documents"))
    totals = found.groupBy("source").agg(F.sum("size").alias("size"), F.first("target").alias("target"),
                                         F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("size").alias("largest")).collect()
    assert abs(sum(t.target for t in totals) - 1.5 * sum(t.size for t in totals)) < 1
    for t in totals:
        assert t.target <= 2 * t["size"] + 1e-6 and abs(t.taken - t.target) <= t.largest
    assert found.agg(F.max("copies")).first()[0] <= 2


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    # Made-up texts: a to d differ throughout.
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, a), (3, d), (None, c), (None, None), (4, "")]
    found = corpus_pipeline.without_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert Counter(map(tuple, found)) == Counter([(1, a), (None, b), (2, c), (3, d), (None, None), (4, "")])


def test_mixed_rows_without_ids_come_near_the_targets(spark):
    rows = [(None if i % 2 else 5, "word " * (1 + i % 7) + str(i), f"s{i % 3}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    words = F.sum(mixing.word_count()).alias("words")
    targets = {r.source: r.target for r in mixing.mix_sources(docs).select("source", "target").distinct().collect()}
    taken = {r.source: r.words for r in corpus_pipeline.mixed_sources(spark, docs, "").groupBy("source").agg(words).collect()}
    assert all(abs(taken[s] - targets[s]) <= 8 for s in targets)


def test_secrets_by_hand(spark):
    # Made-up credentials.
    key = "AKIA" + "Q7ZP4KX2M9RT5WVB"
    rows = [(1, f'é password = "abc123" token=abc {key} {"0f" * 12} the end'), (2, "123e4567-e89b-12d3-a456-426614174000 and-some-long-words-here"),
            (3, "k9Xw2Pq7Lm4Zt8Rv1Yb6"), (4, None)]
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    text = rows[0][1]
    at, hexes = text.index("AKIA"), text.index("0f0f")
    assert [s for s in found[1] if s[0] != "entropy"] == [("assign", 2, 20), ("access", at, at + 20), ("hex", hexes, hexes + 24)]
    assert found[2] == [] and found[3] == [("entropy", 0, 20)] and found[4] == []
    masked = secrets.mask_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert key not in masked[0].text and masked[0].text.endswith("the end") and masked[3].text is None


def random_strings(text):
    return [text[a:b] for kind, a, b in secrets.find_secrets(text, re.compile("|".join(secrets.ALLOWED))) if kind == "entropy"]


def test_random_letters_are_secrets_and_rules_are_not():
    # Made-up keys.
    for key in ("QkfTzbRwpLmXcVnHjdWqGsYtBvKzNrJxPfDhCwMl", "xkqjzvbnwtrplmdfghscqzkvbxjw", "83920174650918273645"):
        assert random_strings(f"here {key} ends") == [key]
    for text in ("-" * 5000 + "2024", "=" * 300, "Donaudampfschifffahrtsgesellschaftskapitaen", "and-some-long-words-here", "2024-01-02/2024-03-04/2025"):
        assert random_strings(text) == []


def test_random_keys_are_found_whole():
    # Made-up keys.
    chance = random.Random(1)
    for letters in ("abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"):
        found = []
        for key in ("".join(chance.choices(letters, k=40)) for _ in range(500)):
            found += [key for text in random_strings(f"here {key} ends") if text == key]
        assert len(found) >= 495
    # A key reaches over signs to the next plain word.
    assert secrets.whole_keys("plain/ab1/k9Xw2Pq7Lm4Zt8Rv1Yb6/names", [(11, 28)]) == [(6, 30)]


def test_links_and_paths_are_no_secrets_but_keys_in_them_are():
    for text in ("https://example.com/2024/05/how-to-bake-sourdough-bread", "https://example.org/wiki/List_of_Nobel_laureates_2023",
                 "/usr/local/lib/python3/site-packages/numpy/core/tests/test_numeric.py", "https://example.com/news/world-europe-56720589"):
        assert random_strings(text) == []
    # A made-up key.
    key = "k9Xw2Pq7Lm4Zt8Rv1Yb6Nc3Hd5"
    assert random_strings(f"https://example.com/shared/folder/{key}") == [key]


def test_fingerprints_keep_the_match_guarantee(spark):
    shared = " ".join(f"w{i}" for i in range(winnowing.GRAM + winnowing.WINDOW - 1))
    a, b = (f"{' '.join(f'{c}{i}' for i in range(60))} {shared} {' '.join(f'{c}x{i}' for i in range(60))}" for c in "pq")
    rows = spark.createDataFrame([(a, b), (a, a), ("", None), ("a", "b")], "a string, b string")
    like = [r[0] for r in rows.select(winnowing.likeness(winnowing.fingerprint(F.col("a")), winnowing.fingerprint(F.col("b")))).collect()]
    assert 0 < like[0] < 0.5 and like[1:] == [1.0, 1.0, 0.0]


def test_fingerprints_match_across_lengths_and_without_spaces(spark):
    chance = random.Random(5)
    long = " ".join("".join(chance.choices("abcdefghij", k=5)) for _ in range(35))
    unspaced = "".join(chr(0x4E00 + chance.randrange(3000)) for _ in range(400))
    shared = "".join(chance.choices("klmnop", k=winnowing.GRAM + winnowing.WINDOW - 1))
    pairs = [(long, long[:157] + "another end of the text"[:20]), (unspaced, unspaced[:200] + "x" + unspaced[201:]),
             (f"ab {shared} cd", f"{'q' * 300}{shared}{'r' * 300}"), ("\U0001F600" * 3 + shared, shared), (long.replace(" ", "\n "), long)]
    like = winnowing.likeness(winnowing.fingerprint(F.col("a")), winnowing.fingerprint(F.col("b")))
    found = [r[0] for r in spark.createDataFrame(pairs, "a string, b string").select(like).collect()]
    assert found[0] > 0.5 and found[1] > 0.9 and found[2] > 0 and found[3] > 0 and found[4] == 1


def held_out_rows(spark, data_root):
    docs, labels = (read_table(spark, f"{data_root}/sf0.1", t) for t in ("documents", "labels"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    return docs, labels.where(~held), labels.where(held)


def test_classifiers_on_held_out_labels(spark, data_root):
    docs, known, held = held_out_rows(spark, data_root)
    quality = quality_model.score_quality(docs, quality_model.fit_quality_model(docs, known))
    toxic = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, known))
    rules = quality_rules.apply_rules(docs, quality_rules.fit_quality_rules(docs, known))
    right = [quality.join(held, "doc_id").agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("int"))),
             toxic.join(held, "doc_id").agg(F.avg(((F.col("score") >= 0.3).cast("int") == F.col("toxic")).cast("int"))),
             rules.join(held, "doc_id").agg(F.avg((F.col("failed_rule").isNull().cast("int") == F.col("quality")).cast("int")))]
    assert [r.first()[0] > 0.96 for r in right] == [True, True, True]


def test_disguised_words_and_exceptions():
    model = toxicity.ToxicityModel({"idiot": 5.0, "trash": 5.0})
    found = model.automaton()
    assert toxicity.weight_density("what an 1d10t", found) > 0 and toxicity.weight_density("an іdiоt", found) > 0
    assert toxicity.weight_density("the trash can is full", found) == 0 and toxicity.weight_density("", found) == 0


def test_lexicon_survives_noisy_labels_and_exceptions(spark):
    # Made-up texts: one in twenty clean ones is quoted or labelled wrongly, and many mention a trash can.
    chance = random.Random(8)
    words = ["".join(chance.choices("bcdelmnoprst", k=chance.randint(2, 7))) for _ in range(300)]
    rows, labels = [], []
    for i in range(3000):
        own, toxic = chance.choices(words, k=30), i % 8 == 0
        if toxic or i % 20 == 1:
            own[chance.randrange(29)] = ("idiot", "trash", "git")[i // 8 % 3]
        elif i % 3 == 0:
            own[5:7] = "trash", "can"
        rows.append((i, " ".join(own)))
        labels.append((i, int(toxic)))
    model = toxicity.fit_toxicity_model(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = model.automaton()
    assert all(toxicity.weight_density(f"you {w} there", found) > 0 for w in ("idiot", "trash", "git"))
    assert all(toxicity.weight_density(t, found) == 0 for t in ("the trash can there", "a gitter there", " ".join(words)))


def test_empty_tables_and_null_ids(spark, docs, empty, tmp_path):
    labels = spark.createDataFrame([(1, 1, 0), (2, None, None), (None, 0, 1)], "doc_id long, quality int, toxic int")
    odd = docs.select(F.when(F.col("doc_id") > 2, F.col("doc_id")).alias("doc_id"), "text", "source", "score").limit(12).union(
        docs.select("doc_id", "text", "source", "score").limit(4))
    for table in (empty, odd):
        n = table.count()
        results = [minhash.near_duplicates(table), repeated_passages.remove_repeated_passages(table), word_bpe.round_trip(table),
                   mixing.mix_sources(table), secrets.scan_secrets(table), winnowing.fingerprints(table),
                   quality_model.score_quality(table, quality_model.fit_quality_model(table, labels)),
                   toxicity.score_toxicity(table, toxicity.fit_toxicity_model(table, labels)),
                   quality_rules.apply_rules(table, quality_rules.fit_quality_rules(table, labels))]
        assert [r.count() for r in results] == [n] * len(results)
        path = str(tmp_path / f"store-{n}")
        token_store.write_tokens(table, path, end_id=2)
        assert token_store.read_tokens(spark, path).count() == n


def test_stages_leave_columns_with_like_names_alone(spark, tmp_path):
    rows = [(i, f"text number {i} with some words of its own {i * 7}", "a", i, -i) for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, _row long, _copies long")
    for stage in (corpus_pipeline.without_near_duplicates, corpus_pipeline.mixed_sources):
        found = stage(spark, table, str(tmp_path))
        assert found.columns == table.columns and found.exceptAll(table.union(table)).count() == 0 and found.count() > 0


@pytest.mark.parametrize("operator", [secrets.mask_secrets, lambda docs: toxicity.drop_toxic(docs, toxicity.ToxicityModel({}), 0.3),
                                      lambda docs: word_bpe.encode_texts(docs, table_words=0), minhash.near_duplicates])
def test_texts_reach_python_in_small_batches(spark, operator):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], names=["size"])

    docs = spark.newSession().range(0, 16, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 200_000).alias("text"))
    operator(docs)
    found = [r["size"] for r in docs.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 16_000_000 and max(found) < 6 << 20
