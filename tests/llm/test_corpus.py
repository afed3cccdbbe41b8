"""Corpus operators on small rows made up for the tests, odd ones included."""

import hashlib
import os
import random
import re
import weakref

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from eventlens.llm import decontaminate, exact_duplicates, licenses, main_text, near_duplicates, packing, pseudonyms, secrets, token_shards, toxicity
from pyspark.sql import functions as F

TOKENIZER = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
# Extra columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, row long, id string, n long, toxic string"


def table(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, f"{source}{(i or 0) % 2}", 7, "x", None, "y") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def words():
    pick = random.Random(5)
    return lambda n: [pick.choice("bcdfgh") + pick.choice("aeiou") + pick.choice("klmnp") + str(pick.randrange(40)) for _ in range(n)]


def test_quoted_items_by_brute_force(spark, words):
    quoted, short = words(14), ["Zwölf", "Wörter"]
    texts = [" ".join(words(30) + quoted[:n] + words(9)) for n in (9, 10, 14)] + ["x ZWÖLF, zwölf--wörter! y", None, "", "..."]
    texts[3] = "x zwölf--wörter! y Zwölf wörter"
    items = spark.createDataFrame([(1, " ".join(quoted)), (2, " ".join(short)), (3, None), (None, "x"), (4, "")], "item_id long, text string")
    found = {r.rest.doc_id: r for r in decontaminate.find_items(table(spark, enumerate(texts)), items, block_words=2).collect()}
    assert [sum(h.end_word - h.first_word for h in found[i].hits) for i in range(7)] == [0, 10, 14, 4, 0, 0, 0]
    assert [found[i]["items"] for i in range(4)] == [[], ["1"], ["1"], ["2"]]
    hit = found[3].hits[0]
    assert texts[3][hit.start : hit.end] == "zwölf--wörter"
    clean = decontaminate.drop_contaminated(table(spark, enumerate(texts)), items)
    assert clean.columns == SCHEMA.replace(",", "").split()[::2] and {r.doc_id for r in clean.collect()} == {0, 4, 5, 6}


def test_shards_round_trip(spark, tmp_path):
    texts = [(3, "Hello, wörld's  end"), (1, ""), (None, "no id"), (2, None), (3, "again <|endoftext|> x"), (9, "word " * 3000)]
    path = str(tmp_path / "shards")
    token_shards.write_shards(table(spark, texts), TOKENIZER, path)
    rows = sorted(token_shards.read_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 3, 9]
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(TOKENIZER)
    at = 0
    for row, text in zip(rows, ["no id", "", "", texts[0][1], texts[4][1], texts[5][1]], strict=True):
        ids = np.frombuffer(row["ids"], "<u2").tolist()
        assert ids == [*whole.encode(text, add_special_tokens=False).ids, 1] and row.start == at
        at += len(ids)


def test_words_are_encoded_as_in_whole_texts():
    from tokenizers import Tokenizer

    pick = random.Random(2)
    letters = [*"abXs'treldvm .,!-_\n\t\xa0019²ªßéÉÿ×ñΣςİı<|>\u0301中👍\x00\xad", "<|endoftext|>", "<|startoftext|>", "'s", "'RE"]
    texts = ["", " ", *("".join(pick.choices(letters, k=pick.randrange(40))) for _ in range(3000))]  # random characters made up for the test
    whole = Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, "<u2").tolist() for x in token_shards.WordTokenizer(TOKENIZER).encode(texts)] == [x.ids for x in whole]


def test_a_slice_of_a_column_is_encoded_like_a_list():
    words, texts = token_shards.WordTokenizer(TOKENIZER), ["left out", "one two", "", "two\none", "left out"]
    assert words.encode(pa.array(texts).slice(1, 3)) == words.encode(texts[1:4])


def test_each_part_of_words_is_merged_once():
    words, merged = token_shards.WordTokenizer(TOKENIZER), []
    merge = words.merge
    words.merge = lambda part: merged.append(part) or merge(part)
    words.encode(["Harbour, harbour. (harbour) harbour's", "HARBOUR, harbour-harbour"])
    assert sorted(merged) == sorted(["harbour", ",", ".", "(", ")", "'s", "-"])


def test_boundaries_select_like_a_plain_list():
    pick = np.random.default_rng(1)
    for n, most in ((1, 1), (200, 3), (1000, 5000)):
        ends = np.cumsum(pick.integers(1, most + 1, n))
        read = token_shards.Boundaries(n, *token_shards.encode_boundaries(ends))
        assert read.all().tolist() == ends.tolist() == [read.end(i) for i in range(n)]


def test_copies(spark):
    long = "".join(chr(97 + x) for x in np.random.default_rng(3).integers(0, 26, 30_000))
    texts = [(5, "a b"), (4, "ab"), (4, "ab"), (7, " a\tb "), (1, long), (2, long[:-1] + "?"), (3, long[:9000] + "\n" + long[9000:]), (8, None), (9, "  "), (6, "")]
    rows = exact_duplicates.find_copies(table(spark, texts)).collect()
    groups = {}
    for i, text in texts:
        groups.setdefault(re.sub("[ \t-\r]", "", text or ""), []).append((-len(text or ""), i))
    for r in rows:
        plain = next(k for k in groups if hashlib.sha256(k.encode()).hexdigest() == r.text_sha256)
        assert r.keep_id == min(groups[plain])[1] and r.group_size == len(groups[plain])
    assert sum(r.kept for r in rows) == len(groups)
    assert b"".join(exact_duplicates.chunks(long.encode())) == long.encode()
    kept = exact_duplicates.drop_copies(table(spark, texts))
    assert kept.count() == len(groups) and kept.columns == table(spark, []).columns


def test_copies_when_chunks_share_identifiers(spark):
    """With identifiers of one byte most of the 400 chunks share theirs with another."""
    made = np.random.default_rng(8)
    long = ["".join(chr(97 + x) for x in made.integers(0, 26, 9000)) for _ in range(40)]
    texts = [*enumerate(long + [f"t{i}" for i in range(300)] + long[:20])]
    found = exact_duplicates.find_copies(table(spark, texts), id_bytes=1).collect()
    assert {r.id: (r.keep_id, r.group_size) for r in found} == {i: (i % 340, 2 if i % 340 < 20 else 1) for i, _ in texts}
    cut = exact_duplicates.cut_texts(table(spark, texts), "doc_id", "doc_id", "text")
    chunks = {c for _, text in texts for c in exact_duplicates.chunks(text.encode())}
    assert {bytes(r.sha256) for r in exact_duplicates.distinct_chunks(cut).collect()} == {hashlib.sha256(c).digest() for c in chunks}


def test_large_group_of_copies(spark):
    rows = exact_duplicates.find_copies(table(spark, [(i, "same text" if i % 3 else f"text {i}") for i in range(3000)])).collect()
    assert {(r.keep_id, r.group_size) for r in rows if r.id % 3} == {(1, 2000)} and sum(r.kept for r in rows) == 1001


@pytest.mark.parametrize("block_chars", [near_duplicates.BLOCK_CHARS, 20_000])
def test_near_duplicates_by_brute_force(spark, words, monkeypatch, block_chars):
    monkeypatch.setattr(near_duplicates, "BLOCK_CHARS", block_chars)
    pick, texts, shared = random.Random(2), [], words(150)
    for _ in range(60):  # about as alike as the limit, so most are unlike any one centre
        texts.append(" ".join(w if pick.random() > 0.03 else words(1)[0] for w in shared))
    for _ in range(12):
        text = words(pick.choice((5, 40, 300)))
        for _ in range(8):  # each a changed copy of the one before, so chains form
            text = [w if pick.random() > 0.02 else words(1)[0] for w in text]
            texts.append(" ".join(text))
    texts += [None, "", " ", "one two", "ONE  two", "one"]
    sets = [set(near_duplicates.shingles(t, 4).tolist()) for t in texts]
    linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 5 * len(a & b) >= 4 * len(a | b)]
    root = list(range(len(texts)))
    for _ in texts:
        for i, j in linked:
            root[i] = root[j] = min(root[i], root[j])
    found = near_duplicates.find_groups(table(spark, enumerate(texts)), size=4).collect()
    assert {r.id: r.component_id for r in found} == dict(enumerate(root))
    assert sum(r.first for r in found) == len(set(root))


def test_other_steps_free_the_tokenizer():
    class Rows:
        def mapInArrow(self, function, schema):
            return list(function(iter([])))

    words = token_shards.tokenizer_at(TOKENIZER)
    assert token_shards.tokenizer_at(TOKENIZER) is words
    left = weakref.ref(words)
    del words
    assert near_duplicates.signatures(Rows(), 4) == []
    assert left() is None


def test_toxicity_finds_stems_it_was_not_shown(spark, words):
    pick, rows = random.Random(4), []
    for i in range(600):
        text = words(40)
        if i % 3 == 0:
            text[pick.randrange(40)] = "vrogg" + pick.choice("aeiou") + words(1)[0][:2]  # a made-up insult with changing endings
        rows.append((" ".join(text), int(i % 3 == 0), i % 2))
    model = toxicity.ToxicityModel(spark.createDataFrame(rows, "text string, toxic int, fold int"), 1)
    docs = table(spark, [(1, " ".join(words(60)) + " vroggyx"), (2, " ".join(words(60))), (3, None), (4, "")])
    scores = {r.doc.doc_id: r.score for r in model.score(docs, ["doc_id"]).collect()}
    assert scores[1] > 0.5 > scores[2] and len(scores) == 4 and all(0 <= s <= 1 for s in scores.values())


def test_toxicity_model_keeps_every_sequence(spark, words):
    rows = [(" ".join(words(400)), i % 2, 0) for i in range(20)]
    model = toxicity.fit_weights(toxicity.count_sequences(spark.createDataFrame(rows, "text string, toxic int, fold int")))
    used = sorted({w for text, _, _ in rows for w in toxicity.words_of(text)})
    packed, _ = toxicity.sequences(used)
    assert sorted(r.key for r in model.collect()) == sorted({*packed.tolist(), *(packed >> 8 | toxicity.CONTEXT).tolist()})


def test_packing_keeps_every_token_and_separates_sources(spark, words):
    texts = [(i, " ".join(words(n))) for i, n in enumerate((3, 900, 20, 20, 50, 70, 1))] + [(98, None), (None, "x")]
    docs = table(spark, texts)
    rows = packing.pack(docs, TOKENIZER, tokens=256).collect()
    held = {r.id: r.n for r in packing.measured(docs, TOKENIZER, "doc_id", "text", "source").collect()}
    assert {i: sum(r.n_tokens for r in rows if r.id == i) for i in held} == held
    for sequence in {r.sequence for r in rows}:
        inside = sorted((r["at"], r.n_tokens, r.id) for r in rows if r.sequence == sequence)
        assert all(a + n == b for (a, n, _), (b, _, _) in zip(inside, inside[1:])) and inside[-1][0] + inside[-1][1] <= 256
        assert len({(i or 0) % 2 for _, _, i in inside}) == len(inside)


def test_secrets(spark):
    # Credentials made up for the test.
    texts = ["Secret = 'abc.123' token:x", "é👍 AKIA" + "Q" * 16 + " " + "0f" * 12, None, "", "password=abc12"]
    rows = {r.id: r for r in secrets.find_secrets(table(spark, [*enumerate(texts), (9, texts[0])])).collect()}
    spans = [[(secrets.KINDS[s.kind][0], texts[i][s.start : s.end]) for s in rows[i].spans] for i in (0, 1, 4)]
    assert spans == [[("assign", "Secret = 'abc.123")], [("access", texts[1][3:23]), ("hex", "0f" * 12)], []]
    assert rows[0].n_live == 0 and rows[1].n_live == 2 and rows[2].spans == rows[3].spans == []


def test_pseudonyms(spark):
    # Personal data made up for the test.
    texts = ["card 4111 1111 1111 1111.", "on 2021-02-28, 31/12/1999", "a.b@c.example and 10.0.0.1", "+1 (555) 555-0100", "1234567812345678 2021-02-30", None]
    rows = [r[0] for r in table(spark, enumerate([*texts, texts[0]])).select(pseudonyms.pseudonymised(F.col("text"), "k")["text"]).collect()]
    assert rows[0] == rows[6] != texts[0] and re.fullmatch(r"card \d{4} \d{4} \d{4} \d{4}\.", rows[0]) and rows[4:6] == texts[4:6]
    assert re.fullmatch(r"on (19|20)\d\d-\d\d-\d\d, \d\d/\d\d/(19|20)\d\d", rows[1]) and re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", rows[3]) and rows[3] != texts[3]
    numbers = spark.range(1000).select(pseudonyms.permuted_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "k", "t").alias("p"))
    assert numbers.distinct().count() == 1000 and numbers.where("length(p) != 3").count() == 0


def test_licenses(spark):
    texts = ["Some text\nAll rights reserved.", "x. Licensed under the Apache License, Version 2.0. y", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met: none", None, ""]
    rows = table(spark, enumerate(texts)).select(licenses.licenses_of(licenses.sentences_of(F.col("text")))).collect()
    assert [r[0] for r in rows] == [["proprietary"], ["Apache-2.0"], [], [], []]


def test_main_text():
    page = "<body><nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies</div><main><h1>T&eacute;st</h1><p>One <b>two</b><p>three<script>var a='</p>'</script><div class=comments><p>First!</p></div></main><footer>End</footer>"
    assert main_text.main_text(page) == "Tést One two three"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>a") == ""


def test_operators_take_empty_tables(spark):
    docs = table(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    assert [decontaminate.find_items(docs, items).count(), exact_duplicates.find_copies(docs).count(), near_duplicates.find_groups(docs).count(), packing.pack(docs, TOKENIZER).count(), secrets.find_secrets(docs).count()] == [0] * 5


def test_pipeline_runs_over_odd_rows(spark, odd):
    rows = corpus_pipeline.run(spark, odd)
    assert rows.count() > 0 and rows.groupBy("sequence").agg(F.sum("n_tokens").alias("n")).where(f"n > {packing.TOKENS}").count() == 0
