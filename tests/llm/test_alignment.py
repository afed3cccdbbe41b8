"""Tokenizer alignment against whole-text encoding and plain counting."""

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventlens.llm import alignment


def plain_alignment(texts):
    """The same columns by encoding whole texts and counting pairs in one dictionary."""
    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    letters = alignment.byte_alphabet()
    rows, pairs = [], Counter()
    for text in texts:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            rows.append((0, 0, [], []))
            continue
        ends_a, ends_b, n = {}, {}, 0
        for i, x in enumerate(bytes_a):
            n += len(x)
            ends_a[n] = i
        n = 0
        for i, x in enumerate(bytes_b):
            n += len(x)
            ends_b[n] = i
        groups, links, i, j = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            x, y = ends_a[end] + 1, ends_b[end] + 1
            groups.append(",".join(map(str, ids_a[i:x])) + "|" + ",".join(map(str, ids_b[j:y])))
            links.append((ids_a[x - 1], ids_b[y - 1]))
            i, j = x, y
        pairs.update(links)
        rows.append((len(ids_a), len(ids_b), groups, links))
    most = {}
    for (_, y), n in pairs.items():
        most[y] = max(n, most.get(y, 0))
    return [(na, nb, len(g), ";".join(g), len(links), sum(pairs[p] == most[p[1]] for p in links), sum(pairs[p] for p in links)) for na, nb, g, links in rows]


ODD = ["", None, " ", "  ", "a", " a", "a ", "a  b", "x \n y\n", "tab\t\tend\t", "<|endoftext|> and <s> </s> <0x41> <unk>", "don't we'll 's", " x 　y ", "naïve café 東京都 タワー 🙂🙂 👩‍👩‍👧", "▁ under ▁▁x", "\x00 \x1c \x1d a", "ﬁ ｆｕｌｌ ½", "é ö", "1234567 3.14 a_b", "z" * 3000]


@pytest.mark.parametrize("run_chars, fan_in", [(24 << 20, 64), (200, 2)])
def test_equals_plain_alignment(spark, monkeypatch, run_chars, fan_in):
    monkeypatch.setattr(alignment, "RUN_CHARS", run_chars)
    monkeypatch.setattr(alignment, "FAN_IN", fan_in)
    rng = random.Random(3)
    made_up = ["".join(rng.choice("ab é\n\t .,'1東 ́") for _ in range(rng.randrange(60))) for _ in range(150)]
    texts = ODD + made_up + ["the same words again and again"] * 40
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    try:
        folder = os.environ["TOKENIZER_DIR"]
        docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, run string").repartition(5)
        got = alignment.align(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").orderBy("id").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = plain_alignment(texts)
    assert len(got) == len(want)
    for row, expected in zip(got, want, strict=True):
        assert tuple(row)[1:] == expected, texts[row["id"]]


def test_empty_table(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model").count() == 0


def test_pair_counts_name_the_best_partner(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(1, "red red red blue")], "id long, text string")
    found = alignment.pair_counts(alignment.encoded(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", False)).collect()
    assert sorted(r.n for r in found) == [1, 3]
    assert all(r.best for r in found)
