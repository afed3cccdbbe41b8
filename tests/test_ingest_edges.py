"""Parsing and counting on small lines made up for the test."""

from eventlens.plans.text import running_word_count
from eventlens.sources.ingest import parse_activity_lines, parse_delimited


def test_long_ids_and_any_white_space_are_accepted(spark):
    lines = [("2025-06-02 10:00,\t1000000000000000001 ,like,a-1\r", 1), ("2025-06-02 10:00,99999999999999999999,like,a-2", 2)]
    accepted, rejected = parse_activity_lines(spark.createDataFrame(lines, "line string, arrival_seq long"))
    assert [(r.user_id, r.event_uuid) for r in accepted.collect()] == [(1000000000000000001, "a-1")]
    assert [(r.arrival_seq, r.reason) for r in rejected.collect()] == [(2, "bad user id")]


def test_blank_text_stays_text_and_blank_numbers_are_null(spark):
    lines = spark.createDataFrame([("1,,x",), (" ,north,x",)], "line string")
    accepted, rejected = parse_delimited(lines, [("user_id", "bigint"), ("province", "string")])
    assert sorted(map(tuple, accepted.collect()), key=str) == [(1, ""), (None, "north")]
    assert rejected.count() == 0


def test_running_count_keeps_equal_documents_apart(spark):
    docs = spark.createDataFrame([(1, "a b a", "en", "s"), (1, "a b a", "en", "s"), (2, "b", None, None), (3, None, "en", "s")], "doc_id long, text string, lang string, source string")
    rows = sorted((r.doc_id, r.word, r.n, r.pos) for r in running_word_count(docs).collect())
    assert rows == [(1, "a", 1, 1), (1, "a", 2, 3), (1, "a", 3, 1), (1, "a", 4, 3), (1, "b", 1, 2), (1, "b", 2, 2), (2, "b", 3, 1)]
