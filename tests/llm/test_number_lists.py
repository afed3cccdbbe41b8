"""Personal numbers that stand next to other numbers."""

from eventlens.llm import pseudonyms
from pyspark.sql import functions as F


def test_numbers_in_a_row(spark):
    # Personal data made up for the test.
    card, phones = "4111 1111 1111 1111", ["555-123-4567", "555-123-4568"]
    texts = [f"12 {card}", f"1 2 3 4 {card}", f"{card} 555", " ".join(phones), f"{card} {phones[0]}", "1234567812345678 2021-02-30"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", pseudonyms.pseudonymised(F.col("text"), "k").alias("made"))
    made = {r.i: r.made for r in rows.collect()}
    assert not [i for i in range(5) for value in (card, *phones) if value in made[i].text]
    assert [made[i].n_replaced for i in range(6)] == [1, 1, 1, 2, 2, 0] and made[5].text == texts[5]
