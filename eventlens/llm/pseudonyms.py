"""Personal data replaced by pseudonyms of the same format.

Card and phone numbers, IPv4 addresses, dates and e-mail addresses are found, validated and
replaced by a keyed Feistel permutation within their own format. Equal values get equal
pseudonyms, so documents stay linked, and different values never share one. Everything is
built from SQL functions, so texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.common import read

ROUNDS = 8
# Kind and pattern. At one place the first that matches is taken.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\.[A-Za-z]{2,}",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "date": r"(?<![\d/.-])(?:(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([/.])(?:0[1-9]|1[0-2])\1(?:19|20)\d\d)(?![\d/-])",
    "card": r"(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\d)|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-])",
}
OTHERS = "|".join(p for kind, p in PATTERNS.items() if kind != "card")
CARD_DIGITS = range(19, 12, -1)
# Dates from 1900-01-01 on: 73,049 days, which is 17 times 4,297.
FIRST_DAY, DAY_HIGH, DAY_LOW = "1900-01-01", 17, 4297


def feistel(high: Column, low: Column, size_high: Column, size_low: Column, key: str, format_name: Column) -> Column:
    """Permute a number written as two digits of any two bases; struct<high, low>, both long.

    Each round adds a keyed hash of one half to the other, which can be undone, so no two numbers
    of a format meet.
    """

    def step(s: Column, i: Column) -> Column:
        odd = i % 2 == 1
        half = F.when(odd, s["low"]).otherwise(s["high"])
        noise = F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), format_name, i, half), 256), 1, 15), 16, 10).cast("long")
        return F.struct(
            F.when(odd, F.pmod(s["high"] + F.pmod(noise, size_high), size_high)).otherwise(s["high"]).alias("high"),
            F.when(odd, s["low"]).otherwise(F.pmod(s["low"] + F.pmod(noise, size_low), size_low)).alias("low"),
        )

    start = F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _ten_to(n: Column) -> Column:
    return F.concat(F.lit("1"), F.repeat(F.lit("0"), n)).cast("long")


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits, 2 to 36."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    made = feistel(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1, n - half), _ten_to(half), _ten_to(n - half), key, F.concat(F.lit(kind), n))
    return F.transform(F.array(made), lambda m: F.concat(F.lpad(m["high"].cast("string"), half, "0"), F.lpad(m["low"].cast("string"), n - half, "0")))[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def luhn_sum(digits: Column) -> Column:
    """Sum of digits, each second one from the right, leaving out the last, doubled; a card has a multiple of 10."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, i, F.lit(1)).cast("int") * (1 + (F.length(digits) - i) % 2)
        return total + d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(places, F.lit(0), add)


def _laid_out(shape: Column, digits: Column, kept: Column) -> Column:
    """``shape`` with its digits after the first ``kept`` ones replaced, in order, by ``digits``."""

    def put(done: Column, c: Column) -> Column:
        number = c.rlike(r"\d")
        new = F.when(number & (done["n"] >= kept), F.substr(digits, done["n"] - kept + 1, F.lit(1))).otherwise(c)
        return F.struct((done["n"] + number.cast("int")).alias("n"), F.concat(done["text"], new).alias("text"))

    return F.aggregate(F.split(shape, ""), F.struct(F.lit(0).alias("n"), F.lit("").alias("text")), put, lambda d: d["text"])


def _card(value: Column, key: str) -> Column:
    """All digits but the last are permuted; the last is set so that the number stays valid."""
    digits = _digits(value)
    body = permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    full = F.transform(F.array(body), lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))[0]
    return F.when(luhn_sum(digits) % 10 == 0, _laid_out(value, full, F.lit(0))).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The country code stays; the rest is permuted."""
    code = F.length(F.regexp_extract(value, r"^\+(\d{1,3})(?=[ .(-])", 1))
    return _laid_out(value, permuted_digits(F.substr(_digits(value), code + 1, F.length(value)), key, "phone"), code)


def _address(value: Column, key: str) -> Column:
    part = F.split(value, r"\.")
    pair = [F.get(part, F.lit(i)).cast("int") * 256 + F.get(part, F.lit(i + 1)).cast("int") for i in (0, 2)]
    size = F.lit(1 << 16).cast("long")
    made = feistel(*pair, size, size, key, F.lit("address"))
    return F.transform(F.array(made), lambda m: F.concat_ws(".", F.shiftright(m["high"], 8), m["high"] % 256, F.shiftright(m["low"], 8), m["low"] % 256))[0]


def _date(value: Column, key: str) -> Column:
    """Another day of the same two centuries; impossible dates stay."""
    iso = value.rlike(r"^\d{4}-")
    mark = F.substr(value, F.lit(3), F.lit(1))
    day = F.when(iso, F.try_to_date(value, "yyyy-MM-dd")).otherwise(F.try_to_date(F.translate(value, "/", "."), "dd.MM.yyyy"))
    number = F.date_diff(day, F.lit(FIRST_DAY).cast("date"))
    made = feistel(F.floor(number / DAY_LOW), number % DAY_LOW, F.lit(DAY_HIGH).cast("long"), F.lit(DAY_LOW).cast("long"), key, F.lit("date"))
    new = F.transform(F.array(made), lambda m: F.date_add(F.lit(FIRST_DAY).cast("date"), (m["high"] * DAY_LOW + m["low"]).cast("int")))[0]
    written = F.when(iso, F.date_format(new, "yyyy-MM-dd")).otherwise(F.concat(F.date_format(new, "dd"), mark, F.date_format(new, "MM"), mark, F.date_format(new, "yyyy")))
    return F.when(day.isNull(), value).otherwise(written)


def _email(value: Column, key: str) -> Column:
    """Letters and digits become others, by a keyed hash of the whole address; the top domain stays."""
    lower = F.lower(value)
    name = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), lower), 256)
    return F.concat(F.lit("p"), F.substring(name, 1, 20), F.lit("@"), F.substring(name, 21, 8), F.lit("."), F.substring_index(lower, ".", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; values that fail validation stay."""
    makers = {"email": _email, "address": _address, "date": _date, "card": _card, "phone": _phone}
    made = F.lit(None).cast("string")
    for kind in reversed(makers):
        made = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), makers[kind](value, key)).otherwise(made)
    return F.coalesce(made, value)


def _valid_cards(text: Column) -> Column:
    """Card numbers of a text that pass the Luhn check, longest first, wherever in a row of numbers they start."""
    found = [F.regexp_extract_all(text, F.lit(rf"(?<![\d+])(?=(\d(?:[ -]?\d){{{n - 1}}})(?!\d))"), F.lit(1)) for n in CARD_DIGITS]
    return F.filter(F.array_distinct(F.concat(*found)), lambda v: luhn_sum(_digits(v)) % 10 == 0)


def _pattern(text: Column) -> Column:
    """What to replace in a text. Of cards only its valid ones, so that others hide nothing that follows."""
    cards = F.when(text.rlike(PATTERNS["card"]), F.array_join(_valid_cards(text), "|"))
    # Cards are digits, spaces and hyphens only, so they are patterns of themselves.
    return F.when(F.length(cards) > 0, F.concat(F.lit(OTHERS + r"|(?<![\d+])(?:"), cards, F.lit(r")(?!\d)"))).otherwise(F.lit(OTHERS))


def pseudonymised(text: Column, key: str) -> Column:
    """struct<text, n_replaced>: the text with its personal data replaced; null stays null."""
    # Through an array, so that the pattern of a text is made once.
    none = F.struct(text.alias("text"), F.lit(0).cast("long").alias("n_replaced"))
    return F.when(text.rlike("[0-9@]"), F.transform(F.array(_pattern(text)), lambda pattern: _replaced(text, pattern, key))[0]).otherwise(none)


def _replaced(text: Column, pattern: Column, key: str) -> Column:
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    # One array, so that each value is replaced once.
    new = F.transform(found, lambda v: pseudonym(v, key))
    pairs = F.zip_with(found, new, lambda old, v: F.struct(v.alias("new"), (old != v).alias("changed")))
    between = F.split(text, pattern, -1)

    def put(pairs: Column) -> Column:
        whole = F.array_join(F.flatten(F.zip_with(between, pairs, lambda a, b: F.array(a, F.coalesce(b["new"], F.lit(""))))), "")
        return F.struct(whole.alias("text"), F.size(F.filter(pairs, lambda p: p["changed"])).cast("long").alias("n_replaced"))

    return F.transform(F.array(pairs), put)[0]


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced; all other columns stay as they are."""
    return docs.withColumn(text_col, pseudonymised(F.col(f"`{text_col}`"), key)["text"])


def run_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal data. The key is public here; real use needs a secret one."""
    docs = read(spark, tables_dir, "documents")
    made = docs.select("doc_id", pseudonymised(F.col("text"), "corpus-key").alias("made"))
    return made.select("doc_id", "made.text", "made.n_replaced")
