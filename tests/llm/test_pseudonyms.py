"""Pseudonyms keep the format, the links between equal values and the rest of the text.  All personal data here is made up."""

import datetime
import re

from pyspark.sql import functions as F

from tomeflow.llm import pseudonyms as p


def luhn(number):
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10


VALUES = {
    "4111111111111111": r"\d{16}", "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}", "5500005555555559": r"\d{16}",
    "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}", "97.51.17.173": r"\d+\.\d+\.\d+\.\d+", "2024-02-29": r"\d{4}-\d\d-\d\d",
    "31/12/1999": r"\d\d/\d\d/\d{4}", "123-45-6789": r"\d{3}-\d\d-\d{4}", "ana.34@mail7.example.com": r"user-\w{16}@example\.org",
    "b44e15e09fd311c3cf3163b66d5a9875b883d8ce": r"[0-9a-f]{40}", "2023-02-31": r"\d{4}-\d\d-\d\d",
    "a1b2c3d4e5f6a7b8c9d0e1f2a3b4c5d6": r"[0-9a-f]{32}", "07/24/1985": r"[01]\d/(1[3-9]|[23]\d)/\d{4}",
    "212-555-0147": r"\d{3}-\d{3}-\d{4}", "1-212-555-0147": r"1-\d{3}-\d{3}-\d{4}", "212.555.0147": r"\d{3}\.\d{3}\.\d{4}",
    "212 555 0147": r"\d{3} \d{3} \d{4}",
}


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, _x int")
    return [r["text"] for r in p.pseudonymise(docs, key).orderBy("doc_id").collect()]


def test_formats_links_and_validity(spark):
    new = replaced(spark, list(VALUES))
    for old, made, shape in zip(VALUES, new, VALUES.values()):
        assert re.fullmatch(shape, made) and made != old, (old, made)
        if re.fullmatch(r"[\d ]{16,19}", old):
            assert luhn(old) == luhn(made)
    assert all(int(x) < 256 for x in new[4].split("."))
    datetime.date.fromisoformat(new[5])
    joined = lambda values: [f"<{a}>, {b}### x\n{a}" for a, b in zip(values, values[::-1])]
    assert replaced(spark, joined(list(VALUES))) == joined(new)
    assert replaced(spark, ["97.51.17.173"], "other") != [new[4]]


def test_other_texts_stay(spark):
    texts = [None, "", "Version 2.0.", "CC BY-NC 4.0.", "page 12 of 345", "a@b", "x" * 100_000 + " 12", "1.2.3.4.5", "100 200 3000", "5-212-555-0147-9", "12345678901234567890123"]
    assert replaced(spark, texts) == texts
    assert p.pseudonymise(spark.createDataFrame([], "text string"), "k").count() == 0


def test_only_valid_card_numbers_are_replaced(spark):
    """An ISBN, a time in milliseconds and order numbers stay, next to a card number that does not."""
    clean = ["9780306406157", "1700000000000", "9807915762804490", "4111 1111 1111 1112"]
    docs = spark.createDataFrame([(" ".join(f"<{c}>" for c in clean) + " 4111111111111111",), (clean[0],)], "text string")
    mixed, alone = p.pseudonymise(docs, "k").collect()
    *same, new = re.findall(r"<.+?>|\d{16}$", mixed["text"])
    assert same == [f"<{c}>" for c in clean] and new != "4111111111111111" and luhn(new) == 0
    assert (mixed["n_replaced"], tuple(alone)) == (1, (clean[0], 0))


def test_permutation_of_digits(spark):
    got = spark.range(1000).select(p.permuted_digits("x", F.lpad(F.col("id").cast("string"), 3, "0"), "k").alias("d"))
    assert got.distinct().count() == 1000 and got.where("d rlike '^[0-9]{3}$'").count() == 1000


def test_permutation_of_days(spark):
    days = spark.range(73049).select(F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("d"))
    new = days.select(p.date(F.col("d"), "k").alias("d")).distinct()
    assert new.agg(F.count("d"), F.min("d"), F.max("d")).first() == (73049, "1900-01-01", "2099-12-31")


def test_permutation_of_month_first_days(spark):
    """They stay month-first dates, and no two become the same."""
    days = spark.range(73049).select(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")).alias("d")).where("day(d) > 12")
    new = days.select(p.date(F.date_format("d", "MM/dd/yyyy"), "k").alias("d")).distinct()
    assert new.where(F.dayofmonth(F.try_to_date("d", "MM/dd/yyyy")) > 12).count() == days.count()
