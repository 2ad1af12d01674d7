"""Personal data replaced by pseudonyms of the same format.

Numbers and dates go through a keyed Feistel network over their own range: a
card number becomes another valid one, a date another date, and no
two values become the same.  A value gets the same pseudonym wherever it
occurs, so documents about one person stay linked, and only the key's holder
can tell who it is.  Names of mailboxes and secrets have no such range; they
get a keyed hash of the same look.

Everything is column expressions: the text is split at the findings, each
finding is rewritten, and the parts are joined again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tomeflow.llm.tables import free_name, other_columns

ROUNDS = 8

#: Kinds of personal data with the patterns that find them, in the order they are tried.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9À-ɏ._%+-])[A-Za-z0-9À-ɏ._%+-]++@[A-Za-z0-9À-ɏ-]++(?:\.[A-Za-z0-9À-ɏ-]++)+",
    "secret": r"(?<![A-Za-z0-9])(?=[A-Fa-f]*[0-9])(?=[0-9]*[A-Fa-f])[A-Fa-f0-9]{32,}(?![A-Za-z0-9])",
    "date": r"(?<![0-9./-])(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3][0-9][/.][01][0-9][/.](?:19|20)[0-9]{2}"
            r"|[01][0-9]/[0-3][0-9]/(?:19|20)[0-9]{2})(?![0-9]|[./-][0-9])",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])",
    "phone": r"(?<![0-9+])\+[0-9]{1,3}[ -]?\(?[0-9]{2,4}\)?(?:[ -]?[0-9]{2,4}){2,3}(?![0-9])"
             r"|(?<![0-9(])\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])"
             r"|(?<![0-9])(?<![0-9][.-])(?:1[ .-])?(?:[0-9]{3}-[0-9]{3}-|[2-9][0-9]{2}(?:\.[2-9][0-9]{2}\.| [2-9][0-9]{2} ))[0-9]{4}(?![0-9]|[.-][0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]|-[0-9])",
    "card": r"(?<![0-9])(?:[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{13,19})(?![0-9])",
}
#: Days from 1900-01-01 to 2099-12-31, the dates permuted among each other: 17 times 4,297.
DAY_HALVES = (17, 4297)


def let(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def permuted(kind: str, left: Column, right: Column, left_range: Column, right_range: Column, key: str) -> Column:
    """Struct (l, r) of two numbers below their ranges, permuted by the key: each round adds a keyed hash of one to the other."""

    def add(to: Column, other: Column, turn: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), size.cast("string"), turn.cast("string"), other.cast("string")), 256)
        return F.pmod(to + F.conv(F.substring(digest, 1, 14), 16, 10).cast("long"), size)

    def step(state: Column, turn: Column) -> Column:
        odd = turn % 2 == 1
        return F.struct(F.when(odd, add(state["l"], state["r"], turn, left_range)).otherwise(state["l"]).alias("l"),
                        F.when(odd, state["r"]).otherwise(add(state["r"], state["l"], turn, right_range)).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def permuted_digits(kind: str, digits: Column, key: str) -> Column:
    """Another string of as many digits (2 to 18)."""
    half = (F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    return let(permuted(kind, F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), power(half), power(rest), key),
               lambda s: F.concat(F.lpad(s["l"].cast("string"), half, "0"), F.lpad(s["r"].cast("string"), rest, "0")))


def luhn_sum(digits: Column) -> Column:
    """Checksum (mod 10) of a card number; 0 means that it is valid."""

    def value(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda total, i: total + value(i)) % 10


def in_format(template: Column, digits: Column) -> Column:
    """The digits put in the places that the template has for them."""
    place = lambda i: F.length(F.regexp_replace(F.substring(template, F.lit(1), i), "[^0-9]", ""))
    char = lambda i: F.substring(template, i, F.lit(1))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(template)), lambda i: F.when(
        char(i).between("0", "9"), F.substring(digits, place(i), F.lit(1))).otherwise(char(i))), "")


def card(found: Column, key: str) -> Column:
    """All digits but the last are permuted; the last makes the new number valid."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    checked = lambda new: F.concat(new, F.pmod(-luhn_sum(F.concat(new, F.lit("0"))), F.lit(10)).cast("string"))
    return in_format(found, let(permuted_digits("card", body, key), checked))


def phone(found: Column, key: str) -> Column:
    """The country code stays."""
    code = F.regexp_extract(found, r"^(\+[0-9]{1,3}(?=[ (-])|1(?=[ .-]))?", 0)
    rest = F.substring(found, F.length(code) + 1, F.length(found))
    return F.concat(code, in_format(rest, permuted_digits("phone", F.regexp_replace(rest, "[^0-9]", ""), key)))


def ip(found: Column, key: str) -> Column:
    part = lambda i: F.split(found, r"\.")[i].cast("int")
    size = F.lit(65536)
    return let(permuted("ip", part(0) * 256 + part(1), part(2) * 256 + part(3), size, size, key),
               lambda s: F.concat_ws(".", *((x / 256).cast("int").cast("string") if high else (x % 256).cast("string")
                                            for x in (s["l"], s["r"]) for high in (True, False))))


def permuted_day(day: Column, key: str) -> Column:
    number, low = F.datediff(day, F.lit("1900-01-01").cast("date")), F.lit(DAY_HALVES[1])
    return let(permuted("date", F.floor(number / low), number % low, F.lit(DAY_HALVES[0]), low, key),
               lambda s: F.date_add(F.lit("1900-01-01").cast("date"), (s["l"] * low + s["r"]).cast("int")))


def date(found: Column, key: str) -> Column:
    """A date with slashes is read day first if it can be, else month first.

    A month-first date is permuted until its day is above 12 again, so that it stays one
    and equals no day-first date's pseudonym.  A date that the calendar lacks has its
    digits permuted instead.
    """
    iso = F.substring(found, 5, 1) == "-"
    mark = F.substring(found, 3, 1)
    usual = F.coalesce(F.try_to_date(found, "yyyy-MM-dd"), F.try_to_date(F.translate(found, "/", "."), "dd.MM.yyyy"))
    day = F.coalesce(usual, F.try_to_date(found, "MM/dd/yyyy"))
    again = F.when(usual.isNull(), F.sequence(F.lit(1), F.lit(99))).otherwise(F.array().cast("array<int>"))
    new = F.aggregate(again, permuted_day(day, key), lambda d, _: F.when(F.dayofmonth(d) > 12, d).otherwise(permuted_day(d, key)))
    written = lambda d: (F.when(iso, F.date_format(d, "yyyy-MM-dd")).when(usual.isNull(), F.date_format(d, "MM/dd/yyyy"))
                         .otherwise(F.concat_ws("", F.date_format(d, "dd"), mark, F.date_format(d, "MM"), mark, F.date_format(d, "yyyy"))))
    return F.when(day.isNull(), in_format(found, permuted_digits("date", F.regexp_replace(found, "[^0-9]", ""), key))).otherwise(let(new, written))


def hashed(kind: str, found: Column, key: str) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), found), 256)


def email(found: Column, key: str) -> Column:
    return F.concat(F.lit("user-"), F.substring(hashed("email", F.lower(found), key), 1, 16), F.lit("@example.org"))


def secret(found: Column, key: str) -> Column:
    digest = hashed("secret", F.lower(found), key)
    return F.substring(F.repeat(digest, (F.length(found) / 64).cast("int") + 1), F.lit(1), F.length(found))


def personal(found: Column) -> Column:
    """Whether a finding is personal data: long numbers without a card's checksum are timestamps, order numbers and the like."""
    return ~found.rlike(f"^(?:{PATTERNS['card']})$") | (luhn_sum(F.regexp_replace(found, "[^0-9]", "")) == 0)


def pseudonym(found: Column, key: str) -> Column:
    whole = lambda kind: found.rlike(f"^(?:{PATTERNS[kind]})$")
    ssn = in_format(found, permuted_digits("ssn", F.regexp_replace(found, "[^0-9]", ""), key))
    return (F.when(F.contains(found, F.lit("@")), email(found, key)).when(whole("secret"), secret(found, key))
            .when(whole("date"), date(found, key)).when(whole("ip"), ip(found, key)).when(whole("phone"), phone(found, key))
            .when(whole("ssn"), ssn).otherwise(card(found, key)))


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in a text column, and count it in ``n_replaced``.

    Finds e-mail addresses, phone numbers, IPv4 addresses, card numbers with a valid
    checksum, US social security numbers, dates and long hexadecimal secrets.
    Phone numbers have a +, brackets or groups of 3, 3 and 4 digits; days and months have two digits.  A null text stays null and counts
    0; what is no personal data stays as it is.  Other columns stay, but for ``n_replaced``.
    """
    # The card pattern refers to its own first group by number.
    pattern = "|".join(f"(?:{p})" for p in PATTERNS.values())
    value = F.col(text)
    other, name = other_columns(docs, "n_replaced"), free_name(docs, "found")
    # Few texts have any; the short test spares the others the long pattern.
    found = F.when(value.rlike("[0-9]{2}|@|[0-9][.][0-9]|[A-Fa-f0-9]{32}"), F.regexp_extract_all(value, F.lit(pattern), F.lit(0)))
    marked = docs.select(*other, F.coalesce(found, F.array().cast("array<string>")).alias(name))
    new = F.concat(F.transform(name, lambda x: F.when(personal(x), pseudonym(x, key)).otherwise(x)), F.array(F.lit("")))
    joined = F.array_join(F.zip_with(F.split(value, pattern, -1), new, lambda a, b: F.concat(a, b)), "")
    return marked.select(*(F.when(F.size(name) > 0, joined).otherwise(value).alias(text) if c == f"`{text}`" else c for c in other),
                         F.size(F.filter(name, personal)).alias("n_replaced"))
