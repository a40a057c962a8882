"""Replaces personal numbers, dates and addresses by keyed pseudonyms of the same format.

Found in a text are e-mail addresses, card numbers with a valid check digit,
phone numbers, IP addresses, social security numbers, dates (``2024-02-29``)
and secrets such as ``token = "..."``.  Each value is permuted by a Feistel
network, so with one key equal values get equal pseudonyms in every document,
different values of a format get different ones, and a pseudonym is again valid
in its format.  A number that fails the checks of its format stays as it is.

Everything is made of DataFrame functions.  Null texts stay null, texts without
such values stay as they are, and other columns are not touched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}\b"
_SECRET_NAME = r"\b(?i:token|password|passwd|secret|api_?key)[\"']?[ ]?[=:][ ]?[\"']?"
_DATE = r"(?<![\w-])(?:1[89]|2[01])\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\w-])"
_ADDRESS = rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\w)"
_CARD = r"(?<![\w-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\w-])"
_PHONE = r"(?<![\w+])(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
_SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
PRIVATE = "|".join((_EMAIL, _SECRET_NAME + r"[A-Za-z0-9_/+-]{8,64}", _DATE, _ADDRESS, _CARD, _PHONE, _SOCIAL))

ROUNDS = 8
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _characters(value: Column) -> Column:
    return F.filter(F.split(value, ""), lambda c: c != "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _rounds(start: Column, one_round: Callable[[Column, Column], Column]) -> Column:
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one_round)


def _seed(key: str, *parts: Column) -> Column:
    return F.concat_ws("\x1f", F.lit(key), *[p.cast("string") for p in parts])


def permute_characters(value: Column, key: str, alphabets: tuple[str, ...] = (DIGITS, LOWER, UPPER)) -> Column:
    """Permute values of one length; a character stays within its alphabet, or as it is if it has none.

    A round shifts the characters at even places by amounts drawn from a hash
    of those at odd places, the next one the other way round.
    """

    def shift(c: Column, place: Column, digest: Column) -> Column:
        amount = F.conv(F.substr(digest, ((place * 2) % 124 + 1).cast("int"), F.lit(4)), 16, 10).cast("int")
        out = c
        for letters in alphabets:
            at = F.instr(F.lit(letters), c)
            out = F.when(at > 0, F.substr(F.lit(letters), (at - 1 + amount) % len(letters) + 1, F.lit(1))).otherwise(out)
        return out

    def one_round(chars: Column, number: Column) -> Column:
        others = F.transform(chars, lambda c, i: F.when(i % 2 != number % 2, c).otherwise(F.lit(".")))
        return _let(F.sha2(_seed(key, number, F.concat_ws("", others)), 512), lambda digest: F.transform(
            chars, lambda c, i: F.when(i % 2 == number % 2, shift(c, i, digest)).otherwise(c)))

    return F.concat_ws("", _rounds(_characters(value), one_round))


def permute_number(value: Column, left: int, right: int, key: str) -> Column:
    """Permute the numbers from 0 to before ``left * right``."""

    def amount(number: Column, other: Column, size: int) -> Column:
        return F.conv(F.substring(F.sha2(_seed(key, number, other), 256), 1, 12), 16, 10).cast("long") % size

    def one_round(pair: Column, number: Column) -> Column:
        a, b, even = pair["a"], pair["b"], number % 2 == 0
        return F.struct(F.when(even, (a + amount(number, b, left)) % left).otherwise(a).alias("a"),
                        F.when(even, b).otherwise((b + amount(number, a, right)) % right).alias("b"))

    start = F.struct(F.floor(value / right).cast("long").alias("a"), (value % right).cast("long").alias("b"))
    return _let(_rounds(start, one_round), lambda pair: pair["a"] * right + pair["b"])


def _fill(shape: Column, digits: Column) -> Column:
    """Put ``digits`` in the place of those of ``shape``."""
    place = lambda i: F.length(_digits(F.substr(shape, F.lit(1), i + 1)))
    return F.concat_ws("", F.transform(_characters(shape), lambda c, i: F.when(
        c.between("0", "9"), F.substr(digits, place(i), F.lit(1))).otherwise(c)))


def _check_digit(payload: Column) -> Column:
    """The digit that makes ``payload``, followed by it, a valid card number."""

    def weigh(c: Column, i: Column) -> Column:
        twice = c.cast("int") * 2
        return F.when(i % 2 == 1, c.cast("int")).when(twice > 9, twice - 9).otherwise(twice)

    total = F.aggregate(F.transform(_characters(F.reverse(payload)), weigh), F.lit(0), lambda s, d: s + d)
    return ((10 - total % 10) % 10).cast("string")


def _card(value: Column, key: str) -> Column:
    payload = F.regexp_extract(_digits(value), r"^(\d*)\d$", 1)
    made = _let(permute_characters(payload, key), lambda p: F.concat(p, _check_digit(p)))
    return F.when(_check_digit(payload) == F.substring(value, -1, 1), _fill(value, made)).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Move a date within the 400 years from 1800, after which the calendar repeats."""
    first = F.lit("1800-01-01").cast("date")
    moved = F.date_add(first, permute_number(F.datediff(value.try_cast("date"), first), 189, 773, key).cast("int"))
    return F.coalesce(moved.cast("string"), value)


def _address(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.")
    number = sum((parts[i].cast("long") * 256 ** (3 - i) for i in range(4)), F.lit(0))
    return _let(permute_number(number, 2**16, 2**16, key), lambda n: F.concat_ws(
        ".", *[(F.shiftright(n, 24 - 8 * i) % 256).cast("string") for i in range(4)]))


def _phone(value: Column, key: str) -> Column:
    """Valid area codes and exchanges begin with 2 to 9, so these have an alphabet of their own, and so have 0 and 1."""
    digits = F.substring(_digits(value), -10, 10)
    first = lambda at: F.translate(F.substring(digits, at, 1), DIGITS, "ijabcdefgh")
    coded = F.concat(first(1), F.substring(digits, 2, 2), first(4), F.substring(digits, 5, 6))
    made = F.translate(permute_characters(coded, key, (DIGITS, "abcdefgh", "ij")), "ijabcdefgh", DIGITS)
    country = F.regexp_extract(value, r"^(?:\+1[ .-]?)?", 0)
    return F.concat(country, _fill(F.substr(value, F.length(country) + 1, F.length(value)), made))


def _social(value: Column, key: str) -> Column:
    """Number the valid values: 898 areas of 99 groups of 9999."""
    area, group, serial = (F.split(value, "-")[i].cast("long") for i in range(3))
    number = (area - F.when(area > 666, 2).otherwise(1)) * 989_901 + (group - 1) * 9999 + serial - 1
    return _let(permute_number(number, 898, 989_901, key), lambda n: _let(F.floor(n / 989_901) + 1, lambda a: F.format_string(
        "%03d-%02d-%04d", a + F.when(a >= 666, 1).otherwise(0), F.floor(n % 989_901 / 9999) + 1, n % 9999 + 1)))


def _secret(value: Column, key: str) -> Column:
    name = F.regexp_extract(value, "^" + _SECRET_NAME, 0)
    rest = F.substr(value, F.length(name) + 1, F.length(value))
    made = F.when(rest.rlike("^[0-9a-f]+$"), permute_characters(rest, key, (DIGITS, "abcdef"))).otherwise(
        permute_characters(rest, key))
    return F.concat(name, made)


def _email(value: Column, key: str) -> Column:
    return F.concat(permute_characters(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``PRIVATE`` matches."""
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(value.rlike("^" + _SECRET_NAME), _secret(value, key))
        .when(value.rlike("^" + _DATE), _date(value, key))
        .when(value.rlike("^" + _ADDRESS), _address(value, key))
        .when(value.rlike("^" + _CARD), _card(value, key))
        .when(value.rlike("^" + _PHONE), _phone(value, key))
        .otherwise(_social(value, key))
    )


def pseudonymise(df: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """Replace the private values in column ``text``; ``count`` names a column for how many changed."""
    if not key:
        raise ValueError("pseudonyms need a key")
    source = F.col(text)
    values = F.regexp_extract_all(source, F.lit(f"(?:{PRIVATE})"), 0)
    new = F.transform(values, lambda v: pseudonym(v, key))
    may_have = source.rlike("[0-9@=:]")
    held = df.withColumn("_moodline_new", F.when(may_have, new))
    joined = F.concat_ws("", F.zip_with(F.split(source, PRIVATE), F.col("_moodline_new"),
                                        lambda gap, v: F.concat(gap, F.coalesce(v, F.lit("")))))
    changed = F.size(F.filter(F.zip_with(values, F.col("_moodline_new"), lambda a, b: a != b), lambda x: x))
    has = F.size("_moodline_new") > 0
    if count:
        held = held.withColumn(count, F.when(has, changed).otherwise(0).cast("long"))
    return held.withColumn(text, F.when(has, joined).otherwise(source)).drop("_moodline_new")
