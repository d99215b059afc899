"""Replaces personal numbers, dates and addresses by pseudonyms of the same format.

A found value is split into halves, which shift each other's characters in
turn by amounts drawn from a secret key: a Feistel network, so that different
values get different pseudonyms and equal values the same one in every
document. Digits become digits, letters letters, and punctuation stays. What
has a rule of its own is checked before and keeps it: card numbers their check
digit, network addresses their range, dates the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from courtside.llm.rows import free_name, quoted

ROUNDS = 8

#: Where each kind of value stands. The first kind that fits counts.
EMAIL = r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
DATE = r"(?<![\d./-])(?:(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]\d[./][0-3]\d[./](?:19|20)\d\d)(?![\d/-]|\.\d)"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)"
TAX = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-])"
FOREIGN_PHONE = r"(?<![\w+])\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,5}(?!\d)"
CARD = r"(?<![\d.+-])\d(?:[ -]?\d){12,18}(?![\d-])"
ANY = "|".join((EMAIL, DATE, ADDRESS, TAX, PHONE, FOREIGN_PHONE, CARD))

#: Days from 1900-01-01 to 2099-12-31: 17 times 4297.
_FIRST_DAY, _SMALL, _LARGE = "1900-01-01", 17, 4297


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _check_sum(digits: Column) -> Column:
    """Sum by the Luhn rule: every second digit from the right counts double, less 9 above 9."""
    place = F.regexp_extract_all(F.reverse(digits), F.lit(r"\d"), F.lit(0))
    value = F.transform(place, lambda d, i: d.cast("int") * (i % 2 + 1))
    return F.aggregate(value, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0))


def _shift(text: Column, seed: Column) -> Column:
    """`text` with each letter and digit moved on within its own kind."""
    def move(c: Column, i: Column) -> Column:
        by = F.xxhash64(seed, i)

        def within(first: str, size: int) -> Column:
            return F.char(F.pmod(F.ascii(c) - ord(first) + F.pmod(by, F.lit(size)), F.lit(size)) + ord(first))

        return (F.when(c.between("0", "9"), within("0", 10)).when(c.between("a", "z"), within("a", 26))
                .when(c.between("A", "Z"), within("A", 26)).otherwise(c))

    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0)), move), "")


def permute_text(value: Column, key: str) -> Column:
    """A text of the same format for each text; different texts stay different."""
    half = F.floor(F.char_length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), half).alias("a"),
                     F.substring(value, half + 1, F.char_length(value)).alias("b"))
    turned = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, n: F.struct(
        s["b"].alias("a"), _shift(s["a"], F.xxhash64(F.lit(key), n, s["b"])).alias("b")))
    return F.concat(turned["a"], turned["b"])


def _refill(value: Column, digits: Column) -> Column:
    """`value` with its digits replaced in turn by `digits`."""
    before = lambda i: F.char_length(_digits(F.substring(value, F.lit(1), i + 1)))
    chars = F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0))
    return F.array_join(F.transform(chars, lambda c, i: F.when(
        c.between("0", "9"), F.substring(digits, before(i), F.lit(1))).otherwise(c)), "")


def _digits_after(value: Column, kept: int | Column, key: str) -> Column:
    """Permutes the digits behind the first `kept` ones, however they are written."""
    digits, kept = _digits(value), F.lit(kept) if isinstance(kept, int) else kept
    rest = F.substring(digits, kept + 1, F.char_length(digits))
    return _refill(value, F.concat(F.substring(digits, F.lit(1), kept), permute_text(rest, key)))


def permute_number(value: Column, small: int, large: int, key: str) -> Column:
    """Another number below small * large for each one: both parts shift each other."""
    start = F.struct(F.floor(value / large).cast("long").alias("a"), F.pmod(value, F.lit(large)).cast("long").alias("b"))

    def turn(s: Column, n: Column) -> Column:
        a = F.pmod(s["a"] + F.pmod(F.xxhash64(F.lit(key), n, s["b"]), F.lit(small)), F.lit(small))
        b = F.pmod(s["b"] + F.pmod(F.xxhash64(F.lit(key), -n, a), F.lit(large)), F.lit(large))
        return F.struct(a.alias("a"), b.alias("b"))

    turned = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)
    return turned["a"] * large + turned["b"]


def _card(value: Column, key: str) -> Column:
    """Permutes all digits between the first and the last, which is chosen to check."""
    digits = _digits(value)
    body = F.concat(F.substring(digits, 1, 1), permute_text(F.substring(digits, F.lit(2), F.char_length(digits) - 2), key))
    check = F.pmod(-_check_sum(F.concat(body, F.lit("0"))), F.lit(10))
    return _refill(value, F.concat(body, check.cast("string")))


def _card_within(value: Column, key: str) -> Column:
    """`value` with the longest card number among its groups of digits replaced; null if there is none.

    A card's last date or security code can stand next to its number.
    """
    size = F.char_length(value)
    parts = lambda c: c.isin(" ", "-")
    starts = F.filter(F.sequence(F.lit(1), size), lambda i: (i == 1) | parts(F.substring(value, i - 1, F.lit(1))))
    ends = F.filter(F.sequence(F.lit(1), size), lambda i: (i == size) | parts(F.substring(value, i + 1, F.lit(1))))
    runs = F.flatten(F.transform(starts, lambda a: F.transform(F.filter(ends, lambda b: b - a >= 12), lambda b: F.struct(
        F.char_length(_digits(F.substring(value, a, b - a + 1))).alias("digits"), (-a).alias("before"), b.alias("end")))))
    cards = F.filter(runs, lambda r: (r["digits"] >= 13) & (
        F.pmod(_check_sum(_digits(F.substring(value, -r["before"], r["end"] + r["before"] + 1))), F.lit(10)) == 0))
    return F.get(F.transform(F.array(F.array_max(cards)), lambda r: F.concat(
        F.substring(value, F.lit(1), -r["before"] - 1),
        _card(F.substring(value, -r["before"], r["end"] + r["before"] + 1), key),
        F.substring(value, r["end"] + 1, size))), F.lit(0))


def _address(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n * 256 + p.cast("long"))
    new = permute_number(number, 1 << 16, 1 << 16, key)
    return F.array_join(F.transform(F.array(*(F.lit(s) for s in (24, 16, 8, 0))), lambda s: F.pmod(
        F.floor(new / F.pow(F.lit(2.0), s)).cast("long"), F.lit(256)).cast("string")), ".")


def _day(value: Column, form: str) -> Column:
    return F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(_FIRST_DAY).cast("date"))


def _date(value: Column, form: str, key: str) -> Column:
    new = permute_number(_day(value, form), _SMALL, _LARGE, key)
    return F.date_format(F.date_add(F.lit(_FIRST_DAY).cast("date"), new.cast("int")), form)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that fails its check stays as it is."""
    whole = lambda pattern: value.rlike(rf"\A(?:{pattern})\z")
    domain = F.regexp_extract(value, "@.*", 0)
    octets = F.forall(F.split(value, r"\."), lambda p: p.cast("int") <= 255)
    new = F.when(whole(EMAIL), F.concat(permute_text(F.substring_index(value, "@", 1), key), domain))
    new = new.when(whole(ADDRESS), F.when(octets, _address(value, key)))
    for shape, form in ((r"\d{4}-.*", "yyyy-MM-dd"), (r"\d\d/[01].*", "dd/MM/yyyy"), (r"\d\d/.*", "MM/dd/yyyy"),
                        (r"\d\d\..*", "dd.MM.yyyy")):
        # A month of 13 and more is a day, written in the American order.
        new = new.when(whole(DATE) & whole(shape) & _day(value, form).isNotNull(), _date(value, form, key))
    new = new.when(whole(TAX), _digits_after(value, 0, key))
    # A country code stays, and so do the first two digits of other foreign numbers.
    new = new.when(whole(PHONE), _digits_after(value, F.char_length(_digits(value)) - 10, key))
    new = new.when(whole(FOREIGN_PHONE), _digits_after(value, 2, key))
    new = new.when(F.pmod(_check_sum(_digits(value)), F.lit(10)) == 0, _card(value, key))
    new = new.when(whole(CARD) & value.rlike("[ -]"), _card_within(value, key))
    return F.coalesce(new, value)


def pseudonymise(docs: DataFrame, key: str, *, text: str = "text") -> DataFrame:
    """`docs` with pseudonyms for e-mail addresses, phone, card and tax numbers,
    network addresses and dates in `text`.

    A last column, replaced, counts the values that changed. A number or date
    has the same pseudonym in whatever way it is written. The same `key`
    gives the same pseudonyms, so keep it secret and keep it. Null texts stay
    null; texts without such values stay as they are; card numbers with a
    wrong check digit, network parts above 255 and dates not in the calendar
    are no personal data and stay.
    """
    body = F.col(quoted(text))
    found, new = free_name(docs, "found_values"), free_name(docs, "new_values")
    # A quick look first: every kind of value has a digit or an at sign.
    held = F.when(body.rlike("[0-9@]") & body.rlike(ANY), F.regexp_extract_all(body, F.lit(ANY), F.lit(0)))
    marked = docs.withColumn(found, held)
    marked = marked.withColumn(new, F.transform(found, lambda v: pseudonym(v, key)))
    between = F.split(body, ANY, -1)
    written = F.array_join(F.zip_with(between, F.col(new), lambda b, v: F.concat(b, F.coalesce(v, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda x: x))
    return (marked.withColumn(free_name(docs, "replaced"), F.when(F.col(found).isNull(), 0).otherwise(changed))
            .withColumn(text, F.when(F.col(found).isNull(), body).otherwise(written)).drop(found, new))
