"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

Every value found is first validated, then permuted within its format by a keyed Feistel network:
its parts are split into two halves, and round by round each half is shifted by a keyed hash of the
other.  That is a permutation, so different values stay different, and the same value gets the same
pseudonym in every document, however it is spaced.  Everything is a Spark SQL expression.

Recognised are e-mail names; IPv4 addresses; dates as 2021-05-12 or 12.05.2021; social security
numbers as 123-45-6789; North American phone numbers with separators, or unbroken behind +1; and card
numbers.  Other forms stay as they are, such as dates with slashes and foreign phone numbers.

Whoever has the key can turn pseudonyms back into the values, so it belongs with the secrets of the
cluster, not in code.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])"
DAY = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])|(?<![0-9.])[0-9]{2}\.[0-9]{2}\.[0-9]{4}(?!\.?[0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
PHONE = r"(?<![0-9])(?:(?:\+?1[ .-]?)?\([0-9]{3}\) ?|\+1[ .-]?[0-9]{3}[ .-]?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-]?[0-9]{4}(?![0-9])"
#: Card numbers as they are printed: unbroken, 4-4-4-4 with or without 3 more, 4-6-5 and 4-6-4.
PRINTED = (
    r"(?<![0-9])(?:[0-9]{13,19}|(?:[3-6][0-9]|2[2-7])[0-9]{2}(?:[ -][0-9]{4}){3}(?:[ -][0-9]{3})?"
    r"|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9])"
)
#: Otherwise grouped ones, which end before a phone number or a printed card number begins.
CARD = rf"{PRINTED}|(?<![0-9])[0-9](?:(?:[ -](?!{PHONE}|{PRINTED}))?[0-9]){{12,18}}(?![0-9])"
#: All but e-mail names begin with a digit, a plus or a bracket, so other places are left at once.
ANY = rf"{EMAIL}|(?=[0-9+(])(?:{'|'.join((ADDRESS, DAY, SOCIAL, PHONE, CARD))})"

#: Days from 1900-01-01 on that dates are permuted among: two parts of 270.
DAYS = 270 * 270


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is worked out once; named in a lambda, it would be anew for each element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def feistel(values: Column, radix: Column, key: str) -> Column:
    """Permute an array of numbers, each below the radix at its place."""

    def step(now: Column, turn: Column, radix: Column) -> Column:
        other = F.array_join(F.filter(now, lambda v, i: i % 2 != turn % 2).cast("array<string>"), ",")

        def shift(v: Column, i: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), i.cast("string"), other), 256)
            by = F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
            return F.when(i % 2 == turn % 2, (v + by) % F.get(radix, i)).otherwise(v)

        return F.transform(now, shift)

    turns = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return once(radix, lambda radix: F.aggregate(turns, values.cast("array<bigint>"), lambda now, turn: step(now, turn, radix)))


def _digits(text: Column) -> Column:
    return F.split(F.regexp_replace(text, "[^0-9]", ""), "").cast("array<bigint>")


def _written(like: Column, digits: Column) -> Column:
    """``digits`` written with the signs and spaces of ``like``."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))

    def add(done: Column, sign: Column, digits: Column) -> Column:
        number = sign.rlike("[0-9]")
        sign = F.when(number, F.get(digits, done["used"]).cast("string")).otherwise(sign)
        return F.struct(F.concat(done["text"], sign).alias("text"), (done["used"] + number.cast("int")).alias("used"))

    signs = F.split(like, "")
    return once(digits, lambda digits: F.aggregate(signs, start, lambda done, sign: add(done, sign, digits), lambda done: done["text"]))


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum of an array of digits; a valid card number's is a multiple of ten."""
    doubled = F.transform(F.reverse(digits), lambda d, i: F.when(i % 2 == 1, 2 * d - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(doubled, F.lit(0).cast("bigint"), lambda a, d: a + d)


def _card(found: Column, key: str) -> Column:
    """The number may be followed by another one, such as its three-digit code, which stays."""
    valid = lambda text: luhn_sum(_digits(text)) % 10 == 0
    shorter = F.regexp_extract(found, r"^(.*[0-9])[ -][0-9]+$", 1)
    long_enough = F.length(F.regexp_replace(shorter, "[^0-9]", "")) >= 13
    number = F.when(valid(found), found).when(long_enough & valid(shorter), shorter)

    def own(number: Column) -> Column:
        digits = _digits(number)
        middle = F.slice(digits, F.lit(2), F.size(digits) - 2)
        body = F.concat(F.slice(digits, 1, 1), feistel(middle, F.transform(middle, lambda _: F.lit(10)), key + "card"))
        check = lambda body: (10 - luhn_sum(F.concat(body, F.array(F.lit(0).cast("bigint")))) % 10) % 10
        return _written(number, once(body, lambda body: F.concat(body, F.array(check(body)))))

    def whole(number: Column) -> Column:
        return F.when(number.isNull(), found).otherwise(F.concat(own(number), F.substring(found, F.length(number) + 1, F.length(found))))

    return once(number, whole)


def _phone(found: Column, key: str) -> Column:
    digits = _digits(found)
    number = F.slice(digits, -10, 10)
    leads = lambda i: (i == 0) | (i == 3)  # area and exchange mostly start at 2 or above, and then still do
    first = F.transform(number, lambda d, i: F.when(leads(i) & (d >= 2), 2).otherwise(0))
    radix = F.transform(number, lambda d, i: F.when(~leads(i), 10).when(d >= 2, 8).otherwise(2))
    own = feistel(F.zip_with(number, first, lambda d, f: d - f), radix, key + "phone")
    own = F.zip_with(own, first, lambda d, f: d + f)
    return _written(found, F.concat(F.slice(digits, F.lit(1), F.size(digits) - 10), own))


def _social(found: Column, key: str) -> Column:
    digits = _digits(found)
    return _written(found, feistel(digits, F.transform(digits, lambda _: F.lit(10)), key + "social"))


def _address(found: Column, key: str) -> Column:
    parts = F.split(found, r"\.").cast("array<bigint>")
    own = feistel(parts, F.transform(parts, lambda _: F.lit(256)), key + "address")
    return F.when(F.forall(parts, lambda p: p < 256), F.array_join(own.cast("array<string>"), ".")).otherwise(found)


def _day(found: Column, key: str) -> Column:
    iso = found.substr(5, 1) == "-"
    day = F.coalesce(F.try_to_timestamp(found, F.lit("yyyy-MM-dd")), F.try_to_timestamp(found, F.lit("dd.MM.yyyy"))).cast("date")
    start = F.lit("1900-01-01").cast("date")
    number = F.datediff(day, start)
    parts = feistel(F.array(F.floor(number / 270), number % 270), F.array(F.lit(270), F.lit(270)), key + "day")
    own = F.date_add(start, once(parts, lambda parts: F.get(parts, F.lit(0)) * 270 + F.get(parts, F.lit(1))).cast("int"))
    written = F.when(iso, F.date_format(own, "yyyy-MM-dd")).otherwise(F.date_format(own, "dd.MM.yyyy"))
    return F.when(number.between(0, DAYS - 1), written).otherwise(found)


def _email(found: Column, key: str) -> Column:
    """Letters and digits before the @ are permuted within their kind."""
    codes = F.transform(F.split(F.substring_index(found, "@", 1), ""), lambda c: F.ascii(c))
    radix = F.transform(
        codes, lambda c: F.when(c.between(48, 57), 10).when(c.between(65, 90) | c.between(97, 122), 26).otherwise(1)
    )
    first = F.transform(codes, lambda c: F.when(c.between(48, 57), 48).when(c.between(65, 90), 65).when(c.between(97, 122), 97).otherwise(c))
    own = feistel(F.zip_with(codes, first, lambda c, f: c - f), radix, key + "email")
    own = F.array_join(F.zip_with(own, first, lambda v, f: F.char(v + f)), "")
    return F.concat(own, F.lit("@"), F.substring_index(found, "@", -1))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one value that :data:`ANY` found; one that is not valid stays as it is."""
    return (
        F.when(found.contains("@"), _email(found, key))
        .when(found.rlike(f"^(?:{DAY})$"), _day(found, key))
        .when(found.rlike(f"^(?:{ADDRESS})$"), _address(found, key))
        .when(found.rlike(f"^(?:{SOCIAL})$"), _social(found, key))
        .when(found.rlike(f"^(?:{PHONE})$"), _phone(found, key))
        .otherwise(_card(found, key))
    )


def pseudonymize(documents: DataFrame, key: str) -> DataFrame:
    """Documents with their personal values replaced in ``text``, and how many were (``replaced``).

    Card numbers must pass the Luhn check, addresses and dates must exist; dates outside
    1900-01-01 to 2099-08-01 stay.  A null text stays null with nothing replaced.  All other columns stay;
    where one is named ``replaced`` already, the count is ``replaced_values``.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    values, new = (next(n for k in range(len(documents.columns) + 1) if (n := f"{name}_{k}") not in documents.columns) for name in ("found", "own"))
    count = "replaced_values" if "replaced" in documents.columns else "replaced"
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    rows = documents.withColumn(values, F.when(F.col("text").rlike("[0-9@]"), found))
    rows = rows.withColumn(new, F.transform(values, lambda v: pseudonym(v, key)))
    between = F.split("text", ANY, -1)
    text = F.array_join(F.zip_with(between, F.col(new), lambda t, v: F.concat(t, F.coalesce(v, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with(values, new, lambda a, b: a != b), lambda x: x))
    return rows.withColumns(
        {
            "text": F.when(F.size(values) > 0, text).otherwise(F.col("text")),
            count: F.when(F.size(values) > 0, changed).otherwise(0),
        }
    ).drop(values, new)
