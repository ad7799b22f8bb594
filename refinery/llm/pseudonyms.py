"""Pseudonyms for personal values in text that keep each value's format.

A value is validated, then permuted within its own format by a keyed Feistel network: a phone number
becomes another phone number, a date another date, a card number another one with a right check
digit. The permutation depends on the value and the key alone, so equal values in different
documents stay linked, and two different values never become one. All of it is built from column
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROUNDS = 8
_EDGE = r"(?<![\w\p{L}.+-])"
_END = r"(?![\w])"
_EMAIL = r"[\w\p{L}\p{M}.+%-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
_ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_DATE = r"(?:\d{4}-\d\d-\d\d|\d\d?([./-])\d\d?\1\d{4})"
_CARD = r"\d(?:[ -]?\d){12,18}"
_PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]?\d{3,4}|\+\d{8,15}"
_SOCIAL = r"\d{3}-\d\d-\d{4}"
#: Countries by the length of their account numbers, which tells where a number ends before other capitals.
_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH DE GB GE IE ME RS",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNT = "|".join(rf"(?:{c.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{n - 4}}}(?!\w)" for n, c in _COUNTRIES.items())
_ACCOUNT += r"|[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,4})?"
#: No country code begins with 0, no North American area code with 0 or 1; years in a row are no number.
_NO_PHONE = r"\+0.*|\+1[ .-]\(?[01].*|\(?1\d\d\)?[ .-]\d{3}[ .-]?\d{4}|(?:19|20)\d\d(?:[ .-](?:19|20)\d\d)+|[^1-9]*"
_NO_SOCIAL = r"(?:000|666|9\d\d)-.*|\d{3}-00-.*|.*-0000"
_CREDENTIAL = r"AKIA[0-9A-Z]{16}|(?:password|token|secret)=[^\s\"']+|\"[0-9a-f]{40}\""
#: All values at once, longest formats first where one begins like another.
_VALUES = _EDGE + "(?:" + "|".join([_EMAIL, _ADDRESS + r"(?!\.?\d)", _DATE, _SOCIAL, _CARD, _PHONE, _ACCOUNT, _CREDENTIAL]) + ")" + _END

#: Days from this one on that are permuted among themselves: _DAYS squared, into August 2099.
_FIRST_DAY = "1900-01-01"
_DAYS = 270


def _keyed(key: str | Column, *parts: Column) -> Column:
    """A number below 2**32 that only holders of the key can compute."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def _feistel(left: Column, right: Column, shift) -> Column:
    """After all rounds, a struct of the two halves; ``shift`` moves one half by a keyed function of the other."""
    start = F.struct(left.alias("l"), right.alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, lambda a, n: F.struct(a["r"].alias("l"), shift(a["l"], a["r"], n).alias("r")))


def permute_number(value: Column, half: int, key: str | Column, low: int | None = None) -> Column:
    """A permutation of the whole numbers below ``half`` times ``low``, by default ``half`` squared."""
    value, low = value.cast("long"), low or half
    shift = lambda x, by, n: F.pmod(x + _keyed(key, n, by), F.when(n % 2 == 1, half).otherwise(low)).cast("long")
    done = lambda x: x["l"] * low + x["r"]
    return F.transform(F.array(_feistel(F.floor(value / low).cast("long"), value % low, shift)), done)[0]


def permute_characters(value: Column, key: str | Column) -> Column:
    """A permutation of texts of two or more ASCII letters and digits that keeps each one's kind and case."""

    def moved(character: Column, by: Column) -> Column:
        code = F.ascii(character)
        first = F.when(code < 58, 48).when(code < 91, 65).otherwise(97)
        return F.char(first + F.pmod(code - first + by, F.when(code < 58, 10).otherwise(26)))

    def shift(x: Column, by: Column, n: Column) -> Column:
        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(x)), lambda i: moved(F.substring(x, i, F.lit(1)), _keyed(key, n, i, by))), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = _feistel(F.substring(value, F.lit(1), middle), F.substring(value, middle + 1, F.length(value)), shift)
    return F.transform(F.array(halves), lambda x: F.concat(x["l"], x["r"]))[0]


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _plain(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9A-Za-z]", "")


def _in_format(value: Column, characters: Column) -> Column:
    """The value with its letters and digits replaced, in order, by those given."""
    place = lambda i: F.length(_plain(F.substring(value, F.lit(1), i)))
    put = lambda i: _bind(F.substring(value, i, F.lit(1)), lambda c: F.when(c.rlike("[0-9A-Za-z]"), F.substring(characters, place(i), F.lit(1))).otherwise(c))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), put), "")


def _characters(value: Column, key: str | Column) -> Column:
    return F.when(F.length(_plain(value)) < 2, value).otherwise(_bind(permute_characters(_plain(value), key), lambda x: _in_format(value, x)))


def _mail_name(value: Column, key: str | Column) -> Column:
    """The name of a mail address in its own format.

    One of a single letter or with letters beyond ASCII is written as two letters, two hyphens and its permuted UTF-8
    bytes. So is every name that begins like that, which keeps different names apart.
    """
    spelled = F.lower(F.hex(F.encode(value, "UTF-8")))
    own = (F.length(_plain(value)) >= 2) & ~value.rlike(r"[^\x00-\x7F]|^[a-z]{2}--")
    return F.when(own, _characters(value, key)).otherwise(F.concat(F.lit("xn--"), permute_characters(spelled, key)))


def _after(value: Column, prefix: str, key: str | Column) -> Column:
    """The value permuted but for what the pattern ``prefix`` matches at its start."""
    kept = F.regexp_extract(value, f"^(?:{prefix})", 0)
    return F.concat(kept, _characters(F.substring(value, F.length(kept) + 1, F.length(value)), key))


def _check_sum(digits: Column) -> Column:
    """The Luhn sum of a number whose check digit is still to come, modulo 10."""
    digit = lambda i: F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
    doubled = lambda i: F.when(i % 2 == 0, F.floor(digit(i) * 2 / 10).cast("int") + digit(i) * 2 % 10).otherwise(digit(i))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda a, i: a + doubled(i)) % 10


def _luhn(value: Column) -> Column:
    """Whether the check digit of a card number is right."""
    return _bind(_plain(value), lambda x: (_check_sum(F.substring(x, F.lit(1), F.length(x) - 1)) + F.substring(x, F.length(x), F.lit(1)).cast("int")) % 10 == 0)


def _card(value: Column, key: str | Column) -> Column:
    """Another number of the same length with a right check digit."""
    body = F.substring(_plain(value), F.lit(1), F.length(_plain(value)) - 1)
    end = lambda new: F.pmod(-_check_sum(new), F.lit(10)).cast("string")
    return _bind(_bind(permute_characters(body, key), lambda new: F.concat(new, end(new))), lambda x: _in_format(value, x))


def _mod_97(characters: Column) -> Column:
    """An account number, its first four characters moved to its end and letters read as 10 to 35, modulo 97."""
    number = lambda c: F.when(c < 58, c - 48).otherwise(c - 55)
    add = lambda a, c: F.when(c < 58, a * 10 + number(c)).otherwise(a * 100 + number(c)) % 97
    moved = F.concat(F.substring(characters, F.lit(5), F.length(characters)), F.substring(characters, 1, 4))
    codes = F.transform(F.sequence(F.lit(1), F.length(characters)), lambda i: F.ascii(F.substring(moved, i, F.lit(1))))
    return F.aggregate(codes, F.lit(0), add)


def _account(value: Column, key: str | Column) -> Column:
    """Another number of the same country with right check digits."""
    country = F.substring(value, 1, 2)
    checked = lambda new: F.concat(country, F.lpad((98 - _mod_97(F.concat(country, F.lit("00"), new))).cast("string"), 2, "0"), new)
    rest = _bind(_plain(value), lambda x: permute_characters(F.substring(x, F.lit(5), F.length(x)), key))
    return _bind(_bind(rest, checked), lambda x: _in_format(value, x))


def _social(value: Column, key: str | Column) -> Column:
    """Another number that can be given out: areas 001 to 899 but 666, no group 00 and no serial 0000."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    place = F.when(area > 666, area - 2).otherwise(area - 1) * 99 + group - 1
    number = permute_number(place.cast("long") * 9999 + serial - 1, 898 * 99, key, 9999)

    def write(x: Column) -> Column:
        area = F.floor(x / (99 * 9999)).cast("int") + 1
        parts = [(F.when(area >= 666, area + 1).otherwise(area), 3), (F.floor(x / 9999) % 99 + 1, 2), (x % 9999 + 1, 4)]
        return F.concat_ws("-", *[F.lpad(p.cast("string"), n, "0") for p, n in parts])

    return _bind(number, write)


def _day(value: Column) -> tuple[Column, Column, Column]:
    """The number of a day, NULL if it isn't in the calendar, and whether it is written year or month first."""
    parts = F.split(value, "[./-]")
    iso = F.length(parts[0]) == 4
    day = lambda y, m, d: F.try_to_date(F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0")), "yyyy-MM-dd")
    found = F.when(iso, day(parts[0], parts[1], parts[2])).otherwise(F.coalesce(day(parts[2], parts[1], parts[0]), day(parts[2], parts[0], parts[1])))
    month_first = ~iso & day(parts[2], parts[1], parts[0]).isNull()
    return F.datediff(found, F.lit(_FIRST_DAY).cast("date")), iso, month_first


def _date(value: Column, key: str | Column) -> Column:
    """Another day in the same notation."""
    mark = F.regexp_extract(value, r"[./-]", 0)
    number, iso, month_first = _day(value)
    dashed = lambda *order: lambda x: F.concat(F.date_format(x, order[0]), mark, F.date_format(x, order[1]), mark, F.date_format(x, order[2]))
    write = lambda x: F.when(iso, dashed("yyyy", "MM", "dd")(x)).when(month_first, dashed("MM", "dd", "yyyy")(x)).otherwise(dashed("dd", "MM", "yyyy")(x))
    return _bind(F.date_add(F.lit(_FIRST_DAY).cast("date"), permute_number(number, _DAYS, key).cast("int")), write)


def _network_address(value: Column, key: str | Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, x: a * 256 + x)
    byte = lambda x, n: F.shiftright(x, n).bitwiseAND(F.lit(255)).cast("string")
    return _bind(permute_number(number, 1 << 16, key), lambda x: F.concat_ws(".", *[byte(x, n) for n in (24, 16, 8, 0)]))


def valid_part(value: Column) -> Column:
    """How much of a text in one of the known formats is a possible value, from its start; NULL if nothing is.

    Card numbers need a right check digit, account numbers right check digits. Digits that follow a
    card number, such as its security code, may look like a part of it, so it is also tried without
    its last group.
    """
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    shorter = F.regexp_extract(value, r"^(.*\d)[ -]\d+$", 1)
    card = F.when(_luhn(value), value).when(shorter.rlike(f"^(?:{_CARD})$"), F.when(_luhn(shorter), shorter))
    return (
        F.when(value.contains("@") | whole(_ADDRESS), value)
        .when(whole(_DATE), F.when(_day(value)[0].between(0, _DAYS * _DAYS - 1), value))
        .when(whole(_SOCIAL), F.when(~whole(_NO_SOCIAL), value))
        .when(whole(_CARD), card)
        .when(whole(_PHONE), F.when(~whole(_NO_PHONE), value))
        .when(whole(_ACCOUNT), F.when(_mod_97(_plain(value)) == 1, value))
        .when(whole(_CREDENTIAL), value)
    )


def pseudonym(value: Column, key: str | Column) -> Column:
    """The pseudonym of one valid value in one of the known formats; other text stays."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    email = F.concat(_mail_name(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1))
    return (
        F.when(value.contains("@"), email)
        .when(whole(_ADDRESS), _network_address(value, key))
        .when(whole(_DATE), _date(value, key))
        .when(whole(_SOCIAL), _social(value, key))
        .when(whole(_CARD), _card(value, key))
        .when(whole(_PHONE), _after(value, r"(?:\+\d{1,3}[ .-]|\+)?\(?\d", key))
        .when(whole(_ACCOUNT), _account(value, key))
        .when(whole(_CREDENTIAL), _after(value, r"AKIA|\w+=", key))
        .otherwise(value)
    )


def replace_personal_values(docs: DataFrame, key: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id, its whole ``text`` with pseudonyms in place of personal values, and ``n_values``.

    Covers email and network addresses, calendar dates, card, phone, social security and bank account
    numbers, and credentials. What only looks like one, by its check digits or as no such number is given
    out, stays and isn't counted. ``key`` must stay secret: with it, every pseudonym can be turned back. It is read from
    a table of one row, so that plans and event logs don't show it.
    A null text stays null and has no values. One row for each input row, with no other input column.
    """
    secret = docs.sparkSession.createDataFrame([(key,)], "key string").scalar()
    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"), secret.alias("key"))
    found = F.when(F.col("text").rlike(_VALUES), F.regexp_extract_all("text", F.lit(_VALUES), F.lit(0))).otherwise(F.array().cast("array<string>"))
    rows = rows.withColumn("found", F.coalesce(found, F.array().cast("array<string>")))
    between = F.split("text", _VALUES)
    joined = F.array_join(F.transform(between, lambda x, i: F.concat(x, F.coalesce(F.get(F.col("new"), i), F.lit("")))), "")
    rows = rows.withColumn("valid", F.transform("found", valid_part))
    rest = lambda x, part: F.substring(x, F.length(part) + 1, F.length(x))
    new = F.zip_with("found", "valid", lambda x, part: F.when(part.isNull(), x).otherwise(F.concat(pseudonym(part, F.col("key")), rest(x, part))))
    return rows.withColumn("new", F.when(F.size("found") > 0, new)).select(
        F.col("id").alias(id_column), F.when(F.size("found") > 0, joined).otherwise(F.col("text")).alias("text"), F.size(F.array_compact("valid")).cast("long").alias("n_values")
    )
