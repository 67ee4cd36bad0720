"""Replace personal data in texts by pseudonyms of the same form.

Card numbers, social security numbers, phone numbers, IBANs, IPv4 addresses and
dates are checked first (check digits, ranges, calendar) and then permuted inside
their own format by a keyed Feistel network: a card number becomes another valid
card number, a date another date, with the same separators.  The permutation
depends on the secret and the value alone, so equal values get equal pseudonyms in
every document and different values different ones.  E-mail addresses have no
such format and get a keyed digest.

Everything is a column expression over one text: no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
#: Countries by the length of their IBANs.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}


def _iban_of_length(length: int, countries: str) -> str:
    fours, rest = divmod(length - 4, 4)
    return (rf"(?:{countries.replace(' ', '|')})\d{{2}}(?: ?[A-Z0-9]{{4}}){{{fours}}}"
            + (rf" ?[A-Z0-9]{{{rest}}}" if rest else ""))


# A country's own length comes first, so that a word or number after the IBAN is not taken for its end.
IBAN = (r"(?<![A-Za-z0-9])(?=[A-Z]{2}\d{2})(?:" + "|".join(_iban_of_length(*x) for x in IBAN_LENGTHS.items())
        + r"|[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
YEAR_FIRST = r"(?<![\d./-])(?:19|20)\d\d(?<y>[-/.])[01]\d\k<y>[0-3]\d(?![\d/-]|\.\d)"
YEAR_LAST = r"(?<![\d./-])[0-3]\d(?<z>[-/.])[0-3]\d\k<z>(?:19|20)\d\d(?![\d/-]|\.\d)"
IPV4 = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
SSN = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<![\d-])(?:\d{13,19}|\d{4}(?<c>[ -])\d{4}\k<c>\d{4}\k<c>\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?![\d-])"
PHONE = (r"(?<![\d+])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
         r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4})(?!\d)")
PERSONAL = "|".join((EMAIL, IBAN, YEAR_FIRST, YEAR_LAST, IPV4, SSN, CARD, PHONE))

#: Dates are permuted among the 270 * 271 days from this one, to May 2100.
FIRST_DAY, DAY_HALVES = "1900-01-01", (270, 271)


def pseudonymise(docs: DataFrame, secret: str, text: str = "text") -> DataFrame:
    """The same rows with personal data in the text replaced, plus `replaced`, the
    number of values replaced.

    Numbers that fail their check (a card number's last digit, an IBAN's remainder,
    a day that no month has) stay as they are.  NULL and empty texts come back as
    they are, with 0.  Dates with the year last are read day first when written with
    dots or when the first number is over 12, else month first.  An input column
    `replaced` is replaced.
    """
    kept = [c for c in docs.columns if c != "replaced"]
    whole = F.col(f"`{text}`")
    found = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        F.when(whole.rlike("[0-9@]"),
               F.regexp_extract_all(whole, F.lit(PERSONAL), F.lit(0))).alias("found"))
    named = found.select("row", "found", F.transform(
        "found", lambda x: F.coalesce(_pseudonym(x, secret), x)).alias("new"))
    changed = F.size(F.filter(F.arrays_zip("found", "new"), lambda x: x["found"] != x["new"]))
    counted = named.select("row", "new", F.greatest(F.lit(0), F.coalesce(changed, F.lit(0)))
                           .alias("replaced"))
    # The pieces between the matches and the pseudonyms alternate.
    old = F.col("row")[text]
    pieces = F.arrays_zip(F.split(old, PERSONAL, -1).alias("between"), F.col("new").alias("new"))
    woven = F.array_join(F.transform(
        pieces, lambda x: F.concat(x["between"], F.coalesce(x["new"], F.lit("")))), "")
    return counted.select(
        *[(F.when(F.col("replaced") > 0, woven).otherwise(old).alias(c) if c == text
           else F.col("row")[c].alias(c)) for c in kept], "replaced")


def permute(value: Column, left: Column | int, right: Column | int, kind: str,
            secret: str) -> Column:
    """Keyed permutation of 0 .. left*right-1 (below 2^63).

    The value is written as two mixed digits; in turn, each is shifted by a keyed
    function of the other, which can be undone, so no two values meet.
    """
    a, b = (x.cast("long") if isinstance(x, Column) else F.lit(x).cast("long")
            for x in (left, right))

    def shift(turn, half):
        digest = F.sha2(F.concat_ws("|", F.lit(secret), F.lit(kind), turn, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def step(s, turn):
        return F.when(turn % 2 == 0, F.struct(
            ((s["l"] + shift(turn, s["r"]) % a) % a).alias("l"), s["r"].alias("r"))
        ).otherwise(F.struct(
            s["l"].alias("l"), ((s["r"] + shift(turn, s["l"]) % b) % b).alias("r")))

    value = value.cast("long")
    start = F.struct(F.call_function("div", value, b).alias("l"), (value % b).alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step,
                       lambda s: s["l"] * b + s["r"])


def _pseudonym(value: Column, secret: str) -> Column:
    """The pseudonym of one match; NULL if the value fails its check."""
    return (F.when(value.contains("@"), _email(value, secret))
            .when(value.rlike("^[A-Z]"), _iban(value, secret))
            .when(value.rlike(YEAR_FIRST) | value.rlike(YEAR_LAST), _date(value, secret))
            .when(value.rlike(f"^{IPV4}$"), _ipv4(value, secret))
            .when(value.rlike(f"^{SSN}$"), _ssn(value, secret))
            .when(value.rlike(f"^{CARD}$"), _card(value, secret))
            .otherwise(_phone(value, secret)))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then(value)` with the value computed once."""
    return F.transform(F.array(value), then)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _refill(layout: Column, digits: Column) -> Column:
    """The layout with its digits, from the left, replaced by those given."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))
    return F.aggregate(
        F.split(layout, ""), start,
        lambda s, c: F.when(c.rlike("[0-9]"), F.struct(
            F.concat(s["out"], F.substring(digits, s["next"], F.lit(1))).alias("out"),
            (s["next"] + 1).alias("next"))
        ).otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["next"].alias("next"))),
        lambda s: s["out"])


def _permuted_digits(digits: Column, kind: str, secret: str) -> Column:
    """Up to 18 digits, permuted among the strings of their length."""
    n = F.length(digits)
    low = F.call_function("div", n, F.lit(2))
    return F.lpad(permute(digits, F.pow(F.lit(10), n - low), F.pow(F.lit(10), low), kind, secret)
                  .cast("string"), n, F.lit("0"))


def _email(value: Column, secret: str) -> Column:
    digest = F.sha2(F.concat_ws("|", F.lit(secret), F.lit("email"), F.lower(value)), 256)
    return F.concat(F.lit("u"), F.substring(digest, 1, 16), F.lit("@mail.invalid"))


def _luhn_digit(body: Column) -> Column:
    """The check digit that follows the digits of a card number."""
    doubled = F.transform(F.split(F.reverse(body), ""), lambda c, i: F.when(
        i % 2 == 0, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)
    ).otherwise(c.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda s, x: s + x)
    return ((10 - total % 10) % 10).cast("string")


def _card(value: Column, secret: str) -> Column:
    def new(digits):
        body = F.substring(digits, F.lit(1), F.length(digits) - 1)
        return F.when(F.right(digits, F.lit(1)) == _luhn_digit(body), _let(
            _permuted_digits(body, "card", secret),
            lambda b: _refill(value, F.concat(b, _luhn_digit(b)))))
    return _let(_digits(value), new)


def _phone(value: Column, secret: str) -> Column:
    """The last nine digits change, so that a number's country stays and the number
    is linked whether or not its country code is written."""
    def new(digits):
        n = F.least(F.length(digits), F.lit(9))
        return _refill(value, F.concat(
            F.substring(digits, F.lit(1), F.length(digits) - n),
            _permuted_digits(F.right(digits, n), "phone", secret)))
    return _let(_digits(value), new)


def _ssn(value: Column, secret: str) -> Column:
    """Among the numbers that can be issued: areas 001-899 without 666, no zero part."""
    parts = F.transform(F.split(value, "-"), lambda p: p.cast("long"))

    def new(p):
        area = p[0] - F.when(p[0] > 666, 2).otherwise(1)
        fits = p[0].between(1, 899) & (p[0] != 666) & (p[1] > 0) & (p[2] > 0)
        return F.when(fits, _let(
            permute((area * 99 + p[1] - 1) * 9999 + p[2] - 1, 898 * 99, 9999, "ssn", secret),
            lambda v: _let(F.call_function("div", v, F.lit(9999 * 99)), lambda a: F.format_string(
                "%03d-%02d-%04d", a + F.when(a >= 665, 2).otherwise(1),
                F.call_function("div", v, F.lit(9999)) % 99 + 1, v % 9999 + 1))))
    return _let(parts, new)


def _ipv4(value: Column, secret: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))

    def new(p):
        number = ((p[0] * 256 + p[1]) * 256 + p[2]) * 256 + p[3]
        return F.when(F.array_max(p) < 256, _let(
            permute(number, 65536, 65536, "ipv4", secret),
            lambda v: F.concat_ws(".", *[F.shiftright(v, s) % 256 for s in (24, 16, 8, 0)])))
    return _let(parts, new)


def _date(value: Column, secret: str) -> Column:
    def new(p):
        year_first = F.length(p[0]) == 4
        day_first = ~year_first & (value.contains(".") | (p[0] > "12"))
        written = F.when(year_first, F.concat_ws("-", p[0], p[1], p[2])).when(
            day_first, F.concat_ws("-", p[2], p[1], p[0])).otherwise(
            F.concat_ws("-", p[2], p[0], p[1]))
        day = F.datediff(F.try_to_date(written), F.lit(FIRST_DAY).cast("date"))
        moved = F.date_add(F.lit(FIRST_DAY).cast("date"),
                           permute(day, *DAY_HALVES, "date", secret).cast("int"))
        return _let(moved, lambda d: _refill(value, F.when(
            year_first, F.date_format(d, "yyyyMMdd")).when(
            day_first, F.date_format(d, "ddMMyyyy")).otherwise(F.date_format(d, "MMddyyyy"))))
    return _let(F.split(value, "[-/.]"), new)


def _iban(value: Column, secret: str) -> Column:
    def remainder(account, country, check):
        """Of the number that the account, country and check digits spell, by 97."""
        signs = F.split(F.concat(account, country, check), "")
        return F.aggregate(signs, F.lit(0), lambda r, c: F.when(
            c.rlike("[0-9]"), (r * 10 + F.ascii(c) - 48) % 97
        ).otherwise((r * 100 + F.ascii(c) - 55) % 97))

    def new(whole):
        country, account = F.substring(whole, 1, 2), F.substring(whole, F.lit(5), F.length(whole))

        def filled(digits):
            n = F.least(F.length(digits), F.lit(18))
            changed = F.concat(F.substring(digits, F.lit(1), F.length(digits) - n),
                               _permuted_digits(F.right(digits, n), "iban", secret))
            return _let(_refill(account, changed), lambda a: _refill(value, F.concat(
                F.lpad((98 - remainder(a, country, F.lit("00"))).cast("string"), 2, "0"),
                _digits(a))))
        fits = (remainder(account, country, F.substring(whole, 3, 2)) == 1) & account.rlike("[0-9]")
        return F.when(fits, _let(_digits(account), filled))
    return _let(F.regexp_replace(value, " ", ""), new)
