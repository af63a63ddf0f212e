"""Replacing personal data by pseudonyms of the same format."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import bind, interleave, text_or_empty, with_struct_fields
from tillbook.llm.feistel import Feistel

# A value is not part of a longer word or of a longer number with dots.
_LEFT_BOUNDARY = r"(?<![0-9A-Za-z_])(?!(?<=\d\.)\d)"
_RIGHT_BOUNDARY = r"(?:(?![0-9A-Za-z_]|(?<=\d)\.\d)|(?=T\d\d:))"
# Every format has one of these characters, and most texts have none.
_PREFILTER_PATTERN = "[0-9@]"

# The years 1900 to 2099 have 73,049 days, which is 17 times 4,297.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_YEAR = r"(?:19|20)\d\d"

_EMAIL = r"[\p{L}\d_][\p{L}\d_.%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}"
_SSN = r"\d{3}-\d\d-\d{4}"
_IP_ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
_DATE_YEAR_FIRST = rf"{_YEAR}(?:-\d\d-|/\d\d/)\d\d"
_DATE_YEAR_LAST = rf"\d\d?(?:/\d\d?/|\.\d\d?\.){_YEAR}"
_CARD_THREE_GROUPS = r"\d{4}[ -]\d{6}[ -]\d{4,5}"
# No card of 16 digits begins with 0, 1 or 20, so lists of years are left alone.
_CARD_FOUR_GROUPS = r"(?![01]|20)\d{4}(?:[ -]\d{4}){3}"
# A number whose length is open ends where one of these begins.
_NEXT_VALUE = "|".join(
    (_EMAIL, _SSN, _IP_ADDRESS, _DATE_YEAR_FIRST, _DATE_YEAR_LAST, _CARD_THREE_GROUPS)
)

# The countries of the IBAN registry (ISO 13616), by the length of their account numbers.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class _PiiFormat:
    """How a kind of value is written. `disguise` gives null for one that fails validation."""

    kind: str
    pattern: str
    disguise: Callable[[Column, Feistel], Column]


def _extract_numbers(value: Column, pattern: str = r"\d+") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _permute_between(
    value: Column, feistel: Feistel, head: str = "", tail: str = ""
) -> Column:
    """Permute what lies between the patterns `head` and `tail`."""
    start, middle, end = (
        F.regexp_extract(value, f"^({head})(.*)({tail})$", i) for i in (1, 2, 3)
    )
    return F.concat(start, feistel.characters(middle), end)


def _pseudonymize_email(value: Column, feistel: Feistel) -> Column:
    return _permute_between(value, feistel, tail=r"\.[A-Za-z]+")


def _pseudonymize_phone(value: Column, feistel: Feistel) -> Column:
    return _permute_between(value, feistel, head=r"\+\d{1,3}\b|\+\d|1\b|")


def _luhn_check_digit(number: Column) -> Column:
    """The check digit that a card number should end in."""
    from_the_end = F.reverse(_extract_numbers(number, r"\d(?!$)"))
    weighted = F.transform(from_the_end, lambda digit, place: digit * (2 - place % 2))
    total = F.aggregate(
        weighted, F.lit(0), lambda so_far, n: so_far + n - 9 * (n > 9).cast("int")
    )
    return F.pmod(-total, F.lit(10)).cast("string")


def _pseudonymize_card(value: Column, feistel: Feistel) -> Column:
    def checked(number: Column) -> Column:
        return F.regexp_replace(number, F.lit(r"\d$"), _luhn_check_digit(number))

    moved = _permute_between(value, feistel, head=r"\d", tail=r"\d")
    return F.when(value.endswith(_luhn_check_digit(value)), bind(moved, checked))


def _pseudonymize_embedded_cards(value: Column, feistel: Feistel) -> Column:
    """Try every four groups in a row as a card, as other numbers may stand before or after one.

    Where valid cards overlap, all their groups are replaced. One that starts at a multiple of four
    groups goes first, so that cards side by side get the pseudonyms that they get alone.
    """

    def written(cards: Column) -> Column:
        def group(own: Column, place: Column) -> Column:
            def as_group(number: Column | int) -> Column:
                return F.substring(F.get(cards, place - number), 5 * number + 1, 4)

            return F.coalesce(*map(as_group, (place % 4, 3, 2, 1, 0)), own)

        groups = F.transform(F.split(value, "[ -]"), group)
        return F.when(
            F.exists(cards, F.isnotnull), interleave(F.split(value, r"\d+"), groups)
        )

    def disguised(four: Column) -> Column:
        return F.when(
            four.rlike(f"^{_CARD_FOUR_GROUPS}"), _pseudonymize_card(four, feistel)
        )

    fours = F.regexp_extract_all(value, F.lit(r"(?=(\d{4}(?:[ -]\d{4}){3}))\d{4}"), 1)
    return bind(F.transform(fours, disguised), written)


def _build_iban_pattern() -> str:
    """Groups end at their country's length. For an unknown country, all that follow are taken."""
    in_groups = []
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items():
        whole, rest = divmod(length - 4, 4)
        last = rf" [A-Z\d]{{{rest}}}" if rest else ""
        country = countries.replace(" ", "|")
        in_groups.append(rf"(?<=(?:{country})\d\d)(?: [A-Z\d]{{4}}){{{whole}}}{last}")
    any_length = r"[A-Z\d]{11,30}", r"(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?"
    return rf"[A-Z]{{2}}\d\d(?:{'|'.join((*in_groups, *any_length))})"


def _iban_check_digits(iban: Column) -> Column:
    """The two check digits that should follow the country code."""
    rotated = F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 2), F.lit("00"))
    symbols = F.regexp_extract_all(rotated, F.lit(r"\w"), 0)
    digits = _extract_numbers(
        F.concat_ws("", F.transform(symbols, lambda s: F.conv(s, 36, 10))), r"\d"
    )
    remainder = F.aggregate(
        digits, F.lit(0), lambda so_far, digit: (so_far * 10 + digit) % 97
    )
    return F.format_string("%02d", 98 - remainder)


def _pseudonymize_iban(value: Column, feistel: Feistel) -> Column:
    moved = _permute_between(value, feistel, head=r"\w{4}")
    checked = bind(moved, lambda iban: F.overlay(iban, _iban_check_digits(iban), 3, 2))
    return F.when(F.substring(value, 3, 2) == _iban_check_digits(value), checked)


def _pseudonymize_ssn(value: Column, feistel: Feistel) -> Column:
    """No part may be zero, and the area is below 900 and not 666."""

    def written(ranks: Column) -> Column:
        area = ranks[0] + 1 + (ranks[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", area, ranks[1] + 1, ranks[2] + 1)

    area, group, serial = (_extract_numbers(value)[i] for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    ranks = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return F.when(
        is_valid, bind(feistel.digits(ranks, F.lit([898, 99, 9999])), written)
    )


def _pseudonymize_ip_address(value: Column, feistel: Feistel) -> Column:
    """Each octet stays within 0 to 9, 10 to 99 or 100 to 255."""
    octets = _extract_numbers(value)
    lowest = F.transform(
        octets, lambda n: F.when(n < 10, 0).when(n < 100, 10).otherwise(100)
    )
    radices = F.transform(
        octets, lambda n: F.when(n < 10, 10).when(n < 100, 90).otherwise(156)
    )
    moved = feistel.digits(F.zip_with(octets, lowest, lambda n, low: n - low), radices)
    numbers = F.zip_with(moved, lowest, lambda n, low: (n + low).cast("string"))
    widths = F.transform(F.split(value, r"\."), lambda octet: F.length(octet))
    padded = F.zip_with(
        numbers, widths, lambda number, width: F.lpad(number, width, "0")
    )
    return F.when(F.array_max(octets) <= 255, F.array_join(padded, "."))


def _pseudonymize_date(value: Column, feistel: Feistel, order: str) -> Column:
    """`order` tells the places of year, month and day, as in "ymd"."""

    def written(digits: Column) -> Column:
        day = F.date_add(F.lit(_FIRST_DAY), digits[0] * _DAY_RADICES[1] + digits[1])
        parts = {"y": F.year(day), "m": F.month(day), "d": F.dayofmonth(day)}
        numbers = F.array(*(F.format_string("%02d", parts[part]) for part in order))
        return interleave(F.split(value, r"\d+"), numbers)

    iso = F.concat_ws(
        "-",
        *(_extract_numbers(value)[order.index(part)].cast("string") for part in "ymd"),
    )
    days = F.datediff(iso.try_cast("date"), F.lit(_FIRST_DAY))
    digits = F.array(F.floor(days / _DAY_RADICES[1]), days % _DAY_RADICES[1])
    moved = feistel.digits(digits, F.lit(list(_DAY_RADICES)))
    return F.when(days.isNotNull(), bind(moved, written))


# Where several formats fit at one place, the first that validates counts.
_PII_FORMATS = (
    _PiiFormat("email", _EMAIL, _pseudonymize_email),
    _PiiFormat("iban", _build_iban_pattern(), _pseudonymize_iban),
    _PiiFormat("card", rf"\d{{13,19}}|{_CARD_THREE_GROUPS}", _pseudonymize_card),
    _PiiFormat(
        "card",
        rf"{_CARD_FOUR_GROUPS}(?:[ -](?!{_NEXT_VALUE})\d{{4}}{_RIGHT_BOUNDARY})*+",
        _pseudonymize_embedded_cards,
    ),
    _PiiFormat("ssn", _SSN, _pseudonymize_ssn),
    _PiiFormat("ip_address", _IP_ADDRESS, _pseudonymize_ip_address),
    _PiiFormat("date", _DATE_YEAR_FIRST, partial(_pseudonymize_date, order="ymd")),
    _PiiFormat(
        "date", rf"\d\d?/\d\d?/{_YEAR}", partial(_pseudonymize_date, order="mdy")
    ),
    _PiiFormat("date", _DATE_YEAR_LAST, partial(_pseudonymize_date, order="dmy")),
    _PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        rf"|\+[1-9](?:\)?[ .-]?\(?\d){{7}}(?:(?! (?:{_NEXT_VALUE}))\)?[ .-]?\(?\d){{0,7}}",
        _pseudonymize_phone,
    ),
)
PII_KINDS = frozenset(each.kind for each in _PII_FORMATS)


def pseudonymize(
    docs: DataFrame, secret: str, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Replace the personal data in `text`, and list the replacements in `pseudonyms`.

    A value is found by its format and validated: cards by the Luhn sum, bank accounts modulo 97,
    social security numbers and IPv4 addresses by their ranges, dates by the calendar from 1900 to
    2099, phone numbers and e-mail addresses by their shape. It is then permuted among the valid
    values of its format. Under one `secret`, equal values thus get the same pseudonym in every
    document, whatever their separators, and different values of a format get different ones. Like
    any permutation, it leaves about one value per format as it is.

    Country codes, the first digit of a card and the top-level domain stay. Dates with slashes are
    read month first if they can be, and days and months are written with two digits. A card is
    found within a longer row of four-digit groups; the row is then listed as one value.

    `pseudonyms` holds `kind` and `pseudonym` in the order of the text, and never an original. Every
    row gives one row. A text without valid values, or a null one, stays as it is. Nothing is
    shuffled. Keys derived from the secret appear in the query plan, so guard the event log as you
    would the secret.
    """
    if not secret:
        raise ValueError("The secret must not be empty")
    if not kinds or not PII_KINDS.issuperset(kinds):
        raise ValueError(f"Choose one or more of {sorted(PII_KINDS)}")
    formats = [each for each in _PII_FORMATS if each.kind in kinds]
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(each.pattern for each in formats)}){_RIGHT_BOUNDARY}"

    def examined(value: Column) -> Column:
        unchanged = F.struct(
            F.lit(None).cast("string").alias("kind"), value.alias("pseudonym")
        )
        return F.coalesce(
            *(_build_replacement(value, each, secret) for each in formats), unchanged
        )

    def rewritten(found: Column) -> Column:
        text = interleave(F.split("text", pattern), found["pseudonym"])
        return F.struct(
            F.when(F.size(found) > 0, text).otherwise(F.col("text")).alias("text"),
            F.filter(found, lambda each: each["kind"].isNotNull()).alias("pseudonyms"),
        )

    searched = F.when(
        text_or_empty().rlike(_PREFILTER_PATTERN), F.col("text")
    ).otherwise("")
    values = F.regexp_extract_all(searched, F.lit(pattern), 0)
    return with_struct_fields(docs, bind(F.transform(values, examined), rewritten))


def _build_replacement(value: Column, form: _PiiFormat, secret: str) -> Column:
    """`kind` and `pseudonym`, or null unless the value is a valid one of this format."""

    def labelled(new: Column) -> Column:
        found = F.struct(F.lit(form.kind).alias("kind"), new.alias("pseudonym"))
        return F.when(new.isNotNull(), found)

    disguised = form.disguise(value, Feistel.derive(secret, form.kind))
    return F.when(value.rlike(f"^(?:{form.pattern})$"), bind(disguised, labelled))
