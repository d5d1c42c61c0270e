"""Pseudonyms for personal data that keep its format.

A value is validated, numbered within the set of all values of its format, and
moved to another number of that set by a keyed Feistel permutation. The
pseudonym is therefore as valid as the value, equal values get equal pseudonyms
in every document, different values different ones, and who holds the key can
undo it.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.llm.frames import on_workers, texts

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1), datetime.date(2099, 12, 31)
EMAIL = re.compile(r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", re.ASCII)
# Characters of an IBAN, by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_of(length: int, countries: str) -> str:
    """Pattern of an IBAN of just that length, in groups of four."""
    groups, rest = divmod(length - 4, 4)
    return rf"(?:{countries.replace(' ', '|')})\d\d(?:\x20?[A-Z0-9]{{4}}){{{groups}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else "")


IBAN = "|".join(_iban_of(*item) for item in IBAN_LENGTHS.items())
# Usual groupings of a phone number's digits after the plus sign. A number after a space is no part of them.
PHONE = r"""\d{10,15}
    | \d{1,3}[\x20.-]?\(\d{2,4}\)[\x20.-]?\d{3,4}[\x20.-]\d{4}
    | \d{1,3}[\x20.-]\d{2,3}[\x20.-]\d{3,4}[\x20.-]\d{4}
    | \d{1,3}[\x20.-]\(?\d{2,3}\)?[\x20.-]\d{3}(?:[\x20.-]\d\d){2}
    | \d{1,3}(?:[\x20.-]\d{3}){3}
    | \d{2,3}[\x20.-]\d{3}(?:[\x20.-]\d\d){3}
    | \d{2,3}(?:[\x20.-]\d\d){4,5}"""
# Other countries' IBANs and other groupings of phone numbers are taken as far as they may reach.
NUMBERS = re.compile(
    r"""(?P<ip>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))
      | (?P<date>(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\w/-]))
      | (?P<iban>(?<!\w)(?=[A-Z]{2}\d\d)(?:(?:IBAN)|[A-Z]{2}\d\d(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)(?!\w))
      | (?P<card>(?<![\w+])\d{4}(?:[\x20-]?\d{4}){2}[\x20-]?\d{1,7}(?!\w)|(?<![\w+])\d{4}[\x20-]\d{6}[\x20-]\d{5}(?!\w))
      | (?P<ssn>(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-]))
      | (?P<phone>(?<!\w)\+(?:(?:PHONE)(?![\w]|[.-]\d)|\d{1,3}(?:[\x20.-]?\(?\d{2,4}\)?){2,5}(?!\w))|(?<!\w)\(?\d{3}\)?[\x20.-]\d{3}[\x20.-]\d{4}(?!\w))
    """.replace("IBAN", IBAN).replace("PHONE", PHONE),
    re.VERBOSE | re.ASCII,
)


def permute(number: int, size: int, key: bytes, kind: str, undo: bool = False) -> int:
    """The place of ``number`` among ``0 .. size - 1`` after a keyed permutation of them."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    width = (half + 7) // 8

    def turn(r: int, right: int) -> int:
        text = b"%d %d %s" % (r, size, kind.encode())
        digest = hashlib.shake_128(b"%d:" % len(key) + key + text + b":" + right.to_bytes(width, "big")).digest(width)
        return int.from_bytes(digest, "big") & mask

    while True:
        left, right = number >> half, number & mask
        for r in range(ROUNDS):
            if undo:
                left, right = right ^ turn(ROUNDS - 1 - r, left), left
            else:
                left, right = right, left ^ turn(r, right)
        number = left << half | right
        if number < size:
            return number


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    doubled = [int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _refill(template: str, characters: str) -> str:
    """``template`` with its letters and digits replaced in order."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in template)


def _characters(value: str, key: bytes, kind: str, undo: bool) -> str:
    """Permute letters and digits, each within its own kind of character."""
    alphabets = [
        string.digits if c.isdigit() else string.ascii_lowercase if c.islower() else string.ascii_uppercase for c in value
    ]
    number, size = 0, 1
    for c, alphabet in zip(value, alphabets):
        number, size = number * len(alphabet) + alphabet.index(c), size * len(alphabet)
    number = permute(number, size, key, kind, undo)
    new = []
    for alphabet in reversed(alphabets):
        number, k = divmod(number, len(alphabet))
        new.append(alphabet[k])
    return "".join(reversed(new))


def _ip(value, key, undo):
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255:
        return None
    number = permute(int.from_bytes(bytes(parts), "big"), 2**32, key, "ip", undo)
    return ".".join(map(str, number.to_bytes(4, "big")))


def _date(value, key, undo):
    form = "%Y-%m-%d" if value[4] == "-" else f"%d{value[2]}%m{value[2]}%Y"
    try:
        day = datetime.datetime.strptime(value, form).date()
    except ValueError:
        return None
    if not FIRST_DAY <= day <= LAST_DAY:
        return None
    days = permute((day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, key, "date", undo)
    return (FIRST_DAY + datetime.timedelta(days)).strftime(form)


def _iban(value, key, undo):
    plain = value.replace(" ", "")
    check = lambda rest, digits: int("".join(str(int(c, 36)) for c in rest + plain[:2] + digits)) % 97
    if not 15 <= len(plain) <= 34 or check(plain[4:], plain[2:4]) != 1:
        return None
    rest = _characters(plain[4:], key, "iban " + plain[:2], undo)
    return _refill(value, f"{plain[:2]}{98 - check(rest, '00'):02d}{rest}")


def _card(value, key, undo):
    digits = "".join(filter(str.isdigit, value))
    if luhn_digit(digits[:-1]) == digits[-1]:
        body = _characters(digits[:-1], key, "card", undo)
        return _refill(value, body + luhn_digit(body))
    # Long numbers without a valid check digit stay without one.
    wrong = (int(digits[-1]) - int(luhn_digit(digits[:-1]))) % 10
    body = _characters(digits[:-1], key, "number", undo)
    return _refill(value, body + str((int(luhn_digit(body)) + wrong) % 10))


def _digits(kind):
    return lambda value, key, undo: _refill(value, _characters("".join(filter(str.isdigit, value)), key, kind, undo))


def _email(value, key, undo):
    name, at, site = value.rpartition("@")
    site, dot, top = site.rpartition(".")
    plain = "".join(filter(str.isalnum, name + site))
    return _refill(name + at + site, _characters(plain, key, "email", undo)) + dot + top


PSEUDONYMS = {
    "ip": _ip, "date": _date, "iban": _iban, "card": _card, "ssn": _digits("ssn"), "phone": _digits("phone"), "email": _email,
}


def rewrite(text: str, key: bytes, undo: bool = False) -> tuple[str, Counter]:
    """``text`` with all personal data exchanged, and how many values of each kind it held."""
    found: Counter = Counter()

    def exchange(match: re.Match) -> str:
        kind = match.lastgroup or "email"
        new = PSEUDONYMS[kind](match[0], key, undo)
        found[kind] += new is not None
        return match[0] if new is None else new

    if "@" in text:
        text = EMAIL.sub(exchange, text)
    if re.search(r"[0-9]{2}|[0-9]\.", text):
        text = NUMBERS.sub(exchange, text)
    return text, found


def pseudonymize(docs: DataFrame, key: bytes, undo: bool = False) -> DataFrame:
    """``doc_id, text, n_replaced, kinds`` for every row of ``docs``.

    ``kinds`` lists what was found, sorted and comma-joined. With ``undo`` the
    original texts return. A null or empty text gives an empty one; rows
    without personal data keep their text as it is.
    """
    on_workers(docs.sparkSession)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [rewrite(text, key, undo) for text in batch.column("text").to_pylist()]
            columns = [
                batch.column("doc_id"),
                pa.array([text for text, _ in done], pa.string()),
                pa.array([found.total() for _, found in done], pa.int64()),
                pa.array([",".join(sorted(+found)) for _, found in done], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_replaced", "kinds"])

    return texts(docs).mapInArrow(apply, "doc_id long, text string, n_replaced long, kinds string")
