"""Personal data replaced by pseudonyms of the same format.

Numbers that pass their own validity rules (card checksums, address ranges,
calendar dates, phone forms) and mail addresses are replaced by a keyed
permutation of all values of that format: a Feistel network over the value's
number. The same value always gets the same pseudonym, so records stay linked
across documents, and nothing can be reversed without the key.
"""

from __future__ import annotations

import datetime as dt
import re
import secrets
from collections.abc import Callable
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.texts import map_texts, strings
from changeflow.sources.tables import read_table

#: Session setting with the key; without it every run draws its own.
KEY_SETTING = "spark.changeflow.pseudonyms.key"

ROUNDS = 8

#: Dates outside these years are unlikely to be about a person and stay as they are.
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

NUMBERS = re.compile(
    r"""(?<![\w.@+-])(?:
      (?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?!\.?\d)
    | (?P<iso>\d{4}-\d\d-\d\d)
    | (?P<day>\d\d?[./]\d\d?[./]\d{4})
    | (?P<social>\d{3}-\d\d-\d{4})
    | (?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,3}
        | \(\d{3}\)[ ]?\d{3}[ .-]\d{4} | \d{3}[.-]\d{3}[.-]\d{4})
    | (?P<card>\d(?:[ -]?\d){12,18})
    )(?![\w@-])""",
    re.VERBOSE | re.ASCII,
)

#: Country codes are 1 and 7, these, and others of three digits.
TWO_DIGIT_CODES = (
    "20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 "
    "60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98"
).split()

#: A mail address holds at most 64 characters before its sign.
LOCAL_PART = re.compile(r"[\w.%+-]{1,64}\Z")
DOMAIN = re.compile(r"[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of the numbers below ``size``.

    The network works on two halves below the root of ``size``; results beyond
    ``size`` are permuted again until they fall inside.
    """
    if size < 2:
        return value
    half = isqrt(size - 1) + 1
    while True:
        a, b = divmod(value, half)
        for i in range(ROUNDS):
            digest = blake2b(f"{kind}:{size}:{i}:{b}".encode(), key=key, digest_size=32).digest()
            a, b = b, (a + int.from_bytes(digest)) % half
        value = a * half + b
        if value < size:
            return value


def permute_digits(text: str, key: bytes, kind: str) -> str:
    """Permute the digits of ``text`` as one number; all other characters stay in place."""
    digits = re.sub(r"[^0-9]", "", text)
    fresh = iter(f"{permute(int(digits or 0), 10 ** len(digits), key, kind):0{len(digits)}}")
    return re.sub(r"[0-9]", lambda _: next(fresh), text)


def permute_letters(text: str, key: bytes, kind: str) -> str:
    """Permute the ASCII letters of ``text`` as one number, written in lower case."""
    letters = re.sub(r"[^a-z]", "", text.lower())
    number = 0
    for c in letters:
        number = number * 26 + ord(c) - 97
    number, fresh = permute(number, 26 ** len(letters), key, kind), []
    for _ in letters:
        number, c = divmod(number, 26)
        fresh.append(chr(97 + c))
    return re.sub(r"[A-Za-z]", lambda _: fresh.pop(), text)


def checksum(digits: str) -> int:
    """The last digit that makes a card number valid when put behind ``digits``."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (2 - i % 2)
        total += d - 9 * (d > 9)
    return -total % 10


def replace_card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"[ -]", "", text)
    if checksum(digits[:-1]) != int(digits[-1]) or len(set(digits)) == 1:
        return None
    body = permute_digits(text[:-1], key, "card")
    return body + str(checksum(re.sub(r"[ -]", "", body)))


def replace_ip(text: str, key: bytes) -> str | None:
    octets = [int(x) for x in text.split(".")]
    if max(octets) > 255:
        return None
    fresh = permute(int.from_bytes(bytes(octets)), 1 << 32, key, "ip").to_bytes(4)
    return ".".join(map(str, fresh))


def replace_date(text: str, key: bytes) -> str | None:
    fields = re.split(r"[./-]", text)
    year_first = len(fields[0]) == 4
    year, month, day = map(int, fields if year_first else reversed(fields))
    swapped = month > 12  # the month stands before the day
    try:
        number = dt.date(year, *((day, month) if swapped else (month, day))).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= number <= LAST_DAY:
        return None
    fresh = dt.date.fromordinal(FIRST_DAY + permute(number - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
    if year_first:
        return fresh.isoformat()
    mark = text[len(fields[0])]
    parts = (fresh.month, fresh.day) if swapped else (fresh.day, fresh.month)
    return f"{parts[0]:02}{mark}{parts[1]:02}{mark}{fresh.year}"


def replace_phone(text: str, key: bytes) -> str | None:
    """Keep the country code and permute the rest, which is the same number however it is grouped."""
    if not 7 <= len(re.sub(r"[^0-9]", "", text)) <= 15:
        return None
    at = 0
    if text[0] == "+":
        at = 2 if text[1] in "17" else 3 if text[1:3] in TWO_DIGIT_CODES else 4
    return text[:at] + permute_digits(text[at:], key, "phone")


def valid_social(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area[0] != "9" and group != "00" and serial != "0000"


def replace_social(text: str, key: bytes) -> str | None:
    if not valid_social(text):
        return None
    while not valid_social(text := permute_digits(text, key, "social")):
        pass
    return text


REPLACE: dict[str, Callable[[str, bytes], str | None]] = {
    "ip": replace_ip,
    "iso": replace_date,
    "day": replace_date,
    "social": replace_social,
    "phone": replace_phone,
    "card": replace_card,
}


def mail_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, sign and end of each mail address."""
    found, at = [], text.find("@")
    while at >= 0:
        local, domain = LOCAL_PART.search(text, max(0, at - 64), at), DOMAIN.match(text, at + 1)
        if local and domain:
            found.append((local.start(), at, domain.end()))
        at = text.find("@", at + 1)
    return found


def pseudonymise(text: str, key: bytes) -> tuple[str, list[dict]]:
    """The text with pseudonyms, and what was replaced: kind, start and end in the given text."""
    found = []
    for start, at, end in mail_spans(text):
        name, domain = text[start:at], text[at + 1 : end]
        host, _, top = domain.rpartition(".")
        fresh = [permute_digits(permute_letters(x.lower(), key, "mail"), key, "mail") for x in (name, host)]
        found.append((start, end, "mail", f"{fresh[0]}@{fresh[1]}.{top}"))
    for m in NUMBERS.finditer(text):
        if fresh := REPLACE[m.lastgroup](m[0], key):
            found.append((*m.span(), m.lastgroup, fresh))
    found.sort()
    parts, spans, at = [], [], 0
    for start, end, kind, fresh in found:
        if start >= at:
            parts += text[at:start], fresh
            spans.append({"kind": {"iso": "date", "day": "date"}.get(kind, kind), "start": start, "end": end})
            at = end
    return "".join(parts) + text[at:], spans


def pseudonymise_documents(
    docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text", keep: dict[str, str] | None = None
) -> DataFrame:
    """(doc_id, text, replaced): texts with pseudonyms and the places replaced in the given text.

    Texts without a digit or ``@`` pass through. NULL texts become empty.
    """

    def setup():
        def compute(texts: pa.Array) -> list:
            maybe = pc.match_substring_regex(texts, "[0-9@]")
            done = [pseudonymise(x, key) for x in strings(texts.filter(maybe))]
            fresh = pc.replace_with_mask(texts, maybe, pa.array([x for x, _ in done], pa.string()))
            spans = iter(done)
            return [fresh, pa.array([next(spans)[1] if m else [] for m in maybe.to_pylist()], SPANS)]

        return compute

    columns = "text string, replaced array<struct<kind: string, start: int, end: int>>"
    return map_texts(docs, setup, columns, id_col, text_col, keep)


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def session_key(spark: SparkSession) -> bytes:
    """The key of the session, or a fresh one: pseudonyms then match within one run only."""
    key = spark.conf.get(KEY_SETTING, None)
    return blake2b(key.encode(), digest_size=32).digest() if key else secrets.token_bytes(32)


def pseudonyms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and the places where that happened."""
    done = pseudonymise_documents(read_table(spark, tables_dir, "documents"), session_key(spark))
    return done.withColumn("n_replaced", F.size("replaced").cast("long"))
