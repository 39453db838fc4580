"""Personal data in texts: patterns propose, checksums confirm, context decides.

Regular expressions propose spans. Validators confirm them where the format has a
check: Luhn for card numbers, mod 97 for IBANs, value ranges for addresses. Each kind
starts from a score, and words within reach of a span raise it. E-mail addresses,
IP addresses, card numbers and phone numbers are certain enough to be reported
whatever their context; the other kinds need a score of `MIN_SCORE`.

Scans are linear in the length of a text. Offsets count code points, ends exclusive.
A NULL or empty text has no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A whole run of digits is taken even where no address follows, so that none is read twice.
ADDRESS = re.compile(r"([0-9]++(?:\.[0-9]+){3})|[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
        31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
SOCIAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
DIGIT = re.compile("[0-9]")
NOT_DIGITS = str.maketrans("", "", " ().+-")

KINDS = ("email", "ip", "card", "phone", "iban", "social")
#: Score without context, and the words nearby that raise it.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "social": 0.3}
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "server", "host"),
    "card": ("card", "credit", "visa", "payment", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "telefon", "fax"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "social": ("ssn", "social", "security", "taxpayer"),
}
CONTEXT_REACH = 60
CONTEXT_BONUS = 0.3
MIN_SCORE = 0.5
ALWAYS = frozenset(("email", "ip", "card", "phone"))

SPAN = "struct<kind: string, start: int, end: int, score: double>"


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(code: str) -> bool:
    turned = code[4:] + code[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from each @ outwards, which takes the leftmost longest local part in one pass."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = text[free:at]
        start = free + len(local.rstrip(LOCAL_PART))
        m = DOMAIN.match(text, at + 1) if start < at else None
        if m:
            yield start, m.end()
        free = m.end() if m else at + 1
        at = text.find("@", free)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Words in capitals may follow an IBAN and look like more of its groups, so its country tells where it ends."""
    m = IBAN.search(text)
    while m:
        start, free = m.start(), m.start() + 4
        ends = [i + 1 for i in range(start, m.end()) if text[i] != " "]
        length = IBAN_LENGTHS.get(text[start : start + 2], len(ends))
        for end in (ends[min(length, len(ends)) - 1], m.end()):
            if not text[end : end + 1].isalnum() and passes_mod97(text[start:end].replace(" ", "")):
                yield start, end
                free = end
                break
        m = IBAN.search(text, free)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    for start, end in _emails(text):
        yield "email", start, end
    if not DIGIT.search(text):
        return
    for m in ADDRESS.finditer(text):
        if m[1] and all(len(n := part.lstrip("0")) < 4 and int(n or 0) <= 255 for part in m[1].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = m[0].translate(NOT_DIGITS)
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(m[0].translate(NOT_DIGITS)) <= 15:
                yield "phone", *m.span()
    for start, end in _ibans(text):
        yield "iban", start, end
    for m in SOCIAL.finditer(text):
        yield "social", *m.span()


def personal_data(text: str | None) -> list[tuple[str, int, int, float]]:
    """Spans (kind, start, end, score), by start and then by kind."""
    found = []
    for kind, start, end in _proposed(text or ""):
        near = text[max(0, start - CONTEXT_REACH) : start] + " " + text[end : end + CONTEXT_REACH]
        words = re.findall("[a-z]+", near.lower())
        score = min(1.0, SCORES[kind] + CONTEXT_BONUS * any(w in CONTEXT[kind] for w in words))
        if kind in ALWAYS or score >= MIN_SCORE:
            found.append((kind, start, end, score))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def masked(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """The text with each stretch of personal data replaced by its kind in brackets."""
    out, at = [], 0
    for kind, start, end, _ in spans:
        if start >= at:
            out += text[at:start], f"[{kind}]"
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row with `pii`, the array of its spans. Nothing is shuffled."""

    @F.pandas_udf(f"array<{SPAN}>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end", "score"), s)) for s in personal_data(t)] for t in batch], dtype=object)

    return docs.withColumn("pii", spans(F.col(text)))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row with the personal data in its text replaced by placeholders; a NULL text stays NULL."""

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([masked(t, personal_data(t)) if t else t for t in batch], dtype=object)

    return docs.withColumn(text, clean(F.col(text)))
