"""Finding personal data by anchor expansion.

An Aho-Corasick automaton finds the few places where personal data can be: at
signs, plus signs, digits, URL schemes and words that announce an account.  A
small parser for each kind then expands the anchor to its boundaries and
validates what it has found.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: No address, card or number continues past such a run.
NUMBER_RUN = re.compile(r"[0-9. -]+")
# A match never starts inside a run of digits, so looking back only saves time.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
URL = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+(?::[0-9]+)?(?:[/?#][^\s<>\"']*)?")
ACCOUNT_GAP = re.compile(r"(?:\s*(?:no\.?|number|nr\.?|#))?\s*[:=#]?\s*", re.IGNORECASE)
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
ACCOUNT_NUMBER = re.compile(r"[0-9](?:[ -]?[0-9]){5,16}(?![0-9])")
#: Words that announce an account number.
ACCOUNT_CUES = ("iban", "account", "acct", "konto", "compte", "cuenta")
SCHEMES = ("http://", "https://", "ftp://")

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def iban_valid(text: str) -> bool:
    """Whether the check digits of an international account number are right."""
    joined = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in joined[4:] + joined[:4])) % 97 == 1


def _email(text: str, at: int, free: int) -> Span | None:
    domain = DOMAIN.match(text, at + 1)
    start = at
    while start > free and text[start - 1] in LOCAL_PART:
        start -= 1
    return (start, domain.end(), "email") if domain and start < at else None


def _phone(text: str, at: int, free: int) -> Span | None:
    found = PHONE.match(text, at)
    if found and 10 <= sum(c.isdigit() for c in found[0]) <= 15:
        return at, found.end(), "phone"
    return None


def _url(text: str, at: int, free: int) -> Span | None:
    host = URL.match(text, text.index("://", at) + 3)
    return (at, host.start() + len(host[0].rstrip(".,;:!?)")), "url") if host else None


def _account(text: str, at: int, free: int) -> Span | None:
    cue_end = at
    while cue_end < len(text) and text[cue_end].isalpha():
        cue_end += 1
    start = ACCOUNT_GAP.match(text, cue_end).end()
    found = IBAN.match(text, start)
    number = found[0] if found else ""
    while number:
        if len(number) >= 15 and iban_valid(number):
            return start, start + len(number), "account"
        number = number.rpartition(" ")[0]  # words in capitals may follow it
    found = ACCOUNT_NUMBER.match(text, start)
    return (start, found.end(), "account") if found else None


def _numbers(text: str, start: int, end: int) -> Iterator[Span]:
    """Network addresses and cards in a run of digits, dots, spaces and hyphens."""
    for m in IP.finditer(text, start, end):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            yield m.start(), m.end(), "ip"
    for m in CARD.finditer(text, start, end):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield m.start(), m.end(), "card"


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    parsers: dict[str, Callable | None] = {"@": _email, "+": _phone} | dict.fromkeys("0123456789")
    for scheme in SCHEMES:
        parsers |= {scheme: _url, scheme.upper(): _url}
    for cue in ACCOUNT_CUES:
        parsers |= {cue: _account, cue.upper(): _account, cue.capitalize(): _account}
    for word, parse in parsers.items():
        found.add_word(word, (len(word), parse))
    found.make_automaton()
    return found


def find_spans(text: str | None) -> list[Span]:
    """All spans ``(start, end, kind)`` of a text in code points, end exclusive,
    by start and then by the order of ``KINDS``.

    Spans of one kind never overlap; spans of two kinds may.
    """
    spans: list[Span] = []
    free = dict.fromkeys(KINDS, 0)
    numbers_done = 0
    for last, (length, parse) in _anchors().iter(text or ""):
        at = last - length + 1
        if parse is None:
            if at >= numbers_done:
                numbers_done = NUMBER_RUN.match(text, at).end()
                spans += _numbers(text, at, numbers_done)
        elif span := parse(text, at, free["email"]):
            start, end, kind = span
            if start >= free[kind]:
                spans.append(span)
                free[kind] = end
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of ``kind``,
    ``start`` and ``end``.

    Kinds: ``email``; ``ip`` (four parts up to 255); ``card`` (14 to 19 digits
    that pass the Luhn check); ``phone`` (a plus sign and 10 to 15 digits);
    ``url``; ``account`` (after a word that announces it: an IBAN with right
    check digits, or 6 to 17 digits).  A null or empty text has no spans;
    repeated rows give repeated results.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for a, b, k in find_spans(t.as_py())] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, item)], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, spans array<struct<kind:string,start:int,end:int>>"
    return rows.mapInArrow(find, schema).withColumnRenamed("id", id_col)
