"""Personal data: an Aho-Corasick automaton finds anchors in whole texts (at-signs, digits,
plus signs, URL schemes, words that announce an identifier), and a small parser per kind
expands each anchor to the full span and validates it."""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ("email", "ip", "card", "phone", "url", "account")
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
#: Words after which a password, key or account number may follow.
CUES = ("password", "passwd", "token", "secret", "api_key", "apikey", "account", "iban", "passport", "ssn")
SCHEMES = ("http://", "https://", "ftp://")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"(?:[^\s/?#@<>\"']*@)?[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+(?::[0-9]+)?(?:[/?#][^\s<>\"']*)?")
_ACCOUNT = re.compile(r"[\"']?[ \t]{0,3}[=:#][ \t]{0,3}[\"']?([A-Za-z0-9_+/-]{6,})")
#: A number that follows its cue without a sign between them, as in "account number 12345678".
_NUMBER = re.compile(r"(?:[ \t]{1,3}(?:number|no\.?|nr\.?))?[ \t:#]{1,3}([0-9]{6,})(?![0-9A-Za-z])", re.I)
_NUMBER_CUES = ("account", "iban", "passport", "ssn")
#: An IBAN, in one piece or in groups; its check digits tell where it ends.
_IBAN = re.compile(r"[ \t:=#]{1,4}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")


def _iban_end(text: str, start: int, end: int) -> int:
    """End of the longest IBAN from ``start`` on that ends before a blank or at ``end``, else 0."""
    while end > start:
        code = text[start:end].replace(" ", "")
        if len(code) < 15:
            return 0
        if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
            return end
        end = text.rfind(" ", start, end)
    return 0


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, patterns in {
        "email": "@",
        "phone": "+",
        "number": "0123456789",
        "url": SCHEMES,
        "account": [form for cue in CUES for form in {cue, cue.upper(), cue.capitalize()}],
    }.items():
        for pattern in patterns:
            automaton.add_word(pattern, (kind, len(pattern)))
    automaton.make_automaton()
    return automaton


def _local_start(text: str, floor: int, at: int) -> int:
    """Start of the run of local-part characters that ends before ``at``, not before ``floor``."""
    size = 64
    while True:
        part = text[max(floor, at - size) : at]
        run = len(part) - len(part.rstrip(_LOCAL))
        if run < len(part) or at - size <= floor:
            return at - run
        size *= 2


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of personal data, by start, then kind; spans of one kind don't overlap."""
    spans = []
    done = dict.fromkeys(KINDS, 0)

    def close(kind: str, start: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            spans.append((kind, start, end))

    for last, (anchor, length) in _anchors().iter(text):
        at = last + 1 - length
        if anchor == "number":
            if at >= done["card"] and (m := _CARD.match(text, at)):
                digits = _digits(m[0]) if m.end() - at < 40 else ""
                close("card", at, m.end(), 12 <= len(digits) <= 19 and _luhn(digits))
            run_start = at == done["ip"] or at == 0 or not "0" <= text[at - 1] <= "9"
            if at >= done["ip"] and run_start and (m := _IP.match(text, at)):
                parts = [part.lstrip("0") or "0" for part in m.groups()]
                close("ip", at, m.end(), all(len(part) <= 3 and int(part) <= 255 for part in parts))
        elif anchor == "email":
            start = _local_start(text, done["email"], at)
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                close("email", start, m.end(), True)
        elif anchor == "phone":
            if m := _PHONE.match(text, at):
                close("phone", at, m.end(), 9 <= len(_digits(m[0])) <= 15)
        elif anchor == "url":
            if at >= done["url"] and (m := _URL.match(text, last + 1)):
                close("url", at, last + 1 + len(m[0].rstrip(".,;:!?)")), True)
        elif last >= done["account"]:
            cue = text[at : last + 1].lower()
            if cue == "iban" and (m := _IBAN.match(text, last + 1)) and (end := _iban_end(text, m.start(1), m.end(1))):
                close("account", m.start(1), end, True)
            elif m := _ACCOUNT.match(text, last + 1):
                close("account", m.start(1), m.end(1), any("0" <= c <= "9" for c in m[1]))
            elif cue in _NUMBER_CUES and (m := _NUMBER.match(text, last + 1)):
                close("account", m.start(1), m.end(1), True)
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def personal_spans(text: Column) -> Column:
    """Spans of a text column in code points, end exclusive; null text has none."""

    @F.arrow_udf(SPANS_TYPE)
    def find(column: pa.Array) -> pa.Array:
        fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
        found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(t.as_py() or "")] for t in column]
        return pa.array(found, pa.list_(pa.struct(fields)))

    return find(text)


def redact(documents: DataFrame) -> DataFrame:
    """The documents with every span in ``text`` replaced by its kind in angle brackets;
    of overlapping spans the first names the whole stretch."""

    @F.arrow_udf("string")
    def replace(column: pa.Array) -> pa.Array:
        out = []
        for text in column.to_pylist():
            parts, at = [], 0
            for kind, start, end in find_spans(text or ""):
                if start >= at:
                    parts += [text[at:start], f"<{kind}>"]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pa.array(out, pa.string())

    return documents.withColumn("text", replace("text"))
