"""Personal data in text: patterns propose, checksums confirm, nearby words settle the rest.

Self-evident kinds (e-mail, IPv4 address, payment card, international phone number) are accepted on
their form and checksum alone. Weaker kinds start from a low score and need support: an account
number (IBAN) from the length its country prescribes and its mod-97 checksum, a social security number
or a national phone number from a context word such as "ssn" or "phone" close before or after it.

Every text is searched whole, in one pass without a shuffle. Null and empty texts have no spans,
repeated rows get equal results, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "local_phone")
CERTAIN = KINDS[:4]
ACCEPT = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.4

_EMAIL_TAIL = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starts at the head of a digit run and never gives digits back, so a very long number is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_HEAD = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
# Countries by the length of their account numbers.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = {
    country: re.compile(rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])")
    for length, countries in _IBAN_COUNTRIES.items()
    for country in countries.split()
}
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])\(?[0-9]{3,5}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9-])")
_DIGITS = re.compile(r"[0-9]")
_CONTEXT = {
    "iban": re.compile(r"\b(?:iban|account|konto|compte|cuenta|bank)\b", re.IGNORECASE),
    "ssn": re.compile(r"\b(?:ssn|social security|tax id)\b", re.IGNORECASE),
    "local_phone": re.compile(r"\b(?:phone|tel|telephone|mobile|call|fax|telefon|téléphone|teléfono)\b", re.IGNORECASE),
}
_START_SCORE = {"iban": 0.6, "ssn": 0.3, "local_phone": 0.2}


def luhn(digits: str) -> bool:
    """Whether the Luhn checksum of a digit string holds."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether the ISO 7064 mod-97 checksum of an IBAN holds."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _octet(number: str) -> bool:
    """Whether a digit string of any length is at most 255."""
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) < 256


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, looking only at the stretch around each @."""
    done = 0
    at = text.find("@")
    while at >= 0:
        tail = _EMAIL_TAIL.match(text, at)
        start = at
        while tail and start > done and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if tail and start < at:
            done = tail.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Stretches with the form and length of an account number; they may overlap."""
    for head in _IBAN_HEAD.finditer(text):
        pattern = _IBAN.get(head[0][:2])
        if pattern and (whole := pattern.match(text, head.start())):
            yield whole.span()


def _accepted(kind: str, text: str, start: int, end: int) -> bool:
    """Whether a weaker candidate's score, with its context, is high enough."""
    found = text[start:end]
    if kind == "iban" and not mod97(found.replace(" ", "")):
        return False
    if kind == "ssn" and (found[:3] in ("000", "666") or found[0] == "9" or found[4:6] == "00" or found[7:] == "0000"):
        return False
    near = text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS]
    return _START_SCORE[kind] + CONTEXT_BONUS * any(map(_CONTEXT[kind].search, near)) >= ACCEPT


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every span in code points, by kind in the order of KINDS, then start."""
    spans = [("email", *x) for x in _emails(text)]
    if _DIGITS.search(text):
        spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(_octet(p) for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
                spans.append(("card", *m.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
        taken = bytearray(len(text))
        for _, a, b in spans:
            taken[a:b] = b"x" * (b - a)
        numbers = {kind: (m.span() for m in pattern.finditer(text)) for kind, pattern in (("ssn", _SSN), ("local_phone", _LOCAL_PHONE))}
        for kind, found in {"iban": _accounts(text), **numbers}.items():
            for a, b in found:
                if not any(taken[a:b]) and _accepted(kind, text, a, b):
                    spans.append((kind, a, b))
                    taken[a:b] = b"x" * (b - a)
    return spans


def join_spans(spans: list[tuple[str, int, int]]) -> str:
    """Spans as kind:start:end, comma-joined."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans merge."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _scan(redacted: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("_text")
            found = [find_personal_data(x.as_py() or "") for x in texts]
            certain = [[s for s in spans if s[0] in CERTAIN] for spans in found]
            columns = {f"n_{kind}": pa.array([sum(s[0] == kind for s in spans) for spans in found], pa.int64()) for kind in KINDS}
            columns["base_sha256"] = pa.array([hashlib.sha256(join_spans(s).encode()).hexdigest() for s in certain], pa.string())
            columns["spans"] = pa.array([join_spans(s) for s in found], pa.string())
            if redacted:
                columns["redacted_text"] = pa.array(
                    [None if x.as_py() is None else redact(x.as_py(), s) for x, s in zip(texts, found)], pa.string()
                )
            keep = [i for i, name in enumerate(batch.schema.names) if name != "_text"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in keep] + list(columns.values()), [batch.schema.names[i] for i in keep] + list(columns)
            )

    return run


def scan_personal_data(
    docs: DataFrame, text: str = "text", carry: tuple[str, ...] = ("doc_id",), redacted: bool = True
) -> DataFrame:
    """The carried columns of every document, its counts per kind, its spans, and its redacted text."""
    source = docs.select(*carry, F.col(text).alias("_text"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema if f.name != "_text"]
    fields += [f"n_{kind} long" for kind in KINDS] + ["base_sha256 string", "spans string"]
    return source.mapInArrow(_scan(redacted), ", ".join(fields + ["redacted_text string"] * redacted))
