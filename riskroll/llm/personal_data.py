"""Find personal data in texts, also where it is disguised, and mask it.

Plain e-mail addresses, IPv4 addresses, card numbers and international phone numbers are found first. Then
small transducers rewrite disguises: look-alike characters, spelled digits, and "at" and "dot" in place of
their signs. Each keeps, for every character written, the source characters that it stands for. What the same
detectors find in the rewritten text is mapped back, so that every span counts characters of the source text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskroll.llm.spans import SPANS, as_rows
from riskroll.llm.storage import release_memory

KINDS = ("email", "ip", "card", "phone")

# Searching from the "@" keeps long runs of letters cheap; the local part is read backwards from there.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

# Cyrillic and Greek letters that look like Latin ones.
_LOOK_ALIKES = dict(
    zip(
        "АВЕЅІЈКМНОРСТУХаеоѕіјрсухԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοα",
        "ABESIJKMHOPCTYXaeosijpcyxdqwABEZHIKMNOPTYXoa",
        strict=True,
    )
)
_INVISIBLE = frozenset("\u00ad\u200b\u200c\u200d\u2060\ufeff")  # soft hyphen, zero-width characters
_DIGIT_WORDS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_SPELLED = "|".join(_DIGIT_WORDS)
_SPELLED_RUN = re.compile(
    rf"\b(?:plus[ ,-]+)?(?:{_SPELLED})(?:[ ,-]{{1,3}}(?:{_SPELLED}|dot|point|[0-9]+)){{3,}}\b", re.I | re.A
)
_SPELLED_PART = re.compile(r"[a-z]+|[0-9]|[ ,-]+", re.I | re.A)
_AT = r"\s{0,3}[\[({<]\s{0,3}(?:at|@)\s{0,3}[\])}>]\s{0,3}"
_DOT = r"\s{0,3}[\[({<]\s{0,3}(?:dot|\.)\s{0,3}[\])}>]\s{0,3}"
_BRACKETED = re.compile(rf"(?<=[A-Za-z0-9])(?:(?P<at>{_AT})|{_DOT})(?=[A-Za-z0-9])", re.I | re.A)
_SIGN = re.compile(r"[\[({<]\s{0,3}(?:at|@|dot|\.)\s{0,3}[\])}>]", re.I | re.A)  # in every match of the above, and quick to rule out
_NAME = r"[A-Za-z0-9_%+-]{1,64}"
_SPOKEN = re.compile(rf"(?<![\w.-]){_NAME}(?:(?: dot |\.){_NAME}){{0,4}}(?: at |@){_NAME}(?:(?: dot |\.){_NAME}){{1,5}}", re.I | re.A)
_SPOKEN_PART = re.compile(r" (at|dot) ", re.I | re.A)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    found = _DOMAIN.search(text)
    while found:
        start = found.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            done = found.end()
            yield start, done
            found = _DOMAIN.search(text, done)
        else:
            found = _DOMAIN.search(text, found.start() + 1)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost, non-overlapping spans of each kind, by kind and start; failing candidates are dropped whole."""
    spans = [("email", *s) for s in _emails(text)] if "@" in text else []
    if not _DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(_byte(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def _byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


class Rewritten:
    """A text and, for every character of it, the source span that the character stands for."""

    def __init__(self, text: str, begins: list[int] | range, ends: list[int] | range):
        self.text, self.begins, self.ends = text, begins, ends

    def replace(self, edits: list[tuple[int, int, str]]) -> Rewritten:
        """Put ``new`` in place of each (start, end, new); edits are sorted and do not overlap."""
        if not edits:
            return self
        text, begins, ends, done = [], [], [], 0
        for start, end, new in [*edits, (len(self.text), len(self.text), "")]:
            text += self.text[done:start], new
            begins += self.begins[done:start]
            ends += self.ends[done:start]
            begins += [self.begins[start]] * len(new) if new else []
            ends += [self.ends[end - 1]] * len(new) if new else []
            done = end
        return Rewritten("".join(text), begins, ends)


@lru_cache(maxsize=65536)
def _latin(char: str) -> str:
    """What a look-alike, a wide or styled letter, another script's digit or an invisible character stands for."""
    if char in _INVISIBLE:
        return ""
    if char in _LOOK_ALIKES:
        return _LOOK_ALIKES[char]
    if (digit := unicodedata.digit(char, None)) is not None and unicodedata.category(char) == "Nd":
        return str(digit)
    plain = unicodedata.normalize("NFKC", char)
    return plain if len(plain) == 1 and plain.isascii() else char


def _characters(source: Rewritten) -> Rewritten:
    if source.text.isascii():
        return source
    odd = {c for c in set(source.text) if not c.isascii() and _latin(c) != c}
    if not odd:
        return source
    return source.replace([(i, i + 1, _latin(c)) for i, c in enumerate(source.text) if c in odd])


def _digits(source: Rewritten) -> Rewritten:
    edits = []
    for run in _SPELLED_RUN.finditer(source.text):
        for part in _SPELLED_PART.finditer(source.text, *run.span()):
            word = part[0].lower()
            new = {"plus": "+", "dot": ".", "point": "."}.get(word) or _DIGIT_WORDS.get(word)
            edits.append((*part.span(), new or (word if word.isdigit() else "")))
    return source.replace(edits)


def _signs(source: Rewritten) -> Rewritten:
    if _SIGN.search(source.text):
        source = source.replace([(*m.span(), "@" if m["at"] else ".") for m in _BRACKETED.finditer(source.text)])
    if " dot " not in source.text.lower():
        return source
    edits = []
    for m in _SPOKEN.finditer(source.text):
        for part in _SPOKEN_PART.finditer(source.text, *m.span()):
            edits.append((*part.span(), "@" if part[1].lower() == "at" else "."))
    return source.replace(edits)


TRANSDUCERS: tuple[Callable[[Rewritten], Rewritten], ...] = (_characters, _digits, _signs)


def find_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All (kind, start, end, plain) of a text, by kind and start; a disguised span overlaps no plain one of its kind."""
    text = text or ""
    plain = plain_spans(text)
    source = rewritten = Rewritten(text, range(len(text)), range(1, len(text) + 1))
    for transducer in TRANSDUCERS:
        rewritten = transducer(rewritten)
    found = [(*s, True) for s in plain]
    if rewritten is not source:
        for kind, start, end in plain_spans(rewritten.text):
            start, end = rewritten.begins[start], rewritten.ends[end - 1]
            if not any(k == kind and s < end and start < e for k, s, e in plain):
                found.append((kind, start, end, False))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


@F.pandas_udf(SPANS)
def personal_spans(texts: pd.Series) -> pd.Series:
    release_memory()
    return pd.Series([as_rows(find_spans(t)) for t in texts])


def masked(text: str | None) -> str | None:
    """The text with every span of personal data replaced by its kind; of spans that overlap, the first counts."""
    done, parts = 0, []
    for kind, start, end, _ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += text[done:start], f"<{kind}>"
        done = max(done, end)
    return "".join(parts) + text[done:] if parts else text


@F.pandas_udf(StringType())
def _masked(texts: pd.Series) -> pd.Series:
    release_memory()
    return pd.Series([masked(t) for t in texts], dtype=object)


def with_personal_spans(documents: DataFrame, text: str = "text", spans: str = "personal_spans") -> DataFrame:
    """``documents`` with one more column: the text's spans (kind, start, end, plain), by kind and start.

    Positions count characters (code points), ends are exclusive. Null and empty texts have no spans. Rows are
    handled one by one, so repeated rows and null ids need no care. A column named ``spans`` is replaced.
    """
    return documents.withColumn(spans, personal_spans(F.col(text)))


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with every span of personal data in ``text`` replaced by its kind, as in ``<email>``.

    Null texts stay null, and the other columns stay as they are.
    """
    return documents.withColumn(text, _masked(F.col(text)))  # finding and masking in one go takes one Python worker, not two
