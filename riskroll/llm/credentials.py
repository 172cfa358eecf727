"""Find credentials in texts: a keyword automaton marks places, anchored patterns read them, checksums confirm.

One pass of an Aho-Corasick automaton finds all keywords at once. The patterns are tried only where a keyword
begins, so their cost follows the keywords and not the text. Tokens whose format embeds a checksum count only
if it is right. Long hexadecimal keys carry no keyword and are found by their own scan.
"""

from __future__ import annotations

import re
import string
import zlib
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskroll.llm.spans import SPANS, as_rows

# Kinds in the order in which spans with one start are listed. The last two are checked by their checksum.
KINDS = ("assign", "access", "hex", "github", "npm")

_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_ASSIGN = re.compile(
    r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
# Keywords in lower case, and the kind that each may begin.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
    "api_key": "assign", "akia": "access", "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github",
    "ghr_": "github", "npm_": "npm",
}
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def checksum(body: str) -> str:
    """The CRC-32 of a token's random part as six base-62 digits, as such tokens end with."""
    value, digits = zlib.crc32(body.encode()), []
    for _ in range(6):
        value, rest = divmod(value, 62)
        digits.append(_BASE62[rest])
    return "".join(reversed(digits))


def find_secrets(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All (kind, start, end, plain) of a text by start, then kind; ``plain`` is false for checksummed tokens."""
    text = text or ""
    folded = text.lower()
    if len(folded) != len(text):  # a few letters grow in lower case; fold only what keeps its place
        folded = "".join(low if len(low := c.lower()) == 1 else c for c in text)
    found = [("hex", *m.span(), True) for m in _HEX.finditer(text)]
    done = dict.fromkeys(KINDS, 0)
    for start, kind in sorted((end - n + 1, kind) for end, (kind, n) in _automaton().iter(folded)):
        if start < done[kind]:
            continue
        if kind == "assign":
            m = _ASSIGN.match(text, start)
            keep = m and len(m[1]) >= 6
        elif kind == "access":
            m = _ACCESS.match(text, start)
            keep = m and m.end() - start >= 20
        else:
            m = _CHECKED.match(text, start)
            keep = m and checksum(m[1]) == m[2]
        if m:
            done[kind] = m.end()
        if keep:
            found.append((kind, start, m.end(), kind in ("assign", "access")))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


@F.pandas_udf(SPANS)
def secret_spans(texts: pd.Series) -> pd.Series:
    return pd.Series([as_rows(find_secrets(t)) for t in texts])


def with_secret_spans(documents: DataFrame, text: str = "text", spans: str = "secret_spans") -> DataFrame:
    """``documents`` with one more column: the secrets in the text (kind, start, end, plain), by start.

    Positions count characters (code points), ends are exclusive. Null and empty texts have none. Rows are
    handled one by one, so repeated rows and null ids need no care. A column named ``spans`` is replaced.
    """
    return documents.withColumn(spans, secret_spans(F.col(text)))
