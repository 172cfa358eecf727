"""Find licence notices in texts with ordered signature rules.

A keyword automaton runs over each text once; only rules with a keyword in the text are tried. Detections overlap, as
"licensed under the Apache License, version 2.0" also holds two shorter names. One that lies within another of the same
or a higher priority is dropped. Four plain phrases are always reported.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskroll.llm.license_rules import PHRASES, rules

SPAN = (
    T.StructType()
    .add("label", T.StringType())
    .add("first", T.LongType())
    .add("last", T.LongType())
    .add("phrase", T.BooleanType())
    .add("confidence", T.DoubleType())
)
FOUND = T.StructType().add("n_words", T.LongType()).add("spans", T.ArrayType(SPAN))
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PHRASE_CONFIDENCE = 0.5


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    """Finds the keywords of all rules; each leads to its rules' numbers."""
    tried: dict[str, list[int]] = {}
    for number, rule in enumerate(rules()):
        for keyword in rule.keywords:
            tried.setdefault(keyword, []).append(number)
    automaton = ahocorasick.Automaton()
    for keyword, numbers in tried.items():
        automaton.add_word(keyword, tuple(numbers))
    automaton.make_automaton()
    return automaton


@lru_cache(maxsize=1)
def _phrases() -> re.Pattern:
    return re.compile("(?<= )(?:" + "|".join(PHRASES) + ")(?= )")


def _outermost(found: list[tuple]) -> list[tuple]:
    """Drop each (start, end, rule number) that lies within one of the same or a higher priority.

    Going by start, longest first, a detection lies within an earlier one if that one ends no sooner; so one furthest
    end for each priority is all there is to remember.
    """
    kept, furthest = [], {}
    for start, end, number in sorted(found, key=lambda f: (f[0], -f[1], f[2])):
        priority = rules()[number].priority
        if all(end > far for other, far in furthest.items() if other <= priority):
            kept.append((start, end, number))
        furthest[priority] = max(end, furthest.get(priority, 0))
    return kept


def find_licenses(words: str) -> list[tuple[str, int, int, bool, float]]:
    """(label, first word, last word, phrase, confidence) of each detection, by place.

    ``words`` are a text's words with one blank before, between and after them.
    """
    numbers = {n for _, tried in _automaton().iter(words) for n in tried}
    found = _outermost([(*m.span(), n) for n in numbers for m in rules()[n].pattern.finditer(words)])
    detections = [(start, end, rules()[n].label, False, rules()[n].confidence) for start, end, n in found]
    detections += [(*m.span(), PHRASES[m[0]], True, PHRASE_CONFIDENCE) for m in _phrases().finditer(words)]
    result, at, word = [], 1, 0
    for start, end, label, phrase, confidence in sorted(detections):
        word, at = word + words.count(" ", at, start), start
        result.append((label, word, word + words.count(" ", start, end), phrase, confidence))
    return result


@F.pandas_udf(FOUND)
def _scan(texts: pd.Series) -> pd.DataFrame:
    spans = [[dict(zip(SPAN.names, span, strict=True)) for span in find_licenses(t)] for t in texts]
    return pd.DataFrame({"n_words": [max(t.count(" ") - 1, 0) for t in texts], "spans": spans})


def _spaced_words(text: Column) -> Column:
    """The words of a text in lower case (A-Z only), with one blank before, between and after them."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def with_licenses(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with two more columns: ``n_words`` of the text and its ``license_spans``.

    A span has a label, its first and last word (from 0), whether it is one of the plain phrases, and a confidence
    from 0 to 1. Spans go by place; a stretch may carry several. Null and empty texts have no words. Rows are handled
    one by one, so repeated rows and null ids need no care. Columns of these two names are replaced.
    """
    found = documents.withColumn("license_spans", _scan(_spaced_words(F.col(text))))
    return found.withColumns({"n_words": F.col("license_spans.n_words"), "license_spans": F.col("license_spans.spans")})
