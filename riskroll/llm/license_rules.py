"""Signature rules for licence notices, in order of priority.

Rules are patterns over a text's words in lower case with single blanks between them, so ``GPL-3.0`` reads
``gpl 3 0``. Each licence family is stated once, with its names and versions; every version of it is looked for by its
tag, in a notice ("licensed under ...") and by its bare name. Sentences that only one licence holds are rules too.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

# Phrases that are always reported, even inside a longer detection, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Family, a word or phrase that all its names hold (alternatives divided by |), its names, and its versions.
FAMILIES = [
    ("agpl", "agpl|affero", "(?:gnu )?affero general public license|(?:gnu )?agpl", "1.0 3.0"),
    ("lgpl", "lgpl|lesser|library general", "(?:gnu )?(?:lesser|library) general public license|(?:gnu )?lgpl", "2.0 2.1 3.0"),
    ("gpl", "gpl|general public", "(?:gnu )?general public license|(?:gnu )?gpl", "1.0 2.0 3.0"),
    ("gfdl", "gfdl|free documentation", "(?:gnu )?free documentation license|gfdl", "1.1 1.2 1.3"),
    ("apache", "apache", "apache(?: software)? license|apache", "1.0 1.1 2.0"),
    ("mpl", "mpl|mozilla", "mozilla public license|mpl", "1.0 1.1 2.0"),
    ("epl", "epl|eclipse", "eclipse public license|epl", "1.0 2.0"),
    ("eupl", "eupl|european union", "european union public license|eupl", "1.0 1.1 1.2"),
    ("cddl", "cddl|common development", "common development and distribution license|cddl", "1.0 1.1"),
    ("cpl", "common public", "common public license", "1.0"),
    ("osl", "open software", "open software license", "1.0 2.0 2.1 3.0"),
    ("afl", "academic free", "academic free license", "1.1 1.2 2.0 2.1 3.0"),
    ("artistic", "artistic", "(?:perl )?artistic license", "1.0 2.0"),
    ("cc-by-nc-nd", "nc nd|noncommercial", "cc by nc nd|(?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?s", "2.0 2.5 3.0 4.0"),
    ("cc-by-nc-sa", "nc sa|noncommercial", "cc by nc sa|(?:creative commons )?attribution non ?commercial share ?alike", "2.0 2.5 3.0 4.0"),
    ("cc-by-nc", "by nc|noncommercial", "cc by nc|(?:creative commons )?attribution non ?commercial", "2.0 2.5 3.0 4.0"),
    ("cc-by-nd", "by nd|attribution no", "cc by nd|(?:creative commons )?attribution no ?deriv(?:ative)?s", "2.0 2.5 3.0 4.0"),
    ("cc-by-sa", "by sa|attribution share", "cc by sa|(?:creative commons )?attribution share ?alike", "2.0 2.5 3.0 4.0"),
    ("cc-by", "cc by|commons attribution", "cc by|creative commons attribution", "2.0 2.5 3.0 4.0"),
    ("cc0", "cc0|commons zero", "cc0|creative commons zero", "1.0"),
    ("odbl", "odbl|open database", "(?:odc )?open database license|odbl", "1.0"),
    ("odc-by", "odc by|data commons attribution", "odc by|open data commons attribution license", "1.0"),
    ("pddl", "pddl|public domain dedication", "(?:odc )?public domain dedication and license|pddl", "1.0"),
    ("ofl", "ofl|open font", "(?:sil )?open font license|(?:sil )?ofl", "1.0 1.1"),
    ("lppl", "lppl|latex project", "latex project public license|lppl", "1.0 1.1 1.2 1.3"),
    ("cecill", "cecill", "cecill(?: free software license agreement)?", "1.0 1.1 2.0 2.1"),
    ("php", "php license", "php license", "3.0 3.01"),
    ("psf", "python software|psf license", "python software foundation license|psf license", "2.0"),
    ("bsl", "boost software", "boost software license", "1.0"),
    ("busl", "business source|busl", "business source license|busl", "1.0 1.1"),
    ("sspl", "server side public|sspl", "server side public license|sspl", "1.0"),
    ("elastic", "elastic license", "elastic license", "1.0 2.0"),
    ("ecl", "educational community", "educational community license", "1.0 2.0"),
    ("upl", "universal permissive", "universal permissive license", "1.0"),
    ("mulanpsl", "mulan", "mulan (?:permissive software license|psl)|mulanpsl", "1.0 2.0"),
    ("zpl", "zope public", "zope public license", "1.1 2.0 2.1"),
    ("cpal", "common public attribution", "common public attribution license", "1.0"),
    ("bsd-2-clause", "bsd|freebsd", "(?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)(?: license)?", ""),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd)(?: license)?", ""),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)(?: license)?", ""),
    ("0bsd", "bsd", "0bsd|zero clause bsd(?: license)?", ""),
    ("bsd", "bsd", "bsd(?: style)? license", ""),
    ("mit-0", "mit", "mit 0|mit no attribution(?: license)?", ""),
    ("mit", "mit|expat", "(?:the )?(?:mit|expat)(?: x11)?(?: style)? license", ""),
    ("x11", "x11", "x11 license", ""),
    ("isc", "isc license", "isc license", ""),
    ("zlib", "zlib", "zlib(?: libpng)? license", ""),
    ("unlicense", "unlicense", "(?:the )?unlicense", ""),
    ("wtfpl", "wtfpl|do what the", "wtfpl|do what the fuck you want to public license", ""),
    ("ms-pl", "microsoft public|ms pl", "microsoft public license|ms pl", ""),
    ("ms-rl", "microsoft reciprocal|ms rl", "microsoft reciprocal license|ms rl", ""),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)? license", ""),
    ("postgresql", "postgresql license", "postgresql license", ""),
    ("openssl", "openssl license", "openssl license", ""),
    ("ruby", "ruby license", "ruby license", ""),
    ("vim", "vim license", "vim license", ""),
    ("sleepycat", "sleepycat", "sleepycat license", ""),
    ("qpl", "q public", "q public license", ""),
    ("beerware", "beerware|beer ware", "beer ?ware license", ""),
    ("json", "json license", "json license", ""),
    ("openrail", "openrail|responsible ai", "(?:creativeml |bigscience )?(?:bigcode )?open ?rail(?: m)?(?: license)?|responsible ai license", ""),
]

# Sentences of licence texts, with the licence that each belongs to.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "neither the name of the copyright holder nor the names of its contributors may be used": "bsd-3-clause",
    "all advertising materials mentioning features or use of this software must display": "bsd-4-clause",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "the origin of this software must not be misrepresented": "zlib",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis": "apache-2.0",
    "the person who associated a work with this deed has dedicated the work to the public domain": "cc0",
}

# Names that mean other things too, unless a version or the word "license" goes with them.
AMBIGUOUS = {"apache", "mpl", "epl"}

NOTICE = r"(?:licen[sc]ed|released|distributed|redistributed|available|published|provided|covered|shared)(?: it)? under (?:the )?(?:terms of )?(?:the |an? )?"


@dataclass(frozen=True)
class Rule:
    """A pattern, tried where one of its keywords occurs. ``priority`` counts from 0, the highest."""

    label: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    priority: int
    confidence: float


def _version(version: str) -> str:
    """``2.0`` as it is written after a name: v2, version 2.0, 2 0 ..."""
    major, minor = version.split(".")
    return rf"(?: license)?(?: ?v| version | ){major}" + (r"(?: 0)?" if minor == "0" else rf" {minor}")


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """All rules; of two with the same priority, the earlier goes first."""

    def rule(label: str, keywords: str, pattern: str, priority: int, confidence: float) -> Rule:
        return Rule(label, tuple(keywords.split("|")), re.compile(rf"(?<= )(?:{pattern})(?= )"), priority, confidence)

    tags, notices, names, plain = [], [], [], []
    for family, keywords, name, versions in FAMILIES:
        forms = [(f"{family}-{v}", f"(?:{name}){_version(v)}") for v in versions.split()]
        for label, pattern in [*forms, (family, name)]:
            tag = re.sub("[^a-z0-9]+", " ", label)
            tags.append(rule(label, "spdx", rf"spdx license identifier {tag}(?: only| or later)?", 0, 1.0))
            notices.append(rule(label, keywords, f"{NOTICE}(?:{pattern})", 1, 0.9))
            if label != family:
                names.append(rule(label, keywords, pattern, 2, 0.7))
            else:
                plain.append(rule(label, keywords, f"(?:{name})(?:(?<=license)| license)" if family in AMBIGUOUS else name, 3, 0.5))
    sentences = [rule(label, sentence, sentence, 1, 0.95) for sentence, label in SENTENCES.items()]
    return (*tags, *sentences, *notices, *names, *plain)
