"""Finding licence statements with ordered signature rules.

A rule is a pattern over a text's words, a label, a priority and a keyword: a
word or the beginning of one that every match holds.  A rule only runs on texts
with its keyword, so most texts run none.  Where detections overlap, one that
lies inside another of the same or a higher priority is dropped: "gnu lesser
general public license version 3" is one LGPL statement, not also a GPL one.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
lower case.  A NULL or empty text has no words and no detection.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases whose every occurrence counts, and their labels.
BASE_PHRASES = {b"mit license": "mit", b"apache license": "apache", b"general public license": "gpl"}

# Label, a word that the name always holds, the licence's name in words, and its short form.
# Names and short forms are patterns; a short form begins with plain letters.
LICENSES = """
agpl | affero | gnu affero general public license | agpl
agpl | affero | affero gpl | affero gpl
lgpl | lesser | gnu lesser general public license | lgpl
lgpl | library | gnu library general public license | lgpl
lgpl | lesser | lesser gpl | lesser gpl
lgpl | library | library gpl | library gpl
gfdl | documentation | gnu free documentation license | gfdl
gpl | general | gnu general public license | gpl
apache | apache | apache( software)? license | apache
mit | mit | mit license | mit
mit-0 | attribution | mit no attribution license | mit 0
bsd | bsd | (new|modified|revised|simplified) bsd license | bsd [0234] clause
bsd | bsd | bsd license | bsd
isc | isc | isc license | isc
mpl | mozilla | mozilla public license | mpl
epl | eclipse | eclipse public license | epl
eupl | european | european union public licen[cs]e | eupl
cddl | distribution | common development and distribution license | cddl
cpl | common | common public license | cpl
cpal | attribution | common public attribution license | cpal
artistic | artistic | artistic license | artistic
bsl | boost | boost software license | bsl
busl | business | business source license | busl
sspl | server | server side public license | sspl
elastic | elastic | elastic license | elastic
zlib | zlib | zlib( libpng)? license | zlib
libpng | libpng | libpng license | libpng
unlicense | unlicense | unlicense | unlicense
wtfpl | want | do what the fuck you want to public license | wtfpl
cc-by-sa | sharealike | creative commons attribution sharealike | cc by sa
cc-by-nc | noncommercial | creative commons attribution noncommercial | cc by nc
cc-by-nd | creative | creative commons attribution noderiv\\w* | cc by nd
cc-by | commons | creative commons attribution | cc by
cc0 | creative | creative commons (zero|cc0) | cc0
odbl | database | open (data commons open )?database license | odbl
ofl | font | sil open font license | ofl
python | python | python software foundation license | psf
php | php | php license | php
ruby | ruby | ruby license | ruby
perl | perl | perl license | perl
postgresql | postgresql | postgresql licen[cs]e | postgresql
openssl | openssl | openssl license | openssl
w3c | w3c | w3c software( notice and)? license | w3c
ncsa | illinois | university of illinois( ncsa)? open source license | ncsa
afl | academic | academic free license | afl
osl | open | open software license | osl
ms-pl | microsoft | microsoft public license | ms pl
ms-rl | microsoft | microsoft reciprocal license | ms rl
upl | universal | universal permissive license | upl
blueoak | oak | blue oak model license | blueoak
mulan | mulan | mulan permissive software license | mulanpsl
cecill | cecill | cecill( free software)? licen[cs]e | cecill
qpl | public | q public license | qpl
vim | vim | vim license | vim
x11 | x11 | x11 license | x11
tcl | tcl | tcl tk license | tcl
json | json | json license | json
beerware | license | beer ?ware license | beerware
openrail | openrail | (bigscience )?openrail( m)? license | openrail
llama | llama | llama \\d( \\d)? community license( agreement)? | llama
""".strip()

# A release number, also glued to what it follows: "gplv3", "gpl 3", "gpl version 3".
RELEASE = r"( ?v ?\d+| version \d+| ?\d+)( \d+)?"
VERSION = r"( agreement)?({release})?( \d+)?( or( \(at your option\))? (any )?later( version)?)?".format(release=RELEASE)
# How a licence is named, from the clearest statement to the barest mention.
WORDINGS = [
    (5, 0.99, r"spdx license identifier {short}({release})?( only| or later)?"),
    (4, 0.95, r"(licensed|released|distributed|available|published|provided) under( the)?( terms of( the)?)? ({name}|(gnu )?{short}( license)?){version}"),
    (3, 0.9, r"{name}{version}"),
    (2, 0.8, r"{bare}( licen[cs]ed?)?"),
    (1, 0.7, r"(gnu )?{short}({release})? licen[cs]ed?"),
]
# A bare mention needs a number or "gnu".  Where the short form is also a product's
# name, as in "apache2" or "php version 8", only a separate number counts.
BARE_ABBREVIATION = r"((gnu )?{short}{release}|gnu {short})"
BARE_PRODUCT = r"{short} (v\d+|\d+)( \d+)?"


@dataclass(frozen=True)
class Rule:
    """One signature; rules of a higher priority win over what they contain.

    ``keyword`` begins with a space, and ends with one if it is a whole word.
    """

    label: str
    keyword: bytes
    priority: int
    confidence: float
    pattern: re.Pattern


def signature_rules() -> list[Rule]:
    """All rules, highest priority first: every wording of every licence, and statements without a name."""
    rules = []
    for line in LICENSES.splitlines():
        label, keyword, name, short = (part.strip() for part in line.split(" | "))
        begins = short.split()[0]
        bare = (BARE_PRODUCT if begins in re.findall(r"\w+", name) else BARE_ABBREVIATION).format(short=short, release=RELEASE)
        for priority, confidence, wording in WORDINGS:
            pattern = wording.format(name=name, short=short, version=VERSION, release=RELEASE, bare=bare)
            key = {5: " spdx ", 4: " under ", 3: f" {keyword} "}.get(priority, f" {begins}")
            rules.append(Rule(label, key.encode(), priority, confidence, re.compile(f"(?<= )(?:{pattern})(?= )".encode())))
    texts = {
        "mit": "permission is hereby granted free of charge to any person obtaining a copy",
        "isc": "permission to use copy modify and or distribute this software for any purpose",
        "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
        "zlib": "this software is provided as is without any express or implied warranty in no event",
        "unlicense": "this is free and unencumbered software released into the public domain",
        "proprietary": "all rights reserved",
    }
    for label, text in texts.items():
        rules.append(Rule(label, f" {text.split()[2]} ".encode(), 3, 0.9, re.compile(f"(?<= ){text}(?= )".encode())))
    return sorted(rules, key=lambda rule: -rule.priority)


RULES = signature_rules()
KEYWORDS = frozenset(rule.keyword for rule in RULES)
# Letters to lower case, digits kept, every other ASCII character to a space.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def _outermost(found: list[tuple[int, int, Rule]], over: list[tuple[int, int]]) -> list[tuple[int, int, Rule]]:
    """Those of one priority's detections that lie neither in another of them nor in a span of ``over``.

    Both lists are swept once, ordered by begin: a detection is contained if
    anything that began before it, or with it, ends with it or later.
    """
    kept, at, reach = [], 0, -1
    for begin, end, rule in sorted(found, key=lambda d: (d[0], -d[1])):
        while at < len(over) and over[at][0] <= begin:
            reach = max(reach, over[at][1])
            at += 1
        if end > reach:
            kept.append((begin, end, rule))
            reach = end
    return kept


def detections(words: list[bytes]) -> list[tuple[int, int, Rule]]:
    """Surviving detections (begin, end, rule); positions are in the words joined and enclosed by spaces.

    A detection gives way to one of the same or a higher priority that contains
    it.  The time grows with the text and the number of detections.
    """
    joined = b" " + b" ".join(words) + b" "
    present = {keyword for keyword in KEYWORDS if keyword in joined}
    kept: list[tuple[int, int, Rule]] = []
    for _, rules in groupby(RULES, key=lambda rule: rule.priority):
        found = [(*match.span(), rule) for rule in rules if rule.keyword in present for match in rule.pattern.finditer(joined)]
        kept += _outermost(found, sorted((begin, end) for begin, end, _ in kept))
    return kept


def scan(text: bytes | None) -> tuple:
    """Words, base places, first and last base word, base labels, all labels and score of one text."""
    words = (text or b"").translate(WORD_BYTES).split()
    joined = b" " + b" ".join(words) + b" "
    places, base = [], set()
    for phrase, label in BASE_PHRASES.items():
        at = joined.find(b" " + phrase + b" ")
        while at >= 0:
            places.append(at)
            base.add(label)
            at = joined.find(b" " + phrase + b" ", at + 1)
    starts = [joined.count(b" ", 0, at) for at in (min(places), max(places))] if places else [None, None]
    found = detections(words)
    doubt = 1.0
    for confidence in [rule.confidence for _, _, rule in found] or [0.7] * bool(base):
        doubt *= 1 - confidence
    labels = base | {rule.label for _, _, rule in found}
    return len(words), len(places), *starts, ",".join(sorted(base)), ",".join(sorted(labels)), 1 - doubt


RESULT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def license_scan(documents: DataFrame) -> DataFrame:
    """Per document the base phrases' places and labels, all labels found, and a score from 0 to 1.

    ``first_word`` and ``last_word`` are NULL without a base phrase; label
    lists are then empty strings, not NULL.
    """
    columns = [field.split()[0] for field in RESULT.split(", ")]

    @F.pandas_udf(RESULT)
    def scans(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([scan(t) for t in texts], columns=columns)
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return documents.select("doc_id", scans(F.col("text").cast("binary")).alias("s")).select("doc_id", "s.*")
