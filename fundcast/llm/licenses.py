"""License scans with ordered signature rules.

A text becomes its lower-case words with single spaces, so that signatures need not care for
punctuation, markup or line breaks. One automaton looks for the keywords of all rules; only
rules of which a keyword occurs run their regular expression. Detections that lie inside one of a
stronger or longer rule are dropped.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from fundcast.llm.words import ALPHANUMERIC, text_blocks

_TO_WORDS = bytes(c + 32 if 0x41 <= c <= 0x5A else c if ALPHANUMERIC[c] else 0x20 for c in range(256))


class Signature(NamedTuple):
    """A regular expression over normalised words, keywords of which every match contains one, and
    its rank: lower ranks win. A fixed one is always reported."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    rank: int
    fixed: bool = False


#: Phrases that are always reported, at every place.
FIXED = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

#: Label, identifier in license tags, full name, and address: as normalised words.
LICENSES = (
    ("0bsd", "0bsd", "(?:zero clause bsd|bsd zero clause)(?: license)?", "opensource org licenses? 0bsd"),
    ("afl-3", "afl 3 0", "academic free license(?: version)? (?:v )?3(?: 0)?", "opensource org licenses? afl 3 0"),
    ("agpl-3", "agpl 3 0", "(?:gnu )?affero general public license(?: (?:version|v))? ?v?3(?: 0)?", "gnu org licenses agpl(?: 3 0)?"),
    ("apache-1.1", "apache 1 1", "apache (?:software )?license version 1 1", "apache org licenses license 1 1"),
    ("apache-2", "apache 2 0", "apache (?:software )?license(?: version| v)? ?v?2(?: 0)?", "apache org licenses license 2 0"),
    ("artistic-2", "artistic 2 0", "artistic license(?: version)? 2(?: 0)?", "opensource org licenses? artistic (?:license )?2 0"),
    ("blueoak-1", "blueoak 1 0 0", "blue oak model license(?: version)? 1 0 0", "blueoakcouncil org license 1 0 0"),
    ("bsd-2", "bsd 2 clause", "(?:simplified bsd|freebsd|bsd (?:2|two) clause|(?:2|two) clause bsd) licen[sc]e", "opensource org licenses? bsd 2 clause"),
    ("bsd-3", "bsd 3 clause", "(?:new bsd|modified bsd|revised bsd|bsd (?:3|three) clause|(?:3|three) clause bsd) licen[sc]e", "opensource org licenses? bsd 3 clause"),
    ("bsd-4", "bsd 4 clause", "(?:original bsd|bsd (?:4|four) clause|(?:4|four) clause bsd) licen[sc]e", "spdx org licenses bsd 4 clause"),
    ("bsl-1", "bsl 1 0", "boost software license(?: version)?(?: 1 0)?", "boost org license 1 0"),
    ("busl-1.1", "busl 1 1", "business source license(?: version)?(?: 1 1)?", "mariadb com bsl11"),
    ("cc-by", "cc by [1-4] [05]", "creative commons attribution(?: [1-4] [05])?(?: (?:international|unported|generic))?", "creativecommons org licenses by [1-4] [05]"),
    ("cc-by-nc", "cc by nc [1-4] [05]", "(?:creative commons )?attribution non ?commercial(?: [1-4] [05])?", "creativecommons org licenses by nc [1-4] [05]"),
    ("cc-by-nc-nd", "cc by nc nd [1-4] [05]", "(?:creative commons )?attribution non ?commercial no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?", "creativecommons org licenses by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", "cc by nc sa [1-4] [05]", "(?:creative commons )?attribution non ?commercial share ?alike(?: [1-4] [05])?", "creativecommons org licenses by nc sa [1-4] [05]"),
    ("cc-by-nd", "cc by nd [1-4] [05]", "(?:creative commons )?attribution no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?", "creativecommons org licenses by nd [1-4] [05]"),
    ("cc-by-sa", "cc by sa [1-4] [05]", "(?:creative commons )?attribution share ?alike(?: [1-4] [05])?", "creativecommons org licenses by sa [1-4] [05]"),
    ("cc0", "cc0 1 0", "(?:creative commons zero|creative commons cc0|cc0 1 0 universal)(?: public domain dedication)?", "creativecommons org publicdomain zero 1 0"),
    ("cddl-1", "cddl 1 [01]", "common development and distribution license(?: version)?(?: 1 [01])?", "opensource org licenses? cddl 1 0"),
    ("cecill-2", "cecill 2 [01]", "cecill(?: free software)? license(?: agreement)?(?: version)?(?: 2 [01])?", "cecill info licences licence cecill v2"),
    ("cpl-1", "cpl 1 0", "common public license(?: version)?(?: 1 0)?", "opensource org licenses? cpl 1 0"),
    ("ecl-2", "ecl 2 0", "educational community license(?: version)?(?: 2 0)?", "opensource org licenses? ecl 2 0"),
    ("elastic-2", "elastic 2 0", "elastic license(?: version)? (?:v )?2(?: 0)?", "elastic co licensing elastic license"),
    ("epl-1", "epl 1 0", "eclipse public license(?: version| v)? ?v?1(?: 0)?", "eclipse org legal epl v10"),
    ("epl-2", "epl 2 0", "eclipse public license(?: version| v)? ?v?2(?: 0)?", "eclipse org legal epl (?:2 0|v20)"),
    ("eupl-1.2", "eupl 1 2", "european union public licen[sc]e(?: version| v)?(?: 1 2)?", "joinup ec europa eu (?:\\w+ )*eupl"),
    ("gfdl-1.3", "gfdl 1 3", "gnu free documentation license(?: version)?(?: 1 [1-3])?", "gnu org licenses fdl 1 3"),
    ("gpl", "gpl", "gnu general public licen[sc]e", "gnu org licenses gpl"),
    ("gpl-2", "gpl 2 0", "gnu general public licen[sc]e (?:version |v )?v?2(?: 0)?", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3", "gpl 3 0", "gnu general public licen[sc]e (?:version |v )?v?3(?: 0)?", "gnu org licenses gpl 3 0"),
    ("isc", "isc", "isc licen[sc]e", "opensource org licenses? isc"),
    ("lgpl-2.1", "lgpl 2 1", "gnu (?:lesser|library) general public licen[sc]e (?:version |v )?v?2(?: [01])?", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3", "lgpl 3 0", "gnu lesser general public licen[sc]e (?:version |v )?v?3(?: 0)?", "gnu org licenses lgpl 3 0"),
    ("lppl-1.3", "lppl 1 3c?", "latex project public license(?: version)?(?: 1 3c?)?", "latex project org lppl"),
    ("mit", "mit", "mit licen[sc]e", "opensource org licenses? mit"),
    ("mit-0", "mit 0", "mit no attribution(?: license)?", "opensource org licenses? mit 0"),
    ("mpl-1.1", "mpl 1 1", "mozilla public license(?: version| v)? ?v?1 1", "mozilla org mpl 1 1"),
    ("mpl-2", "mpl 2 0", "mozilla public license(?: version| v)? ?v?2(?: 0)?", "mozilla org mpl 2 0"),
    ("ms-pl", "ms pl", "microsoft public license", "opensource org licenses? ms pl"),
    ("ms-rl", "ms rl", "microsoft reciprocal license", "opensource org licenses? ms rl"),
    ("mulan-2", "mulanpsl 2 0", "mulan (?:psl|permissive software license)(?: version| v)? ?v?2", "license coscl org cn mulanpsl2"),
    ("ncsa", "ncsa", "university of illinois ncsa open source license", "opensource org licenses? ncsa"),
    ("odbl-1", "odbl 1 0", "open (?:data commons open )?database license(?: odbl)?(?: v?1 0)?", "opendatacommons org licenses odbl"),
    ("odc-by-1", "odc by 1 0", "open data commons attribution license(?: v?1 0)?", "opendatacommons org licenses by"),
    ("ofl-1.1", "ofl 1 1", "sil open font license(?: version)?(?: 1 1)?", "(?:scripts sil org|openfontlicense org) ofl"),
    ("openssl", "openssl", "openssl license", "openssl org source license"),
    ("osl-3", "osl 3 0", "open software license(?: version| v)?(?: 3 0)?", "opensource org licenses? osl 3 0"),
    ("php-3.01", "php 3 01", "php license(?: version)?(?: 3 01)?", "php net license 3 01"),
    ("postgresql", "postgresql", "postgresql licen[sc]e", "opensource org licenses? postgresql"),
    ("psf-2", "psf 2 0", "python software foundation license(?: version)?(?: 2)?", "python org psf license"),
    ("sspl-1", "sspl 1 0", "server side public license(?: version| v)?(?: 1)?", "mongodb com licensing server side public license"),
    ("unlicense", "unlicense", "the unlicense", "unlicense org"),
    ("upl-1", "upl 1 0", "universal permissive license(?: version| v)?(?: 1 0)?", "oss oracle com licenses upl"),
    ("vim", "vim", "vim license", "vimhelp org uganda txt"),
    ("w3c", "w3c", "w3c software (?:notice and )?license", "w3 org consortium legal (?:\\w+ )*copyright software"),
    ("wtfpl", "wtfpl", "do what the fuck you want to public license", "wtfpl net"),
    ("zlib", "zlib", "zlib(?: libpng)? license", "opensource org licenses? zlib"),
    ("zpl-2.1", "zpl 2 1", "zope public license(?: version)?(?: 2 [01])?", "opensource org licenses? zpl 2 [01]"),
)

#: Sentences of license texts that name no license.
TEXTS = (
    ("apache-2", "grant of patent license subject to the terms and conditions of this license each contributor"),
    ("bsd-2", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3", "neither the name of .{1,120}? nor the names of its contributors may be used to endorse"),
    ("bsd-4", "all advertising materials mentioning features or use of this software must display"),
    ("bsl-1", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("gpl", "either version [23](?: 0)? of the license or at your option any later version"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors"),
    ("all-rights-reserved", "all rights reserved"),
    ("public-domain", "(?:released|dedicated|placed) (?:in)?to the public domain"),
)

#: Short names in running text.
_VERSION = " ?(?:version |v ?)?"
SHORT_NAMES = (
    ("agpl-3", f"(?:gnu )?agpl{_VERSION}3(?: 0)?"),
    ("apache-2", f"apache{_VERSION}2(?: 0)? licen[sc]e"),
    ("bsd-2", "bsd 2 clause"),
    ("bsd-3", "bsd 3 clause"),
    ("epl-2", f"epl{_VERSION}2(?: 0)?"),
    ("gpl", "gnu gpl"),
    ("gpl-2", f"(?:gnu )?gpl{_VERSION}2(?: 0)?"),
    ("gpl-3", f"(?:gnu )?gpl{_VERSION}3(?: 0)?"),
    ("lgpl-2.1", f"(?:gnu )?lgpl{_VERSION}2(?: 1)?"),
    ("lgpl-3", f"(?:gnu )?lgpl{_VERSION}3(?: 0)?"),
    ("mpl-2", f"mpl{_VERSION}2(?: 0)?"),
)

_UNDER = "(?:licen[sc]ed|released|distributed|published|available) under (?:the )?"
_GRANT = "(?:licen[sc]ed|released|distributed|published|available|provided|covered)(?: to you)? (?:under|by|with)(?: the)?(?: terms(?: and conditions)? of)?(?: the)? "


def _keyword(pattern: str) -> str:
    """The longest run of plain words that every match of a pattern contains."""
    plain = re.sub(r"\\w|\[[^]]*\]\??|.\?|\.\{[^}]*\}\??", "\n", _without_groups(pattern))
    return max(re.split(r"[^a-z0-9 ]+", plain), key=len)


def _keywords(pattern: str) -> tuple[str, ...]:
    """What every match contains: a run of plain words, or one for each choice of a group."""
    if run := _keyword(pattern):
        return (run,)
    choices = re.match(r"\(\?:([^()]*)\)(?!\?)", pattern)[1].split("|")
    return tuple(map(_keyword, choices))


def _without_groups(pattern: str) -> str:
    while (flat := re.sub(r"\((?:\?:)?[^()]*\)[?*]?", "\n", pattern)) != pattern:
        pattern = flat
    return pattern


def signatures() -> list[Signature]:
    """All rules: for each license its tag, grants that name it or its tag, its address and its bare
    name; then short names and sentences of license texts."""
    rules = [Signature(label, (phrase,), phrase, 0, True) for label, phrase in FIXED]
    for label, tag, name, address in LICENSES:
        tagged = f"spdx license identifier {tag}(?: only| or later)?"
        first = tag.split()[0]
        rules += [
            Signature(label, _keywords(tagged), tagged, 0),
            Signature(label, _keywords(name), _GRANT + name, 1),
            Signature(label, (f" under {first}", f" under the {first}"), f"{_UNDER}{tag}(?: licen[sc]e)?", 1),
            Signature(label, _keywords(address), address, 1),
            Signature(label, _keywords(name), name, 3),
        ]
    rules += [Signature(label, _keywords(name), name, 3) for label, name in SHORT_NAMES]
    return rules + [Signature(label, _keywords(pattern), pattern, 2) for label, pattern in TEXTS]


#: Confidence of a detection by the rank of its rule.
CONFIDENCE = (1.0, 0.95, 0.9, 0.7)


class Detection(NamedTuple):
    """Words ``[start, end)`` that carry a license; ``fixed`` for a fixed phrase."""

    label: str
    start: int
    end: int
    confidence: float
    fixed: bool


class Scanner:
    """The compiled rules and the automaton of their keywords."""

    def __init__(self, rules: list[Signature]):
        self.rules = [(rule, re.compile(f"(?<= )(?:{rule.pattern})(?= )")) for rule in rules]
        by_keyword = defaultdict(list)
        for i, rule in enumerate(rules):
            for keyword in rule.keywords:
                by_keyword[keyword].append(i)
        self.keywords = ahocorasick.Automaton()
        for keyword, own in by_keyword.items():
            self.keywords.add_word(keyword, own)
        self.keywords.make_automaton()

    def scan(self, data: bytes | None) -> tuple[int, list[Detection]]:
        """The number of words and the detections of a text, in the order of their places."""
        words = (data or b"").translate(_TO_WORDS).split()
        # One character per byte: rules only name ASCII words, and positions stay simple.
        text = f" {b' '.join(words).decode('latin-1')} "
        gated = {i for _, own in self.keywords.iter(text) for i in own}
        spans = [(*m.span(), rule) for rule, pattern in (self.rules[i] for i in gated) for m in pattern.finditer(text)]
        # A detection goes if one of at least its strength reaches over it; of equal ones the
        # first label stays. Seen by start, then from long to short, the furthest end of each
        # rank tells, so the time is linear in the detections.
        reach = [0] * len(CONFIDENCE)
        kept = []
        for a, b, rule in sorted(spans, key=lambda s: (s[0], -s[1], s[2].rank, s[2].label)):
            if rule.fixed or max(reach[: rule.rank + 1]) < b:
                kept.append((a, b, rule))
            reach[rule.rank] = max(reach[rule.rank], b)
        return len(words), _in_words(text, kept)


def _in_words(text: str, spans: list[tuple[int, int, Signature]]) -> list[Detection]:
    """Character spans, sorted by start, as word spans."""
    out, at, word = [], 1, 0
    for a, b, rule in spans:
        word, at = word + text.count(" ", at, a), a
        out.append(Detection(rule.label, word, word + text.count(" ", a, b) + 1, CONFIDENCE[rule.rank], rule.fixed))
    return out


def scan_licenses(docs: DataFrame, rules: list[Signature] | None = None) -> DataFrame:
    """All rows of ``docs`` with ``n_words`` and ``licenses``, an array of (label, start, end,
    confidence, fixed) in word positions, in the order of their starts.

    A null text has no words; repeated rows are each scanned. Columns of ``docs`` with the names of the new ones are replaced.
    """
    rows = docs.select(*[c for c in docs.columns if c.lower() not in ("n_words", "licenses")])
    rules = rules or signatures()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("confidence", pa.float64()), ("fixed", pa.bool_())]))
        for batch, texts in text_blocks(batches):
            found = [scanner.scan(t) for t in texts]
            columns = [pa.array([n for n, _ in found], pa.int64()), pa.array([[d._asdict() for d in own] for _, own in found], kind)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "n_words", "licenses"])

    schema = rows.selectExpr("*", "0L as n_words", "cast(null as array<struct<label: string, start: bigint, end: bigint, confidence: double, fixed: boolean>>) as licenses").schema
    return rows.mapInArrow(scan, schema)
