"""Licence scans: known licence sentences, then ordered rules over their identifiers.

Known sentences are looked for wherever a sentence or a line begins, word by word:
line breaks, comment marks and punctuation between the words do not count, and the
sentence may go on. The identifiers that a text gives, in order, are matched with
the rules; a rule names the sentences that must follow one another, and longer
rules come first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from patent_spark.sources.tables import read_table

FREE = "free software you can redistribute it and or? modify it under the terms of the gnu"
BY_FSF = "as? published by the free software foundation either? version"
GIVEN = "released|licensed|distributed|available under"
UNDER = f"{GIVEN} a|the? terms? of? the?"
CC = f"{UNDER} creative commons attribution"
# Identifier: the sentence's first words. Words ending in "?" may be missing; "|" parts words that may stand for one another.
SENTENCES = {
    "apache-notice": f"{UNDER} apache license? version|v? v?2",
    "apache-title": "apache license version 2 0 january 2004",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "mit-notice": f"{UNDER} mit|expat license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies",
    "as-is": "the software is provided as is without warranty of any kind",
    "isc-grant": "permission to use copy modify and or? distribute this software for any purpose with or without fee is hereby granted "
                 "provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": "neither the name of",
    "bsd3-notice": f"{UNDER} bsd 3 clause",
    "bsd3-named": f"{UNDER} 3|three|new|modified|revised clause? bsd",
    "bsd2-notice": f"{UNDER} bsd 2 clause",
    "bsd2-named": f"{UNDER} 2|two|simplified clause? bsd",
    "gpl3-notice": f"{UNDER} gnu general public license version|v? v?3",
    "gpl3-short": rf"{UNDER} gnu? gpl[\W_]*v?3",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "gpl2-notice": f"{UNDER} gnu general public license version|v? v?2",
    "gpl2-short": rf"{UNDER} gnu? gpl[\W_]*v?2",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "lgpl3-notice": f"{UNDER} gnu lesser general public license version|v? v?3",
    "lgpl21-notice": f"{UNDER} gnu lesser general public license version|v? v?2 1",
    "agpl3-notice": f"{UNDER} gnu affero general public license version|v? v?3",
    "gpl3-free": f"{FREE} general public license {BY_FSF} 3",
    "gpl2-free": f"{FREE} general public license {BY_FSF} 2",
    "gpl-free": f"{FREE} general public license",
    "lgpl3-free": f"{FREE} lesser general public license {BY_FSF} 3",
    "lgpl21-free": f"{FREE} lesser general public license {BY_FSF} 2 1",
    "lgpl2-free": f"{FREE} library general public license {BY_FSF} 2",
    "lgpl-free": f"{FREE} lesser|library general public license",
    "agpl3-free": f"{FREE} affero general public license {BY_FSF} 3",
    "agpl-free": f"{FREE} affero general public license",
    "gpl-warranty": "distributed in the hope that it will be useful but without any warranty",
    "mpl2-named": f"{UNDER} mozilla public license version|v? v?2",
    "mpl2-title": "mozilla public license version 2 0",
    "epl2-notice": f"{UNDER} eclipse public license version|v? v?2",
    "epl2-made": "this program and the accompanying materials are made available under the terms of the eclipse public license version|v? v?2",
    "epl1-notice": f"{UNDER} eclipse public license version|v? v?1",
    "epl1-made": "this program and the accompanying materials are made available under the terms of the eclipse public license version|v? v?1",
    "boost-notice": f"{UNDER} boost software license",
    "boost-title": "boost software license version 1 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "mpl2-notice": "subject to the terms of the mozilla public license version|v 2 0",
    "mpl11-notice": "subject to the mozilla public license version 1 1",
    "cc-by": f"{GIVEN} cc by 4 0",
    "cc-by-sa": f"{GIVEN} cc by sa 4 0",
    "cc-by-nc": f"{GIVEN} cc by nc 4 0",
    "cc-by-nd": f"{GIVEN} cc by nd 4 0",
    "cc0": f"{GIVEN} cc0 1 0",
    "cc-by-name": f"{CC} 4 0",
    "cc-by-sa-name": f"{CC} share[\\W_]?alike 4 0",
    "cc-by-nc-name": f"{CC} non[\\W_]?commercial 4 0",
    "cc-by-nc-sa-name": f"{CC} non[\\W_]?commercial share[\\W_]?alike 4 0",
    "cc-by-nd-name": f"{CC} no[\\W_]?deriv(?:ative)?s 4 0",
    "cc-by-nc-nd-name": f"{CC} non[\\W_]?commercial no[\\W_]?deriv(?:ative)?s 4 0",
    "reserved": "all rights reserved",
}
# Licences that a machine-readable line names by these identifiers.
IDENTIFIERS = (
    "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-ND-4.0", "CC-BY-SA-4.0", "CC0-1.0",
    "EPL-1.0", "EPL-2.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-1.1", "MPL-2.0", "Unlicense",
)
SENTENCES |= {f"spdx-{name}": f"spdx license identifier {re.sub('[^a-z0-9]', ' ', name.lower())}" for name in IDENTIFIERS}
# Licence: the sentences that must follow one another, whatever other text stands between them.
RULES = (
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-notice", "apache-compliance", "apache-copy")),
    ("MIT", ("mit-grant", "mit-condition", "as-is")),
    ("GPL", ("gpl-free", "gpl-warranty")),
    ("GPL", ("gpl-free",)),
    ("GPL-3.0", ("gpl3-free",)),
    ("GPL-2.0", ("gpl2-free",)),
    ("LGPL-3.0", ("lgpl3-free",)),
    ("LGPL-2.1", ("lgpl21-free",)),
    ("LGPL-2.0", ("lgpl2-free",)),
    ("LGPL", ("lgpl-free",)),
    ("AGPL-3.0", ("agpl3-free",)),
    ("AGPL", ("agpl-free",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("MPL-1.1", ("mpl11-notice",)),
    ("ISC", ("isc-grant",)),
    ("GPL-3.0", ("gpl3-notice",)),
    ("Apache-2.0", ("apache-notice",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-grant",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("CC-BY-ND-4.0", ("cc-by-nd",)),
    ("CC0-1.0", ("cc0",)),
    ("Apache-2.0", ("apache-title",)),
    ("BSD-3-Clause", ("bsd3-notice",)),
    ("BSD-3-Clause", ("bsd3-named",)),
    ("BSD-2-Clause", ("bsd2-notice",)),
    ("BSD-2-Clause", ("bsd2-named",)),
    ("GPL-3.0", ("gpl3-short",)),
    ("GPL-3.0", ("gpl3-title",)),
    ("GPL-2.0", ("gpl2-notice",)),
    ("GPL-2.0", ("gpl2-short",)),
    ("GPL-2.0", ("gpl2-title",)),
    ("LGPL-3.0", ("lgpl3-notice",)),
    ("LGPL-2.1", ("lgpl21-notice",)),
    ("AGPL-3.0", ("agpl3-notice",)),
    ("MPL-2.0", ("mpl2-named",)),
    ("MPL-2.0", ("mpl2-title",)),
    ("EPL-2.0", ("epl2-notice",)),
    ("EPL-2.0", ("epl2-made",)),
    ("EPL-1.0", ("epl1-notice",)),
    ("EPL-1.0", ("epl1-made",)),
    ("BSL-1.0", ("boost-notice",)),
    ("BSL-1.0", ("boost-title",)),
    ("Unlicense", ("unlicense",)),
    ("CC-BY-4.0", ("cc-by-name",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-name",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-name",)),
    ("CC-BY-NC-SA-4.0", ("cc-by-nc-sa-name",)),
    ("CC-BY-ND-4.0", ("cc-by-nd-name",)),
    ("CC-BY-NC-ND-4.0", ("cc-by-nc-nd-name",)),
    *((name, (f"spdx-{name}",)) for name in IDENTIFIERS),
    ("Proprietary", ("reserved",)),
)

GAP = r"[\W_]++"
# A sentence or line begins here. A line that goes on after "not" says the opposite.
START = r"""[\n.!?;:](?:(?<=\n)(?<!not\n)|["')\]]{0,3}+\s)[\W_]{0,80}+"""
# A list mark, or a subject such as "this program is".
LEAD = rf"(?:[^\W_]{GAP}|(?:[^\W_]++{GAP}){{1,5}}?(?:is|are){GAP})??"


class SentenceBook:
    """Finds the identifiers of the known sentences in a text, in its order."""

    def __init__(self, sentences: dict[str, str]):
        # Of sentences that begin alike, the longer one is tried first.
        self.names = sorted(sentences, key=lambda name: -len(sentences[name]))
        self.known = re.compile(f"{START}{LEAD}(?:{'|'.join(f'({self._pattern(sentences[name])})' for name in self.names)})(?![^\\W_])")

    @staticmethod
    def _pattern(sentence: str) -> str:
        first, *others = (f"(?:{word.removesuffix('?')})" + "?" * word.endswith("?") for word in sentence.replace("license", "licen[cs]e").split())
        return first + "".join(f"(?:{GAP}{word[:-1]})?" if word.endswith("?") else GAP + word for word in others)

    def __call__(self, text: str) -> list[str]:
        return [self.names[match.lastindex - 1] for match in self.known.finditer("\n" + text.lower())]


def without_copyright_lines(found: list[str]) -> list[str]:
    """``found`` without "reserved" ahead of a licence's sentences, where it ends the copyright line of that licence."""
    last = max((place for place, name in enumerate(found) if name != "reserved"), default=-1)
    return [name for place, name in enumerate(found) if name != "reserved" or place > last]


def match_rules(found: list[str], rules: tuple[tuple[str, tuple[str, ...]], ...]) -> list[str]:
    """Licences whose sentences follow one another in ``found``, each sentence used once, in the order of the rules."""
    licences, found = [], list(found)
    for licence, wanted in rules:
        while True:
            places, start = [], 0
            for name in wanted:
                if name not in found[start:]:
                    break
                places.append(found.index(name, start))
                start = places[-1] + 1
            if len(places) < len(wanted):
                break
            licences.append(licence)
            found = [name for k, name in enumerate(found) if k not in places]
    return list(dict.fromkeys(licences))


def scan_licences(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES) -> DataFrame:
    """The licences that every text states.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not used. Returns
    one row per input row: ``doc_id``, ``sentences`` (identifiers in the order
    of the text) and ``licences`` (distinct, longer rules first). Both are empty
    for a null text or one without licence sentences.
    """
    docs = docs.select("doc_id", "text")

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identify = SentenceBook(sentences)
        for part in parts:
            found = [identify(text.as_py() or "") for text in part.column("text")]
            kind = pa.list_(pa.string())
            yield pa.record_batch([part.column("doc_id"), pa.array(found, kind), pa.array([match_rules(without_copyright_lines(names), rules) for names in found], kind)],
                                  ["doc_id", "sentences", "licences"])

    return docs.mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, sentences array<string>, licences array<string>")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences stated in every document, and the sentences that state them."""
    return scan_licences(read_table(spark, data_dir, "documents"))
