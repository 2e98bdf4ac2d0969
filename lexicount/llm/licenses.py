"""Licence recognition by known sentences and the order they stand in.

Every sentence of a text is normalised and looked up among known licence
sentences. The identifiers found, in order, are then matched against rules: a
licence is recognised where all sentences of its rule follow each other closely.
Short notices ("released under the ...") are recognised by the licence's name.
A ``Catalog`` holds sentences, rules and names; ``CATALOG.extended`` adds more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.common import read_documents

# Sentences of licences and of their longer notices. Three dots stand for up to ``LONGEST_GAP`` words, such as a name.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "zlib-origin": "The origin of this software must not be misrepresented; you must not claim that you wrote the original software.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of ... nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-author": "The name of ... may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement: ...",
    "gpl-grant-2": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-grant-3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-only-2": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; version 2 of the License.",
    "gpl-only-2-short": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "gpl-only-3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, version 3 of the License.",
    "lgpl-grant-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl-grant-3": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "lgpl-program-2.1": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl-program-3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl-grant-3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl-only-3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, version 3 of the License.",
    "cc0-deed": "The person who associated a work with this deed has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide under copyright law, including all related and neighboring rights, to the extent allowed by law.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
# Licences by SPDX identifier and the sentences that show them, in order. Where several fit, the first counts.
RULES = (
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-author")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-author")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache-grant", "apache-copy")),
    ("Apache-2.0", ("apache-grant",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-and",)),
    ("Zlib", ("zlib-grant", "zlib-origin")),
    ("GPL-2.0-or-later", ("gpl-grant-2",)),
    ("GPL-3.0-or-later", ("gpl-grant-3",)),
    ("GPL-2.0-only", ("gpl-only-2",)),
    ("GPL-2.0-only", ("gpl-only-2-short",)),
    ("GPL-3.0-only", ("gpl-only-3",)),
    ("LGPL-2.1-or-later", ("lgpl-grant-2.1",)),
    ("LGPL-3.0-or-later", ("lgpl-grant-3",)),
    ("LGPL-2.1-or-later", ("lgpl-program-2.1",)),
    ("LGPL-3.0-or-later", ("lgpl-program-3",)),
    ("AGPL-3.0-or-later", ("agpl-grant-3",)),
    ("AGPL-3.0-only", ("agpl-only-3",)),
    ("CC0-1.0", ("cc0-deed",)),
    ("Unlicense", ("unlicense-grant",)),
    ("MPL-2.0", ("mpl-grant",)),
)
# Names in short notices, as ``plain_name`` makes them. Without a version, the GNU licences allow any; of others it is the current one.
NAMES = {
    "MIT": ("mit", "mit mit", "expat", "mit expat", "x11 mit"),
    "Apache-2.0": ("apache", "apache 2", "apache software", "apache software 2", "asl 2"),
    "BSD-2-Clause": ("bsd 2 clause", "2 clause bsd", "simplified bsd", "freebsd"),
    "BSD-3-Clause": ("bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd", "revised bsd"),
    "0BSD": ("0bsd", "zero clause bsd", "bsd zero clause"),
    "ISC": ("isc",),
    "Zlib": ("zlib",),
    "BSL-1.0": ("boost", "boost 1", "boost software", "boost software 1", "bsl 1"),
    "MPL-1.1": ("mozilla public 1.1", "mpl 1.1"),
    "MPL-2.0": ("mozilla public", "mozilla public 2", "mpl", "mpl 2"),
    "EPL-1.0": ("eclipse public 1", "epl 1"),
    "EPL-2.0": ("eclipse public", "eclipse public 2", "epl", "epl 2"),
    "Unlicense": ("unlicense",),
    "CC0-1.0": ("cc0", "cc0 1", "cc0 1 universal", "creative commons zero", "creative commons zero 1", "creative commons zero 1 universal"),
}
_GNU = (
    ("GPL", "general public", ("1.0", "2.0", "3.0")),
    ("LGPL", "lesser general public", ("2.0", "2.1", "3.0")),
    ("LGPL", "library general public", ("2.0",)),
    ("AGPL", "affero general public", ("3.0",)),
)
_CREATIVE_COMMONS = {
    "BY": ("attribution",),
    "BY-SA": ("attribution sharealike", "attribution share alike"),
    "BY-NC": ("attribution noncommercial", "attribution non commercial"),
    "BY-ND": ("attribution noderivatives", "attribution noderivs", "attribution no derivatives"),
    "BY-NC-SA": ("attribution noncommercial sharealike", "attribution non commercial share alike"),
    "BY-NC-ND": ("attribution noncommercial noderivatives", "attribution noncommercial noderivs", "attribution non commercial no derivatives"),
}
OTHERS_BETWEEN = 2
LONGEST_GAP = 15
# Most known sentences have one of these, so other texts need not be split.
_HINT = re.compile(r"licen[sc]e|permi(?:tted|ssion)|redistribut|public\s+domain|(?:released|distributed|published|available|provided)\s+under", re.IGNORECASE)
_SIGNS = re.compile(r"[^\w.]+|\.(?!\d)|_")
# A number after a full stop belongs to the sentence ("v. 2.0"), unless it numbers an entry of a list.
# Neither does a name's "Inc." end one if it goes on in lower case.
_END = re.compile(r"(?<=[.!?])(?!(?:(?<=Inc\.)|(?<=Ltd\.)|(?<=Corp\.)|(?<=Co\.)|(?<= [A-Z]\.))\s+[a-z])\s+(?!\d(?!\d?[.)]\s))|(?<=:)\s*\n|\n\s*\n|$")
_ENTRY = re.compile(r"\s*\(?(?:\d{1,2}|[a-z])[.)]\s+")
_NOTICE = re.compile(
    r"(?:(?:this|the|all|our) (?:\w+ ){1,4}(?:is|are) |it is )?(?:(?:free|open source) software )?"
    r"(?:(?:licensed|released|distributed|published|provided|available|made available)(?: to you)? under|spdx license identifier)"
    r" (?:the )?(?:terms (?:and conditions )?of )?(.+?)(?: see .*)?"
)
_FILLERS = frozenset("a an the license licence version v gnu international unported".split())


def normalised(sentence: str) -> str:
    """Lower-case words without signs; dots stay within numbers."""
    return " ".join(_SIGNS.sub(" ", sentence.lower()).split())


def _beginning(words: str) -> str:
    """The first three words, by which sentences with gaps are looked up."""
    return " ".join(words.split(" ", 3)[:3])


def plain_name(name: str) -> str:
    """A licence's name without words like "version", and with versions like 2 for "v2.0"."""
    name = re.sub(r"(?<=\d)\+", " or later", name.lower())
    name = re.sub(r"(?:\b|(?<=pl))v(?=\d)", " ", normalised(name))
    return " ".join(w.removesuffix(".0") for w in name.split() if w not in _FILLERS)


def _families() -> Iterator[tuple[str, str]]:
    for short, long, versions in _GNU:
        for name in (short.lower(), long, f"{long} {short.lower()}"):
            yield name, f"{short}-{versions[0]}-or-later"
            for version in versions:
                own = f"{name} {version.removesuffix('.0')}"
                yield from ((own, f"{short}-{version}-only"), (f"{own} only", f"{short}-{version}-only"))
                yield from ((f"{own} {later}", f"{short}-{version}-or-later") for later in ("or later", "or any later", "or at your option any later"))
    for short, names in _CREATIVE_COMMONS.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            plain = short.lower().replace("-", " ")
            for name in (f"cc {plain}", f"creative commons {plain}", *(f"creative commons {n}" for n in names)):
                yield f"{name} {version.removesuffix('.0')}", f"CC-{short}-{version}"


@dataclass(frozen=True)
class Catalog:
    """Known sentences by identifier, rules in order of precedence, and SPDX identifiers by plain name."""

    sentences: Mapping[str, str]
    rules: tuple[tuple[str, tuple[str, ...]], ...]
    names: Mapping[str, str]
    known: dict[str, str] = field(init=False, repr=False)
    gapped: dict[str, list[tuple[re.Pattern, str]]] = field(init=False, repr=False)
    hint: re.Pattern = field(init=False, repr=False)

    def __post_init__(self):
        object.__setattr__(self, "known", {normalised(text): name for name, text in self.sentences.items() if "..." not in text})
        object.__setattr__(self, "gapped", {})
        for name, text in self.sentences.items():
            if "..." in text:
                pattern = f"(?: \\S+){{0,{LONGEST_GAP}}} ".join(re.escape(normalised(part)) for part in text.split("...")).removesuffix(" ")
                self.gapped.setdefault(_beginning(normalised(text)), []).append((re.compile(pattern), name))
        others = [r"[\W_]+".join(re.findall(r"[^\W_]+", text)[:3]) for text in self.sentences.values() if not _HINT.search(text)]
        object.__setattr__(self, "hint", re.compile("|".join((_HINT.pattern, *others)), re.IGNORECASE))

    def extended(self, sentences: Mapping[str, str] = {}, rules: tuple = (), names: Mapping[str, tuple[str, ...]] = {}) -> Catalog:
        """This catalog with more sentences, rules (which come first) and names by SPDX identifier."""
        more = {plain_name(name): spdx for spdx, own in names.items() for name in own}
        return Catalog({**self.sentences, **sentences}, (*rules, *self.rules), {**self.names, **more})

    def identify(self, sentence: str) -> str | None:
        """The identifier of a known sentence, or "= " and the licence that a short notice names."""
        entry = _ENTRY.match(sentence)
        sentence = sentence[entry.end() :] if entry else sentence
        words = normalised(sentence)
        if words in self.known:
            return self.known[words]
        for pattern, name in self.gapped.get(_beginning(words), ()):
            if pattern.fullmatch(words):
                return name
        notice = _NOTICE.fullmatch(normalised(re.sub(r"(?<=\d)\+", " or later", sentence)))
        spdx = self.names.get(plain_name(notice[1])) if notice else None
        return f"= {spdx}" if spdx else None


CATALOG = Catalog(SENTENCES, RULES, dict(_families())).extended(names=NAMES)


def known_sentences(text: str, catalog: Catalog = CATALOG) -> list[tuple[int, int, int, str]]:
    """Number, start, end and identifier of each known sentence; one may begin after a line without a full stop."""
    found, start = [], 0
    for number, end in enumerate(_END.finditer(text)):
        sentence = text[start : end.start()]
        if catalog.hint.search(sentence):
            begins = [0, *(m.end() for m in re.finditer("\n", sentence))]
            at = next(((b, name) for b in begins if (name := catalog.identify(sentence[b:]))), None)
            if at is not None:
                found.append((number, start + at[0], end.start(), at[1]))
        start = end.end()
    return found


def licenses_in(text: str | None, catalog: Catalog = CATALOG) -> list[tuple[str, int, int]]:
    """Each licence with the start and end of its sentences in the text."""
    if not text or not catalog.hint.search(text):
        return []
    found, out = known_sentences(text, catalog), []
    while found:
        if found[0][3].startswith("= "):
            out.append((found[0][3][2:], *found[0][1:3]))
            found = found[1:]
            continue
        for name, rule in catalog.rules:
            own = found[: len(rule)]
            if tuple(s[3] for s in own) == rule and all(b[0] - a[0] <= 1 + OTHERS_BETWEEN for a, b in zip(own, own[1:], strict=False)):
                out.append((name, own[0][1], own[-1][2]))
                found = found[len(rule) :]
                break
        else:
            found = found[1:]
    return out


def licenses(text: Column, catalog: Catalog = CATALOG) -> Column:
    """An array of ``struct<license, start, end>``, with offsets in characters; empty for a null text."""
    kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("license", "start", "end"), x, strict=True)) for x in licenses_in(t, catalog)] for t in texts.to_pylist()], kind)

    return F.arrow_udf(scan, "array<struct<license: string, start: bigint, end: bigint>>").asNondeterministic()(text)


def find_document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document states.

    Rows: doc_id, licenses (distinct SPDX identifiers in order), found (each
    with its place in the text). One row per input row.
    """
    docs = read_documents(spark, root, "doc_id", "text").select("doc_id", licenses(F.col("text")).alias("found"))
    return docs.select("doc_id", F.array_distinct("found.license").alias("licenses"), "found")
