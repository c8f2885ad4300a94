"""Licences that documents state, recognised sentence by sentence.

Sentences are brought to a plain form and looked up among known licence
sentences. The identifiers found in a text, in order, are then compared with
ordered rules, each a sequence of identifiers that makes up one licence. A
sequence that a rule has used up is not open to later rules, so a full licence
text is not also reported as its shorter cousin.

The catalogue covers Apache, MIT, BSD, ISC, Zlib, Boost, GPL, LGPL, AGPL, MPL,
EPL, Creative Commons and the Unlicense: their texts or notices, and short
statements that name one of them. A name without the version that tells
licences apart ("the GPL"), a choice of several licences in one sentence, and
licences outside the catalogue are not reported, so an empty list does not mean
that a text is free to use.

All of it is one expression on the text column: no shuffle and no Python.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.session import table_path

# Names by which short statements call a licence, in the form that ``statement`` gives them.
NAMES = {
    "Apache-2.0": ["apache license 2", "apache software license 2", "apache 2 license", "apache 2", "apache public license 2"],
    "MIT": ["mit license", "mit", "mit license mit", "expat license", "mit expat license", "mit x11 license", "mit style license", "mit open source license"],
    "BSD-3-Clause": ["bsd 3 clause license", "bsd 3 clause", "3 clause bsd license", "new bsd license", "modified bsd license", "revised bsd license"],
    "BSD-2-Clause": ["bsd 2 clause license", "bsd 2 clause", "2 clause bsd license", "simplified bsd license", "freebsd license"],
    "ISC": ["isc license", "isc"],
    "Zlib": ["zlib license", "zlib"],
    "BSL-1.0": ["boost software license 1", "bsl 1"],
    "MPL-2.0": ["mozilla public license 2", "mozilla public license mpl 2", "mpl 2", "mpl 2 license"],
    "EPL-1.0": ["eclipse public license 1", "epl 1"],
    "EPL-2.0": ["eclipse public license 2", "epl 2"],
    "Unlicense": ["unlicense", "unlicense license"],
    "CC0-1.0": ["cc0 1", "cc0 1 license", "cc0 1 universal", "cc0 1 universal license", "creative commons zero 1 universal license", "creative commons cc0 1 universal license"],
}

# Known licence sentences in plain form (see ``plain``), by identifier.
SENTENCES = {
    "apacheText": ["license shall mean the terms and conditions for use reproduction and distribution as defined by sections 1 through 9 of this document"],
    "apacheComply": ["you may not use this file except in compliance with the license"],
    "apacheAsIs": [
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis "
        "without warranties or conditions of any kind either express or implied"
    ],
    "mitGrant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
        "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense "
        "and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"
    ],
    "mitNotice": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "bsdGrant": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "bsdSource": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "bsdBinary": [
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the "
        "documentation and or other materials provided with the distribution"
    ],
    "bsdEndorse": [
        "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written "
        "permission",
        "the name of the author may not be used to endorse or promote products derived from this software without specific prior written permission",
    ],
    "bsdAdvertise": ["all advertising materials mentioning features or use of this software must display the following acknowledgement"],
    "isc": [
        f"permission to use copy modify and {either}distribute this software for any purpose with or without fee is hereby granted provided that the above "
        "copyright notice and this permission notice appear in all copies"
        for either in ("", "or ")
    ],
    "zlib": [
        "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely "
        "subject to the following restrictions"
    ],
    "boost": [
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered "
        "by this license the software to use reproduce display distribute execute and transmit the software and to prepare derivative works of the software "
        "and to permit third parties to whom the software is furnished to do so all subject to the following"
    ],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "mpl2": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "epl1": ["eclipse public license v 1 0"],
    "epl2": ["eclipse public license v 2 0"],
    "cc0": [
        "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work",
        "a work made available under cc0 may be protected by copyright and related or neighboring rights copyright and related rights",
    ],
    "reserved": ["all rights reserved"],
    # Sentences that only one of the GNU licence texts holds.
    "GPL-2.0-text": [
        "by contrast the gnu general public license is intended to guarantee your freedom to share and change free software to make sure the software is free "
        "for all its users"
    ],
    "GPL-3.0-text": ["the gnu general public license is a free copyleft license for software and other kinds of works"],
    "LGPL-2.0-text": [
        "this license the library general public license applies to some specially designated free software foundation software and to any other libraries "
        "whose authors decide to use it"
    ],
    "LGPL-2.1-text": [
        "this license the lesser general public license applies to some specially designated software packages typically libraries of the free software "
        "foundation and other authors who decide to use it"
    ],
    "LGPL-3.0-text": [
        "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license "
        "supplemented by the additional permissions listed below"
    ],
    "AGPL-3.0-text": [
        "the gnu affero general public license is a free copyleft license for software and other kinds of works specifically designed to ensure cooperation "
        "with the community in the case of network server software"
    ],
}

# Licence and the identifiers that state it, in order of precedence.
RULES = [
    ("Apache-2.0", ["apacheText"]),
    ("Apache-2.0", ["Apache-2.0", "apacheComply", "apacheAsIs"]),
    ("Apache-2.0", ["Apache-2.0", "apacheComply"]),
    ("MIT", ["mitGrant", "mitNotice"]),
    ("BSD-4-Clause", ["bsdGrant", "bsdSource", "bsdBinary", "bsdAdvertise"]),
    ("BSD-3-Clause", ["bsdGrant", "bsdSource", "bsdBinary", "bsdEndorse"]),
    ("BSD-2-Clause", ["bsdGrant", "bsdSource", "bsdBinary"]),
    ("ISC", ["isc"]),
    ("Zlib", ["zlib"]),
    ("BSL-1.0", ["boost"]),
    ("Unlicense", ["unlicense"]),
]


def _add_gnu_licences() -> None:
    """Texts, notices and names of the GNU licences.

    The notice is one sentence or several, by its punctuation. A licence text
    ends with a sample notice, which says nothing about the work at hand.
    """
    families = {
        "GPL": ("gnu general public license", ["2.0", "3.0"]),
        "LGPL": ("gnu lesser general public license", ["2.1", "3.0", "2.0"]),
        "AGPL": ("gnu affero general public license", ["3.0"]),
    }
    for version in ("2.0", "2.1", "3.0"):
        spoken = version.removesuffix(".0").replace(".", " ")
        SENTENCES[f"later-{version}"] = [f"either version {spoken} of the license or {option}any later version" for option in ("at your option ", "")]
        SENTENCES[f"only-{version}"] = [f"version {spoken} of the license"]
    for short, (full, versions) in families.items():
        titles = [full, full.replace("lesser", "library")] if short == "LGPL" else [full]
        terms = [f"you can redistribute it and or modify it under the terms of the {title}" for title in titles]
        published = "as published by the free software foundation"
        SENTENCES[f"{short}-terms"] = [f"{t} {published}" for t in terms]
        for version in versions:
            key, spoken = f"{short}-{version}", version.removesuffix(".0").replace(".", " ")
            SENTENCES[f"{key}-notice"] = [f"{t} {published} {later}" for t in terms for later in SENTENCES[f"later-{version}"]]
            SENTENCES[f"{key}-only-notice"] = [f"{t} {published} version {spoken} of the license" for t in terms] + [f"{t} version {spoken} {published}" for t in terms]
            called = [*titles, *(f"{t} {short.lower()}" for t in titles), f"gnu {short.lower()}", short.lower()]
            names = [form for c in called for form in (f"{c} {spoken}", f"{spoken} of the {c}")]
            NAMES[f"{key}-only"] = [n + end for n in names for end in ("", " only", " license")]
            NAMES[f"{key}-or-later"] = [n + " or later" for n in names]
            notices = [[f"{key}-notice"], [f"{short}-terms", f"later-{version}"]]
            RULES.extend((f"{key}-only", [f"{key}-text", *notice]) for notice in notices)
            RULES.append((f"{key}-only", [f"{key}-text"]))
            RULES.extend((f"{key}-or-later", notice) for notice in notices)
            RULES.extend((f"{key}-only", notice) for notice in ([f"{key}-only-notice"], [f"{short}-terms", f"only-{version}"]))


def _add_creative_commons() -> None:
    """Names of the Creative Commons licences, in the spellings of their versions."""
    elements = {"NC": ["noncommercial", "non commercial"], "SA": ["sharealike", "share alike"], "ND": ["noderivatives", "noderivs", "no derivatives", "no derivs"]}
    for kind, (version, scope) in product(["NC-SA", "NC-ND", "NC", "SA", "ND", ""], [("4", "international"), ("3", "unported")]):
        parts = [k for k in kind.split("-") if k]
        short = " ".join(["cc by", *(k.lower() for k in parts)])
        names = [f"{short} {version}", f"{short} {version} license", f"{short} {version} {scope}", f"{short} {version} {scope} license"]
        for spelling in product(*(elements[k] for k in parts)):
            full = " ".join(["creative commons attribution", *spelling, version])
            names += [full, f"{full} license", f"{full} {scope}", f"{full} {scope} license", f"{full} {scope} public license"]
        NAMES["-".join(["CC-BY", *parts, f"{version}.0"])] = names


_add_gnu_licences()
_add_creative_commons()
SENTENCES |= {licence: [f"under {name}" for name in names] for licence, names in NAMES.items()}
RULES += [(licence, [licence]) for licence in NAMES]
RULES += [("MPL-2.0", ["mpl2"]), ("EPL-1.0", ["epl1"]), ("EPL-2.0", ["epl2"]), ("CC0-1.0", ["cc0"]), ("All-Rights-Reserved", ["reserved"])]

# Every known sentence holds one of these; a text without any needs no further look.
SIGNS = (
    r"licen[sc]e|permission|redistribution|copyright|rights reserved|public domain|advertising materials|"
    r"(?:released|distributed|published|provided|available|covered)\s+(?:under|by)"
)
# The "v." of a version number ends no sentence. A line without letters and digits, blank or not, ends one. So does
# whatever precedes the opening words of a grant, as a title or copyright line has no full stop, and the name of an
# organisation ("Inc.") inside the BSD clause on endorsement. "License: MIT" stays whole.
_SENTENCE_END = (
    r"(?<=[.:;!?])(?<!\b[vV]\.)(?!(?<=[lL]icen[sc]e(?:-Identifier)?:)[ \t]+(?!Permission|Redistribution))\s+"
    r"|\n[^\p{L}\p{N}\n]*(?=\n)|\n(?=[^\p{L}\p{N}\n]*(?:Permission|Redistribution and use) )"
    r"|\s(?=you can redistribute it|nor the names of )"
)

_WORKS = (
    "software|file|files|library|program|project|work|package|module|code|source code|document|documentation|repository|tool|script|font|data|dataset|database|"
    "content|text|article|page|website|book|image|application|app|plugin|framework|extension|material|materials|product"
)
_OPENING = (
    rf"^(?:license )?(?:(?:(?:this|the|all|our) )?(?:{_WORKS})(?: and (?:the |its )?(?:accompanying materials|documentation))? (?:is|are) |it is )?"
    r"(?:(?:free software |open source )?(?:licensed|released|distributed|published|provided|available|made available|covered) (?:under|by) "
    r"|use of this source code is governed by )(?:the |an? )?(?:terms (?:and conditions )?of )?(?:the |an? )?|^(?:spdx )?license (?:identifier )?"
)
_CLOSING = r" (?:the license|(?:see|which|that can be|as found in|found in|as published by|available at|and is available|http|https) .*)$"


def plain(sentence: Column) -> Column:
    """Lower case, with every run of characters other than letters and digits turned into one space; "2+" reads "2 or later"."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(sentence), r"(?<=\d)\+", " or later "), r"[^\p{L}\p{N}]+", " "))


def statement(sentence: Column) -> Column:
    """A plain sentence such as "this file is released under the mit license" as "under" and the licence's name, with versions like "2" and "2 1"."""
    short = F.regexp_replace(F.replace(sentence, F.lit("licence"), F.lit("license")), _OPENING, "under ")
    short = F.regexp_replace(F.regexp_replace(short, _CLOSING, ""), r" or (?:at your option )?any (?:later|newer) version$", " or later")
    return F.regexp_replace(F.regexp_replace(short, r" ?(?:version |v ?)(?=\d)", " "), r"(?<=\d) 0(?= |$)", "")


def _identifiers(text: Column, boundary: str, sentences: dict[str, list[str]]) -> Column:
    """Identifiers of the known sentences of a text, in order, each followed by a space."""
    known = F.create_map(*[F.lit(x) for name, forms in sentences.items() for form in forms for x in (form, name)])
    likely = F.filter(F.split(text, boundary), lambda s: s.rlike(f"(?i){SIGNS}"))
    named = F.transform(F.transform(likely, plain), lambda s: F.coalesce(F.try_element_at(known, s), F.try_element_at(known, statement(s))))
    found = F.filter(named, lambda n: n.isNotNull())
    return F.concat(F.lit(" "), F.array_join(F.transform(found, lambda n: F.concat(n, F.lit(" "))), " "))


def _match(identifiers: Column, rules: list[tuple[str, list[str]]]) -> Column:
    """Licences whose sequences occur, in rule order; each rule removes what it matches."""
    ordered = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit("".join(f" {p} " for p in parts)).alias("parts")) for name, parts in rules])
    start = F.struct(identifiers.alias("rest"), F.array().cast("array<string>").alias("found"))

    def step(state: Column, rule: Column) -> Column:
        hit = F.contains(state["rest"], rule["parts"])
        return F.struct(
            F.when(hit, F.replace(state["rest"], rule["parts"], F.lit(" | "))).otherwise(state["rest"]).alias("rest"),
            F.when(hit, F.array_append(state["found"], rule["licence"])).otherwise(state["found"]).alias("found"),
        )

    return F.array_distinct(F.aggregate(ordered, start, step)["found"])


def recognise(docs: DataFrame, sentences: dict[str, list[str]] | None = None, rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """``docs`` with ``licences``, the licences each text states; an empty list for null, empty and silent texts.

    Sentences are read twice: once across line breaks but not across blank
    lines, as in wrapped notices, and once line by line, as where a notice
    follows a line without a full stop.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    text = F.col("text")
    read = [_match(_identifiers(text, boundary, sentences), rules) for boundary in (_SENTENCE_END, _SENTENCE_END + r"|\n")]
    return docs.withColumn("licences", F.when(text.rlike(f"(?i){SIGNS}"), F.array_union(*read)).otherwise(F.array().cast("array<string>")))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in every document."""
    return recognise(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")).select("doc_id", "licences")
