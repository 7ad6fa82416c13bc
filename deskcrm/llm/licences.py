"""Licences stated in texts, recognised by the order of their sentences.

Every sentence is normalised and looked up among the sentences that licences are known by. A
licence is found where its sentences follow each other in the order of one of its rules,
other text between them or not. Short statements ("X is licensed under ...", SPDX lines) are
recognised by the names of licences in them, however they are put.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known sentences by identifier, as they are usually written.
SENTENCES = {
    "mit-short": "Released under the MIT License.",
    "mit-short-2": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-condition": "you may not use this file except in compliance with the License.",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-names-2": "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-author": "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "cc-by-nc-short": "Licensed under CC BY-NC 4.0.",
    "cc-by-short": "Licensed under CC BY 4.0.",
    "cc-by-sa-short": "Licensed under CC BY-SA 4.0.",
    "cc-by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "reserved": "All rights reserved.",
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "apache-title": "Apache License Version 2.0, January 2004",
    "apache-title-2": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "cc-by-title": "Creative Commons Attribution 4.0 International Public License",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-2": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-grant": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
}
# Licences with the rules they are found by: sentences in order.
RULES = (
    ("MIT", ("mit-short",)), ("MIT", ("mit-short-2",)), ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("Apache-2.0", ("apache-short",)), ("Apache-2.0", ("apache-grant", "apache-condition")),
    ("GPL-3.0-only", ("gpl3-short",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")), ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names-2")), ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-author")),
    ("GPL-2.0-only", ("gpl2-title",)), ("GPL-3.0-only", ("gpl3-title",)), ("AGPL-3.0-only", ("agpl3-title",)),
    ("Apache-2.0", ("apache-title",)), ("Apache-2.0", ("apache-title-2",)), ("CC-BY-4.0", ("cc-by-title",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-short",)), ("CC-BY-4.0", ("cc-by-short",)), ("CC-BY-4.0", ("cc-by-long",)), ("CC-BY-SA-4.0", ("cc-by-sa-short",)),
    ("proprietary", ("reserved",)),
    ("LGPL-3.0-only", ("lgpl3-title",)), ("ISC", ("isc-grant",)), ("ISC", ("isc-grant-2",)), ("0BSD", ("0bsd-grant",)),
    ("Unlicense", ("unlicense-grant",)), ("BSL-1.0", ("boost-grant",)), ("Zlib", ("zlib-grant",)),
    ("CC0-1.0", ("cc0-title",)), ("CC0-1.0", ("cc0-grant",)),
)
_GNU = {"GPL": ("gpl", "gnu gpl", "gnu general public", "general public", "gnu general public gpl"),
        "LGPL": ("lgpl", "gnu lgpl", "gnu lesser general public", "lesser general public", "gnu lesser general public lgpl", "gnu library general public"),
        "AGPL": ("agpl", "gnu agpl", "gnu affero general public", "affero general public", "gnu affero general public agpl")}
_CC = {"BY": "attribution", "BY-SA": "attribution sharealike", "BY-ND": "attribution noderivatives", "BY-NC": "attribution noncommercial",
       "BY-NC-SA": "attribution noncommercial sharealike", "BY-NC-ND": "attribution noncommercial noderivatives"}
# Names of licences in short statements, without words such as "license" and "version", and without ".0".
NAMES = {
    "MIT": ("mit", "expat", "mit x11", "mit expat", "mit style", "mit mit"), "Apache-2.0": ("apache 2", "apache software 2", "asl 2", "apache2"),
    "BSD-2-Clause": ("bsd 2 clause", "2 clause bsd", "simplified bsd", "freebsd", "bsd 2 clause simplified"),
    "BSD-3-Clause": ("bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd", "revised bsd", "bsd 3 clause new or revised"),
    "MPL-2.0": ("mpl 2", "mozilla public 2", "mozilla public mpl 2"), "EPL-2.0": ("epl 2", "eclipse public 2"), "EPL-1.0": ("epl 1", "eclipse public 1"),
    "ISC": ("isc",), "0BSD": ("0bsd", "zero clause bsd", "bsd zero clause"), "Unlicense": ("unlicense",), "Zlib": ("zlib",),
    "BSL-1.0": ("bsl 1", "boost software 1", "boost software"), "CC0-1.0": ("cc0", "cc0 1", "cc0 1 universal", "creative commons zero", "creative commons zero 1 universal"),
    **{f"{kind}-{v}{end}": tuple(f"{n} {v.removesuffix('.0').replace('.', ' ')}{said}" for n in names for said in ways)
       for kind, names in _GNU.items() for v in ("2.0", "2.1", "3.0") if (v == "3.0") or (kind, v) in (("GPL", "2.0"), ("LGPL", "2.1"), ("LGPL", "2.0"))
       for end, ways in (("-only", ("", " only")), ("-or-later", (" or later",)))},
    **{f"CC-{kind}-{v}.0": (f"cc {short} {v}", f"creative commons {short} {v}", f"creative commons {long} {v}", f"creative commons {long} {v} international", f"creative commons {long} cc {short} {v}")
       for kind, long in _CC.items() for short in [kind.lower().replace("-", " ")] for v in (3, 4)},
}
# Sentences end at these signs before white space, and at blank lines; not within a licence's version, grant or tag.
SENTENCE_END = (r"(?<=[.;:!?])(?<! v\.)(?<!(?i:foundation);)(?<!(?i:identifier):)(?<!(?i:licen[sc]e):)(?<!(?i:licen[sc]e)\":)\s+"
                r"|(?<=:)[^\S\n]*\n\s*|\n\s*\n")
# Signs of comments, lists and frames before the words of a line.
LINE_SIGNS = r"(?m)^[^\p{L}\p{N}\n]+"
# Holders put their own name into this sentence.
NAMED_HOLDER, ANY_HOLDER = r"^neither the name of .+? nor the names of (?:its|their|the) contributors", "neither the name of the copyright holder nor the names of its contributors"
# What a short statement begins with, in normalised words, up to the names of licences. Any text may
# stand before it, but the last 16 words must not deny it.
_AFFIRMED = r"(?:(?!(?:not|no|none|never|neither|nothing|if|unless|whether|formerly|previously|once|was|were)\b)[a-z0-9]+ )"
_BEFORE = rf"(?:{_AFFIRMED}{{0,16}}?|.*? {_AFFIRMED}{{16}})"
STATES = (rf"^(?:{_BEFORE}(?:(?:(?:re)?licen[sc]ed|released|distributed|available|published|provided|shared|offered|sourced|modify it|licen[sc]es this [a-z]+) (?:to you )?under|(?:covered|governed) by|subject to) "
          rf"|{_BEFORE}(?:is|are) (?=(?:[a-z0-9]+ ){{1,8}}licen[sc]ed$)|(?:.*? )??spdx license identifier |licen[sc]e |(?=(?:[a-z0-9]+ ){{1,8}}licen[sc]e\b))"
          r"(?:(?:either|both|of|an?|the|terms|and conditions|conditions|following) )*+")
# Words that a short statement has at least one of.
STATING = r"(?i)\b(?:under|licen[sc]e|licen[sc]ed|governed|covered|subject|SPDX)\b"
# Rewritten in the rest of a statement, in this order; a line feed parts the names.
REWRITTEN = (
    (r" as published by the free software foundation(?: inc)?\b", ""),
    (r" (?:see|please|https?|which|that|found|as described|for (?:more|details)|at https?|a copy|refer|in the file)\b.*$", ""),
    (r"\b(gpl|lgpl|agpl|mpl|epl|apache|asl)v?(?=\d)", "$1 "), (r"\bv (?=\d)|\bv(?=\d)", ""),
    (r"\b(?:the|licen[sc]e[sd]?|version|either)\b", ""), (r"\bshare alike\b", "sharealike"), (r"\bnon commercial\b", "noncommercial"), (r"\bno deriv(?:ative|ative work)?s\b", "noderivatives"),
    (r" +", " "), (r"(?<= \d) 0\b", ""), (r" of (?=or )", " "), (r" or (?:at your option |\(?at your choice )?(?:any )?(?:later|newer|greater)\b", " or later"),
    (r" at your (?:option|choice) *$", ""), (r" (?:and |or )+(?!later\b|revised\b)", "\n"), (r" with [^\n]*", ""), (r"(?m)^ +| +$", ""),
)


def normalised(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


def stated_names(sentence: Column) -> Column:
    """Names in a short statement, in the form of NAMES; an empty array for any other sentence."""
    later = normalised(F.regexp_replace(sentence, r"(?<=\d)\+", " or later "))
    rest = F.concat(F.lit(" "), F.regexp_replace(later, STATES, ""), F.lit(" "))
    for pattern, new in REWRITTEN:
        rest = F.regexp_replace(rest, pattern, new)
    return F.when(later.rlike(STATES), F.split(rest, "\n")).otherwise(F.array().cast("array<string>"))


def _normal(text: str) -> str:
    return re.sub("[^a-z0-9]+", " ", text.lower()).strip()


def _parts(sentence: str) -> list[str]:
    """A known sentence, normalised, in the parts that texts are split into."""
    return [n for part in re.split(SENTENCE_END, sentence) if (n := _normal(part))]


def find_licences(docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text",
                  sentences: Mapping[str, str] = SENTENCES, rules: Sequence[tuple[str, Sequence[str]]] = RULES,
                  names: Mapping[str, Sequence[str]] = NAMES) -> DataFrame:
    """``keep`` columns, ``licences`` (names, sorted, comma-joined) and ``sentences`` (identifiers
    in order of the text) of every row.

    A sentence may run over lines, also those of a comment; a line that is a known sentence counts
    too, whatever is around it. Later parts of a known sentence that is split, as at a colon, have
    its identifier with a number. A short statement has the licence it names as identifier. Null
    and empty texts state none. Repeated rows stay apart.
    """
    known: dict[str, str] = {}
    for name, sentence in sentences.items():
        for i, part in enumerate(_parts(sentence)):
            known.setdefault(part, f"{name}-part{i + 1}" if i else name)
    identifiers = F.create_map(*[x for part, name in known.items() for x in (F.lit(part), F.array(F.lit(name)))])
    licence_of = F.create_map(*[F.lit(x) for licence, ways in names.items() for way in ways for x in (way, licence)])
    words = sorted({part.split()[0] for part in known})
    opening = rf"(?i)^[^a-z0-9]*({'|'.join(words)})(?![a-z0-9])"

    def said(parts: Column) -> Column:
        """Identifiers of those parts that are known."""
        likely = F.filter(parts, lambda s: s.rlike(opening) | s.rlike(STATING))
        named = lambda s: F.array_compact(F.transform(stated_names(s), lambda n: F.try_element_at(licence_of, n)))
        return F.flatten(F.transform(likely, lambda s: F.coalesce(
            F.try_element_at(identifiers, F.regexp_replace(normalised(s), NAMED_HOLDER, ANY_HOLDER)), named(s))))

    def heard(part: Column) -> Column:
        """What the part says as a whole or, if that isn't known, what its lines say."""
        whole = F.get(F.filter(F.array(said(F.array(part))), lambda x: F.size(x) > 0), F.lit(0))
        return F.coalesce(whole, F.when(F.instr(part, "\n") > 0, said(F.split(part, "\n"))), F.array().cast("array<string>"))

    plain = F.regexp_replace(F.coalesce(F.col(f"`{text}`"), F.lit("")), LINE_SIGNS, "")
    per_row = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"),
                          F.flatten(F.transform(F.split(plain, SENTENCE_END), heard)).alias("said"))

    steps = [(name, [known[part] for sentence in rule for part in _parts(sentences[sentence])]) for name, rule in rules]

    def times(rule: list[str]) -> Column:
        """How often the rule's sentences are said in its order: each one said moves on to the next."""
        moves = F.aggregate("said", F.lit(0), lambda n, s: n + F.get(F.lit(rule), n % len(rule)).eqNullSafe(s).cast("int"))
        return F.floor(moves / len(rule))

    def found(rule: list[str]) -> Column:
        """Whether the rule is met by itself, not only as the beginning of a longer one."""
        longer = [times(r) for _, r in steps if len(r) > len(rule) and r[:len(rule)] == rule]
        return times(rule) > sum(longer, F.lit(0))

    by_rule = F.array_compact(F.array(*[F.when(found(r), F.lit(name)) for name, r in steps]))
    stated = F.array_union(by_rule, F.array_intersect("said", F.lit(list(names))))
    licences = F.when(F.size("said") > 0, F.array_join(F.sort_array(stated), ",")).otherwise("")
    return per_row.select("kept.*", licences.alias("licences"), F.array_join("said", ",").alias("sentences"))
