"""Licences by the order of their sentences, in made-up texts."""

from __future__ import annotations

from deskcrm.llm.licences import RULES, SENTENCES, find_licences


def test_licences(spark, odd_docs, no_docs):
    s = SENTENCES
    texts = {
        "MIT": f"Some code.\n{s['mit-grant']}:\n\n{s['mit-notice']}\nfree text in between.\n{s['as-is']}",
        "Apache-2.0": "Notes on the release. licensed under the  APACHE License,\nversion 2.0. More notes.",
        "BSD-2-Clause": f"{s['bsd-grant']}:\n1. {s['bsd-source']}\n2. {s['bsd-binary']}",
        "": f"{s['as-is']} {s['mit-notice']} {s['mit-grant']}: the sentences of a licence in the wrong order",
        "GPL-3.0-only,MIT": f"{s['mit-short']} {s['gpl3-short']}",
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    found = {r.doc_id: r.licences for r in find_licences(docs).collect()}
    assert found == dict(enumerate(texts))
    assert find_licences(odd_docs).filter("licences = ''").count() == odd_docs.count()
    assert find_licences(no_docs).count() == 0


def test_stated_lines_in_documents(spark, sf0001):
    """Each known sentence standing in a document by itself on a line is found."""
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = {r.doc_id: r.sentences.split(",") for r in find_licences(docs).collect()}
    for d in docs.collect():
        for name, sentence in SENTENCES.items():
            if sentence in (d.text or "").split("\n"):
                assert name in found[d.doc_id]


# The usual notices, with made-up names.
GPL3 = """Copyright (C) 2020 A. Writer

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
MIT = """Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM."""
APACHE = """Copyright 2020 A. Writer

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""
BSD2 = """Copyright (c) 2020, A. Writer

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
BSD3 = BSD2 + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
NOTICES = {"GPL-3.0-or-later": GPL3, "MIT": MIT, "Apache-2.0": APACHE, "BSD-2-Clause": BSD2, "BSD-3-Clause": BSD3}


def as_comments(notice: str) -> list[str]:
    """The notice by itself and in the comments of several languages."""
    lines = notice.split("\n")
    return [notice, "/*\n" + "\n".join(f" * {x}".rstrip() for x in lines) + "\n */\nint main() {}",
            *("\n".join(f"{sign} {x}".rstrip() for x in lines) + "\n\ncode" for sign in ("#", "//", "--", ";;"))]


def licences_of(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.licences for r in find_licences(docs).orderBy("doc_id").collect()]


def test_usual_notices_plain_and_as_comments(spark):
    wanted, texts = zip(*[(name, text) for name, notice in NOTICES.items() for text in as_comments(notice)], strict=True)
    assert licences_of(spark, list(texts)) == list(wanted)
    assert licences_of(spark, [f"{BSD3}\n\n{BSD2}"]) == ["BSD-2-Clause,BSD-3-Clause"]


def test_every_rule_is_met_by_its_sentences(spark):
    texts = ["\n\n".join(SENTENCES[s] for s in rule) for _, rule in RULES]
    assert licences_of(spark, texts) == [name for name, _ in RULES]


STATEMENTS = {
    "This project is licensed under the MIT License.": "MIT",
    "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.": "MIT",
    "The MIT License (MIT)": "MIT",
    "Teapot is MIT licensed.": "MIT",
    "// SPDX-License-Identifier: MIT\npragma once": "MIT",
    "# SPDX-License-Identifier: GPL-2.0+": "GPL-2.0-or-later",
    "/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */": "GPL-2.0-only",
    "SPDX-License-Identifier: (Apache-2.0 OR MIT)": "Apache-2.0,MIT",
    '{"name": "teapot",\n "license": "ISC",\n "main": "index.js"}': "ISC",
    "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": "Apache-2.0,MIT",
    "Teapot is released under the GNU GPL v3 or any later version.": "GPL-3.0-or-later",
    "This library is distributed under the terms of the GNU Lesser General Public License version 2.1.": "LGPL-2.1-only",
    "The server is available under the AGPLv3.": "AGPL-3.0-only",
    "Licensed under the BSD 3-Clause License.": "BSD-3-Clause",
    "The text is available under the Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
    "Released under CC0 1.0.": "CC0-1.0",
    "This is free and unencumbered software released into the public domain.": "Unlicense",
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.": "MPL-2.0",
    "This program is free software; you can redistribute it and/or\nmodify it under the terms of the GNU General Public License\nas published by the Free Software Foundation; either version 2\nof the License, or (at your option) any later version.": "GPL-2.0-or-later",
    "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.": "LGPL-2.1-or-later",
    "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.": "AGPL-3.0-or-later",
    "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.": "ISC",
    "This project is not licensed under the MIT License.": "",
    "The book was published by MIT.": "",
    "A driving license is needed under the law.": "",
}


def test_short_statements_and_tags(spark):
    assert dict(zip(STATEMENTS, licences_of(spark, list(STATEMENTS)), strict=True)) == STATEMENTS


def test_statements_in_long_sentences(spark):
    before = "Except where otherwise noted in the files themselves or in the notes that come with them all of the source code here "
    texts = [f"This project is licensed under the MIT License which {'is a short one ' * tail}" for tail in (1, 200)]
    texts += [before * times + "is licensed under the MIT License." for times in (1, 30)]
    texts += ["It was not so long ago. " + "words " * 40_000 + "and is not licensed under the MIT License"]
    assert licences_of(spark, texts) == ["MIT"] * 4 + [""]


def test_names_of_holders_and_titles(spark):
    third = BSD3.removeprefix(BSD2)
    names = ["Acme Inc. nor the names of its", "the University of Tea nor the names of its", "Acme nor the names of their"]
    texts = [BSD2 + third.replace("the copyright holder nor the names of its", name) for name in names]
    texts += [f"{BSD2}\n\n3. {SENTENCES['bsd-author']}"]
    titles = {"GPL-3.0-only": "          GNU GENERAL PUBLIC LICENSE\n             Version 3, 29 June 2007\n\n Copyright",
              "Apache-2.0": "       Apache License\n     Version 2.0, January 2004\n   http://www.apache.org/licenses/\n\n TERMS",
              "CC-BY-4.0": "Attribution 4.0 International\n\n=====\n\nCreative Commons Attribution 4.0 International Public\nLicense\n\nBy exercising"}
    assert licences_of(spark, texts + list(titles.values())) == ["BSD-3-Clause"] * 4 + list(titles)
