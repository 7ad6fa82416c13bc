"""Small tables of documents for the tests of the corpus operators."""

from __future__ import annotations

import pytest

# Made up for the tests: nulls, blanks, a very long text, other scripts, characters beyond 16 bits, copies.
ODD_TEXTS = [
    None, "", "   \t\n ", "one", "one two", "ONE two", "one two three four", "one two three four",
    "Größe café 漢字 проблема 😀😀 it's we'll 'tis don't   x  \n\n y z q", "a\x00b \x1c c\x85d", "x" * 5_000,
    "lorem ipsum dolor " * 20_000, "İstanbul ǅ ß K", "'s 're'll''ve 12345 a1b2 !!! ?  ",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd documents, with ids null and repeated, and columns named as an operator might name its own."""
    rows = [(i if i != 5 else None, t, ["a", None, "b"][i % 3], "en", i, "kept", 1.5, 7) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[3], rows[8], (3, "another text under the same id", "a", "en", 1, "kept", 1.5, 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, row string, _text double, _source long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
