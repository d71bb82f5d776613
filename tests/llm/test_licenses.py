"""License templates: exact mandatory wording, optional and free regions; mentions against a plain search."""

import random
import re

import pytest

from panelprep.llm.licenses import REGION, TEMPLATES, license_scanner

CASES = [
    (None, (0, 0, None, None, "", "")),
    ("", (0, 0, None, None, "", "")),
    ("Released UNDER the MIT-License, under the mit license", (9, 2, 1, 5, "mit", "mit")),
    ("Apache License, Version 2.0; CC BY NC", (8, 2, 0, 5, "apache-2,cc-by-nc", "apache-2,cc-by-nc")),
    ("under the very mit license", (5, 0, None, None, "", "")),
    ("licensed under the GNU General Public License version 3", (9, 0, None, None, "", "gpl-3")),
    ("Licensed to Some Invented Holder under one or more contributor license agreements", (12, 0, None, None, "", "apache-2")),
    ("under the é mit license", (5, 0, None, None, "", "")),
]


def test_notices(docs):
    found = docs([text for text, _ in CASES]).select("doc_id", license_scanner()("text").alias("r")).select("doc_id", "r.*").orderBy("doc_id").collect()
    assert [tuple(row)[1:7] for row in found] == [expected for _, expected in CASES]
    assert all(0 <= row.score <= 1 and (row.score > 0) == bool(row.labels) for row in found)


@pytest.mark.parametrize("left_out, fits", [("", True), ("and associated documentation files", True), ("free of charge", False)])
def test_optional_regions(docs, left_out, fits):
    text = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies"
    ).replace(left_out, "")
    assert (docs([text]).select(license_scanner()("text")["labels"]).first()[0] == "mit") == fits


@pytest.mark.parametrize("text, labels", [
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation; version 2", "gpl-2"),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3", "gpl-3"),
    ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; version 2.1", "lgpl"),
    ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file', "apache-2"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "cc-by-sa"),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "cc-by-nc"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
])
def test_short_notices(docs, text, labels):
    assert docs([text]).select(license_scanner()("text")["labels"]).first()[0] == labels


def test_whole_licenses_with_changed_terms(docs):
    """The changed licenses are made up for the test."""
    whole = {label: REGION.sub(lambda m: "x" if m[1].startswith("any") else "", TEMPLATES[label][0]) for label in ("mit", "isc", "bsd-2", "bsd-3")}
    changed = [text.replace("LIABLE FOR ANY", "LIABLE, EXCEPT ON MONDAYS, FOR ANY") for text in whole.values()]
    found = docs([*whole.values(), *changed]).orderBy("doc_id").select(license_scanner()("text")["labels"]).collect()
    assert [row[0] for row in found] == [*whole, "", "", "", ""]


MIT = """Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the “Software”), to
deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED “AS IS”, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""


@pytest.mark.parametrize("text, label", [
    (MIT, "mit"),
    ("under the terms of the GNU Affero General Public License as published by the Free Software Foundation", "agpl"),
    ("under the terms of the GNU Lesser General Public License as published by", "lgpl"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "cc-by"),
    ("licensed under the Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
    ("licensed under the Creative Commons Attribution 3.0 Unported License", "cc-by"),
    ("licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "cc-by-nc-sa"),
    ("licensed under a Creative Commons Attribution-NonCommercial 2.5 License", "cc-by-nc"),
    ("licensed under “CC BY-SA 4.0”", "cc-by-sa"),
    ("licensed under CC BY-NC-ND 4.0", "cc-by-nc,cc-by-nc-nd"),
])
def test_published_notices(docs, text, label):
    found = docs([text]).select(license_scanner()("text").alias("found")).first().found
    assert found.labels == label
    assert found.n_base == text.lower().replace("-", " ").count("cc by nc")


PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}


def test_mentions_equal_a_plain_search(docs):
    draw = random.Random(6)
    words = "under the mit license apache License VERSION 2 cc by NC ünder x".split()
    texts = ["".join(draw.choice([*words, *PHRASES.values()]) + draw.choice([" ", "-", ", ", "\n"]) for _ in range(draw.randrange(60))) for _ in range(300)]
    texts += texts[:20] + ["cc by nc " * 30_000]
    found = docs(texts).select("doc_id", license_scanner()("text").alias("r")).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(at, label) for label, phrase in PHRASES.items() for at in range(len(own)) if own[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        assert tuple(row.r)[:5] == (len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
