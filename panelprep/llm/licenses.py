"""License notices found by matching texts against license templates.

A template is the wording of a license with marked regions: ``<<optional>> ... <</optional>>`` may be
left out, and ``<<any 0-12>>`` stands for up to twelve words of any kind, such as a holder's name. At
``<<end label>>`` a text may stop and has that label, unless it goes on with the next word of the template:
then the rest must follow too, so that a license with changed terms isn't taken for the original. All
templates are compiled into one automaton over words; a text matches where every mandatory word
follows in order. Case, punctuation and white space don't count.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelprep.llm.spans import text_function, word_runs

#: Short mentions that settle the license on their own.
MENTIONS = {
    "mit": ["under the mit license"],
    "apache-2": ["apache license version 2"],
    "cc-by-nc": ["cc by nc"],
}

AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES '
    "OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS <<optional>>OR COPYRIGHT "
    "HOLDERS<</optional>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
    "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE"
)
BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met <<end bsd>>: <<optional>>1<</optional>> Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. <<optional>>2<</optional>> Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. "
)
BSD_NAMES = (
    "<<optional>>3<</optional>> Neither the name of <<any 1-12>> nor the names of <<any 1-2>> contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission. "
)
BSD_AS_IS = (
    'THIS SOFTWARE IS PROVIDED BY <<any 1-12>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED '
    "WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<any 1-12>> BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN "
    "CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF "
    "ADVISED OF THE POSSIBILITY OF SUCH DAMAGE"
)

#: Notices and license texts in their published wording.
TEMPLATES = {
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "<<optional>>and associated documentation files<</optional>> <<optional>>(the \"Software\")<</optional>>, to deal in "
        "<<any 1-2>> without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies <<end mit>> of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
        "<<optional>>(including the next paragraph)<</optional>> shall be included in all copies or substantial portions of the Software. " + AS_IS,
    ],
    "isc": [
        "Permission to use, copy, modify, and<<optional>>/or<</optional>> distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies "
        '<<end isc>>. THE SOFTWARE IS PROVIDED "AS IS" AND <<any 1-6>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
        "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<any 1-6>> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
        "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
        "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE",
    ],
    "bsd-2": [BSD_TERMS + BSD_AS_IS],
    "bsd-3": [BSD_TERMS + BSD_NAMES + BSD_AS_IS],
    "apache-2": [
        "Licensed under the Apache License, Version 2<<optional>>.0<</optional>>",
        "Licensed to <<any 1-12>> under one or more contributor license agreements",
    ],
    "gpl-2": [
        "<<optional>>licensed<</optional>> under the <<optional>>terms of the<</optional>> GNU General Public License "
        "<<optional>>as published by the Free Software Foundation<</optional>>; <<optional>>either<</optional>> version 2",
    ],
    "gpl-3": [
        "<<optional>>licensed<</optional>> under the <<optional>>terms of the<</optional>> GNU General Public License "
        "<<optional>>as published by the Free Software Foundation<</optional>>, <<optional>>either<</optional>> version 3",
    ],
    "lgpl": ["under the <<optional>>terms of the<</optional>> GNU Lesser General Public License", "under the <<optional>>terms of the<</optional>> GNU Library General Public License"],
    "agpl": ["under the <<optional>>terms of the<</optional>> GNU Affero General Public License"],
    "mpl-2": ["subject to the terms of the Mozilla Public License, v. 2.0", "under the Mozilla Public License <<optional>>version<</optional>> 2"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
}

#: Creative Commons licenses by their short name, and how a notice goes on after it.
CREATIVE_COMMONS = {
    "by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nc": "Attribution-NonCommercial", "by-nd": "Attribution-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
AFTER_NAME = ["1.0", "2.0", "2.5", "3.0", "4.0", "International", "License", "Public License"]
TEMPLATES |= {
    f"cc-{short}": [f"licensed under <<any 0-1>> {name} {after}" for name in (f"Creative Commons {full}", f"CC {short}") for after in AFTER_NAME]
    for short, full in CREATIVE_COMMONS.items()
}

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
REGION = re.compile(r"<<(optional|/optional|any \d+-\d+|end [^>]+)>>")
ANY = -1


class Automaton:
    """States reached word by word; sets of template positions become states when first met.

    ``accepts[state]`` lists the templates that end there as (label, mention, mandatory words), each with the
    words that would go on with it.
    """

    def __init__(self, mentions: dict[str, list[str]], templates: dict[str, list[str]]):
        self.words: dict[bytes, int] = {}
        self.edges: list[list[tuple[int, int]]] = [[]]
        self.free: list[list[int]] = [[]]
        self.ends: dict[int, tuple[str, bool, int]] = {}
        for mention, group in ((True, mentions), (False, templates)):
            for label, texts in group.items():
                for text in texts:
                    self._compile(text, label, mention)
        self.sets: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.accepts: list[list[tuple[tuple[str, bool, int], set[int]]]] = []
        self.moves: list[dict[int, int]] = []
        self.start = self._state({0})
        self.first = np.zeros(len(self.words) + 1, bool)
        self.first[[code for node in self.members[self.start] for code, _ in self.edges[node]]] = True

    def _node(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def _compile(self, text: str, label: str, mention: bool) -> None:
        at, open_at, mandatory = 0, None, 0
        for number, part in enumerate(REGION.split(text)):
            if number % 2 == 0:
                for word in WORD.findall(part.encode().lower()):
                    after = self._node()
                    self.edges[at].append((self.words.setdefault(word, len(self.words)), after))
                    at = after
                    mandatory += open_at is None
            else:
                if part == "optional":
                    open_at = at
                elif part == "/optional":
                    self.free[open_at].append(at)
                    open_at = None
                elif part.startswith("end "):
                    self.ends[at] = (part[4:], mention, mandatory)
                else:
                    least, most = map(int, re.findall(r"\d+", part))
                    passed = [at]
                    for _ in range(most):
                        after = self._node()
                        self.edges[at].append((ANY, after))
                        passed.append(at := after)
                    for early in passed[least:-1]:
                        self.free[early].append(at)
        self.ends[at] = (label, mention, mandatory)

    def _reach(self, nodes: set[int]) -> frozenset:
        """The nodes and all that can be reached from them without a word."""
        todo = list(nodes)
        while todo:
            for after in self.free[todo.pop()]:
                if after not in nodes:
                    nodes.add(after)
                    todo.append(after)
        return frozenset(nodes)

    def _state(self, nodes: set[int]) -> int:
        key = self._reach(nodes)
        if key not in self.sets:
            self.sets[key] = len(self.members)
            self.members.append(key)
            self.moves.append({})
            self.accepts.append([
                (self.ends[node], {code for near in self._reach({node}) for code, _ in self.edges[near]})
                for node in sorted(key) if node in self.ends
            ])
        return self.sets[key]

    def step(self, state: int, word: int) -> int:
        """The state after one more word; the empty set, a state without members, means no template fits."""
        if word not in self.moves[state]:
            reached = {to for node in self.members[state] for code, to in self.edges[node] if code in (word, ANY)}
            self.moves[state][word] = self._state(reached)
        return self.moves[state][word]


def license_scanner(mentions: dict[str, list[str]] = MENTIONS, templates: dict[str, list[str]] = TEMPLATES):
    """Column function: text to struct(n_words, n_base, first_word, last_word, base_labels, labels, score).

    ``n_base`` counts the places of the mentions, ``first_word`` and ``last_word`` are the smallest and
    largest word number at which one starts (null without any). ``labels`` holds the labels of mentions
    and templates, distinct and sorted. ``score`` grows with the mandatory words of the longest match:
    n / (n + 1), 0 without a match. A null text counts as empty.
    """
    is_word = np.zeros(256, bool)
    is_word[48:58] = is_word[97:123] = is_word[128:] = True
    machines = Automaton(mentions, {}), Automaton({}, templates)
    vocabularies = [pa.array(list(machine.words), pa.large_binary()) for machine in machines]

    def search(number: int, owner: np.ndarray, codes: np.ndarray, names: pa.Array, found: dict) -> None:
        """Add (start, hit) of one automaton to ``found``, by text."""
        machine, vocabulary = machines[number], vocabularies[number]
        known = pc.index_in(names, vocabulary).fill_null(len(vocabulary)).to_numpy(zero_copy_only=False)
        words = known[codes] if len(codes) else codes
        for start in np.flatnonzero(machine.first[words]).tolist():
            text = int(owner[start])
            state, at, end = machine.start, start, int(np.searchsorted(owner, text, "right"))
            while at < end and machine.members[state]:
                state = machine.step(state, int(words[at]))
                at += 1
                for hit, onward in machine.accepts[state]:
                    if at < end and int(words[at]) in onward:
                        continue
                    found.setdefault(text, []).append((start, hit))

    def run(texts: pa.Array) -> pa.Array:
        owner, codes, names = word_runs(texts, is_word)
        counts = np.bincount(owner, minlength=len(texts))
        ends = np.cumsum(counts)
        found: dict[int, list[tuple[int, tuple[str, bool, int]]]] = {}
        search(0, owner, codes, names, found)
        # typographic quotes belong to the words that mentions are made of, but not to those of a license text
        bare = pc.replace_substring_regex(names.cast(pa.large_string()), "^[“”‘’«»]+|[“”‘’«»]+$", "").cast(pa.large_binary())
        real = (pc.binary_length(bare).to_numpy(zero_copy_only=False) > 0)[codes] if len(codes) else codes
        search(1, owner[real], codes[real], bare, found)
        rows = []
        for text, count in enumerate(counts.tolist()):
            hits = found.get(text, [])
            base = [start - int(ends[text]) + count for start, (_, mention, _) in hits if mention]
            longest = max((size for _, (_, _, size) in hits), default=0)
            rows.append({
                "n_words": count, "n_base": len(base), "first_word": min(base, default=None), "last_word": max(base, default=None),
                "base_labels": ",".join(sorted({label for _, (label, mention, _) in hits if mention})),
                "labels": ",".join(sorted({label for _, (label, _, _) in hits})), "score": longest / (longest + 1),
            })
        return pa.array(rows, SCHEMA)

    return text_function(run, "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


SCHEMA = pa.struct([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
])
