"""Find license notices and texts in documents by patience alignment.

A document is aligned with a license template word by word: words that occur
once in both are anchors, the longest increasing run of anchors is kept, and
the gaps between them are aligned in the same way.  The share of the template
that lines up is its coverage.

A short notice differs from that of another license in a word or two.  The
words that name its license, variant and version must therefore stand in the
document as they are, with nothing between them; only the rest is aligned.

Identifiers joined by "or", "and" or "with", as in "License: MIT OR Apache-2.0",
have no wording to align and are read as they stand.
"""

from __future__ import annotations

import pkgutil
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of a template's words that must line up.
COVERAGE = 0.8
#: Words that may stand between a notice's name and the words around it.
_SLACK = 4
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")

#: Notices and texts as their publishers word them, by SPDX identifier.
#: Brackets hold the words that tell a notice from those of other licenses.
TEMPLATES: list[tuple[str, str]] = [
    ("MIT", "Released under the [MIT License]."),
    ("Apache-2.0", "Licensed under the [Apache License, Version 2.0]."),
    ("GPL-3.0", "This work is licensed under the [GNU General Public License, version 3]."),
    ("GPL-2.0", "This work is licensed under the [GNU General Public License, version 2]."),
    ("CC-BY-NC-4.0", "Licensed under [CC BY-NC 4.0]."),
    ("CC-BY-4.0", "Licensed under [CC BY 4.0]."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
    ),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ),
    (
        "MIT-0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so.",
    ),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
        'documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and '
        "to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so",
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
        "redistribute it freely, subject to the following restrictions: The origin of this software must not be misrepresented; you must not "
        "claim that you wrote the original software.",
    ),
    ("CC0-1.0", "To the extent possible under law, the author has [waived all copyright and related or neighboring rights] to this work."),
    ("Unlicense", "This is [free and unencumbered software released into the public domain]."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]."),
]

#: Names under which notices refer to a license, without a version.
NAMES = {
    "MIT": ["MIT License", "Expat License"], "MIT-0": ["MIT No Attribution License", "MIT-0 License"], "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License", "0BSD License"], "Zlib": ["zlib License"], "Unlicense": ["The Unlicense"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD-3-Clause License"],
}
#: Names that a version follows.
VERSIONED = {
    "Apache": (["Apache License", "Apache Software License"], ["1.1", "2.0"]), "BSL": (["Boost Software License"], ["1.0"]),
    "MPL": (["Mozilla Public License", "MPL"], ["1.1", "2.0"]), "EPL": (["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    "OFL": (["SIL Open Font License", "Open Font License"], ["1.1"]), "Artistic": (["Artistic License"], ["1.0", "2.0"]), "CC0": (["CC0"], ["1.0"]),
    "GPL": (["GNU General Public License", "GNU GPL", "GPL"], ["2.0", "3.0"]), "AGPL": (["GNU Affero General Public License", "GNU AGPL", "AGPL"], ["3.0"]),
    "LGPL": (["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"], ["2.0", "2.1", "3.0"]),
}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives"}
_CC |= {"BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
_LATER = ["or later", "or any later version", "or (at your option) any later version"]


def _short_notices() -> Iterator[tuple[str, str]]:
    """Notices of the common licenses by name, as templates."""
    for license_, names in NAMES.items():
        yield from ((license_, f"under the [{name}]") for name in names)
        yield license_, f"[SPDX-License-Identifier: {license_}]"
    for short, (names, versions) in VERSIONED.items():
        for version in versions:
            license_, gnu = f"{short}-{version}", "GPL" in short
            numbers = {version, version.removesuffix(".0")}
            yield from ((license_, f"[SPDX-License-Identifier: {license_}{end}]") for end in (["", "-only"] if gnu else [""]))
            for name in names:
                full = [f"{name} {word}{number}" for number in numbers for word in ("version ", "v", "v. ", "")]
                full += [f"{name}{word}{number}" for number in numbers for word in ("v", "-")]
                yield from ((license_, f"under the [{x}]") for x in full)
                if gnu:
                    yield from ((f"{license_}-or-later", f"under the [{x} {later}]") for x in full for later in _LATER)
                    for number in numbers:
                        published = f"under the terms of the [{name} as published by the Free Software Foundation"
                        yield license_, f"{published}, version {number}]"
                        yield license_, f"{published}, version {number} of the License]"
                        yield f"{license_}-or-later", f"{published}, either version {number} of the License, or (at your option) any later version]"
            if gnu:
                yield from ((f"{license_}-or-later", f"[SPDX-License-Identifier: {license_}{end}]") for end in ("-or-later", "+"))
    for short, name in _CC.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            names = [f"CC {short} {version}", f"CC-{short} {version}", f"CC-{short}-{version}", f"Creative Commons {name} {version}"]
            yield from ((f"CC-{short}-{version}", f"under [{x}]") for x in names)
            yield f"CC-{short}-{version}", f"[SPDX-License-Identifier: CC-{short}-{version}]"


def _full_texts() -> Iterator[tuple[str, str, str]]:
    """Licenses with their whole texts, and words that the text must hold."""
    read = lambda name: pkgutil.get_data(__package__, f"license_texts/{name}.txt").decode()
    for name in ("Apache-2.0", "GPL-2.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0", "CC0-1.0", "OFL-1.1", "Unlicense"):
        yield name, read(name), ""
    # Texts of one family differ in a few sections only.
    yield "GPL-3.0", read("GPL-3.0"), "Use with the GNU Affero General Public License"
    yield "AGPL-3.0", read("GPL-3.0"), "Remote Network Interaction"
    for short, name in _CC.items():
        yield f"CC-{short}-4.0", read("CC-BY-SA-4.0"), f"Creative Commons {name} 4.0 International Public License"



def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by first, whose seconds rise."""
    ends: list[int] = []
    tops: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, second) in enumerate(pairs):
        pile = bisect_left(ends, second)
        before[i] = tops[pile - 1] if pile else -1
        ends[pile : pile + 1], tops[pile : pile + 1] = [second], [i]
    run, i = [], tops[-1] if tops else -1
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Positions (in text, in template) of the words that line up, in order."""
    found: list[tuple[int, int]] = []
    open_gaps = [(0, len(text), 0, len(template))]
    while open_gaps:
        a, b, c, d = open_gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        once_text, once_template = Counter(text[a:b]), Counter(template[c:d])
        at = {word: i for i, word in enumerate(template[c:d], c) if once_template[word] == 1}
        anchors = _rising([(i, at[word]) for i, word in enumerate(text[a:b], a) if once_text[word] == 1 and word in at])
        if anchors:
            found += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            open_gaps += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:], strict=False)]
    return sorted(found)


@dataclass
class _Text:
    """A longer template; a document with it has at least one of the ``rare`` words."""

    license: str
    words: list[str]
    required: list[str]

    def __post_init__(self) -> None:
        self.kinds = Counter(self.words)
        self.needed = COVERAGE * len(self.words)
        self.rare = set(sorted(self.kinds, key=len)[-(len(self.words) - int(self.needed) + 1) :])

    def shared(self, counts: Counter) -> int:
        return sum(min(n, counts[word]) for word, n in self.kinds.items())


_TEXTS = [_Text(name, _words(template), []) for name, template in TEMPLATES if "[" not in template]
_TEXTS += [_Text(name, _words(template), _words(required)) for name, template, required in _full_texts()]
#: By the first word of their names: the license, and the words before, in and after the brackets.
_NOTICES: dict[str, list[tuple[str, list[str], list[str], list[str]]]] = {}
for _name, _template in [*TEMPLATES, *_short_notices()]:
    if "[" in _template:
        _before, _own, _after = map(_words, re.split(r"[\[\]]", _template))
        _NOTICES.setdefault(_own[0], []).append((_name, _before, _own, _after))


def _notices(words: list[str]) -> Iterator[dict]:
    """Short notices, found at the words that name their license."""
    for i, word in enumerate(words):
        for name, before, own, after in _NOTICES.get(word, ()):
            end = i + len(own)
            if words[i:end] != own:
                continue
            begin = max(0, i - len(before) - _SLACK)
            ahead = [begin + at for at, _ in align(words[begin:i], before)]
            behind = [end + at for at, _ in align(words[end : end + len(after) + _SLACK], after)]
            matched, length = len(ahead) + len(own) + len(behind), len(before) + len(own) + len(after)
            if matched >= COVERAGE * length:
                yield {"license": name, "coverage": matched / length, "fit": 2 * matched - length, "first_word": min(ahead, default=i), "last_word": max(behind, default=end - 1)}


def _identifiers() -> Iterator[str]:
    """The SPDX identifiers of the licenses known by name."""
    yield from NAMES
    for short, (_, versions) in VERSIONED.items():
        for version in versions:
            yield from (f"{short}-{version}{end}" for end in (["", "-only", "-or-later"] if "GPL" in short else [""]))
    yield from (f"CC-{short}-{version}" for short in _CC for version in ("2.0", "2.5", "3.0", "4.0"))


_IDENTIFIERS = {name.lower(): name.removesuffix("-only") for name in _identifiers()}
#: Words ahead of an expression, and words between its identifiers.
_LEADS = [["spdx-license-identifier"], ["license"], ["licensed", "under"], ["licensed", "under", "the"]]
_JOINTS = {"or", "and"}


def _expressions(words: list[str]) -> Iterator[dict]:
    """Licenses named by identifiers, one or several."""
    for i, word in enumerate(words):
        if word not in _IDENTIFIERS or i and words[i - 1] in _JOINTS and i > 1 and words[i - 2] in _IDENTIFIERS:
            continue
        lead = max((len(x) for x in _LEADS if words[max(0, i - len(x)) : i] == x), default=0)
        first = i - lead
        while lead and i < len(words) and words[i] in _IDENTIFIERS:
            yield {"license": _IDENTIFIERS[words[i]], "coverage": 1.0, "fit": i + 1 - first, "first_word": first, "last_word": i}
            if words[i + 1 : i + 2] == ["with"]:
                i += 2  # an exception to the license
            first = i = i + 2 if words[i + 1 : i + 2] and words[i + 1] in _JOINTS else len(words)


def _holds(words: list[str], part: list[str]) -> bool:
    return not part or any(word == part[0] and words[i : i + len(part)] == part for i, word in enumerate(words))


def _texts(words: list[str]) -> Iterator[dict]:
    """Longer texts: stretches around a template's rare words that hold enough of its words are aligned."""
    counts = Counter(words)
    for text in _TEXTS:
        if len(words) < text.needed or text.shared(counts) < text.needed:
            continue
        length, places, done = len(text.words), [i for i, word in enumerate(words) if word in text.rare], -1
        reach, at = length + length // 4, places[0] if places else len(words)
        while True:
            begin = max(done + 1, at - reach)
            stretch = words[begin : at + reach]
            pairs = align(stretch, text.words) if text.shared(Counter(stretch)) >= text.needed else []
            if len(pairs) >= text.needed and pairs[-1][0] - pairs[0][0] < reach:
                first, done = begin + pairs[0][0], begin + pairs[-1][0]
                if _holds(words[max(0, first - len(text.required)) : done + 1], text.required):
                    yield {"license": text.license, "coverage": len(pairs) / length, "fit": 2 * len(pairs) - length, "first_word": first, "last_word": done}
                step = done + 1
            else:
                step = at + 1 + length // 8  # a text around a word passed over lies in this stretch or the next
            following = bisect_right(places, max(at, done))
            if following == len(places):
                break
            at = max(places[following], step)


def find_licenses(text: str | None) -> list[dict]:
    """Licenses that a text states: ``license``, ``coverage``, ``first_word``, ``last_word``.

    Of overlapping notices and texts the one that fits best counts: most words
    line up and fewest are missing.  Each license is given once, where it fits best.
    """
    words = _words(text or "")
    kept: list[dict] = []
    for found in sorted([*_notices(words), *_expressions(words), *_texts(words)], key=lambda x: (-x["fit"], -x["coverage"], x["license"], x["first_word"])):
        if not any(found["first_word"] <= other["last_word"] and other["first_word"] <= found["last_word"] for other in kept):
            kept.append(found)
    top: dict[str, dict] = {}
    for found in kept:
        top.setdefault(found["license"], {k: v for k, v in found.items() if k != "fit"})
    return sorted(top.values(), key=lambda x: x["first_word"])


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` and the array ``licenses`` (empty if none, or if the text is null)."""
    item = "struct<license: string, coverage: double, first_word: int, last_word: int>"

    @F.arrow_udf(f"array<{item}>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())]))
        for batch in batches:
            yield pa.array([find_licenses(value.as_py()) for value in batch], kind)

    return docs.select(key, run(F.col(text).cast("string")).alias("licenses"))
