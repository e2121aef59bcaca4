"""Licence notices and their inheritance along paths."""

from __future__ import annotations

import math
import re
from collections import Counter

from tickwise.llm.licenses import _HINTS, _TELLING, common_templates, file_licenses, notices

# Made-up files.
FILES = [
    ("LICENSE", "Released under the MIT License.\nmore text"),
    ("a.py", "code"),
    ("lib/b.py", "# Licensed under the Apache License, Version 2.0.\ncode under the license"),
    ("lib/c.py", None),
    ("lib/deep/COPYING.txt", "This work is licensed under the GNU General Public License, version 3."),
    ("lib/deep/er/d.py", ""),
    ("lib/deeper/e.py", "mit license? no: " + "word " * 40),
    (None, "Released under the MIT License."),
    ("other/f.md", "Licensed under CC BY-NC 4.0.\r\n"),
]


def test_nearest_licence_file_counts(spark):
    got = {r.path: (r.license, r.basis, r.declared_in) for r in file_licenses(spark.createDataFrame(FILES, "path string, text string")).collect()}
    assert got == {
        "LICENSE": ("MIT", "notice", "LICENSE"),
        "a.py": ("MIT", "directory", "LICENSE"),
        "lib/b.py": ("Apache-2.0", "notice", "lib/b.py"),
        "lib/c.py": ("MIT", "directory", "LICENSE"),
        "lib/deep/COPYING.txt": ("GPL-3.0", "notice", "lib/deep/COPYING.txt"),
        "lib/deep/er/d.py": ("GPL-3.0", "directory", "lib/deep/COPYING.txt"),
        "lib/deeper/e.py": ("MIT", "directory", "LICENSE"),
        None: (None, None, None),
        "other/f.md": ("CC-BY-NC-4.0", "notice", "other/f.md"),
    }


def test_cosine_matches_a_plain_one_on_every_line(spark):
    """Lines made of parts of the short templates, weighed one by one; none with a hint is lost on the way."""
    known = common_templates()
    short = [re.sub("[.:;]( |$)", " ", t) for _, t, full in known if not full][::9]
    lines = sorted({" ".join(t.split()[i:j]) + extra for t in short for i in range(3) for j in (4, 6, 9, 30) for extra in ("", " and more")} - {"", " and more"})
    words = lambda s: frozenset(re.findall("[a-z0-9]+", s.lower()))
    vocabulary, files = [(words(t), full) for _, t, full in known], [words(line) for line in lines]
    held = Counter(w for f in [*files, *(v for v, _ in vocabulary)] for w in f)
    n = len(files) + len(known)
    weight = {w: round(1e6 * math.log1p(n / max(count, n / 1000, 1)) ** 2) for w, count in held.items()}
    total = lambda ws: sum(weight[w] for w in ws)
    sizes = [total(v) for v, _ in vocabulary]

    def best(line: frozenset) -> float:
        return max((total(line & v) / math.sqrt(total(line) * size) for (v, full), size in zip(vocabulary, sizes, strict=True)
                    if line & v and (full or v & _TELLING <= line)), default=0.0)

    table = spark.createDataFrame([(str(i), line) for i, line in enumerate(lines)], "path string, text string")
    got = {int(r.path): round(r.cosine, 6) for r in notices(table).collect()}
    assert got == {i: round(best(f), 6) for i, f in enumerate(files) if best(f) >= 0.7 and any(h in lines[i].lower() for h in _HINTS)}


def test_near_relatives_and_whole_texts(spark):
    """Made-up files that hold headings, tags, headers or whole licences, with other text around them."""
    full = {name: text for name, text, whole in common_templates() if whole}
    header = " * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {}General Public License as published by\n" \
             " * the Free Software Foundation; either version {} of the License, or\n * (at your option) any later version.\n"
    want = [
        ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007"), ("BSD-3-Clause", "BSD 3-Clause License"),
        ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0\nint x;"), ("MIT", "Released under the MIT License. See the manual for more."),
        ("GPL-2.0", "Licensed under the GNU General Public License, version 2."), ("GPL-2.0", "/*\n * A tool.\n *\n" + header.format("", 2) + " */\nint x;"),
        ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."), ("LGPL-2.1", "/*\n" + header.format("Lesser ", "2.1") + " */"),
        ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."), ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."), (None, "SPDX-License-Identifier: Example-1.0"),
        ("BSD-2-Clause", "/*\n" + full["BSD-2-Clause"] + "\n*/\nint x;")]
    files = [(f"{i}.c", text, name) for i, (name, text) in enumerate(want)]
    files += [(f"{name}/LICENSE", "Copyright 2020 Example Authors\n\n" + text, name) for name, text in full.items()]
    holders = "".join(f"Copyright (c) 20{i}, Holder{i} Surname{i} <mail{i}@example.org>\n" for i in range(10, 20))
    files += [(f"held/{name}/LICENSE", holders + re.sub("(?m)^(ISC License|Copyright|<copyright).*$", "", full[name]), name) for name in ("0BSD", "BSD-3-Clause", "ISC", "Zlib")]
    files.append(("by/LICENSE", re.sub("-?ShareAlike", "", full["CC-BY-SA-4.0"]), "CC-BY-4.0"))
    got = {r.path: r.license for r in notices(spark.createDataFrame([f[:2] for f in files], "path string, text string")).collect()}
    assert {path: got.get(path) for path, _, _ in files} == {path: name for path, _, name in files}


def test_unknown_licence_file_stops_inheritance(spark):
    """Made-up files; a notice of attribution and a program named license.py hold no licence."""
    files = [("LICENSE", "MIT License"), ("a/LICENSE", "You may look at this on Sundays."), ("a/b/c.py", "x"), ("d/NOTICE", "Thanks to all."), ("d/license.py", "x"), ("d/e.py", "x")]
    got = {r.path: (r.license, r.basis, r.declared_in) for r in file_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got["a/b/c.py"] == got["a/LICENSE"] == (None, "directory", "a/LICENSE")
    assert got["d/e.py"] == got["d/license.py"] == ("MIT", "directory", "LICENSE")


def test_no_rows(spark):
    assert file_licenses(spark.createDataFrame([], "path string, text string")).count() == 0
