"""Find the licence of every file: from its own text, else from the nearest licence file above it.

Whole licence files, comment blocks, paragraphs, lines and sentences are
compared with the full texts, standard headers and names of common licences by
the TF-IDF cosine of their words. Words weigh by the number of files that hold
them. Near relatives differ in few words, so a passage must also hold the
version numbers and name words of the notice that it is taken for.
A licence file (``LICENSE``, ``COPYING.txt``, ``LICENSE-MIT``, ...) speaks for its
directory and for everything below that has no closer one.
"""

from __future__ import annotations

from functools import reduce
from importlib import resources
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.session import materialize

# Names by which notices call each licence.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "AGPLv3", "AGPL v3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "BSD-style license"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License v2.0"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2", "GNU Library General Public License v2.0"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1", "LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "LGPLv3", "LGPL v3"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License v1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "Unlicense": ["The Unlicense"],
    "Zlib": ["zlib License"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License"],
} | {f"GPL-{v}.0": [f"GNU General Public License, version {v}", f"GNU General Public License v{v}.0", f"GPLv{v}", f"GPL v{v}"] for v in (1, 2, 3)} | {
    f"CC-BY{short}-{v}": [f"CC BY{short} {v}", f"Creative Commons Attribution{name} {v} {scope} License", f"Attribution{name} {v} {scope}"]
    for (short, name), (v, scope) in product(
        {"": "", "-SA": "-ShareAlike", "-ND": "-NoDerivatives", "-NC": "-NonCommercial", "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives"}.items(),
        {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items())}
_GNU = ("This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public License "
        "as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version.")
# Standard headers, and the titles and passages by which a full text is known inside other text.
HEADERS = {
    "AGPL-3.0": [_GNU.format("program", "Affero ", 3), "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "Apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.",
                     "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."],
    "GPL-1.0": [_GNU.format("program", "", 1)],
    "GPL-2.0": [_GNU.format("program", "", 2), "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0": [_GNU.format("program", "", 3), "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-2.0": [_GNU.format("library", "Library ", 2), _GNU.format("program", "Library ", 2)],
    "LGPL-2.1": [_GNU.format("library", "Lesser ", "2.1"), _GNU.format("program", "Lesser ", "2.1"), "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3.0": [_GNU.format("library", "Lesser ", 3), _GNU.format("program", "Lesser ", 3), "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "MIT": ['Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
            "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
_FRAMES = ("{}", "Licensed under {}.", "Released under the {}.", "This work is licensed under the {}.", "This work is licensed under a {}.")
# Words that tell relatives apart: a notice that has one is only found where the passage has it too.
_TELLING = set("""affero agpl agplv3 apache boost bsd by cc cc0 eclipse font free gpl gplv1 gplv2 gplv3 isc lesser lgpl lgplv2 lgplv3 library mit mozilla mpl nc nd new
    noderivatives noncommercial ofl sa sharealike simplified unlicense v1 v2 v3 zlib agpl epl bsl gfdl attribution documentation 0 1 2 3 4 5""".split())
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice|unlicense)([-._][^/]*)?$"
# Licence files that hold a licence even if it is an unknown one: no notices of attribution, no program code.
_HOLDS_LICENSE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)(?![^/]*\.(py|js|ts|java|c|cc|cpp|h|go|rs|rb|php|cs|json|ya?ml)$)([-._][^/]*)?$"
# One of these stands in every notice and licence; without them "mit" or "2.0 Generic" alone would count.
_HINTS = ("licen", "released under", "distributed under", "gpl", "gnu ", "general public", "mozilla public", "eclipse public", "free software", "creative commons",
          "cc by", "cc-by", "cc0", "attribution", "hereby granted", "permission", "redistribution", "public domain", "source code", "apache 2", "apache-2", "-clause")
_SEPARATORS = "[^a-z0-9]+"
_COMMENT = r"[ \t]*(?:#|//|/?\*|--|;|%)"
RAREST = 1000


def common_templates() -> list[tuple[str, str, bool]]:
    """Licence, text, and whether it is a full text, of everything that passages are compared with."""
    folder = resources.files("tickwise.llm") / "license_texts"
    full = [(f.name[:-4], f.read_text(), True) for f in sorted(folder.iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")]
    named = [(name, frame.format(called), False) for name, calls in NAMES.items() for called in calls for frame in _FRAMES]
    tags = [(name, f"SPDX-License-Identifier: {name}", False) for name in NAMES]
    return full + named + tags + [(name, text, False) for name, texts in HEADERS.items() for text in texts]


def _words(text: Column) -> Column:
    return F.array_distinct(F.array_remove(F.split(F.lower(text), _SEPARATORS), ""))


def _hinted(text: Column) -> Column:
    """Whether a text has one of the hints; the array keeps it from being lowered once for each."""
    return F.exists(F.array(F.lower(text)), lambda low: reduce(Column.__or__, [F.contains(low, F.lit(hint)) for hint in _HINTS]))


def _passages(path: Column, text: Column) -> Column:
    """The parts of a file that can each be a licence or a notice, larger ones first."""
    plain = F.regexp_replace(text, rf"(?m)^{_COMMENT}+", "")
    runs = F.split(F.regexp_replace(text, rf"(?m)^(?!{_COMMENT}).*$", "\u0001"), "\u0001")
    enclosed = F.regexp_extract_all(text, F.lit(r'(?s)(/\*.*?\*/|""".*?"""|<!--.*?-->)'), F.lit(1))
    paragraphs = F.split(plain, r"\n\s*\n")
    sentence = r'(?<=[.!?:;])\s+(?=[A-Z"(])'
    sentences = F.flatten(F.transform(paragraphs, lambda p: F.split(p, sentence)))
    # Names of holders are rare words, which would outweigh a short licence.
    terms = lambda part: F.regexp_replace(part, r"(?im)^.*\bcopyright\b[^\n]{0,9}(\(c\)|\u00a9|[0-9]{4}).*$", "")
    whole = F.when(path.rlike(LICENSE_FILE), F.array(text, terms(text))).otherwise(F.array().cast("array<string>"))
    return F.concat(whole, runs, enclosed, F.transform(F.concat(runs, enclosed), terms), paragraphs, F.split(plain, "\n"), sentences, F.split(plain, rf"\n|{sentence}"))


def _weighed(terms: DataFrame, weights: DataFrame, rarest: Column) -> DataFrame:
    """``key``, ``total`` weight and ``terms`` (word, weight) of each key's words."""
    return (terms.join(F.broadcast(weights), "word", "left").withColumn("weight", F.coalesce("weight", rarest))
            .groupBy("key").agg(F.sum("weight").alias("total"), F.collect_list(F.struct("word", "weight")).alias("terms")))


def notices(files: DataFrame, templates: list[tuple[str, str, bool]] | None = None, threshold: float = 0.7) -> DataFrame:
    """``path``, ``license``, ``cosine`` and ``passage`` of each file's best match; files without one have no row.

    A word's weight is the square of ``log(1 + files / files with the word)``,
    where the templates count as files too. All words in fewer than one of
    ``RAREST`` files weigh the same. Of equal matches the first counts.
    """
    spark, known = files.sparkSession, templates or common_templates()
    own = spark.createDataFrame(pa.table({"key": [str(i) for i in range(len(known))], "license": [k[0] for k in known], "text": [k[1] for k in known], "full": [k[2] for k in known]}))
    n_files = files.count() + len(known)
    least = max(1.0, n_files / RAREST)

    def weight(count: Column) -> Column:
        """In millionths, so that sums are exact."""
        return F.round(F.pow(F.log1p(F.lit(float(n_files)) / F.greatest(count, F.lit(least))), F.lit(2.0)) * 1e6).cast("long")

    counts = files.select("text").union(own.select("text")).select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").count()
    weights = materialize(counts.where(F.col("count") >= least).select("word", weight(F.col("count").cast("double")).alias("weight")), "weights")
    rarest = weight(F.lit(1.0))
    passages = materialize(
        files.where(_hinted(F.col("text"))).select("path", F.posexplode(_passages(F.col("path"), F.col("text"))).alias("at", "passage"))
        .where(_hinted(F.col("passage"))).withColumn("words", F.array_sort(_words(F.col("passage"))))
        .withColumn("key", F.sha2(F.array_join("words", " "), 256)), "passages")

    telling = F.col("word").isin(sorted(_TELLING)) & (~F.col("full") | ((F.col("license") == "CC-BY-SA-4.0") & (F.col("word") == "sharealike")))
    postings = (_weighed(own.select("key", F.explode(_words(F.col("text"))).alias("word")), weights, rarest).join(own.select("key", "license", "full"), "key")
                .select(F.col("key").alias("template"), "license", "full", F.col("total").alias("size"), F.explode("terms.word").alias("word"))
                .withColumn("telling", telling.cast("int")))
    needed = postings.groupBy("template").agg(F.sum("telling").alias("needed"))
    postings = materialize(postings.join(needed, "template").drop("full"), "templates")
    distinct = passages.groupBy("key").agg(F.first("words").alias("words")).select("key", F.explode("words").alias("word"))
    # The cosine is at most the root of the smaller weight over the larger one.
    near = (F.col("total") >= threshold**2 * F.col("size")) & (F.col("size") >= threshold**2 * F.col("total"))
    terms = _weighed(distinct, weights, rarest).select("key", "total", F.explode("terms").alias("t")).select("key", "total", "t.word", "t.weight")
    shared = (terms.join(F.broadcast(postings.withColumnRenamed("word", "known")), (F.col("word") == F.col("known")) & near)
              .groupBy("key", "template", "license", "total", "size", "needed").agg(F.sum("weight").alias("shared"), F.sum("telling").alias("told")))
    best = (shared.where("told = needed").withColumn("cosine", F.round(F.col("shared") / F.sqrt(F.col("total").cast("double") * F.col("size")), 9))
            .where(F.col("cosine") >= threshold).groupBy("key").agg(F.max(F.struct("cosine", "license")).alias("best")))
    return (passages.join(best, "key").groupBy("path").agg(F.max(F.struct("best.cosine", (-F.col("at")).alias("first"), "best.license", "passage")).alias("m"))
            .select("path", "m.license", "m.cosine", "m.passage"))


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def file_licenses(files: DataFrame, templates: list[tuple[str, str, bool]] | None = None, threshold: float = 0.7) -> DataFrame:
    """``path``, ``license``, ``basis`` and ``declared_in`` of every row of ``files`` (``path``, ``text``).

    ``basis`` is ``notice`` for a licence named in the file and ``directory``
    for an inherited one; both are NULL where neither is found. Of two licence
    files in one directory the better match counts. Below a licence file whose
    licence is unknown, ``license`` is NULL and ``declared_in`` names that file.
    Rows without a path only get an answer through their directory, which they
    lack, so theirs is NULL.
    """
    found = materialize(notices(files.where(F.col("path").isNotNull()), templates, threshold), "notices")
    unknown = files.where(F.col("path").rlike(_HOLDS_LICENSE)).select(F.lit(None).cast("double").alias("cosine"), F.lit(None).cast("string").alias("license"), "path")
    speaking = (found.where(F.col("path").rlike(LICENSE_FILE)).select("cosine", "license", "path").union(unknown).groupBy(_directory(F.col("path")).alias("above"))
                .agg(F.max(F.struct("cosine", "license", "path")).alias("m")))
    places = files.select(_directory(F.col("path")).alias("directory")).where("directory is not null").distinct()
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (places.select("directory", F.posexplode(ancestors).alias("depth", "above")).join(speaking, "above")
                 .groupBy("directory").agg(F.max(F.struct("depth", "m.license", "m.path")).alias("up")))
    own = found.select("path", F.struct("license", "path").alias("own"))
    placed = files.select("path", _directory(F.col("path")).alias("directory")).join(own, "path", "left").join(inherited, "directory", "left")
    return placed.select("path", F.coalesce("own.license", "up.license").alias("license"),
                         F.when(F.col("own").isNotNull(), "notice").when(F.col("up").isNotNull(), "directory").alias("basis"),
                         F.coalesce("own.path", "up.path").alias("declared_in"))
