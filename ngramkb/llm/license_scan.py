"""Find licence notices in texts.

Texts are cut into overlapping windows of words. MinHash values of a window's
word pairs retrieve templates of licence notices that share them, and the
share of a template's word pairs that the window really contains decides. The
number of values is set so that a window holding a whole template finds it
almost surely.

All of it is column expressions and joins.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ngramkb.runtime import bounded_broadcast

_GNU = (("GPL", "GNU General Public License", ("2", "3")), ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
        ("AGPL", "GNU Affero General Public License", ("3",)))
_GNU_WORDINGS = (
    "licensed under the {name}, version {version}",
    "under the terms of the {name} version {version}",
    "under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License, "
    "or (at your option) any later version",
    "under the terms of the {name} version {version} as published by the Free Software Foundation",
    "{name} v{version}",
    "{short}v{version} or later",
    "under the {short}v{version}",
)
_SPDX = ("MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0",
         "MPL-2.0", "CC0-1.0")
_CREATIVE = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
             ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
             ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))

# Standard headers, grants and usual sentences by which common licences are declared.
TEMPLATES = (
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache 2.0 License"),
    ("Apache-2.0", "Apache License 2.0"),
    ("MIT", "under the MIT License"),
    ("MIT", "MIT licensed"),
    ("MIT", "under the terms of the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD", "under the BSD License"),
    ("BSD", "2-clause BSD license"),
    ("BSD", "3-clause BSD license"),
    ("ISC", "under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "under the Mozilla Public License, version 2.0"),
    ("CC0-1.0", "under the Creative Commons CC0 1.0 Universal"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    ("reserved", "All rights reserved"),
    *((f"{short}-{version if '.' in version else version + '.0'}", wording.format(short=short, name=name, version=version))
      for short, name, versions in _GNU for version in versions for wording in _GNU_WORDINGS),
    *((f"CC-{short}-{version}", wording) for short, name in _CREATIVE for version in ("3.0", "4.0") for wording in (
        f"licensed under CC {short} {version}",
        f"under the Creative Commons {name} {version} {'International' if version == '4.0' else 'Unported'} License",
        f"under a Creative Commons {name} {version} {'International' if version == '4.0' else 'Unported'} License")),
    *(("BSD" if name.startswith("BSD") else name, f"SPDX-License-Identifier: {name}") for name in _SPDX),
)
MISSED = 1e-4


def template_words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def family(license: str) -> str:
    """Licences whose notices differ in a word or two, such as versions, have one family."""
    return re.sub("^[AL](?=GPL)", "", license).split("-")[0]


def _pairs(words: Column) -> Column:
    """Hashes of each two consecutive words."""
    following = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    zipped = F.filter(F.arrays_zip(words.alias("a"), following.alias("b")), lambda p: p["b"].isNotNull())
    return F.array_distinct(F.transform(zipped, lambda p: F.xxhash64(p["a"], p["b"])))


def _minhash(pairs: Column, n: int) -> Column:
    """``n`` MinHash values, each one a band of its own."""
    return F.array(*(F.array_min(F.transform(pairs, lambda p: F.xxhash64(p, F.lit(k)))) for k in range(n)))


def _find(docs: DataFrame, templates: list[tuple[str, list[str]]], containment: float) -> DataFrame:
    """Notices of templates of similar length."""
    longest, shortest = max(len(w) for _, w in templates), min(len(w) for _, w in templates)
    # A window of twice the longest template, moved by its length, holds each notice whole somewhere.
    width, step = 2 * longest, longest
    similarity = containment * (shortest - 1) / (width - 1)
    values = math.ceil(math.log(MISSED) / math.log(1 - similarity))

    # A text with the notice lacks at most (1 - containment) of its pairs, so it has one of any larger
    # number of them: look for a word of each before cutting windows.
    needed = set()
    for _, own in templates:
        enough = math.floor((1 - containment) * (len(own) - 1) + 1e-9) + 1
        needed |= {max(p, key=len) for p in sorted(zip(own, own[1:]), key=lambda p: -max(map(len, p)))[:enough]}
    possible = docs.where(" or ".join(f"contains(lower(text), '{w}')" for w in sorted(needed)))

    text_words = F.regexp_extract_all(F.lower("text"), F.lit("[a-z0-9\\x80-\\uFFFF]+"), F.lit(0))
    cut = possible.select("doc_id", text_words.alias("words")).where("size(words) > 1")
    # The same words rule out most windows; what is left goes on without the rest of the text.
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(step))
    telling = F.array(*map(F.lit, sorted(needed)))
    held = F.filter(F.transform(starts, lambda at: F.slice("words", at, width)), lambda w: F.arrays_overlap(w, telling))
    windows = (cut.select("doc_id", F.explode(held).alias("window")).select("doc_id", _pairs(F.col("window")).alias("pairs"))
               .where("size(pairs) > 0"))
    table = docs.sparkSession.createDataFrame([(name, family(name), own) for name, own in templates],
                                              "license string, family string, words array<string>")
    keys = (table.select("license", "family", _pairs(F.col("words")).alias("template"))
            .select("license", "family", "template", F.posexplode(_minhash(F.col("template"), values)).alias("band", "value")))
    near = bounded_broadcast(keys, len(templates) * values)
    retrieved = (windows.select("doc_id", "pairs", F.posexplode(_minhash(F.col("pairs"), values)).alias("band", "value"))
                 .join(keys if near is None else near, ["band", "value"]))
    share = F.size(F.array_intersect("template", "pairs")) / F.size("template")
    fits = (retrieved.select("doc_id", F.xxhash64("pairs").alias("window"), "family", "license", share.alias("containment"))
            .where(F.col("containment") >= containment)
            .groupBy("doc_id", "window", "family", "license").agg(F.max("containment").alias("containment")))
    # Of similar licences a window declares the one that fits best, or all that it holds whole.
    rivals = (fits.groupBy("doc_id", "window", "family").agg(F.collect_list(F.struct("license", "containment")).alias("fits"))
              .withColumn("best", F.array_max("fits.containment")))
    best = F.filter("fits", lambda f: f["containment"] == F.col("best"))
    return (rivals.withColumn("fits", best).where("best = 1 or size(fits) = 1")
            .select("doc_id", F.inline("fits")))


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  containment: float = 0.8) -> DataFrame:
    """``(doc_id, license, containment)``: a row for each licence that a document declares.

    A licence counts if some window of the text holds at least ``containment``
    of a template's pairs of consecutive words; the best window is reported.
    Between versions and variants of a licence the best template decides.
    Templates have two words or more and are compared in groups of similar
    length. Case and punctuation make no difference. Documents without a
    notice, null and empty texts give no rows; rows that repeat an id count as
    one document.
    """
    groups: dict[int, list[tuple[str, list[str]]]] = {}
    for name, text in templates:
        own = template_words(text)
        groups.setdefault(len(own).bit_length(), []).append((name, own))
    found = reduce(DataFrame.union, (_find(docs, group, containment) for group in groups.values()))
    return found.groupBy("doc_id", "license").agg(F.max("containment").alias("containment"))
