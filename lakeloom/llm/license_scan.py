"""Licences of files: stated in the file itself, or inherited from the nearest licence file above it.

A licence can be stated by a whole text, by the usual header of a source file,
by a heading, a sentence or an SPDX identifier.  Whatever part of a file may do
so (the whole licence file, the header comment, each paragraph, and up to three
lines in a row) is compared with known texts by the cosine of TF-IDF vectors.
Equal parts are compared once.  Directories inherit the licence of the nearest
directory above that holds a licence file.  All of it is joins and aggregations
on columns.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.common import stored

#: What a match says: a name without its version, a short statement, or a licence text or standard header.
NAMED, STATED, WHOLE = 0, 1, 2

_TEXTS = Path(__file__).parent / "licenses"
_CC = "Creative Commons Attribution"

#: Licence identifiers and the names that headings and sentences use for them.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL v3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause License", "Original BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", f"{_CC} 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", f"{_CC}-NonCommercial 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0", f"{_CC}-NonCommercial-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", f"{_CC}-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", f"{_CC}-NoDerivatives 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", f"{_CC}-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-1.0": ["GNU General Public License, version 1"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPL v3", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPL v2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL v3", "LGPLv3"],
    "MIT": ["MIT License", "The MIT License (MIT)"],
    "MPL-1.1": ["Mozilla Public License, version 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "Unlicense": ["The Unlicense"],
}

_PHRASES = [
    "{}", "Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "Distributed under the {}.",
    "This work is licensed under the {}.", "This work is licensed under a {}.", "This file is licensed under the {}.",
    "This program is licensed under the {}.", "This library is licensed under the {}.",
    "This project is licensed under the {}.", "This software is licensed under the {}.",
]

#: Headings with their dates, and names that leave the version open.
_HEADINGS = [
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", STATED),
    ("Apache-2.0", "Apache License Version 2.0, January 2004", STATED),
    ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE Version 1, February 1989", STATED),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991", STATED),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", STATED),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991", STATED),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", STATED),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007", STATED),
    ("Apache-2.0", "Apache License", NAMED),
    ("GPL-1.0-or-later", "GNU General Public License", NAMED),
    ("LGPL-2.0-or-later", "GNU Lesser General Public License", NAMED),
]

_GNU_HEADER = (
    "This {what} is free software: you can redistribute it and/or modify it under the terms of the {name} as published "
    "by the Free Software Foundation; either version {version} of the License, or (at your option) any later version."
)
_GNU = [
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GPL-1.0", "GNU General Public License", "1"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
]
_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
_APACHE_REST = (
    'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed '
    'on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
    "the specific language governing permissions and limitations under the License."
)
_MPL_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
)

#: A part without any of these states no licence; every known text holds one.
_SPEAKS_OF_LICENCE = r"(?i)licen[cs]|copyright|spdx|\b[al]?gplv?[0-9]?\b"
_LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([^a-z]|$)"
_TERM = r"[a-z0-9]+(?:\.[0-9]+)*"
#: Lines that only name the holder; they differ from file to file.
_HOLDER = r"(?im)^[^a-z0-9\n]*(?:copyright|\(c\)|©)(?![^\n]*licen[cs])[^\n]*$"
#: Line ends around lines without letters and digits.
_GAP = r"\n[^\p{L}\p{N}]*\n"
_COMMENT = r"(?i)^\s*(#|//|/?\*|--|;|%|\.\.|rem\b|dnl\b|$)"
_BLOCK_COMMENT = r"(?s)^\s*(?:/\*(.*?)\*/|<!--(.*?)-->)"
_SPDX = "SPDX-License-Identifier: "


def known_notices() -> list[tuple[str, str, int]]:
    """Licence, text and kind of everything that states a licence."""
    found = [(name, phrase.format(called), STATED) for name, all_ in NAMES.items() for called in all_ for phrase in _PHRASES]
    found += [(name, _SPDX + name + end, STATED) for name in NAMES for end in ("", "-only", "-or-later")]
    found += _HEADINGS
    for name, called, version in _GNU:
        found += [(name, _GNU_HEADER.format(what=w, name=called, version=version), WHOLE) for w in ("program", "library")]
    found += [("Apache-2.0", text, WHOLE) for text in (_APACHE_HEADER, f"{_APACHE_HEADER} {_APACHE_REST}")]
    found.append(("MPL-2.0", _MPL_HEADER, WHOLE))
    for file in sorted(_TEXTS.glob("*.txt")):
        text = re.sub(_HOLDER, "", file.read_text(encoding="utf-8"))
        found.append((file.stem, text, WHOLE))
        if file.stem == "MIT":
            found += [("MIT", part, WHOLE) for part in text.split("\n\n") if part.startswith("Permission is hereby")]
        if file.stem == "GPL-3.0":  # the two texts differ in little but the name
            found.append(("AGPL-3.0", re.sub("(?i)GNU General", "GNU Affero General", text), WHOLE))
    return found


def _notice_vectors(notices: list[tuple[str, str, int]]) -> tuple[dict[str, float], list[tuple], float]:
    """Term weights, unit vectors of the notices, and the weight of a term that no notice has.

    A term weighs the more, the fewer licences use it.
    """
    terms = [Counter(re.findall(_TERM, text.lower())) for _, text, _ in notices]
    users = defaultdict(set)
    for (name, _, _), counts in zip(notices, terms):
        for term in counts:
            users[term].add(name)
    licences = len({name for name, _, _ in notices})
    weight = {term: 1 + math.log((1 + licences) / (1 + len(names))) for term, names in users.items()}
    rows = []
    for number, ((name, _, kind), counts) in enumerate(zip(notices, terms)):
        parts = {t: (1 + math.log(n)) * weight[t] for t, n in counts.items()}
        norm = math.sqrt(sum(part**2 for part in parts.values()))
        rows += [(name, kind, number, term, part / norm) for term, part in parts.items()]
    return weight, rows, 1 + math.log(1 + licences)


def match_notices(parts: DataFrame, min_cosine: float, notices: list[tuple[str, str, int]] | None = None) -> DataFrame:
    """The best notice for each distinct ``part``: its ``key``, ``kind``, ``license``, ``cosine``; others are left out."""
    spark = parts.sparkSession
    notices = notices or known_notices()
    weight, vectors, unseen = _notice_vectors(notices)
    weights = spark.createDataFrame(list(weight.items()), "term string, weight double")
    known = spark.createDataFrame([row[2:] for row in vectors], "notice int, term string, share double")
    names = spark.createDataFrame(
        [(number, name, kind) for number, (name, _, kind) in enumerate(notices)], "notice int, license string, kind int"
    )
    counted = (
        # dealt out by the key here, and so for all that follows
        parts.select("key", "part").dropDuplicates(["key"])
        .select("key", F.explode(F.regexp_extract_all(F.lower("part"), F.lit(_TERM), F.lit(0))).alias("term"))
        .groupBy("key", "term").agg(F.count("*").alias("n"))
        .join(F.broadcast(weights), "term", "left")  # a few thousand rows, fixed by the notices, like the two below
        .withColumn("own", (1 + F.log("n")) * F.coalesce("weight", F.lit(unseen)))
    )
    square = F.col("own") * F.col("own")
    # no cosine exceeds the share of a part's length that lies in terms of the notices
    norms = (
        counted.groupBy("key")
        .agg(F.sqrt(F.sum(square)).alias("norm"), F.sqrt(F.sum(F.when(F.col("weight").isNotNull(), square))).alias("shared"))
        .where(F.col("shared") >= (min_cosine - 1e-6) * F.col("norm"))
        .select("key", "norm")
    )
    cosine = F.round(F.sum(F.col("own") * F.col("share")) / F.first("norm"), 9)
    scored = (
        counted.select("key", "term", "own").join(norms, "key")
        .join(F.broadcast(known), "term")
        .groupBy("key", "notice").agg(cosine.alias("cosine"))
        .where(F.col("cosine") >= min_cosine)
    )
    best = F.max_by(F.struct("kind", "license", "cosine"), F.struct("cosine", "kind", "license"))
    return scored.join(F.broadcast(names), "notice").groupBy("key").agg(best.alias("best")).select("key", "best.*")


def _speaks(part: Column) -> Column:
    return part.rlike(_SPEAKS_OF_LICENCE)


def _joined(first: Column, second: Column) -> Column:
    return F.concat_ws("\n", first, second)


def _stating_parts(files: DataFrame, path_col: str, text_col: str) -> DataFrame:
    """Every part of a file that may state its licence: the path, the ``part`` and its ``key``."""
    text = F.regexp_replace(text_col, r"\r\n?", "\n")
    speaking = files.where(F.col(path_col).isNotNull() & _speaks(F.col(text_col))).select(
        F.col(path_col).alias("path"), text.alias("text"), F.split(text, "\n").alias("lines")
    )
    # two and three lines in a row, for notices that are wrapped
    pairs = F.zip_with("lines", F.slice("lines", F.lit(2), F.size("lines")), _joined)
    threes = F.zip_with("pairs", F.slice("lines", F.lit(3), F.size("lines")), _joined)
    code = F.array_position(F.transform("lines", lambda line: line.rlike(_COMMENT)), False)
    header = F.when(code > 0, F.slice("lines", F.lit(1), (code - 1).cast("int"))).otherwise(F.col("lines"))
    block = F.concat(F.regexp_extract("text", _BLOCK_COMMENT, 1), F.regexp_extract("text", _BLOCK_COMMENT, 2))
    whole = F.when(F.regexp_extract("path", r"([^/]*)$", 1).rlike(_LICENCE_FILE), F.col("text")).otherwise("")
    # each licence of an SPDX expression on its own
    spdx = F.flatten(F.transform(
        F.regexp_extract_all("text", F.lit(_SPDX.strip() + r"([^\n]*)"), F.lit(1)),
        lambda found: F.transform(F.split(found, r"\s(?:OR|AND|WITH)\s"), lambda one: F.concat(F.lit(_SPDX), one)),
    ))
    without_holders = F.transform(
        F.array(F.array_join(header, "\n"), block, whole), lambda part: F.regexp_replace(part, _HOLDER, "")
    )
    paragraphs = F.split(F.regexp_replace("text", _HOLDER, ""), _GAP)
    parts = F.concat("lines", "pairs", threes, spdx, without_holders, paragraphs)
    return (
        speaking.withColumn("pairs", pairs)
        .select("path", F.explode(F.array_distinct(F.filter(parts, _speaks))).alias("part"))
        .withColumn("key", F.md5("part"))
    )


def scan_licenses(
    files: DataFrame,
    min_cosine: float = 0.8,
    path_col: str = "path",
    text_col: str = "text",
) -> DataFrame:
    """The licence of every file.

    Returns all columns of ``files`` but the text, then ``license``,
    ``cosine`` and ``found_in``: ``file`` if a part of the file states it,
    ``directory`` if the nearest licence file above (in its own directory or
    higher) does, else NULL with a NULL licence.  Columns of these names are
    replaced; names that start with an underscore are reserved.

    A licence text or standard header counts before a short statement, and that
    before a name without a version; then the best match counts, and equal ones
    are settled by name.  The same goes for several licence files of one
    directory.  A NULL text states nothing, a NULL
    path inherits nothing.  Repeated rows stay.  An empty table gives an empty
    one.
    """
    rest = [c for c in files.columns if c not in (text_col, "license", "cosine", "found_in")]
    # stored, since the texts would be split anew for every use
    parts = stored(_stating_parts(files, path_col, text_col), "licence-parts")
    matched = parts.select("path", "key").join(match_notices(parts, min_cosine), "key")
    best = F.max_by(F.struct("kind", "license", "cosine"), F.struct("kind", "cosine", "license")).alias("_own")
    stated = matched.groupBy(F.col("path").alias(path_col)).agg(best)

    # directories as seen from the root: "a/b/c.txt" lies in "a/b", below "a" and ""
    directory = F.regexp_extract(path_col, r"^(.*)/[^/]*$", 1)
    name = F.regexp_extract(path_col, r"([^/]*)$", 1)
    holders = (
        stated.where(name.rlike(_LICENCE_FILE))
        .groupBy(directory.alias("above"))
        .agg(F.max_by("_own", F.struct("_own.kind", "_own.cosine", "_own.license")).alias("_given"))
    )
    directories = files.where(F.col(path_col).isNotNull()).select(directory.alias("_directory")).distinct()
    parts = F.split("_directory", "/")
    chain = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (
        directories.select("_directory", F.explode(F.array_distinct(chain)).alias("above"))
        .join(holders, "above")
        .groupBy("_directory")
        .agg(F.max_by("_given", F.length("above")).alias("_given"))
    )
    found = (
        files.select(*rest).withColumn("_directory", directory)
        .join(stated, path_col, "left")
        .join(inherited, "_directory", "left")
    )
    return found.select(
        *rest,
        F.coalesce("_own.license", "_given.license").alias("license"),
        F.coalesce("_own.cosine", "_given.cosine").alias("cosine"),
        F.when(F.col("_own").isNotNull(), "file").when(F.col("_given").isNotNull(), "directory").alias("found_in"),
    )
