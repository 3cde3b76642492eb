"""Licences stated by whole texts, headers, headings and identifiers."""

import re

import pytest

from lakeloom.llm import license_scan
from lakeloom.llm.license_scan import scan_licenses

TEXTS = {file.stem: file.read_text(encoding="utf-8") for file in license_scan._TEXTS.glob("*.txt")}
APACHE = """# Copyright 2020 Somebody
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
import os
"""
GPL = """/* sort.c -- sorts
   Copyright (C) 2011 Somebody

   This program is free software: you can redistribute it and/or modify
   it under the terms of the GNU General Public License as published by
   the Free Software Foundation, either version 3 of the License, or
   (at your option) any later version.  */
int main() {}
"""


def licences(spark, files):
    found = scan_licenses(spark.createDataFrame(list(files.items()), "path string, text string"))
    return {r["path"]: (r["license"], r["found_in"]) for r in found.collect()}


def test_whole_licence_files_give_their_licence_to_the_files_below(spark):
    files = {"LICENSE": "Released under the MIT License."}
    for name, text in TEXTS.items():
        files |= {f"{name}/LICENSE": re.sub("<copyright holders>", "Somebody", text), f"{name}/src/a.c": "int a;"}
    found = licences(spark, files)
    for name in TEXTS:
        assert found[f"{name}/LICENSE"] == (name, "file")
        assert found[f"{name}/src/a.c"] == (name, "directory")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_headers_headings_and_identifiers(spark, end):
    mit = "".join(f"// {line}\n" for line in TEXTS["MIT"].splitlines()[2:])
    stated = {
        "apache.py": (APACHE, "Apache-2.0"),
        "gpl.c": (GPL, "GPL-3.0"),
        "mit.js": (f"{mit}let a = 1\n", "MIT"),
        "wrapped.py": ("# Sorts.\n# This work is licensed under the\n# Apache License, Version 2.0.\nimport os\n", "Apache-2.0"),
        "spdx.rs": ("// SPDX-License-Identifier: MIT\nfn main() {}\n", "MIT"),
        "either.rs": ("// SPDX-License-Identifier: (Apache-2.0 WITH LLVM-exception)\nfn main() {}\n", "Apache-2.0"),
        "a/LICENSE": ("MIT License", "MIT"),
        "b/LICENSE": ("Apache License", "Apache-2.0"),
        "c/COPYING": ("GNU GENERAL PUBLIC LICENSE", "GPL-1.0-or-later"),
        "d/COPYING": ("GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991", "GPL-2.0"),
        "e/LICENSE": ("Mozilla Public License Version 2.0", "MPL-2.0"),
        "none.rs": ("// SPDX-License-Identifier: LicenseRef-Own\n// see the license for details\n", None),
    }
    found = licences(spark, {path: text.replace("\n", end) for path, (text, _) in stated.items()})
    assert {path: name for path, (name, _) in found.items()} == {path: name for path, (_, name) in stated.items()}
