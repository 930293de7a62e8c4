"""Licences of files, from their notices or from the nearest folder above.

The notice of a file is compared with known ones by the cosine of their TF-IDF
vectors: its notice lines alone, these with the lines around them, and for
licence files the whole text.  Known are one-line notices, the usual headers of
source files and full licence texts.  A file without a notice of its own takes the licence that
a licence file states for the nearest folder around it.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Iterable
from importlib.resources import files as packaged

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boroughlens.llm.storage import land, listed

#: Lines that can be part of a licence notice.
NOTICE = r"(?i)licen[cs]e|copyright|permission is|public domain|all rights reserved"
#: Such a line with up to two lines before and after it, over which headers are wrapped.
AROUND = rf"(?md)(?:^.*\n){{0,2}}^.*(?:{NOTICE}).*(?:\n.*){{0,2}}"
#: Names of files that state the licence of their folder.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public License
as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License for more details.
You should have received a copy of the GNU {0} Public License along with this program. If not, see <https://www.gnu.org/licenses/>."""
#: Headers of source files by SPDX identifier.
HEADERS = (
    ("Apache-2.0", """Copyright Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("GPL-2.0", GNU_HEADER.format("General", "2")),
    ("GPL-3.0", GNU_HEADER.format("General", "3")),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General", "3")),
)
#: Full texts by SPDX identifier.
TEXTS = tuple(sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in packaged("boroughlens.llm").joinpath("licence_texts").iterdir()))
#: Known notices by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "The MIT License (MIT) Copyright (c)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "BSD 3-Clause License Copyright (c) All rights reserved"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0 Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Released into the public domain under CC0 1.0"),
    ("Proprietary", "Copyright (c) All rights reserved"),
    *HEADERS,
    *TEXTS,
)


def _name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def _terms(rows: DataFrame) -> DataFrame:
    """How often each term stands in each row's `notice`: rows (key, term, count), counted inside the row, without a shuffle."""
    found = F.regexp_extract_all(F.lower("notice"), F.lit(r"([\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*)"), F.lit(1))
    ordered = rows.select("key", F.array_sort(found).alias("terms")).where(F.size("terms") > 0)
    last = F.filter(F.sequence(F.lit(0), F.size("terms") - 1), lambda i: ~F.get("terms", i).eqNullSafe(F.get("terms", i + 1)))
    ends = ordered.select("key", "terms", last.alias("ends"))
    counts = F.transform("ends", lambda end, n: F.struct(F.get("terms", end).alias("term"), (end - F.coalesce(F.get("ends", n - 1), F.lit(-1))).alias("count")))
    return ends.select("key", F.inline(counts))


def own_licences(files: DataFrame, path: str = "path", text: str = "text", templates: Iterable[tuple[str, str]] = TEMPLATES, least: float = 0.5) -> DataFrame:
    """Rows (path, licence, similarity) for files with a notice that is at least `least` similar to a known one."""
    templates = list(templates)
    known = listed(files.sparkSession, ((i, licence) for i, (licence, _) in enumerate(templates)), "key", "licence")
    lines = F.filter(F.split(F.col(text), "\n"), lambda line: line.rlike(NOTICE))
    around = F.regexp_extract_all(F.col(text), F.lit(AROUND), F.lit(0))
    stated = files.where(F.col(text).rlike(NOTICE)).select(F.col(path).alias("path"), F.explode(F.array(
        F.struct(F.lit("lines").alias("part"), F.concat_ws("\n", lines).alias("notice")),
        F.struct(F.lit("around").alias("part"), F.concat_ws("\n", around).alias("notice")),
    )).alias("of")).select("path", "of.*")
    whole = files.where(_name(F.col(path)).rlike(LICENCE_FILE)).select(F.col(path).alias("path"), F.lit("whole").alias("part"), F.col(text).alias("notice"))
    notices = stated.union(whole).distinct().select(F.struct("path", "part").alias("key"), "notice")
    known_terms = land(_terms(listed(files.sparkSession, ((i, notice) for i, (_, notice) in enumerate(templates)), "key", "notice")), "licence_terms")
    rarity = known_terms.groupBy("term").agg((F.log((1 + len(templates)) / (1 + F.count("*"))) + 1).alias("rarity"))
    unseen = F.log(F.lit(1.0 + len(templates))) + 1
    size = lambda count: 1 + F.log(count)
    theirs = known_terms.join(rarity, "term").select("key", "term", (size("count") * F.col("rarity")).alias("weight"))
    their_norms = theirs.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    # The templates' terms are few.  All others only add to a notice's length, so one number for each notice stands for them.
    rare = F.col("rarity").isNull()
    terms = _terms(notices).join(F.broadcast(rarity), "term", "left").select("key", F.when(~rare, F.col("term")).alias("term"), "rarity", "count", F.when(rare, F.pow(size("count") * unseen, 2)).alias("other"))
    terms = land(terms.groupBy("key", "term", "rarity").agg(F.sum("count").alias("count"), F.sum("other").alias("other")), "notice_terms")
    ours = terms.select("key", "term", (size("count") * F.col("rarity")).alias("weight"), "other")
    our_norms = ours.groupBy("key").agg(F.sqrt(F.sum(F.coalesce("other", F.col("weight") * F.col("weight")))).alias("norm"))
    alike = (
        ours.drop("other").join(theirs.select(F.col("key").alias("template"), "term", F.col("weight").alias("other")), "term")
        .groupBy("key", "template").agg(F.sum(F.col("weight") * F.col("other")).alias("dot"))
        .join(our_norms, "key")
        .join(their_norms.select(F.col("key").alias("template"), F.col("norm").alias("other")), "template")
        .join(known.select(F.col("key").alias("template"), "licence"), "template")
        .select("key", "licence", F.least(F.col("dot") / (F.col("norm") * F.col("other")), F.lit(1.0)).alias("similarity"))
    )
    best = alike.groupBy("key.path").agg(F.max(F.struct(F.round("similarity", 6).alias("similarity"), "licence")).alias("best"))
    return best.select("path", "best.licence", "best.similarity").where(F.col("similarity") >= least)


def licences(files: DataFrame, path: str = "path", text: str = "text", templates: Iterable[tuple[str, str]] = TEMPLATES, least: float = 0.5) -> DataFrame:
    """`files` as a column ``row`` with path, licence, similarity and stated_in.

    stated_in is the file's own path, or the folder whose licence file was
    inherited.  Without either, licence and stated_in are null.  Of several
    licences that fit equally, the last by name counts.  Rows with one path are
    one file: their notices count together.  A null path has no licence.
    """
    own = land(own_licences(files, path, text, templates, least), "own_licences")
    folders = (
        own.where(_name(F.col("path")).rlike(LICENCE_FILE))
        .groupBy(F.regexp_replace("path", "/?[^/]*$", "").alias("folder"))
        .agg(F.max(F.struct("similarity", "licence")).alias("given"))
    )
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inherited = (
        files.select(F.col(path).alias("path")).where("path IS NOT NULL").distinct()
        .join(own, "path", "left_anti")
        .select("path", F.explode(above).alias("folder"))
        .join(folders, "folder")
        .groupBy("path").agg(F.max(F.struct(F.length("folder").alias("depth"), "folder", "given")).alias("nearest"))
        .select("path", F.col("nearest.given.licence").alias("licence"), F.col("nearest.given.similarity").alias("similarity"), F.col("nearest.folder").alias("stated_in"))
    )
    stated = own.select("path", "licence", "similarity", F.col("path").alias("stated_in")).union(inherited)
    return files.select(F.struct("*").alias("row"), F.col(path).alias("path")).join(stated, "path", "left").select("row", "path", "licence", "similarity", "stated_in")
