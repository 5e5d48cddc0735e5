"""Known license notices in texts, also slightly changed ones.

Texts and notices are sets of shingles of ``SHINGLE_WORDS`` words.  A MinHash band picks one shingle of a notice, the one
with the smallest value of the band's hash function.  A text window collides with the notice in that band only if
it holds this very shingle, so looking up the picked shingles retrieves every window that
comparing signatures would.  With ``BANDS`` bands a window that holds 80% of a notice is missed with a chance
of 0.2 to the power of the number of distinct picks, below one in a hundred thousand million for a long notice.

Windows overlap by half and are twice as long as the notice, so each copy lies within one.  For the retrieved
ones the share of the notice's shingles that they hold is then counted exactly.  All of it is one pass over the texts;
only shingles that some notice has leave it.  A notice of fewer words than a shingle is one shingle as a whole.

Versions of a license share most of their words.  Where several templates match the same words, the one with the most shingles
held counts.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmeans.llm.frames import column

SHINGLE_WORDS = 5
BANDS = 16
CONTAINMENT = 0.8

CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
GNU = {"GPL": ("General", ("2", "3")), "LGPL": ("Lesser General", ("2.1", "3")), "AGPL": ("Affero General", ("3",))}

# Short notices as they are commonly put into files, by the license's SPDX name.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "CC0-1.0": ["Licensed under CC0 1.0.", "Released under CC0 1.0 Universal."],
    "ISC": ["Licensed under the ISC License.", "Released under the ISC License."],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["Released under the Unlicense.", "This is free and unencumbered software released into the public domain."],
} | {
    f"CC-{short}-{version}": [f"Licensed under CC {short} {version}.", f"This work is licensed under a Creative Commons {name} {version} {scope} License."]
    for short, name in CREATIVE_COMMONS.items() for version, scope in (("3.0", "Unported"), ("4.0", "International"))
} | {
    f"{short}-{version if '.' in version else version + '.0'}": [
        f"This work is licensed under the GNU {name} Public License, version {version}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"Public License as published by the Free Software Foundation, either version {version} of the License, or (at your "
        "option) any later version.",
    ]
    for short, (name, versions) in GNU.items() for version in versions
}


def templates() -> dict[str, list[str]]:
    """The short notices and the full texts in ``license_texts``."""
    known = {name: list(texts) for name, texts in NOTICES.items()}
    for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        known.setdefault(file.stem, []).append(file.read_text(encoding="utf-8"))
    return known


def _words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def with_shingles(texts: DataFrame, text: str, widths: Column) -> DataFrame:
    """A row for each shingle of each text: its place ``at`` and its ``shingle`` hash; ``widths`` are the shingles' words."""
    worded = texts.withColumn("words", _words(F.col(text))).drop(text).where(F.col("words")[0] != "")
    placed = worded.withColumn("width", F.explode(widths)).where(F.size("words") >= F.col("width"))
    placed = placed.withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width"))))
    word = lambda i: F.when(F.col("width") > i, F.get("words", F.col("at") + i))  # a hash passes over missing words
    return placed.withColumn("shingle", F.xxhash64("width", *[word(i) for i in range(SHINGLE_WORDS)])).drop("words", "width")


def notice_shingles(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    """Each notice's shingles, how many it has, and whether a band picks them."""
    rows = [(name, i, text) for name, texts in notices.items() for i, text in enumerate(texts)]
    table = with_shingles(spark.createDataFrame(rows, "license string, notice int, text string"), "text", F.array(F.least(F.size("words"), F.lit(SHINGLE_WORDS))))
    distinct = table.select("license", "notice", "shingle").distinct()
    picks = [F.min_by("shingle", F.xxhash64("shingle", F.lit(band))) for band in range(BANDS)]
    picked = distinct.groupBy("license", "notice").agg(F.array(*picks).alias("picks"), F.count(F.lit(1)).alias("size"))
    return distinct.join(picked, ["license", "notice"]).withColumn("picked", F.array_contains("picks", F.col("shingle"))).drop("picks")


def find_licenses(docs: DataFrame, *, key: str = "doc_id", text: str = "text", notices: dict[str, list[str]] | None = None) -> DataFrame:
    """``(key, license, containment, first_word)``: the best match of each license in each document.

    ``containment`` is the share of the notice's shingles found close together, at least ``CONTAINMENT``;
    ``first_word`` is where the window's first one lies.  Missing texts match nothing; rows that
    repeat a key give one result together.
    """
    notices = notices or templates()
    known = notice_shingles(docs.sparkSession, notices)
    short = {len(re.findall(r"[^\W_]+", text)) for texts in notices.values() for text in texts}
    widths = F.array(*[F.lit(n) for n in sorted({min(n, SHINGLE_WORDS) for n in short if n})])
    texts = docs.select(column(key).alias("id"), F.xxhash64(column(text)).alias("mark"), column(text).alias("text"))
    hits = with_shingles(texts, "text", widths).join(F.broadcast(known), "shingle")  # as large as the notices
    step = F.expr("at div size")
    found = (
        hits.withColumn("window", F.explode(F.array(step, step + 1)))
        .groupBy("id", "mark", "license", "notice", "size", "window")
        .agg(F.size(F.collect_set("shingle")).alias("held"), F.max("picked").alias("retrieved"), F.min("at").alias("first_word"),
             F.collect_set("at").alias("places"))
        .where("retrieved").withColumn("containment", F.col("held") / F.col("size"))
        .where(F.col("containment") >= CONTAINMENT)
    )
    here = found.withColumn("at", F.explode("places")).withColumn("fit", F.struct("held", "containment"))
    found = here.withColumn("best_fit", F.max("fit").over(Window.partitionBy("id", "mark", "at"))).where("fit = best_fit")
    best = found.groupBy("id", "license").agg(F.max(F.struct("containment", (-F.col("first_word")).alias("before"))).alias("best"))
    return best.select(F.col("id").alias(key), "license", "best.containment", (-F.col("best.before")).alias("first_word"))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
