"""Finding licence notices in texts: MinHash bands over small overlapping windows, then exact containment.

A window holds four neighbouring five-word shingles and every second shingle
begins one, so each shingle lies in two windows. A window's key in a band is
its least shingle hash under that band's mask. Even a notice of a single
shingle makes a quarter of a window, so at 16 bands it is missed with a chance
of about 0.75 ** 32, one in ten thousand, and longer notices less often.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairpath.llm.shingles import shingle_hashes, words

WINDOW = 4
STEP = 2
BANDS = 16
CONTAINED = 0.8

# Licence names and the wording that announces them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License "
                   "is distributed on an \"AS IS\" BASIS"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("MIT", "Released under the MIT License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def _shingled(texts: DataFrame, *columns: str) -> DataFrame:
    plain = F.translate(F.lower("text"), ".,;:!?()[]\"'", "")
    return texts.select(*columns, shingle_hashes(words(plain)).alias("shingles"))


# Signed 64-bit numbers: half of them flip the sign, so hashes of both signs can be the least.
MASKS = [((band + 1) * 0x9E3779B97F4A7C15 + (1 << 63)) % (1 << 64) - (1 << 63) for band in range(BANDS)]


def _notice_key(mask: int) -> Column:
    return F.array_min(F.transform("notice", lambda h: h.bitwiseXOR(F.lit(mask))))


def scan_licenses(documents: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row ``(doc_id, license, containment, n_places)`` per document and licence it announces.

    ``containment`` is the largest share of a notice's five-word shingles found
    together in the text, at least ``CONTAINED``; case and punctuation don't
    matter. Notices are a short fixed list and need five words or more. Texts
    that are NULL or shorter have no notice, rows that repeat a ``doc_id``
    count together, and extra columns are ignored.
    """
    spark = documents.sparkSession
    known = _shingled(spark.createDataFrame(list(notices), "license string, text string"), "license").where(
        F.size("shingles") > 0).withColumnRenamed("shingles", "notice")
    keys = F.array(*[_notice_key(mask) for mask in MASKS])
    # A key names its band too: the masks differ, so keys of two bands agree only by chance, which the check tells.
    known = known.select("license", "notice", F.explode(keys).alias("key")).distinct()
    # The outer form keeps Spark from shingling every text twice to look for empty ones.
    # A plain sequence lets it pass windows on without copying a text's shingles for each.
    starts = F.sequence(F.lit(0), F.size("shingles"), F.lit(STEP))
    windows = _shingled(documents, "doc_id").select("doc_id", "shingles", F.explode_outer(starts).alias("at"))
    # One row per window and band keeps the compiled code small enough for the JVM to optimise.
    # A NULL beyond the last shingle is passed over by least().
    inside = [f"shingle_{k}" for k in range(WINDOW)]
    windows = windows.select("*", *[F.get("shingles", F.col("at") + k).alias(name) for k, name in enumerate(inside)])
    bands = windows.select("*", F.explode(F.array(*map(F.lit, MASKS))).alias("mask"))
    near = bands.select("doc_id", "shingles", "at", F.least(*[F.col(h).bitwiseXOR(F.col("mask")) for h in inside]).alias(
        "key")).join(F.broadcast(known), "key")
    reach = F.size("notice")
    start = F.greatest(F.col("at") - reach, F.lit(0))
    region = F.slice("shingles", start + 1, F.col("at") - start + WINDOW + reach)
    share = F.size(F.array_intersect("notice", region)) / F.size(F.array_distinct("notice"))
    return near.select("doc_id", "license", "at", share.alias("containment")).where(
        F.col("containment") >= CONTAINED).groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"), F.countDistinct("at").alias("n_places"))
