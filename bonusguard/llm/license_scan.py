"""Find license notices inside documents.

A document's words are cut into overlapping windows of a few word triples. Each window gets
a MinHash signature whose bands retrieve the license templates that contain a similar
window. A retrieved template counts only if enough of its word triples really occur around
that place. Everything runs as built-in DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusguard.llm.expressions import bind
from bonusguard.session import store

# Notices as their licenses ask to state them, or their opening sentence.
LICENSES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("LGPL", "under the terms of the GNU Lesser General Public License"),
    ("AGPL", "under the terms of the GNU Affero General Public License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("All-rights-reserved", "All rights reserved"),
]

# Word triples in a window, and from one window to the next. A run of up to three triples
# always lies whole in some window. Notices below SHORT triples have windows of one triple.
WINDOW, STEP, SHORT = 4, 2, 3


def band_count(similarity: float, probability: float) -> int:
    """One-row bands needed to retrieve a pair of this similarity with this probability."""
    return math.ceil(math.log(1 - probability) / math.log(1 - similarity))


def triples(text: Column) -> Column:
    """Hashes of each three words in a row; words are runs of a-z and 0-9, case ignored."""
    tokens = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+"), "")
    return bind(
        tokens,
        lambda t: F.when(
            F.size(t) > 2,
            F.transform(F.slice(t, 1, F.size(t) - 2), lambda w, i: F.xxhash64(w, F.get(t, i + 1), F.get(t, i + 2))),
        ).otherwise(F.array().cast("array<bigint>")),
    )


def banded_windows(hashed: DataFrame, bands: int, step: int) -> DataFrame:
    """One row per window and band of `hashed(id, h)`: id, at (the window's place), band.

    Flipping fixed bits of all hashes reorders them, so the smallest flipped hash of a
    window is one MinHash. Windows become rows before they are hashed, which leaves that
    work to generated code.
    """

    def cut(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - 1, F.lit(step))
        return F.when(F.size(h) > 0, F.transform(starts, lambda start: F.slice(h, start + 1, WINDOW)))

    windows = hashed.select("id", F.posexplode(bind(F.col("h"), cut)).alias("n", "w"))
    parts = windows.select("id", (F.col("n") * step).alias("at"), *[F.coalesce(F.get("w", F.lit(i)), F.get("w", F.lit(0))).alias(f"w{i}") for i in range(WINDOW)])
    lowest = [F.least(*[F.col(f"w{i}").bitwiseXOR(F.xxhash64(F.lit(j))) for i in range(WINDOW)]) for j in range(bands)]
    return parts.select("id", "at", F.explode(F.array(*lowest)).alias("band"))


def license_scan(
    docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", containment: float = 0.8, probability: float = 0.999
) -> DataFrame:
    """Licenses whose notice a document contains.

    `templates` has license and notice, a configured list of three words or more each. A
    template is found if at least `containment` of its word triples occur within its own
    length of a retrieved window. Returns the id, license and containment, one row for each
    license found in a document. NULL and empty texts have none, nor have templates of fewer
    words. Ids must be unique; other columns are ignored.
    """
    # A notice of three triples fills three quarters of a window, a longer one some window.
    bands = band_count((WINDOW - 1) / WINDOW, probability)
    known = store(
        templates.select("license", F.array_distinct(triples(F.col("notice"))).alias("wanted"), triples(F.col("notice")).alias("h"))
        .filter(F.size("wanted") > 0),
        "license-templates",
    )
    template = F.xxhash64("license", "wanted")
    is_short = F.size("wanted") < SHORT
    keys = banded_windows(known.filter(~is_short).select(template.alias("id"), "h"), bands, 1).select(F.col("id").alias("template"), "band")
    # A window of one triple is its own MinHash, so its only band is the triple.
    short = known.filter(is_short).select(template.alias("template"), F.explode("wanted").alias("band"))
    short_bands = [r.band for r in short.select("band").distinct().collect()]
    source = docs.select(F.col(id_col).alias("id"), "text")
    hashed = source.select("id", triples(F.col("text")).alias("h"))
    # The templates are a configured list, so their bands are few.
    met = banded_windows(hashed, bands, STEP).join(F.broadcast(keys.distinct()), "band")
    if short_bands:
        single = F.filter(F.transform("h", lambda h, i: F.struct(i.alias("at"), h.alias("band"))), lambda w: w["band"].isin(short_bands))
        single = hashed.select("id", F.explode(single).alias("w")).select("id", "w.at", "w.band")
        met = met.unionByName(single.join(F.broadcast(short), "band"))
    met = store(met.select("id", "at", "template").distinct(), "license-windows")
    places = met.groupBy("id").agg(F.collect_set(F.struct("template", "at")).alias("places"))
    hashed = source.join(places, "id").select("id", triples(F.col("text")).alias("h"), "places")
    near = hashed.select("id", "h", F.explode("places").alias("p"))
    wanted = known.select("license", "wanted", template.alias("template"))
    found = near.join(F.broadcast(wanted), near["p.template"] == wanted["template"]).select(
        "id",
        "license",
        (
            F.size(
                F.array_intersect(
                    "wanted",
                    F.slice("h", F.greatest(F.lit(1), F.col("p.at") + 1 - F.size("wanted")), 2 * F.size("wanted") + WINDOW),
                )
            )
            / F.size("wanted")
        ).alias("containment"),
    )
    return (
        found.filter(F.col("containment") >= containment)
        .groupBy(F.col("id").alias(id_col), "license")
        .agg(F.max("containment").alias("containment"))
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in all documents."""
    templates = spark.createDataFrame(LICENSES, "license string, notice string")
    return license_scan(spark.read.parquet(f"{sf_dir}/documents.parquet"), templates)
