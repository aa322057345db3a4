"""Finding licence notices in texts with a positional index of their rarest words.

For each known notice, the index holds its rarest words in the corpus and where
they stand in it. Each text looks up the rarest indexed words that it holds.
Where several of them lie as far from each other as in a notice, the text is a
candidate, and it gets the notice's label if it also holds the notice's key
phrases. Names, years or a changed sentence elsewhere in the notice don't
matter, as words on the same side of them still line up.

Plainly stated licence names are found beside this, word by word.

Everything runs as DataFrame functions, and texts are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.decontaminate import _once, words
from pricepanel.llm.scratch import Scratch

# A name and the label that it stands for.
NAMES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))

# Label, notice, and the phrases without which it isn't that notice. The texts are the licences' own.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction", ["permission is hereby granted free of charge"]),
    ("mit", "Released under the MIT License", ["mit license"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
     "the following conditions are met", ["redistribution and use in source and binary forms"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies", ["with or without fee is hereby granted"]),
    ("apache", "Licensed under the Apache License, Version 2.0", ["apache license version 2 0"]),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation", ["gnu general public license"]),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3", ["gnu general public license version 3"]),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
     "General Public License as published by the Free Software Foundation", ["gnu lesser general public license"]),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation", ["gnu affero general public license"]),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ["mozilla public license"]),
    ("cc-by", "Licensed under CC BY 4.0", ["cc by 4 0"]),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", ["cc by sa"]),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ["cc by nc"]),
    ("unlicense", "This is free and unencumbered software released into the public domain", ["released into the public domain"]),
)
NOTICE_SCHEMA = "label string, notice string, phrases array<string>"
NO_PLACES = "array<int>"


def _literals(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _places(tokens: Column, phrase: str) -> Column:
    """Where the words of ``phrase`` stand consecutively, from 0."""
    parts = phrase.split()
    held = reduce(lambda a, b: a & b, [F.array_contains(tokens, w) for w in dict.fromkeys(parts)], F.size(tokens) >= len(parts))
    starts = F.sequence(F.lit(0), F.size(tokens) - len(parts))
    return F.when(held, F.filter(starts, lambda i: F.slice(tokens, i + 1, len(parts)) == _literals(parts))).otherwise(F.array().cast(NO_PLACES))


def _positions(notices: DataFrame) -> DataFrame:
    """``(number, label, phrases, at, word)``: each notice's words in order."""
    numbered = notices.select(F.xxhash64("label", "notice").alias("number"), "label", F.coalesce("phrases", F.array().cast("array<string>")).alias("phrases"), words(F.col("notice")).alias("tokens"))
    return numbered.select("number", "label", "phrases", F.posexplode("tokens").alias("at", "word"))


def scan_licences(
    docs: DataFrame, notices: DataFrame | None = None, names: tuple[tuple[str, str], ...] = NAMES,
    id_col: str = "doc_id", text_col: str = "text", indexed: int = 8, looked_up: int = 32, aligned: int = 3,
) -> DataFrame:
    """``(id_col, n_words, places, named, found, score)`` for every row of ``docs``.

    ``places`` lists where one of ``names`` starts (words from 0) and ``named``
    their labels. ``found`` lists the labels of ``notices``, a table of ``label``,
    ``notice`` and ``phrases`` that is small enough for one machine. The index
    holds the rarer half of a notice's words, at most ``indexed``; a text looks
    up its ``looked_up`` rarest, and ``aligned`` of them (or all of a shorter
    notice) must lie as in the notice. ``score`` is the share of the notice's
    indexed words that do, weighted by rarity; 0.5 for a name alone, 0 for neither.

    Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z
    in lower case; null and empty texts have none. Each row is judged by itself,
    so ids may be missing or repeated. Other columns are not read. An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "licences")
    if notices is None:
        notices = spark.createDataFrame(NOTICES, NOTICE_SCHEMA)
    positions = scratch.save(_positions(notices), "notices")

    # One row per distinct word of the notices, whatever the number of documents.
    known = sorted(r["word"] for r in positions.select("word").distinct().collect())
    tokens = words(F.col(text_col))
    held = docs.select(F.explode(F.array_distinct(F.filter(tokens, lambda w: w.isin(known)))).alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
    total = docs.count()
    rarity = scratch.save(
        positions.select("word").distinct().join(held, "word", "left")
        .select("word", F.log(1 + total / (1 + F.coalesce("texts", F.lit(0)))).alias("rarity")), "rarity",
    )
    rank = F.struct((-F.col("rarity")).alias("by"), "word", "rarity", "places")
    rarest = F.slice(F.array_sort(F.collect_list(rank)), 1, F.least(F.lit(indexed), F.ceil((F.count("*") + 1) / 2).cast("int")))
    index = (
        positions.groupBy("number", "label", "phrases", "word").agg(F.collect_list("at").alias("places")).join(rarity, "word")
        .groupBy("number", "label", "phrases").agg(rarest.alias("words"))
        .withColumn("weight", F.aggregate("words", F.lit(0.0), lambda s, w: s + w["rarity"]))
        .withColumn("needed", F.least(F.size("words"), F.lit(aligned)))
    )
    index = scratch.save(index.select("number", "label", "phrases", "weight", "needed", F.explode("words").alias("w")).select("*", "w.word", "w.rarity", "w.places").drop("w"), "index")
    ranked = [r["word"] for r in index.groupBy("word").agg(F.max("rarity").alias("rarity")).orderBy(F.desc("rarity"), "word").collect()]
    least = index.agg(F.min("needed")).first()[0] or 1
    phrases = sorted({p for r in index.select("phrases").distinct().collect() for p in r["phrases"]})

    def look_up(hits: Column) -> Column:
        """The places of the rarest indexed words; null if too few words are held to make up a notice."""
        held_words = F.array_intersect(_literals(ranked), F.transform(hits, lambda x: x["word"]))
        rare = lambda words_: F.filter(hits, lambda x: F.array_contains(words_, x["word"]))
        return _once(held_words, lambda h: F.when(F.size(h) >= least, _once(F.slice(h, 1, looked_up), rare)))

    def read(t: Column) -> Column:
        indexed_words = F.filter(F.transform(t, lambda w, i: F.when(w.isin(ranked), F.struct(i.alias("at"), w.alias("word")))), lambda x: x.isNotNull())
        plain = F.concat(F.lit(" "), F.array_join(t, " "), F.lit(" "))
        phrases_held = _once(plain, lambda p: F.filter(_literals(phrases), lambda x: F.contains(p, F.concat(F.lit(" "), x, F.lit(" ")))))
        return _once(_once(indexed_words, look_up), lambda hits: F.struct(
            F.size(t).cast("long").alias("n_words"),
            *[_places(t, name).alias(f"name_{i}") for i, (name, _) in enumerate(names)],
            hits.alias("hits"), F.when(hits.isNotNull(), phrases_held).alias("phrases"),
        ))

    rows = scratch.save(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), _once(tokens, read).alias("r")).select("row", "id", "r.*"), "rows")
    shifted = (
        rows.where(F.size("phrases") > 0).select("row", F.col("phrases").alias("held"), F.explode("hits").alias("hit"))
        .select("row", "held", "hit.at", "hit.word").join(index, "word").where(F.size(F.array_except("phrases", "held")) == 0)
        .select("row", "number", "label", "weight", "needed", "rarity", "word", F.explode(F.transform("places", lambda p: F.col("at") - p)).alias("shift"))
    )
    found = (
        shifted.groupBy("row", "number", "label", "weight", "needed", "shift", "word").agg(F.max("rarity").alias("rarity"))
        .groupBy("row", "number", "label", "weight", "needed", "shift").agg(F.count("*").alias("n"), F.sum("rarity").alias("lined_up"))
        .where("n >= needed").groupBy("row").agg(F.array_sort(F.collect_set("label")).alias("found"), F.least(F.max(F.col("lined_up") / F.col("weight")), F.lit(1.0)).alias("share"))
    )
    places = F.array_sort(F.concat(*[F.col(f"name_{i}") for i in range(len(names))])) if names else F.array().cast(NO_PLACES)
    named = F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.when(F.size(f"name_{i}") > 0, F.lit(label)) for i, (_, label) in enumerate(names)]).cast("array<string>"))))
    return rows.join(found, "row", "left").select(
        F.col("id").alias(id_col), "n_words", places.alias("places"), named.alias("named"), F.coalesce("found", F.array().cast("array<string>")).alias("found"),
        F.coalesce("share", F.when(F.size(named) > 0, 0.5).otherwise(0.0)).alias("score"),
    )
