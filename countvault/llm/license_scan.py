"""Finds license notices in documents by voting on the diagonals of shared word runs."""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from xxhash import xxh64_intdigest

from countvault.llm.decontaminate import words_of
from countvault.session import new_job_folder

# Short names of licenses. Each place counts where all words stand in a row.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]

# Usual wordings of notices, found also where some words differ.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-sa", "CC BY-SA"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
            "as published by the Free Software Foundation"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            "(the Software), to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]

FOUND_TYPE = "array<struct<template: int, label: string, first_word: long, last_word: long, score: double>>"
_ARROW_FOUND = pa.list_(pa.struct([("template", pa.int32()), ("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64())]))
_FACTOR = 0x9E3779B97F4A7C15  # odd, so that no bit of an earlier word is lost


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        code = xxh64_intdigest(word)
        if len(self) < 1_000_000:
            self[word] = code
        return code


def rolling_hashes(words: list[bytes], size: int, codes: dict[bytes, int]) -> np.ndarray:
    """A hash of every run of `size` words, from one hash a word."""
    each = np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        runs = runs * np.uint64(_FACTOR) + each[i:i + len(runs)]
    return runs.astype(np.int64)


def word_runs(docs: DataFrame, size: int, slice_rows: int = 50_000) -> DataFrame:
    """(id, mark, place, run): the hash of every run of `size` words of every text."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _WordHashes()
        for batch in batches:
            held, texts = [], []
            for i, text in enumerate(batch.column(2)):
                held.append(i)
                texts.append(rolling_hashes(words_of(text.as_py())[1], size, codes))
                if len(texts[-1]) >= slice_rows or len(texts) == 64 or i == len(batch) - 1:
                    yield from _sliced(batch, held, texts, slice_rows)
                    held, texts = [], []

    key = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "mark", "text").mapInArrow(runs, f"id {key}, mark long, place long, run long")


def _sliced(batch: pa.RecordBatch, held: list[int], texts: list[np.ndarray], rows: int) -> Iterator[pa.RecordBatch]:
    lengths = [len(t) for t in texts]
    which, run = np.repeat(held, lengths), np.concatenate(texts)
    place = np.concatenate([np.arange(n) for n in lengths])
    for i in range(0, len(run), rows):
        cut = pa.array(which[i:i + rows])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(cut), batch.column(1).take(cut), pa.array(place[i:i + rows]), pa.array(run[i:i + rows])], names=["id", "mark", "place", "run"])


def find_notices(docs: DataFrame, templates: list[tuple[str, str]], id: str = "doc_id", text: str = "text", size: int = 2, exact_words: int = 5,
                 shift: int = 4, similarity: float = 0.8, broadcast_rows: int = 1_000_000) -> DataFrame:
    """The license notices in every document; `templates` are pairs of a label and a wording of two words or more.

    The hashes of all runs of `size` words are joined with those of the
    templates. A match votes for its diagonal: the place in the document less
    that in the template. Words added or left out move the rest of a notice to a
    neighbouring diagonal, so votes within `shift` diagonals are merged. Where
    enough of a template has votes, the words themselves are compared. Templates of
    up to `exact_words` words must stand there exactly, longer ones with a
    `similarity` (shared words in order, twice, over the words of both).

    Returns the key, `n_words` and `found`: the template's number and label, first
    and last word (from 0) and similarity of every place, in order of places.
    Templates are matched apart, so places of different ones can overlap. Null
    texts have no words. Rows with equal key and text get equal results.
    """
    spark = docs.sparkSession
    worded = [words_of(wording)[1] for _, wording in templates]
    if any(len(words) < size for words in worded):
        raise ValueError(f"a template needs {size} words or more")
    rows = docs.select(F.col(id).alias("id"), F.xxhash64(text).alias("mark"), F.col(text).alias("text"))
    places = [(int(run), t, i) for t, words in enumerate(worded) for i, run in enumerate(rolling_hashes(words, size, _WordHashes()))]
    known = spark.createDataFrame(places, "run long, template int, at int")
    if len(places) <= broadcast_rows:
        known = F.broadcast(known)
    votes = word_runs(rows, size).join(known, "run").groupBy("id", "mark", "template", (F.col("place") - F.col("at")).alias("diagonal")).agg(F.collect_set("at").alias("at"))
    least = F.element_at(F.array(*[F.lit(_least_votes(len(w), size, exact_words, similarity)) for w in worded]), F.col("template") + 1)
    around = Window.partitionBy("id", "mark", "template").orderBy("diagonal").rangeBetween(-shift, shift)
    merged = votes.withColumn("votes", F.size(F.array_distinct(F.flatten(F.collect_list("at").over(around)))))
    likely = merged.where(F.col("votes") >= least).groupBy("id", "mark").agg(F.collect_list(F.struct("template", "diagonal")).alias("likely"))
    folder = f"{new_job_folder(spark, 'notices')}/likely"
    likely.write.parquet(folder)
    likely = spark.read.schema(likely.schema).parquet(folder).withColumnsRenamed({"id": "likely id", "mark": "likely mark"})

    labels = [label for label, _ in templates]

    @F.arrow_udf(FOUND_TYPE)
    def verified(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        return pa.array([_verified(words_of(t.as_py())[1], c.as_py(), worded, labels, exact_words, shift, similarity) for t, c in zip(texts, candidates)], _ARROW_FOUND)

    same = F.col("id").eqNullSafe(F.col("likely id")) & (F.col("mark") == F.col("likely mark"))
    found = rows.join(likely, same).select("likely id", "likely mark", verified("text", "likely").alias("found")).dropDuplicates(["likely id", "likely mark"])
    n_words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(0)).cast("long")
    return rows.select("id", "mark", n_words.alias("n_words")).join(found, same, "left").select(
        F.col("id").alias(id), "n_words", F.coalesce("found", F.array().cast(FOUND_TYPE)).alias("found"))


def _least_votes(length: int, size: int, exact_words: int, similarity: float) -> int:
    """Runs that a good enough copy shares with the template: each differing word breaks up to `size` of them."""
    runs = length - size + 1
    return runs if length <= exact_words else max(1, runs - size * int(2 * length * (1 - similarity)))


def _verified(words: list[bytes], candidates: list[dict], templates: list[list[bytes]], labels: list[str], exact_words: int, shift: int, similarity: float) -> list[dict]:
    found, reached = [], {}
    for template, diagonal in sorted((c["template"], c["diagonal"]) for c in candidates):
        wanted = templates[template]
        if len(wanted) <= exact_words:
            span = (diagonal, diagonal + len(wanted) - 1, 1.0) if diagonal >= 0 and words[diagonal:diagonal + len(wanted)] == wanted else None
        elif diagonal + shift < reached.get(template, -shift):
            continue  # inside the notice found last
        else:
            span = _aligned(words, wanted, max(0, diagonal - shift), diagonal + len(wanted) + shift)
        if span and span[2] >= similarity:
            reached[template] = span[1] + 1
            found.append({"template": template, "label": labels[template], "first_word": span[0], "last_word": span[1], "score": span[2]})
    return sorted(found, key=lambda f: (f["first_word"], f["template"]))


def _aligned(words: list[bytes], wanted: list[bytes], start: int, end: int) -> tuple[int, int, float] | None:
    """First and last shared word of the stretch, and the similarity of what lies between to the template."""
    blocks = [b for b in SequenceMatcher(None, words[start:end], wanted, autojunk=False).get_matching_blocks() if b.size]
    if not blocks:
        return None
    first, last = start + blocks[0].a, start + blocks[-1].a + blocks[-1].size - 1
    return first, last, 2 * sum(b.size for b in blocks) / (last - first + 1 + len(wanted))
