"""Licence notices in texts, by a positional index of rare licence words.

Every notice template is a run of words. A word of a text votes for the place where a template
that holds it would begin. Only texts where the words of a key phrase that are rarest in the corpus
agree on a place are looked at further, and a notice counts if every word of its key phrase stands
where it should.
"""

from itertools import takewhile

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillstream.config import saved

#: Phrases that name a licence wherever their words stand next to each other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, notice as it is usually written, and the phrase within it that must be there.
NOTICES = [
    ("mit-notice", "released under the mit license", "mit license"),
    ("mit-terms", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files", "permission is hereby granted free of charge"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl-3.0", "licensed under the gnu affero general public license version 3", "gnu affero general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
     "permission to use copy modify and or distribute this software"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
]

#: Words too frequent to look for. In a key phrase they are compared as what follows another word.
_FREQUENT = {"a", "and", "any", "are", "by", "for", "in", "into", "is", "of", "or", "the", "this", "to", "use", "with"}
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


#: The most frequent words in a row within a key phrase.
_MOST_BETWEEN = 3


def _postings() -> list[tuple[str, str, int, bool, str]]:
    """Label, word, its position in the notice, whether it belongs to the key phrase, and the frequent
    words that follow it there, each with a space behind it."""
    rows = []
    for label, notice, key in NOTICES:
        words, needed = notice.split(), key.split()
        at = next(k for k in range(len(words)) if words[k:k + len(needed)] == needed)
        for k, word in enumerate(words):
            if word not in _FREQUENT:
                in_key = at <= k < at + len(needed)
                after = takewhile(_FREQUENT.__contains__, words[k + 1:at + len(needed)]) if in_key else ()
                rows.append((label, word, k, in_key, "".join(f"{w} " for w in after)))
    return rows


def scan_licenses(docs: DataFrame, rarest: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences that each text names.

    Words are runs of digits, a-z after lower-casing and characters beyond ASCII. Returns one row
    per row: ``doc_id``, ``n_words``, ``phrases`` (an array of ``at``, the number of the first
    word from 0, and ``label`` for every place of a phrase of ``PHRASES``), ``notices`` (an array
    of ``at``, ``label`` and ``share``, the part of the notice's words found, for every notice
    whose key phrase is in place). The ``rarest`` words of a key phrase lead to its notice.

    Null texts count as empty and have empty arrays. Ids may be null or repeated; a table without
    rows gives none. Other columns are ignored.
    """
    spark = docs.sparkSession
    postings = spark.createDataFrame(_postings(), "label string, word string, place int, needed boolean, follow string")
    wanted = sorted({word for _, word, *_ in _postings()} | {w for phrase in PHRASES for w in phrase.split()})
    followed = sorted({word for _, word, _, _, follow in _postings() if follow})

    words = F.filter(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), _BETWEEN_WORDS), lambda w: w != "")
    split = docs.select(F.col(id_col).cast("long").alias("doc_id"), words.alias("words"))

    def held(word, at):
        after = F.when(word.isin(followed), F.concat(F.array_join(F.slice("words", at + 2, _MOST_BETWEEN), " "), F.lit(" ")))
        return F.when(word.isin(wanted), F.struct(at.alias("at"), word.alias("word"), after.alias("after")))

    found = F.transform("words", held)
    rows = saved(split.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                              F.size("words").cast("long").alias("n_words"),
                              F.filter(found, lambda x: x.isNotNull()).alias("held")), "licence-words")

    def places(phrase: str, label: str):
        parts = phrase.split()

        def here(x, k):
            after = [F.get(F.col("held"), k + j) for j in range(1, len(parts))]
            return (x["word"] == parts[0]) & F.coalesce(F.forall(F.array(*[
                (y["word"] == part) & (y["at"] == x["at"] + j)
                for j, (y, part) in enumerate(zip(after, parts[1:]), 1)]), lambda ok: ok), F.lit(False))

        return F.transform(F.filter("held", here), lambda x: F.struct(x["at"].cast("long").alias("at"), F.lit(label).alias("label")))

    phrases = F.array_sort(F.concat(*[places(phrase, label) for phrase, label in PHRASES.items()]))

    # Corpus frequency decides which words of a key phrase lead to its notice. A phrase with a word
    # that no text holds is nowhere.
    holders = rows.select(F.explode(F.array_distinct(F.transform("held", lambda x: x["word"]))).alias("word")) \
        .groupBy("word").agg(F.count("*").alias("holders"))
    order = Window.partitionBy("label").orderBy(F.when(F.col("needed"), F.coalesce("holders", F.lit(0))).asc_nulls_last(), "place")
    notice = Window.partitionBy("label")
    ranked = postings.join(holders, "word", "left").select(
        "label", "word", "place", "needed", "follow", (F.col("needed") & (F.row_number().over(order) <= rarest)).alias("rare"),
        F.count("*").over(notice).alias("size"), F.sum(F.col("needed").cast("int")).over(notice).alias("key_size"))
    index = saved(ranked.withColumn("leads", F.sum(F.col("rare").cast("int")).over(notice)), "licence-index")

    def votes(of: DataFrame, by: DataFrame) -> DataFrame:
        return of.select("row", F.explode("held").alias("x")).select("row", "x.*").join(F.broadcast(by), "word") \
            .withColumn("start", F.col("at") - F.col("place"))

    rare = index.filter("rare")
    candidates = votes(rows, rare).groupBy("row", "label", "start").agg(F.count("*").alias("n"), F.first("leads").alias("leads")) \
        .filter("n = leads").select("row").distinct()
    in_place = F.col("needed") & ((F.col("follow") == "") | F.col("after").startswith(F.col("follow")))
    agreed = votes(rows.join(candidates, "row", "left_semi"), index).groupBy("row", "label", "start").agg(
        F.count("*").alias("n"), F.first("size").alias("size"), F.first("key_size").alias("key_size"),
        F.sum(in_place.cast("int")).alias("key"))
    notices = agreed.filter("key = key_size").groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        F.greatest("start", F.lit(0)).cast("long").alias("at"), "label", (F.col("n") / F.col("size")).alias("share"))))
        .alias("notices"))
    none = F.from_json(F.lit("[]"), "array<struct<at: long, label: string, share: double>>")
    return rows.select("row", "doc_id", "n_words", phrases.alias("phrases")).join(notices, "row", "left") \
        .select("doc_id", "n_words", "phrases", F.coalesce("notices", none).alias("notices"))
