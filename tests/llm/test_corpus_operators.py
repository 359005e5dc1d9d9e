"""The corpus operators against brute force, exact round trips and odd rows.

All texts here are made up for the tests.
"""

import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quillstream.config import work_dir
from quillstream.llm import (exact_dedup, fingerprints, language, licenses, main_text, near_dedup, packing, pieces, quality,
                             token_files, tokens)

ODD = "doc_id long, text string, digest string, key int"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(seed, n, letters="abcdefgh"):
    pick = random.Random(seed)
    return ["".join(pick.choices(letters, k=pick.randint(2, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, blanks, repeats, a long text, and columns named like the operators' own."""
    long = " ".join(words(1, 6000))
    rows = [(1, "one two"), (2, None), (3, ""), (4, "one two"), (4, "one two"), (5, " \n\t"), (None, "one two"),
            (None, "lone"), (6, long), (7, long + " end"), (8, "ünï 文字 \U0001F9FF")]
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], ODD)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], ODD)


def test_packed_ids_of_every_width():
    for width in range(1, 33):
        ids = np.random.default_rng(width).integers(0, 1 << width, 101, dtype=np.uint64)
        assert (token_files.unpack(token_files.pack(ids, width), 101, width) == ids).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, odd, empty):
    path = tokenizer("word_bpe_49k.json")
    manifest = token_files.write_token_files(odd, work_dir(spark, "test"), path, 2)
    rows = sorted(token_files.token_file_index(spark, manifest).collect(), key=lambda r: r["start"])
    coder = token_files.text_encoder(path).tokenizer
    want = {(r["doc_id"], zlib.crc32(np.array(coder.encode(r["text"] or "", add_special_tokens=False).ids + [2], "<u4").tobytes()))
            for r in odd.collect()}
    assert {(r["doc_id"], r["ids_crc32"]) for r in rows} == want
    assert [r["start"] for r in rows] == [sum(x["n_tokens"] for x in rows[:k]) for k in range(len(rows))]
    assert [r["doc_id"] or 0 for r in rows] == sorted(r["doc_id"] or 0 for r in rows)
    file = token_files.TokenFile(manifest.orderBy(F.desc("n_ids")).first()["path"])
    assert (file.ids(4000, 9000) == file.ids(0, file.n_ids)[4000:9000]).all()
    assert token_files.write_token_files(empty, work_dir(spark, "test"), path, 2).count() == 0


def test_packing_places_every_piece_once(odd, empty):
    path = tokenizer("byte_bpe_50k.json")
    rows = packing.pack_documents(odd.repartition(5), path, 0, size=256, merge=2).toPandas()
    assert rows.groupby("sequence_id").length.sum().max() <= 256
    ordered = rows.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    total = sum(len(x) + 1 for x in packing.text_encoder(path).encode([r["text"] for r in odd.collect()]))
    assert rows.length.sum() == total and rows.sequence_id.nunique() <= total // 256 + 2
    assert packing.pack_documents(empty, path, 0).count() == 0


def test_packing_merges_counts_as_it_would_merge_items():
    pick = random.Random(8)
    nodes = pd.DataFrame([(k % 5, pick.randint(1, 63), pick.randint(1, 40)) for k in range(150)], columns=["node", "held", "n"]) \
        .groupby(["node", "held"], as_index=False).n.sum()
    plan = packing.merge_counts(nodes, 64, 5)
    items = [(r.node, r.held, k) for r in nodes.itertuples() for k in range(r.n)]
    placed = []
    for node, held, nth in items:
        (r,) = plan[(plan.from_node == node) & (plan.from_held == held) & (plan.begin <= nth) & (nth < plan.end)].itertuples()
        step, within = divmod(nth + r.shift, r.each)
        placed.append((r.first_bin + step, r.at + within * held, held, r.fill, r.first_nth + step))
    rows = pd.DataFrame(sorted(placed), columns=["bin", "at", "held", "fill", "nth"])
    assert (rows.groupby("bin").held.cumsum() - rows.held == rows["at"]).all()
    assert (rows.groupby("bin").held.transform("sum") == rows.fill).all() and rows.fill.max() <= 64
    bins = rows.drop_duplicates("bin")
    assert all(sorted(x) == list(range(len(x))) for _, x in bins.groupby("fill")["nth"])
    assert len(bins) == plan.opened.sum() == packing.best_fit(np.array([held for _, held, _ in items]), 64)[0].max() + 1


def test_packing_merges_few_rows_where_nothing_fits():
    # Any number of sequences that fit no other one is merged as a few counts.
    nodes = pd.DataFrame([(node, held, 10**9) for node in range(8) for held in (1100, 1500, 2000)], columns=["node", "held", "n"])
    plan = packing.merge_counts(nodes, 2048, 8)
    assert len(plan) == 24 and plan.opened.sum() == 24 * 10**9


def test_exact_copies_over_two_batches(spark, odd, empty):
    rows = exact_dedup.assign_copies(odd, "test_digests").collect()
    assert len(rows) == odd.count()
    assert sorted((r["doc_id"] or 0) for r in rows if r["kept"]) == [0, 3, 4, 5, 6, 7, 8]
    assert {r["keep_id"] for r in rows if r["group_size"] == 4} == {4}
    later = spark.createDataFrame([(90, "one two"), (91, "new"), (92, "new")], "doc_id long, text string")
    for _ in range(2):  # a repeated run gives the same answer
        assert sorted((r["doc_id"], r["keep_id"], r["kept"]) for r in exact_dedup.assign_copies(later, "test_digests").collect()) \
            == [(90, 4, False), (91, 92, False), (92, 92, True)]
    kept = exact_dedup.keep_one_copy(odd, "test_digests_rows")
    assert kept.columns == odd.columns and kept.count() == 7
    assert exact_dedup.assign_copies(empty, "test_digests").count() == 0
    spark.sql("DROP TABLE test_digests")
    spark.sql("DROP TABLE test_digests_rows")


def test_near_duplicates_equal_brute_force(spark, odd, empty):
    pick, texts = random.Random(5), []
    for family in range(6):
        base = words(family, 120)
        for _ in range(25):
            copy = list(base)
            for at in pick.sample(range(120), pick.randint(0, 4)):
                copy[at] = "edit" + str(pick.randint(0, 5))
            texts.append(" ".join(copy))
    sets = [set(near_dedup.shingles(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 85)
    assert {r["doc_id"]: r["component_id"] for r in got.collect()} == dict(enumerate(group))
    rows = near_dedup.near_duplicates(odd).collect()
    assert {(r["doc_id"], r["component_id"]) for r in rows} == {
        (1, 1), (2, 2), (3, 3), (4, 1), (5, 5), (None, 1), (None, None), (6, 6), (7, 6), (8, 8)}
    assert near_dedup.keep_one_of_each_group(odd).columns == odd.columns
    assert near_dedup.near_duplicates(empty).count() == 0


def test_fingerprints_follow_the_edit(spark, odd, empty):
    base = words(3, 400)
    pairs = [(" ".join(base), " ".join(base)), (" ".join(base), " ".join(base[:300] + words(4, 100))),
             (" ".join(base), " ".join(words(9, 400))), ("", None), ("a", "")]
    df = spark.createDataFrame([(k, a, b) for k, (a, b) in enumerate(pairs)], "k int, a string, b string")
    df = fingerprints.with_fingerprint(fingerprints.with_fingerprint(df, "a", "fa"), "b", "fb")
    same, edited, other, blank, half = [r[0] for r in df.orderBy("k").select(fingerprints.likeness("fa", "fb")).collect()]
    assert same == blank == 1.0 and half == 0.0 and 0.4 < edited < 0.8 and other < 0.05
    assert fingerprints.with_fingerprint(odd, "text", "fp").count() == odd.count()
    assert fingerprints.with_fingerprint(empty, "text", "fp").count() == 0


def test_main_text_of_marked_and_unmarked_pages(spark):
    marked = ('<title>no</title><nav><ul><li>menu</ul></nav><div class="ad">buy</div><article><h1>A &amp; b</h1>'
              '<p><b>one<br><p>t<i>w</i>o<div id="comments">hi</div><script>var t="</p>";</script></article><footer>f')
    menu = "home about us contact all the things that are here now and then"
    rows = [(1, "http://a.example/1", marked), (2, None, None), (3, "http://[", "x < y")] + [
        (10 + k, "http://b.example/", f"<div>{menu}</div><p>{' '.join(words(k, 20))}") for k in range(4)]
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & b one two", 2: "", 3: "x < y"} | {10 + k: " ".join(words(k, 20)) for k in range(4)}


def test_copies_of_a_page_count_once(spark):
    menu = "home about us contact all the things that are here now and then"
    pages = spark.range(8000).select(
        F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"),
        F.concat(F.lit(f"<div>{menu}</div><p>"), F.greatest(F.col("id") - 7992, F.lit(0)).cast("string")).alias("html"))
    got = main_text.extract_main_text(pages).groupBy("text").count().collect()
    assert {r["text"]: r["count"] for r in got} == {"0": 7993} | {str(k): 1 for k in range(1, 8)}


def test_few_repeats_on_a_large_host_are_boilerplate(spark):
    notice = " ".join(words(7, 15))
    own = F.concat_ws(" ", *[F.concat(F.lit(f"w{k}x"), F.col("id").cast("string")) for k in range(12)])
    pages = spark.range(9000).select(F.col("id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.concat(
        F.lit("<p>"), own, F.when(F.col("id") % 1800 == 0, F.lit(f"<p>{notice}")).otherwise("")).alias("html"))
    got = main_text.extract_main_text(pages)
    assert got.count() == 9000 and got.filter(F.size(F.split("text", " ")) != 12).count() == 0


def test_names_of_the_layout_do_not_hide_the_article():
    post = '<article class="post category-notice"><p>text</p><div class="comments"><article>hi</article></div></article>'
    side = '<div id="sidebar">menu</div>'
    for page in (f'<html class="cookie"><body class="has-sidebar comments-open">{post}{side}', f'<main class="no-sidebar">{post}{side}</main>',
                 f'<div class="has-sidebar">{post}{side}</div>', f'<main><div class="with-sidebar">{post}</div>{side}</main>'):
        assert main_text.blocks(page) == (["text"], True, set())
    assert main_text.blocks('<body class="no-sidebar"><p>text') == (["text"], False, set())
    assert main_text.blocks('<main>text</main><div class="related"><article>other</article></div>') == (["text"], True, set())
    teaser = '<p>a long text without a mark</p><div class="related"><article>other</article></div>'
    assert main_text.blocks(teaser) == (["a long text without a mark", "other"], False, set())


def test_attributes_are_read_whole():
    def text(html):
        return " ".join(main_text.blocks(f"<article>{html}</article>")[0])

    assert text('<p>one <img alt="a > b"> two') == "one two"
    assert text("<p title='x > \"y\"' lang=en>one</p><script data-x='>'>no</script>") == "one"
    assert text('<p>a <span hidden>no <b>no</b></span> b<div hidden><p>no</p></div><p style="display: none">no</p><p>c') == "a b c"
    assert text('<p title="hidden class=ad">one</p><p data-class="ad">two') == "one two"
    assert text('<p>one</p><div class="responses">no</div><ol class="comment-list"><li>no</ol><div class="header"><h1>two') == "one two"
    assert text('<p class="x>one</p>') == "one" and main_text.blocks('<a href="') == ([], False, set())


def test_doubtful_names_count_where_their_text_repeats(spark):
    def page(k):
        return (f'<article><div class="article-header"><h1>title {k}</h1></div><p class="market-share">shares {k}</p>'
                f'<div class="reader-newsletter">sign up</div><p>body {k}</p></article>')

    rows = [(k, "http://a.example/", page(k)) for k in range(3)] + [(10 + k, "http://a.example/", page(9)) for k in range(5)] + [
        (20 + k, "http://b.example/", page(k)) for k in range(2)]
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"title {k} shares {k} body {k}" for k in range(3)} | {10 + k: "title 9 shares 9 body 9" for k in range(5)} | {
        20 + k: f"title {k} shares {k} sign up body {k}" for k in range(2)}


def test_pieces_equal_the_library_and_come_back(spark, odd, empty):
    import sentencepiece

    path = tokenizer("piece_bpe_32k.model")
    codec, library = pieces.PieceCodec(path), sentencepiece.SentencePieceProcessor(model_file=path)
    for text in ["Hello world", "a  b\n c ", "naïve 文字 \U0001F9FF", " ", "", " ".join(words(2, 500))]:
        assert codec.encode(text).tolist() == library.encode(text) and codec.decode(codec.encode(text)) == text
    coded = pieces.encode_pieces(odd, path)
    assert coded.filter("round_trip").count() == odd.count()
    assert pieces.decode_pieces(coded, path).count() == odd.count() and pieces.encode_pieces(empty, path).count() == 0


def test_languages_held_out(spark, odd, empty):
    rows = [(k, " ".join(words(k, 40, letters)), lang) for lang, letters in (("xx", "abcdefg"), ("yy", "hijklmn"))
            for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.filter("doc_id < 40"))
    wrong = language.identify_languages(docs.filter("doc_id >= 40"), model).join(docs, "doc_id").filter(
        "lang_pred not in ('xx', 'yy')")
    assert wrong.count() == 0
    assert language.predict("aabb ccdd eeff gabc", model)[0] == "xx" and language.predict("hhij jkkl mnnh", model)[0] == "yy"
    assert language.predict(None, model) == language.predict("12 !", model) == ("und", 0.0)
    assert language.keep_identified(odd, model).columns == odd.columns
    assert language.learn_languages(empty.withColumn("lang", F.lit(None).cast("string"))) == ()


def test_dictionaries_reach_the_end_of_long_texts():
    first, second = (" ".join(words(seed, 9000, "abcdefghijklm"))[:60_000] for seed in (21, 22))
    long = " ".join(dict.fromkeys(words(23, 60_000, "nopqrstuvwxyz")))
    assert len(long) > 270_000
    model = (("xx", first.encode()), ("yy", second.encode()))
    for lang, text, sign in (("xx", first, 1), ("yy", second, -1)):
        found, score = language.predict(f"{long} {text}", model)
        assert found == lang and score > 0.5
        dictionaries = (first.encode(), second.encode(), b"\n" * 8, b"\n" * 8)
        assert sign * quality.features(f"{long} {text}", dictionaries)[1] > 0.02


def test_quality_held_out(spark, odd, empty):
    def good(k):
        return ". ".join(" ".join(words(100 * k + j, 12)).capitalize() for j in range(5)) + "."

    def bad(k):
        return " | ".join(w.upper() + "!!" for w in words(k, 40))

    docs = spark.createDataFrame([(f(k), label) for k in range(60) for label, f in ((1, good), (0, bad))],
                                 "text string, quality int")
    model = quality.learn_quality(docs)
    held = spark.createDataFrame([(k, good(k) if k % 2 else bad(k)) for k in range(200, 230)], "doc_id long, text string")
    assert all(r["predicted"] == r["doc_id"] % 2 for r in quality.score_quality(held, model).collect())
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(odd, model).collect())
    assert quality.score_quality(empty, model).count() == 0 and quality.learn_quality(docs.filter("quality = 1")) is None


def test_labels_may_lie_in_a_table_of_their_own(spark):
    texts = [(k, " ".join(words(k, 30)) if k % 2 else " | ".join(w.upper() for w in words(k, 30))) for k in range(80)]
    docs = spark.createDataFrame(texts + [(100, None), (101, texts[0][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(80)] + [(100, 1), (101, 0), (999, 1), (3, None)], "doc_id long, quality int")
    joined = docs.join(labels, "doc_id")
    assert quality.learn_quality(docs, labels) == quality.learn_quality(joined)
    one_class = quality.learn_quality(docs, labels.filter("quality = 1"))
    assert one_class is None
    assert {r["score"] for r in quality.score_quality(docs, one_class).collect()} == {0.5}


def test_only_letters_make_a_language():
    model = (("xx", b"one two"), ("yy", b"three four"))
    for text in ("½", "²", "Ⅷ", "①", "12 ½ _!", ""):
        assert language.predict(text, model) == ("und", 0.0)
    assert language.predict("½ two", model)[0] == "xx"


def test_words_with_marks_and_line_ends_get_the_tokenizers_ids():
    pick = random.Random(5)
    parts = ["the", "Word", "don't", "x", "über", "Straße", "ÉCOLE", "naïve", "e\u0301", "文字", "42", "½", "ΑΣ", "<|endoftext|>", "'s", "'re"]
    joints = [" ", " ", ".", ",***", ".\n", "\n", "\n\n", "-", "'", "''", ".'", "…", "\u00a0", "\t", "  ", " \n", "\r\n", "_", "{|}~", "\x1c "]
    texts = ["".join(pick.choice(parts) + pick.choice(joints) for _ in range(pick.randint(0, 12))) for _ in range(6000)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        coder = token_files.text_encoder(tokenizer(name))
        want = coder.tokenizer.encode_batch(texts, add_special_tokens=False)
        for text, ids, whole in zip(texts, coder.encode(texts), want):
            assert ids.tolist() == whole.ids, text


def test_licences_by_phrase_and_notice(spark, odd, empty):
    texts = ["Released under the MIT\nLicense.", "x mit-license, Apache License and Mit License", "the mit licenses",
             "This is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0."]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")) \
        .orderBy("doc_id").collect()
    assert [[(p["at"], p["label"]) for p in r["phrases"]] for r in rows] == [
        [(3, "mit")], [(1, "mit"), (3, "apache"), (6, "mit")], [], [(6, "gpl")], []]
    assert [[n["label"] for n in r["notices"]] for r in rows] == [
        ["mit-notice"], ["mit-notice", "mit-notice"], [], ["gpl-3.0"], ["cc-by-nc-4.0"]]
    assert licenses.scan_licenses(odd).count() == odd.count() and licenses.scan_licenses(empty).count() == 0


def test_a_complete_key_phrase_leads_to_its_notice(spark):
    texts = ["Permission is hereby granted, free of charge.", "Redistribution and use in source and binary forms", "hereby granted"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    assert [[n["label"] for n in r["notices"]] for r in rows.collect()] == [["mit-terms"], ["bsd"], []]


def test_every_word_of_a_key_phrase_is_compared(spark):
    texts = ["redistribution of code as source or binary forms", "permission he hereby granted free or charge",
             "Redistribution and use, in source and binary forms", "permission to use copy modify and or distribute this software",
             "permission to use copy modify and nor distribute this software", "redistribution and"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    assert [[n["label"] for n in r["notices"]] for r in rows.collect()] == [[], [], ["bsd"], ["isc"], [], []]


def test_notices_equal_a_search_for_their_phrases(spark):
    pick = random.Random(11)
    parts = [key for _, _, key in licenses.NOTICES] + [w for _, notice, _ in licenses.NOTICES for w in notice.split()]
    texts = [" ".join(pick.choice(parts) for _ in range(pick.randint(0, 60))) for _ in range(150)]
    want = {(k, label) for k, text in enumerate(texts) for label, _, key in licenses.NOTICES if f" {key} " in f" {text} "}
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], n["label"]) for r in rows for n in r["notices"]} == want and want


def test_columns_may_have_any_name(spark):
    names = ["_digest", "_row", "_id", "_key", "row", "id", "key", "digest", "kept_id", "dropped_id", "n", "kept"]
    docs = spark.createDataFrame([(k, "one two three four five six") for k in range(3)] + [(9, None)], "doc_id long, text string") \
        .select("*", *[F.lit(name).alias(name) for name in names])
    for kept, stays in ((exact_dedup.keep_one_copy(docs, "test_names"), 2), (near_dedup.keep_one_of_each_group(docs), 0)):
        assert kept.columns == docs.columns
        assert sorted(tuple(r) for r in kept.collect()) == [
            (stays, "one two three four five six", *names), (9, None, *names)]
    spark.sql("DROP TABLE test_names")


def test_exact_copies_equal_a_plain_search(spark):
    pick = random.Random(12)
    rows = [(k, pick.choice(["a", "A", "a ", "", "e\u0301", "\u00e9", *words(1, 5)])) for k in pick.sample(range(10**12), 400)]
    got = {r["doc_id"]: r for r in exact_dedup.assign_copies(spark.createDataFrame(rows, "doc_id long, text string"), "test_search").collect()}
    spark.sql("DROP TABLE test_search")
    for doc, text in rows:
        same = [d for d, t in rows if t == text]
        assert (got[doc]["keep_id"], got[doc]["group_size"], got[doc]["kept"]) == (max(same), len(same), doc == max(same))


def test_words_of_letters_alone_are_not_searched_for_marks(monkeypatch):
    monkeypatch.setattr(tokens, "_PARTS", None)
    assert tokens._parts("Wörter") == ["Wörter"]


def test_words_are_tokenized_once_whatever_stands_beside_them():
    text = "One two,  x\u00a0 y.\nThree: (four)"
    data = text.encode()
    cuts = [0, *np.flatnonzero(tokens.word_starts(data)), len(data)]
    words_found = [data[a:b].decode() for a, b in zip(cuts, cuts[1:])]
    assert words_found == ["One", " two", ",  x\u00a0 y", ".\n", "Three", ":", " (four", ")"]
    coder = tokens.TextEncoder(tokenizer("word_bpe_49k.json"))
    coder.encode([text])
    assert set(coder.ids) == set(words_found)
    assert coder._words([" größer.\nÜber"]) == [b"".join(coder._words([x])[0] for x in (" größer", ".\n", "Über"))]


def test_white_space_at_the_ends_of_texts_keeps_its_ids():
    pick = random.Random(3)
    white = ["", " ", "  ", "   ", " \n", "\n", "\t", " \t", "\u00a0"]
    texts = [pick.choice(white) + pick.choice(["a", "b.", "", "ß,", "x y"]) + str(k) * (k % 2) + pick.choice(white)
             + pick.choice(white) for k in range(40000)]
    coder = tokens.TextEncoder(tokenizer("byte_bpe_50k.json"))
    want = coder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in coder.encode(texts)] == [whole.ids for whole in want]
