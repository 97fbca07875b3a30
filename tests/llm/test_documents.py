"""Operations on documents, on small made-up rows: nulls, empty and long texts,
repeated rows, empty tables and other columns with clashing names."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from edulake.llm import contamination, near_duplicates, pieces, quality, rules, site_lines, toxicity
from edulake.llm.words import text_bytes

COLUMNS = "doc_id long, text string, source string, id string, words string, digest long"


def documents(spark, texts, source="site"):
    return spark.createDataFrame([(i, t, source, "x", "y", 0) for i, t in enumerate(texts)], COLUMNS)


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_near_copies_share_a_class_and_others_do_not(spark):
    base = prose(1).split()
    texts = [" ".join(base), " ".join(base), " ".join([*base[:60], "changed", *base[61:]]), prose(2), prose(3), None, "", "  ", "one", "one", prose(4, 30_000)]
    docs = documents(spark, texts)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs.union(docs.limit(1))).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10}


def test_classes_of_a_large_loose_group_equal_brute_force(spark):
    rng = random.Random(12)
    base = prose(50, 150).split()
    # made-up copies with own words in 2 to 6 places: many pairs lie just above or below the threshold
    copies = []
    for i in range(160):
        words = list(base)
        for k in rng.sample(range(150), rng.randint(2, 6)):
            words[k] = f"own{i}x{k}"
        copies.append(" ".join(words))
    texts = [*copies, *(f"{copies[0]} {prose(100 + i, 300)}" for i in range(20))]
    docs = documents(spark, texts)
    common = near_duplicates.common_shingles(docs)
    column = pa.array(texts)
    links = [(i, int(j)) for i in range(len(texts)) for j in np.flatnonzero(near_duplicates.jaccard(pa.array([texts[i]] * len(texts)), column, common) >= 0.8)]
    least = list(range(len(texts)))
    while any(least[i] != least[j] for i, j in links):
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
    assert 10 < len(set(least)) < 170
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == dict(enumerate(least))


def test_copies_of_long_texts_are_not_collected_as_common(spark):
    texts = [prose(300 + i, 2000) for i in range(40)]
    hashes, idf = near_duplicates.common_shingles(documents(spark, texts * 2))
    assert len(hashes) == len(idf) < 8000  # of 80,000 different shingles, each found twice


def test_every_shingle_weighs_by_the_documents_that_have_it(spark):
    phrases = {1: prose(700, 5), 3: prose(701, 5), 12: prose(702, 5), 60: prose(703, 5)}
    texts = [" ".join([prose(710 + i, 60), *(p for n, p in phrases.items() if i < n)]) for i in range(200)]
    common = near_duplicates.common_shingles(documents(spark, texts))
    for n, phrase in phrases.items():
        _, weights = near_duplicates.weighted_set(*text_bytes(pa.array([phrase])), common)
        assert weights.tolist() == pytest.approx([1 - 0.4 * np.log(n) / (1 + np.log(200))], abs=0.01)


def framed_articles():
    """300 articles in the frames of two sites, and the first one again in the other frame."""
    frames = [prose(500, 24), prose(501, 24)]
    texts = [f"{frames[i % 2]} {prose(600 + i, 150)}" for i in range(300)]
    return [*texts, texts[0].replace(frames[0], frames[1])]


def test_an_article_in_the_frames_of_two_sites_is_one_class(spark):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents(spark, framed_articles())).collect()}
    assert got == {**{i: i for i in range(300)}, 300: 0}


def test_the_pipeline_keeps_an_article_of_two_sites_once(spark):
    kept = corpus_pipeline.one_of_each_class(spark, documents(spark, framed_articles()), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(300))


def test_the_pipeline_keeps_an_article_in_rare_frames_once(spark):
    frames = [prose(502, 20), prose(503, 20)]
    texts = [f"{frames[i % 2] if i < 40 else ''} {prose(1000 + i, 150)}" for i in range(600)]
    docs = documents(spark, [*texts, texts[0].replace(frames[0], frames[1])])
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each_class(spark, docs, "").collect()) == list(range(600))


def test_block_similarities_equal_those_of_pairs():
    texts = pa.array([prose(1), f"{prose(1)} more", "a b c d e f " * 9, "a b c d e f " * 7, None, "", "one"])
    common = np.empty(0, np.uint64), np.empty(0)
    asked = np.array([True, False, True, False, True, False, False])
    got = near_duplicates.similarities(texts, asked, common)
    pairs = [[near_duplicates.jaccard(texts.take([i]), texts.take([j]), common)[0] for j in np.flatnonzero(~asked)] for i in np.flatnonzero(asked)]
    assert np.allclose(got, pairs, atol=1e-5)


def test_weighted_samples_agree_as_often_as_the_sets_are_similar():
    rng = np.random.default_rng(5)
    hashes = np.sort(rng.integers(0, 1 << 44, 3000, dtype=np.uint64))
    weights = rng.choice([0.4, 1.0, 2.0], 3000).astype(np.float32)
    other = np.where(rng.random(3000) < 0.3, weights * np.float32(0.5), weights)
    similarity = np.minimum(weights, other).sum() / np.maximum(weights, other).sum()
    drawn = [near_duplicates.samples(hashes, w)[1][0] for w in (weights, other)]
    assert abs((drawn[0] == drawn[1]).mean() - similarity) < 0.25


def test_links_join_into_components(spark):
    chain = spark.createDataFrame([(i + 1, i) for i in range(20)] + [(31, 30), (40, 30)], "a long, b long")
    got = {r.id: r.class_id for r in near_duplicates.components(chain).collect()}
    assert got == dict.fromkeys(range(21), 0) | dict.fromkeys((30, 31, 40), 30)


def test_ledger_equals_a_plain_count(spark):
    texts = [None, "", "\n \n", "a b c d e f g h i a b c d e f g h", "x\ny\nx\n x\n\nx", "# * | <b> & é漢 %$", "w " * 500, "a  b\x0bc\fd", prose(1, 3000)]
    for row in rules.rule_ledger(documents(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\x0b\f\r")]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert row.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        assert bool(row.failed_rules & rules.policy_mask("base")) == failed


def test_ablations_count_what_a_rule_alone_rejects(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (2,)], "failed_rules long")
    got = {r.rule: (r.n_failed, r.n_regained) for r in rules.ablations(ledger, "base").collect()}
    assert got == {"few_words": (3, 2), "repeated_words": (2, 1)}


def test_frequent_lines_of_a_site_are_dropped(spark):
    texts = [f"Menu\nOwn line {i}\nMenu " for i in range(6)] + [f"Other {i}" for i in range(20)]
    docs = documents(spark, texts).union(documents(spark, ["Menu\nkept", None, ""], "small")).union(documents(spark, ["Menu"], None))
    got = [(r.source, r.text, r.n_dropped_lines) for r in site_lines.without_boilerplate(docs).collect()]
    expected = [("site", f"Own line {i}", 2) for i in range(6)] + [("site", f"Other {i}", 0) for i in range(20)]
    assert sorted(got, key=str) == sorted([*expected, ("small", "Menu\nkept", 0), ("small", None, 0), ("small", "", 0), (None, "Menu", 0)], key=str)


@pytest.mark.parametrize("copies", [1, 6])
def test_a_menu_goes_however_often_articles_are_published(spark, copies):
    # made-up site: 40 articles of two lines under one menu, some published again with a changed word
    pages = []
    for i in range(40):
        for k in range(copies):
            first, second = prose(300 + i, 30).split(), prose(400 + i, 14)
            first[k] = f"changed{k}" if k else first[k]
            pages.append([" ".join(first), second])
    docs = documents(spark, ["\n".join(["Home About Contact", *lines]) for lines in pages])
    got = {r.doc_id: r.text for r in site_lines.without_boilerplate(docs).collect()}
    assert got == {i: "\n".join(lines) for i, lines in enumerate(pages)}


def test_copies_of_an_article_are_not_boilerplate(spark):
    article = [prose(100 + k, 30) for k in range(6)]
    near = [[*article[: i % 6], " ".join([*article[i % 6].split()[:-1], f"changed{i}"]), *article[i % 6 + 1 :]] for i in range(60)]
    own = [[prose(200 + i, 12)] for i in range(40)]
    large, small = [*[article] * 40, *near, *own], [*near[:6], *own]
    texts = lambda pages: ["\n".join(lines) for lines in pages]
    with_notice = [[prose(99, 25), *lines] for lines in large]
    docs = documents(spark, texts(with_notice)).union(documents(spark, texts(small), "small"))
    cleaned = site_lines.without_boilerplate(docs).cache()
    assert sorted((r.source, r.text) for r in cleaned.collect()) == sorted([("site", t) for t in texts(large)] + [("small", t) for t in texts(small)])
    classes = near_duplicates.near_duplicate_classes(cleaned.where("source = 'site'"))
    assert classes.select("class_id").distinct().count() == 1 + len(own)


def test_passages_are_found_in_spite_of_replaced_words(spark):
    item = prose(7, 40).split()
    changed = [w if k % 11 else "other" for k, w in enumerate(item)]
    texts = [f"{prose(8)} {' '.join(item).upper()}. {prose(9)}", f"{prose(10)} {' '.join(changed)}", prose(11), " ".join(item[:8]), " ".join(item[:25]), None, ""]
    benchmark = spark.createDataFrame([(5, " ".join(item)), (5, " ".join(item)), (6, None), (7, "too short")], "item_id long, text string")
    got = contamination.benchmark_passages(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(0, 5), (1, 5), (4, 5)}
    assert {r.doc_id: r.position for r in got}[0] == 120


def test_passages_of_long_items_are_found_at_their_place(spark):
    item = prose(60, 3000).split()
    changed = [*item[700:712], "changed", *item[713:730]]
    texts = [" ".join(item[1000:1040]), f"{prose(61)} {' '.join(changed)}", " ".join(item[2985:]), prose(62), " ".join(item[50:60] + prose(63).split())]
    got = contamination.benchmark_passages(documents(spark, texts), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: r.position for r in got} == {0: -1000, 1: 120 - 700}


def test_short_items_are_found_word_for_word(spark):
    texts = ["Say: what is the capital of Peru?", "what is the capital city of Peru", f"{prose(12)} six times seven {prose(13)}", "six times", None]
    benchmark = spark.createDataFrame([(1, "What is the capital of Peru?"), (2, "Six times seven"), (3, ""), (4, "?")], "item_id long, text string")
    got = contamination.benchmark_passages(documents(spark, texts), benchmark).collect()
    assert {tuple(r) for r in got} == {(0, 1, 1, 6, 6), (2, 2, 120, 3, 3)}


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    return pieces.PieceModel(path), sentencepiece.SentencePieceProcessor(model_file=path)


def test_pieces_equal_those_of_the_library(spark, library):
    model, processor = library
    rng = random.Random(3)
    parts = [*"abth ▁\n\té漢😀10-=", "  ", "the", "ing", "̀", "\x00"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 50))) for _ in range(3000)] + ["a" * 3000, " " * 500, None]
    for row in pieces.with_pieces(documents(spark, texts), model).collect():
        ids = processor.encode(texts[row.doc_id] or "")
        assert row.ids == ids
        assert row.decoded == processor.decode(ids)


def test_toxic_words_are_learned_from_positives_and_unlabelled(spark):
    # Made-up texts; "grumblefoot" and "snarkwit" stand for insults.
    texts = [prose(i, 60) + (" grumblefoot snarkwit" if i % 6 == 0 else "") for i in range(600)] + [None, ""]
    docs = documents(spark, texts)
    labels = docs.where("doc_id % 2 = 0").select("doc_id", (F.col("doc_id") % 6 == 0).cast("int").alias("toxic"))
    scored = {r.doc_id: r.score for r in toxicity.toxicity(docs, toxicity.train(docs, labels)).collect()}
    assert len(scored) == 602
    assert all((scored[i] >= toxicity.THRESHOLD) == (i % 6 == 0) for i in range(600))
    assert scored[600] == scored[601] < toxicity.THRESHOLD


def test_junk_is_told_from_prose_without_labels(spark):
    junk = lambda i: [" ".join(w + "###" for w in prose(i, 60).split()), "word " * 80, prose(i, 60).upper().replace(" ", "!! ")][i % 3]
    texts = [junk(i) if i % 5 == 0 else f"{prose(i, 60).capitalize()}." for i in range(500)]
    docs = documents(spark, [*texts, None, ""])
    scored = {r.doc_id: r.quality for r in quality.quality(docs, quality.train(docs)).collect()}
    wrong = [i for i in range(500) if (scored[i] >= 0.5) == (i % 5 == 0)]
    assert len(scored) == 502 and len(wrong) <= 5


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        near_duplicates.near_duplicate_classes(none), rules.rule_ledger(none), site_lines.without_boilerplate(none), contamination.benchmark_passages(none, benchmark),
        toxicity.toxicity(none, toxicity.train(none, labels)), quality.quality(none, quality.train(none)),
    ]
    assert [r.count() for r in results] == [0] * 6
