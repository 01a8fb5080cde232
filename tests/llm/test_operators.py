"""Corpus operators on small rows made up here, with nulls, empty texts and repeats."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wardscope.llm import (
    decontamination, language_model, mixing, near_duplicates, pii, quality_classifier, quality_rules, sharding, toxicity)
from wardscope.llm.elias_fano import NgramTrie, SortedSequence
from wardscope.llm.html_text import page_text

WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi") for b in ("ra", "su", "ti", "vo") for c in ("n", "s", "d", "l")]


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_a_new_shard_only_takes_rows(spark):
    rows = spark.range(3000).select(
        "id", sharding.rendezvous_shard(F.col("id"), [1.0, 1.0, 2.0]).alias("a"),
        sharding.rendezvous_shard(F.col("id"), [1.0, 1.0, 2.0, 1.0]).alias("b")).toPandas()
    assert ((rows.a == rows.b) | (rows.b == 3)).all()
    assert 0.45 < (rows.a == 2).mean() < 0.55


def test_slots_have_no_gaps_even_for_repeated_and_null_keys(spark):
    rows = spark.createDataFrame([(None,)] * 50 + [(7,)] * 50 + [(i,) for i in range(50)], "id long").repartition(5)
    placed = sharding.number_within_shards(rows.withColumn("shard", sharding.rendezvous_shard(F.col("id"), [1.0] * 3))).toPandas()
    for _, group in placed.groupby("shard"):
        assert sorted(group.slot) == list(range(len(group)))


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    text = "Joe.5@mail.com 4012888888881881 10.2.3.255 +1 (743) 555-3824 1987-02-28 joe.5@mail.com"
    rows = documents(spark, [(1, text), (2, None), (3, ""), (4, "no data"), (5, "1234567890123456 999.1.1.1 2023-02-30")])
    out = {r.doc_id: r for r in pii.pseudonymise(rows, "k").collect()}
    new = out[1].text.split()
    assert out[1].n_replaced == 6 and new[0] == new[-1] != "joe.5@mail.com" and new[0].endswith("@mail.com")
    digits = [int(d) for d in new[1]]
    assert sum(digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2]) == 10 * round(
        (sum(digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])) / 10)
    assert [out[k].text for k in (2, 3, 4, 5)] == [None, "", "no data", "1234567890123456 999.1.1.1 2023-02-30"]


def test_the_permutation_is_one_to_one(spark):
    digits = F.array((F.col("id") / 25).cast("int"), (F.col("id") % 25).cast("int"))
    out = spark.range(500).select(pii.permute(digits, F.array(F.lit(20), F.lit(25)), F.lit("k"), "t").alias("p")).distinct()
    assert out.count() == 500


def test_budgets_pass_shortages_to_siblings_first(spark):
    supply = spark.createDataFrame([("a", "en", "s1", 10), ("a", "en", "s2", 1000), ("b", "en", "s3", 1000)],
                                   "domain string, lang string, source string, tokens long")
    got = {r.source: r.budget for r in mixing.leaf_budgets(supply, {}, total=400.0, max_epochs=1).collect()}
    assert got == pytest.approx({"s1": 10, "s2": 190, "s3": 200})


def test_mix_stays_within_a_text_of_its_budget(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.lit("d").alias("domain"), F.lit("en").alias("lang"),
                                   F.when(F.col("id") < 100, "s1").otherwise("s2").alias("source"), F.lit(10).cast("long").alias("n_tokens"))
    used = {r[0]: r[1] for r in mixing.mix(docs, {}).groupBy("source").agg(F.sum(F.col("copies") * 10)).collect()}
    assert used == {"s1": 2000, "s2": 2000}
    assert mixing.mix(docs.limit(0), {}).count() == 0


def test_counts_of_a_text_match_a_plain_count(spark):
    texts = [None, "", "a b c d e f a b c d e", "x\nx\n\n y\n#$ x", " ".join(["a"] * 30), prose(1, 300)]
    got = {r.doc_id: r for r in quality_rules.text_counts(documents(spark, list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(words), len(covered))
    assert (got[3].n_dup_lines, got[3].n_symbols) == (1, 2)


def test_clean_texts_in_scripts_without_case_are_kept(spark):
    # Made-up sentences in Arabic, Hebrew, Hindi and Korean, beside English ones and shouting.
    plain = ["ذهب الولد إلى المدرسة في الصباح ثم عاد إلى البيت مع صديقه", "הילד הלך לבית הספר בבוקר ואחר כך חזר הביתה עם חבר שלו",
             "लड़का सुबह स्कूल गया और फिर अपने दोस्त के साथ घर लौट आया", "소년은 아침에 학교에 가서 친구와 함께 공부하고 저녁에 집으로 돌아와 책을 읽고 일찍 잤다"]
    texts = plain + [prose(i) for i in range(20)] + [prose(50).upper()]
    got = {r.doc_id: r for r in quality_rules.judged_documents(documents(spark, list(enumerate(texts)))).collect()}
    assert [got[i].kept for i in range(len(texts))] == [True] * 24 + [False]


def test_rules_learn_that_lone_votes_can_be_right():
    good = quality_rules.estimate_posteriors({(1, 0): 900, (0, -1): 80, (1, -1): 5})
    assert good[1, 0] > 0.5 > good[0, -1]
    assert quality_rules.estimate_posteriors({}) == {}


def test_near_duplicates_match_brute_force(spark):
    texts = [prose(i) for i in range(20)]
    for i in range(10):
        words = texts[i].split()
        words[i * 5] = "changed"
        texts.append(" ".join(words))
    texts += [texts[0], texts[0], "two words", "two words", None, " "]
    sets = []
    for text in texts:
        w = (text or "").split()
        sets.append({tuple(w[k:k + 4]) for k in range(max(len(w) - 3, 1))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.id: r for r in near_duplicates.near_duplicates(documents(spark, list(enumerate(texts))), size=4).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_components_of_chains_and_no_links(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 60)], "id long, leader long")
    got = {r.id: r.component for r in near_duplicates.connected_components(chain).collect()}
    assert got == {**{i: 0 for i in range(1, 31)}, 60: 50}
    assert near_duplicates.connected_components(chain.limit(0)).count() == 0


def test_leaks_are_found_and_clean_texts_left(spark):
    item = prose(99, 30)
    changed = item.split()
    changed[10] = "other"
    docs = documents(spark, [(1, prose(1, 200) + " " + item + " " + prose(2, 50)), (2, " ".join(changed)), (3, prose(3, 300)), (4, None), (5, "")])
    benchmark = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    assert {(r.id, r.item) for r in decontamination.leaks(docs, benchmark).collect()} == {(1, 7), (2, 7)}


def test_an_item_copied_without_its_last_words_is_a_leak(spark):
    item = prose(98, 50).split()
    cut, reworded = item[:45], item[:45] + ["quite", "another", "end", "stands", "here"]
    docs = documents(spark, [(1, prose(1, 100) + " " + " ".join(cut)), (2, " ".join(reworded)), (3, prose(3, 300))])
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert {(r.id, r.item) for r in decontamination.leaks(docs, benchmark).collect()} == {(1, 7), (2, 7)}


def test_pair_terms_equal_the_sum_over_all_pairs():
    model = quality_classifier.FactorisationMachine(6, 3)
    row = np.random.default_rng(0).random((1, 6)).astype(np.float32)
    pairs = sum(model.factors[i] @ model.factors[j] * row[0, i] * row[0, j] for i in range(6) for j in range(i))
    assert model.margins(row)[0] == pytest.approx(pairs, abs=1e-5)


def test_classifiers_separate_held_out_texts(spark):
    # Made-up texts: shouting ones are poor, and those with 'idiot' are rude.
    rows = [(prose(i).upper() + "!!", 0) if i % 2 else (prose(i), 1) for i in range(200)]
    sample = spark.createDataFrame(rows, "text string, label int")
    model = quality_classifier.train(sample)
    assert [s > 0.5 for s in model.scores(next(quality_classifier.feature_rows(pa.array([prose(900), prose(901).upper() + "!!"]))))] == [True, False]
    rude = [(prose(i) + " idiot", 1) if i % 2 else (prose(i), 0) for i in range(200)]
    words = toxicity.train(spark.createDataFrame(rude, "text string, label int"))
    assert [s > 0.5 for s in words.scores(pa.array([prose(902), prose(903) + " id-iiot", None, ""]))] == [False, True, False, False]


def test_sorted_sequence_and_saved_trie(tmp_path):
    values = np.unique(np.random.default_rng(1).integers(0, 10**9, 3000))
    sequence = SortedSequence.of(values, 10**9)
    assert (sequence.find(values) == np.arange(len(values))).all() and (sequence.find(values[values > 0] - 1)[1:] < len(values)).all()
    pairs, before = np.array([7, 7, 7, 9, 9, 4]), np.array([1, 1, 2, 0, 0, 3])
    trie = NgramTrie.of(pairs, before, 10)
    trie.save(str(tmp_path))
    pair, triple = NgramTrie.open(str(tmp_path)).counts(np.array([7, 7, 9, 4, 5]), np.array([1, 2, 0, 3, 1]))
    assert np.allclose(10 ** pair, [3, 3, 2, 0, 0]) and np.allclose(10 ** triple, [2, 0, 0, 0, 0])


def test_word_scores_match_a_plain_count(spark):
    docs = documents(spark, [(1, "a b a"), (1, "a b a"), (2, None), (3, "c a")])
    got = sorted((r.id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in language_model.score(docs, F.col("doc_id") < 3).collect())
    p = lambda c: math.log10((c + 1) / (9 + 3 + 1))
    one = (1, 4, 4, round(2 * p(4) + p(2) + p(3), 6))
    assert got == [one, one, (2, 1, 1, round(p(3), 6)), (3, 3, 2, round(p(0) + p(4) + p(3), 6))]


def test_page_layout():
    page = "<title>no</title><p>One<p>Two<div hidden>no</div><ul><li>a<li>b</ul><table><tr><th>Name<th>N<tr><td>x<td>1</table>"
    assert page_text(page.replace("<title>no</title>", "<head><title>no</title></head>")) == "One\n\nTwo\n\n- a\n- b\n\nName  N\nx     1"
    assert page_text(None) is None and page_text("") == ""


def test_a_head_ends_without_its_end_tag_or_a_body():
    assert page_text("<head><title>T</title><p>Hello") == "Hello"
    assert page_text("<html><head><title>T</title><meta charset=utf-8><script>x</script>\nHello <b>you</b>") == "Hello you"
    assert page_text("<title>T</title><head><noscript><p>no</p></noscript></head><body>Hello") == "Hello"


def test_text_of_drawings_and_formulas_is_kept():
    page = "<p>Area <math><mi>a</mi><mo>=</mo><mn>2</mn><annotation>a=2</annotation></math> <svg><title>no</title><text>North</text><text>South</text></svg>"
    assert page_text(page) == "Area a=2 North South"
