"""The corpus pipeline on small documents made up here, with repeated and missing ids."""

import random

import corpus_pipeline
from tests.llm.test_operators import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def stage_input(spark, folder, texts):
    """Documents as a stage finds them: written, with their row numbers."""
    rows = [(doc_id, text, "en", "src0", len(text)) for doc_id, text in texts]
    docs = spark.createDataFrame(rows, COLUMNS)
    corpus_pipeline.drop_poor_texts(spark, docs, folder).write.parquet(f"{folder}/docs")
    return spark.read.parquet(f"{folder}/docs")


def test_a_record_delivered_many_times_stays_once(spark, scratch):
    docs = stage_input(spark, scratch, [(1, prose(1))] * 3 + [(1, prose(2)), (None, prose(3)), (None, prose(3))])
    assert docs.count() == 6
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()
    assert sorted(r.text for r in kept) == sorted([prose(1), prose(2), prose(3)])


def test_of_two_texts_just_above_the_similarity_one_stays(spark, scratch):
    # Made-up texts at 80 %, chosen because the partial keys they share all stand in the same half of the list.
    rows = []
    for n in (2572, 4370, 14891, 17596, 22809, 25123, 29401):
        words = [f"{n}w{i}" for i in range(94)]
        rows += [(2 * n, " ".join(words)), (2 * n + 1, " ".join(words[:30] + ["x"] + words[31:60] + ["y"] + words[61:]))]
    docs = spark.createDataFrame(rows, f"{corpus_pipeline.ROW} long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()
    assert sorted(r[corpus_pipeline.ROW] for r in kept) == [i for i, _ in rows[::2]]


def test_a_leak_without_an_id_takes_no_other_row(spark, scratch):
    item = prose(99, 30)
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = [prose(i) for i in range(2, 42)]
    leaked = [(None, prose(1, 200) + " " + item + " " + prose(2, 50)), (5, item)]
    docs = stage_input(spark, scratch, leaked + [(None if i % 2 else 5, text) for i, text in enumerate(clean)])
    assert docs.count() == 42
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()
    assert sorted(r.text for r in kept) == sorted(clean)


def test_the_whole_pipeline_returns_documents_with_shards(spark, scratch):
    texts = [(None if i % 3 else i, " ".join(random.Random(i).sample(prose(i, 300).split(), 80)), "en", f"src{i % 5}", 0) for i in range(60)]
    spark.createDataFrame(texts + texts[:20], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(7, prose(999, 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    assert {r.text for r in out.select("text").collect()} <= {t[1] for t in texts} and out.count() > 0


def test_further_columns_keep_their_values(spark, scratch):
    names = ["copies", "row_number", "_words", "shard", "kept", "id"]
    rows = [(i, prose(i), "en", "src0", 0, *[i * 10 + k for k in range(len(names))]) for i in range(40)]
    spark.createDataFrame(rows, COLUMNS + "".join(f", {n} int" for n in names)).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(7, prose(999, 30))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = corpus_pipeline.run(spark, scratch)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", *names, "training_shard"]
    assert out.count() > 0 and all([r[n] for n in names] == [r["doc_id"] * 10 + k for k in range(len(names))] for r in out.collect())
