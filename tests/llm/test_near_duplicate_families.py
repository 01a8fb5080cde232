"""Near duplicates within a large family of texts from one template, against brute force."""

import random

from wardscope.llm import near_duplicates as near_duplicates_module
from wardscope.llm.near_duplicates import near_duplicates


def _changed(words, n, rng):
    words = list(words)
    for place in rng.sample(range(len(words)), n):
        words[place] = f"v{rng.randrange(10**9)}"
    return words


def _set(words):
    return {tuple(words[i: i + 4]) for i in range(len(words) - 3)}


def _components(sets):
    group = list(range(len(sets)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                one, two = sorted((root(i), root(j)))
                group[two] = one
    return [root(i) for i in range(len(sets))]


def test_pairs_within_a_family_are_found(spark):
    far, near = 10, 8
    rng, texts = random.Random(far), []
    for _ in range(120):
        one = _changed([f"t{i}" for i in range(400)], far, rng)
        texts += [one, _changed(one, near, rng)]
    want = _components([_set(t) for t in texts])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["id"]: r["component_id"] for r in near_duplicates(docs, size=4).collect()}
    assert sum(got[i] == want[i] for i in range(len(texts))) >= 0.99 * len(texts)
    assert sum(got[i] == got[i + 1] for i in range(0, len(texts), 2)) >= 0.99 * sum(
        want[i] == want[i + 1] for i in range(0, len(texts), 2))


def test_ever_shorter_copies_stay_linked(spark):
    words = [f"w{i}" for i in range(400)]
    docs = spark.createDataFrame([(n, " ".join(words[:n])) for n in range(400, 200, -20)], "doc_id long, text string")
    assert {r["component_id"] for r in near_duplicates(docs, size=4).collect()} == {220}


def test_no_link_of_a_family_is_missed(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "BLOCK_TEXTS", 60)  # so that the family takes several blocks
    rng = random.Random(5)
    texts = [_changed([f"t{i}" for i in range(200)], rng.randrange(1, 9), rng) for _ in range(300)]
    want = _components([_set(t) for t in texts])
    assert 20 < len(set(want)) < 280
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["id"]: r["component_id"] for r in near_duplicates(docs, size=4).collect()}
    assert got == dict(enumerate(want))


def test_pairs_just_above_the_similarity_are_linked(spark):
    # Made-up texts at 80.2 %, chosen because the partial keys they share all stand in the same half of the list.
    rows = []
    for n in (2507, 3517, 21437, 27757, 33733, 41914, 47303, 50030, 53904, 59719):
        words = [f"{n}w{i}" for i in range(76)]
        rows += [(2 * n, " ".join(words)), (2 * n + 1, " ".join(words[:30] + ["x"] + words[31:60] + ["y"] + words[61:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["id"]: r["component_id"] for r in near_duplicates(docs, size=4).collect()}
    assert got == {i: i - i % 2 for i, _ in rows}


def test_similar_texts_that_meet_in_no_table_are_linked(spark):
    # Made-up texts at exactly 80 %, chosen because each pair shares fewer than two partial keys.
    rows = []
    for n in (374455, 675307, 898223, 3762426):
        words = [f"{c}{n}" for c in "abcdefghi"]
        rows += [(2 * n, " ".join(words[:8])), (2 * n + 1, " ".join(words)), (2 * n + 10**8, " ".join(words[3:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 for i, _ in rows}


def test_a_shingle_of_a_large_family_pairs_its_texts_with_others_only(spark):
    # Families 1 (200 texts) and 2 (3 texts), and two texts that are alone; one component spans both families.
    rows = [(7, i, 100, 4 if i in (4, 5, 200) else i, 1 if i < 200 else 2 if i < 203 else i) for i in range(205)]
    rows[204] = (7, 204, 70, 204, 204)  # too short for the others
    shared = spark.createDataFrame(rows, "shingle long, id long, n long, component long, family long")
    got = [(r["id"], r["id_2"]) for r in near_duplicates_module._sharing_pairs(shared, 80).collect()]
    want = [(a[1], b[1]) for a in rows for b in rows if a[1] < b[1] and a[3] != b[3] and a[4] != b[4] and b[1] != 204]
    assert sorted(got) == sorted(want)
    assert len(got) < 4 * len(rows)


def test_texts_are_picked_without_a_shuffle(spark):
    texts = spark.range(-5000, 5000).selectExpr("id", "concat('text ', id) AS text")
    ids = spark.range(-5000, 5000, 7)
    picked = near_duplicates_module._picked(texts, ids)
    assert "Exchange" not in picked._jdf.queryExecution().executedPlan().toString()
    got, want = {r["id"] for r in picked.collect()}, set(range(-5000, 5000, 7))
    assert want <= got and len(got) < len(want) + 20
