"""The filter audit against filters applied one after another, for every order."""

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa

from wardscope.llm import filter_audit as audit


def _counts(text: str) -> dict:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"words": len(words), "distinct_words": len(set(words)), "capitals": len(re.findall("[A-Z]", text)),
            "chars": len(text), "symbols": len(re.findall(r"[#$%&*|]", text))}


def test_counts_match_plain_ones_at_the_edges_of_texts():
    texts = ["", "a", "a", " a", "a ", "É ÉA é", None, "x|y # $", "Ab Ab ab\tAb\n", "\U0001f600", " ", "end", "start " * 300_000, "z"]
    for part in (texts, texts[3:], [], [None], [""]):
        got = audit.count_texts(pa.array(part, pa.string()))
        assert got.to_pylist() == [_counts(t or "") for t in part]


def _plain(docs, labels):
    seen, rows = set(), {}
    for key, text, source in sorted(docs, key=lambda d: d[0]):
        c, text = _counts(text or ""), text or ""
        fails = {name for name, rule in audit.FILTERS.items() if rule({k: v for k, v in c.items()})}
        fails |= {"E"} if text in seen else set()
        seen.add(text)
        rows.setdefault(source or "", []).append((fails, *labels.get(key, (0, 0))))
    want = {}
    for part, all_rows in rows.items():
        shapley, steps = Counter(), {}
        for order in permutations("ABCDE"):
            left, gone = all_rows, []
            for step, name in enumerate(order, start=1):
                out = [r for r in left if name in r[0]]
                redundant = sum(name in r[0] for r in gone)
                left, gone = [r for r in left if name not in r[0]], gone + out
                shapley[name] += len(out)
                steps["".join(order), step] = (len(left), len(out), redundant, sum(r[0] == {name} for r in all_rows),
                                               sum(r[1] == 1 for r in out), sum(r[2] == 1 for r in out))
        want |= {(part, *k): (*v, shapley[k[0][k[1] - 1]]) for k, v in steps.items()}
    return want


def test_every_order_matches_filters_applied_one_by_one(spark, scratch):
    rng = random.Random(4)
    texts = ["", None, "few words", "MANY CAPITALS " * 120, " ".join(f"w{i}" for i in range(250)), "price $5 " * 10,
             " ".join(f"w{i} #{i}" for i in range(150)), "same " * 300]
    docs = [(i, rng.choice(texts), rng.choice(["web", "books", None, ""])) for i in range(150)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)}
    spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, source string, fails int").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    got = audit.document_filter_audit(spark, scratch).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == _plain(docs, labels) and len(got) == 3 * 600


def test_repeated_and_missing_ids_keep_one_original(spark):
    docs = spark.createDataFrame([(1, "a", "s"), (1, "a", "s"), (None, "a", "s"), (None, "b", "s"), (None, "b", "t")],
                                 "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    failed = {(r["part"], r["fails"]): r["n"] for r in audit.failures(docs, labels).collect() if r["n"]}
    assert failed == {("s", 1): 2, ("s", 17): 2, ("t", 17): 1}
    assert audit.interactions(audit.failures(docs.limit(0), labels), "ABCDE").count() == 0
