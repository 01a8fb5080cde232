"""Fill-in-the-middle texts against a plain version that cuts unit by unit."""

import hashlib
import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardscope.llm import fill_in_middle as fim

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@given(st.text(alphabet="a \n\té <P>\U0001f600", max_size=60))
def test_units_are_those_found_one_by_one(text):
    assert fim.unit_ends(text) == [m.end() for m in UNIT.finditer(text)]


def test_texts_matched_in_parts_have_the_same_units(monkeypatch):
    text = "  one two\n\nthree   " + "x" * 50 + " é " * 20 + "   "
    whole = fim.unit_ends(text)
    for size in (1, 2, 7, 30):
        monkeypatch.setattr(fim, "PART_CHARS", size)
        assert fim.unit_ends(text) == whole


def _expected(key, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i: 8 * i + 8], 16) for i in range(4)]
    ends = [0] + [m.end() for m in UNIT.finditer(text)]
    a, b = sorted((ends[h[0] % len(ends)], ends[h[1] % len(ends)]))
    if not text or any(m in text for m in fim.MARKS) or h[2] % 100 >= 50:
        return key, len(ends) - 1, "plain", None, None, text
    p, m, s = text[:a], text[a:b], text[b:]
    spm = h[3] % 100 < 80
    return (key, len(ends) - 1, "spm" if spm else "psm", a, b - a,
            f"<S>{s}<P>{p}<M>{m}" if spm else f"<P>{p}<S>{s}<M>{m}")


def test_rearranged_texts_match_and_come_back(spark):
    texts = ["", None, "one", "   ", " two  words ", "tail <", "<S", "S> <P <M", "has <M> inside", "é ü \U0001f600 x y"]
    rows = [(i, texts[i % len(texts)]) for i in range(200)] + [(None, "no id here"), (3, "   "), (3, "   ")]
    rows += [(500 + i, "word " * 50_000) for i in range(4)]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in rows], "doc_id long, text string, output string")
    done = fim.rearranged(docs)
    got = done.select("*", fim.restored("output", "form").alias("back")).collect()
    assert sorted((tuple(r)[:6] for r in got), key=repr) == sorted((_expected(*r) for r in rows), key=repr)
    assert sorted(r["back"] for r in got) == sorted(t or "" for _, t in rows)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert fim.rearranged(docs.limit(0)).count() == 0


def test_documents_get_digests_of_both_texts(spark, scratch):
    rows = [(i, f"text number {i} of some words") for i in range(40)] + [(90, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = fim.rearranged_documents(spark, scratch)
    assert got.where(F.col("form").isNull()).count() == 0
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert {tuple(r) for r in got.collect()} == {(*_expected(*r)[:5], sha(_expected(*r)[5]), sha(r[1] or "")) for r in rows}
