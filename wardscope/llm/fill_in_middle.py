"""Fill-in-the-middle training texts: prefix, middle and suffix rearranged around marks.

A model trained on them learns to write what belongs between two given parts. Texts are cut
between words. One match of a repeated group covers the whole text, and the regex library keeps
the end of every repetition, which gives the number of places to cut and both cuts at once.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscope.llm.tables import read_table

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Percentage of texts that are rearranged, and of these, the percentage with the suffix in front.
RATE, SUFFIX_FIRST = 50, 80

#: A word with the white space before it, or white space at the end.
_UNITS = regex.compile(r"([\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)*+")
_WORD_END = regex.compile(r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
#: Characters matched at once. A kept repetition takes about 200 bytes, so longer texts are matched in
#: parts, each up to the next end of a word.
PART_CHARS = 1_000_000


def unit_ends(text: str) -> list[int]:
    """Where each unit of a text ends, in code points."""
    if len(text) <= PART_CHARS:
        return _UNITS.fullmatch(text).ends(1)
    ends, start = [], 0
    while start < len(text):
        cut = _WORD_END.search(text, start + PART_CHARS)
        stop = cut.start() if cut else len(text)
        ends += _UNITS.fullmatch(text, start, stop).ends(1)
        start = stop
    return ends


def _cut(text: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    counts, firsts, seconds = [], [], []
    for value, a, b in zip(text, one.to_pylist(), two.to_pylist()):
        ends = [0, *unit_ends(value.as_py() or "")]
        a, b = sorted((a % len(ends), b % len(ends)))
        counts.append(len(ends) - 1)
        firsts.append(ends[a])
        seconds.append(ends[b])
    return pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in (counts, firsts, seconds)], names=["n", "first", "second"])


def rearranged(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42) -> DataFrame:
    """Rearrange a share of the texts: id, n, form, prefix_chars, middle_chars and output, a row for each row.

    ``n`` is the number of units, ``form`` is plain, psm (prefix, suffix, middle) or spm (suffix first),
    and both lengths are null for plain texts. Seed and id decide, so the same row always gets the
    same result. Null texts count as empty; these and texts that hold a mark stay plain.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    cut = F.arrow_udf(_cut, "n long, first long, second long")
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), *[
        d.alias(f"draw{i}") for i, d in enumerate(draws)]).withColumn("cut", cut("text", "draw0", "draw1"))
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | F.contains("text", F.lit(mark))
    form = (F.when((F.col("text") == "") | marked | (F.col("draw2") % 100 >= RATE), "plain")
            .when(F.col("draw3") % 100 < SUFFIX_FIRST, "spm").otherwise("psm"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text"))
    before_prefix, before_suffix, before_middle = map(F.lit, MARKS)
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(before_prefix, prefix, before_suffix, suffix, before_middle, middle))
              .otherwise(F.concat(before_suffix, suffix, before_prefix, prefix, before_middle, middle)))
    moved = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        "id", "cut.n", "form", F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"), output.alias("output"))


def restored(output: str | Column, form: str | Column) -> Column:
    """The text that was rearranged. Marks are unambiguous, since texts that hold one stay plain."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    prefix, suffix, middle = MARKS

    def between(start: str, end: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(start), F.lit(2)), F.lit(end), F.lit(1))

    last = F.split_part(output, F.lit(middle), F.lit(2))
    return (F.when(form == "psm", F.concat(between(prefix, suffix), last, between(suffix, middle)))
            .when(form == "spm", F.concat(between(prefix, middle), last, between(suffix, prefix))).otherwise(output))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's cuts and form, with sha256 digests of the rearranged text and of the text restored from it."""
    done = rearranged(read_table(spark, folder, "documents"))
    return done.select(F.col("id").alias("doc_id"), "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(restored("output", "form").cast("binary"), 256).alias("restored_sha256"))
