"""Quality rules as weak supervision.

Each rule looks at simple counts of a text and votes for it, against it, or abstains.
Expectation-maximisation over how often each combination of votes occurs estimates how
reliable every rule is, without labels, and gives each combination a probability that its
texts are good. A text is kept by that probability rather than by passing every rule.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscope.llm.tables import bind, read_table, word_array

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: A text on which no rule has an opinion is kept.
KEEP_ABOVE = 0.5
START_ACCURACY = 0.9


def _repeated_words(words: Column) -> Column:
    """Number of words inside windows of five words that occur twice or more in the text."""
    def covered(hashes: Column) -> Column:
        # Sorting (hash, place) brings equal windows together; their places, sorted again,
        # give the words covered: up to the next repeated window, five at most.
        def places(pairs: Column) -> Column:
            equal = lambda p, q: F.coalesce(F.get(pairs, q)["h"] == p["h"], F.lit(False))
            found = F.filter(pairs, lambda p, i: equal(p, i - 1) | equal(p, i + 1))
            return F.array_sort(F.transform(found, lambda p: p["i"]))
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        found = bind(pairs, places)
        total = lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0), lambda a, b: a + b)
        return bind(found, total)

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    repeated = bind(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW, repeated).otherwise(0)


def text_counts(docs: DataFrame, text: str = "text", prefix: str = "") -> DataFrame:
    """Add exact counts over each whole text; a null text counts as empty.

    n_words; word_chars (characters in words); n_symbols; n_dup_lines (lines with a word that
    equal an earlier line); n_repeat_words (words in five-word windows found twice or more);
    n_lines (with a word) and n_lower (lower-case letters, and letters and marks of scripts without case).
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.col("_words")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.length(whole) - F.length(F.translate(whole, SYMBOLS, "")),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": bind(words, _repeated_words),
        "n_lines": F.size(lines),
        "n_lower": F.length(whole) - F.length(F.regexp_replace(whole, r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "")),
    }
    return (docs.withColumn("_words", word_array(F.col(text)))
            .withColumns({prefix + name: count.cast("long") for name, count in counts.items()}).drop("_words"))


def rule_votes(prefix: str = "") -> dict[str, Column]:
    """The rules over the columns of :func:`text_counts`: 1 for, -1 against, 0 abstain."""
    n = {k: F.col(prefix + k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                        "n_lines", "n_lower")}
    words, chars = F.greatest(n["n_words"], F.lit(1)), F.greatest(n["word_chars"], F.lit(1))
    against = lambda share, limit: F.when(share >= limit, -1).otherwise(0)
    length = chars / words
    return {
        "symbols": against(n["n_symbols"] / words, 0.25),
        "letters": F.when(n["n_lower"] / chars >= 0.9, 1).when(n["n_lower"] / chars < 0.5, -1).otherwise(0),
        "repetition": against(n["n_repeat_words"] / words, 0.2),
        "repeated_lines": F.when(n["n_lines"] < 3, 0).otherwise(against(n["n_dup_lines"] / n["n_lines"], 0.3)),
        "word_length": F.when(length.between(2, 15), 0).otherwise(-1),
    }


def estimate_posteriors(patterns: Mapping[Sequence[int], int], rounds: int = 50) -> dict[Sequence[int], float]:
    """Probability that texts with each combination of votes are good.

    ``patterns`` counts the texts of each combination. Every rule has an accuracy: the share
    of its votes that are right. Expectation steps weigh the votes by their rules' accuracies;
    maximisation steps set these to the agreement with the outcome, beside as much belief in
    START_ACCURACY as one vote in ten. A text on which all rules abstain stays at one half.
    """
    good = dict.fromkeys(patterns, 0.5)
    accuracy = [START_ACCURACY] * len(next(iter(patterns), ()))
    for _ in range(rounds):
        weight = [math.log(a / (1 - a)) for a in accuracy]
        good = {p: 1 / (1 + math.exp(-sum(w * v for w, v in zip(weight, p)))) for p in patterns}
        for rule in range(len(accuracy)):
            votes = sum(n for p, n in patterns.items() if p[rule])
            right = sum(n * (good[p] if p[rule] > 0 else 1 - good[p]) for p, n in patterns.items() if p[rule])
            believed = 1 + votes / 10
            accuracy[rule] = min(max((right + START_ACCURACY * believed) / (votes + believed), 0.5), 0.999)
    return good


def with_posterior(voted: DataFrame, votes: Sequence[str], into: str = "quality_probability") -> DataFrame:
    """Add the posterior of each row's votes, estimated over all rows.

    Only counts per combination reach the driver: at most three to the power of the rules.
    """
    patterns = {tuple(row[:-1]): row[-1] for row in voted.groupBy(*votes).count().collect()}
    posterior = estimate_posteriors(patterns)
    if not posterior:
        return voted.withColumn(into, F.lit(None).cast("double"))
    label = lambda p: ",".join(map(str, p))
    table = F.create_map(*[F.lit(x) for p, good in posterior.items() for x in (label(p), float(good))])
    return voted.withColumn(into, F.element_at(table, F.concat_ws(",", *votes)))


def base_failure(prefix: str = "") -> Column:
    """Texts that fail outright: under ten words, or over a fifth of them in repeats."""
    words, repeats = F.col(f"{prefix}n_words"), F.col(f"{prefix}n_repeat_words")
    return (words < 10) | (100 * repeats > 20 * words)


def _with_verdict(voted: DataFrame, votes: Sequence[str], prefix: str = "") -> DataFrame:
    judged = with_posterior(voted, votes, f"{prefix}quality_probability").withColumn(f"{prefix}base_failed", base_failure(prefix))
    good = F.col(f"{prefix}quality_probability") >= KEEP_ABOVE
    return judged.withColumn(f"{prefix}kept", ~F.col(f"{prefix}base_failed") & good)


def good_rows(docs: DataFrame, number: str, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is kept, each with a number of its own.

    Every row is judged where it is read, so ids play no part. Texts are counted twice: once
    to learn how reliable the rules are, and once to choose.
    """
    # The number also keeps the filter from moving below the counts and repeating them.
    counted = text_counts(docs, text, "_").withColumn(number, F.monotonically_increasing_id())
    votes = {f"_vote_{name}": vote for name, vote in rule_votes("_").items()}
    return _with_verdict(counted.withColumns(votes), list(votes), "_").where("_kept").select(*docs.columns, number)


def judged_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts, votes, posterior and verdict of every text, one row per row of ``docs``.

    Null and empty texts have no words and fail. Repeated rows are judged alike. The counts
    are checkpointed, so each text is read once.
    """
    counted = text_counts(docs.select(key, text), text).drop(text)
    votes = {f"vote_{name}": vote for name, vote in rule_votes().items()}
    return _with_verdict(counted.withColumns(votes).checkpoint(), list(votes))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict of every document: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, then the posterior and the votes."""
    judged = judged_documents(read_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
             "quality_probability"]
    return judged.select(*first, *[c for c in judged.columns if c.startswith("vote_")])
