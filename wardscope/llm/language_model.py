"""Scoring texts by an n-gram language model of the corpus itself.

A word's probability is taken from the longest of triple, pair and single word that was seen
LEAST times in training, whatever the size of the corpus:

    p(w | u m) = n(u m w) / (n(u m) + PRIOR), else PRIOR / (n(u m) + PRIOR) * p(w | m)
    p(w | m)   = n(m w) / (n(m) + PRIOR),     else PRIOR / (n(m) + PRIOR) * p(w)
    p(w)       = (n(w) + 1) / (tokens + different words + 1)

Pairs and triples seen less often count as unseen. Every text starts after an end token, and its
first word has no triple.

Tokens are sent to one of many groups by a hash of their pair of words. Each group builds a trie
of its own n-grams inside its task and scores its tokens with it, so neither the counts nor
the trie pass through one place. As every term above belongs to one n-gram, a text's score is
the sum of what the groups return. Two things are known everywhere, because there cannot be many
of them: words that make up more than COMMON of all tokens, and n-grams so frequent that they would fill
a group (these are counted beforehand, and their tokens are spread out or scored at once).
The counts of all other words stay distributed and are joined to the texts that use them.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardscope.llm.elias_fano import NgramTrie
from wardscope.llm.labelled import held_out
from wardscope.llm.tables import read_table
from wardscope.llm.words import mix, text_blocks, word_hashes
from wardscope.session import new_work_dir

#: How often a pair or triple must occur to count as seen.
LEAST = 2
#: Weight of shorter n-grams, as a number of occurrences.
PRIOR = 2.0
#: Share of all tokens from which a word's count is sent to every task.
COMMON = 2.5e-7
#: Occurrences from which an n-gram is counted beforehand, or a millionth of all tokens if that is more.
CROWD = 200_000
#: Bytes of text for each group of tokens, and the least number of groups.
GROUP_BYTES, GROUPS = 8 << 20, 64
#: Hash of the token that ends every text.
END = np.uint64(1)
#: Positions packed at once.
_PACKED = 1 << 20
_PAIR_BITS = 40
#: Stands for a word that isn't common; its code is sent beside.
_RARE = np.uint32(0xFFFFFFFF)


def _squeeze(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, their first bytes together, then their second ones, and so on."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unsqueeze(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    parts = [np.zeros(0, dtype)]
    for cell in column.to_pylist():
        planes = np.frombuffer(pa.decompress(cell[8:], int.from_bytes(cell[:8], "little"), codec="zstd"), np.uint8)
        parts.append(planes.reshape(np.dtype(dtype).itemsize, -1).T.copy().reshape(-1).view(dtype))
    return np.concatenate(parts)


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of texts: token hashes, each text closed by END, and each text's first token."""
    for _, data, offsets in text_blocks(texts):
        words, first = word_hashes(data, offsets)
        yield np.insert(words, first[1:], END), first + np.arange(len(first))


def _ngrams(tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every token: the word before it, the one before that (0 for a text's first), and the code of its pair."""
    starts = first[:-1]
    context = np.roll(tokens, 1)
    context[starts] = END
    before = np.roll(context, 1)
    before[starts] = 0
    return context, before, mix(mix(context) + tokens)


def _triples(pairs: np.ndarray, before: np.ndarray) -> np.ndarray:
    return mix(pairs + mix(before + np.uint64(2)))


class _Counts:
    """Sorted codes with their counts."""

    def __init__(self, counts: DataFrame | None = None, least: float = 0.0):
        self.codes, self.n = np.zeros(0, np.uint64), np.zeros(0)
        if counts is not None:
            table = counts.where(F.col("n") >= F.lit(float(least))).select("code", "n").toArrow()
            codes = table.column(0).to_numpy().view(np.uint64)
            order = np.argsort(codes)
            self.codes, self.n = codes[order], table.column(1).to_numpy()[order].astype(np.float64)

    def of(self, codes: np.ndarray) -> np.ndarray:
        """Count of each code, or -1 if it is not among them."""
        if not len(self.codes):
            return np.full(len(codes), -1.0)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.n[at], -1.0)


def _count(texts: DataFrame, among: _Counts | None = None) -> DataFrame:
    """Count all words; or all pairs and triples made only of the words ``among``. Columns code and n."""
    shared = None if among is None else texts.sparkSession.sparkContext.broadcast(among)

    def codes(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
        if shared is None:
            return tokens
        known = shared.value.of(tokens) >= 0
        context, before, pairs = _ngrams(tokens, first)
        pair = known & np.where(context == END, True, np.roll(known, 1))
        triple = pair & (before > 0) & np.where(before == END, True, np.roll(known, 2))
        return np.concatenate([pairs[pair], _triples(pairs, before)[triple]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.unique(codes(*block), return_counts=True) for block in _tokens(batch.column(0))]
            if not parts:
                continue
            code, back = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            n = np.bincount(back, np.concatenate([p[1] for p in parts]), minlength=len(code)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(n)], names=["code", "n"])

    return texts.mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


class _Known:
    """What every task knows: the counts of common words and of crowded n-grams, and the number of all tokens and words."""

    def __init__(self, words: _Counts, crowded: _Counts, unit: float):
        self.words, self.crowded, self.unit = words, crowded, unit
        tags = crowded.codes & np.uint64((1 << _PAIR_BITS) - 1)
        order = np.argsort(tags)
        self.tags = _Counts()  # by the part of a code that is sent with a token
        self.tags.codes, self.tags.n = tags[order], crowded.n[order]

        # Common words are sent by their rank, which takes less room than their code.
        order = np.argsort(-words.n, kind="stable")
        self.ranked, self.ranked_n = words.codes[order], words.n[order]
        self.rank = np.empty(len(order), np.uint32)
        self.rank[order] = np.arange(len(order), dtype=np.uint32)

    def alone(self, n: np.ndarray) -> np.ndarray:
        return np.log10((np.maximum(n, 0) + 1) / self.unit)

    def ranks(self, codes: np.ndarray) -> np.ndarray:
        """Rank of each common word, and _RARE for other words."""
        if not len(self.rank):
            return np.full(len(codes), _RARE)
        at = np.minimum(np.searchsorted(self.words.codes, codes), len(self.rank) - 1)
        return np.where(self.words.codes[at] == codes, self.rank[at], _RARE)

    def words_of(self, ranks: np.ndarray, rare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes and counts of words from their ranks and the codes of the others, which have count -1."""
        codes, n, common = np.zeros(len(ranks), np.uint64), np.full(len(ranks), -1.0), ranks != _RARE
        codes[common], n[common] = self.ranked[ranks[common]], self.ranked_n[ranks[common]]
        codes[~common] = rare
        return codes, n


def _gain(pair: np.ndarray, triple: np.ndarray, word: np.ndarray, context: np.ndarray, goes_on: np.ndarray) -> np.ndarray:
    """What a token's pair and triple add to a score in which all n-grams are unseen, and take as the next token's context.

    ``pair`` and ``triple`` are log10 counts, minus infinity if unseen; ``word`` and ``context`` the log10 of
    p(w) and 1 / (n(m) + PRIOR).
    """
    prior = np.log10(PRIOR)
    added = np.where(triple > -np.inf, triple - 2 * prior - word - context, np.where(pair > -np.inf, pair - prior - word, 0.0))
    return added - np.where(goes_on, np.log10(10.0 ** pair + PRIOR), 0.0)


def _crowded(known: _Known, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """The n-grams of tokens, whether their pair is crowded, and whether their triple is too (or there is none)."""
    context, before, pairs = _ngrams(tokens, first)
    pair, triple = known.crowded.of(pairs), np.full(len(tokens), -1.0)
    some = np.flatnonzero((pair >= 0) & (before > 0))
    triple[some] = known.crowded.of(_triples(pairs[some], before[some]))
    return context, before, pairs, pair, triple, (pair >= 0) & ((triple >= 0) | (before == 0))


def _row_keys(ids: pa.Array, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row's id, or a hash of its words where it has none, and another hash of its words."""
    place = (np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first)) + 1).astype(np.uint64)
    twin = np.add.reduceat(mix(tokens + mix(place)), first[:-1]).view(np.int64)
    missing = np.asarray(ids.is_null())
    return np.where(missing, twin, np.asarray(ids.fill_null(0))), (twin >> 33).astype(np.int32) * 2 + missing


def _log(n: np.ndarray) -> np.ndarray:
    return np.log10(np.maximum(n, 1e-300), where=n > 0, out=np.full(len(n), -np.inf))


def _text_rows(rows: DataFrame, shared) -> DataFrame:
    """A row of sums for each text, as if no n-gram had been seen, and one for each different word of it that isn't common."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            done = 0
            for tokens, first in _tokens(batch.column(1)):
                texts = len(first) - 1
                ids = batch.column(0).slice(done, texts)
                done += texts
                row, twin = _row_keys(ids, tokens, first)
                n = known.words.of(tokens)
                alone = np.where(n >= 0, known.alone(n), 0.0)
                score = alone - np.where(n >= 0, np.log10(np.maximum(n, 0) + PRIOR), 0.0) + 2 * np.log10(PRIOR)
                score[first[:-1]] -= np.log10(PRIOR)
                context, _, _, pair, triple, whole = _crowded(known, tokens, first)
                at = np.flatnonzero(whole)
                if len(at):
                    score[at] += _gain(_log(pair[at]), _log(triple[at]), alone[at], -np.log10(np.maximum(known.words.of(context[at]), 0) + PRIOR),
                                       tokens[at] != END)
                length = np.diff(first)
                owner = np.repeat(np.arange(texts), length)[n < 0]
                order = np.lexsort((tokens[n < 0], owner))
                owner, rest = owner[order], tokens[n < 0][order]
                begin = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(rest, prepend=np.uint64(0)) != 0))
                # A text's own row carries a code that spreads over the join and matches no word.
                all_of = np.concatenate([np.arange(texts), owner[begin]])
                code = np.concatenate([mix(row.view(np.uint64) + np.uint64(3)), rest[begin]]).view(np.int64)
                times = np.concatenate([np.zeros(texts, np.int64), np.diff(np.append(begin, len(rest)))]).astype(np.int32)
                sums = np.stack([length, np.add.reduceat((n > 0).astype(float), first[:-1]),
                                 np.add.reduceat(alone, first[:-1]), np.add.reduceat(score, first[:-1])], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[all_of]), pa.array(twin[all_of]), pa.array(code), pa.array(times), pa.array(times), pa.array(times),
                     ids.take(pa.array(all_of)), pa.array(list(sums) + [None] * len(begin), pa.list_(pa.float64()))],
                    names=["row", "twin", "code", "times", "word", "context", "id", "sums"])

    return rows.select("id", "text").mapInArrow(
        read, "row long, twin int, code long, times int, word int, context int, id long, sums array<double>")


def _packed_tokens(rows: DataFrame, shared, groups: int) -> DataFrame:
    """The tokens of all texts, packed into one row for each group and some texts."""
    def pack(parts: list[tuple]) -> pa.RecordBatch:
        row, twin, learns, length, group, word, context, before, codes, contexts = (np.concatenate(column) for column in zip(*parts))
        text = np.repeat(np.arange(len(row)), length)
        order = np.argsort(group, kind="stable")
        cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
        columns = []
        for at in np.split(order, cuts[1:]):
            texts, sizes = np.unique(text[at], return_counts=True)
            columns.append((int(group[at[0]]), *map(_squeeze, (
                row[texts], twin[texts], learns[texts], sizes.astype(np.uint32), word[at], context[at], before[at],
                codes[at][word[at] == _RARE], contexts[at][context[at] == _RARE]))))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64() if k == 0 else pa.binary()) for k, c in enumerate(zip(*columns))],
            names=["group", "row", "twin", "learns", "sizes", "word", "context", "before", "rare_words", "rare_contexts"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            done, held, parts = 0, 0, []
            for tokens, first in _tokens(batch.column(1)):
                texts = len(first) - 1
                ids, learns = (batch.column(k).slice(done, texts) for k in (0, 2))
                done += texts
                row, twin = _row_keys(ids, tokens, first)
                context, before, pairs, pair, _, whole = _crowded(known, tokens, first)
                word, preceding = known.ranks(tokens), known.ranks(before)
                # Ranks are below 2 ** 31, and the hashes of other words are not. 0: no word before the pair.
                preceding = np.where(preceding == _RARE, (mix(before) >> np.uint64(32)).astype(np.uint32) | np.uint32(1 << 31), preceding + np.uint32(1))
                preceding[before == 0] = 0
                # Tokens of a crowded pair are spread by their triples, over groups of their own.
                group = np.where(pair >= 0, _triples(pairs, before) % np.uint64(groups) + np.uint64(groups),
                                 (pairs >> np.uint64(_PAIR_BITS)) % np.uint64(groups)).astype(np.int64)
                keep = ~whole
                length = np.add.reduceat(keep.astype(np.int64), first[:-1])
                parts.append((row, twin, np.asarray(learns.to_numpy(zero_copy_only=False)).astype(np.uint8), length,
                              group[keep], word[keep], known.ranks(context[keep]), preceding[keep], tokens[keep], context[keep]))
                held += len(tokens)
                if held >= _PACKED:
                    yield from [pack(parts)] if any(len(p[4]) for p in parts) else []
                    held, parts = 0, []
            if any(len(p[4]) for p in parts):
                yield pack(parts)

    return rows.mapInArrow(read, "group long, row binary, twin binary, learns binary, sizes binary, word binary, "
                                 "context binary, before binary, rare_words binary, rare_contexts binary")


def _group_gains(packed: DataFrame, shared, groups: int) -> DataFrame:
    """What the n-grams of each group add to each text. Rows with a code take back what was added for a word that isn't common."""
    def weigh(table: pa.Table) -> pa.Table:
        known = shared.value
        column = lambda name, dtype: _unsqueeze(table.column(name), dtype)
        row, twin, before = column("row", np.int64), column("twin", np.int32), column("before", np.uint32)
        text = np.repeat(np.arange(len(row)), column("sizes", np.uint32))
        learns = column("learns", np.uint8)[text] > 0
        word, n = known.words_of(column("word", np.uint32), column("rare_words", np.uint64))
        context, n_context = known.words_of(column("context", np.uint32), column("rare_contexts", np.uint64))
        pairs = (mix(mix(context) + word) & np.uint64((1 << _PAIR_BITS) - 1)).astype(np.int64)
        with tempfile.TemporaryDirectory() as folder:
            NgramTrie.of(pairs[learns], before[learns], 1 << _PAIR_BITS, LEAST).save(folder)
            pair, triple = NgramTrie.open(folder).counts(pairs, before)
        if table.column("group")[0].as_py() >= groups:
            pair = _log(known.tags.of(pairs.astype(np.uint64)))
        gains = _gain(pair, triple, np.where(n < 0, 0.0, known.alone(n)),
                      np.where(n_context < 0, 0.0, -np.log10(np.maximum(n_context, 0) + PRIOR)), word != END)
        # Where an n-gram was seen, the words that aren't common have to be taken back.
        rows = [(np.arange(len(row)), np.zeros(len(row), np.int64), np.zeros(len(row), np.int32), np.zeros(len(row), np.int32))]
        for is_word, codes, hit in ((True, word, (n < 0) & (pair > -np.inf)), (False, context, (n_context < 0) & (triple > -np.inf))):
            back = np.full(int(hit.sum()), -1, np.int32)
            none = np.zeros_like(back)
            rows.append((text[hit], codes[hit].view(np.int64), *((back, none) if is_word else (none, back))))
        owner, code, word, context = (np.concatenate(part) for part in zip(*rows))
        gain = np.concatenate([np.bincount(text, gains, len(row)), np.zeros(len(owner) - len(row))])
        return pa.table({"row": row[owner], "twin": twin[owner], "code": pa.array(code, mask=np.arange(len(owner)) < len(row)),
                         "word": word, "context": context, "gain": gain.astype(np.float32)})

    return packed.groupBy("group").applyInArrow(weigh, "row long, twin int, code long, word int, context int, gain float")


def _stored(table: DataFrame, name: str) -> DataFrame:
    """The table written below the checkpoint folder, compressed, and read from there."""
    path = new_work_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def score(docs: DataFrame, learns: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text by a model of those for which ``learns`` is true.

    Returns id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (words alone)
    and score (the model's log10 probability), a row for each row of ``docs``. A null text counts
    as empty and has its end token only. Without any text to learn from, all tokens are unseen.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    training = rows.where("learns").select("text")
    counts = _stored(_count(training), "word-counts")
    total, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = max(GROUPS, size // GROUP_BYTES)
    crowd = max(CROWD, total * 1e-6)
    frequent = _Counts(counts, crowd)
    crowded = _Counts(_count(training, frequent), crowd) if len(frequent.codes) else _Counts()
    unit = float(total + different + 1)
    # The words of a crowded n-gram are common too.
    common = _Counts(counts, min(total * COMMON, crowd))
    shared = docs.sparkSession.sparkContext.broadcast(_Known(common, crowded, unit))

    gains = _stored(_group_gains(_packed_tokens(rows, shared, groups), shared, groups), "ngram-gains")
    n = F.coalesce("n", F.lit(0))
    alone = F.log10((n + 1) / F.lit(unit))
    taken_back = gains.where("code IS NOT NULL").select("row", "twin", "code", F.lit(0).alias("times"), "word", "context")
    words = _text_rows(rows, shared).unionByName(taken_back, allowMissingColumns=True).join(counts, "code", "left").select(
        "row", "twin", "id", "sums", F.when(n > 0, F.col("times")).otherwise(0).alias("known"), (F.col("times") * alone).alias("base"),
        (F.col("word") * alone - F.col("context") * F.log10(n + PRIOR)).alias("gain"))
    # Rows alike in id and words are summed together, then given back as many as they were.
    whole = words.unionByName(gains.where("code IS NULL").select("row", "twin", "gain"), allowMissingColumns=True).groupBy("row", "twin").agg(
        F.any_value("id", True).alias("id"), F.any_value("sums", True).alias("sums"), F.count("sums").alias("copies"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("known", "base", "gain")])
    share = lambda name: F.col(name) / F.col("copies")
    return whole.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        "id", F.col("sums")[0].cast("long").alias("n_tokens"), (F.col("sums")[1] + share("known")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("sums")[2] + share("base")).alias("base_score"),
        (F.col("sums")[3] + share("gain")).alias("score"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model of six sevenths of them: doc_id, held_out
    (by a hash of the id), n_tokens, n_known, train_tokens, base_score and score (log10)."""
    held = lambda key: held_out(F.col(key), 7, 2)
    return score(read_table(spark, folder, "documents"), ~held("doc_id")).select(
        F.col("id").alias("doc_id"), held("id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
