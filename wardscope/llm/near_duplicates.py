"""Near-duplicate documents by minhash with tensored banding.

A text is the set of its distinct word shingles. Minhashes are drawn for a few partial keys,
and every two of them make a table key: 153 tables of four minhashes cost 36 minhash values a
text instead of 612. A pair that meets in any table is confirmed on the full sets, so minhashes
alone never make a link.

Groups of copies stay cheap. Texts with equal sets are one class from the start. Inside a
table, each class is first compared with one leader only: the class with the most company over all
tables, which stands closest to the others. Links then join into components.

Texts made from one template can all be a little too far from their leader and still hold near
duplicates among them. So the leaders that resemble each other and all their company form a family,
and where a family is not one component yet, every pair of its texts is compared, a block of texts
against another at a time. Two texts that meet in a table are thus always linked or compared.

Similar texts that meet in no table are rare, and are found without chance: whatever order all
shingles are put in, two texts at the similarity share one of the first that each of them holds
(prefix filtering). Frequent shingles come last in that order, so that few texts share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardscope.llm.tables import read_table
from wardscope.llm.words import mix, shingle_hashes, text_blocks, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 80
#: Partial keys of a text, and minhashes in each of them. A pair at similarity 0.8 shares two keys
#: or more, and so meets in some table, with probability 1 - 0.36**18 - 18 * 0.64 * 0.36**17 = 0.9999997.
PARTIAL_KEYS, MINHASHES = 18, 2
#: Leaders this similar (in percent) share a family.
RESEMBLANCE = 50
#: Texts and shingles in a block of a family, on average.
BLOCK_TEXTS, BLOCK_SHINGLES = 1000, 1_000_000
#: Shingles that are looked up in two blocks at once.
COLUMNS = 4096
#: One in so many texts tells which shingles are frequent. This sets their order only, never what is compared.
ORDER_TEXTS = 32
#: Frequent shingles are known by their last bits, so that their table has a fixed size.
ORDER_BITS = 22
#: Texts are picked by the last bits of their ids' hashes, from a table of fixed size (4 MB) that every task gets.
PICK_BITS = 25

_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, size=PARTIAL_KEYS * MINHASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _text_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: their shingles, each text's first index, and its distinct shingles
    one after another as an object array."""
    for _, data, offsets in text_blocks(texts):
        shingles, first = shingle_hashes(*word_hashes(data, offsets), size)
        sets = np.empty(len(first) - 1, dtype=object)
        for i in range(len(sets)):
            sets[i] = np.unique(shingles[first[i] : first[i + 1]])
        yield shingles, first, sets


def _partial_keys(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The partial keys of every text that has shingles, a row each."""
    starts = first[:-1][np.diff(first) > 0]
    lowest = [np.minimum.reduceat(shingles * m, starts) for m in _MULTIPLIERS]
    keys = []
    for at in range(0, len(lowest), MINHASHES):
        key = np.full(len(starts), at + 1, dtype=np.uint64)
        for part in lowest[at : at + MINHASHES]:
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + part)
        keys.append(key)
    return np.stack(keys, axis=1)


def signatures(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Set size, 128-bit set fingerprint and partial keys of every text.

    Columns: id, n_shingles, set_key and partial. The last two are null without words.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for shingles, first, sets in _text_sets(batch.column(1), size):
                sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
                full = np.flatnonzero(sizes)
                prints: list = [None] * len(sets)
                partial: list = [None] * len(sets)
                if len(full):
                    keys = _partial_keys(shingles, first).view(np.int64)
                    for row, i in enumerate(full):
                        one, two = mix(sets[i]).sum(), mix(sets[i] ^ np.uint64(0x5DEECE66D)).sum()
                        prints[i] = one.tobytes() + two.tobytes()
                        partial[i] = keys[row]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, len(sets)), pa.array(sizes), pa.array(prints, pa.binary()),
                    pa.array(partial, pa.list_(pa.int64()))], names=["id", "n_shingles", "set_key", "partial"])
                done += len(sets)

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        sign, "id long, n_shingles long, set_key binary, partial array<long>")


def _picked(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose id is in ``ids``, and a few others, without a shuffle of texts."""
    place = F.xxhash64("id").bitwiseAND((1 << PICK_BITS) - 1) + 1  # the first bit of a bitmap is number 1
    bitmaps = ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).toArrow()
    table = np.zeros((1 << PICK_BITS >> 15, 1 << 12), dtype=np.uint8)
    for bucket, bits in zip(bitmaps["bucket"].to_pylist(), bitmaps["bits"].to_pylist()):
        table[bucket - 1] = np.frombuffer(bits, dtype=np.uint8)
    sent = texts.sparkSession.sparkContext.broadcast(table.ravel())

    @F.arrow_udf("boolean")
    def wanted(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False) - 1
        return pa.array((sent.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return texts.where(wanted(place))


def _shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for _, _, sets in _text_sets(batch.column(1), size):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(sets)), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    names=["id", "shingles"])
                done += len(sets)

    return docs.mapInArrow(collect, "id long, shingles array<long>")


def _with_leaders(keyed: DataFrame) -> DataFrame:
    """Pairs (id, leader) from columns id, company and table_key: a leader for each table."""
    leaders = (keyed.groupBy("table_key").agg(F.max(F.struct("company", "id")).alias("top"), F.count("*").alias("n"))
               .where("n > 1").select("table_key", F.col("top.id").alias("leader")))
    return keyed.join(leaders, "table_key").where("id <> leader").select("id", "leader").distinct()


def candidate_links(classes: DataFrame) -> DataFrame:
    """Pairs (id, leader) of classes that share a table key, for confirmation.

    ``classes`` has columns id and partial. Partial keys that no other class has are dropped
    before the tables are formed.
    """
    halves = classes.select("id", F.explode("partial").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("company")).where("company > 1")
    company = halves.join(shared, "half").groupBy("id").agg(
        F.sum("company").alias("company"), F.sort_array(F.collect_list("half")).alias("halves"))
    pairs = F.flatten(F.transform("halves", lambda a, i: F.transform(
        F.slice("halves", i + 2, PARTIAL_KEYS), lambda b: F.xxhash64(a, b))))
    return _with_leaders(company.select("id", "company", F.explode(pairs).alias("table_key")))


def _compared(links: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """``links`` with both set sizes (n, n_leader), and whether the full sets reach the similarity (linked) and
    resemble each other (close)."""
    both = (links.join(sets.withColumnRenamed("shingles", "a"), "id")
            .join(sets.select(F.col("id").alias("leader"), F.col("shingles").alias("b")), "leader"))
    both = both.select("id", "leader", F.size("a").alias("n"), F.size("b").alias("n_leader"),
                       F.size(F.array_intersect("a", "b")).alias("common"))
    share = 100 * F.col("common") / (F.col("n") + F.col("n_leader") - F.col("common"))
    linked = 100 * F.col("common") >= similarity * (F.col("n") + F.col("n_leader") - F.col("common"))
    return both.select("id", "leader", "n", "n_leader", linked.alias("linked"), (share >= RESEMBLANCE).alias("close"))


def _families(compared: DataFrame, groups: DataFrame) -> DataFrame:
    """Columns id, component, family, texts (in the family) and blocks: their number, or 0 where nothing is left to compare.

    Texts that share a leader share a family. A text can be in several.
    """
    leaders = compared.select(F.col("leader").alias("id")).distinct()
    family = connected_components(compared.where("close").join(leaders, "id", "left_semi")).toDF("leader", "family")
    named = compared.join(family, "leader", "left").withColumn("family", F.coalesce("family", "leader"))
    members = named.select("id", "n", "family").union(named.select("leader", "n_leader", "family")).distinct()
    members = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    # The pair of a family of two is compared already.
    unsettled = (F.count("*") > 2) & (F.min("component") != F.max("component"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    sizes = members.groupBy("family").agg(F.count("*").alias("texts"), F.when(unsettled, blocks).otherwise(0).alias("blocks"))
    return members.join(sizes, "family").select("id", "component", "family", "texts", "blocks")


def _common(sets: list[np.ndarray], rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Number of shingles that each of the sets in ``rows`` shares with each of those in ``columns``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle, texts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = texts > 1
    place = np.where(shared, np.cumsum(shared) - 1, -1)[shingle]
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    common = np.zeros((len(rows), len(columns)), dtype=np.float32)
    for start in range(0, int(shared.sum()), COLUMNS):
        low, high = np.searchsorted(place, [start, start + COLUMNS])
        held = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        held[owner[low:high], place[low:high] - start] = 1
        common += held[rows] @ held[columns].T
    return common


def _block_links(families: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Pairs (id, leader) of components that hold a pair of texts of one family at the similarity."""
    def compare(texts: pa.Table) -> pa.Table:
        block, component = texts["block"].to_numpy(), texts["component"].to_numpy()
        shingles = texts["shingles"].combine_chunks()
        ends, values = shingles.offsets.to_numpy(), shingles.values.to_numpy()
        held = [values[a:b] for a, b in zip(ends[:-1], ends[1:])]
        rows, columns = np.flatnonzero(block == texts["one"][0].as_py()), np.flatnonzero(block == texts["two"][0].as_py())
        common, size = _common(held, rows, columns), np.diff(ends)
        union = size[rows][:, None] + size[columns] - common
        one, two = np.nonzero((100 * common >= similarity * union) & (component[rows][:, None] != component[columns]))
        pairs = np.unique(np.sort(np.stack([component[rows[one]], component[columns[two]]], axis=1), axis=1), axis=0)
        return pa.table({"id": pairs[:, 0], "leader": pairs[:, 1]})

    dealt = families.where("blocks > 0").withColumn("block", F.expr("pmod(xxhash64(id), blocks)")).join(sets, "id")
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.select("family", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "component",
                      "shingles").groupBy("family", "one", "two").applyInArrow(compare, "id long, leader long")


def _frequent_shingles(texts: DataFrame, classes: DataFrame, size: int) -> np.ndarray:
    """For all values of a shingle's last bits, whether such a shingle is in several of the drawn texts."""
    drawn = F.pmod(F.xxhash64("id"), F.lit(ORDER_TEXTS)) == 0
    sets = _shingle_sets(texts.where(drawn).join(classes.where(drawn), "id", "left_semi"), size)
    several = sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().where("count > 1")
    bits = several.select(F.col("shingle").bitwiseAND((1 << ORDER_BITS) - 1).cast("int").alias("bits")).distinct().toArrow()
    frequent = np.zeros(1 << ORDER_BITS, dtype=bool)
    frequent[bits["bits"].to_numpy()] = True
    return frequent


def _first_shingles(texts: DataFrame, frequent: np.ndarray, size: int, similarity: int) -> DataFrame:
    """The first shingles of every text, of which it shares one with any text at the similarity: id, shingles."""
    table = texts.sparkSession.sparkContext.broadcast(frequent)

    def first(shingles: np.ndarray) -> np.ndarray:
        late = table.value[shingles & np.uint64((1 << ORDER_BITS) - 1)]
        must_share = -(-similarity * len(shingles) // 100)
        return np.concatenate([shingles[~late], shingles[late]])[: len(shingles) - must_share + 1].view(np.int64)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for _, _, sets in _text_sets(batch.column(1), size):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(sets)), pa.array([first(s) for s in sets], pa.list_(pa.int64()))],
                    names=["id", "shingles"])
                done += len(sets)

    return texts.mapInArrow(pick, "id long, shingles array<long>")


def _sharing_pairs(shared: DataFrame, similarity: int) -> DataFrame:
    """Pairs of texts (id, id_2, n, n_2) for every shingle they share, if their sizes allow the similarity.

    ``shared`` has columns shingle, id, n, component and family. Pairs of one component or family are left out.
    The family that most holders of a shingle belong to is met by the other holders only, so a large family
    costs no more than its texts.
    """
    holders = shared.withColumn("holders", F.count("*").over(Window.partitionBy("shingle", "family")))
    holders = holders.withColumn("main", F.max(F.struct("holders", "family")).over(Window.partitionBy("shingle"))["family"])
    one = holders.where("family <> main").drop("holders")
    two = holders.select(*(F.col(name).alias(f"{name}_2") for name in shared.columns))
    return one.join(two, F.col("shingle") == F.col("shingle_2")).where(
        (F.col("family") != F.col("family_2")) & (F.col("component") != F.col("component_2"))
        & ((F.col("id") < F.col("id_2")) | (F.col("family_2") == F.col("main")))
        & (100 * F.least("n", "n_2") >= similarity * F.greatest("n", "n_2"))
    ).select(F.least("id", "id_2").alias("id"), F.greatest("id", "id_2").alias("id_2"),
             F.least("n", "n_2").alias("n"), F.greatest("n", "n_2").alias("n_2"))


def _unmet_links(texts: DataFrame, classes: DataFrame, groups: DataFrame, families: DataFrame, size: int,
                 similarity: int) -> DataFrame:
    """Pairs (id, leader) at the similarity that meet in no table and are in different groups.

    ``classes`` has columns id, n_shingles and partial.
    """
    first = _first_shingles(_picked(texts, classes), _frequent_shingles(texts, classes, size), size, similarity)
    held = first.select("id", F.explode("shingles").alias("shingle"))
    shared = held.withColumn("texts", F.count("*").over(Window.partitionBy("shingle"))).where("texts > 1").drop("texts")
    # All pairs of a family are settled. A text without one is its own: no family has its id, which is no leader's.
    largest = families.groupBy("id").agg(F.max(F.struct("texts", "family"))["family"].alias("family"))
    members = classes.select("id", F.col("n_shingles").alias("n")).join(groups, "id", "left").join(largest, "id", "left").select(
        "id", "n", F.coalesce("component", "id").alias("component"), F.coalesce("family", "id").alias("family"))
    # Beyond its first shingles, a text has one less than it must share.
    most = F.col("count") + F.ceil(similarity * F.col("n_2") / 100) - 1
    pairs = _sharing_pairs(shared.join(members, "id"), similarity).groupBy("id", "id_2", "n", "n_2").count().where(
        (100 + similarity) * most >= similarity * (F.col("n") + F.col("n_2")))
    keys = classes.select("id", "partial")
    unmet = (pairs.select("id", F.col("id_2").alias("leader")).join(keys, "id").join(keys.toDF("leader", "partial_2"), "leader")
             .where(F.size(F.array_intersect("partial", "partial_2")) < 2).select("id", "leader").distinct().checkpoint())
    wanted = unmet.select("id").union(unmet.select("leader"))
    sets = _shingle_sets(_picked(texts, wanted), size).dropDuplicates(["id"])
    return _compared(unmet, sets, similarity).where("linked").select("id", "leader")


def connected_components(links: DataFrame, one: str = "id", two: str = "leader") -> DataFrame:
    """Smallest id reachable from every linked id, as columns id and component.

    Alternates two steps until nothing changes: every node hands its smallest neighbour first
    to its larger and then to its smaller neighbours. Each is an aggregation and a join, so no
    node's neighbours are gathered, and rounds grow with the logarithm of a component's size.
    """
    ends = links.select(F.greatest(one, two).alias("u"), F.least(one, two).alias("v")).where("u <> v").distinct().checkpoint()
    state = ends.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    while state[0]:
        both = ends.union(ends.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        # Larger neighbours v > u of u move to u's smallest neighbour.
        large = ends.select(F.col("v").alias("u"), F.col("u").alias("v")).join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").repartition("u").distinct()  # one shuffle serves this step and the next
        # Then u and its smaller neighbours move to the smallest of them.
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        ends = (small.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                .union(least.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        now = ends.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return ends.select(F.col("u").alias("id"), F.col("v").alias("component"))


def linked_groups(docs: DataFrame, classes: DataFrame, key: str, text: str, size: int, similarity: int) -> DataFrame:
    """Groups (id, component) of texts whose full shingle sets reach the similarity (in percent).

    Compares texts with the leaders of their tables, then all texts of a family that are not in one group
    yet, and then those that meet in no table. ``classes`` has columns id, n_shingles and partial.
    """
    links = candidate_links(classes.select("id", "partial")).checkpoint()
    wanted = links.select("id").union(links.select(F.col("leader").alias("id")))
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = _shingle_sets(_picked(texts, wanted), size).dropDuplicates(["id"]).checkpoint()
    compared = _compared(links, sets, similarity).checkpoint()
    groups = connected_components(compared.where("linked"))
    families = _families(compared, groups).checkpoint()
    rest = _block_links(families, sets, similarity).union(_unmet_links(texts, classes, groups, families, size, similarity))
    return connected_components(groups.toDF("id", "leader").union(rest))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS,
                    similarity: int = SIMILARITY) -> DataFrame:
    """Group every text with those it is linked to, directly or through others.

    Returns id, n_shingles, component_id (the group's smallest id) and kept, a row for each
    row of ``docs``. A text shorter than a shingle is one shingle; one without words is alone.
    A row without an id follows its text's group, and is kept only if no row of it has an id.
    Rows with the same id count as one document.
    """
    signed = signatures(docs, key, text, size).checkpoint()
    classes = (signed.where("set_key is not null").groupBy("set_key")
               .agg(F.min("id").alias("id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("partial").alias("partial"))
              .checkpoint())
    groups = linked_groups(docs, classes.where("id is not null").drop("set_key"), key, text, size, similarity)
    named = classes.select("set_key", F.col("id").alias("class_id")).join(
        groups.withColumnRenamed("id", "class_id"), "class_id", "left")
    component: Column = F.coalesce("component", "class_id", "id")
    return (signed.select("id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("id", "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, on shingles of four words at similarity 0.8:
    doc_id, n_shingles, component_id and kept (the group's document with the smallest id)."""
    return near_duplicates(read_table(spark, folder, "documents"), size=4).withColumnRenamed("id", "doc_id")
