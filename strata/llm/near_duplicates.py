"""Near-duplicate documents by order-sensitive minimum hashing, verified by alignment."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.hashing import FACTOR, WORDS, mix, run_hashes
from strata.sources.paths import materialize

SHINGLE_WORDS = 5
# Texts of similarity 0.8 agree on one sample with probability 0.8 ** 3, so that all 16
# samples miss them about once in 100,000 pairs.
SAMPLES = 16
SAMPLED = 3
# An outline holds one byte for each of so many parts of the hash range.
OUTLINE = 512
# Outlines are compared in blocks of about this many texts.
BLOCK = 512
SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64) * FACTOR)


def labelled_shingles(text: str) -> np.ndarray:
    """Hashes of the text's five-word shingles in order, the n-th repeat of one told apart by n."""
    shingles = run_hashes(WORDS.of(text.split()), SHINGLE_WORDS)
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    new = np.ones(len(ranked), dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if new.all():
        return shingles
    at = np.arange(len(ranked))
    repeat = np.empty(len(ranked), dtype=np.uint64)
    repeat[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    # First occurrences keep their hash, so that texts with and without repeats have them in common.
    return np.where(repeat > 0, mix(shingles + repeat * FACTOR), shingles)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One bucket per sample: its few smallest shingles, hashed in the order of the text."""
    if not len(shingles):
        return np.zeros(0, dtype=np.int64)
    take = min(SAMPLED, len(shingles))
    chosen = np.empty((SAMPLES, take), dtype=np.int64)
    for sample, seed in enumerate(SEEDS):
        values = (shingles ^ seed) * FACTOR
        values ^= values >> np.uint64(32)
        values *= FACTOR
        chosen[sample] = np.argpartition(values, take - 1)[:take]
    chosen.sort(axis=1)
    buckets = SEEDS.copy()
    for place in range(take):
        buckets = buckets * FACTOR + shingles[chosen[:, place]]
    return mix(buckets).view(np.int64)


def outline(shingles: np.ndarray) -> bytes:
    """A byte of the smallest shingle hash in each part of the hash range, 0 where there is none."""
    values = np.sort(mix(shingles ^ FACTOR))
    part = (values >> np.uint64(55)).astype(np.int64)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    drawn = np.zeros(OUTLINE, dtype=np.uint8)
    drawn[part[first]] = values[first] % np.uint64(255) + np.uint64(1)
    return drawn.tobytes()


def maybe_alike(one: np.ndarray, others: np.ndarray, least: float) -> np.ndarray:
    """Which outlines leave it possible that the texts have the given similarity.

    The share of equal bytes estimates the share of common shingles, which is never below the
    aligned similarity.  An outline holds most shingles of a short text and a sample of a long
    one; three standard deviations of that sampling are allowed for, and one byte.
    """
    drawn = np.maximum(((one | others) > 0).sum(axis=1), 1)
    equal = ((one == others) & (one > 0)).sum(axis=1)
    # As many shingles fill this many parts on average.
    shingles = -OUTLINE * np.log1p(-np.minimum(drawn, OUTLINE - 0.5) / OUTLINE)
    deviation = (least * (1 - least) / drawn * (1 - drawn / np.maximum(shingles, drawn))) ** 0.5
    return equal / drawn >= least - 3 * deviation - 1 / drawn


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shared shingles in order over all shingles of two texts, or 0.0 if that is below `least`.

    The longest common subsequence, one row of the alignment per step as the bits of an
    integer.  Matches are used only within the band outside of which no alignment reaches
    `least`.
    """
    longest, total = max(len(a), len(b)), len(a) + len(b)
    if min(len(a), len(b)) < least * longest:
        return 0.0
    if len(a) == len(b) and (a == b).all():
        return 1.0
    band = int(total * (1 - least) / (1 + least)) + 1
    short = min(len(a), len(b))
    differ = np.flatnonzero(a[:short] != b[:short])
    head = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(a[len(a) - short + head:][::-1] != b[len(b) - short + head:][::-1])
    tail = int(differ[0]) if len(differ) else short - head
    a, b = a[head:len(a) - tail].tolist(), b[head:len(b) - tail].tolist()
    where: dict[int, int] = {}
    for i, shingle in enumerate(a):
        where[shingle] = where.get(shingle, 0) | (1 << i)
    every = (1 << len(a)) - 1
    window = (1 << (2 * band + 1)) - 1
    row = every
    for j, shingle in enumerate(b):
        matches = where.get(shingle)
        if matches:
            matches &= window << (j - band) if j >= band else window >> (band - j)
            kept = row & matches
            row = ((row + kept) | (row - kept)) & every
    common = head + tail + len(a) - row.bit_count()
    similarity = common / (total - common)
    return similarity if similarity >= least else 0.0


@lru_cache(maxsize=64)
def remembered_shingles(text: str) -> np.ndarray:
    return labelled_shingles(text)


def text_key(text_column: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text_column), F.lit(""))))


def sketch_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row per document: `id`, `key` (a digest of the text), `buckets` (its sketch) and `outline`."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, outlines = [], []
            for text in batch.column(2):
                shingles = labelled_shingles(text.as_py())
                buckets.append(sketch(shingles))
                outlines.append(outline(shingles))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(buckets, pa.list_(pa.int64())), pa.array(outlines, pa.binary())],
                names=["id", "key", "buckets", "outline"])

    texts = docs.select(F.col(id_column).alias("id"), text_key(text_column).alias("key"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(compute, f"id {id_type}, key binary, buckets array<bigint>, outline binary")


def verify(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (`a`, `b`) whose texts align with at least the given similarity, and that `similarity`."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = pa.array([aligned_similarity(remembered_shingles(a.as_py()), remembered_shingles(b.as_py()), least)
                              for a, b in zip(batch.column(2), batch.column(3))], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], alike], names=["a", "b", "similarity"]).filter(
                pc.greater(alike, 0))

    # The few central texts are `b`.  Joined first, their repeats lie side by side and compress well
    # on the way to the second join.
    return (pairs.join(texts.select(F.col("key").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("key").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, "a binary, b binary, similarity double"))


def compare_outlines(placed: DataFrame, least: float) -> DataFrame:
    """Pairs (`a`, `b`) of texts with one leader that are in different classes and may be alike.

    `placed` has `leader`, `a`, `class`, `near` (similarity to the leader) and `outline`.  The texts
    of a leader are dealt into blocks by hash, and every two blocks meet in one row, so that
    all pairs are looked at, but only possible links leave the task.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found_a, found_b = [], []
            for low, high, texts in zip(*(column.to_pylist() for column in batch.columns)):
                keys = [t["a"] for t in texts]
                drawn = np.frombuffer(b"".join(t["outline"] for t in texts), dtype=np.uint8).reshape(-1, OUTLINE)
                near = np.array([t["near"] for t in texts])
                named: dict[bytes, int] = {}
                group = np.array([named.setdefault(t["class"], len(named)) for t in texts])
                block = np.array([t["block"] for t in texts])
                for i in np.flatnonzero(block == low):
                    # One minus similarity is a metric: texts whose distances from the leader differ by
                    # more than a link allows are not alike.
                    open_pairs = (block == high) & (group != group[i]) & (np.abs(near - near[i]) <= 1 - least + 1e-9)
                    if low == high:
                        open_pairs[:i] = False
                    others = np.flatnonzero(open_pairs)
                    for j in others[maybe_alike(drawn[i], drawn[others], least)]:
                        found_a.append(max(keys[i], keys[j]))
                        found_b.append(min(keys[i], keys[j]))
            yield pa.RecordBatch.from_arrays([pa.array(found_a, pa.binary()), pa.array(found_b, pa.binary())],
                                             names=["a", "b"])

    # Where all texts are in one class there is nothing left to find.
    sizes = placed.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.min("class").alias("least_class"),
                                         F.max("class").alias("most_class")).where("least_class <> most_class")
    dealt = placed.join(sizes.select("leader", "blocks"), "leader").withColumn("block", F.pmod(F.xxhash64("a"), "blocks"))
    meeting = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return (dealt.withColumn("other", meeting)
            .groupBy("leader", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .agg(F.collect_list(F.struct("a", "class", "near", "block", "outline")).alias("texts"))
            .select("low", "high", "texts").mapInArrow(compare, "a binary, b binary").distinct())


def link_texts(sketched: DataFrame, docs: DataFrame, text_column: str, least: float) -> tuple[DataFrame, DataFrame]:
    """Links (`a`, `b`) between different texts that are near-duplicates, and fewer that join the same classes.

    Texts sharing a bucket are candidates.  Each text first meets the bucket's leader, the text
    with the most company over all its buckets, which joins most groups of copies into one
    class.  After that, texts with the same leader that are not in one class yet are compared
    by their outlines, and aligned where these allow a link.
    """
    buckets = sketched.groupBy("key").agg(F.any_value("buckets").alias("buckets")).select(
        "key", F.explode("buckets").alias("bucket"))
    crowds = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    crowded = buckets.join(crowds, "bucket")
    company = crowded.groupBy("key").agg(F.sum("n").alias("company"))
    members = materialize(crowded.select("bucket", "key").join(company, "key"))
    # Copies of one text share a key; any of them can stand for all.
    texts = materialize(
        docs.select(text_key(text_column).alias("key"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
        .join(members.select("key"), "key", "left_semi").dropDuplicates(["key"]))

    leaders = members.groupBy("bucket").agg(F.max(F.struct("company", "key"))["key"].alias("leader"))
    asked = materialize(members.withColumnRenamed("key", "a").join(leaders, "bucket")
                        .select("a", "leader").distinct())
    # Measured down to twice the distance of a link, for what follows from it.
    far = 2 * least - 1
    measured = materialize(verify(asked.select("a", F.col("leader").alias("b")).where("a <> b"), texts, far))
    links = measured.where(F.col("similarity") >= least).select("a", "b")
    classes = materialize(connected_components(links))
    outlines = sketched.groupBy("key").agg(F.any_value("outline").alias("outline")).withColumnRenamed("key", "a")
    placed = materialize(
        asked.join(measured.withColumnRenamed("b", "leader"), ["a", "leader"], "left")
        .join(classes.withColumnRenamed("node", "a"), "a", "left").join(outlines, "a")
        .select("leader", "a", "outline", F.coalesce("component", "a").alias("class"),
                F.when(F.col("a") == F.col("leader"), 1.0).otherwise(F.coalesce("similarity", F.lit(far))).alias("near")))
    more = materialize(compare_outlines(placed, least))
    found = materialize(verify(more, texts, least).select("a", "b"))
    return links.union(found), classes.select("node", "component").toDF("a", "b").union(found)


def find_near_duplicates(docs: DataFrame, similarity: float = 0.8, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Group documents whose texts are equal or nearly so, over chains of near-duplicates.

    Similarity is the share of five-word shingles that two texts have in common in the same
    order.  Returns one row per document: the id column, `class_id` (the smallest id of its
    class; its own if it has no duplicate), `n_links` (links found from its text to different
    texts), `kept` (true for one document of each class) and `text_key`, a digest of its text.

    Null and empty texts are copies of each other; texts under five words are alike if all
    their words are equal; repeated rows are copies; a row without id gets the class id of the
    rows that have one; an empty table gives an empty result; other columns are ignored.
    """
    sketched = materialize(sketch_texts(docs, id_column, text_column))
    links, joining = link_texts(sketched, docs, text_column, similarity)
    classes = connected_components(joining)
    degrees = (links.select(F.explode(F.array("a", "b")).alias("key")).groupBy("key")
               .agg(F.count("*").alias("n_links")))
    copies = sketched.groupBy("key").agg(F.min("id").alias("first_id"))
    classed = (copies.join(classes.withColumnRenamed("node", "key"), "key", "left")
               .join(degrees, "key", "left")
               .select("key", "first_id", F.coalesce("component", "key").alias("component"),
                       F.coalesce("n_links", F.lit(0)).alias("n_links")))
    # A class is led by its smallest id; where no row has an id, by its smallest text digest.
    led = classed.groupBy("component").agg(
        F.min(F.struct(F.col("first_id").isNull().alias("unnamed"), "first_id", "key")).alias("leader"))
    per_text = classed.join(led, "component").select("key", "n_links", "leader")
    leads = F.col("id").eqNullSafe(F.col("leader.first_id")) & (F.col("key") == F.col("leader.key"))
    return sketched.join(per_text, "key").select(
        F.col("id").alias(id_column), F.col("leader.first_id").alias("class_id"), "n_links", leads.alias("kept"),
        F.col("key").alias("text_key"))
