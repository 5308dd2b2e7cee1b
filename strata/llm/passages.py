"""Passages that repeat, exactly or with small changes, in several documents.

Pairs of short word runs that documents share are seeds; seeds that lie in the same order in
two documents are chained; the text around a chain is aligned word by word.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.hashing import FACTOR, WORDS, run_hashes
from strata.sources.paths import new_folder

# A seed is two runs of three words that start 12 to 40 words apart.  Words between them may
# differ, and a document that has both runs mostly has the text between them too.
RUN = 3
NEAREST, FARTHEST = 12, 40
GAPS = FARTHEST - NEAREST + 1
# Of 48 neighbouring places one is a seed, so texts of few different words have seeds too.
WINDOW = 48
# Of all pairs this share are seeds wherever they stand, which finds passages with many changes.
SAMPLED = np.uint64(2**64 // 100)
# A chain gains a word per word of a run and loses this much per word it skips in either document.
SKIP_COST = 0.03
# Runs this far apart in a chain belong to different passages.
MAX_GAP = FARTHEST + RUN
MARGIN = 48
# Places are taken in blocks, so that very long texts need little memory.
BLOCK = 8192
MIN_SIMILARITY = 0.8


def text_seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the seeds of a text given as word hashes, and their places: 64 x first word + distance of the runs."""
    runs = run_hashes(words, RUN)
    count = len(runs) - NEAREST
    if count <= 0:
        return np.array([], dtype=np.int64), np.array([], dtype=np.int64)
    # Row i holds the runs that may follow run i in a seed.
    later = np.lib.stride_tricks.sliding_window_view(
        np.concatenate([runs[NEAREST:], np.zeros(GAPS - 1, dtype=np.uint64)]), GAPS)
    hashes, places, lowest, nearest = [], [], [], []
    for start in range(0, count, BLOCK):
        at = np.arange(start, min(start + BLOCK, count))
        pairs = runs[at, None] * FACTOR + later[at]
        # Near the end of the text some runs have no partner at every distance.
        for i in range(max(count - GAPS + 1, start), at[-1] + 1):
            pairs[i - start, count - i:] = np.iinfo(np.uint64).max
        best = np.argmin(pairs, axis=1)
        lowest.append(pairs[at - start, best])
        nearest.append(64 * at + best + NEAREST)
        row, gap = np.divmod(np.flatnonzero(pairs < SAMPLED), GAPS)
        hashes.append(pairs[row, gap])
        places.append(64 * (row + start) + gap + NEAREST)
    if count >= WINDOW:
        lowest, nearest = np.concatenate(lowest), np.concatenate(nearest)
        windows = np.lib.stride_tricks.sliding_window_view(lowest, WINDOW)
        at = np.unique(np.argmin(windows, axis=1) + np.arange(len(windows)))
        hashes.append(lowest[at])
        places.append(nearest[at])
    hashes, places = np.concatenate(hashes), np.concatenate(places)
    # Text that repeats a few words over and over has the same seed everywhere; one per block is enough.
    blocks = hashes + (places // (64 * MARGIN)).astype(np.uint64) * FACTOR
    once = np.sort(np.unique(blocks, return_index=True)[1])
    return hashes[once].view(np.int64), places[once]


def hash_words(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row per text: its number `row`, `id` and `words`, a 32-bit hash for each word."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [WORDS.of(text.as_py().encode().split()).astype(np.uint32).tobytes() for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(words, pa.binary())],
                                             names=["row", "id", "words"])

    texts = docs.where(F.col(text_column).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(compute, f"row bigint, id {texts.schema['id'].dataType.simpleString()}, words binary")


def find_seeds(texts: DataFrame) -> DataFrame:
    """One row per seed of the texts: `row`, `hash` and `place`."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_seeds(np.frombuffer(words.as_py(), dtype=np.uint32).astype(np.uint64))
                     for words in batch.column("words")]
            if found:
                hashes, places = map(np.concatenate, zip(*found))
                rows = np.repeat(np.array(batch.column("row")), [len(h) for h, _ in found])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (rows, hashes, places)],
                                                 names=["row", "hash", "place"])

    return texts.select("row", "words").mapInArrow(compute, "row bigint, hash bigint, place bigint")


def best_chains(points: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Chains of matched runs (position here, position there) that increase in both documents.

    Matches are taken by their position here; a Fenwick tree over the positions there holds the
    best chain end up to each position.  With a cost per skipped word, the value of a
    predecessor does not depend on its successor, so one look-up finds the best one.
    Returns the runs of each chain in order, best chain first.
    """
    points = sorted(set(points))
    there = sorted({y for _, y in points})
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(there) + 1)
    score, before, late = [], [], []
    for i, (x, y) in enumerate(points):
        # Matches at the same position here must not chain with each other.
        if late and points[late[0]][0] < x:
            for j in late:
                value, k = (score[j] + SKIP_COST * sum(points[j]), j), bisect_left(there, points[j][1]) + 1
                while k < len(tree):
                    tree[k] = max(tree[k], value)
                    k += k & -k
            late = []
        best, k = (float("-inf"), -1), bisect_left(there, y)
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - SKIP_COST * (x + y)
        if best[1] >= 0:
            px, py = points[best[1]]
            gain += min(RUN, x - px, y - py)
        if best[1] >= 0 and gain > RUN:
            score.append(gain)
            before.append(best[1])
        else:
            score.append(float(RUN))
            before.append(-1)
        late.append(i)
    chains, used = [], set()
    for end in sorted(range(len(points)), key=lambda i: -score[i]):
        if end in used:
            continue
        chain, at = [], end
        while at >= 0 and at not in used:
            used.add(at)
            chain.append(points[at])
            at = before[at]
        chains.append(chain[::-1])
    return chains


def split_chain(chain: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """The parts of a chain without large gaps: first and last run here, first and last there."""
    start = 0
    for i in range(1, len(chain) + 1):
        if i == len(chain) or max(chain[i][0] - chain[i - 1][0], chain[i][1] - chain[i - 1][1]) > MAX_GAP:
            yield chain[start][0], chain[i - 1][0], chain[start][1], chain[i - 1][1]
            start = i


def chain_documents(matches: DataFrame) -> DataFrame:
    """Regions to align, from a table with one row per document, its `words` and its `matches`.

    `start` and `source_start` number the first word of a region in both documents; `lead` and
    `core` count the words before the chain and those it spans.
    """
    names = ["id", "start", "lead", "core", "region", "source", "source_start", "source_lead", "source_core"]
    types = [*[pa.int32()] * 4, pa.binary(), pa.int64(), *[pa.int32()] * 3]
    id_type = matches.schema["id"].dataType.simpleString()

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for row, (words, found) in enumerate(zip(batch.column("words"), batch.column("matches"))):
                by_source, words = defaultdict(list), words.as_py()
                for m in found.as_py():
                    (at, gap), (source_at, source_gap) = divmod(m["place"], 64), divmod(m["source_place"], 64)
                    by_source[m["source"]] += [(at, source_at), (at + gap, source_at + source_gap)]
                for source, points in by_source.items():
                    for part in (part for whole in best_chains(points) for part in split_chain(whole)):
                        first, last, source_first, source_last = part
                        # A single run says too little.
                        if first == last:
                            continue
                        start, source_start = max(first - MARGIN, 0), max(source_first - MARGIN, 0)
                        rows.append((row, start, first - start, last - first + RUN,
                                     words[4 * start:4 * (last + RUN + MARGIN)], source, source_start,
                                     source_first - source_start, source_last - source_first + RUN))
            taken, *columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(names), types)]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(taken), *columns], names=names)

    return matches.mapInArrow(chain, f"id {id_type}, start int, lead int, core int, region binary, source bigint, "
                                     "source_start int, source_lead int, source_core int")


def extend(a: list[int], b: list[int]) -> tuple[int, int]:
    """How many leading words of both lists belong together, a few changed, added or missing ones included."""
    x = y = 0
    while True:
        best = score = length = 0
        for i, (v, w) in enumerate(zip(a[x:], b[y:]), 1):
            score += 1 if v == w else -1
            if score > best:
                best, length = score, i
            elif score < best - 10:
                break
        x, y = x + length, y + length
        for i, j in ((1, 0), (0, 1), (2, 0), (0, 2), (2, 1), (1, 2)):
            if len(a) - x - i >= RUN and a[x + i:x + i + RUN] == b[y + j:y + j + RUN]:
                x, y = x + i, y + j
                break
        else:
            return x, y


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence of two word lists, a row at a time as bits."""
    if a == b:
        return len(a)
    where: dict[int, int] = defaultdict(int)
    for i, word in enumerate(a):
        where[word] |= 1 << i
    row = every = (1 << len(a)) - 1
    for word in b:
        kept = row & where.get(word, 0)
        row = ((row + kept) | (row - kept)) & every
    return len(a) - row.bit_count()


def find_passages(docs: DataFrame, min_words: int = 50, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Passages of at least `min_words` words that a document shares with an earlier one.

    Each seed is matched with its first occurrence only, so a passage that very many documents
    share costs one match per document and seed.  As a seed spans 15 to 43 words, that occurrence
    mostly holds the passage and not just a phrase of it.  A passage counts if its longest common
    subsequence covers 80 % of the words on both sides.

    Returns one row per passage: the id column, `start_word` and `end_word` (exclusive),
    `source_id`, `source_start`, `source_end` and `similarity`.  A document may repeat its own
    text; then `source_id` is its own id.  Words are runs of characters other than ASCII white
    space.  Null texts have no passages; rows without id and repeated rows are documents like any
    other; an empty table gives an empty result; other columns are ignored.
    """
    path = new_folder(docs.sparkSession, "passage-words")
    hash_words(docs, id_column, text_column).write.parquet(path, compression="zstd")
    texts = docs.sparkSession.read.parquet(path)
    # A document has each seed once per block, so no seed has more than a small part of all rows.
    first = F.min(F.struct("row", "place")).over(Window.partitionBy("hash"))
    matches = find_seeds(texts).withColumn("first", first).where("first.row <> row or first.place <> place").select(
        "row", "place", F.col("first.row").alias("source"), F.col("first.place").alias("source_place"))
    # A document's matches are no more than its own seeds.
    per_document = matches.groupBy("row").agg(
        F.collect_list(F.struct("source", "source_place", "place")).alias("matches"))
    # Both joins read the same columns by the same key, so Spark shuffles the words once.
    regions = chain_documents(per_document.join(texts, "row")).alias("r")
    length = F.col("source_lead") + F.col("source_core") + MARGIN
    pairs = regions.join(texts.alias("s"), F.col("r.source") == F.col("s.row")).select(
        "r.id", "start", "lead", "core", "region", F.col("s.id").alias("source_id"), "source_start", "source_lead",
        "source_core", F.substring("s.words", 4 * F.col("source_start") + 1, 4 * length).alias("source_region"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            places = zip(*[batch.column(c).to_pylist() for c in (
                "start", "lead", "core", "source_start", "source_lead", "source_core")])
            for i, (start, lead, core, source_start, source_lead, source_core) in enumerate(places):
                x, y = (np.frombuffer(batch.column(c)[i].as_py(), dtype=np.uint32).tolist()
                        for c in ("region", "source_region"))
                back, source_back = extend(x[:lead][::-1], y[:source_lead][::-1])
                ahead, source_ahead = extend(x[lead + core:], y[source_lead + source_core:])
                x0, x1 = lead - back, lead + core + ahead
                y0, y1 = source_lead - source_back, source_lead + source_core + source_ahead
                if min(x1 - x0, y1 - y0) < min_words:
                    continue
                alike = common_words(x[x0:x1], y[y0:y1]) / max(x1 - x0, y1 - y0)
                if alike >= MIN_SIMILARITY:
                    kept.append(i)
                    spans.append((start + x0, start + x1, source_start + y0, source_start + y1, alike))
            start, end, source_start, source_end, alike = zip(*spans) if spans else [[]] * 5
            taken = batch.take(pa.array(kept, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [taken.column("id"), pa.array(start, pa.int32()), pa.array(end, pa.int32()), taken.column("source_id"),
                 pa.array(source_start, pa.int32()), pa.array(source_end, pa.int32()), pa.array(alike, pa.float64())],
                names=["id", "start_word", "end_word", "source_id", "source_start", "source_end", "similarity"])

    id_type = texts.schema["id"].dataType.simpleString()
    passages = pairs.mapInArrow(
        align, f"id {id_type}, start_word int, end_word int, source_id {id_type}, source_start int, source_end int, "
               "similarity double")
    # Parts of one passage may each have been extended to the whole.
    return passages.distinct().withColumnRenamed("id", id_column)
