"""Benchmark passages in training documents: where they are, and documents without them.

The benchmark's texts are cut into windows of a few words, whose hashes every task looks up for
all windows of its documents; a hit counts once the words themselves agree.  The index that is
sent to the tasks has a bounded size: a larger benchmark is dealt into several, and the
documents are scanned once for each.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.hashing import FACTOR, WORDS, mix
from strata.llm.tokenizing import balanced_batches
from strata.sources.paths import materialize

# Bytes of benchmark text in one index; it takes about twenty times as much memory.
INDEX_BYTES = 8_000_000
# Benchmark texts are dealt to the indexes in pieces of so many windows.
PIECE_WINDOWS = 1_000
SCANNED_BYTES = 1_000_000
# Low bits of a hash that tell quickly that a window is not in the index.
KNOWN_BITS = 22

# Letters and digits in lower case, and every byte of a non-ASCII character; the rest separates words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

Hits = list[tuple[int, int]]
FOUND = "struct<n_words: bigint, hits: array<struct<first: int, last: int>>, items: array<string>>"
HIT_TYPE = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def window_hashes(words: np.ndarray, sizes: Iterable[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For every size, the hashes of all windows of so many words, by their first word."""
    total = np.zeros(len(words), dtype=np.uint64)
    for size in range(1, min(max(sizes, default=0), len(words)) + 1):
        total = total[:len(words) - size + 1] * FACTOR + words[size - 1:]
        if size in sizes:
            yield size, mix(total)


class WindowIndex:
    """The windows of benchmark texts, by hash; a text shorter than a window is one of its own."""

    def __init__(self, pieces: list[tuple[str, bytes]], window: int):
        texts = [words_of(text) for _, text in pieces]
        self.items = [item for item, _ in pieces]
        self.words = list(chain.from_iterable(texts))
        counts = np.array([len(words) for words in texts], dtype=int)
        self.ends = np.cumsum(counts)
        end, own_size = np.repeat(self.ends, counts), np.repeat(np.minimum(counts, window), counts)
        self.windows = {}
        for size, hashes in window_hashes(WORDS.of(self.words), set(own_size.tolist())):
            at = np.arange(len(hashes))
            at = at[(own_size[at] == size) & (at + size <= end[at])]
            at = at[np.argsort(hashes[at], kind="stable")]
            known = np.zeros(1 << KNOWN_BITS, dtype=bool)
            known[hashes[at] & np.uint64(len(known) - 1)] = True
            self.windows[size] = hashes[at], at, known

    def items_with(self, words: list[bytes], key: np.uint64) -> set[str]:
        """The items that hold exactly this window."""
        hashes, at, _ = self.windows[len(words)]
        same = at[np.searchsorted(hashes, key):np.searchsorted(hashes, key, side="right")]
        same = [i for i in same.tolist() if self.words[i:i + len(words)] == words]
        return {self.items[i] for i in np.searchsorted(self.ends, same, side="right").tolist()}

    def scan(self, texts: list[bytes]) -> Iterator[tuple[int, Hits, set[str]]]:
        """For each text, its number of words, the runs of words that lie in windows, and their items."""
        split = [words_of(text) for text in texts]
        words = list(chain.from_iterable(split))
        ends = np.cumsum([len(part) for part in split])
        end = np.repeat(ends, [len(part) for part in split])
        change, items, seen = np.zeros(len(words) + 1, dtype=int), defaultdict(set), {}
        for size, hashes in window_hashes(WORDS.of(words), self.windows):
            stored, _, known = self.windows[size]
            at = np.flatnonzero(known[hashes & np.uint64(len(known) - 1)])
            at = at[at + size <= end[at]]
            at = at[stored[np.minimum(np.searchsorted(stored, hashes[at]), len(stored) - 1)] == hashes[at]]
            for i, text in zip(at.tolist(), np.searchsorted(ends, at, side="right").tolist()):
                window = words[i:i + size]
                key = b" ".join(window)
                if key not in seen:
                    seen[key] = self.items_with(window, hashes[i])
                if seen[key]:
                    change[i] += 1
                    change[i + size] -= 1
                    items[text] |= seen[key]
        hit = np.cumsum(change) > 0
        for text, part in enumerate(split):
            start = int(ends[text]) - len(part)
            yield len(part), runs_of(hit[start:start + len(part)]) if text in items else [], items[text]


def runs_of(hit: np.ndarray) -> Hits:
    """First and last place (exclusive) of every run of true values."""
    edges = np.flatnonzero(np.diff(hit, prepend=False, append=False)).tolist()
    return list(zip(edges[::2], edges[1::2]))


def joined(runs: Hits) -> Hits:
    """The runs in order, with overlapping ones made one."""
    out: Hits = []
    for first, last in sorted(runs):
        if out and first <= out[-1][1]:
            first, last = out[-1][0], max(last, out.pop()[1])
        out.append((first, last))
    return out


def without_hits(text: bytes, hits: Hits) -> bytes:
    """The text without the runs of words, each cut from its first to its last character."""
    if not hits:
        return text
    words = [word.span() for word in re.finditer(rb"[^ ]+", text.translate(WORD_BYTES))]
    kept, place = [], 0
    for first, last in hits:
        kept.append(text[place:words[first][0]])
        place = words[last - 1][1]
    return b"".join(kept) + text[place:]


@lru_cache(maxsize=1)
def shared_index(pieces: Broadcast, window: int) -> WindowIndex:
    """The task process's index of a broadcast part of the benchmark."""
    return WindowIndex(pieces.value, window)


def benchmark_pieces(benchmark: DataFrame, window: int, item_column: str, text_column: str) -> DataFrame:
    """Benchmark texts as `item` and lower-cased words in pieces that hold each window once."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = words_of(text)
                starts = range(0, max(len(words) - window, 0) + 1, PIECE_WINDOWS)
                pieces = [b" ".join(words[i:i + PIECE_WINDOWS + window - 1]) for i in starts]
                yield pa.record_batch([pa.array([item] * len(pieces), pa.string()), pa.array(pieces, pa.binary())],
                                      ["item", "piece"])

    texts = benchmark.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"),
                             F.col(text_column).cast("binary").alias("text"))
    return texts.where("text is not null").mapInArrow(cut, "item string, piece binary").where("length(piece) > 0")


def scan_documents(docs: DataFrame, benchmark: DataFrame, window: int, item_column: str, text_column: str,
                   finish: Callable[[bytes, Hits], bytes | None]) -> DataFrame:
    """`docs` as `row` (the other columns), `text` (as `finish` leaves it) and the columns of FOUND."""
    spark = docs.sparkSession
    pieces = materialize(benchmark_pieces(benchmark, window, item_column, text_column))
    size = pieces.agg(F.sum(F.length("piece"))).first()[0] or 0
    parts = max(1, math.ceil(size / INDEX_BYTES))
    frame = docs.select(F.struct(*[c for c in docs.columns if c != text_column]).alias("row"),
                        F.col(text_column).cast("binary").alias("text"), F.lit(None).cast(FOUND).alias("found"))
    for part in range(parts):
        own = pieces.where(F.pmod(F.xxhash64("item", "piece"), F.lit(parts)) == part)
        shared = spark.sparkContext.broadcast([tuple(map(bytes_or_text, row)) for row in own.collect()])
        last = part == parts - 1
        frame = frame.mapInArrow(scanner(shared, window, finish if last else lambda text, hits: text), frame.schema)
        frame = frame if last else materialize(frame)
    return frame.select("row", "text", "found.*")


def bytes_or_text(value: str | bytearray) -> str | bytes:
    return value if isinstance(value, str) else bytes(value)


def scanner(pieces: Broadcast, window: int, finish: Callable[[bytes, Hits], bytes | None]):
    """A function over batches that adds the hits of one index to those found before."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared_index(pieces, window)
        for batch in batches:
            texts = batch["text"].to_pylist()
            results = chain.from_iterable(map(index.scan, balanced_batches((t or b"" for t in texts), SCANNED_BYTES)))
            counts, hits, items, left = [], [], [], []
            for text, before, (n_words, own_hits, own_items) in zip(texts, batch["found"].to_pylist(), results):
                if before:
                    own_hits = joined(own_hits + [(h["first"], h["last"]) for h in before["hits"]])
                    own_items = own_items.union(before["items"])
                counts.append(n_words)
                hits.append(own_hits)
                items.append(sorted(own_items))
                left.append(None if text is None else finish(text, own_hits))
            found = pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(hits, HIT_TYPE), pa.array(items, pa.list_(pa.string()))],
                ["n_words", "hits", "items"])
            yield pa.record_batch([batch["row"], pa.array(left, pa.binary()), found], ["row", "text", "found"])
    return scan


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_column: str = "doc_id",
                  item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """Where documents repeat `window` consecutive words of a benchmark item, or a whole shorter item.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case.  Returns a
    row per document: the id column, `n_words`, `n_hit` (words inside any occurrence), `hits`
    (those words as runs, `first` to `last`, counted from 0, end exclusive) and `items` (the sorted
    ids, as text, of all items with an occurrence).

    Null or empty texts have no words.  Repeated rows each get their result, items without id go by
    an empty one, repeated items count once, and an empty benchmark hits nothing.
    """
    found = scan_documents(docs.select(id_column, text_column), benchmark, window, item_column, text_column,
                           finish=lambda text, hits: None)
    return found.select(F.col("row")[id_column].alias(id_column), "n_words", hit_words().alias("n_hit"), "hits", "items")


def hit_words():
    return F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["last"] - hit["first"])


def remove_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10, dropped_share: float = 0.5,
                    item_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """`docs` without the benchmark passages that `find_overlaps` finds.

    A document loses the passages; one of whose words more than `dropped_share` lie in passages is
    left out whole.  All columns stay as they are, and so does every document without a passage.
    """
    found = scan_documents(docs, benchmark, window, item_column, text_column, finish=without_hits)
    kept = found.where(hit_words() <= dropped_share * F.col("n_words"))
    return kept.select(*[F.col("text").cast("string").alias(c) if c == text_column else F.col("row")[c].alias(c)
                         for c in docs.columns])
