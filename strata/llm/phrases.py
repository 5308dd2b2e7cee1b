"""Phrases whose words occur together more often than apart, counted over a whole corpus.

Most phrases are rare, so they are first counted by a 64-bit hash: words and pairs of neighbouring words,
then longer phrases whose pairs are all frequent.  A last pass counts the words and phrases themselves,
where their hashes are frequent enough.  Tasks count them in a trie: hash tables under the leading words, each split by a
further word once it holds many phrases.  A full trie is written out subtree by subtree as sorted
runs, and the runs of all tasks are merged in ranges of leading words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.hashing import FACTOR, WORDS, mix, word_hashes
from strata.llm.tokenizing import balanced_batches
from strata.operators.ranking import top_k_per_group
from strata.sources.paths import materialize, new_folder

LONGEST = 4
# Phrases in a task's trie before it is written out, and in one of its hash tables before that is split.
HELD_PHRASES = 1_000_000
TABLE_PHRASES = 10_000
READ_BYTES = 1_000_000
# Words counted before the trie's size is looked at again, far fewer than there are word numbers.
READ_WORDS = 500_000
RUN_ROWS = 100_000
# Bits that tell which phrases are frequent.  Further ones only make them less telling.
PAIR_BITS = 27
CHUNK_BITS = 15

# A-Z in lower case and tabs as spaces; every character that ends a piece of text becomes a full stop.
END = b"."
PHRASE_BYTES = bytes(ord(END) if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256)).lower()

# A word's number takes so many bits, so that three numbers fit one whole number.
WORD_BITS = 21
WORD_MASK = (1 << WORD_BITS) - 1


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, with a full stop wherever a piece ends."""
    return text.translate(PHRASE_BYTES).replace(END, b" . ").split()


class PhraseTrie:
    """Counts of phrases of up to four words, in hash tables under their first word.

    Words have numbers, from 0 for the end of a piece.  A table's keys hold the numbers after its
    head, the first one in the lowest bits.  Tables with many longer phrases are split by the
    second word, which joins the head.
    """

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict(None, {END: 0})
        self.numbers.default_factory = self.numbers.__len__
        self.tables: dict[int, dict[int, int]] = defaultdict(dict)
        self.split: set[int] = set()

    @property
    def size(self) -> int:
        """Words and phrases held."""
        return len(self.numbers) + sum(map(len, self.tables.values()))

    def add(self, firsts: Iterable[int], rests: Iterable[int]) -> None:
        """Count phrases given as the number of the first word and the key of the rest."""
        tables, split = self.tables, self.split
        for head, rest in zip(firsts, rests):
            if head in split:
                head, rest = head | (rest & WORD_MASK) << WORD_BITS, rest >> WORD_BITS
            table = tables[head]
            if rest in table:
                table[rest] += 1
            else:
                table[rest] = 1
        tables.pop(0, None)
        for head in [head for head, table in tables.items() if len(table) > TABLE_PHRASES and head <= WORD_MASK]:
            if max(tables[head]) > WORD_MASK:
                split.add(head)
                for rest, count in tables.pop(head).items():
                    tables[head | (rest & WORD_MASK) << WORD_BITS][rest >> WORD_BITS] = count

    def run(self, size: int) -> tuple[pa.Array, np.ndarray]:
        """The phrases of `size` words in order, and their counts; a phrase counts wherever a longer one starts with it."""
        names = list(self.numbers)
        order = sorted(range(1, len(names)), key=names.__getitem__)
        places = np.zeros(len(names), dtype=np.int64)
        places[order] = np.arange(1, len(names))
        lengths = list(map(len, self.tables.values()))
        held = lambda values: np.fromiter(chain.from_iterable(values), np.int64, sum(lengths))
        heads, rests = np.repeat(np.fromiter(self.tables, np.int64, len(lengths)), lengths), held(self.tables.values())
        counts = held(table.values() for table in self.tables.values())
        # Numbers of the words by position: those of the head, then those of the key.
        deep = heads > WORD_MASK
        columns = [heads & WORD_MASK, np.where(deep, heads >> WORD_BITS, rests & WORD_MASK)]
        rests = np.where(deep, rests, rests >> WORD_BITS)
        columns = [places[column] for column in (*columns, rests & WORD_MASK, rests >> WORD_BITS)][:size]
        whole = columns[-1] > 0
        columns, counts = [column[whole] for column in columns], counts[whole]
        ranked = np.lexsort(columns[::-1])
        columns, counts = [column[ranked] for column in columns], counts[ranked]
        new = np.flatnonzero(np.logical_or.reduce([np.diff(column, prepend=-1) != 0 for column in columns]))
        words = pa.array([names[i] for i in order], pa.binary())
        phrases = pc.binary_join_element_wise(*[words.take(pa.array(column[new] - 1)) for column in columns], b" ")
        return phrases, np.add.reduceat(counts, new) if len(new) else counts


def words_and_pairs(trie: PhraseTrie, lang: str, words: list[bytes], starts: int) -> tuple[Iterable[int], Iterable[int]]:
    """Every word with the one after it, or alone at the end of a piece."""
    numbers = list(map(trie.numbers.__getitem__, words))
    return numbers[:starts], numbers[1:] + [0]


def seem_frequent(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set."""
    places = hashes >> np.uint64(64 - PAIR_BITS)
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def phrase_hashes(lang: str, words: list[bytes], starts: int, bits: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of one word, two and so on: where they start and their hashes.

    With `bits`, only phrases whose words and pairs all seem frequent.
    """
    hashes = word_hashes(words)
    own, inside = np.uint64(WORDS[lang]), hashes != word_hashes([END])
    pairs = mix((hashes[:-1] * FACTOR + hashes[1:]) ^ own)
    single = mix(hashes ^ own)
    paired = inside[:-1] & inside[1:]
    if bits is not None:
        inside &= seem_frequent(single, bits)
        paired &= seem_frequent(pairs, bits)
    at = np.flatnonzero(inside[:starts])
    yield at, single[at]
    paired = np.append(paired, np.zeros(LONGEST, dtype=bool))
    at = at[paired[at]]
    total = pairs[at]
    yield at, total
    for size in range(3, LONGEST + 1):
        going_on = paired[at + size - 2]
        at, total = at[going_on], total[going_on]
        total = mix(total * FACTOR + hashes[at + size - 1])
        yield at, total


def frequent_phrases(trie: PhraseTrie, lang: str, words: list[bytes], starts: int, short: np.ndarray,
                     longer: np.ndarray) -> tuple[Iterable[int], Iterable[int]]:
    """The longest phrase from every word that seems frequent, given the bits of short and of longer phrases."""
    sizes = np.zeros(len(words), dtype=np.int8)
    for size, (at, hashes) in enumerate(phrase_hashes(lang, words, starts, short), 1):
        if size > 2:
            at = at[seem_frequent(hashes, longer) & (sizes[at] == size - 1)]
        sizes[at] = size
    # Rare words stand in no frequent phrase and end a piece as well.
    used = np.flatnonzero(sizes)
    known = sizes > 0
    for i in range(1, LONGEST):
        known[used[sizes[used] > i] + i] = True
    firsts, following = words_and_pairs(trie, lang, [word if own else END for word, own in zip(words, known.tolist())], starts)
    numbers = np.append(following, np.zeros(LONGEST, dtype=np.int64))
    firsts = np.array(firsts, dtype=np.int64)[used]
    rests = np.zeros(len(used), dtype=np.int64)
    for i in range(LONGEST - 1):
        rests |= np.where(sizes[used] > i + 1, numbers[used + i], 0) << i * WORD_BITS
    # Phrases of one word together find its table in the processor's cache.
    order = np.argsort(firsts)
    return firsts[order].tolist(), rests[order].tolist()


def word_groups(batches: Iterable[pa.RecordBatch], size: int, starts: int) -> Iterator[tuple[str, list[bytes]]]:
    """The words of texts by language, read in groups of about `size` bytes: `starts` words at a time and
    those that phrases from the last ones go on with."""
    for batch in batches:
        by_lang = defaultdict(list)
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            by_lang[lang].append(text)
        for lang, own in by_lang.items():
            for group in balanced_batches(own, size):
                words = words_of(END.join(group))
                for start in range(0, len(words), starts):
                    yield lang, words[start:start + starts + LONGEST - 1]


def frequent_bits(texts: DataFrame, least: int, short: Broadcast | None = None) -> Broadcast:
    """A bit for every word and pair of words with at least `least` occurrences, or, given those, for every longer phrase.

    Phrases with equal hashes or bits count as frequent together, so no frequent one is missed.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for lang, words in word_groups(batches, READ_BYTES, READ_WORDS):
            found = [hashes for _, hashes in phrase_hashes(lang, words, READ_WORDS, short.value if short else None)]
            held += found[2:] if short else found[:2]
            size += sum(map(len, held[-2:]))
            if size > HELD_PHRASES:
                yield chunked(held)
                held, size = [], 0
        if size:
            yield chunked(held)

    def chunked(held: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(held), return_counts=True)
        chunks, starts = np.unique(hashes >> np.uint64(64 - PAIR_BITS + CHUNK_BITS), return_index=True)
        cut = lambda values: pa.array([part.tobytes() for part in np.split(values, starts[1:])], pa.binary())
        return pa.record_batch({"chunk": chunks.astype(np.int32), "hashes": cut(hashes), "counts": cut(counts.astype(np.uint32))})

    def add(chunk: pa.Table) -> pa.Table:
        hashes, counts = (np.frombuffer(b"".join(chunk[name].to_pylist()), kind) for name, kind in (("hashes", np.uint64), ("counts", np.uint32)))
        order = np.argsort(hashes)
        hashes = hashes[order]
        new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        often = hashes[new][np.add.reduceat(counts[order], new, dtype=np.int64) >= least]
        bits = np.zeros(1 << CHUNK_BITS, dtype=bool)
        bits[(often >> np.uint64(64 - PAIR_BITS)) & np.uint64((1 << CHUNK_BITS) - 1)] = True
        return pa.table({"chunk": chunk["chunk"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    out = np.zeros((1 << PAIR_BITS - CHUNK_BITS, 1 << CHUNK_BITS - 3), dtype=np.uint8)
    for chunk, bits in (texts.mapInArrow(count, "chunk int, hashes binary, counts binary").groupBy("chunk")
                        .applyInArrow(add, "chunk int, bits binary").collect()):
        out[chunk] = np.frombuffer(bits, dtype=np.uint8)
    return texts.sparkSession.sparkContext.broadcast(out.ravel())


def count_phrases(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """The words and phrases with at least `least` occurrences (`lang`, `phrase`, `size`, `n`), and all words of each
    language (`lang`, `all_words`)."""
    spark = texts.sparkSession
    short = frequent_bits(texts, least)
    longer = frequent_bits(texts, least, short)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, PhraseTrie] = defaultdict(PhraseTrie)
        all_words: dict[str, int] = defaultdict(int)
        for lang, words in word_groups(batches, READ_BYTES, READ_WORDS):
            all_words[lang] += len(words[:READ_WORDS]) - words[:READ_WORDS].count(END)
            tries[lang].add(*frequent_phrases(tries[lang], lang, words, READ_WORDS, short.value, longer.value))
            if sum(trie.size for trie in tries.values()) > HELD_PHRASES:
                yield from written(tries)
                tries.clear()
        yield from written(tries)
        # The words of a language count as occurrences of an empty phrase.
        yield from pa.table({"lang": pa.array(all_words, pa.string()), "phrase": pa.array([b""] * len(all_words), pa.binary()),
                             "size": pa.array([0] * len(all_words), pa.int32()),
                             "n": pa.array(all_words.values(), pa.int64())}).to_batches()

    path = new_folder(spark, "phrase-runs")
    texts.mapInArrow(count, "lang string, phrase binary, size int, n bigint").withColumn(
        "phrase", F.col("phrase").cast("string")).write.parquet(path)
    runs = spark.read.parquet(path)
    merged = (runs.where("size > 0").repartitionByRange("lang", "phrase").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
              .where(F.col("n") >= least))
    return materialize(merged), runs.where("size = 0").groupBy("lang").agg(F.sum("n").alias("all_words"))


def written(tries: dict[str, PhraseTrie]) -> Iterator[pa.RecordBatch]:
    """The sorted runs of all languages."""
    for lang, trie in tries.items():
        for size in range(1, LONGEST + 1):
            phrases, counts = trie.run(size)
            table = pa.table({"lang": pa.repeat(lang, len(phrases)), "phrase": phrases,
                              "size": pa.repeat(pa.scalar(size, pa.int32()), len(phrases)), "n": counts})
            yield from table.to_batches(RUN_ROWS)


def cut_scores(counts: DataFrame) -> DataFrame:
    """Phrases of several words with the cut at which their parts hold together least."""
    words, size, cut = F.split("phrase", " "), F.col("size"), F.col("cut")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")
    cuts = (counts.where("size > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumns({"first": part(F.lit(1), cut), "rest": part(cut + 1, size - cut)}))
    for name, side in (("l", "first"), ("r", "rest")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    return (cuts.withColumn("score", F.expr("2000000 * cast(n as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)"))
            .groupBy("lang", "phrase", "size", F.col("n").alias("a"))
            .agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut")).select("lang", "phrase", "size", "a", "cut.*"))


def covered(counts: DataFrame, share: int) -> DataFrame:
    """Phrases that at least `share` percent of the time are part of one longer phrase."""
    words, size = F.split("phrase", " "), F.col("size")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda start: F.array_join(F.slice(words, start, length), " "))))
    longest = (counts.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("n").alias("longer"))
               .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    wide = lambda c: F.col(c).cast("decimal(20, 0)")
    return counts.join(longest, ["lang", "phrase"]).where(100 * wide("longer") >= share * wide("n")).select("lang", "phrase")


def find_phrases(docs: DataFrame, least: int = 30, covered_share: int = 80, top: int = 2_000,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The `top` phrases of two to four words of every language, by how firmly their words hold together.

    Words are split at spaces and tabs, with A-Z in lower case, and no phrase goes past a line end or one
    of `.,;:!?`.  A phrase needs `least` occurrences.  Cut in two, it scores 2,000,000 times its count over the
    sum of its parts' counts, rounded down, and its lowest score counts.  Phrases that `covered_share` percent of the time
    stand inside one longer phrase are left out.  Returns `lang`, `rank` (from 1), `phrase`, its count
    `a`, the counts `l` and `r` of its parts, `n` (all words of the language) and `score`; ties rank
    by count, then by phrase.

    Null and empty texts hold no phrases, rows without language form the language `und`, repeated rows count each
    time, and an empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"),
                        F.col(text_column).cast("binary").alias("text")).where("text is not null")
    counts, sizes = count_phrases(texts, least)
    scored = cut_scores(counts).join(covered(counts, covered_share), ["lang", "phrase"], "left_anti")
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    ranked = top_k_per_group(scored, ["lang"], order, top, salt_cols=["phrase"], position="rank")
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r",
                                             F.col("all_words").alias("n"), F.col("score").cast("long"))
