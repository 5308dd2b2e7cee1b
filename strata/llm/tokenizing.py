"""Encoding text with a fixed tokenizer inside Spark tasks, one distinct piece of text at a time.

A text is cut where the tokenizer can never join characters across the cut, so the
tokens of a text are the tokens of its pieces in order.  Most pieces of a corpus are
words seen before; each task process encodes a piece once, in batches, and remembers
the result up to a fixed number of characters.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa

# Before a space that follows a character which is no white space, every byte-level
# split pattern ends one token and starts the next.
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?= )")
SPACE_AFTER_SPACE = re.compile(r"\s ")

ENCODE_BATCH_CHARS = 250_000
ENCODE_LINE_CHARS = 1_000
REMEMBERED_CHARS = 2_000_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_safely(text: str) -> list[str]:
    """Cut a text before its spaces; the pieces joined give the text back.

    Runs of white space stay whole, since their tokens depend on what follows them.
    """
    if "\0" in text or SPACE_AFTER_SPACE.search(text):
        return SAFE_BOUNDARY.split(text)
    return text.replace(" ", "\0 ").split("\0")


def balanced_batches(pieces: Iterable[str], size: int = ENCODE_BATCH_CHARS) -> Iterator[list[str]]:
    """Group pieces into lists of about `size` characters; a longer piece gets its own list."""
    batch, chars = [], 0
    for piece in pieces:
        if batch and chars + len(piece) > size:
            yield batch
            batch, chars = [], 0
        batch.append(piece)
        chars += len(piece)
    if batch:
        yield batch


class PieceEncoder:
    """Remembers `keep(encoding)` of every piece until they exceed the character limit."""

    def __init__(self, path: str, keep: Callable[[Any], Any], limit: int = REMEMBERED_CHARS):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.keep, self.limit = keep, limit
        self.known: dict[str, Any] = {}
        self.chars = 0

    def learn(self, texts: list[list[str]]) -> dict[str, Any]:
        """The remembered results, holding at least every piece of `texts`."""
        if self.chars > self.limit:
            self.known, self.chars = {}, 0
        known = self.known
        new = {piece for pieces in texts for piece in pieces if piece not in known}
        for batch in balanced_batches(new):
            encodings = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            known.update(zip(batch, map(self.keep, encodings)))
            self.chars += sum(map(len, batch))
        return known


def id_bytes(encoding: Any) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    ids = array("I", encoding.ids)
    if sys.byteorder == "big":
        ids.byteswap()
    return ids.tobytes()


# Characters that could change or join others when a tokenizer composes accents and lower-cases:
# all but ASCII and the accented letters of Western European languages; also special strings.
UNUSUAL = re.compile(r"[^\x00-\x7FÀ-ÖØ-öø-ÿ]|<\|")
# What a lower-casing word tokenizer separates: English endings, words, numbers and marks.
PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]+|[^\t-\r a-zß-öø-ÿ0-9]+")

# The same on the bytes of lower-case texts without unusual characters: white space, letters, digits and marks
# are kinds of their own, and an apostrophe that follows no mark joins an English ending.
CHAR_KINDS = np.array([0 if b in b"\t\n\v\f\r " else 2 if b in b"0123456789" else 1 if b > 127 or b in range(97, 123) else 3
                       for b in range(256)], dtype=np.uint8)
ENDINGS = re.compile(rb"'(?<![^\t-\r a-z0-9\x80-\xff]')(?:s|t|re|ve|m|ll|d)")


def word_parts(text: str) -> list[str]:
    """Parts of a text that a lower-casing word tokenizer encodes on their own, the same whatever the case.

    Words with unusual characters stay as they are.
    """
    if not UNUSUAL.search(text):
        return PARTS.findall(text.lower())
    parts = []
    for word in text.split(" "):
        parts += [word] if UNUSUAL.search(word) else PARTS.findall(word.lower())
    return parts


class WordEncoder(PieceEncoder):
    """The token ids of word parts, for tokenizers that lower-case words and drop white space.

    When its memory is full, the parts seen since it last was are kept, so that common words are
    encoded once.
    """

    def __init__(self, path: str):
        super().__init__(path, id_bytes)
        self.before: dict[str, bytes] = {}

    def learn(self, texts: Iterable[Iterable[str]]) -> dict[str, bytes]:
        if self.chars > self.limit:
            self.before, self.known, self.chars = self.known, {}, 0
        known, before = self.known, self.before
        new = set(chain.from_iterable(texts)).difference(known)
        self.chars += sum(map(len, new))
        seen = new.intersection(before)
        known.update(zip(seen, map(before.__getitem__, seen)))
        words = {part for part in new - seen if part.isalpha() and (part.isascii() or not UNUSUAL.search(part))}
        for batch in balanced_batches(new - seen - words):
            encodings = self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            known.update(zip(batch, map(id_bytes, encodings)))
        # Many words in one text take half the time of as many texts.
        for batch in balanced_batches(words, ENCODE_LINE_CHARS):
            line = self.tokenizer.encode(" ".join(batch), add_special_tokens=False)
            ids = id_bytes(line)
            starts = [0, *(4 * (np.flatnonzero(np.diff(line.word_ids)) + 1)).tolist(), len(ids)]
            known.update(zip(batch, map(ids.__getitem__, map(slice, starts, starts[1:])), strict=True))
        return known


@lru_cache(maxsize=1)
def piece_encoder(path: str, keep: Callable[[Any], Any] | None = None) -> PieceEncoder:
    """The task process's encoder, of words where `keep` is not given; another one takes its place, so
    that only one holds memory."""
    return PieceEncoder(path, keep) if keep else WordEncoder(path)


def text_groups(texts: list[str], size: int = 1_000_000) -> Iterator[list[str]]:
    """Texts in order, in groups of about `size` characters, so that memory follows bytes, not rows."""
    return balanced_batches(texts, size)


def usual_parts(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct `word_parts` of texts without unusual characters, the number of each part in order, and how
    many parts come before the end of each text."""
    encoded = [text.lower().encode() for text in texts]
    data = b"\n".join(encoded)
    chars = np.frombuffer(data, dtype=np.uint8)
    kinds = CHAR_KINDS[chars]
    first = np.ones(len(chars) + 1, dtype=bool)
    np.not_equal(kinds[1:], kinds[:-1], out=first[1:-1])
    for ending in ENDINGS.finditer(data):
        first[ending.start() + 1], first[ending.end()] = False, True
    inside = kinds != 0
    starts = np.flatnonzero(first[:-1] & inside)
    offsets = np.append(np.flatnonzero(first[:-1][inside]), np.count_nonzero(inside))
    parts = pa.Array.from_buffers(pa.large_string(), len(starts),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(chars[inside])]).dictionary_encode()
    ends = np.searchsorted(starts, np.cumsum([len(own) + 1 for own in encoded]))
    # By way of numpy, which makes all strings at once.
    return parts.dictionary.to_numpy(zero_copy_only=False).tolist(), parts.indices.to_numpy(), ends


def encoded_texts(path: str, texts: list[str]) -> Iterator[bytes]:
    """The token ids of each text, as `id_bytes` gives them, by a tokenizer that `WordEncoder` can use."""
    encoder = piece_encoder(path)
    for group in text_groups(texts):
        unusual = [UNUSUAL.search(text) is not None for text in group]
        distinct, numbers, ends = usual_parts(["" if odd else text for text, odd in zip(group, unusual)])
        own = list(map(encoder.learn([distinct]).__getitem__, distinct))
        ids = np.frombuffer(b"".join(own), dtype="<u4")
        lengths = np.fromiter(map(len, own), np.int64, len(own)) // 4
        # Every part in order takes its tokens from those of the distinct parts.
        counts = lengths[numbers]
        after = np.cumsum(counts)
        ids = ids[np.arange(counts.sum()) + np.repeat((np.cumsum(lengths) - lengths)[numbers] - after + counts, counts)]
        cuts = np.append(0, after)[np.append(0, ends)].tolist()
        for text, odd, start, end in zip(group, unusual, cuts, cuts[1:]):
            if odd:
                parts = word_parts(text)
                yield b"".join(map(encoder.learn([parts]).__getitem__, parts))
            else:
                yield ids[start:end].tobytes()
