"""Byte-level BPE encoding through a compiled lexicon of the corpus's frequent words.

Spark counts the words of all texts. The most frequent ones are merged into token
ids once and compiled into a minimal acyclic transducer: words that end alike share
their last states, and the numbers along a word's path add up to its place in a
table of ids. Every executor gets the transducer as a file, which its workers map
into memory and share. Words that it lacks are merged when they occur, so the ids
are those of the whole vocabulary whatever the lexicon holds.
"""

from __future__ import annotations

import io
import os
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pixclass.llm.packing import ByteEncoder
from pixclass.llm.storage import materialize, table, write_bytes

#: White space as the vocabulary's split rule sees it.
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: No token runs on across the border of two units.
UNIT = re.compile(f" ?[^{BLANK}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")
#: Between a word and a space that another word follows, a text may be cut.
CUT = re.compile(f"[^{BLANK}](?= [^{BLANK}])")
CHUNK = 1 << 20
#: Longer words, in bytes, are not looked up.
WIDEST = 40
#: A worker forgets the words that it met when they are more than this.
MOST_KNOWN = 1 << 17
#: Texts that are decoded before they are handed on.
DECODED_ROWS = 1000


class Transducer:
    """Token ids of a fixed set of words, held in one flat array of 32-bit numbers."""

    def __init__(self, numbers: np.ndarray):
        sizes = numbers[:6].tolist()
        parts = np.split(numbers[6 : 6 + sum(sizes)], np.cumsum(sizes)[:-1])
        self.arcs, self.targets, self.added, self.final, self.offsets, self.ids = parts

    @classmethod
    def compiled(cls, words: dict[bytes, np.ndarray]) -> np.ndarray:
        """The array for ``words`` and their ids."""
        ordered = sorted(words)
        states: dict[tuple, int] = {}
        arcs, targets, added, final, accepted = [], [], [], [], []
        path: list[list] = [[False, []]]  # the states along the last word: whether a word ends there, and its arcs

        def close(depth: int) -> int:
            while True:
                ends, out = path.pop()
                key = (ends, *out)
                state = states.setdefault(key, len(states))
                if state == len(final):
                    count = int(ends)
                    for byte, target in out:
                        arcs.append(state << 8 | byte)
                        targets.append(target)
                        added.append(count)
                        count += accepted[target]
                    final.append(ends)
                    accepted.append(count)
                if len(path) <= depth:
                    return state
                path[-1][1][-1] = (path[-1][1][-1], state)

        last = b""
        for word in ordered:
            shared = len(os.path.commonprefix([last, word]))
            if len(path) > shared + 1:
                state = close(shared + 1)
                path[-1][1][-1] = (path[-1][1][-1], state)
            for byte in word[shared:]:
                path[-1][1].append(byte)
                path.append([False, []])
            path[-1][0] = True
            last = word
        close(0)
        offsets = np.cumsum([0, *(len(words[w]) for w in ordered)])
        ids = np.concatenate([np.zeros(0, np.int32), *(words[w] for w in ordered)])
        parts = [np.asarray(p, np.int32) for p in (arcs, targets, added, final, offsets, ids)]
        return np.concatenate([np.array([len(p) for p in parts], np.int32), *parts])

    def find(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1; all words take each step together. The start is the last state."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.array(words, f"S{WIDEST}").view(np.uint8).reshape(len(words), WIDEST)
        state = np.full(len(words), len(self.final) - 1, np.int64)
        number = np.zeros(len(words), np.int64)
        on = np.flatnonzero(lengths <= WIDEST) if len(self.arcs) else np.zeros(0, np.int64)
        number[lengths > (WIDEST if len(self.arcs) else 0)] = -1
        for i in range(WIDEST):
            on = on[lengths[on] > i]
            if not len(on):
                break
            arc = state[on] << 8 | letters[on, i]
            at = np.minimum(np.searchsorted(self.arcs, arc.astype(np.int32)), len(self.arcs) - 1)
            there = self.arcs[at] == arc
            number[on[~there]] = -1
            on, at = on[there], at[there]
            state[on] = self.targets[at]
            number[on] += self.added[at]
        number[self.final[state] == 0] = -1
        return number


class LexiconEncoder:
    """Token ids of texts, as little-endian 32-bit bytes."""

    def __init__(self, vocabulary: bytes, lexicon: np.ndarray):
        self.encoding = ByteEncoder(vocabulary).encoding
        self.transducer = Transducer(lexicon)
        special = sorted(self.encoding.special_tokens_set)
        self.special = re.compile(f"({'|'.join(map(re.escape, special))})") if special else None
        self.special_ids = {t: np.array([self.encoding.encode_single_token(t)], "<i4").tobytes() for t in special}
        self.known = dict(self.special_ids)

    def _merge(self, word: str) -> bytes:
        ids = self.encoding.encode_ordinary(word)
        return struct.pack(f"<{len(ids)}i", *ids)

    def _units(self, text: str) -> list[str]:
        """The text in units; special tokens stand alone."""
        if not self.special or not self.special.search(text):
            return UNIT.findall(text)
        parts = self.special.split(text)
        return [u for i, part in enumerate(parts) for u in ([part] if i % 2 else UNIT.findall(part))]

    def encode(self, texts: list[str]) -> list[bytes]:
        units = [self._units(text) for text in texts]
        if len(self.known) > MOST_KNOWN:
            self.known = dict(self.special_ids)
        words = list(set().union(*units).difference(self.known))
        if words:
            numbers = self.transducer.find([w.encode() for w in words])
            ids, offsets = self.transducer.ids, self.transducer.offsets
            for word, n in zip(words, numbers.tolist()):
                self.known[word] = ids[offsets[n] : offsets[n + 1]].tobytes() if n >= 0 else self._merge(word)
        return [b"".join(map(self.known.__getitem__, u)) for u in units]


def cut_long(text: str) -> Iterator[str]:
    """``text`` in parts of about ``CHUNK`` characters that may be encoded apart."""
    start = 0
    while len(text) - start > CHUNK and (border := CUT.search(text, start + CHUNK)):
        yield text[start : border.end()]
        start = border.end()
    yield text[start:]


def _chunks(texts: Iterable[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Parts of texts and the rows they belong to, about ``CHUNK`` characters at a time."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        for part in cut_long(text):
            rows.append(row)
            parts.append(part)
            size += len(part)
            if size >= CHUNK:
                yield rows, parts
                rows, parts, size = [], [], 0
    if parts:
        yield rows, parts


def frequent_words(docs: DataFrame, most: int) -> list[str]:
    """The most frequent words of all texts, each with the space before it; no more than ``most``.

    Words are counted by size of their count first, so that only those chosen reach the driver.
    """
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(r" ?\S+"), F.lit(0))).alias("word"))
    counts = words.where(F.octet_length("word") <= WIDEST).groupBy("word").count().where("count > 1")
    sized = materialize(counts.select("word", F.floor(16 * F.log2("count")).alias("size")), "word-counts")
    least, total = None, 0
    for size, n in sorted(sized.groupBy("size").count().collect(), reverse=True):
        total += n
        if total > most:
            break
        least = size
    return [] if least is None else [r["word"] for r in sized.where(F.col("size") >= least).select("word").collect()]


def compile_lexicon(spark: SparkSession, words: list[str], vocabulary: bytes) -> str:
    """Compiles ``words``, hands the file to every executor, and gives the name it has there."""
    encoding = ByteEncoder(vocabulary).encoding
    special = encoding.special_tokens_set
    ids = {w.encode(): np.array(encoding.encode_ordinary(w), np.int32) for w in words if w not in special}
    file = io.BytesIO()
    np.save(file, Transducer.compiled(ids))
    name = f"lexicon-{uuid.uuid4().hex[:12]}.npy"
    spark.sparkContext.addFile(write_bytes(spark, name, file.getvalue()))
    return name


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes, name: str) -> LexiconEncoder:
    return LexiconEncoder(vocabulary, np.load(SparkFiles.get(name), mmap_mode="r"))


def encode_texts(docs: DataFrame, tokenizer_file: str, lexicon_words: int = 1 << 17) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the whole text.

    ``lexicon_words`` bounds the compiled lexicon, not the result. Null and empty texts have
    no ids; rows that repeat are encoded each. Very long texts are encoded in parts, cut where
    no token can cross. Columns other than ``doc_id`` and ``text`` are ignored. The file's
    special tokens are recognised in texts.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as file:
        vocabulary = file.read()
    name = compile_lexicon(spark, frequent_words(docs, lexicon_words), vocabulary)
    sent = spark.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(sent.value, name)

        def rows(ids_of: pa.Array, first: int, found: list[list[bytes]]) -> pa.RecordBatch:
            texts = [b"".join(parts) for parts in found]
            offsets = pa.array(np.cumsum([0, *(len(t) // 4 for t in texts)]), pa.int32())
            ids = pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(texts), "<i4")))
            return pa.RecordBatch.from_arrays([ids_of.slice(first, len(texts)), ids], ["doc_id", "ids"])

        for batch in batches:
            first, found = 0, []
            for at, parts in _chunks(t.as_py() or "" for t in batch.column(1)):
                if len(found) > 1:  # all but the last row are whole
                    yield rows(batch.column(0), first, found[:-1])
                    first, found = first + len(found) - 1, found[-1:]
                for row, ids in zip(at, encoder.encode(parts)):
                    if row - first == len(found):
                        found.append([])
                    found[-1].append(ids)
            if found:
                yield rows(batch.column(0), first, found)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


class Decoder:
    """Texts of token ids; the tokens of many texts are joined at once."""

    def __init__(self, vocabulary: bytes):
        self.encoding = ByteEncoder(vocabulary).encoding
        tokens: list[bytes | None] = [None] * (self.encoding.max_token_value + 1)
        special = (t.encode() for t in self.encoding.special_tokens_set)
        for token in [*self.encoding.token_byte_values(), *special]:
            tokens[self.encoding.encode_single_token(token)] = token
        self.tokens = pa.array(tokens, pa.binary())

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The text of each run of ``ids`` between two ``offsets``; bytes that are not UTF-8 are replaced."""
        tokens = self.tokens.take(pa.array(ids[offsets[0] : offsets[-1]]))
        if not tokens.null_count:
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets - offsets[0]), tokens), b"")
            try:
                return joined.cast(pa.string())
            except pa.ArrowInvalid:
                pass
        return pa.array([self.encoding.decode(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:])], pa.string())


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``text``, what its ``ids`` decode to; special tokens are written out."""
    with open(tokenizer_file, "rb") as file:
        sent = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _decoder(sent.value)
        for part in (batch.slice(start, DECODED_ROWS) for batch in batches for start in range(0, batch.num_rows, DECODED_ROWS)):
            texts = decoder.decode(part.column(1).values.to_numpy(), part.column(1).offsets.to_numpy())
            yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


@lru_cache(maxsize=1)
def _decoder(vocabulary: bytes) -> Decoder:
    return Decoder(vocabulary)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the 50,257-token vocabulary and decoded again, as digests."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded = decode_ids(encode_texts(table(spark, data_dir, "documents"), file), file)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
