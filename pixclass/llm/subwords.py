"""SentencePiece encoding that maps every piece back to bytes of the original text.

The text is normalised here, by the rules compiled into the model: at each
position the longest entry of its character map is replaced, anything else is
copied, and for every normalised byte the original position is recorded. The
pieces of the text, encoded word by word and each distinct word once, must cover
the normalised text exactly; their lengths lead back through that record to spans
of original bytes.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from pixclass.llm.storage import table
from pixclass.llm.words import WordIds

SPACE = "▁"
OUTPUT_TOKENS = 1 << 20


class CharacterMap:
    """The compiled map: a double-array trie of UTF-8 keys, whose values point at zero-ended replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]
        self.starts = {b for b in range(256) if self.units and self._step(self._child(0), b) is not None}

    def _child(self, node: int) -> int:
        unit = self.units[node]
        return node ^ ((unit >> 10) << ((unit & 0x200) >> 6))

    def _step(self, base: int, byte: int) -> int | None:
        node = base ^ byte
        return node if self.units[node] & 0x800000FF == byte else None

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that starts at ``at``."""
        found, base = None, self._child(0)
        for end in range(at, len(text)):
            node = self._step(base, text[end])
            if node is None:
                break
            base = self._child(node)
            if self.units[node] >> 8 & 1:
                found = end + 1 - at, self.units[base] & 0x7FFFFFFF
        if found is None:
            return None
        length, start = found
        return length, self.replacements[start : self.replacements.index(0, start)]


class SpanEncoder:
    """Ids and original byte spans of texts, equal in ids to the library's own encoding."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = proto.normalizer_spec
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        texts = [p.piece for p in proto.pieces]
        #: Words may be encoded apart when no piece runs on across a space, and normalising again changes nothing.
        self.by_word = not self.map.units and self.rules.add_dummy_prefix and self.rules.escape_whitespaces
        self.by_word &= not any(SPACE in t.lstrip(SPACE) for t in texts)
        byte = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
        self.bytes = np.array([1 if p.type == byte else len(p.piece.encode()) for p in proto.pieces], np.int32)
        self.words = WordIds(self._ids, np.array([t.startswith(SPACE) for t in texts]))

    def normalise(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the original byte where that begins."""
        source = text.encode("utf-8", "replace")
        if self.map.units:
            parts, origin = self._mapped(source)
        else:
            parts, origin = source, np.arange(len(source) + 1, dtype=np.int32)
        codes = np.frombuffer(parts, np.uint8)
        blank = codes == 32
        if self.rules.remove_extra_whitespaces:
            keep = ~(blank & np.r_[True, blank[:-1]][: len(codes)])
            last = np.flatnonzero(~blank)
            keep[last[-1] + 1 if len(last) else 0 :] = False
            end = origin[last[-1] + 1] if len(last) else 0
            codes, origin = codes[keep], np.r_[origin[:-1][keep], end].astype(np.int32)
        if self.rules.add_dummy_prefix and len(codes):
            codes, origin = np.r_[np.uint8(32), codes], np.r_[origin[:1], origin]
        if not self.rules.escape_whitespaces:
            return codes.tobytes(), origin
        times = np.where(codes == 32, len(SPACE.encode()), 1)
        return codes.tobytes().replace(b" ", SPACE.encode()), np.r_[np.repeat(origin[:-1], times), origin[-1:]]

    def _mapped(self, source: bytes) -> tuple[bytes, np.ndarray]:
        parts, lengths, origins, at = [], [], [], 0
        while at < len(source):
            found = self.map.longest(source, at) if source[at] in self.map.starts else None
            if found is None:
                width = 1 + (source[at] >= 0xC0) + (source[at] >= 0xE0) + (source[at] >= 0xF0)
                found = width, source[at : at + width]
            parts.append(found[1])
            lengths.append(len(found[1]))
            origins.append(at)
            at += found[0]
        origin = np.repeat(np.array(origins, np.int32), np.array(lengths, np.int64))
        return b"".join(parts), np.r_[origin, np.int32(len(source))]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.processor.encode(text), np.int32)

    def encode(self, text: str) -> np.ndarray:
        if not self.by_word or "  " in text or text[:1] == " " or text[-1:] == " " or SPACE in text or not text:
            return self._ids(text)
        return np.frombuffer(self.words(text.split(" ")), np.int32)

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and where each piece's original bytes begin and end."""
        ids = self.encode(text)
        normal, origin = self.normalise(text)
        sizes = self.bytes[ids]
        unknown = np.flatnonzero(ids == self.processor.unk_id())
        if len(unknown):
            sizes = self._with_unknown(text, ids, sizes)
        ends = np.cumsum(sizes)
        if len(ends) and ends[-1] != len(normal):
            raise ValueError("the pieces do not cover the normalised text")
        return ids, origin[np.r_[0, ends[:-1]].astype(np.int64)[: len(ids)]], origin[ends]

    def _with_unknown(self, text: str, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        pieces = self.processor.encode(text, out_type=str)
        return np.where(ids == self.processor.unk_id(), [len(p.encode()) for p in pieces], sizes)


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> SpanEncoder:
    return SpanEncoder(model)


def _sent_model(spark: SparkSession, model_file: str):
    with open(model_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (the end id last), and ``starts`` and ``ends``: original byte spans of the pieces.

    Null and empty texts have the end id only. The end id spans no bytes.
    """
    sent = _sent_model(docs.sparkSession, model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(sent.value)
        end = encoder.processor.eos_id()
        for batch in batches:
            first, held, size = 0, [], 0
            for row, text in enumerate(batch.column(1), 1):
                text = text.as_py() or ""
                ids, starts, ends = encoder.spans(text)
                total = ends[-1:] if len(ends) else np.zeros(1, np.int32)
                held.append((np.r_[ids, np.int32(end)], np.r_[starts, total], np.r_[ends, total]))
                size += len(ids)
                if size > OUTPUT_TOKENS or row == batch.num_rows:
                    offsets = pa.array(np.cumsum([0, *(len(h[0]) for h in held)]), pa.int32())
                    lists = [pa.ListArray.from_arrays(offsets, np.concatenate(x).astype(np.int32)) for x in zip(*held)]
                    ids_of = batch.column(0).slice(first, row - first)
                    yield pa.RecordBatch.from_arrays([ids_of, *lists], ["doc_id", "ids", "starts", "ends"])
                    first, held, size = row, [], 0

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    )


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, and digests of the ids, of the text that they decode to and of the pieces' spans.

    The first two are SHA-256 (ids in decimal with spaces between), ``spans_hash`` is XXH64 of all starts, then all ends.
    """
    sent = _sent_model(encoded.sparkSession, model_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _encoder(sent.value).processor
        for batch in batches:
            rows = []
            all_ids, offsets = batch.column(1).values.to_numpy(), batch.column(1).offsets.to_numpy()
            for start, end in zip(offsets, offsets[1:]):
                ids = all_ids[start:end].tolist()
                digest = hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
                rows.append((len(ids), digest, hashlib.sha256(processor.decode(ids).encode()).hexdigest()))
            columns = [pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in (pa.int64(), pa.string(), pa.string())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns, batch.column(2)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "spans_hash"]
            )

    return encoded.select("doc_id", "ids", F.xxhash64("starts", "ends")).mapInArrow(
        decode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, spans_hash long"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the 32,000-piece model and decoded again, as digests."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_documents(encode_documents(table(spark, data_dir, "documents"), model_file), model_file)
