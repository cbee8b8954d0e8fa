"""Packing and SentencePiece encoding against the tokenizer libraries."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2
from tokenizers import Tokenizer

from pixclass.llm import packing, subwords

FOLDER = os.environ["TOKENIZER_DIR"]
PARTS = [" ", "  ", "\n", "\t", "a", "b", "é", "1", ".", "'s", "<s>", "<|endoftext|>", "　", "日", "Hello", "①", "ﬁ", "Ａ", "😀", "が", "▁"]


def _texts(n: int) -> list[str]:
    rng = random.Random(2)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(n)]


def test_word_by_word_ids_equal_the_tokenizers():
    file = f"{FOLDER}/byte_bpe_50k.json"
    tokenizer, encoder = Tokenizer.from_file(file), packing.ByteEncoder(open(file, "rb").read())
    for text in _texts(3000):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_spans_equal_the_library_with_and_without_a_character_map():
    plain = open(f"{FOLDER}/piece_bpe_32k.model", "rb").read()
    mapped = sentencepiece_model_pb2.ModelProto.FromString(plain)
    rules = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    rules = sentencepiece_model_pb2.ModelProto.FromString(rules).normalizer_spec
    mapped.normalizer_spec.precompiled_charsmap = rules.precompiled_charsmap
    mapped.normalizer_spec.remove_extra_whitespaces = True
    for model in (plain, mapped.SerializeToString()):
        encoder, library = subwords.SpanEncoder(model), sentencepiece.SentencePieceProcessor(model_proto=model)
        for text in _texts(3000):
            ids, starts, ends = encoder.spans(text)
            assert ids.tolist() == library.encode(text)
            pieces = library.encode(text, return_type="proto").pieces
            spans = [s for s, p in zip(zip(starts, ends), pieces) if not p.piece.startswith("<0x")]
            assert spans == [(p.begin, p.end) for p in pieces if not p.piece.startswith("<0x")]


def test_packing_places_every_piece_without_gaps(spark):
    rng = random.Random(4)
    texts = [" ".join(["word"] * rng.choice([0, 1, 5, 30, 60, 400])) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (900, None)], "doc_id long, text string")
    rows = packing.pack_documents(docs, capacity=64).collect()
    used: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used.get(r["sequence_id"], 0)
        used[r["sequence_id"]] = r["offset"] + r["length"]
    total = sum(r["length"] for r in rows)
    assert max(used.values()) <= 64 and len(used) <= 1.02 * total / 64 + 1
    nulls = [r for r in rows if r["doc_id"] == 900]
    assert [(r["length"], r["ids_crc32"]) for r in nulls] == [(1, zlib.crc32(b"\x02\0\0\0"))] * 2
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_digests_tell_of_ids_text_and_spans(spark):
    file = f"{FOLDER}/piece_bpe_32k.model"
    texts = [None, "", *_texts(40), "long text " * 30_000]
    encoded = subwords.encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), file)
    found = {r["doc_id"]: r for r in subwords.decode_documents(encoded, file).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    for i, text in enumerate(texts):
        ids = [*library.encode(text or ""), library.eos_id()]
        assert found[i]["n_tokens"] == len(ids)
        assert found[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    shifted = encoded.withColumn("ends", F.transform("ends", lambda end: end + 1))
    moved = {r["doc_id"]: r["spans_hash"] for r in subwords.decode_documents(shifted, file).collect()}
    assert all(moved[i] != found[i]["spans_hash"] for i in found)
