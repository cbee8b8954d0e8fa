"""Encoding through a compiled lexicon, against the tokenizers library."""

import os

import numpy as np
from tokenizers import Tokenizer

from pixclass.llm import lexicon

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_transducer_finds_its_words_and_no_others():
    words = [b"walking", b"talking", b"walk", b"talk", b" a", b"a", "é".encode()]
    numbers = lexicon.Transducer.compiled({w: np.arange(len(w), dtype=np.int32) for w in words})
    transducer = lexicon.Transducer(numbers)
    found = transducer.find(words)
    assert sorted(found) == list(range(len(words)))
    for word, n in zip(words, found):
        ids = transducer.ids[transducer.offsets[n] : transducer.offsets[n + 1]]
        assert ids.tolist() == list(range(len(word)))
    assert (transducer.find([b"", b"wal", b"walkin", b"walked", b"b", b"a\0", b"walk" * 30]) == -1).all()
    assert len(transducer.final) < len(set(w[:i] for w in words for i in range(len(w) + 1)))


def test_empty_transducer_finds_nothing():
    transducer = lexicon.Transducer(lexicon.Transducer.compiled({}))
    assert (transducer.find([b"", b"a"]) == -1).all()


def test_ids_and_texts_equal_the_library(spark):
    texts = [
        None,
        "",
        " ",
        "a  b",
        "a \n \n b ",
        "x  <|endoftext|>  y<|endoftext|>",
        "don't  WE'LL\tgo",
        "naïve 漢字 ٣٤ ½    x\x1cy",
        "word " * 5,
        "".join(f"many words {i} " for i in range(120_000)),
        "unbroken" * 20_000,
    ]
    rows = [(i, t, "kept apart") for i, t in enumerate(texts)] + [(3, "a  b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    decoded = lexicon.decode_ids(lexicon.encode_texts(docs, FILE, lexicon_words=100), FILE).collect()
    library = Tokenizer.from_file(FILE)
    library.no_truncation()
    library.no_padding()
    assert len(decoded) == len(rows)
    for row in decoded:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == library.encode(text, add_special_tokens=False).ids
        assert row["text"] == text


def test_many_texts_decode_as_one_by_one():
    library = Tokenizer.from_file(FILE)
    with open(FILE, "rb") as file:
        decoder = lexicon.Decoder(file.read())
    whole = [library.encode(t, add_special_tokens=False).ids for t in ["", "a <|endoftext|> b", "naïve 漢字"]]
    for texts in (whole, [*whole, whole[2][:-1], whole[2][-1:]]):  # the last two are cut within a character
        offsets = np.cumsum([0, *map(len, texts)], dtype=np.int32)
        found = decoder.decode(np.concatenate(texts).astype(np.int32), offsets)
        assert found.to_pylist() == [library.decode(ids, skip_special_tokens=False) for ids in texts]
        later = decoder.decode(np.concatenate(texts).astype(np.int32), offsets[1:])
        assert later.to_pylist() == found.to_pylist()[1:]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lexicon.encode_texts(docs, FILE).collect() == []
