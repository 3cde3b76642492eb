import hashlib
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers

from lakeloom.llm.byte_encoding import VOCABULARY, count_tokens, encoder
from lakeloom.llm.common import tokenizer_file
from lakeloom.llm.packing import pack, plan_slots
from lakeloom.llm.piece_encoding import MODEL, codec, encode_documents

SCHEMA = "doc_id long, text string, ids string, start long"
ODD = [None, "", " ", "\n\n", "a", "  two  spaces ", "<|endoftext|> x <s>", "it's 2² 日本 😀\x00▁é", "ab " * 900, "z" * 5000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(k, text, "clash", 1) for k, text in enumerate(ODD)] + [(3, ODD[3], "clash", 1), (None, "no id", None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def random_texts(count, seed):
    letters = "  \n\t aaabbcdeTthe'ing.,éñß日本😀▁\x00 012==--"
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(count)]


def test_piece_codec_equals_library():
    path = tokenizer_file(MODEL)
    library, own = sentencepiece.SentencePieceProcessor(model_file=path), codec(path)
    for text in random_texts(3000, 1) + [t or "" for t in ODD]:
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert own.encode(text) == ids
        assert own.decode(ids) == library.decode(ids)
    rng = random.Random(2)
    for _ in range(2000):  # any ids, broken byte sequences included
        ids = [rng.choice([rng.randrange(32000), rng.randrange(3, 259)]) for _ in range(6)]
        assert own.decode(ids) == library.decode(ids)


def test_encoded_documents(spark, odd_docs):
    rows = encode_documents(odd_docs, tokenizer_file(MODEL)).collect()
    assert len(rows) == len(ODD) + 2
    for row in rows:
        packed = np.array(row["ids"], dtype="<u4").tobytes()
        assert row["n_tokens"] == len(row["ids"])
        assert row["ids_sha256"] == hashlib.sha256(packed).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(row["decoded"].encode()).hexdigest()
    assert [r["ids"] for r in rows if r["doc_id"] == 0] == [[1, 2]]
    assert encode_documents(odd_docs.limit(0), tokenizer_file(MODEL)).count() == 0


def test_byte_encoder_equals_library_in_any_chunks():
    path = tokenizer_file(VOCABULARY)
    library, own = tokenizers.Tokenizer.from_file(path), encoder(path)
    joined = ["".join(random_texts(30, seed)) for seed in range(40)]
    for text in joined + [t or "" for t in ODD] + ["x" * 700 + " y" * 300 + "<|endoftext|>" * 60 + " " * 500 + "z"]:
        ids = library.encode(text, add_special_tokens=False).ids
        for chunk, overlap in ((1 << 16, 256), (100, 16), (257, 64)):
            assert own.ids(text, chunk, overlap).tolist() == ids


def test_token_counts(odd_docs):
    library = tokenizers.Tokenizer.from_file(tokenizer_file(VOCABULARY))
    for row in count_tokens(odd_docs, tokenizer_file(VOCABULARY), chunk=200).where("doc_id is not null").collect():
        text = ODD[row["doc_id"]] or ""
        tokens = len(library.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), tokens, tokens > 512)


def test_plan_fills_sequences():
    histogram = np.zeros(2048, dtype=np.int64)
    histogram[[333, 900, 1, 2047]] = [5000, 70, 40, 3]
    slots, sequences = plan_slots(histogram, 2048)
    filled = np.zeros((sequences, 2048), dtype=np.int64)
    for slot in slots:
        for k in range(slot.count):
            filled[slot.sequence + k, slot.offset : slot.offset + slot.size] += 1
    assert filled.max() == 1
    assert filled.sum() == (histogram * np.arange(2048)).sum()
    assert filled.mean() > 0.99


def test_packed_pieces_are_the_documents(odd_docs):
    path, size = tokenizer_file(VOCABULARY), 64
    library = tokenizers.Tokenizer.from_file(path)
    rows = pack(odd_docs, path, capacity=size).collect()
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in rows)
    for (sequence, offset, length), (following, place, _) in zip(places, places[1:]):
        assert offset + length <= size
        assert place == (offset + length if following == sequence else 0)
    for key, text in enumerate(ODD):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        pieces = sorted((r["start"], r["length"], r["ids_crc32"]) for r in rows if r["doc_id"] == key)
        times = 2 if key == 3 else 1  # a repeated row is packed twice
        assert sum(n for _, n, _ in pieces) == times * len(ids)
        assert all(zlib.crc32(ids[a : a + n].tobytes()) == crc for a, n, crc in pieces)
    assert pack(odd_docs.limit(0), path).count() == 0
