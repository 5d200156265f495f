import struct

import numpy as np
import pytest

from treelift.llm.common import tokenizer_file
from treelift.llm.sentencepiece_codec import MARKER, Codec, PieceModel, decoded, encode_documents

TEXTS = ["Hello world, it's  me.", "", "  lead and trail \n", "tab\tline\n\n  x", "naïve 東京 \U0001f600 text x  y", "x" * 3000, "word " * 20_000, " ", "   ",
         f"a{MARKER}b {MARKER} c", "don't!!   stop", "A!! B!!\nC | D", "<s> </s> <unk> <0x41>", "é́ z", "aaaa aaaaaaa"]


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


def test_same_ids_as_sentencepiece(model):
    codec = Codec(model)
    ids, parity = codec.encode(TEXTS)
    for text, own, theirs in zip(TEXTS, ids, codec.reference.encode(TEXTS)):
        assert np.frombuffer(own, "<u4").tolist() == theirs, text[:50]
        assert codec.decode(np.array(theirs, int)) == codec.reference.decode(theirs)
    assert all(parity)
    small = Codec(model, capacity=10)
    assert small.encode(TEXTS)[0] == ids and small.encode(TEXTS[:3])[0] == ids[:3]


def test_unigram_model():
    # A model file made up for this test: three control pieces, scored words and characters.
    def message(number, value):
        return bytes([number << 3 | 2, len(value)]) + value

    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), (MARKER + "ab", -1.0, 1), (MARKER, -3.0, 1), ("a", -2.0, 1), ("b", -2.0, 1), ("abb", -2.5, 1)]
    data = b"".join(message(1, message(1, p.encode()) + b"\x15" + struct.pack("<f", s) + bytes([3 << 3, k])) for p, s, k in pieces) + message(2, bytes([3 << 3, 1]))
    model = PieceModel.parsed(data)
    assert [p[0] for p in model.pieces] == [p[0] for p in pieces] and model.kind == 1
    codec = Codec(data)
    texts = ["ab abb  b", "abba", " a "]
    ids, parity = codec.encode(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == codec.reference.encode(texts) and all(parity)


def test_documents_round_trip(spark, model):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, None, None), (1, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = encode_documents(docs, model)
    assert found.where("not parity or not round_trip or n_ids <> size(ids)").count() == 0 and found.count() == len(rows)
    texts = {r.doc_id: r.t for r in found.select("doc_id", decoded("ids", model).alias("t")).collect()}
    assert texts == {i: (t or "").replace(MARKER, " ") for i, t, _ in rows}
    assert encode_documents(docs.limit(0), model).count() == 0
