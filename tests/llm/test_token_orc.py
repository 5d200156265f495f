import glob
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.orc
import pytest

from treelift.llm.common import tokenizer_file
from treelift.llm.token_orc import WordEncoder, _checksums, read_token_files, text_ids, word_memo, write_token_files

TEXTS = ["Hello world, it's  me.", None, "", "  lead and trail \n", "tab\tline\n\n  x", "naïve 東京 text x  y", "a \x1c b", "<|endoftext|> in <|endoftext|>",
         "x" * 5000, "word " * 30_000, "don't we'll  I'm", "　 wide", "A!! B!!\nC | D",
         " a", "a ", " ", "   ", "a \n b", "a\n b", "a  b", "b a\u00a0 c", "x a ", "\n",
         "word, word. (word) word*** 3rd x2! it's, don't... ² ½ⅷ! _a_ --- a-b -a naïve; é\u0301, ٣٤."]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    text = tokenizer_file("byte_bpe_50k.json").decode()
    return text, Tokenizer.from_str(text)


def test_words_put_together_equal_whole_texts(tokenizer):
    for text, ids in zip(TEXTS, text_ids(tokenizer[0], [t or "" for t in TEXTS])):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer[1].encode(text or "", add_special_tokens=False).ids


def test_small_memo_changes_nothing(tokenizer):
    memo = word_memo(tokenizer[0])
    small = type(memo)(memo.encode, capacity=20)
    texts = [t or "" for t in TEXTS]
    assert small.ids_of(texts) == memo.ids_of(texts)


def test_words_forgotten_and_asked_for_again(tokenizer):
    words = [" one", " two,", " three...", " x2!", " naïve", " 東京", "\n"]
    small = WordEncoder(tokenizer[0], capacity=24)
    for _ in range(3):
        for word in words:
            assert np.frombuffer(small([word])[0], "<u4").tolist() == tokenizer[1].encode(word, add_special_tokens=False).ids


def test_checksums_are_those_of_the_ids():
    ids = [[5, 70_000, 0], [0]]
    batch = pa.record_batch([pa.array([1, 2]), pa.array([0, 3]), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "start", "tokens"])
    found = next(_checksums(iter([batch]))).to_pylist()
    assert [r["ids_crc32"] for r in found] == [zlib.crc32(b"".join(i.to_bytes(4, "little") for i in own)) for own in ids]
    assert [r["n_tokens"] for r in found] == [3, 1]


def test_round_trip_in_id_order(spark, tokenizer, tmp_path):
    rows = [(3 * (97 - i) if i != 4 else None, t, "junk") for i, t in enumerate(TEXTS * 3)] + [(291, TEXTS[0], "junk")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    path = str(tmp_path / "tokens")
    write_token_files(docs, path, tokenizer[0])
    stored = read_token_files(spark, path).orderBy("start").collect()
    assert len(stored) == len(rows)
    assert [r.doc_id for r in stored] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    at = 0
    for r in stored:
        assert r.start == at and len(r.tokens) == r.n_tokens and r.tokens[-1] == 0
        at += r.n_tokens
    texts = sorted(tokenizer[1].decode(r.tokens[:-1], skip_special_tokens=False) for r in stored)
    assert texts == sorted(r[1] or "" for r in rows)
    one = read_token_files(spark, path, [291, 288]).orderBy("start").collect()
    assert [r.start for r in one] == [r.start for r in stored if r.doc_id in (291, 288)]
    assert all(pyarrow.orc.ORCFile(f).nstripes >= 1 for f in glob.glob(f"{path}/part-*"))


def test_empty_table(spark, tokenizer, tmp_path):
    path = str(tmp_path / "none")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer[0])
    assert read_token_files(spark, path).count() == 0
