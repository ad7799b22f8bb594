"""Token ids, counts and files against the tokenizers' own libraries, on texts made up for the test."""

import hashlib
import os
import zlib

import numpy as np
import pytest

from refinery.llm import piece_codec, token_counts, token_files
from refinery.sources.storage import unique_root

ODD_TEXTS = [
    None, "", " ", "  ", "a ", " a", "a  b ", "a▁ b", "▁", "▁ ▁", "a▁  ▁b", "a \n b\t", "x\x85w \x1c q 　 c",
    "<|endoftext|> x<|endoftext|>y", "<s> </s> <unk> <0x0A>", "it's ﬁne é ́a\ń", "Σας ΟΔΟΣ. İstanbul", "日本語 text 🤷🏽 ok",
    "The cat sat. The cat sat.", "word " * 5000, "x" * 3000,
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "a", 1) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "a", 1), (3, "again", "a", 1), (3, "again", "a", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, ids int")


def pieces():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))


def library_ids(name, text):
    if name.endswith(".model"):
        return pieces().encode(text or "")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path(name)).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_equal_the_library(docs, name):
    rows = docs.select("doc_id", "text").collect()
    found = token_counts.count_tokens(docs, path(name), limit=4).collect()
    want = [(r.doc_id, len((r.text or "").encode()), n := len(library_ids(name, r.text)), n > 4) for r in rows]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_whole_tokens_are_proven(spark):
    from refinery.llm.chunks import WordBpe

    assert 10_000 < len(token_counts.whole_tokens(path("word_bpe_49k.json"))) < WordBpe(path("word_bpe_49k.json")).library.get_vocab_size()


def test_pieces_equal_the_library_and_decode(docs):
    name = "piece_bpe_32k.model"
    apart = piece_codec.decode_pieces(piece_codec.encode_pieces(docs, path(name)), path(name))
    both = piece_codec.round_trip_pieces(docs, path(name)).collect()
    assert sorted(map(repr, both)) == sorted(map(repr, apart.collect()))
    want = [(r.doc_id, ids := library_ids(name, r.text), pieces().decode(ids)) for r in docs.collect()]
    assert sorted(((r.doc_id, r.ids, r.decoded) for r in both), key=str) == sorted(want, key=str)


def test_token_files_hold_all_ids_in_order(spark, docs):
    folder = unique_root(spark, "test-tokens")
    token_files.write_token_files(docs, path("word_bpe_49k.json"), folder, end_id=1)
    found = token_files.read_token_files(spark, folder).withColumn("crc", token_files.ids_crc32("ids")).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r.doc_id for r in docs.collect()), key=lambda x: (x is not None, x))
    start = 0
    for r in found:
        assert r.start == start and r.ids[-1] == 1
        assert r.crc == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        start += len(r.ids)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert all(r.ids[:-1] == library_ids("word_bpe_49k.json", texts[r.doc_id]) for r in found if r.doc_id != 3)
    one = token_files.read_token_files(spark, folder).where("doc_id = 18").collect()
    assert [r.doc_id for r in one] == [18]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    folder = unique_root(spark, "test-tokens")
    token_files.write_token_files(none, path("word_bpe_49k.json"), folder, end_id=1)
    assert token_counts.count_tokens(none, path("word_bpe_49k.json")).count() == 0
    assert piece_codec.encode_pieces(none, path("piece_bpe_32k.model")).count() == 0
    assert token_files.read_token_files(spark, folder).count() == 0


def test_digest_of_ids(spark, tmp_path):
    from refinery.llm import jobs

    spark.createDataFrame([(1, "Hello  world")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    row = jobs.piece_round_trip(spark, str(tmp_path)).first()
    ids = library_ids("piece_bpe_32k.model", "Hello  world")
    assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert row.decoded_sha256 == hashlib.sha256(b"Hello  world").hexdigest()
