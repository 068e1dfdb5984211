"""Byte-level BPE against the tokenizer library, on texts made up for the test."""

import os
import random

import numpy as np
import pytest

from glyphdraw.llm import byte_pairs, jobs, packing


@pytest.fixture(scope="module")
def ranks():
    return packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def invented(n=60):
    r = random.Random(5)
    bits = ["it's", "''s", "we'll", "'", "été", "straße", "日本語", "漢字", "123", "4", "!?", "...", "\n", "\n\n", "\t", " ", "   ", "\x1d", "\x85", "　", "é", "😀", "<|endoftext|>", "ab"]
    return ["".join(r.choice(bits) + r.choice(["", " ", " "]) for _ in range(r.choice([1, 10, 200, 600]))) for _ in range(n)]


def test_chunks_encode_like_the_whole_text(spark, ranks):
    texts = [*invented(), None, "", " ", "x" * 900, " " * 900, "'s" * 500, "a" * 300 + " " + "b" * 700, "word " * 300, "a  b\n\n" * 200]
    rows = [(i if i % 7 else None, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, ids string").repartition(3)
    library = byte_pairs.vocabulary(ranks)
    expected = sorted(((d if d is not None else -1, library.encode_ordinary(t or "")) for d, t, _ in rows + rows[:3]))
    got = byte_pairs.decode(byte_pairs.encode(docs, ranks, chunk=97, overlap=11), ranks).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == expected
    assert sorted(bytes(r.decoded) for r in got) == sorted((t or "").encode() for _, t, _ in rows + rows[:3])


def test_very_long_run_of_white_space(spark, ranks):
    text = "a" + " " * 1_200_000 + "b\n"
    got = byte_pairs.decode(byte_pairs.encode(spark.createDataFrame([(1, text)], "doc_id long, text string"), ranks), ranks).first()
    assert bytes(got.decoded) == text.encode()
    library, short = byte_pairs.vocabulary(ranks), "a" + " " * 12_000 + "b\n"
    assert byte_pairs.token_ids(library, short).tolist() == library.encode_ordinary(short)


def test_no_rows(spark, ranks):
    assert byte_pairs.encode(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0


def test_digests_of_stored_documents(spark, test_data_dir, ranks):
    import hashlib

    folder = os.path.join(test_data_dir, "sf0.001")
    library = byte_pairs.vocabulary(ranks)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = jobs.token_round_trip(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = np.array(library.encode_ordinary(texts[r.doc_id]), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
