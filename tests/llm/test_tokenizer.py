"""Test the tokenizer against the sentencepiece library."""

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece

from riskframe.llm.piece_model import PieceModel
from riskframe.llm.queries import TOKENIZER_FILE, load_tokenizer, token_round_trip
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    read_texts,
)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


def test_encode_and_decode_match_sentencepiece_on_edge_case_and_random_texts(
    spark, library
):
    rng = random.Random(0)
    pieces = [library.id_to_piece(n) for n in range(len(library))]
    texts = [
        *EDGE_CASE_TEXTS,
        "▁a ▁▁ <s></s><0x41> \ufffd\ufeff",
        *(
            char * n + "a"
            for char in " -=*.\n"
            for n in (*range(1, 40), 255, 256, 257, 5000)
        ),
        *("".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(2000)),
        *(
            "".join(rng.choices("etaon  é漢𠀀", k=rng.randrange(60)))
            for _ in range(2000)
        ),
        "".join(rng.choices("etaoinsr", k=30_000)),
    ]
    tokenizer = load_tokenizer()
    rows = collect_sorted(
        tokenizer.decode(
            tokenizer.encode(make_documents_df(spark, texts), add_begin=True)
        )
    )
    expected = library.encode(
        [text or "" for text in texts], add_bos=True, add_eos=True
    )
    assert [row.token_ids for row in rows] == expected
    assert [row.decoded for row in rows] == library.decode(expected)


def test_null_and_empty_texts_without_special_tokens_produce_no_ids(spark):
    tokenizer = load_tokenizer()
    decoded_df = tokenizer.decode(
        tokenizer.encode(make_documents_df(spark, [None, ""]), add_end=False)
    )
    assert decoded_df.select("token_ids", "decoded").collect() == [([], "")] * 2


def test_decode_matches_sentencepiece_and_rejects_out_of_range_ids(spark, library):
    rng = random.Random(1)
    byte_ids = [3 + value for value in "é€😀 a".encode() + b"\xed\xa0\xc0"]
    candidate_ids = [0, 1, 2, *byte_ids, *library.encode("  a b, the")]
    sequences = [rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(5000)]
    tokens_df = spark.createDataFrame(
        pa.table({"n": range(5001), "token_ids": [*sequences, None]})
    )
    tokenizer = load_tokenizer()
    assert collect_sorted(tokenizer.decode(tokens_df), "decoded") == [
        *map(library.decode, sequences),
        "",
    ]
    with pytest.raises(Exception, match="token ids must lie"):
        tokenizer.decode(spark.sql("SELECT array(32000) AS token_ids")).collect()


def test_report_hashes_match_sentencepiece_output(spark, medium_dir, library):
    for row, text in zip(
        collect_sorted(token_round_trip(spark, medium_dir)), read_texts(medium_dir)
    ):
        ids = library.encode(text, add_eos=True)
        results = " ".join(map(str, ids)), library.decode(ids)
        assert row[1:] == (
            len(ids),
            *(hashlib.sha256(r.encode()).hexdigest() for r in results),
        )


def test_rejects_model_that_normalises_whitespace(model_file, tmp_path):
    # Append a normaliser protobuf message that enables remove_extra_whitespaces.
    (tmp_path / "other.model").write_bytes(
        model_file.read_bytes() + b"\x1a\x02\x20\x01"
    )
    with pytest.raises(ValueError, match="keep all white space"):
        PieceModel.read(str(tmp_path / "other.model"))
