"""Test encoding against the tokenizers library and lossless round trips through token files."""

import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallymill.llm import queries, token_files
from tallymill.llm.tokenizing import ID_TYPE, CachingWordEncoder, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r,.'sAz09é…  　\u0085\x1c\x7f中😀<",
    "  ",
    "\n\n",
    "'ll",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = CachingWordEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
        )
    )
    def assert_encodings_match(texts):
        actual = encoder.encode(pa.array(texts).cast(pa.binary())).to_pylist()
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual] == [
            e.ids for e in expected
        ]

    assert_encodings_match()


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_contiguous_and_round_trips(bits):
    for n_ids in (0, 1, 7, 8, 9, 100):
        ids = np.random.default_rng(n_ids).integers(0, 1 << bits, n_ids, np.uint32)
        expected = sum(int(value) << i * bits for i, value in enumerate(ids))
        packed = token_files.pack_ids(ids, bits)
        assert packed == expected.to_bytes((n_ids * bits + 7) // 8, "little")
        assert token_files.unpack_ids(packed, bits, n_ids).tolist() == ids.tolist()


def test_bit_width_is_minimal_and_overflow_raises():
    assert [token_files.bits_per_id(n) for n in (1, 2, 3, 32_768, 32_769)] == [
        1,
        1,
        2,
        15,
        16,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        token_files.pack_ids(np.array([8]), 3)


def test_sample_token_files_match_tokenizer(
    spark, sample_tables, sample_documents, tokenizer_file
):
    doc_ids, texts = zip(*sorted(sample_documents), strict=True)
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        texts, add_special_tokens=False
    )
    ids = [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(doc_ids, offsets, map(len, ids), map(zlib.crc32, ids), strict=False)
    assert_same_rows(queries.token_file_contents(spark, sample_tables), expected)


def test_edge_case_rows_and_long_texts_round_trip(
    spark, documents, tokenizer_file, tmp_path
):
    rows = [
        *EDGE_CASE_ROWS,
        (9005, "an id used again"),
        (50, generate_text(1, 150_000)),
        (51, "x" * 20_000),
    ]
    location = str(tmp_path / "token files")
    token_files.write_token_files(
        documents(rows), location, tokenizer_file, end_id=50256
    )
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = [
        (n, [*tokenizer.encode(text or "").ids, 50256])
        for n, text in collect_sorted_rows(rows)
    ]
    actual = token_files.read_token_files(spark, location).orderBy("start").collect()
    assert [
        (r.doc_id, np.frombuffer(r.ids, ID_TYPE).tolist()) for r in actual
    ] == expected
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            documents(rows), location, tokenizer_file, end_id=0
        )


@pytest.mark.usefixtures("partitions_kept_apart")
def test_11_bit_random_access_and_corruption_detection(
    spark, documents, tokenizer_file, tmp_path
):
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = config["model"]
    model["vocab"] = {token: n for token, n in model["vocab"].items() if n < 1256}
    config["added_tokens"], model["merges"] = [], model["merges"][:1000]
    small_tokenizer_path = tmp_path / "small.json"
    location = tmp_path / "tokens"
    small_tokenizer_path.write_text(json.dumps(config), encoding="utf-8")

    rows = [(n, generate_text(n, 40)) for n in range(60)]
    token_files.write_token_files(
        documents(rows), str(location), str(small_tokenizer_path), end_id=0
    )
    tokenizer = Tokenizer.from_file(str(small_tokenizer_path))
    all_ids = [n for _, text in rows for n in (*tokenizer.encode(text).ids, 0)]
    shards = sorted(location.glob("shards/*.bin"))
    assert len(shards) > 1
    assert sum(shard.stat().st_size - 1 for shard in shards) <= len(all_ids) * 11 / 8
    for start, end in [
        (0, 1),
        (13, 13),
        (5, 4000),
        (len(all_ids) - 3, len(all_ids) + 9),
        (0, 10**9),
    ]:
        assert (
            token_files.read_token_range(str(location), start, end).tolist()
            == all_ids[start:end]
        )

    # Simulate an orphaned file from a failed task, then a corrupted shard.
    (location / "shards" / "0000000000-lost.bin").write_bytes(b"half a block")
    assert token_files.read_token_files(spark, str(location)).count() == len(rows)
    shards[0].write_bytes(shards[0].read_bytes()[::-1])
    with pytest.raises(PythonException, match="damaged"):
        token_files.read_token_files(spark, str(location)).collect()


def test_empty_table(spark, documents, tokenizer_file, tmp_path):
    location = str(tmp_path / "tokens")
    token_files.write_token_files(documents([]), location, tokenizer_file, end_id=0)
    assert collect_sorted_rows(token_files.read_token_files(spark, location)) == []
    assert token_files.read_token_range(location, 0, 10).tolist() == []
