"""Test lattice tokenization against the sentencepiece library, and lossless round trips."""

import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from tallymill.llm import queries
from tallymill.llm.lattice import segment_words
from tallymill.llm.piece_table import PieceModel
from tallymill.llm.sentence_pieces import decode, encode
from tallymill.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, get_physical_plan, generate_text
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return PieceModel(resolve_tokenizer_path(queries.PIECE_MODEL_FILE))


def reference_encoded_rows(rows, model):
    processor = SentencePieceProcessor(model_proto=model.proto)
    return [(doc_id, text or "", processor.encode(text or "")) for doc_id, text in rows]


def test_sample_table_matches_sentencepiece(
    spark, as_if_large, sample_tables, sample_documents, model
):
    expected = [
        (n, len(ids), ids, True)
        for n, _, ids in reference_encoded_rows(sample_documents, model)
    ]
    result = queries.sentence_piece_ids(spark, sample_tables)
    assert_same_rows(result.collect(), expected)
    plan = get_physical_plan(result)
    assert plan.count("FileScan") == plan.count("MapInArrow ask") == 1
    assert plan.count("- Exchange ") == 4


def test_concatenated_pieces_and_repeated_characters_match_sentencepiece(
    documents, model
):
    rng = random.Random(0)
    pieces = model.table["piece"].to_pylist()
    texts = ["".join(rng.choices(pieces, k=40)).replace("▁", " ") for _ in range(600)]
    texts += [
        f"a{unit * n}b"
        for unit in (" ", "=", "-", "a", "ab", "*", ".")
        for n in range(70)
    ]
    rows = list(enumerate(texts))
    assert_same_rows(
        encode(documents(rows), model), reference_encoded_rows(rows, model)
    )


def test_segmentation_does_not_scan_all_edges_per_position(frame, model):
    words = ["the", "unbelievably", "é𐍈a", "abab" * 20]
    result = segment_words(
        frame("word string", [(f"▁{word}",) for word in words]), model
    )
    processor = SentencePieceProcessor(model_proto=model.proto)
    assert_same_rows(
        result.collect(), [(f"▁{word}", processor.encode(word)) for word in words]
    )
    aggregate_expr = get_physical_plan(result).split("aggregate(", 1)[1].splitlines()[0]
    assert "filter(" not in aggregate_expr


def test_round_trips_edge_case_rows_and_long_texts(documents, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 150_000)),
        (2, "x " + "the" * 30_000),
        (3, " " * 999 + "𐍈<s>"),
    ]
    result = decode(encode(documents(rows).coalesce(1), model, bundle_bytes=1), model)
    assert_same_rows(
        result,
        [(n, text, ids, text) for n, text, ids in reference_encoded_rows(rows, model)],
    )


def test_unigram_model_selects_highest_scoring_segmentation(documents, tmp_path):
    def serialize_piece(piece, score, piece_type):
        piece_bytes = piece.encode()
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(piece_bytes),
            piece_bytes,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    # Serialize the protobuf by hand for a synthetic model without byte fallback.
    rng = random.Random(1)
    pieces = {
        *"▁abc",
        *("".join(rng.choices("▁abc", k=rng.randrange(2, 5))) for _ in range(60)),
    }
    entries = [
        serialize_piece(piece, -rng.randrange(64, 640) / 64, 1)
        for piece in sorted(pieces)
    ]
    (tmp_path / "unigram.model").write_bytes(
        b"".join([serialize_piece("<unk>", 0, 2), *entries])
    )
    unigram_model = PieceModel(str(tmp_path / "unigram.model"))
    rows = [(n, "".join(rng.choices("aabbcc  xy", k=40))) for n in range(200)]
    assert_same_rows(
        encode(documents(rows), unigram_model),
        reference_encoded_rows(rows, unigram_model),
    )


def test_decodes_edge_case_token_ids(spark, model):
    cases = [
        (None, None),
        ([], ""),
        ([1, 272, None, 10**6, -1, 2], "the"),
        ([3 + 0xFF], "�"),
    ]
    df = spark.createDataFrame(cases, "ids array<int>, expected string")
    df = df.selectExpr("*", "1 AS decoded")
    assert all(row.decoded == row.expected for row in decode(df, model).collect())


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_encodes_empty_table_and_null_or_empty_texts(documents, model, rows):
    assert collect_sorted_rows(encode(documents(rows), model)) == [
        (n, "", []) for n, _ in rows
    ]
