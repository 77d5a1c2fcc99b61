"""Compare token IDs, decoded text and source spans with the sentencepiece library."""

import hashlib
import random
from importlib.resources import files
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from stockledger.llm import pieces, queries
from tests.llm.support import make_documents, get_executed_plan, read_rows
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"aZ09 \t\n\0▁é😀語�ﬁ①㍿¨ｶﾞ\u00a0\u200b\u0301\u1100\u1161",
    "  ",
    " " * 20,
    " the",
    "<s>",
    "<0x41>",
    "𠜎𠜎",
]


@pytest.fixture(
    scope="module", params=["as_given", "nfkc", "folded_without_bytes", "no_prefix"]
)
def model_path(request, tmp_path_factory):
    """Return the path to a copy of the production model, optionally with different normalization settings."""
    model = ModelProto.FromString(Path(queries.piece_model_path()).read_bytes())
    rules_dir = files("sentencepiece") / "package_data"
    if request.param == "nfkc":
        model.normalizer_spec.precompiled_charsmap = (
            rules_dir / "nfkc.bin"
        ).read_bytes()
    elif request.param == "folded_without_bytes":
        model.normalizer_spec.precompiled_charsmap = (
            rules_dir / "nmt_nfkc_cf.bin"
        ).read_bytes()
        (
            model.normalizer_spec.remove_extra_whitespaces,
            model.trainer_spec.byte_fallback,
        ) = (True, False)
        del model.pieces[3:259]
    elif request.param == "no_prefix":
        model.normalizer_spec.add_dummy_prefix = False
    path = tmp_path_factory.mktemp("models") / "variant.model"
    path.write_bytes(model.SerializeToString())
    return str(path)


def test_ids_spans_and_decoded_text_match_sentencepiece(model_path):
    rng = random.Random(7)
    processor = SentencePieceProcessor(model_file=model_path)
    texts = [
        "",
        *FRAGMENTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)),
    ]
    codec = pieces.Codec(pieces.load_model(model_path))
    ids, offsets = codec.encode(pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        processor.decode(row) for row in ids.to_pylist()
    ]
    for text, bounds in zip(texts, offsets.to_pylist()):
        assert list(pairwise(bounds)) == [
            (piece.begin, piece.end) for piece in processor.encode_as_proto(text).pieces
        ]


def test_decoding_arbitrary_ids_matches_sentencepiece(model_path):
    rng = random.Random(8)
    processor = SentencePieceProcessor(model_file=model_path)
    id_pool = [
        *range(400),
        *[0, 1, 2, processor.piece_to_id("▁"), processor.piece_to_id("▁the")] * 40,
    ]
    rows = [rng.choices(id_pool, k=rng.randrange(6)) for _ in range(3000)]
    decoded = pieces.Codec(pieces.load_model(model_path)).decode(
        pa.array(rows, pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [processor.decode(row) for row in rows]


def test_round_trip_handles_edge_case_rows(spark):
    path = queries.piece_model_path()
    texts = [
        None,
        "",
        "Hello wörld",
        "Hello wörld",
        " two  spaces ",
        "long words " * 200_000,
        "x" * 50_000,
    ]
    encoded_df = pieces.encode(
        make_documents(spark, enumerate(texts)).selectExpr(
            "*", "'x' AS ids", "NULL AS other"
        ),
        path,
    )
    decoded_df = pieces.decode(encoded_df, path)
    assert decoded_df.columns == [
        "doc_id",
        "text",
        "other",
        "ids",
        "offsets",
        "decoded",
    ]
    actual = decoded_df.toArrow().sort_by("doc_id").to_pydict()
    assert actual["decoded"] == [text or "" for text in texts]
    assert actual["ids"][:2] == [[], []] and actual["offsets"][:3] == [
        [0],
        [0],
        [0, 5, 7, 10, 12],
    ]
    assert (
        collect_sorted_rows(
            pieces.decode(pieces.encode(make_documents(spark, []), path), path)
        )
        == []
    )
    nulls_df = make_documents(spark, [(None, None)])
    assert collect_sorted_rows(pieces.encode(nulls_df, path, round_trip=True)) == [
        (None, None, [], [0], "")
    ]


def test_round_trip_query_hashes_match_sentencepiece(spark, sample_dir):
    processor = SentencePieceProcessor(model_file=queries.piece_model_path())

    def reference_round_trip(text):
        ids = processor.encode(text)
        digests = [
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), processor.decode(ids))
        ]
        return len(ids), *digests

    result_df = queries.piece_round_trip(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(result_df)
    expected = sorted(
        (row["doc_id"], *reference_round_trip(row["text"]))
        for row in read_rows(sample_dir, "documents")
    )
    assert collect_sorted_rows(result_df.drop("offsets_hash")) == expected
    encoded_df = pieces.encode(
        queries.read(spark, sample_dir, "documents"), queries.piece_model_path()
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "offsets_hash"
    ) == collect_sorted_rows(encoded_df.selectExpr("doc_id", "xxhash64(offsets)"))
