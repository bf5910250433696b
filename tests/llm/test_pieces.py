"""Tests for token encoding, spans and decoding, checked against the sentencepiece library."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from meterloom.llm import queries
from meterloom.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, prose, read_sample_rows
from tests.support import make_dataframe, collect_rows


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    size = len(payload)
    encoded = [field_number << 3 | 2]
    while size > 0x7F:
        encoded.append(size & 0x7F | 0x80)
        size >>= 7
    return bytes([*encoded, size]) + payload


def rules(rule_name: str, **flags: bool) -> bytes:
    normalizer = SentencePieceNormalizer(
        rule_name=rule_name, escape_whitespaces=True, **flags
    )
    return encode_protobuf_field(3, normalizer.serialized_normalizer_spec())


# Protobuf fields appended to the serialized model to override its settings.
NORMALIZER_VARIANTS = {
    "as shipped": b"",
    "compatibility forms": rules(
        "nmt_nfkc", add_dummy_prefix=True, remove_extra_whitespaces=True
    ),
    "case folding": rules(
        "nfkc_cf", add_dummy_prefix=False, remove_extra_whitespaces=False
    ),
    "space as suffix": rules("nmt_nfkc", add_dummy_prefix=True)
    + encode_protobuf_field(2, b"\xc0\x01\x01"),
    "own symbol": rules("nmt_nfkc")
    + encode_protobuf_field(1, encode_protobuf_field(1, "ﬁ①".encode()) + b"\x18\x04"),
}


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return queries.load_piece_model()


@pytest.mark.parametrize("variant", NORMALIZER_VARIANTS)
def test_ids_and_spans_match_sentencepiece(model, variant):
    serialized = model.serialized + NORMALIZER_VARIANTS[variant]
    variant_model = PieceModel(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    rng = random.Random(0)
    fragments = [*"  aeZ\n\t\x00\x01▁ﬁ①㍿½¨\xa0̣́​　ｶﾞ하🧌", "the ", "<s>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    for text in map(str.encode, [*EDGE_CASE_TEXTS[1:], *texts]):
        ids, offsets = variant_model.encode(text, add_bos=False, add_eos=False)
        expected = reference.encode_as_offset_mapping(text)
        assert ids.tolist() == expected["ids"], text
        assert (
            list(zip(offsets, offsets[1:], strict=False)) == expected["offsets"]
        ), text


def test_edge_case_texts_round_trip_through_spans_and_decoding(spark, model):
    texts = [*EDGE_CASE_TEXTS, prose(0, 60_000)]
    encoded = encode_pieces(make_corpus(spark, texts), model, add_bos=True)
    rows = collect_rows(encoded.withColumn("decoded", decode_pieces(col("ids"), model)))
    for text, (_, ids, starts, ends, decoded) in zip(texts, rows, strict=True):
        source = (text or "").encode()
        assert (ids[0], ids[-1], decoded) == (1, 2, text or "")
        assert b"".join(source[span] for span in map(slice, starts, ends)) == source


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, model):
    documents = make_dataframe(
        spark, "doc_id bigint, text string", [(None, None), (1, ""), (1, "")]
    )
    assert collect_rows(encode_pieces(documents, model)) == [
        (doc_id, [2], [0], [0]) for doc_id in (None, 1, 1)
    ]
    ids_df = make_dataframe(spark, "ids array<int>", [(None,), ([],)])
    assert collect_rows(ids_df.select(decode_pieces(col("ids"), model))) == [
        (None,),
        ("",),
    ]
    assert encode_pieces(make_corpus(spark, []), model).isEmpty()


def test_sample_digests_match_sentencepiece(spark, sample_dir, model):
    reference = SentencePieceProcessor(model_proto=model.serialized)
    expected = []
    for row in read_sample_rows(sample_dir, "documents"):
        ids = reference.encode(row["text"], add_eos=True)
        texts = (" ".join(map(str, ids)), reference.decode(ids))
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests, len(row["text"].encode())))
    assert collect_rows(queries.token_digests(spark, sample_dir)) == expected
