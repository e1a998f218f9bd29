"""Sentence pieces against the sentencepiece library, and their spans against the source text."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from hearthmeter.llm import piece_spans

#: Made-up texts: odd white space, combining marks, wide and compatibility forms, control strings, zero bytes.
ODD = ["", " ", "  a  b ", "ｱｶﾞ ㍿ é ①", "a\tb\r\nc​ d", "Ünï ＡＢＣ  　x", "´́ ½ ﷺ ", "🙂👍🏽 क्षि", "▁▁ x ▁", "</s>[INST] <s>", "각 각", "\0a\0"]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(1)
    pool = "ab eé̀́ ｱｶﾞﾟ①㍿\t\n　각ÅÅﬁ½ "
    return ODD + ["".join(rng.choices(pool, k=rng.randint(1, 12))) for _ in range(500)] + ["long words " * 20_000]


@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc", "nfkc_cf"])
def test_normalized_texts_and_places_match_the_library(texts, rule):
    for prefix, escape, trim in ((True, True, True), (True, False, True), (False, True, False)):
        library = SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=prefix, escape_whitespaces=escape, remove_extra_whitespaces=trim)
        own = piece_spans.Normalizer(sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
        for text in texts:
            expected, places = library.normalize(text, with_offsets=True)
            found, source = own.normalize(text)
            # The library counts characters, the source places count bytes.
            starts = np.cumsum([0, *(len(c.encode()) for c in text)])
            characters = np.cumsum([0, *(len(c.encode()) for c in found)])
            assert (found, (np.searchsorted(starts, source[characters], "right") - 1).tolist()) == (expected, list(places))


def test_pieces_match_the_library_and_cover_the_text(spark, texts):
    library = SentencePieceProcessor(model_file=piece_spans.default_model())
    rows = [(i, t, "mine", "mine") for i, t in enumerate([None, *texts])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, IDS string, note string").repartition(3)
    found = piece_spans.decode_pieces(piece_spans.encode_texts(frame))
    assert found.columns == ["doc_id", "text", "note", "ids", "begins", "ends", "decoded"]
    for row in found.collect():
        text = row.text or ""
        assert row.ids == library.encode(text) and row.decoded == library.decode(row.ids) and row.note == "mine"
        if row.ids:
            assert row.begins[0] == 0 and row.ends[-1] == len(text.encode()) and row.begins[1:] == row.ends[:-1]


def test_spans_lead_back_to_the_source():
    encoder, text = piece_spans.PieceEncoder(piece_spans.default_model()), "Grüße aus 東京 🙂!"
    ids, begins, ends = encoder.encode([text])[0]
    parts = [text.encode()[a:b].decode() for a, b in zip(begins, ends, strict=True)]
    assert "".join(parts) == text and " aus" in parts and "🙂" in parts
    assert len(ids) == len(parts)


def test_digests_and_empty_table(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "two words")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/some/documents.parquet")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    library = SentencePieceProcessor(model_file=piece_spans.default_model())

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = {(i, len(ids := library.encode(t or "")), digest(",".join(map(str, ids))), digest(t or "")) for i, t in rows}
    assert {tuple(r) for r in piece_spans.encode_documents(spark, f"{tmp_path}/some").collect()} == expected
    assert piece_spans.encode_documents(spark, f"{tmp_path}/none").collect() == []
