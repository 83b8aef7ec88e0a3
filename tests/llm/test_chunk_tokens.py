"""Encoding by chunks against encoding each text whole."""

from __future__ import annotations

import os

import pytest

from tests.llm.corpus import documents, odd_texts, prose
from wattaudit.llm.chunk_tokens import ChunkEncoder, cut_points, encode_documents, load_tokenizer
from wattaudit.llm.queries import tokenizer_definition

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")


def texts() -> list[str | None]:
    return odd_texts() + [prose(i, 700).replace("a", "É").replace("b", "'s ") for i in range(20)] + [prose(3, 700)] * 2


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name):
    tokenizer = load_tokenizer(tokenizer_definition(name=name))
    encoder = ChunkEncoder(tokenizer)
    assert encoder.splits_at_spaces == (name == "word_bpe_49k.json")
    for _ in range(2):  # the second time from memory
        for text, ids in zip(texts(), encoder.encode([t or "" for t in texts()])):
            assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_small_memory_changes_nothing(monkeypatch):
    monkeypatch.setattr("wattaudit.llm.chunk_tokens.WORDS_KEPT", 50)
    monkeypatch.setattr("wattaudit.llm.chunk_tokens.CHUNKS_KEPT", 10)
    tokenizer = load_tokenizer(tokenizer_definition())
    encoder = ChunkEncoder(tokenizer)
    for text in texts():
        assert encoder.encode([text or ""])[0].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_text_without_spaces_is_not_kept_for_long(monkeypatch):
    monkeypatch.setattr("wattaudit.llm.chunk_tokens.CHUNK_CHARS_KEPT", 20_000)
    monkeypatch.setattr("wattaudit.llm.chunk_tokens.WORD_CHARS_KEPT", 20_000)
    tokenizer = load_tokenizer(tokenizer_definition())
    encoder = ChunkEncoder(tokenizer)
    for start in range(60):
        text = "".join(chr(0x4E00 + (start * 37 + i * i) % 9000) for i in range(1500))
        assert encoder.encode([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        for kept in (encoder.chunks, encoder.words, encoder.older):
            assert sum(map(len, kept)) <= 21_500


def test_column_round_trip(spark):
    definition = tokenizer_definition()
    tokenizer = load_tokenizer(definition)
    docs = documents(spark, texts())
    rows = encode_documents(docs, definition, with_text=True).collect()
    assert len(rows) == len(texts())
    for row in rows:
        expected = tokenizer.encode(texts()[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == expected
        assert row.decoded == tokenizer.decode(expected, skip_special_tokens=False)
    assert encode_documents(docs.where("false"), definition).count() == 0


def test_copied_passages_are_cut_alike():
    passage = prose(9, 2000)
    inside = {int(c) for c in cut_points(passage)}
    moved = {int(c) - 11 for c in cut_points("other words" + passage)}
    assert len(inside) > 5 and inside <= moved
