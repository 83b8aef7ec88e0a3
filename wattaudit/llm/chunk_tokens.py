"""Encoding documents with a byte-pair vocabulary, reusing the chunks that documents share.

A text is cut where a rolling hash of its last characters hits a fixed value,
so copied passages are cut into the same chunks wherever they stand. Within a
task, a chunk is encoded once and its ids are reused. A cut may fall inside a
word, where ids of the parts differ from those of the whole: each join is
repaired by re-encoding from the last space before the cut to the next one
after it. Between spaces the tokenizer sees nothing of the rest, so the repaired
ids agree exactly with those of the whole text.

Memory is bounded: what a task remembers is cleared at a fixed number of entries
or characters. Texts are
not moved between machines, since that costs more than encoding a chunk again
in another task.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

HASH_CHARS = 8
HASH_FACTOR = 0x01000193
# A cut comes every so many characters on average.
CHUNK_CHARS = 512
CHUNKS_KEPT = 20_000
WORDS_KEPT = 300_000
# Text without spaces makes long words and chunks, so their characters count too. Ids take up to 16 bytes for each.
CHUNK_CHARS_KEPT = 12_000_000
WORD_CHARS_KEPT = 4_000_000
TEXTS_AT_ONCE = 256


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from its JSON definition, without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def cut_points(text: str) -> np.ndarray:
    """Positions at which the rolling hash of the characters before them asks for a cut."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if len(codes) <= HASH_CHARS:
        return np.zeros(0, dtype=np.int64)
    n = len(codes) - HASH_CHARS + 1
    rolling = np.zeros(n, dtype=np.uint32)
    for i in range(HASH_CHARS):
        rolling *= np.uint32(HASH_FACTOR)
        rolling += codes[i : i + n]
    return np.flatnonzero((rolling * np.uint32(0x9E3779B1)) >> np.uint32(8) < (1 << 24) // CHUNK_CHARS) + HASH_CHARS


class ChunkEncoder:
    """Encodes texts as the tokenizer would, from remembered chunks and words. Ids are held as bytes of int32."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.chunk_chars = self.word_chars = 0
        probe = "one two,  three 's é\n4"
        apart = b"".join(self._direct(part) for part in probe.split(" "))
        #: Whether ids of words do not depend on the spaces around them; if they do, texts are encoded whole.
        self.splits_at_spaces = apart == self._direct(probe)

    def _direct(self, text: str) -> bytes:
        return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Makes sure that all of ``words`` are known; those that are new go to the tokenizer at once.

        When memory is full, the words used since it was last full move to the
        older half and the rest is forgotten.
        """
        unknown = [word for word in words if word not in self.words]
        self.word_chars += sum(map(len, unknown))
        if len(self.words) + len(unknown) > WORDS_KEPT or self.word_chars > WORD_CHARS_KEPT:
            self.older, self.words = self.words, {}
            unknown = list(words)
            self.word_chars = sum(map(len, unknown))
        fresh = []
        for word in unknown:
            ids = self.older.get(word)
            if ids is None:
                fresh.append(word)
            else:
                self.words[word] = ids
        ids = (array("i", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False))
        self.words.update(zip(fresh, ids))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        if not self.splits_at_spaces:
            return [np.frombuffer(self._direct(text), dtype=np.int32) for text in texts]
        pieces = [repaired_chunks(text) for text in texts]
        if len(self.chunks) > CHUNKS_KEPT or self.chunk_chars > CHUNK_CHARS_KEPT:
            self.chunks.clear()
            self.chunk_chars = 0
        fresh = {chunk: chunk.split(" ") for chunk in {chunk for chunks in pieces for chunk in chunks} if chunk not in self.chunks}
        self.chunk_chars += sum(map(len, fresh))
        self._learn({word for words in fresh.values() for word in words})
        for chunk, words in fresh.items():
            self.chunks[chunk] = b"".join([self.words[word] for word in words])
        return [np.frombuffer(b"".join([self.chunks[chunk] for chunk in chunks]), dtype=np.int32) for chunks in pieces]


def repaired_chunks(text: str) -> list[str]:
    """The text's chunks, with the words that cuts fall into as pieces of their own.

    Every piece starts and ends at a space or at an end of the text.
    """
    chunks = []
    done = 0
    for cut in cut_points(text).tolist():
        if cut <= done:
            continue  # the last repair reached beyond this cut
        before = text.rfind(" ", done, cut)
        if before > done:
            chunks.append(text[done:before])
            done = before
        after = text.find(" ", cut)
        after = len(text) if after < 0 else after
        chunks.append(text[done:after])
        done = after
    return [*chunks, text[done:]]


def encode_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """(id, token_ids) of every document, and the decoded text if asked for; one row per input row.

    ``definition`` is the tokenizer's JSON, so executors need no file. No
    special tokens are added; those that a text spells out are recognised and
    decoded. A null or empty text has no ids and decodes to an empty text.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(definition)
        encoder = ChunkEncoder(tokenizer)
        for frame in frames:
            for at in range(0, len(frame), TEXTS_AT_ONCE):
                part = frame.iloc[at : at + TEXTS_AT_ONCE]
                ids = encoder.encode([text or "" for text in part["text"]])
                out = pd.DataFrame({id_col: part["id"], "token_ids": pd.Series(ids, index=part.index, dtype=object)})
                if with_text:
                    out["decoded"] = tokenizer.decode_batch([i.tolist() for i in ids], skip_special_tokens=False)
                yield out

    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    if with_text:
        schema = schema.add("decoded", "string")
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(run, schema)
