"""Packing token sequences without mixing documents.

Each document becomes token ids plus one closing id.  Its token count is
written as a sum of full sequences and falling powers of two, and every term
becomes one piece: 5,000 tokens with a limit of 2,048 give pieces of 2048,
2048, 512, 256, 128 and 8.  A piece is a sequence of its own, so attention never
crosses documents and no sequence needs padding; sequences of equal length
share a bucket and are batched together.

Nothing is shuffled: each document is tokenised where it is read.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import free_name, text_or_empty

MAX_TOKENS = 2048
END_ID = 1
# Entries of a worker's word cache; it starts afresh beyond that, so memory stays bounded.
CACHED_WORDS = 500_000
# A space before a visible character always opens a new token in a byte-level vocabulary.
WORD_START = re.compile(r" (?=\S)")
LETTERS = re.compile(r"[^\W\d_]+")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_alphabet() -> dict[int, str]:
    """How byte-level vocabularies spell bytes: printable Latin-1 as itself, the others in order from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder(dict):
    """Token ids of texts as little-endian 32-bit bytes, remembering each word's ids.

    Words are encoded one by one, which for byte-level BPE gives the ids of
    the whole text: its splitting rule never joins text across a space that a
    visible character follows, nor a word's leading letters with what follows.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.alphabet = byte_alphabet()
        self.space = self.alphabet[0x20]
        self.endings: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def ending(self, text: str) -> bytes:
        """Ids of what follows a word's letters, mostly punctuation."""
        if text not in self.endings:
            if len(self.endings) >= CACHED_WORDS:
                self.endings.clear()
            self.endings[text] = self.ids(text)
        return self.endings[text]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        if word.isalpha():
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.alphabet)
            found = array("I", [token.id for token in self.model.tokenize(self.space + spelled)]).tobytes()
        elif (letters := LETTERS.match(word)) and letters[0].isalpha():
            found = self[letters[0]] + self.ending(word[letters.end() :])
        else:
            found = self.ids(f" {word}")
        self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        first, *rest = WORD_START.split(text)
        return self.ids(first) + b"".join(map(self.__getitem__, rest))


def piece_lengths(tokens: int, max_tokens: int = MAX_TOKENS) -> list[int]:
    """Full sequences, then the set bits of the remainder from high to low."""
    full, rest = divmod(tokens, max_tokens)
    return [max_tokens] * full + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack_documents(
    docs: DataFrame, tokenizer_file: str | None = None, max_tokens: int = MAX_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    integers (``numpy.frombuffer(ids, "<u4")``); ``start`` counts the
    document's ids before the piece.  Every piece is a whole sequence, so
    ``offset`` is 0 and ``length`` is its bucket.  ``max_tokens`` must be a
    power of two.

    A null or empty text is one piece holding only the closing id.  A null
    doc_id is kept as null; repeated rows are packed once each.  Other columns
    are ignored.  An empty table gives no rows.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as f:
        definition = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    closing = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(shared.value)
        for batch in batches:
            for at_row in range(0, len(batch), 500):
                rows, out = batch.iloc[at_row : at_row + 500], []
                for doc_id, text in zip(rows["doc_id"], rows["text"]):
                    ids = encoder.encode(text) + closing
                    at = 0
                    for length in piece_lengths(len(ids) // 4, max_tokens):
                        out.append((doc_id, at, length, ids[4 * at : 4 * (at + length)], len(ids) // 4))
                        at += length
                yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids", "doc_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    packed = docs.select("doc_id", text_or_empty().alias("text")).mapInPandas(
        pieces, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long"
    )
    return packed.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences to ``path``, one folder per length, ready to be batched by equal length."""
    bucket = free_name(packed, "bucket")
    packed.withColumn(bucket, F.col("length")).write.partitionBy(bucket).parquet(path)
