"""SentencePiece encoding and decoding by a batched Viterbi search.

Words of equal length advance together, one character at a time.  Substring
hashes are probed in the sorted hashes of all pieces, and vectorised maxima
keep the best score and the piece that ends at each position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aerodim.llm.common import read_table
from aerodim.llm.shingles import slices

SPACE = "▁"
#: Pieces never span a line break, nor a space that follows another character.
WORD = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
KNOWN_WORDS = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


class PieceCoder:
    """Encoder and decoder for the pieces and scores of one model file.

    A character that no piece covers is spelled in byte pieces.  The search
    finds the segmentation with the highest total score.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        usable = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.text = {i: model.id_to_piece(i).encode() for i in usable} | {i: bytes([b]) for b, i in self.bytes.items()}
        pieces = [model.id_to_piece(i) for i in usable]
        self.longest = max(map(len, pieces))
        keys = np.array([self._hash(p) for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.piece_ids = keys[order], np.array(usable)[order]
        self.scores = np.array([model.get_score(i) for i in usable])[order]
        self.marked = np.zeros(1 << 20, bool)  # tells most substrings that are no piece without a search
        self.marked[self.keys >> np.uint64(44)] = True
        self.missing = 2 * min(self.scores.min(), -1.0)

    @staticmethod
    def _hash(piece: str) -> int:
        h = 0
        for c in map(ord, piece):
            h = (h + c + 1) * int(_STEP) % (1 << 64)
        return h

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Each word's ids as little-endian 32-bit numbers."""
        out: list[bytes] = [b""] * len(words)
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            by_length.setdefault(len(word), []).append(i)
        for length, group in by_length.items():
            rows = max(1, 2_000_000 // max(1, length))
            for at in range(0, len(group), rows):
                part = group[at:at + rows]
                for i, ids in zip(part, self._search([words[i] for i in part], length)):
                    out[i] = np.array(ids, "<u4").tobytes()
        return out

    def _search(self, words: list[str], length: int) -> Iterator[list[int]]:
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length).T.astype(np.uint64)
        best = np.full((length + 1, len(words)), -np.inf)
        best[0] = 0
        piece = np.full((length + 1, len(words)), -1)
        back = np.zeros((length + 1, len(words)), np.int32)
        for start in range(length):
            hashes = np.zeros(len(words), np.uint64)
            for end in range(start + 1, min(length, start + self.longest) + 1):
                hashes = (hashes + points[end - 1] + np.uint64(1)) * _STEP
                if end == start + 1:  # bytes spell a character that is no piece
                    value = best[start] + self.missing
                    better = value > best[end]
                    best[end][better], piece[end][better], back[end][better] = value[better], -1, start
                some = np.flatnonzero(self.marked[hashes >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.keys, hashes[some]), len(self.keys) - 1)
                some, at = (x[self.keys[at] == hashes[some]] for x in (some, at))
                value = best[start][some] + self.scores[at]
                better = value > best[end][some]
                some = some[better]
                best[end][some], piece[end][some], back[end][some] = value[better], self.piece_ids[at[better]], start
        piece, back = piece.T.tolist(), back.T.tolist()
        for word, own, before in zip(words, piece, back):
            ids, end = [], length
            while end:
                if own[end] >= 0:
                    ids.append(own[end])
                else:
                    ids += [self.bytes[b] for b in reversed(word[end - 1].encode())]
                end = before[end]
            yield ids[::-1]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; exact for everything that :func:`encode` made."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode().replace(SPACE, " ")[1:]


@cache
def _coder(model_file: str) -> PieceCoder:
    return PieceCoder(model_file)


def encode(docs: DataFrame, model_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, ids)``: the piece ids of every text, a space put before it; null gives an empty list.

    A U+2581 in a text counts as a space.  ``model_file`` must exist on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, known = _coder(model_file), {}
        for batch in slices(batches, "text", 1 << 20):
            texts = [WORD.findall(f" {x}".replace(" ", SPACE)) if x else [] for x in batch.column("text").to_pylist()]
            if len(known) > KNOWN_WORDS:
                known = {}
            new = list(set().union(*texts) - known.keys())
            known.update(zip(new, coder.encode_words(new)))
            ids = [np.frombuffer(b"".join(map(known.__getitem__, words)), "<i4") for words in texts]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(ids, pa.list_(pa.int32()))], ["id", "ids"])

    return docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        run, "id long, ids array<int>").withColumnRenamed("id", id)


def decode(encoded: DataFrame, model_file: str, id: str = "doc_id") -> DataFrame:
    """``(id, ids, text)`` from the output of :func:`encode`; no ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model_file)
        for batch in batches:
            texts = [coder.decode(x.values.to_numpy()) if x.is_valid else None for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["id", "ids", "text"])

    return encoded.select(F.col(id).alias("id"), "ids").mapInArrow(
        run, "id long, ids array<int>, text string").withColumnRenamed("id", id)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: number and checksum of its ids, digest of the decoded text."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = decode(encode(read_table(spark, tables_dir, "documents"), model_file), model_file)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_ids"),
                        F.crc32(F.array_join("ids", " ")).alias("ids_crc32"), F.sha2("text", 256).alias("decoded_sha256"))
