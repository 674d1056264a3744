"""Alignment of two tokenizers' tokens, and how often their ids meet across a corpus.

Two encodings of one text can be cut together wherever a token of each ends at the
same byte.  Such cuts are found by divide and conquer: bisect for a common end near
the middle of an interval, then go on with both halves; an interval without a cut
inside is a group.  All texts of a batch are halved together, level by level.

Every pair of ids linked in some text is counted by documents.  Texts then meet these
counts in joins.  The commonest pairs are few enough to be sent to every task; the
rest travel by key.  Which pairs are sent changes no result.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aerodim.llm.common import read_table, stored
from aerodim.llm.shingles import slices

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SENT_PAIRS = 1 << 17
PAIR_ROWS = 1 << 22


@dataclass(frozen=True)
class Vocabulary:
    """An encoder of many texts, and the bytes that each id stands for."""

    encode: Callable[[list[str]], list[list[int]]]
    bytes: list[bytes]

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.bytes.__getitem__, ids)) == text


def byte_symbols() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(plain)))}


@cache
def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary in the ``tokenizers`` JSON form, whose ids follow its merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content["added_tokens"]}
    shown = byte_symbols()
    ranks = {bytes(map(shown.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    values = [b""] * (max(ranks.values()) + 1)
    for value, i in ranks.items():
        values[i] = value
    return Vocabulary(lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], values)


@cache
def pieces(path: str) -> Vocabulary:
    """A SentencePiece model; it puts a space before each text by itself."""
    model = SentencePieceProcessor(model_file=path)
    values = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else
              model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    return Vocabulary(lambda texts: model.encode(texts, num_threads=1), values)


def common_cuts(a: np.ndarray, b: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where groups end: positions in ``a`` and ``b``, rising arrays of token ends, of the same ends.

    ``a_first`` and ``b_first`` split both arrays into texts (one entry more than there
    are); each text has tokens in both, and its last ends agree.
    """
    low, high = np.asarray(a_first[:-1]), np.asarray(a_first[1:]) - 1  # places of a, the common end included
    b_low, b_high = np.asarray(b_first[:-1]), np.asarray(b_first[1:]) - 1
    done_a, done_b = [], []
    while len(low):
        leaf = (low == high) | (b_low == b_high)
        done_a.append(high[leaf])
        done_b.append(b_high[leaf])
        low, high, b_low, b_high = (x[~leaf] for x in (low, high, b_low, b_high))
        cut, b_cut = _right(a, b, (low + high - 1) // 2)
        none = cut >= high
        cut[none], b_cut[none] = _left(a, b, (low[none] + high[none] - 1) // 2, low[none], b_low[none])
        done_a.append(high[none])  # nothing is left to cut right of a cut found on the left
        done_b.append(b_high[none])
        parts = np.where(none, cut >= low, 2)  # in order of place, so that neighbours are searched together
        of = np.repeat(np.arange(len(low)), parts)
        second = np.concatenate(([False], of[1:] == of[:-1])) if len(of) else of.astype(bool)
        low, b_low = np.where(second, cut[of] + 1, low[of]), np.where(second, b_cut[of] + 1, b_low[of])
        high, b_high = np.where(second, high[of], cut[of]), np.where(second, b_high[of], b_cut[of])
    return np.sort(np.concatenate(done_a)), np.sort(np.concatenate(done_b))


def _right(a: np.ndarray, b: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first common end at or after each place of ``a``, as places of both."""
    at = at.copy()
    met = np.searchsorted(b, a[at])
    open_ = np.flatnonzero(b[met] != a[at])
    while len(open_):
        at[open_] = np.searchsorted(a, b[met[open_]])
        met[open_] = np.searchsorted(b, a[at[open_]])
        open_ = open_[b[met[open_]] != a[at[open_]]]
    return at, met


def _left(a: np.ndarray, b: np.ndarray, at: np.ndarray, low: np.ndarray, b_low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last common end before each place of ``a``; a place under ``low`` if there is none."""
    at = at.copy()
    met = np.searchsorted(b, a[at], "right") - 1
    open_ = np.arange(len(at))
    while len(open_):
        out = (met[open_] < b_low[open_]) | (at[open_] < low[open_])
        at[open_[out]] = low[open_[out]] - 1
        open_ = open_[~out]
        open_ = open_[b[met[open_]] != a[at[open_]]]
        at[open_] = np.searchsorted(a, b[met[open_]], "right") - 1
        again = open_[at[open_] >= low[open_]]
        met[again] = np.searchsorted(b, a[at[again]], "right") - 1
    return at, met


def _linked_pairs(a_ids: np.ndarray, b_ids: np.ndarray, a_end: np.ndarray, b_end: np.ndarray, text: np.ndarray,
                  size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text, pair, links)`` for the pairs linked in each text; a pair is ``a * size + b``."""
    a_n, b_n = np.diff(a_end, prepend=-1), np.diff(b_end, prepend=-1)
    a_at, b_at = a_end + 1 - a_n, b_end + 1 - b_n
    pairs_of_text = size * (int(a_ids.max()) + 1)
    keys, links = [], []

    def add(key: np.ndarray, n: np.ndarray | None = None) -> None:
        if n is None:
            key = np.sort(key)
        else:
            order = np.argsort(key, kind="stable")
            key, n = key[order], n[order]
        new = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        keys.append(key[new])
        links.append(np.diff(new, append=len(key)) if n is None else np.add.reduceat(n, new))

    long = a_n * b_n > PAIR_ROWS  # one group with very many pairs: multiply the uses of its ids
    for g in np.flatnonzero(long):
        x, x_n = np.unique(a_ids[a_at[g]:a_end[g] + 1], return_counts=True)
        y, y_n = np.unique(b_ids[b_at[g]:b_end[g] + 1], return_counts=True)
        for i in range(0, len(x), max(1, PAIR_ROWS // len(y))):
            part = slice(i, i + max(1, PAIR_ROWS // len(y)))
            add(text[g] * pairs_of_text + (x[part, None] * size + y).ravel(), (x_n[part, None] * y_n).ravel())
    short = np.flatnonzero(~long)
    total = np.cumsum((a_n * b_n)[short])
    at = 0
    while at < len(short):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIR_ROWS, "right")))
        g = short[at:to]
        n = (a_n * b_n)[g]
        group = np.repeat(g, n)
        k = np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n)
        one, other = np.divmod(k, b_n[group])
        add(text[group] * pairs_of_text + a_ids[a_at[group] + one] * size + b_ids[b_at[group] + other])
        at = to
    if len(keys) > 1:
        key, n = np.concatenate(keys), np.concatenate(links)
        keys, links = [], []
        add(key, n)
    return *np.divmod(keys[0], pairs_of_text), links[0]


def _written(a_ids: np.ndarray, b_ids: np.ndarray, a_end: np.ndarray, b_end: np.ndarray, words: np.ndarray) -> np.ndarray:
    """All ids as text in the order of groups, each with the sign that follows it: ``a1,a2|b1;a3|b2,b3;``."""
    a_n, b_n = np.diff(a_end, prepend=-1), np.diff(b_end, prepend=-1)
    out = np.empty(len(a_ids) + len(b_ids), object)
    a_sign, b_sign = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    a_sign[a_end], b_sign[b_end] = 1, 2
    out[np.arange(len(a_ids)) + np.repeat(b_end + 1 - b_n, a_n)] = words[a_sign, a_ids]
    out[np.arange(len(b_ids)) + np.repeat(a_end + 1, b_n)] = words[b_sign, b_ids]
    return out


class Aligner:
    """Aligns whole batches of texts encoded by two vocabularies."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.vocabularies = a, b
        self.lengths = [np.array([len(x) for x in v.bytes], np.int64) for v in (a, b)]
        ids = range(max(len(a.bytes), len(b.bytes)))
        self.words = np.array([[b"%d%c" % (i, sign) for i in ids] for sign in b",|;"], object)

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """Columns ``n_a, n_b, n_groups, n_links, groups_sha256, pairs, links`` for the texts."""
        n_a, n_b, n_groups, n_links = (np.zeros(len(texts), np.int64) for _ in range(4))
        digests = [""] * len(texts)
        ends = np.zeros(len(texts) + 1, np.int64)
        pairs = links = np.empty(0, np.int64)
        filled = [i for i, t in enumerate(texts) if t]
        encoded = [v.encode([texts[i] for i in filled]) for v in self.vocabularies]
        # Byte-level ids always spell their text.
        same = [k for k, i in enumerate(filled) if self.vocabularies[1].spells(encoded[1][k], b" " + texts[i].encode())]
        if same:
            at = np.array([filled[k] for k in same])
            n_a[at], n_b[at] = ([len(e[k]) for k in same] for e in encoded)
            firsts = [np.concatenate(([0], np.cumsum(n[at]))) for n in (n_a, n_b)]
            ids = [np.fromiter(chain.from_iterable(e[k] for k in same), np.int64, first[-1]) for e, first in zip(encoded, firsts)]
            a_end, b_end = common_cuts(*(np.cumsum(size[i]) for size, i in zip(self.lengths, ids)), *firsts)
            text = at[np.searchsorted(firsts[0], a_end, "right") - 1]
            n_groups = np.bincount(text, minlength=len(texts))
            owner, pairs, links = _linked_pairs(*ids, a_end, b_end, text, len(self.vocabularies[1].bytes))
            n_links = np.bincount(owner, links, len(texts)).astype(np.int64)
            ends[1:] = np.cumsum(np.bincount(owner, minlength=len(texts)))
            written = _written(*ids, a_end, b_end, self.words)
            bounds = firsts[0] + firsts[1]
            for i, low, high in zip(at, bounds, bounds[1:]):
                digests[i] = hashlib.sha256(b"".join(written[low:high])[:-1]).hexdigest()
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x)) for x in (pairs, links)]
        return [pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(n_links), pa.array(digests, pa.string()), *lists]


@cache
def _aligner(byte_level_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_level(byte_level_file), pieces(piece_file))


def aligned_texts(docs: DataFrame, byte_level_file: str, piece_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(row, id, n_a, n_b, n_groups, n_links, groups_sha256, pairs, links)`` for every text; stored.

    ``pairs`` lists the linked id pairs ``a * size + b``, with ``size`` the second
    vocabulary's, and ``links`` the occurrences of each.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level_file, piece_file)
        for batch in slices(batches, "text", 2 << 20):
            columns = aligner.align(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), *columns], names)

    kind = docs.schema[id].dataType.simpleString()
    schema = (f"row long, id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "pairs array<long>, links array<long>")
    names = [field.split()[0] for field in schema.split(", ")]
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"), F.col(text).alias("text"))
                  .mapInArrow(align, schema), "aligned")


def pair_counts(aligned: DataFrame, size: int) -> DataFrame:
    """``(pair, texts, best)``: in how many texts each pair is linked, and whether its first id has no commoner pair."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("texts"))
    own = Window.partitionBy(F.floor(F.col("pair") / size))
    return counts.withColumn("best", F.col("texts") == F.max("texts").over(own))


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, id: str = "doc_id", text: str = "text",
                     sent: int = SENT_PAIRS) -> DataFrame:
    """Align both tokenizers' tokens in every text and rate the links by the whole corpus.

    Returns ``id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.
    A link joins a token of each side within one group; ``n_best`` are those whose id
    pair is linked in the most texts for its first id (ties included), and
    ``count_sum`` adds up these numbers of texts.  ``groups_sha256`` digests the groups
    written as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that either tokenizer can't spell back, has no
    tokens: zeros and an empty digest.  Repeated rows and null ids count as texts of
    their own, and other columns are ignored.  A text is aligned in one piece, with
    memory in proportion to its length.  ``sent`` bounds what each task holds.
    """
    size = len(pieces(piece_file).bytes)
    aligned = aligned_texts(docs, byte_level_file, piece_file, id, text)
    counts = stored(pair_counts(aligned, size), "pair-counts")
    common = F.broadcast(counts.orderBy(F.desc("texts"), "pair").limit(sent))
    linked = (aligned.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("x"))
              .select("row", F.col("x.pairs").alias("pair"), F.col("x.links").alias("links")).join(common, "pair", "left"))
    rare = linked.where(F.col("texts").isNull()).select("row", "pair", "links").join(counts, "pair")
    rated = (linked.where(F.col("texts").isNotNull()).unionByName(rare).groupBy("row")
             .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
                  F.sum(F.col("links") * F.col("texts")).alias("count_sum")))
    return (aligned.drop("pairs", "links").join(rated, "row", "left").na.fill(0, ["n_best", "count_sum"])
            .select(F.col("id").alias(id), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token alignment of all ``documents`` between a byte-level and a SentencePiece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, tables_dir, "documents"), f"{folder}/byte_bpe_50k.json",
                            f"{folder}/piece_bpe_32k.model")
