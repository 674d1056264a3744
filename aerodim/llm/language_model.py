"""Language-model scores from a weighted backoff automaton.

The corpus is counted in full.  Every word sequence of two and three words is an
arc of an automaton: it reads a word and carries its smoothed probability.  A
failure arc drops the oldest word of the context at the cost of a backoff weight.
All uses of a word with its neighbours meet in one group, which therefore knows
the arcs and failure arcs that pass through this word and follows them for every
text.  Words travel as ranks by frequency, so that a use takes a few bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodim.llm.common import read_table, stored
from aerodim.llm.shingles import mix, slices, word_hashes

END = np.uint64(0x656E64206F662074)
DISCOUNT = 0.5
ADDED = 0.1
SLICES = 8


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text followed by one end token, and the texts' offsets."""
    words, offsets = word_hashes(texts)
    return np.insert(words, offsets[1:], END), offsets + np.arange(len(offsets))


def _context(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(3) + word)


def count_sequences(docs: DataFrame, text: str = "text", longest: int = 3) -> DataFrame:
    """``(size, context, last, word, n)``: uses of every token, and of sequences of up to ``longest`` (1 to 3).

    ``context`` is the hash of all words before ``word``, ``last`` of the one just before.

    All counts are exact, also of sequences seen once.  Tasks add up a few million
    tokens at a time, so that common sequences travel as few rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        size = 0
        for batch in slices(batches, "text"):
            tokens, offsets = _tokens(batch.column("text"))
            held.append((tokens, np.isin(np.arange(len(tokens)), offsets[:-1])))
            size += len(tokens)
            if size > 2 << 20:
                yield from report(held)
                held, size = [], 0
        if held:
            yield from report(held)

    def report(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        tokens, first = (np.concatenate(x) for x in zip(*held))
        words, n = np.unique(tokens, return_counts=True)
        none = np.zeros(len(words), np.uint64)
        yield rows(1, none, none, words, n)
        if longest < 2:
            return
        pairs = _context(tokens[:-1], tokens[1:])
        inside = ~first[1:]
        _, at, n = np.unique(pairs[inside], return_index=True, return_counts=True)
        at = np.flatnonzero(inside)[at]
        yield rows(2, tokens[at], tokens[at], tokens[at + 1], n)
        if longest < 3:
            return
        inside = inside[1:] & inside[:-1]
        _, at, n = np.unique(_context(pairs[:-1][inside], tokens[2:][inside]), return_index=True, return_counts=True)
        at = np.flatnonzero(inside)[at]
        yield rows(3, pairs[at], tokens[at + 1], tokens[at + 2], n)

    def rows(size: int, context: np.ndarray, last: np.ndarray, word: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(n), size, np.int32)), *(pa.array(x.view(np.int64)) for x in (context, last, word)),
             pa.array(n.astype(np.int64))], ["size", "context", "last", "word", "n"])

    return (docs.select(F.col(text).alias("text"))
            .mapInArrow(count, "size int, context long, last long, word long, n long")
            .groupBy("size", "context", "last", "word").agg(F.sum("n").alias("n")))


def _pack(values: np.ndarray) -> bytes:
    """An array compressed byte by byte: all lowest bytes first, which are most alike."""
    data = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    plain = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.uint64) << np.uint64(32) | low.astype(np.uint64)


class Words:
    """Codes and counts of the commonest words: 1 for the most frequent, 0 for no word.

    Uses of a word too frequent for one group are ``spread`` over several, by the word before.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, groups: int, most: int):
        order = np.argsort(hashes)
        self.hashes, self.ranks = hashes[order], (order + 1).astype(np.uint32)
        self.counts = np.concatenate(([0], counts))
        self.groups = groups
        self.spread = np.minimum(1 + SLICES * self.counts // (2 * most), groups).astype(np.uint64)

    def codes(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A code for each token, and the hashes of all other words, whose codes follow."""
        words, at = np.unique(tokens, return_inverse=True)
        found = np.zeros(len(words), bool)
        codes = np.zeros(len(words), np.uint32)
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
            found = self.hashes[place] == words
            codes = self.ranks[place]
        others = words[~found]
        codes[~found] = len(self.counts) + np.arange(len(others))
        return codes[at], others


def _uses(words: Words, batches: list[pa.RecordBatch], total: float) -> Iterator[dict]:
    """What each group needs to know of some texts: every use of its words between their neighbours."""
    table = pa.Table.from_batches(batches).combine_chunks()
    tokens, offsets = _tokens(table.column("text").chunk(0))
    codes, others = words.codes(tokens)
    sizes, known = np.diff(offsets), len(words.counts)
    before, after = np.concatenate(([0], codes[:-1])).astype(np.uint32), np.concatenate((codes[1:], [0])).astype(np.uint32)
    before[offsets[:-1]] = after[offsets[1:] - 1] = 0
    text = np.repeat(np.arange(len(sizes)), sizes)
    keys = table.column("key").to_numpy()
    trained = table.column("trained").to_numpy()

    held = codes < known
    weights = np.where(held, np.log10((words.counts[np.where(held, codes, 0)] + ADDED) / total), 0.0)
    scored = keys >= 0
    sums = pa.StructArray.from_arrays(
        [pa.array(x) for x in (keys[scored], table.column("id").chunk(0).filter(pa.array(scored)), sizes[scored].astype(np.int64),
                               np.add.reduceat(held.astype(np.int64), offsets[:-1])[scored],
                               np.add.reduceat(weights, offsets[:-1])[scored])],
        ["key", "id", "n_tokens", "known", "base"])
    yield {"part": int(keys[0]) % words.groups, "uses": [], "texts": sums}

    spread = np.where(held, words.spread[np.where(held, codes, 0)], 1).astype(np.uint64)
    groups = np.uint64(words.groups)
    first = tokens % groups
    part = (first + mix(np.concatenate((tokens[:1], tokens[:-1]))) % spread) % groups
    many = (spread > 1) & trained[text] & (after > 0)
    followed, at, n = np.unique(_pairs(codes[many], after[many]), return_index=True, return_counts=True)
    at = np.flatnonzero(many)[at]
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(words.groups + 1))
    for i in range(words.groups):
        own = order[ends[i]:ends[i + 1]]
        common = (np.uint64(i) + groups - first[at]) % groups < spread[at]
        if not len(own) and not common.any():
            continue
        own_texts, uses = np.unique(text[own], return_counts=True)
        used = np.concatenate((before[own], codes[own], after[own], codes[at[common]], after[at[common]]))
        rare = used >= known
        hashes, places = np.unique(used[rare], return_inverse=True)
        used[rare] = known + places
        yield {"part": i, "texts": sums[:0], "uses": [_pack(x) for x in (
            used, others[hashes - known], keys[own_texts], uses.astype(np.uint32), trained[own_texts], n[common].astype(np.uint32))]}


def _seen(pairs: np.ndarray, n: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Uses of each pair, and how many different pairs its first part has."""
    different, at = np.unique(pairs, return_inverse=True)
    n = np.bincount(at, n, len(different))
    return n[at], np.bincount((different >> np.uint64(32)).astype(np.int64), n > 0, size)


def _steps(u: np.ndarray, v: np.ndarray, w: np.ndarray, learnt: np.ndarray, counts: np.ndarray, alone: np.ndarray,
           common: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``a`` and ``b`` of the steps from ``u, v`` to ``w``: their probability is ``a + b * p``, with ``p`` that of ``w`` alone.

    The uses of each ``v`` are complete, or else not ``alone`` and their pairs are in ``common`` with their counts.
    """
    before, after, n = common
    n, followers = _seen(np.concatenate((_pairs(v, w), _pairs(before, after))), np.concatenate((learnt & alone[v], n)), len(counts))
    uses = np.maximum(counts[v], 1)
    a = np.maximum(n[:len(v)] - DISCOUNT, 0) / uses
    b = np.where(counts[v] > 0, DISCOUNT * followers[v] / uses, 1.0)

    contexts, context = np.unique(_pairs(u, v), return_inverse=True)
    n, followers = _seen(_pairs(context, w), learnt, len(contexts))
    uses = np.bincount(context, learnt, len(contexts))[context]
    longer = (u > 0) & (uses > 0)
    uses = np.maximum(uses, 1)
    rest = np.where(longer, DISCOUNT * followers[context] / uses, 1.0)
    return np.where(longer, np.maximum(n - DISCOUNT, 0) / uses, 0.0) + rest * a, rest * b


def _follow(words: Words, rows: list[list[bytes]], total: float) -> dict[str, np.ndarray]:
    """Scores of all steps through the words of one group.

    Steps to the commonest words are summed for each text; the others are returned with
    their ``word`` and the ``a`` and ``b`` of their probability (see :func:`_steps`).
    """
    known = len(words.counts)
    used, others, keys, uses, trained, times = zip(*(
        [_unpack(x, kind) for x, kind in zip(row, (np.uint32, np.uint64, np.int64, np.uint32, bool, np.uint32))] for row in rows))
    hashes, places = np.unique(np.concatenate(others), return_inverse=True)
    start, columns = 0, []
    for codes, other, n, common in zip(used, others, uses, times):
        rare = codes >= known
        codes[rare] = known + places[start + codes[rare].astype(np.int64) - known]
        start += len(other)
        columns.append(np.split(codes, np.cumsum([n.sum()] * 3 + [len(common)]).astype(np.int64)))
    u, v, w, before, after = (np.concatenate(x) for x in zip(*columns))
    del used, columns
    keys, uses, times = (np.concatenate(x) for x in (keys, uses, times))
    text = np.repeat(np.arange(len(keys), dtype=np.uint32), uses)
    learnt = np.repeat(np.concatenate(trained), uses)
    counts = np.bincount(v[learnt], minlength=known + len(hashes))
    counts[:known] = words.counts
    alone = np.ones(len(counts), bool)
    alone[:known] = words.spread == 1

    sums, some, rest = np.zeros(len(keys)), np.zeros(len(keys), bool), []

    def add(text: np.ndarray, word: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
        scored = keys[text] >= 0
        held = scored & (word < known)
        sums[:] += np.bincount(text[held], np.log10(a[held] + b[held] * (words.counts[word[held]] + ADDED) / total), len(keys))
        some[text[held]] = True
        held = scored & ~held
        rest.append((keys[text[held]], hashes[word[held] - known].view(np.int64), a[held], b[held]))

    first = u == 0
    add(text[first], v[first], np.zeros(first.sum()), np.ones(first.sum()))
    for i in range(SLICES):  # a part of the words at a time takes less memory
        own, pairs = (v % SLICES == i) & (w > 0), before % SLICES == i
        add(text[own], w[own], *_steps(u[own], v[own], w[own], learnt[own], counts, alone, (before[pairs], after[pairs], times[pairs])))
    return {"keys": keys[some], "sums": sums[some], **dict(zip(("open", "word", "a", "b"), map(np.concatenate, zip(*rest))))}


def _commonest(single: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of all words from some count on, most frequent first: as many as ``most`` allows."""
    uses = single.groupBy("n").agg(F.count("*").alias("words")).toArrow().sort_by([("n", "descending")])
    fit = uses.filter(pa.array(np.cumsum(uses["words"].to_numpy()) <= most))
    found = single.where(F.col("n") >= (fit["n"][-1].as_py() if len(fit) else (1 << 63) - 1)).toArrow()
    words, n = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.lexsort((words, -n))
    return words[order], n[order]


def score_texts(docs: DataFrame, training: DataFrame | Column, id: str = "doc_id", text: str = "text",
                words: int = 1 << 20, sequences: int = 1 << 21) -> DataFrame:
    """Score every text of ``docs`` with a model learnt from all of ``training``.

    ``training`` has texts of its own, or is a condition that chooses rows of ``docs``.
    Returns ``id, n_tokens, n_known, train_tokens, base_score, score``.  A token
    is a word with A-Z lower-cased, or the end of the text; a null text is its
    end alone.  ``words`` bounds the words that each task holds and ``sequences``
    about how many uses of words it looks at together; neither bounds the model.
    With no training texts every token is unknown.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("key"), F.col(id).cast("long").alias("id"), F.col(text).alias("text"),
                       (F.coalesce(training, F.lit(False)) if isinstance(training, Column) else F.lit(False)).alias("trained"))
    if isinstance(training, Column):
        learnt = docs.where(training)
    else:
        learnt = training
        rows = rows.union(training.select(F.lit(-1).cast("long"), F.lit(None).cast("long"), text, F.lit(True)))
    single = stored(count_sequences(learnt, text, longest=1).select("word", "n"), "words")
    tokens, vocabulary = single.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = tokens + ADDED * (vocabulary + 1)
    most = max(sequences, 64)
    held = docs.sparkSession.sparkContext.broadcast(Words(*_commonest(single, words), 1 + tokens // most, most))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in slices(batches, "text"):
            waiting.append(batch)
            size += batch.column("text").nbytes
            if size > 12 << 20:
                yield from send(waiting)
                waiting, size = [], 0
        if waiting:
            yield from send(waiting)

    def send(waiting: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _uses(held.value, waiting, total):
            texts = pa.ListArray.from_arrays(pa.array([0, len(row["texts"])], pa.int32()), row["texts"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["part"]], pa.int32()), pa.array([row["uses"]], pa.list_(pa.binary())), texts], ["part", "uses", "texts"])

    def follow(group: pa.Table) -> pa.Table:
        texts = pa.concat_arrays([x.flatten() for x in group.column("texts").chunks])
        parts = [pa.table(dict(zip(("key", "id", "n_tokens", "known", "base"), texts.flatten())))]
        if uses := [x for x in group.column("uses").to_pylist() if x]:
            found = _follow(held.value, uses, total)
            parts += [pa.table({"key": found["keys"], "a": found["sums"]}),
                      pa.table({"key": found["open"], "word": found["word"], "a": found["a"], "b": found["b"]})]
        return pa.concat_tables([schema.empty_table(), *parts], promote_options="default").select(schema.names)

    schema = pa.schema([("key", pa.int64()), ("id", pa.int64()), ("n_tokens", pa.int64()), ("known", pa.int64()),
                        ("base", pa.float64()), ("word", pa.int64()), ("a", pa.float64()), ("b", pa.float64())])
    steps = stored(rows.mapInArrow(
        deal, "part int, uses array<binary>, texts array<struct<key: long, id: long, n_tokens: long, known: long, base: double>>")
        .groupBy("part").applyInArrow(
            follow, "key long, id long, n_tokens long, known long, base double, word long, a double, b double"), "steps")

    p = (F.coalesce("n", F.lit(0)) + ADDED) / total
    rare = steps.where("word is not null").join(single, "word", "left").select(
        "key", "id", "n_tokens", F.when(F.col("n") > 0, 1).otherwise(0).cast("long").alias("known"), F.log10(p).alias("base"),
        F.log10(F.col("a") + F.col("b") * p).alias("score"))
    sums = steps.where("word is null").select("key", "id", "n_tokens", "known", "base", F.col("a").alias("score"))
    return sums.union(rare).groupBy("key").agg(
        F.max("id").alias(id), F.sum("n_tokens").alias("n_tokens"), F.sum("known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), F.sum("base").alias("base_score"), F.sum("score").alias("score")).drop("key")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a tenth of them, chosen by a checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
