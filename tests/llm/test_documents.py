"""Operators on documents against plain Python versions, on small odd rows."""

import os
import re
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from aerodim.llm import fingerprints, jaccard, language_model, packing, quality, secrets, sharding
from aerodim.llm.common import words
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_components(rows):
    sets = {}
    for i, text in rows:
        w = lowered(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= 75 * len(x | y) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if c == high else c for i, c in label.items()}
    return {(i, len(sets[i]), label[i]) for i in sets}


def test_near_duplicates_equal_brute_force(spark, odd_documents):
    pick = np.random.default_rng(5)
    base = [f"t{i}" for i in range(60)]
    edited = []
    for i in range(60):  # a chain of near copies whose ends don't link
        at = int(pick.integers(0, 60))
        base = [*base[:at], f"new{i}", *base[at + 1:]]
        edited.append((100 + i, " ".join(base), "src", 0))
    docs = odd_documents.select("doc_id", "text", "source", "n_chars").union(spark.createDataFrame(
        edited, "doc_id long, text string, source string, n_chars long"))
    got = {tuple(r) for r in jaccard.near_duplicate_components(docs).collect()}
    assert got == brute_components(docs.select("doc_id", "text").collect())


def test_base_figures_and_cascade(odd_documents, no_documents):
    for row in odd_documents.select("text", quality.repeated_words(words(F.col("text"))).alias("n")).collect():
        w = WORD.findall(row.text or "")
        windows = Counter(zip(w, w[1:], w[2:]))
        again = {j for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        assert row.n == len(again)
    kept = quality.keep_good(odd_documents)
    assert kept.columns == odd_documents.columns
    assert 6 in {r.doc_id for r in kept.collect()} and not {1, 2, 3, 4, 10} & {r.doc_id for r in kept.collect()}
    assert quality.keep_good(no_documents).count() == 0


def test_packing_places_every_piece_without_gaps(odd_documents):
    rows = packing.pack_documents(odd_documents).toPandas()
    assert rows.groupby("doc_id").piece.apply(lambda p: sorted(p) == list(range(len(p)))).all()
    assert set(rows.doc_id) == set(range(1, 13))
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 4096
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 4096) + 1


def test_piece_ids_equal_those_of_whole_texts(spark, odd_documents):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [r.text for r in odd_documents.select("text").collect()] + ["It's a\x01 b \x01, c<|endoftext|>d", " Été\u3000 \u0130 e\u0301, ", "x " * 9000]
    want = set()
    for i, text in enumerate(texts):
        ids = [*Tokenizer.from_file(file).encode(text or "", add_special_tokens=False).ids, 1]
        want |= {(i, n // 4096, n, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
                 for n in range(0, len(ids), 4096) for part in [ids[n:n + 4096]]}
    got = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), file).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_the_program_places_most_pieces_in_full_sequences():
    pick = np.random.default_rng(3)
    lengths, counts = np.unique(np.minimum(pick.lognormal(6.5, 1.2, 20_000).astype(int) + 1, 4096), return_counts=True)
    plan, placed = packing.plan_sequences(lengths, counts)
    used = Counter()
    for config, times in plan:
        assert sum(k * lengths[i] for i, k in config.items()) <= 4096
        used.update({i: k * times for i, k in config.items()})
    assert [used[i] for i in range(len(lengths))] == counts.tolist() and placed > len(plan) and 2 * placed > counts.sum()
    assert sum(times for _, times in plan) <= 1.002 * (lengths @ counts) / 4096 + 1
    assert packing.plan_sequences(lengths[:0], counts[:0]) == ([], 0)


def test_repeated_tokens_are_found_in_little_memory():
    tokens = np.random.default_rng(5).integers(0, 4 << 20, 1 << 20).astype(np.uint64)
    held = np.array_split(tokens, 50)
    want, n = np.unique(tokens, return_counts=True)
    tracemalloc.start()
    found, uses = jaccard.repeated_tokens(held)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found == want[n > 1]).all() and (uses == n[n > 1]).all() and peak < 1.75 * tokens.nbytes
    assert [len(x) for x in jaccard.repeated_tokens([])] == [0, 0]


def test_scores_use_exact_counts(odd_documents):
    docs = odd_documents.select("doc_id", "text").collect()
    tokens = {i: [*lowered(t), None] for i, t in docs}
    counts = Counter(x for own in tokens.values() for x in own)
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    for r in language_model.score_texts(odd_documents, odd_documents, words=20, sequences=50).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), len(own), sum(counts.values()))
        assert r.base_score == pytest.approx(sum(log10((counts[x] + 0.1) / total) for x in own))
        assert r.score < 0


def test_scores_use_every_sequence(odd_documents):
    docs = {i: [*lowered(t), None] for i, t in odd_documents.select("doc_id", "text").collect()}
    trained = [own for i, own in docs.items() if i % 3]
    counts = Counter(tuple(own[i:i + n]) for own in trained for n in (1, 2, 3) for i in range(len(own) - n + 1))
    uses, followers = Counter(), Counter()
    for key, n in counts.items():
        uses[key[:-1]] += n if len(key) > 1 else 0
        followers[key[:-1]] += len(key) > 1
    total = sum(map(len, trained)) + 0.1 * (sum(len(key) == 1 for key in counts) + 1)

    def p(*key):
        if len(key) == 1:
            return (counts[key] + 0.1) / total
        if not uses[key[:-1]]:
            return p(*key[1:])
        return (max(counts[key] - 0.5, 0) + 0.5 * followers[key[:-1]] * p(*key[1:])) / uses[key[:-1]]

    for held in (0, 20, 1 << 17):
        scores = language_model.score_texts(odd_documents, odd_documents.where("doc_id % 3 > 0"), words=held, sequences=held)
        got = {r.doc_id: r.score for r in scores.collect()}
        assert got == pytest.approx({d: sum(log10(p(*own[max(0, i - 2):i + 1])) for i in range(len(own))) for d, own in docs.items()})


def test_texts_that_share_an_id_or_have_none_are_scored_apart(spark):
    rows = [(1, "a rare text", 1), (1, "another rare text of more words", 1), (None, "a rare text", 1), (2, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn int")
    for training in (docs.where("learn = 1"), F.col("learn") == 1):
        got = language_model.score_texts(docs, training, words=2, sequences=5).collect()
        assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens) for r in got) == [
            (0, 4, 4, 15), (1, 4, 4, 15), (1, 7, 7, 15), (2, 1, 1, 15)]
        same = [(r.base_score, r.score) for r in got if r.n_tokens == 4]
        assert same[0] == pytest.approx(same[1])
    unknown = language_model.score_texts(docs, docs.limit(0)).collect()
    assert len(unknown) == 4 and {(r.n_known, r.train_tokens, r.score) for r in unknown} == {(0, 0, 0.0)}


def test_uses_of_words_travel_in_a_few_bytes():
    pick = np.random.default_rng(3)
    texts = [" ".join(f"w{int(x)}" for x in pick.zipf(1.3, 400) % 50_000) for _ in range(200)]
    batch = pa.RecordBatch.from_pydict({"key": list(range(200)), "id": list(range(200)), "text": texts, "trained": [True] * 200})
    tokens, _ = language_model._tokens(batch.column("text"))
    hashes, counts = np.unique(tokens, return_counts=True)
    order = np.argsort(-counts)[:5_000]
    held = language_model.Words(hashes[order], counts[order], 4, 1 << 16)
    sent = sum(len(x) for row in language_model._uses(held, [batch], 1e5) for x in row["uses"])
    assert sent < 8 * len(tokens)


def test_sequences_count_in_full_however_thinly_spread(odd_documents):
    docs = odd_documents.select("doc_id", "text").collect()
    expected = Counter()
    for _, text in docs:
        own = [*lowered(text), None]
        for size in (1, 2, 3):
            expected.update((size, *own[i:i + size]) for i in range(len(own) - size + 1))
    expected = Counter((key[0], n) for key, n in expected.items())
    for parts in (1, 12):
        rows = language_model.count_sequences(odd_documents.repartition(parts)).groupBy("size", "n").count().collect()
        assert {(r["size"], r["n"]): r["count"] for r in rows} == expected


def test_prefix_hashes_find_common_spans():
    a, b = fingerprints.PrefixHashes("the cat sat"), fingerprints.PrefixHashes("the hat sat")
    assert (a.common(b), a.common(b, at_end=True)) == (4, 6)
    assert a.same_span(5, b, 5, 6) and not a.same_span(4, b, 4, 2)
    assert a.likeness(a) == 1 and fingerprints.PrefixHashes("").likeness(a) == 0


def test_likeness_goes_on_after_each_difference():
    words = [f"word{i * i}" for i in range(600)]
    edited = ["new" if i % 60 == 5 else w for i, w in enumerate(words)]
    a, b, c = (fingerprints.PrefixHashes(" ".join(x)) for x in (words, edited, [f"{i}other" for i in range(600)]))
    assert 0.95 < a.likeness(b) < 1 and a.likeness(b) == b.likeness(a) and a.likeness(c) < 0.05
    near, far = (fingerprints.fingerprint_likeness(a.fingerprint(), x.fingerprint()) for x in (b, c))
    assert 0.5 < near <= a.likeness(b) and far < 0.05


def test_fingerprints_of_edits(odd_documents, no_documents):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(odd_documents).collect()}
    assert len(rows) == 12 and rows[6].fingerprint == rows[7].fingerprint != rows[8].fingerprint
    assert rows[1].n_chars == 0 and rows[8].near_next == pytest.approx(rows[7].n_chars / rows[8].n_chars, abs=0.05)
    for r in rows.values():
        assert r.near_edited == fingerprints.fingerprint_likeness(r.fingerprint, r.edited_fingerprint)
    assert rows[11].near_edited > 0.66
    assert fingerprints.fingerprint_edits(no_documents).count() == 0


def test_secrets_are_masked_and_lookalikes_stay(spark):
    # Made-up values, no real credentials.
    secret, digest = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", "2c26b46b68ffc68ff99b453c1d30413413422d70"
    rows = [(1, f'x token = "{secret}" y', "a"), (2, f"commit {digest} fixed", "a"), (3, None, None), (4, "", "a"),
            (5, "release-notes-version-2024 text", "a")]
    clean = {r.doc_id: r.text for r in secrets.redact(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert clean == {1: 'x token = "[secret]" y', **{i: t for i, t, _ in rows[1:]}}


def test_a_secret_is_masked_wherever_it_stands(spark):
    # Made-up value, no real credential.
    secret = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    text = "commit {0} fixed a bug in the reader of long lines\nbuild-{0}-x\nthen token = \"{0}\" was set"
    docs = spark.createDataFrame([(1, text.format(secret), "a")], "doc_id long, text string, source string")
    assert secrets.redact(docs).first().text == text.format("[secret]")


def test_short_and_odd_passwords_are_masked(spark):
    # Made-up values, no real credentials.
    texts = {'password = "Tr0ub4dor&3" here': "Tr0ub4dor&3", "db_password=hkwzvrtgm\nnext": "hkwzvrtgm",
             "{'pwd': 'Gmwkz7!prt'}, and Gmwkz7!prt again": "Gmwkz7!prt", "the secret: they never came back": None,
             'secret="qwrtzplk"': "qwrtzplk", "author: Miller wrote": None,
             "password = os.environ['name']": None, "token: required": None}
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    clean = {r.doc_id: r.text for r in secrets.redact(docs).collect()}
    assert clean == {i: t.replace(s, "[secret]") if s else t for i, (t, s) in enumerate(texts.items())}


def test_shards_share_slots_evenly_and_move_little(odd_documents):
    names = [f"s{i}" for i in range(20)]
    before, after = sharding.lookup_table(names, 10_007), sharding.lookup_table(names[:-1], 10_007)
    assert max(Counter(before).values()) - min(Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after)) < 0.2 * len(before)
    placed = sharding.place(odd_documents, "key", names)
    assert placed.count() == 12 and placed.select("shard").distinct().count() == 1
