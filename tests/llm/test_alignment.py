"""Token alignment against plain Python sets and counters, on odd rows made up for the tests."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from aerodim.llm import alignment
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
TEXTS = [None, "", " ", "The quick brown fox", "the quick\n\n brown   fox  ", "naïve café 漢字かな交じり 🎉👩‍👩‍👧 x",
         "a▁b", "<s> </s> <|endoftext|> <0x41>", "x" * 3000, "漢" * 700 + "ab" * 500, "\x00\x01\t\r\n", "The quick brown fox",
         "def f(x):\n    return x ** 2  # comment", "ÿþ ½ ﬁ ǅ", "0123456789 " * 50, "é" * 999 + "́"]


def ends(ids, values):
    return np.cumsum([len(values[i]) for i in ids]).tolist()


def brute(texts):
    bpe, model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    bpe.encode_special_tokens = True
    a_bytes, b_bytes = alignment.byte_level(FILES[0]).bytes, alignment.pieces(FILES[1]).bytes
    links, rows, texts_with = [], [], Counter()
    for text in texts:
        a = bpe.encode(" " + text, add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        if not text or b"".join(b_bytes[i] for i in b) != (" " + text).encode():
            a = b = []
        groups = defaultdict(lambda: ([], []))
        cuts = sorted(set(ends(a, a_bytes)) & set(ends(b, b_bytes)))
        for side, (ids, values) in enumerate(((a, a_bytes), (b, b_bytes))):
            for i, end in zip(ids, ends(ids, values)):
                groups[next(c for c in cuts if c >= end)][side].append(i)
        own = Counter((x, y) for g in groups.values() for x in g[0] for y in g[1])
        links.append(own)
        texts_with.update(own.keys())
        written = ";".join("|".join(",".join(map(str, side)) for side in groups[c]) for c in cuts)
        rows.append((len(a), len(b), len(cuts), hashlib.sha256(written.encode()).hexdigest() if a else ""))
    top = Counter()
    for (x, _), n in texts_with.items():
        top[x] = max(top[x], n)
    return [(*r[:3], own.total(), sum(n for p, n in own.items() if texts_with[p] == top[p[0]]),
             sum(n * texts_with[p] for p, n in own.items()), r[3]) for r, own in zip(rows, links)]


@pytest.mark.parametrize("sent", [1 << 17, 20])
def test_equals_plain_python(spark, sent):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumns(
        {"row": F.lit("x"), "id": F.lit(None).cast("int"), "pairs": F.lit(1)})
    got = [tuple(r)[1:] for r in sorted(alignment.align_tokenizers(docs, *FILES, sent=sent).collect())]
    assert got == brute(TEXTS)
    assert alignment.align_tokenizers(docs.limit(0), *FILES).count() == 0


def test_cuts_are_all_common_ends():
    pick = np.random.default_rng(2)
    for density in (0.02, 0.3, 0.9):
        a, b, a_first, b_first, base = [], [], [0], [0], 0
        for _ in range(50):  # many texts side by side
            last = int(pick.integers(1, 300))
            for side, first in ((a, a_first), (b, b_first)):
                side += [base + int(x) for x in np.flatnonzero(pick.random(last) < density) + 1 if x < last] + [base + last]
                first.append(len(side))
            base += last
        a, b = np.array(a), np.array(b)
        cut, b_cut = alignment.common_cuts(a, b, a_first, b_first)
        assert a[cut].tolist() == b[b_cut].tolist() == np.intersect1d(a, b).tolist()


def test_groups_with_very_many_pairs(monkeypatch):
    aligner = alignment.Aligner(alignment.byte_level(FILES[0]), alignment.pieces(FILES[1]))
    whole = [x.to_pylist() for x in aligner.align(TEXTS)]
    monkeypatch.setattr(alignment, "PAIR_ROWS", 3)
    assert [x.to_pylist() for x in aligner.align(TEXTS)] == whole
