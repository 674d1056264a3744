"""Benchmark passages in documents against plain Python searches, on small odd rows made up for the tests."""

import random
import re

import pytest
from aerodim.llm.contamination import build_index, contaminated_documents, proximity_matches
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def tables(spark):
    pick = random.Random(3)
    prose = lambda n: [pick.choice("the of and Éa éa ß a1 漢字 to in it is on by".split()) for _ in range(n)]
    items = [(i, " ".join(prose(pick.choice((3, 9, 10, 11, 25))))) for i in range(12)]
    items += [(20, items[0][1]), (0, items[0][1]), (21, "..."), (22, ""), (23, None), (None, "unlisted words here"), (24, "zz top")]
    docs = [(i, " ".join(prose(pick.choice((0, 5, 40, 400)))).replace(" ", pick.choice((" ", ", ", "\n")))) for i in range(40)]
    for i in range(40, 60):  # whole and partial passages
        passage = (items[i % 12][1] or "").split()
        docs.append((i, " ".join([*prose(4), *passage[pick.choice((0, 1)):], *prose(6)]).upper().replace("É", "é")))
    docs += [(60, None), (61, ""), (62, "unlisted WORDS here, zz"), (63, "x " * 50_000 + "zz-top " * 3), (64, "zz x top")]
    clash = {"term": F.lit("a"), "position": F.lit(1), "item": F.lit(None).cast("int"), "words": F.lit("b")}
    return (spark.createDataFrame(docs, "doc_id long, text string").withColumns(clash),
            spark.createDataFrame(items, "item_id long, text string").withColumns(clash), docs, items)


def test_passages_equal_a_plain_search(tables):
    df, items_df, docs, items = tables
    windows = {}
    for i, text in items:
        w = terms(text)
        for s in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[s:s + 10]), set()).add(i)
    want = {}
    for d, text in docs:
        w, hit, ids = terms(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if found := windows.get(tuple(w[k:k + size])):
                    hit |= set(range(k, k + size))
                    ids |= found - {None}
        want[d] = (len(w), len(hit), len(ids), sorted(map(str, ids)), bool(hit))
    rows = contaminated_documents(df, items_df).collect()
    assert len(rows) == len(docs) and {r[0]: tuple(r[1:]) for r in rows} == want
    assert sum(r.contaminated for r in rows) > 10


def test_empty_tables(tables):
    df, items, docs, _ = tables
    assert contaminated_documents(df.limit(0), items).count() == 0
    clean = contaminated_documents(df, items.limit(0)).collect()
    assert len(clean) == len(docs) and not any(r.contaminated for r in clean)


def test_copies_of_a_row_and_rows_without_id(spark):
    rows = [(1, "a b c"), (1, "a b c"), (None, "x a b c")]
    items = spark.createDataFrame([(7, "A b")], "item_id long, text string")
    got = contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert sorted(tuple(r[:4]) for r in got.collect() if r[0]) == [(1, 3, 2, 1)] * 2
    assert [tuple(r[1:4]) for r in got.where("doc_id is null").collect()] == [(4, 2, 1)]


def test_proximity_ignores_order_within_the_span(spark):
    texts = ["c filler a filler b", "a " + "filler " * 5 + "b c", "b a", "a a c b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    found = proximity_matches(build_index(docs, items), span=5)
    assert {r.doc for r in found.collect()} == {0, 3}
