"""Extraction, revisits and piece coding on small made-up inputs."""

import os

import pytest
from aerodim.llm import pieces
from aerodim.llm.crf import ChainModel
from aerodim.llm.html_text import TextExtractor, blocks, extract_text
from aerodim.llm.layouts import training_pages
from aerodim.llm.revisits import resolve_revisits


@pytest.fixture(scope="module")
def extractor():
    return TextExtractor(training_pages())


def test_chain_model_separates_held_out_blocks(extractor):
    right = total = 0
    for html, mark in training_pages(100, seed=99):
        page = blocks(html)
        labels = extractor.model.decode([[extractor.numbers[f] for f in x if f in extractor.numbers] for _, x in page])
        right += sum(bool(label) == text.startswith(mark) for label, (text, _) in zip(labels, page))
        total += len(page)
    assert right / total > 0.97
    assert ChainModel(3).decode([]) == []


def test_text_is_decoded_and_joined(spark):
    page = ("<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First\n line<br>here, with a good many "
            "words in it.<p>Second &lt;one&gt; is also a sentence.</article><script>x='<p>no</p>'</script><footer>&copy; me</footer>")
    df = spark.createDataFrame([(1, page, "a"), (2, None, "b"), (3, "", None)], "page_id long, html string, text string")
    rows = {r.page_id: (r.text, r.n_chars) for r in extract_text(df).collect()}
    text = "A & B\nFirst line here, with a good many words in it.\nSecond <one> is also a sentence."
    assert rows == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://Example.com/a?b=1&a=2", "2024-01-01 10:00:00", 200, {"etag": '"1"', "server": "s", "date": "d1"}),
        (2, "https://www.example.com/a?a=2&b=1#x", "2024-01-03 10:00:00", 304, {"etag": 'W/"1"', "date": "d3", "server": "t"}),
        (3, "http://example.com/a?a=2&b=1", "2024-01-04 10:00:00", 200, {"etag": '"2"'}),
        (4, "http://example.com/a?a=2&b=1", "2024-01-04 11:00:00", 304, {"etag": '"1"'}),
        (5, "http://example.com/new", "2024-01-04 11:00:00", 304, None),
        (6, None, None, 304, None),
    ]
    df = spark.createDataFrame(rows, "record_id long, url string, captured_at string, status int, headers map<string,string>")
    got = {r.record_id: r for r in resolve_revisits(df.withColumn("captured_at", df.captured_at.cast("timestamp"))).collect()}
    assert {i: (r.refers_to, r.outcome) for i, r in got.items()} == {
        2: (1, "resolved"), 4: (None, "changed"), 5: (None, "no_response"), 6: (None, "no_response")}
    assert got[2].headers == {"etag": 'W/"1"', "date": "d3", "server": "s"}


def test_pieces_round_trip(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [None, "", " ", "a  b\n\n c ", "größer 日本語 🙂", "x" * 5000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.text for r in pieces.decode(pieces.encode(df, model), model).collect()}
    assert rows == {i: t or "" for i, t in enumerate(texts)}
