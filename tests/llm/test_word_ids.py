import json
import os

import numpy as np
from tokenizers import Tokenizer

from aerodim.llm import word_ids


def test_words_get_the_tokenizers_ids_in_one_call():
    # Made-up words: accents apart and composed, a final sigma, CJK, digits, contractions, special tokens.
    words = ["The", "It's", "x86_64,", "café", "café", "İß", "ΟΣ", "漢字kana", "a b", "²½",
             "<|endoftext|>", "a<|endoftext|>b", "'ll'LL", "!?", "\x00", "\x85", "", "z" * 5000]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = [e.ids for e in Tokenizer.from_file(file).encode_batch(words, add_special_tokens=False)]
    assert [np.frombuffer(x, "<u4").tolist() for x in word_ids.word_encoder(file)(words)] == plain
    with open(file, encoding="utf-8") as content:
        merged = word_ids._merged_words(json.load(content))
    assert merged is not None  # common words don't go through the tokenizer one by one
