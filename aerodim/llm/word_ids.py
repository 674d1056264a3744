"""Token ids of single words, for vocabularies that mark the end of a word.

A byte-level BPE with an end-of-word suffix merges within a word only, and ids follow the
order of merges.  With a space in place of the suffix it is a plain BPE over bytes, so many
words are encoded in one call.  Words whose characters need the tokenizer's own
normalization go to the tokenizer itself; both ways give the same ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from aerodim.llm.alignment import byte_symbols

#: How the vocabulary splits text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Lower-casing is all that normalization does to these characters; "<|" may begin a special token.
_OWN_WAY = re.compile("[^\x00-\x84\x86-\x9F\xA1-\u024F]|<\\|")


def _merged_words(content: dict) -> tiktoken.Encoding | None:
    """The vocabulary as a BPE over bytes with a space after each word; None for other kinds of tokenizers."""
    model, special = content["model"], {t["content"] for t in content["added_tokens"]}
    suffix = model.get("end_of_word_suffix")
    steps = [s["type"] for s in (content["normalizer"] or {}).get("normalizers", [])]
    split = ((content["pre_tokenizer"] or {}).get("pretokenizers") or [{}])[0].get("pattern")
    if not suffix or steps != ["NFC", "Replace", "Lowercase"] or split != {"Regex": SPLIT}:
        return None
    shown = byte_symbols()
    ranks = {bytes(map(shown.__getitem__, t.removesuffix(suffix))) + b" " * t.endswith(suffix): i
             for t, i in model["vocab"].items() if t not in special}
    return tiktoken.Encoding("words", pat_str=r"\n|[^\n ]+ ", mergeable_ranks=ranks, special_tokens={})


@cache
def word_encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """A function from words without white space to their ids, as little-endian unsigned 32-bit numbers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        merged = _merged_words(json.load(file))

    def encode(words: list[str]) -> list[bytes]:
        ids = [b""] * len(words)
        own_way = [i for i, w in enumerate(words) if merged is None or _OWN_WAY.search(w)]
        for i, found in zip(own_way, tokenizer.encode_batch_fast([words[i] for i in own_way], add_special_tokens=False)):
            ids[i] = np.array(found.ids, "<u4").tobytes()
        if len(own_way) < len(words):
            left = set(own_way)
            rest = [i for i in range(len(words)) if i not in left]
            line = pa.array(["\n".join([words[i] for i in rest]).lower() + "\n"])
            parts = pc.replace_substring_regex(line, SPLIT, r"\0 ")[0].as_py()
            found = merged.encode_to_numpy(parts).astype("<u4")
            ends = np.flatnonzero(found == merged.encode_single_token(b"\n"))
            data = found.tobytes()
            for i, start, end in zip(rest, [0, *(ends[:-1] + 1).tolist()], ends.tolist()):
                ids[i] = data[4 * start:4 * end]
        return ids

    return encode
