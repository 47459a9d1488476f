"""Byte-level vocabularies for tiktoken, from rank files or tokenizer files."""

from __future__ import annotations

import base64
import json
from functools import lru_cache

import tiktoken

from .bpe import byte_alphabet

#: How these vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(4)
def encoding(definition: str) -> tiktoken.Encoding:
    """The encoding that a file's content defines.

    A rank file has lines of a base64 token and its rank. A tokenizer file's
    merges must be listed in the order of the ids they make, because an id then
    serves as its rank; its special tokens stay special.
    """
    if not definition.startswith("{"):
        pairs = (line.split() for line in definition.splitlines() if line)
        return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                                 mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs})
    spec = json.loads(definition)
    vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
    made = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    if made != sorted(made) or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError("not a plain byte-level tokenizer whose merges are in the order of their ids")
    codes = {c: b for b, c in byte_alphabet().items()}
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, special_tokens=specials, mergeable_ranks={
        bytes(codes[c] for c in t): i for t, i in vocab.items() if t not in specials})
