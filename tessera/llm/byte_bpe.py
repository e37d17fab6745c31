"""Byte-level BPE encoding from a ``tokenizer.json`` definition.

``tiktoken`` encodes several times faster than ``tokenizers`` and gives the
same ids when merge ranks and ids run in the same order, which is checked
here; the tests compare both libraries on odd texts.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import tiktoken

# How this family of tokenizers cuts text before merging bytes.
PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
             r"|\s+(?!\S)|\s+")


def read_definition(path: str | None = None) -> str:
    """The text of a tokenizer file; by default ``byte_bpe_50k.json`` in the
    folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_of_char() -> dict[str, int]:
    """Vocabularies write each byte as a visible character: itself where it
    is printable Latin-1, else the next one from code point 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoder(definition: str) -> tiktoken.Encoding:
    """The encoder of a tokenizer definition, kept per worker process."""
    parsed = json.loads(definition)
    cut = parsed["pre_tokenizer"]
    if (parsed["normalizer"] or parsed["model"]["type"] != "BPE" or cut["type"] != "ByteLevel"
            or cut["add_prefix_space"] or not cut["use_regex"]):
        raise ValueError("only byte-level BPE without normaliser and prefix space is supported")
    special = {t["content"]: t["id"] for t in parsed["added_tokens"] if t["special"]}
    byte = _byte_of_char()
    vocab = parsed["model"]["vocab"]
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in vocab.items()
             if token not in special}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"])
    merged = [vocab[left + right] for left, right in pairs]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids don't follow its merges")
    return tiktoken.Encoding("byte_bpe", pat_str=PRE_TOKEN, mergeable_ranks=ranks,
                             special_tokens=special)
