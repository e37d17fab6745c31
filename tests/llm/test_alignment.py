"""Token alignment against a plain version that compares all byte ranges."""

import os
from collections import Counter
from hashlib import sha256

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm import alignment
from tessera.llm.byte_bpe import _byte_of_char, read_definition


def _ranges(parts):
    ends = np.cumsum([0, *map(len, parts)]).tolist()
    return list(zip(ends, ends[1:]))


def _plain_tokens(texts):
    """For each text the ids and byte ranges of A and of B."""
    folder = os.environ["TOKENIZER_DIR"]
    a_made = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_made.encode_special_tokens = True
    b_made = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte = _byte_of_char()
    for text in texts:
        a = a_made.encode(f" {text}", add_special_tokens=False)
        b = b_made.encode(text or "")
        a_parts = [bytes(map(byte.__getitem__, t)) for t in a.tokens]
        b_parts = [bytes([int(p[3:5], 16)]) if b_made.is_byte(i) else p.replace("▁", " ").encode()
                   for i in b for p in [b_made.id_to_piece(i)]]
        if text and b"".join(a_parts) == b"".join(b_parts) == f" {text}".encode():
            yield a.ids, _ranges(a_parts), b, _ranges(b_parts)
        else:
            yield [], [], [], []


def _plain_alignment(rows):
    found, held = [], Counter()
    for a, a_at, b, b_at in _plain_tokens([text for _, text in rows]):
        links = [(i, j) for i, (s, e) in zip(a, a_at) for j, (u, v) in zip(b, b_at) if s < v and u < e]
        cuts = sorted({e for _, e in a_at} & {e for _, e in b_at})
        groups = [(",".join(str(i) for i, (_, e) in zip(a, a_at) if low < e <= high),
                   ",".join(str(i) for i, (_, e) in zip(b, b_at) if low < e <= high))
                  for low, high in zip([0, *cuts], cuts)]
        held.update(set(links))
        digest = sha256(";".join(map("|".join, groups)).encode()).hexdigest() if a else ""
        found.append((len(a), len(b), len(groups), links, digest))
    most = Counter()
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    for (doc_id, _), (n_a, n_b, n_groups, links, digest) in zip(rows, found):
        yield (doc_id, n_a, n_b, n_groups, len(links), sum(held[p] == most[p[0]] for p in links),
               sum(held[p] for p in links), digest)


def test_alignment_equals_a_plain_one(table, prose):
    """Odd texts, made up for the test, in several blocks and strips."""
    texts = [None, "", " ", "a  b ", "\n\t", "<|endoftext|> </s><unk>", "x▁y", "é é ½ \U0001f600‍",
             "\x00\x1c﻿", "x" * 700, prose(1, 400), *[prose(i % 9, 40) for i in range(30)]]
    rows = [*enumerate(texts), (3, texts[3]), (None, prose(2, 5)), (-4, "你好, 12345")]
    got = alignment.align_tokenizers(table(rows), read_definition(), alignment.read_piece_model()).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, _plain_alignment(rows)))


def test_strips_change_nothing(prose):
    both = alignment.encode_both([prose(1, 300), "", prose(2, 9), "é" * 90], read_definition(),
                                 alignment.read_piece_model())
    whole, cut = (alignment.align(*both, strip) for strip in (10**6, 3))
    assert set(zip(whole.a.tolist(), whole.b.tolist())) == set(zip(cut.a.tolist(), cut.b.tolist()))
    assert len(whole.a) == len(cut.a)
    assert (whole.ends_a == cut.ends_a).all() and (whole.ends_b == cut.ends_b).all()


def test_no_documents(table):
    found = alignment.align_tokenizers(table([]), read_definition(), alignment.read_piece_model())
    assert found.count() == 0
    assert found.columns == alignment.RESULT
