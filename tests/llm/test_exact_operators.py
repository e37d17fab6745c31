"""Operators with one right result, against plain versions of them."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (byte_bpe, decontamination, packing, personal_data, simhash_dedup,
                         substring_dedup, token_counts)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_counts(table, odd_rows, tokenizer):
    got = token_counts.count_tokens(table(odd_rows), byte_bpe.read_definition()).collect()
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids))
            for i, t in odd_rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_pre_tokens_agree_for_every_kind_of_character(tokenizer):
    """Each piece is encoded apart, so both libraries must cut alike."""
    points = [c for c in range(1, 0x3000) if not 0xD800 <= c < 0xE000] + [0xFEFF, 0x1F600, 0x20000]
    encode = byte_bpe.encoder(byte_bpe.read_definition()).encode_ordinary
    for c in points:
        text = f"a{chr(c)} {chr(c)}1{chr(c)}{chr(c)}b"
        apart = [i for piece in token_counts._find_pre_tokens(text) for i in encode(piece)]
        assert apart == tokenizer.encode(text, add_special_tokens=False).ids, hex(c)


def test_token_counts_of_no_documents(table):
    assert token_counts.count_tokens(table([]), byte_bpe.read_definition()).count() == 0


def test_passages_of_earlier_documents_are_removed(table, odd_rows, prose):
    shared = prose(100, 13)
    rows = [*odd_rows, (20, f"{prose(21, 9)} {shared} {prose(22, 9)}"), (21, shared),
            (22, f"{prose(23, 5)} {shared[:-1]}"), (23, f"{shared} {prose(22, 9)} end"),
            (-2, prose(24, 20)), (-1, prose(24, 20)), (-2**63, f"{shared} x"), (24, prose(24, 20))]
    got = {}
    for r in substring_dedup.deduplicate_passages(table(rows)).collect():
        got.setdefault(r.doc_id, set()).add((r.n_words, r.n_removed, r.kept_sha256))
        assert sum(s.words for s in r.spans) >= r.n_removed
    first = {}
    for i, text in rows:
        words = (text or "").encode().split()
        for at in range(len(words) - 12):
            if i is not None:
                key = tuple(words[at:at + 13])
                first[key] = min(first.get(key, i), i)
    want = {}
    for i, text in rows:
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for at in range(len(words) - 12):
            if i is not None and first[tuple(words[at:at + 13])] < i:
                keep[at:at + 13] = [False] * 13
        kept = b" ".join(w for w, k in zip(words, keep) if k)
        want.setdefault(i, set()).add((len(words), keep.count(False), hashlib.sha256(kept).hexdigest()))
    assert got == want


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _is_valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    total = sum((v := int(c) * (1 + i % 2)) - 9 * (v > 9) for i, c in enumerate(digits[::-1]))
    return {"email": True, "ip": kind == "ip" and all(int(n) < 256 for n in text.split(".")),
            "card": 16 <= len(digits) <= 19 and total % 10 == 0,
            "phone": 8 <= len(digits) <= 15}[kind]


def test_personal_data_forms(table, odd_rows):
    """Random signs and invented numbers, not real data."""
    rng = random.Random(3)
    texts = ["".join(rng.choices("a1.@-_+ ()5é\U0001f600\n0", k=rng.randint(0, 60)))
             for _ in range(1500)]
    texts += ["4111-1111-1111-1111", "9" * 20_000, "a." * 9_000 + "@b.c", "x@y.z_w@q.r", "1.2.3.4.5.6.7.8"]
    rows = [*odd_rows, *enumerate(texts, 100)]
    want = [(i, [(n, m.start(), m.end()) for n, (kind, form) in enumerate(PLAIN.items())
                 for m in re.finditer(form, t or "") if _is_valid(kind, m[0])]) for i, t in rows]
    got = [(r.doc_id, [tuple(s) for s in r.base])
           for r in personal_data.find_personal_data(table(rows)).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_contexts_find_unseen_identifiers(table):
    """Numbers without a country code are found after a word that mostly comes
    before phone numbers; all of them are invented."""
    rows = [(i, f"call phone: +1 (555) 123-{i:04d} or the {i} others, the rest") for i in range(8)]
    rows.append((50, "my phone: 555-0199 is new, the 77 is not"))
    found = personal_data.find_personal_data(table(rows)).where("doc_id = 50").first()
    assert found.base == []
    assert [tuple(s) for s in found.spans] == [(personal_data.KINDS.index("phone"), 10, 18)]


@pytest.mark.parametrize("group", [1000, 2])
def test_simhash_groups(table, odd_rows, prose, group, monkeypatch):
    monkeypatch.setattr("tessera.llm.groups.group_members.__defaults__", (group,))
    base = prose(1, 400)
    near = [(100 + i, base.replace(" ", f" new{i} ", 1) if i else base) for i in range(12)]
    rows = [*odd_rows, *near]
    prints = {(i, t): simhash_dedup.text_fingerprint(t) for i, t in rows}
    reach = {p: {q for q in prints.values() if (p ^ q).bit_count() <= 3} for p in prints.values()}
    for _ in reach:
        reach = {p: set().union(*(reach[q] for q in near)) for p, near in reach.items()}
    want = sorted((repr(i), prints[i, t], min(j for (j, _), q in prints.items()
                                             if q in reach[prints[i, t]] and j is not None))
                  for i, t in rows)
    got = simhash_dedup.near_duplicate_groups(table(rows)).collect()
    assert sorted((repr(r.doc_id), r.fingerprint % 2**64, r.component_id) for r in got) == want
    kept = simhash_dedup.keep_one_per_group(table(rows))
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(ids) == sorted({c for _, _, c in want})
    assert kept.columns == table([]).columns


def test_benchmark_passages(spark, table, odd_rows, prose):
    items = [("a", prose(300, 25)), ("b", "Short, item here"), ("c", None), ("d", "..."),
             ("e", prose(301, 10)), (None, prose(302, 10)), ("a", prose(300, 25))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    inside = prose(300, 25).split()
    rows = [*odd_rows, (30, "Intro " + ", ".join(inside[4:15]).upper() + " end"),
            (31, " ".join(inside[:9])), (32, "a SHORT item-here it is"), (33, prose(301, 10) + "x"),
            (34, prose(302, 10) + " " + prose(301, 10))]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                          re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    want = []
    for i, text in rows:
        own, ids = words(text), set()
        hit = [False] * len(own)
        for item, passage in items:
            of_item = words(passage)
            n = min(10, len(of_item))
            windows = {tuple(of_item[k:k + n]) for k in range(len(of_item) - n + 1)} if n else set()
            for at in range(len(own) - n + 1):
                if tuple(own[at:at + n]) in windows:
                    hit[at:at + n] = [True] * n
                    ids.add(item)
        want.append((i, len(own), sum(hit), sorted(ids - {None})))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    for bits, most in ((1 << 26, before), (8, "-1")):  # a useless map, and no broadcast join
        spark.conf.set(limit, most)
        try:
            documents, hits = decontamination.contamination(table(rows), benchmark, bits)
            got = documents.join(hits, "key", "left").collect()
        finally:
            spark.conf.set(limit, before)
        assert sorted(repr((r.doc_id, r.n_words, r.n_hit or 0, r["items"] or [])) for r in got) == sorted(map(repr, want))
    kept = decontamination.drop_contaminated(table(rows), benchmark)
    clean = [row for row, found in zip(rows, want, strict=True) if found[2] == 0]
    assert sorted(repr((r.doc_id, r.text)) for r in kept.collect()) == sorted(map(repr, clean))
    assert kept.columns == table([]).columns


def test_benchmark_passages_without_documents_or_items(spark, table, odd_rows):
    nothing = spark.createDataFrame([], "item_id string, text string")
    some = spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert decontamination.drop_contaminated(table(odd_rows), nothing).count() == len(odd_rows)
    assert decontamination.drop_contaminated(table([]), some).count() == 0


def test_packing_keeps_every_token(table, odd_rows, tokenizer):
    got = packing.pack_documents(table(odd_rows), byte_bpe.read_definition()).toPandas()
    want = []
    for i, text in odd_rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        edges = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        want += [(n, a, b - a, zlib.crc32(ids[a:b])) for n, (a, b) in enumerate(zip(edges, edges[1:]))]
    columns = ["piece", "start", "length", "ids_crc32"]
    assert sorted(got[columns].itertuples(index=False, name=None)) == sorted(want)
    placed = got.sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id").length.cumsum() - placed.length
    assert (before == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 1024
    assert packing.pack_documents(table([]), byte_bpe.read_definition()).count() == 0


def test_patterns_use_each_piece_once_and_fill_sequences():
    rng = np.random.default_rng(1)
    counts = np.bincount(rng.integers(1, 1025, 50_000), minlength=1025)
    used, sequences = np.zeros(1025, int), 0
    for pattern, repeats in packing.choose_patterns(counts):
        assert sum(pattern) <= 1024
        np.add.at(used, list(pattern), repeats)
        sequences += repeats
    assert (used == counts).all()
    assert sequences <= 1.02 * (counts * np.arange(1025)).sum() / 1024
