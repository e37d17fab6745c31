"""Learned and approximate operators, on small rows and held-out documents."""

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import fingerprints, language, line_dedup, quality


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    right = {(r.quality, r.predicted): r["count"]
             for r in scored.groupBy("quality", "predicted").count().collect()}
    assert right[0, 0] >= 0.9 * (right[0, 0] + right.get((0, 1), 0))
    assert right[1, 1] >= 0.98 * (right[1, 1] + right.get((1, 0), 0))


def test_quality_without_labels_keeps_all(spark, table, odd_rows):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality.keep_good(table(odd_rows), labels)
    assert kept.count() == len(odd_rows)
    assert kept.columns == table([]).columns


def test_languages_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()


def test_language_of_odd_texts(spark, table, odd_rows):
    rows = [*odd_rows, (40, "12 34 !!")]
    model = language.learn_languages(table(rows))
    got = language.predict_language(table(rows), model).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r.lang_pred for r in got if r.doc_id is not None}
    assert [by_id[i] for i in (1, 2, 3, 40)] == ["und"] * 4 and by_id[5] == "en"
    nothing = language.learn_languages(table([]))
    assert {r.lang_pred for r in language.predict_language(table(rows), nothing).collect()} == {"und"}


def test_next_text_follows_descending_ids(table, prose):
    rows = [(i * i, prose(i, 20)) for i in range(60)] + [(None, "last"), (49, "a"), (3, None)]
    texts = [t or "" for _, t in sorted(
        rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))]
    got = {(r.text, r.next_text) for r in fingerprints.with_next_text(table(rows)).collect()}
    assert got == set(zip(texts, [*texts[1:], texts[0]]))
    assert fingerprints.with_next_text(table([])).count() == 0


def test_fingerprints_estimate_shared_shingles(prose):
    long = prose(1, 20_000)
    words = long.split()
    part, half = " ".join(words[5000:9000]), " ".join([*words[:10_000], *prose(2, 10_000).split()])
    a, b, c, empty, short = fingerprints.fingerprints(pa.array([long, part, half, "", "two words"]))
    assert fingerprints.containment(b, a) > 0.95
    assert abs(fingerprints.containment(a, b) - 0.2) < 0.06
    assert abs(fingerprints.likeness(a, c) - 1 / 3) < 0.08
    assert fingerprints.likeness(empty, empty) == 1 and fingerprints.likeness(empty, short) == 0
    merged = fingerprints.merge(a, b)
    assert fingerprints.likeness(merged, a) > 0.95
    assert (fingerprints.decode(fingerprints.encode(a)) == a).all()


def test_document_fingerprints_edit_texts(spark, table, odd_rows, tmp_path):
    rows = [r for r in odd_rows if r[0] not in (None, 5, 7)]
    # Ids that are equal as doubles, and the smallest and largest there are.
    rows += [(2**60 + i, f"text {5 - i} of a long id") for i in range(5)]
    rows += [(-2**63, "smallest"), (-2**63 + 1, "next"), (2**63 - 1, "largest"), (-3, "negative")]
    table(rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    ordered = sorted(rows, key=lambda r: -r[0])
    for n, (i, text) in enumerate(ordered):
        text, after = text or "", ordered[(n + 1) % len(ordered)][1] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].n_chars == len(text) and 0 <= got[i].near_next <= 1


@pytest.mark.parametrize(("a", "b", "distance"), [
    ("", "", 0), ("abc", "", 3), ("kitten", "sitting", 3), ("flaw", "lawn", 2), ("ab" * 90, "ba" * 90, 2)])
def test_edit_distance(a, b, distance):
    assert line_dedup.edit_distance(a, b) == line_dedup.edit_distance(b, a) == distance


def test_quick_comparison_agrees_with_edit_distance(prose):
    for seed in range(400):
        words = prose(seed, 5 + seed % 40).split()
        edited = words.copy()
        for at in range(seed % 5, len(words), 2 + seed % 9):
            edited[at] = ["", "new", f"{edited[at]} more", edited[at][1:]][seed % 4]
        a, b = " ".join(words), " ".join(edited)
        distance = line_dedup.edit_distance(a, b)
        assert line_dedup.aligned_edits(a, b) >= distance
        assert line_dedup.similar(a, b) == (distance <= 0.2 * max(len(a), len(b)) + 1e-9)


def test_repeated_lines_stay_once(table, odd_rows, prose):
    line, near = prose(50, 200), prose(50, 200)[:-1] + "q"
    rows = [*odd_rows, (60, f"{line}\nshort line\n\n"), (61, f"own words of this one here\n{line.upper()}"),
            (62, f"short line\n{near}\nshort line"), (63, line), (64, f"{line}\n{line}")]
    cleaned = line_dedup.deduplicate_lines(table(rows))
    assert cleaned.columns == table([]).columns and cleaned.count() == len(rows)
    got = {r.doc_id: r.text for r in cleaned.collect() if r.doc_id and r.doc_id >= 60}
    assert got == {60: f"{line}\nshort line\n\n", 61: "own words of this one here",
                   62: "short line\nshort line", 63: "", 64: ""}
    texts = {r.doc_id: r.text for r in cleaned.collect()}
    assert texts[1] is None and texts[2] == "" and texts[9] == "x" * 5000
    assert line_dedup.deduplicate_lines(table([])).count() == 0


def test_characters_are_counted_in_what_is_left(table, prose):
    lines = [prose(300 + i, 6 + i) for i in range(12)]
    docs = table([(1, "\n".join(lines[:4])), (2, "\n".join(lines)), (3, "\n".join(lines[2:6] + ["short", "end"]))])
    cleaned = line_dedup.deduplicate_lines(docs.select("doc_id", "text", F.char_length("text").alias("n_chars")))
    left = {r.doc_id: (r.text, r.n_chars) for r in cleaned.collect()}
    expected = {1: "\n".join(lines[:4]), 2: "\n".join(lines[4:]), 3: "short\nend"}
    assert left == {i: (text, len(text)) for i, text in expected.items()}


def test_fingerprints_of_long_and_empty_lines(prose):
    """More words than one byte can count, and no words at all."""
    long = [f"{prose(1, 400)} {' '.join(map(str, range(i * 1000, i * 1000 + 900)))}" for i in range(3)]
    together = line_dedup.simhashes(["", long[0], " ", long[1], long[2], ""])
    assert not together[[0, 2, 5]].any() and not line_dedup.simhashes([""]).any()
    hashes = np.unique(line_dedup.word_hashes(line_dedup.find_words(pa.array(long[:1], pa.large_string()))))
    bits = np.unpackbits(line_dedup.mix(hashes)[:, None].view(np.uint8), axis=1)
    assert together[1, 0] == np.packbits(2 * bits.sum(axis=0, dtype=int) > len(hashes)).view(np.uint64)[0]


def test_edited_lines_are_found(table, prose):
    """Every line is similar to one original only; all are made up for the test."""
    originals = [prose(i, 6 + i % 60) for i in range(150)]
    rows = [(i, line) for i, line in enumerate(originals)]
    for i, line in enumerate(originals):
        words = line.split()
        for at in range(i % 6, len(words), 8):
            words[at] = "edited"
        rows.append((1000 + i, " ".join(words)))
    similar = {1000 + i for i, line in enumerate(originals)
               if line_dedup.similar(line, rows[150 + i][1])}
    assert len(similar) > 120
    left = {r.doc_id for r in line_dedup.deduplicate_lines(table(rows)).where("text != ''").collect()}
    assert set(range(150)) <= left
    assert len(similar & left) <= 0.02 * len(similar)
    assert {i for i, _ in rows if i >= 1000} - similar <= left


def test_edited_copy_leaves_nothing_in_the_pipeline(spark, table, prose, tmp_path):
    """A made-up document, and a copy with two changed words in each line."""
    lines = [prose(700 + i, 25) for i in range(12)]
    copy = [" ".join(["changed", *line.split()[1:12], "too", *line.split()[13:]]) for line in lines]
    docs = table([(1, "\n".join(lines)), (2, "\n".join(copy)), (3, prose(800, 80))])
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    left = {r.doc_id: r.text for r in docs.collect()}
    assert left.pop(2, "") == "" and left == {1: "\n".join(lines), 3: prose(800, 80)}


def test_fingerprints_tell_similar_lines_from_others(prose):
    lines = [prose(i, 8 + i % 50) for i in range(200)]
    edited = [" ".join("new" if (n + i) % 9 == 0 else w for n, w in enumerate(line.split()))
              for i, line in enumerate(lines)]
    own, other = line_dedup.simhashes(lines), line_dedup.simhashes(edited)
    most = line_dedup.MOST_DIFFERING * 64 * line_dedup.SIMHASH_WORDS
    assert np.mean(np.bitwise_count(own ^ other).sum(axis=1) <= most) > 0.95
    assert np.mean(np.bitwise_count(own ^ np.roll(other, 1, axis=0)).sum(axis=1) <= most) < 0.05
