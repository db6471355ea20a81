"""Repeated passages are cut out of all documents but the first."""

import random

import numpy as np

from opsframe.llm import substrings


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(1, 10))) for _ in range(n))


def test_chunks_cover_the_text_and_survive_insertions():
    rng = random.Random(1)
    for text in [b"", b"a", b"a" * 5000, b"ab " * 3000, words(rng, 2000).encode()]:
        ends = substrings.chunk_ends(np.frombuffer(text, np.uint8))
        assert (ends[-1] if len(ends) else 0) == len(text)
        assert (np.diff(ends, prepend=0) > 0).all() and np.diff(ends, prepend=0).max(initial=0) <= substrings.MAX_CHUNK
    _, before = substrings.chunk_digests(text)
    _, after = substrings.chunk_digests(b"inserted " + text[:6000] + b" more " + text[6000:])
    assert len(set(before.tolist()) - set(after.tolist())) <= 6


def test_passages_of_over_fifty_words_stay_in_one_document(spark):
    rng = random.Random(2)
    passages = [words(rng, rng.randint(51, 90)) for _ in range(60)]
    rows, clean = [], []
    for i in range(400):
        parts = [words(rng, 80), words(rng, 60)]
        if i % 2:
            parts.insert(1, passages[i % 60])
        else:
            clean.append(i)
        rows.append((i, " ".join(parts), "x", None))
    rows += [(1000, None, "x", None), (1001, "", "x", None), (1002, words(rng, 5), "x", None),
             (1003, "same " * 2000, "x", None), (None, "no id " + passages[1], "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, kept_in string")
    found = {r.doc_id: r for r in substrings.remove_repeated_passages(docs).collect()}
    text = {r[0]: r[1] for r in rows}
    assert found.keys() == text.keys()
    assert all(found[i].text == text[i] and not found[i].removed_spans for i in clean)
    assert found[1000].text is None and found[1001].text == "" and found[1002].text == text[1002]
    assert len(found[1003].text.split()) < 400 and found[1003].kept_in == []
    first, missed, later = {}, 0, 0
    for i in range(1, 400, 2):
        if i % 60 not in first:
            first[i % 60] = i
            assert found[i].text == text[i]
            continue
        later += 1
        left = sum(w in set(found[i].text.split()) for w in passages[i % 60].split() if len(w) > 5)
        missed += left > 0.6 * sum(len(w) > 5 for w in passages[i % 60].split())
        if found[i].removed_spans:
            assert found[i].kept_in[0] == first[i % 60]
        # A word beside the passage can be the same in two documents by chance.
        start, end = text[i].split()[:79], text[i].split()[-59:]
        assert found[i].text.split()[:79] == start and found[i].text.split()[-59:] == end
    assert missed <= 0.03 * later


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert substrings.remove_repeated_passages(docs).count() == 0


def test_columns_may_have_any_name_and_rows_may_repeat(spark):
    import random
    rng = random.Random(5)
    passage = " ".join(f"p{rng.randrange(10**6)}" for _ in range(120))
    names = ["copies", "text", "_copies_of", "doc_id", "row", "kept_in", "id"]
    rows = [("a", passage, 1, 7, "r", "old", 0), ("b", passage + " end", 2, 8, "s", "old", 1)]
    found = substrings.remove_repeated_passages(spark.createDataFrame([*rows, rows[0]], names))
    assert found.columns == ["copies", "text", "_copies_of", "doc_id", "row", "id", "removed_spans", "kept_in"]
    got = sorted(found.collect(), key=lambda r: r.doc_id)
    assert [(r.copies, r._copies_of, r.doc_id, r.row, r.id) for r in got] == [
        ("a", 1, 7, "r", 0), ("a", 1, 7, "r", 0), ("b", 2, 8, "s", 1)]
    # Rows of one id are one document, which keeps its passage.
    assert got[0].text == got[1].text == passage and len(got[2].text) < 0.2 * len(passage) and got[2].kept_in == [7]
