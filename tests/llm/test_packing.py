"""Packed pieces give back each document's tokens, as the tokenizers library makes them."""

import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from opsframe.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "  a", "a  ", "a \n b", "\n\n x\t y", "it's  'll we'll", "  a  b 　c", "\x1c x \x85 y",
       "<|endoftext|> 12345 ٣٤ 漢字かな", "don't!!! ...  —é́", "aaaa" * 500, "é 👩‍👩‍👧 ok"]


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_beyond_the_memory_are_tokenized_again(reference, monkeypatch):
    monkeypatch.setattr(packing, "MAX_WORDS", 3)
    tokens = packing.WordTokens(PATH)
    texts = ["a b c", "a b c d e f", "f e d c b a", "g a g"]
    for part in (texts[:1], texts[1:], texts[::-1]):
        assert [list(struct.unpack(f"<{len(r) // 4}I", r)) for r in tokens.encode(part)] == [reference(t) for t in part]


def test_words_give_the_tokens_of_the_whole_text(reference):
    rng = random.Random(1)
    alphabet = " \n\t 'aAé漢1!.s"
    tokens = packing.word_tokens(PATH)
    texts = ODD[1:] + ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(3000)]
    # Every character that is tokenized in pieces, next to letters, digits, marks and line breaks.
    texts += [f"a {c}b{c}1{c}.{c}\n{c}c{c}{c} x" for c in map(chr, range(0x250))]
    texts += ["x we'll 'tis it's\n's a.\nThe 1.5,b\n\nc d--e\tf g!\n h"]
    for text, raw in zip(texts, tokens.encode(texts)):
        assert list(struct.unpack(f"<{len(raw) // 4}I", raw)) == reference(text), text


def test_pieces_fill_sequences_and_rebuild_documents(spark, reference):
    rng = random.Random(2)
    texts = ODD + [" ".join(rng.choices("some words to pack, again".split(), k=rng.choice([3, 40, 900]))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    pieces = packing.pack(docs.repartition(5), PATH, length=64)
    rows = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    at = 0
    for r in rows:
        assert (r.sequence_id, r.offset) == divmod(at, 64) and r.offset + len(r.ids) // 4 <= 64
        at += len(r.ids) // 4
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.id == i), key=lambda r: r.start)
        raw = b"".join(r.ids for r in own)
        ids = list(struct.unpack(f"<{len(raw) // 4}I", raw))
        assert ids == [*reference(text), 0] and {r.n_tokens for r in own} == {len(ids)}
        assert own[0].start == 0
    whole = packing.sequences(pieces).orderBy("sequence_id").collect()
    assert [len(s.tokens) for s in whole[:-1]] == [256] * (len(whole) - 1)
    assert b"".join(s.tokens for s in whole) == b"".join(r.ids for r in rows)


def test_no_documents(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
