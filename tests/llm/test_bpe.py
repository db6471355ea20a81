"""Token ids against the tiktoken library, and exact round trips."""

import base64
import os
import random
import struct

import pytest
import tiktoken

from opsframe.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
ODD = ["", " ", "  a", "a  ", "a \n b", "\n\n x\t y", "it's  'll we'll", "\x00\x1c x \x85 y\xa0 z", "aaaa" * 60,
       "<|endoftext|> 12345 ٣٤ 漢字かな", "é 👩‍👩‍👧 ok", "-" * 100]


@pytest.fixture(scope="module")
def library():
    with open(PATH, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_and_round_trip(library):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices(" \n\t\x1c\x85 'aAé漢1!.stherening", k=rng.randint(1, 80))) for _ in range(3000)]
    vocabulary = bpe.Vocabulary(PATH)
    ids = vocabulary.encode(texts)
    for text, raw in zip(texts, ids):
        assert list(struct.unpack(f"<{len(raw) // 4}I", raw)) == library.encode_ordinary(text), text
    assert vocabulary.decode(ids) == [text.encode() for text in texts]
    with pytest.raises(ValueError):
        vocabulary.decode([struct.pack("<I", 60000)])


def test_documents(spark, library):
    rows = [(i, t, "x") for i, t in enumerate([None, *ODD, "word " * 20000])] + [(None, "a b", "x"), (1, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = bpe.decode(bpe.encode(docs, PATH), PATH).collect()
    assert sorted((r.id or -1, bytes(r.decoded)) for r in found) == sorted((i or -1, (t or "").encode()) for i, t, _ in rows)
    assert bpe.encode(docs.limit(0), PATH).count() == 0
