import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm.byte_bpe import ByteBpe, decode_ids, encode_texts, read_spec, token_digests
from starmart.llm.word_bpe import WordBpe

TEXTS = [
    "", " ", "a", "The cat sat.", "don't we'll I'M", "  two  spaces \n\n lines\t\ttabs ", "aaaaaaa aaaa aaa", "x<|endoftext|>y <|endoftext|>",
    "naïve café É é 日本語 \U0001f600 ½² \x1c\x85\xa0z", "ΑΣ ΟΔΟΣ", "1234567 3.14", "word\nword", "a" * 5000, "tab\t end ",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name, codec", [("byte_bpe_50k.json", ByteBpe), ("word_bpe_49k.json", WordBpe)])
def test_ids_equal_the_library(name, codec):
    expected = [e.ids for e in Tokenizer.from_file(path(name)).encode_batch(TEXTS, add_special_tokens=False)]
    ours = codec(read_spec(path(name)), remembered=3)
    given = TEXTS if codec is ByteBpe else [t.encode() for t in TEXTS]
    for _ in range(2):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in ours.encode_batch(given)] == expected
    one_by_one = [np.frombuffer(ours.encode_batch([t])[0], "<u4").tolist() for t in given]
    assert one_by_one == expected


def test_texts_come_back(odd_documents, no_documents):
    spec = read_spec(path("byte_bpe_50k.json"))
    back = decode_ids(encode_texts(odd_documents, spec), spec, out="back")
    assert back.where("coalesce(text, '') != back").count() == 0
    assert back.columns == [*odd_documents.columns, "ids", "back"]
    assert encode_texts(no_documents, spec).count() == 0


def test_digests(odd_documents):
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = sorted((r["doc_id"], r["text"] or "") for r in odd_documents.collect())
    found = sorted(map(tuple, token_digests(odd_documents, read_spec(path("byte_bpe_50k.json"))).collect()))
    for (doc_id, text), row in zip(texts, found, strict=True):
        ids = library.encode(text, add_special_tokens=False).ids
        assert row == (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text))
