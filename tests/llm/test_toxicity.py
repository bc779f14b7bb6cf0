import os
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm.toxicity import LETTERS, ToxicWords, beginnings, learn_toxic_words, letter_codes, meanings, restored, score_texts


def test_search_equals_trying_all_readings():
    """Made-up strings of letters, digits and signs under a random letter model."""
    rng = np.random.default_rng(8)
    model = np.log(rng.dirichlet(np.full(LETTERS, 0.3), (LETTERS, LETTERS)) + 1e-6)

    def worth(reading):
        text = "".join(c for c, _ in reading)
        codes = [0, 0, *letter_codes(text), 0]
        return sum(cost for _, cost in reading) + sum(model[a, b, c] for a, b, c in zip(codes, codes[1:], codes[2:]))

    for _ in range(300):
        word = "".join(rng.choice(list("aabcilost10!$(|-"), rng.integers(1, 9)))
        best = max(product(*(meanings(word, i) for i in range(len(word)))), key=worth)
        found = restored(word, model)
        same = [worth(r) for r in product(*(meanings(word, i) for i in range(len(word)))) if "".join(c for c, _ in r) == found]
        assert max(same) == pytest.approx(worth(best))


def test_only_words_without_weight_are_skipped():
    """Made-up words of few letters, so that many have repeated letters and share beginnings."""
    rng = np.random.default_rng(5)
    words = {"".join(rng.choice(list("abcd"), rng.integers(1, 13))) + end for _ in range(3000) for end in ("", "!", "1", "...")}
    model = ToxicWords(np.log(rng.dirichlet(np.full(LETTERS, 0.3), (LETTERS, LETTERS)) + 1e-6))
    features = sorted({f for w in words if w.isalpha() for f in beginnings(w)})
    model.weights = dict(zip(features, rng.normal(-1, 1.5, len(features))))
    skipped = {w for w in words if model.harmless(w)}
    assert len(skipped) > 100 and all(model.weight(w) <= model.least for w in skipped)


def test_held_out_labels(spark):
    """Learnt from three quarters of the labels, scored on the rest, and on made-up disguises of the learnt words."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    if not os.path.exists(root):
        pytest.skip("no sf0.1 tables")
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_toxic_words(docs, labels.where(~held_out))
    scored = score_texts(docs, model).join(labels.where(held_out), "doc_id").collect()
    caught = sum(r["score"] >= 0.3 and r["toxic"] for r in scored)
    assert caught >= 0.9 * sum(r["toxic"] for r in scored)
    assert caught >= 0.9 * sum(r["score"] >= 0.3 for r in scored)
    assert [model.plain(w) for w in ("m0r0n", "p@thetic", "i.d.i.o.t", "scuuuuum", "$tupid,")] == ["moron", "pathetic", "idiot", "scum", "stupid"]
    disguises = {"m-o-r-o-n": "moron", "cllown": "clown", "(the": "the", "well-known": "well-known"}
    assert {w: model.plain(w) for w in disguises} == disguises
    assert "idiot" in model.readings("!diot") and "clown" in model.readings("(lown") and model.weight("!diot") == model.weight("idiot") > 2
    spaced = {reading for text in ("such a c l o w n", "an i d ! o t  here", "m  o r  o n") for w in model.words(text) for reading in model.readings(w)}
    assert {"clown", "idiot", "moron"} <= spaced
    assert model.score("the house is of the i d i o t and the m0r0n") > 0.5 > model.score("the house is of the man and the sea")


def test_odd_documents(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (6, 0), (8, 1)], "doc_id long, toxic int")
    for given in (labels, labels.where("false"), labels.where("toxic = 1")):
        scored = score_texts(odd_documents, learn_toxic_words(odd_documents, given)).collect()
        assert len(scored) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in scored)
    assert score_texts(no_documents, learn_toxic_words(no_documents, labels)).count() == 0
