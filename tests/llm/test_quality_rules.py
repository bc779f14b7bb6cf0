import re
from collections import Counter

from starmart.llm.quality_rules import judge_documents, keep_good_documents


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    found = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    again = {i + k for i in range(len(words) - 4) if found[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_counts_and_verdicts(spark):
    plain = [f"the {a} cat and the {b} dog walk to the old house in the green wood by the sea {a}{b}" for a in ("red", "big", "sad") for b in ("blue", "tall")]
    rows = [(i, text) for i, text in enumerate(plain)]
    rows += [(10, "$$$ %%% ### " * 2 + "&&& ||| <<< *** $%$ #%# &|& <*> $$% %%#"), (11, "a b c d e f a b c d e\nx\n\nx\n y"), (12, "few words"), (13, None)]
    rows += [(14, "été 日本 \x1f\xa0 ok\r\nété 日本 \x1f\xa0 ok\r\n \t\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(6)] + [(10, 0), (None, 1)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in judge_documents(docs, labels).collect()}
    for doc_id, text in rows:
        row, expected = found[doc_id], counts(text or "")
        assert tuple(row[n] for n in NAMES) == expected
        assert row["base_failed"] == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
    assert {i for i, r in found.items() if r["kept"]} == set(range(6))


def test_odd_documents(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    kept = keep_good_documents(odd_documents, labels)
    assert kept.columns == odd_documents.columns
    assert {1, 11} <= {r["doc_id"] for r in kept.collect()} <= {1, 2, 6, 7, 11}
    # Without trusted documents the fixed rules decide alone.
    assert {r["doc_id"] for r in keep_good_documents(odd_documents, labels.where("false")).collect()} == {1, 2, 6, 7, 11}
    assert keep_good_documents(no_documents, labels).count() == 0
