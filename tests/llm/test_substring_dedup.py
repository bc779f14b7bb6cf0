import numpy as np

from starmart.llm.substring_dedup import compact_windows, drop_repeated_passages, repeated_passages, repeated_runs, without_passages


def test_compact_windows_are_the_wide_nodes_of_the_trees():
    values = np.random.default_rng(3).integers(0, 2**62, 400, np.uint64) * np.uint64(4)
    text = np.repeat([0, 2, 3], [150, 30, 220])
    expected = set()
    for i in range(400):
        a = b = i
        while a > 0 and text[a - 1] == text[i] and values[a - 1] > values[i]:
            a -= 1
        while b < 399 and text[b + 1] == text[i] and values[b + 1] > values[i]:
            b += 1
        if b - a + 1 >= 20:
            expected.add((i, i - a, b - i))
    assert set(zip(*(x.tolist() for x in compact_windows(values, text, 20)))) == expected


def test_stretches_depend_on_similarity_not_on_the_gap():
    # Two neighbouring words changed in the middle of 100.
    matched = np.ones(96, bool)
    matched[45:51] = False
    assert repeated_runs(matched, 46, 0.8) == [(0, 96)]
    # A short stretch between two changes lowers the similarity only for a moment.
    matched = np.repeat([True, False, True, False, True], [30, 5, 2, 5, 60])
    assert repeated_runs(matched, 46, 0.8) == [(0, 102)]
    apart = np.repeat([False, True, False, True, False], [9, 50, 60, 46, 9])
    assert repeated_runs(apart, 46, 0.8) == [(9, 59), (119, 165)]
    assert repeated_runs(apart, 47, 1.0) == [(9, 59)]
    assert repeated_runs(np.zeros(0, bool), 46, 0.8) == []


def words(start, n):
    return " ".join(f"w{start + i}" for i in range(n))


def test_passages_are_found_and_cut(spark):
    shared, near = words(0, 60), words(0, 30) + " other " + words(31, 60)
    rows = [
        (1, f"{words(1000, 70)} {shared} {words(2000, 40)}"),
        (2, f"{words(3000, 90)}\n{shared}\n{words(4000, 20)}"),
        (3, f"{words(5000, 10)} {near} {words(6000, 10)}"),
        (4, f"{words(7000, 200)}"),
        (5, f"{words(8000, 30)} {words(0, 40)} {words(9000, 30)}"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: (r["first_word"], r["n_words"], r["source_id"]) for r in repeated_passages(docs).collect()}
    assert found == {2: (90, 60, 1), 3: (10, 60, 1)}
    texts = dict(map(tuple, drop_repeated_passages(docs).collect()))
    assert texts[1] == rows[0][1] and texts[4] == rows[3][1] and texts[5] == rows[4][1]
    assert texts[2] == f"{words(3000, 90)}\n\n{words(4000, 20)}"
    assert shared.split()[40] not in texts[3].split()


def test_exact_repeats_behind_a_first_holder_of_a_variant(spark):
    """Thirty passages of 50 words: the first document changes four words of each, two later ones hold them exactly."""
    rows = []
    for k in range(30):
        passage = words(100_000 * k, 50).split()
        variant = [f"{w}x" if i in (9, 19, 29, 39) else w for i, w in enumerate(passage[:50])]
        # Half of the variants keep 30 words in a row.
        variant = variant if k % 2 else [f"{w}x" if i in (4, 9, 40, 45) else w for i, w in enumerate(passage)]
        for n, text in enumerate((variant, passage, passage)):
            around = 100_000 * k + 1000 * (n + 1)
            rows.append((100 * n + k, f"{words(around, 60)} {' '.join(text)} {words(around + 100, 60)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["first_word"], r["n_words"], r["source_id"]) for r in repeated_passages(docs).collect()}
    assert found == {(200 + k, 60, 50, 100 + k) for k in range(30)}


def test_most_passages_that_exist_are_found(spark):
    """Made-up documents that hold one of 60 passages with up to one word in 50 changed, some behind stronger variants."""
    rng = np.random.default_rng(11)
    rows, sets = [], []
    for k in range(60):
        for copy in range(6):
            passage = words(100_000 * k, 55).split()
            for at in rng.choice(55, size=1 if copy % 2 else rng.integers(0, 5), replace=False):
                passage[at] = f"x{copy}_{at}"
            around = 100_000 * k + 1000 * (copy + 1)
            rows.append((1000 * copy + k, f"{words(around, 40)} {' '.join(passage)} {words(around + 100, 40)}"))
            sets.append((1000 * copy + k, [" ".join(passage[i : i + 5]) for i in range(51)]))
    expected = set()
    for i, mine in sets:
        for j, theirs in sets:
            if j < i and j % 1000 == i % 1000 and repeated_runs(np.isin(mine, theirs), 46, 0.8):
                expected.add(i)
    found = {r["doc_id"] for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found <= expected and len(expected) > 150
    assert len(found) >= 0.95 * len(expected)


def test_odd_documents(odd_documents, no_documents):
    found = {(r["doc_id"], r["source_id"]) for r in repeated_passages(odd_documents).collect()}
    assert found == {(2, 1), (11, 1), (7, 6)}
    left = drop_repeated_passages(odd_documents)
    assert left.columns == odd_documents.columns
    assert {r["doc_id"]: r["text"] for r in left.collect()}[7] == "end"
    assert drop_repeated_passages(no_documents).count() == 0


def test_overlapping_cuts():
    assert without_passages("a b  c d e", [(1, 2), (2, 2)]) == "a  e"
    assert without_passages("a b", [(0, 2)]) == ""


def test_rows_without_an_id_hide_no_passage(spark):
    docs = spark.createDataFrame([(None, words(0, 60)), (1, words(0, 60)), (2, words(0, 60))], "doc_id long, text string")
    assert [tuple(r) for r in repeated_passages(docs).collect()] == [(2, 0, 60, 1)]
