import random
import re
from itertools import combinations

from starmart.llm.components import connected_components
from starmart.llm.near_dedup import drop_near_duplicates, near_duplicate_groups


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def check(docs):
    texts = {r["doc_id"]: shingles(r["text"]) for r in docs.collect()}
    links = [(a, b) for a, b in combinations(texts, 2) if texts[a] and 100 * len(texts[a] & texts[b]) >= 85 * len(texts[a] | texts[b])]
    root = smallest_reachable(texts, links)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicate_groups(docs).collect()}
    assert found == {i: (len(s), root[i], root[i] == i) for i, s in texts.items()}
    assert {r["doc_id"] for r in drop_near_duplicates(docs).collect()} == {i for i in texts if root[i] == i}


def test_groups_equal_brute_force(spark):
    """Chains of edited copies, many of which are similar only to some others of their group."""
    rng, rows = random.Random(2), []
    for base in range(4):
        text = [f"b{base}w{i}" for i in range(120)]
        for _ in range(40):
            text = [w if rng.random() > 0.006 else f"n{rng.random()}" for w in text]
            rows.append((len(rows) * 7 % 1009, " ".join(text)))
    check(spark.createDataFrame(rows, "doc_id long, text string"))


def test_odd_documents(odd_documents, no_documents):
    check(odd_documents)
    assert near_duplicate_groups(no_documents).count() == 0


def test_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 140)] + [(rng.randrange(90), rng.randrange(90)) for _ in range(60)] + [(5, 5)]
    ids = {i for link in links for i in link}
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert {i: found.get(i, i) for i in ids} == smallest_reachable(ids, links)
