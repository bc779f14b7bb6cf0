import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from oracle import data_dir
from starmart.llm.filter_audit import document_filter_audit, failure_counts, filter_interactions, text_failures


def failing(text, first_id, doc_id):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": doc_id is not None and first_id is not None and doc_id > first_id,
    }


def brute_force(docs, labels):
    """Every order run over every document, one filter after another."""
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in (0, 1))
    judged = [(i, lang or "", failing(text or "", first.get(text or ""), i)) for i, text, lang in docs]
    out = {}
    for part in {lang for _, lang, _ in judged}:
        here, total = [(i, fails) for i, lang, fails in judged if lang == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = here
            for step, name in enumerate(order, 1):
                gone, left = [i for i, f in left if f[name]], [(i, f) for i, f in left if not f[name]]
                alone = sum(f[name] and sum(f.values()) == 1 for _, f in here)
                total[name] += len(gone)
                redundant = sum(f[name] for _, f in here) - len(gone)
                out[part, "".join(order), step] = [name, len(left), len(gone), redundant, alone, sum(i in good for i in gone), sum(i in toxic for i in gone)]
        for key, row in out.items():
            if key[0] == part:
                row.append(total[row[0]])
    return {key: tuple(row) for key, row in out.items()}


def as_dict(found):
    return {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in found.collect()}


def test_odd_documents(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (3, 1, 1), (11, 1, None), (11, 0, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    docs = odd_documents.withColumn("lang", F.col("source")).unionByName(
        odd_documents.limit(2).withColumns({"lang": F.lit("b"), "doc_id": F.lit(None).cast("long")})
    ).persist()
    run = lambda table: filter_interactions(failure_counts(table, labels, text_failures(F.coalesce("text", F.lit("")))), "ABCDE")
    merged = [(1, 1, 0), (2, 0, 1), (3, 1, 1), (11, 1, 1), (99, 1, 1)]
    rows = [(r["doc_id"], r["text"], r["lang"]) for r in docs.collect()]
    assert as_dict(run(docs)) == brute_force(rows, merged)
    assert run(docs.where("false")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_documents_equal_brute_force(spark, scale):
    root = data_dir(scale)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang").collect()
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality", "toxic").collect()
    assert as_dict(document_filter_audit(spark, root)) == brute_force([tuple(r) for r in docs], [tuple(r) for r in labels])
