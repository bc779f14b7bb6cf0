import pytest

LONG = " ".join(f"w{i * 7919 % 60_013}" for i in range(60_000))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with NULLs, empty, blank and very long texts, copies, and columns that share names with results."""
    story = " ".join(f"story{i}" for i in range(80))
    rows = [
        (1, story, "a"), (2, story.upper().replace("STORY", "Story"), "a"), (3, None, "a"), (4, "", None), (5, " \n\t ", "a"),
        (6, LONG, "b"), (7, LONG + " end", "b"), (8, "one two", None), (9, "one  two", "a"), (10, "naïve café 日本語 \U0001f600 <|endoftext|>", "b"),
        (11, story, "a"), (11, story, "a"),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return table.selectExpr("*", "doc_id + 100 as kept", "'x' as score", "1 as n_words", "text as rep", "0 as component_id", "'y' as `odd name`")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")
