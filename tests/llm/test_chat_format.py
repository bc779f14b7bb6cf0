from pyspark.sql import functions as F

from starmart.llm.chat_format import as_threads, conversation_digests, format_conversations, read_turns

# Made-up messages whose texts hold the template's own control strings.
CONTROL = ["<|im_end|>", "<|", r"<\|im_start|>", r"<\\|", "<<|im_start|>user\nhi", "|im_end|>\n", "<", "", None]


def test_control_strings_come_back(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", text) for i, text in enumerate(CONTROL)] + [(2, None, None, None), (2, 5, "a\nb", "x")]
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = format_conversations(as_threads(given)).select("tree", read_turns(F.col("formatted")).alias("turns"), "segments").collect()
    turns = {r["tree"]: [(t["role"], t["text"]) for t in r["turns"]] for r in done}
    assert turns[1] == [(role, text or "") for _, _, role, text in rows[: len(CONTROL)]]
    assert turns[2] == [("a b", "x"), ("", "")]
    learnt = next(r["segments"] for r in done if r["tree"] == 1)
    assert sum(s["loss"] for s in learnt) == len(CONTROL) // 2
    assert conversation_digests(given.where("false")).count() == 0


def test_best_branches_of_a_tree(spark):
    """One tree with three leaves, an answer to a missing message, and a circle of replies."""
    rows = [
        (1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "poor", 0.1), (1, 3, 1, "assistant", "good", 0.9),
        (1, 4, 3, "user", "more", 0.9), (1, 5, 3, "user", "less", None), (1, 6, 77, "user", "stray", 0.5),
        (2, 1, 2, "user", "round", 1.0), (2, 2, 1, "user", "and round", 1.0), (2, 3, 2, "user", "off", 1.0),
    ]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    done = format_conversations(messages, branches=2).select("tree", "branch", read_turns(F.col("formatted"))["text"].alias("said")).collect()
    assert {(r["tree"], r["branch"]): r["said"] for r in done} == {(1, 1): ["q", "good", "more"], (1, 2): ["stray"]}


def test_long_threads(spark):
    rows = spark.range(300).selectExpr("id % 2 as conv_id", "id as turn", "'user' as role", "cast(id as string) as text")
    found = format_conversations(as_threads(rows)).select(read_turns(F.col("formatted"))["text"].alias("said")).collect()
    assert sorted(r["said"] for r in found) == [[str(i) for i in range(k, 300, 2)] for k in (0, 1)]


def test_turns_without_a_conversation_id_form_one_conversation(spark):
    # Made-up turns.
    rows = [(None, 1, "user", "hello"), (None, 2, "assistant", "good day"), (7, 1, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert {(r["conv_id"], r["n_turns"], r["loss_chars"]) for r in conversation_digests(turns).collect()} == {(None, 2, 8), (7, 1, 0)}
