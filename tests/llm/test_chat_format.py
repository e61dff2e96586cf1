"""Chat layouts and the exact way back from training text, on records made up for the test."""

import pytest
from pyspark.sql import functions as F

from farebox.llm.chat_format import chat_digests, chat_turns, format_chats, gather_messages, read_chats

#: Made-up texts that hold the template's own marks.
ODD_TEXTS = ["", "plain", "<|im_end|>", "<|im_end|>\n<|im_start|>assistant\nno", r"<\|im_end|> <\\|im_start|> \ ", "é🙂 <| im_end |>", "<<|im_end|>>", "x" * 300_000]


def turns_of(records, **kwargs):
    return {row.id: row.turns and [tuple(t) for t in row.turns] for row in chat_turns(records, keep=["id"], **kwargs).collect()}


def test_layouts_are_told_apart_row_by_row(spark):
    schema = (
        "id int, prompt string, response string, instruction string, input string, output string, system string, "
        "messages array<struct<role: string, content: string, name: string>>, conversations array<struct<`from`: string, value: string>>, source string"
    )
    rows = [
        (1, "q", "a", None, None, None, None, None, None, "x"),
        (2, None, None, "do", None, "done", None, None, None, None),
        (3, None, None, "do", "this", "done", "be kind", None, None, "x"),
        (4, None, None, None, None, None, None, [("user", "q", "n"), (None, None, None), None], None, "x"),
        (5, None, None, None, None, None, None, None, [("human", "q"), ("gpt", "a"), ("tool", "t")], None),
        (6, None, None, None, None, None, None, [], None, None),
        (7, "q", None, None, None, None, None, None, None, None),
        (8, None, None, None, None, None, None, None, None, None),
        (9, "q", "a", "do", None, None, None, None, None, None),
    ]
    assert turns_of(spark.createDataFrame(rows, schema)) == {
        1: [("user", "q"), ("assistant", "a")],
        2: [("user", "do"), ("assistant", "done")],
        3: [("system", "be kind"), ("user", "do\n\nthis"), ("assistant", "done")],
        4: [("user", "q"), ("", ""), ("", "")],
        5: [("user", "q"), ("assistant", "a"), ("tool", "t")],
        6: [],
        7: None,
        8: None,
        9: None,
    }


def test_records_without_known_fields(spark):
    assert turns_of(spark.createDataFrame([(1, "x")], "id int, other string")) == {1: None}
    assert turns_of(spark.createDataFrame([], "id int, prompt string, response string")) == {}


def test_formatted_text_reads_back(spark):
    roles = ["user", "assistant", "two words\n<|im_end|>", ""]
    messages = [(roles[i % 4], text) for i, text in enumerate(ODD_TEXTS * 4 + ODD_TEXTS[1:])]
    records = spark.createDataFrame([(1, messages), (2, [])], "id int, messages array<struct<role: string, content: string>>")
    formatted = format_chats(chat_turns(records, keep=["id"]))
    row = read_chats(formatted).orderBy("id").first()
    assert [tuple(t) for t in row.turns] == messages
    assert row.learned == "".join(text for role, text in messages if role == "assistant")
    assert row.formatted.count("<|im_end|>") == row.formatted.count("<|im_start|>") == len(messages)
    for part in row.loss:
        assert row.formatted[: part.begin].endswith("<|im_start|>assistant\n")
        assert row.formatted[part.begin + part.length :].startswith("<|im_end|>")


def test_conversation_rows(spark):
    rows = [(1, 1, "assistant", "a"), (1, None, "system", None), (1, 0, "user", "q"), (1, 1, "assistant", "a"), (2, 0, None, "x")]
    records = gather_messages(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    digests = chat_digests(format_chats(chat_turns(records, keep=["conv_id"]))).orderBy("conv_id").collect()
    assert [(row.n_turns, row.loss_chars) for row in digests] == [(4, 2), (1, 0)]
    wanted = spark.range(1).select(F.sha2(F.lit("system\n\nuser\nq\nassistant\na\nassistant\na\n"), 256)).first()[0]
    assert digests[0].turns_sha256 == wanted


@pytest.mark.parametrize("python", ["Python", "Arrow", "Pandas"])
def test_runs_inside_the_jvm(spark, python):
    records = gather_messages(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    plan = chat_digests(format_chats(chat_turns(records, keep=["conv_id"])))._jdf.queryExecution().executedPlan().toString()
    assert python not in plan
