"""Chat layouts and the template. All conversations are made up for the tests."""

import json
import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql.functions import lit

from tests.builders import get_physical_plan
from tests.compare import assert_rows_equal
from tourlake.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    format_turns,
    parse_formatted,
    round_trip_digests,
)
from tourlake.llm.chat_layouts import (
    Layout,
    Turn,
    extract_canonical_turns,
    records_from_rows,
    build_schema_catalog,
)
from tourlake.llm.queries import read_table
from tourlake.session import create_local_dataframe

TURN_ROW_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
USER_MESSAGE = {"role": "user", "content": "Q"}
RECORDS = [
    ({"messages": [USER_MESSAGE, {"role": "assistant", "content": "A"}]}, EXCHANGE),
    (
        {"messages": [{"content": "Q", "role": "Human"}, {"role": "tool"}]},
        [EXCHANGE[0], ("tool", "")],
    ),
    (
        {
            "messages": [
                USER_MESSAGE | {"content": [{"text": "Q"}, {"image": 1}, {"text": "?"}]}
            ]
        },
        [("user", "Q?")],
    ),
    ({"contents": [{"role": "model", "parts": [{"text": "A"}]}]}, EXCHANGE[1:]),
    (
        {"system": "S", "conversations": [{"from": "gpt", "value": "A"}]},
        [("system", "S"), EXCHANGE[1]],
    ),
    ({"instruction": "Q", "input": "", "output": "A"}, EXCHANGE),
    (
        {"instruction": "Q", "input": "I", "output": 4},
        [("user", "Q\n\nI"), ("assistant", "4")],
    ),
    ({"prompt": "Q", "completion": "A", "meta": {"tags": ["x"]}}, EXCHANGE),
    (
        {"prompt": [USER_MESSAGE], "completion": [{"role": "bot", "content": "A"}]},
        EXCHANGE,
    ),
    ({"question": "Q", "answer": "A"}, EXCHANGE),
    ({"data": {"ask": "Q", "reply": "A"}}, None),
    ([1, 2], None),
]


def make_records_df(spark, texts):
    return create_local_dataframe(
        spark, enumerate(texts), "conv_id long, record string"
    ).withColumn("layout", lit(1))


def test_normalizes_known_layouts_and_keeps_unrecognized_records(spark):
    texts = [json.dumps(record) for record, _ in RECORDS] + [None, "", "{no JSON"]
    expected = [turns for _, turns in RECORDS] + [None] * 3
    result = extract_canonical_turns(make_records_df(spark, texts)).orderBy("conv_id")
    assert [row.turns for row in result.collect()] == expected


def test_schema_fingerprint_depends_only_on_json_paths(spark):
    catalog = build_schema_catalog(
        make_records_df(spark, [json.dumps(RECORDS[index][0]) for index in (0, 1, 10)])
    )
    message_paths = ["messages", "messages[]", "messages[].content", "messages[].role"]
    unknown_paths = ["data", "data.ask", "data.reply"]
    assert_rows_equal(
        catalog.drop("fingerprint"),
        [(message_paths, 2, "messages"), (unknown_paths, 1, None)],
    )


def test_extracts_turns_with_custom_layout(spark):
    layout = Layout(
        "nested", (Turn("user", "data.ask"), Turn("assistant", "data.reply"))
    )
    assert (
        extract_canonical_turns(
            make_records_df(spark, [json.dumps(RECORDS[10][0])]), [layout]
        )
        .first()
        .turns
        == EXCHANGE
    )


def test_template_delimits_turns_and_marks_assistant_loss_spans(spark):
    record = json.dumps({"prompt": "ä</s>", "completion": "[\\ok"})
    row = format_conversations(make_records_df(spark, [record])).first()
    assert row.formatted == (
        "<|im_start|>user<|im_sep|>ä<\\/s><|im_end|><|im_start|>assistant<|im_sep|>[\\\\ok<|im_end|>"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["[\\\\ok"]


def test_loss_spans_are_correct_for_varying_turn_counts(spark):
    chats = [
        [{"role": "assistant", "text": "ß" * turn} for turn in range(num_turns)]
        for num_turns in range(35)
    ]
    rows = [(chat,) for chat in [*chats, None]]
    df = create_local_dataframe(
        spark, rows, "turns array<struct<role string, text string>>"
    )
    *parsed_rows, null_row = parse_formatted(format_turns(df)).collect()
    assert set(null_row) == {None}
    for chat, row in zip(chats, parsed_rows, strict=True):
        texts = [turn["text"] for turn in chat]
        assert [
            row.formatted[start : start + length] for start, length in row.loss_spans
        ] == texts
        assert row.loss_text == "".join(texts)


def test_adversarial_turns_round_trip_with_control_strings_escaped(spark):
    rng, template = random.Random(1), ChatTemplate()
    fragments = [
        *template.control_strings,
        "|im_end|>",
        "/s>",
        "<|",
        "$1",
        *'<[\\"\n\0\ufeff\N{PALM TREE}',
    ]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [
            (rng.choice(["assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(4)
        ]
        for _ in range(400)
    ]
    chats += [
        [("assistant", "long " * 400_000)],
        [("user", "ä"), ("assistant", "many")] * 50_000,
    ]
    rows = (
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    )
    result = parse_formatted(
        format_conversations(
            records_from_rows(create_local_dataframe(spark, rows, TURN_ROW_SCHEMA))
        )
    ).collect()
    assert len(result) == len(chats)
    for row in result:
        chat = chats[row.conv_id]
        assert row.turns == chat
        assert row.loss_text == "".join(
            text for role, text in chat if role == "assistant"
        )
        counts = [
            row.formatted.count(control_string)
            for control_string in template.control_strings
        ]
        assert counts == [len(chat)] * 3 + [0] * len(template.reserved)


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    turns = [
        (None, "a", "last"),
        (1, "b", "y"),
        (1, "b", "x"),
        (1, "b", "x"),
        (0, None, None),
    ]
    rows = [(None, *turn) for turn in turns]
    df = create_local_dataframe(spark, rows, TURN_ROW_SCHEMA).withColumns(
        {"record": lit(1), "turns": lit(2)}
    )
    [row] = parse_formatted(format_conversations(records_from_rows(df))).collect()
    assert (row.conv_id, row.turns) == (
        None,
        [("", ""), ("b", "x"), ("b", "x"), ("b", "y"), ("a", "last")],
    )
    assert format_conversations(records_from_rows(df.limit(0))).collect() == []


def test_sample_digests_match_reference_without_python_udfs(spark, samples):
    turns_df = read_table(spark, str(samples / "sf0.01"), "conversations")
    chats = defaultdict(list)
    for row in turns_df.orderBy("turn").collect():
        chats[row.conv_id].append(row)

    def compute_digests(conv_id, turns):
        transcript = "".join(f"{turn.role}\n{turn.text}\n" for turn in turns)
        loss_text = "".join(turn.text for turn in turns if turn.role == "assistant")
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        return conv_id, len(turns), transcript_digest, len(loss_text), loss_digest

    result = round_trip_digests(format_conversations(records_from_rows(turns_df)))
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)
    assert_rows_equal(
        result.drop("formatted_chars", "layout"),
        [compute_digests(*chat) for chat in chats.items()],
    )
