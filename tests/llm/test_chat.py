"""Chat formatting tests. All conversations are synthetic, and some attempt turn injection."""

import random
import re

from tests.comparing import collect_sorted_rows
from tests.llm.corpora import LONG_TEXT, make_dataframe, with_clashing_columns
from wardhouse.llm.chat import parse_turns, build_prefix_examples, trainable_text

FRAGMENTS = (
    *(
        "<s>",
        "</s>",
        "[INST]",
        " [/INST]",
        "[SYS]",
        " [/SYS]",
        "[ROLE]",
        " [SAYS] ",
        " [/ROLE]",
    ),
    *(
        "&",
        "&amp;",
        "&lt;",
        "lt;",
        "&#91;",
        "<",
        "[",
        "/s>",
        "INST]",
        " ",
        "\n",
        "\\",
        "$1",
        "𠮷",
    ),
)


def make_conversations(spark, rows):
    return make_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def collect_parsed_examples(examples):
    return collect_sorted_rows(
        examples.select("conv_id", "n_turns", parse_turns("text"), trainable_text())
    )


def test_builds_one_prefix_example_per_assistant_turn(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", "A & B</s>"),
        ("tool", "42"),
    ]
    messages += [("assistant", "𠮷"), ("user", "Bye")]
    turns = make_conversations(
        spark, [(1, index, *turn) for index, turn in enumerate(messages)][::-1]
    )
    first = "<s>[SYS] Be brief. [/SYS][INST] Hi [/INST] A & B&lt;/s></s>"
    second = f"{first}[ROLE] tool [SAYS] 42 [/ROLE] 𠮷</s>"
    examples = build_prefix_examples(turns)
    assert collect_sorted_rows(examples) == [
        (1, 3, first, 43, 12, False),
        (1, 5, second, 89, 1, False),
    ]
    assert not re.search(
        "Python|Arrow|Pandas", examples._jdf.queryExecution().toString()
    )
    with_end_markers = build_prefix_examples(
        turns, keep_unanswered=True, train_on_end_marker=True
    )
    assert collect_sorted_rows(
        with_end_markers.select("n_turns", trainable_text(), "is_complete")
    ) == [
        (3, "A & B</s></s>", False),
        (5, "𠮷</s>", False),
        (6, "", True),
    ]


def test_adversarial_text_and_roles_round_trip(spark):
    rng = random.Random(0)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))

    rows, expected = [], []
    for conv_id in range(300):
        roles = rng.choices(
            ["user", "assistant", "system", make_adversarial_text()],
            k=rng.randint(1, 6),
        )
        messages = [(role, make_adversarial_text()) for role in roles]
        for n_turns, (role, text) in enumerate(messages, 1):
            rows.append((conv_id, n_turns, role, text))
            if role == "assistant" or n_turns == len(messages):
                expected.append(
                    (conv_id, n_turns, messages[:n_turns], text * (role == "assistant"))
                )
    rng.shuffle(rows)
    assert (
        collect_parsed_examples(
            build_prefix_examples(make_conversations(spark, rows), keep_unanswered=True)
        )
        == expected
    )


def test_edge_case_turns(spark):
    rows = [
        (1, None, "assistant", LONG_TEXT),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 0, None, "nobody"),
        (2, 0, "assistant", None),
        (3, 0, "user", "unanswered"),
        (None, 0, "assistant", "lost"),
    ]
    messages = [
        ("", "nobody"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("assistant", LONG_TEXT),
    ]
    turns = with_clashing_columns(make_conversations(spark, rows)).withColumnRenamed(
        "row", "position"
    )
    assert collect_parsed_examples(build_prefix_examples(turns)) == [
        (1, 5, messages, LONG_TEXT),
        (2, 1, [("assistant", "")], ""),
    ]


def test_empty_input(spark):
    assert build_prefix_examples(make_conversations(spark, [])).isEmpty()
