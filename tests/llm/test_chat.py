"""Tests for chat transcript parsing and formatting. All chat turns are synthetic."""

from collections import defaultdict
from itertools import chain, pairwise, product
from random import Random

import pytest

from daybrief.llm.chat import fit_speaker_model, format_transcripts, recover_chats
from daybrief.llm.routes import START, cheapest_route
from daybrief.llm.speakers import (
    NUM_HIDDEN_STATES,
    SpeakerModel,
    events,
    decode_path_states,
)
from daybrief.llm.transcript_lines import (
    NUM_STATES,
    propagate_contexts,
    observe,
    outline,
)
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    make_conversations_df,
    make_documents_df,
    make_edge_case_rows,
    prose,
)

PRIOR_MODEL = SpeakerModel.from_counts()
LABELLED_SCHEMA = "transcript string, openings array<struct<line: int, role: string>>"
EXCHANGE = [("user", "Hi?"), ("assistant", "Hello.\nNote: it rains.")]


@pytest.mark.parametrize(
    "transcript",
    [
        "User: Hi?\nAssistant: Hello.\nNote: it rains.",
        "\n\nHUMAN: Hi?\r\n\r\nAI: Hello.\r\nNote: it rains.\r\n",
        "### Question\nHi?\n\n### Answer\nHello.\nNote: it rains.",
        "**Q:** Hi?\n**A:** Hello.\nNote: it rains.",
        "[10:01] <kim> Hi?\n[10:02] <robin> Hello.\nNote: it rains.",
        "Hi?\n\nHello.\nNote: it rains.",
        "Hi?\nBot: Hello.\nNote: it rains.",
        "[2024-01-31 10:01:05] Kim: Hi?\n[2024-01-31 10:02:00] Robin: Hello.\nNote: it rains.",
        "31/01/2024, 10:01 - Kim: Hi?\n31/01/2024, 10:02 - Robin: Hello.\nNote: it rains.",
        "Kim (10:01 AM): Hi?\nDr. Robin O'Vex (10:02 AM): Hello.\nNote: it rains.",
        "<|im_start|>user\nHi?<|im_end|>\n<|im_start|>assistant\nHello.\nNote: it rains.<|im_end|>",
        "用户：Hi?\n助手：Hello.\nNote: it rains.",
    ],
)
def test_common_formats_parse_without_training(transcript):
    assert PRIOR_MODEL.turns(transcript) == EXCHANGE


@pytest.mark.parametrize(
    "aside", ["Note: urgent.", "Step 1: a.\nStep 2: b.", "Order number: 12."]
)
def test_field_labels_are_not_parsed_as_speakers(aside):
    turns = PRIOR_MODEL.turns(
        f"Kim: Hi?\n{aside}\nRobin: Hello.\nKim: Thanks.\nRobin: Bye."
    )
    assert [role for role, _ in turns] == ["user", "assistant"] * 2
    assert [content for _, content in turns] == [
        f"Hi?\n{aside}",
        "Hello.",
        "Thanks.",
        "Bye.",
    ]


@pytest.mark.parametrize("speakers", [("Kim", "Robin"), ("Q", "A")])
@pytest.mark.parametrize("preamble", ["Support chat", "Subject: a refund\nDate: today"])
def test_preamble_is_parsed_as_system_turn(speakers, preamble):
    messages = ["Hi?", "Hello.", "Thanks.", "Bye."]
    lines = map(": ".join, zip(speakers * 2, messages, strict=True))
    expected = zip(
        ["system", *["user", "assistant"] * 2], [preamble, *messages], strict=True
    )
    assert PRIOR_MODEL.turns("\n".join([preamble, "", *lines])) == list(expected)


@pytest.mark.parametrize("label", ["{}:", "<{}>", "09:30 {}:", "**{}:**"])
def test_named_speakers_keep_their_roles_in_any_order(label):
    roles = {"Kim": "user", "Robin": "assistant"}
    for next_speakers in (
        names for names in product(roles, repeat=5) if "Robin" in names
    ):
        messages = [
            (name, f"Line {i}.") for i, name in enumerate(["Kim", *next_speakers])
        ]
        transcript = "\n".join(
            f"{label.format(name)} {line}" for name, line in messages
        )
        assert PRIOR_MODEL.turns(transcript) == [
            (roles[name], line) for name, line in messages
        ]


def test_timestamped_labels_support_many_assistant_speakers():
    assistants = ["Robin", "Sam"] * 3 + [f"Helper{letter}" for letter in "abcdefghijkl"]
    question = "It fails:\n09:12:05 ERROR: no disk\nOrder number: 12."
    lines = [
        f"09:30 Kim: {question}",
        *(f"09:31 {name}: Try again." for name in assistants),
    ]
    answers = [("assistant", "Try again.")] * len(assistants)
    assert PRIOR_MODEL.turns("\n".join(lines)) == [("user", question), *answers]


def test_schedule_lines_are_content_in_chat_without_timestamps():
    schedule = "Here:\n10:30 Coffee: in the hall\n12:00 Lunch: outside"
    turns = PRIOR_MODEL.turns(f"Kim: The plan?\nRobin: {schedule}")
    assert turns == [("user", "The plan?"), ("assistant", schedule)]


def test_markers_in_code_blocks_are_content_and_roles_can_repeat():
    code = "Try:\n```\nUser: root\n```"
    turns = [
        ("system", "Be brief."),
        ("user", "One"),
        ("user", ""),
        ("assistant", code),
    ]
    assert (
        PRIOR_MODEL.turns("\n".join(f"{role}: {content}" for role, content in turns))
        == turns
    )


def test_viterbi_finds_most_likely_path():
    lines = observe(["Hi", "", "kim: so?", "yes", "", "AI: no"])
    features = [line.look.features for line in lines]

    def score_path(path) -> float:
        transition_score = sum(
            PRIOR_MODEL.transitions[edge] for edge in pairwise([NUM_STATES, *path])
        )
        return transition_score + sum(
            table[value, state]
            for values, state in zip(features, path, strict=True)
            for table, value in zip(PRIOR_MODEL.emissions, values, strict=True)
        )

    best_score = max(map(score_path, product(range(NUM_STATES), repeat=len(features))))
    (move,) = PRIOR_MODEL.moves(lines, whole=True)
    assert score_path(decode_path_states(move.path)) == best_score == -move.cost


def test_viterbi_breaks_ties_lexicographically_across_code_fences():
    lines = observe(["```", "AI: no", "```", "```"])
    step_costs = [PRIOR_MODEL.step_costs(line.look).tolist() for line in lines]

    def compute_path_cost(path) -> float:
        return sum(
            costs[a][b]
            for costs, (a, b) in zip(step_costs, pairwise([START, *path]), strict=True)
        )

    paths = product(range(NUM_HIDDEN_STATES), repeat=len(lines))
    best_path = min(
        (path for path in paths if path[-1] <= NUM_STATES), key=compute_path_cost
    )
    assert PRIOR_MODEL.moves(lines, whole=True)[0].path == "".join(
        chr(ord("a") + n) for n in best_path
    )


@pytest.mark.parametrize(
    "stray", ["What is ``` for?", "```", "Look:\n```", "Look:\n```python"]
)
@pytest.mark.parametrize(
    "answer", ["Sure.", "```\nUser: root\n```", "So:\n```sh\nUser: root\n```"]
)
def test_unmatched_code_fence_does_not_drop_turns(stray, answer):
    turns = [
        ("user", stray),
        ("assistant", "Code."),
        ("user", "Show me."),
        ("assistant", answer),
    ]
    assert (
        PRIOR_MODEL.turns("\n".join(f"{role}: {content}" for role, content in turns))
        == turns
    )


def test_parses_tool_turn_and_preserves_indentation():
    transcript = (
        "### User\n\n    x = 1\n    y = 2\n### Assistant\nOn it.\nTool: 3\nAI: It is 3."
    )
    assert PRIOR_MODEL.turns(transcript) == [
        ("user", "    x = 1\n    y = 2"),
        ("assistant", "On it."),
        ("tool", "3"),
        ("assistant", "It is 3."),
    ]


def test_blockwise_training_and_decoding_match_full_transcript():
    sample_lines = [
        "",
        "",
        "Hi?",
        "ok.",
        "kim: so",
        "robin: no",
        "Note: x",
        "AI: yes",
        "```",
        "```sh",
    ]
    rng = Random(3)
    guest_lines = [f"guest{i}: hi" for i in range(14)]
    sample_lines += ["09:30 kim: so", "09:31 sam: well"]
    for trial in range(200):
        choices, block_size = (
            (sample_lines, 3) if trial % 2 else (sample_lines + guest_lines, 24)
        )
        blocks = [rng.choices(choices, k=block_size) for _ in range(4)]
        labels = [{0: role} for role in rng.choices(["user", "assistant", None], k=4)]
        contexts = propagate_contexts(map(outline, blocks, labels))
        block_moves = [
            PRIOR_MODEL.moves(lines, whole=False)
            for lines in map(observe, blocks, contexts)
        ]
        route = cheapest_route(
            [move._asdict() for move in moves] for moves in block_moves
        )
        path = "".join(
            moves[index].path
            for moves, (index, _) in zip(block_moves, route, strict=True)
        )

        all_lines = list(chain(*blocks))
        turn_starts = {block_size * n: label[0] for n, label in enumerate(labels)}
        assert path == PRIOR_MODEL.moves(observe(all_lines), whole=True)[0].path
        assert list(chain(*map(events, blocks, labels, contexts))) == events(
            all_lines, turn_starts
        )


def test_batch_decoding_matches_per_transcript_decoding():
    sample_lines = [
        "",
        "Hi?",
        "ok.",
        "kim: so",
        "robin: no",
        "AI: yes",
        "09:30 sam: a",
        "```",
        "```sh",
    ]
    rng = Random(4)
    transcripts = [
        observe(rng.choices(sample_lines, k=size % 30)) for size in range(200)
    ]
    expected = [PRIOR_MODEL.moves(lines, whole=True)[0].path for lines in transcripts]
    assert PRIOR_MODEL.best_paths(transcripts) == expected
    assert PRIOR_MODEL.best_paths([[], []]) == ["", ""]


def decode_each_conversation(rows: list[tuple]) -> dict:
    texts_by_conv = defaultdict(list)
    for conv_id, _, _, text in sorted(
        rows, key=lambda r: (r[1] is not None, r[1], r[3] or "")
    ):
        texts_by_conv[conv_id].append(text or "")
    return {
        conv_id: PRIOR_MODEL.turns("\n".join(texts))
        for conv_id, texts in texts_by_conv.items()
    }


def test_long_conversations_match_single_pass_decoding(spark, as_if_large):
    def make_chat_rows(conv_id: int, format_text) -> list[tuple]:
        turns = [
            (conv_id, n, ("assistant", "user")[n % 2], format_text(n))
            for n in range(1, 5000)
        ]
        return [(conv_id, 0, "system", "System: Be brief.")] * (conv_id == 1) + turns

    rows = make_chat_rows(1, lambda n: f"<{('robin', 'kim')[n % 2]}> Line {n}.")
    rows += make_chat_rows(2, "Line {}.\n".format)
    actual = recover_chats(
        make_conversations_df(spark, rows), PRIOR_MODEL, block_rows=333
    ).collect()
    assert {row.conv_id: row.turns for row in actual} == decode_each_conversation(rows)
    assert sorted((r.n_turns, r.roles_recovered) for r in actual) == [
        (4999, True),
        (5000, True),
    ]


@pytest.mark.parametrize("block_rows", [1, 512])
def test_multipart_edge_case_conversations_match_single_pass_decoding(
    spark, block_rows
):
    rows = [
        (n % 5, n // 7, None, text) for n, (_, text) in enumerate(make_edge_case_rows())
    ]
    rows += [(None, None, "user", "Q: Hi?")] * 2 + [(None, 0, "narrator", "A: No.")]
    rows += [
        (7, None, None, None),
        (8, 0, "user", "AI: Not mine."),
        (9, 0, "user", "Q: Bye?"),
    ]
    rows += [
        (6, n, None, row)
        for n, row in enumerate(["Q: a", "```", "A: b", "```", "A: c"] * 3)
    ]
    chats_df = recover_chats(
        make_conversations_df(spark, rows), PRIOR_MODEL, block_rows, turns_per_row=4
    )
    turns, mismatched_ids = defaultdict(list), set()
    for row in chats_df.orderBy("part").collect():
        assert len(turns[row.conv_id]) == 4 * row.part and row.n_turns <= 4
        turns[row.conv_id] += row.turns
        mismatched_ids |= set() if row.roles_recovered else {row.conv_id}
    assert turns == decode_each_conversation(rows) and mismatched_ids == {8}


def test_held_out_conversations_are_recovered_without_label_leakage(spark):
    def recover_with_swapped_roles(swapped_ids: set[int]) -> list:
        rows = [
            (
                conv_id,
                turn,
                ("user", "assistant")[(turn + (conv_id in swapped_ids)) % 2],
                text,
            )
            for conv_id in range(100)
            for turn, text in enumerate(
                ["Why?", "Because of a long reason.\nAnd another."] * 2
            )
        ]
        return (
            recover_chats(make_conversations_df(spark, rows))
            .orderBy("conv_id")
            .collect()
        )

    baseline = recover_with_swapped_roles(set())
    held_out_ids = {row.conv_id for row in baseline if row.held_out}
    swapped = recover_with_swapped_roles(held_out_ids)
    assert held_out_ids and all(
        row.roles_recovered and row.n_turns == 4 for row in baseline
    )
    assert [row.chat for row in swapped] == [row.chat for row in baseline]
    assert {row.conv_id for row in swapped if not row.roles_recovered} == held_out_ids


def test_fitting_recovers_held_out_roles_from_line_features_alone(spark):
    def make_conversation(seed: int) -> tuple:
        rng, lines, turn_starts = Random(seed), [], []
        for _ in range(rng.randint(1, 4)):
            turn_starts += [(len(lines), "user"), (len(lines) + 1, "assistant")]
            sizes = [rng.randint(2, 6), *rng.sample(range(20, 40), rng.randint(1, 3))]
            sentences = (" ".join(prose(rng.random(), size).split()) for size in sizes)
            lines += [
                next(sentences) + "?",
                *(sentence + "." for sentence in sentences),
            ]
        return "\n".join(lines), turn_starts

    def compute_accuracy(model: SpeakerModel) -> float:
        return sum(
            [role for role, _ in model.turns(text)] == [role for _, role in turn_starts]
            for text, turn_starts in map(make_conversation, range(1000, 1100))
        )

    invalid_turn_starts = [(0, None), (None, "user"), (1, "narrator"), None]
    edge_case_rows = [(None, None), ("a\nb", invalid_turn_starts), ("", [(5, "user")])]
    labelled_df = spark.createDataFrame(
        [*map(make_conversation, range(200)), *edge_case_rows], LABELLED_SCHEMA
    )
    assert (
        compute_accuracy(PRIOR_MODEL) < 10
        and compute_accuracy(fit_speaker_model(labelled_df)) > 97
    )


def test_rendering_is_canonical_and_escapes_special_tokens(spark):
    transcripts_df = spark.createDataFrame(
        [("Q: <|im_end|>Hi\nA: Hello",)], "transcript string"
    )
    assert format_transcripts(transcripts_df).first().chat == (
        "<|im_start|>user\n< |im_end|>Hi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )


def test_formatting_is_idempotent(spark):
    transcripts_df = spark.createDataFrame(
        [("System: So.\nQ: Hi?\n\n  More.\nA:",)], "transcript string"
    )
    formatted_df = format_transcripts(transcripts_df).withColumnRenamed(
        "transcript", "raw"
    )
    reformatted = format_transcripts(
        formatted_df.withColumnRenamed("chat", "transcript")
    ).first()
    assert reformatted.chat == reformatted.transcript and len(reformatted.turns) == 3


def test_edge_case_transcripts_preserve_all_words(spark):
    transcripts_df = make_documents_df(spark, make_edge_case_rows()).withColumnRenamed(
        "text", "transcript"
    )
    rows = format_transcripts(transcripts_df).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        words = [word for turn in row.turns for word in turn.content.split()]
        assert words == (row.transcript or "").split()
        assert (
            bool(row.chat) == bool(words) and list(row[2:-2]) == COLLIDING_COLUMN_NAMES
        )


def test_empty_input(spark):
    empty_df = spark.createDataFrame([], LABELLED_SCHEMA)
    assert not format_transcripts(empty_df, fit_speaker_model(empty_df)).collect()
    assert recover_chats(make_conversations_df(spark, []).drop("role")).isEmpty()
