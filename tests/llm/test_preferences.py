"""All chat turns in this file are synthetic test data."""

from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm.corpus import has_python_operator
from wardlens.llm.preferences import ChatTemplate, format_preferences
from wardlens.sources.tables import literal_table

PLAIN_TEMPLATE = ChatTemplate("[", "]", ";", trained_role="bot")


def make_turns_df(spark, *turns):
    return literal_table(
        spark, turns, "conv_id bigint, turn bigint, role string, text string"
    )


def make_dialogue_rows(conv_id, *texts):
    return [
        (conv_id, turn, "bot" if turn % 2 else "me", text)
        for turn, text in enumerate(texts)
    ]


def get_masked_segments(row, side):
    return [row[side][start:end] for start, end in row[f"{side}_mask"]]


def test_prompt_is_common_prefix_and_loss_mask_covers_only_replies(spark):
    chosen = make_turns_df(
        spark, *reversed(make_dialogue_rows(1, "hi", "yo", "2+2?", "4 😀", "ta", "bye"))
    )
    rejected = make_turns_df(
        spark, *make_dialogue_rows(1, "hi", "yo", "2+2?", "5", "ta")
    )
    pairs = format_preferences(chosen, rejected, PLAIN_TEMPLATE)
    [pair] = pairs.collect()

    assert (pair.prompt_turns, pair.prompt) == (3, "[me]hi;[bot]yo;[me]2+2?;")
    assert (pair.chosen, pair.rejected) == (
        "[bot]4 😀;[me]ta;[bot]bye;",
        "[bot]5;[me]ta;",
    )
    assert (
        get_masked_segments(pair, "chosen"),
        get_masked_segments(pair, "rejected"),
    ) == (["4 😀;", "bye;"], ["5;"])
    assert pair.trainable and not has_python_operator(pairs)


def test_default_template_is_chatml(spark):
    chosen, rejected = (
        make_turns_df(spark, (1, 0, "user", "q"), (1, 1, "assistant", reply))
        for reply in "ab"
    )
    [pair] = format_preferences(chosen, rejected).collect()
    assert pair.prompt == "<|im_start|>user\nq<|im_end|>\n"
    assert get_masked_segments(pair, "rejected") == ["b<|im_end|>\n"]


def test_handles_identical_truncated_missing_and_unrelated_conversations(spark):
    chosen = [
        turn
        for conv_id in (1, 2, 3, 4)
        for turn in make_dialogue_rows(conv_id, "q", "a")
    ]
    rejected = [
        *make_dialogue_rows(1, "q", "a"),
        *make_dialogue_rows(2, "q"),
        *make_dialogue_rows(4, "x", "a"),
    ]
    rejected += make_dialogue_rows(5, "q")
    pairs = format_preferences(
        make_turns_df(spark, *chosen), make_turns_df(spark, *rejected), PLAIN_TEMPLATE
    )
    assert rows(pairs, "conv_id", "prompt", "chosen", "rejected", "trainable") == [
        (1, "[me]q;[bot]a;", "", "", False),
        (2, "[me]q;", "[bot]a;", "", False),
        (3, "", "[me]q;[bot]a;", "", False),
        (4, "", "[me]q;[bot]a;", "[me]x;[bot]a;", True),
        (5, "", "", "[me]q;", False),
    ]


def test_handles_nulls_duplicates_ties_long_texts_and_column_name_collisions(spark):
    long_text = "x" * 300_000
    shared_turns = [
        (None, None, None, None),
        (None, 1, "me", "b"),
        (None, 1, "me", "a"),
    ]
    chosen = make_turns_df(
        spark, *shared_turns, shared_turns[1], (None, 2, "bot", long_text)
    ).withColumn("key", F.lit(1))
    rejected = make_turns_df(spark, *shared_turns, (None, 2, "bot", None)).withColumn(
        "chosen", F.lit(1)
    )
    [pair] = format_preferences(chosen, rejected, PLAIN_TEMPLATE).collect()

    assert (pair.conv_id, pair.prompt) == (None, "[unknown];[me]a;[me]b;")
    assert (
        get_masked_segments(pair, "chosen"),
        get_masked_segments(pair, "rejected"),
    ) == ([f"{long_text};"], [";"])


def test_long_conversation_parts_concatenate_to_unsplit_result(spark):
    texts = [str(i) for i in range(30)]
    chosen = make_turns_df(spark, *make_dialogue_rows(1, *texts))
    rejected = make_turns_df(
        spark, *make_dialogue_rows(1, *texts[:13], "other", *texts[14:])
    )
    [unsplit] = format_preferences(chosen, rejected, PLAIN_TEMPLATE).collect()
    parts = (
        format_preferences(chosen, rejected, PLAIN_TEMPLATE, turns_per_part=4)
        .orderBy("part")
        .collect()
    )

    assert len(parts) == 8
    for column in ("prompt", "chosen", "rejected"):
        assert "".join(part[column] for part in parts) == unsplit[column]


def test_empty_tables(spark):
    assert format_preferences(make_turns_df(spark), make_turns_df(spark)).count() == 0
