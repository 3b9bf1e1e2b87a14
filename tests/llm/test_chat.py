"""Formatted conversations: every turn comes back, whatever its texts contain."""

import itertools

from pyspark.sql import functions as F

from wayfarer.llm.chat import PART_TYPE, PartVisitor, format_conversations, read_back, read_turns, text_part, whole_text

TURNS = f"conv_id long, turn int, role string, parts array<{PART_TYPE}>, segments int, text int"


def text(value):
    return ("text", value, None, None, None, None, None)


def test_control_strings_in_texts_are_restored(spark):
    # Texts made up of pieces of the template's own marks.
    pieces = ["<", "|", "\\", "end|>", "turn|>", "é", "\n", "$1"]
    texts = ["".join(p) for n in range(5) for p in itertools.product(pieces, repeat=n)]
    rows = [(i // 100, i % 100, said[::-1], [text(said), text(said[:2])], 0, 0) for i, said in enumerate(texts)]
    examples = format_conversations(spark.createDataFrame(rows, TURNS))
    found = {r.conv_id: r.turns for r in examples.select("conv_id", read_turns(whole_text(F.col("segments"))).alias("turns")).collect()}
    for conv_id, own in itertools.groupby(rows, key=lambda r: r[0]):
        assert [(t.role, [(p.kind, p.text) for p in t.parts]) for t in found[conv_id]] == [(r[2], [p[:2] for p in r[3]]) for r in own]


def test_attachments_follow_their_placeholders(spark):
    picture = ("image", None, "a.png", 57, 28, None, None)
    rows = [(1, 2, "assistant", [text("seen"), picture, text("ok")], 0, 0),
            (1, 1, "user", [("audio", None, "b.wav", None, None, 2.01, None), text("<|image|>"), ("document", None, "c.pdf", None, None, None, 3), picture], 0, 0),
            (2, None, None, None, 0, 0), (None, 1, "user", [("video", "unknown kind", "d", None, None, None, None)], 0, 0)]
    examples = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, TURNS)).collect()}
    first = examples[1]
    assert "".join(s.text for s in first.segments) == (
        r"<|turn|>user<|says|><|audio|><|part|><\|image|><|part|><|document|><|part|><|image|><|end|>"
        "<|turn|>assistant<|says|>seen<|part|><|image|><|part|>ok<|end|>")
    assert [s.text for s in first.segments if s.loss] == ["seen<|part|><|image|><|part|>ok"]
    assert [tuple(a) for a in first.attachments] == [("audio", "b.wav", 51), ("document", "c.pdf", 3072), ("image", "a.png", 3), ("image", "a.png", 3)]
    assert first.expanded_tokens == 3129
    assert [s.text for s in examples[2].segments] == ["<|turn|><|says|>", "", "<|end|>"]
    assert [s.text for s in examples[None].segments] == ["<|turn|>user<|says|>", "unknown kind", "<|end|>"]


def test_a_visitor_of_ones_own_adds_a_kind(spark):
    class WithVideo(PartVisitor):
        kinds = (*PartVisitor.kinds, "video")

        def video(self, part):
            return F.lit("<|video|>"), F.ceil(part["seconds"]) * 100

    rows = [(1, 1, "user", [("video", None, "d", None, None, 1.5, None)], 0, 0)]
    found = format_conversations(spark.createDataFrame(rows, TURNS), WithVideo()).first()
    assert found.segments[1].text == "<|video|>" and tuple(found.attachments[0]) == ("video", "d", 200)


def test_long_empty_and_repeated_turns(spark):
    rows = [(1, 0, "user", "x<|" * 200_000), (1, 0, "user", None), (1, 0, "user", None), (2, 5, "assistant", "日🙂"), (2, 4, "assistant", "<"), (2, 6, "assistant", "\\|")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("parts", text_part(F.col("text")))
    found = {r.conv_id: r for r in read_back(format_conversations(turns)).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[2].n_turns, found[2].loss_chars) == (3, 0, 3, 5)
    assert found[2].loss_sha256 == spark.range(1).select(F.sha2(F.lit("<日🙂\\|"), 256)).first()[0]
    assert read_back(format_conversations(turns.where("false"))).collect() == []
