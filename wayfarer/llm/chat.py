"""Chat turns as training text, with attachments as placeholders and a loss mask.

A turn's content is a list of typed parts: text, image, audio or document. A visitor writes each part as
text. Attachments become placeholders such as ``<|image|>``; what they refer to and how many tokens they
take once expanded is listed beside the text, in the same order.

Every control string starts with ``<|``. Inside roles and texts a backslash goes between these two signs,
and behind a backslash that stands there already another one, so texts can't forge a turn and are restored
exactly. Everything is built of column functions; no Python runs on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, PART, END = "<|turn|>", "<|says|>", "<|part|>", "<|end|>"
PART_TYPE = "struct<kind:string,text:string,source:string,width:int,height:int,seconds:double,pages:int>"
ATTACHMENT_TYPE = "struct<kind:string,source:string,tokens:bigint>"


def escape(text: Column) -> Column:
    """``text`` without control strings; null gives an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


class PartVisitor:
    """Writes content parts as text: one method for each kind, which takes the part and returns its text and its tokens.

    A text has no tokens of its own here (null), as they depend on the tokenizer. Missing sizes count as one
    patch, second or page. Derive from this class to count as another model does or to add kinds.
    """

    kinds = ("text", "image", "audio", "document")
    patch, tokens_a_second, tokens_a_page = 28, 25, 1024

    def text(self, part: Column) -> tuple[Column, Column]:
        return escape(part["text"]), F.lit(None)

    def image(self, part: Column) -> tuple[Column, Column]:
        across, down = (F.ceil(F.greatest(F.coalesce(part[side], F.lit(1)), F.lit(1)) / self.patch) for side in ("width", "height"))
        return F.lit("<|image|>"), across * down

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.ceil(F.greatest(F.coalesce(part["seconds"], F.lit(1.0)), F.lit(0.0)) * self.tokens_a_second)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), F.greatest(F.coalesce(part["pages"], F.lit(1)), F.lit(1)) * self.tokens_a_page

    def visit(self, part: Column) -> Column:
        """The part as ``(written, attachment)``. A part of an unknown kind or none counts as text."""
        written, attached = self.text(part)[0], F.lit(None).cast(ATTACHMENT_TYPE)
        for kind in self.kinds:
            own, tokens = getattr(self, kind)(part)
            if kind != "text":
                attachment = F.struct(part["kind"].alias("kind"), part["source"].alias("source"), tokens.cast("long").alias("tokens"))
                written = F.when(part["kind"] == kind, own).otherwise(written)
                attached = F.when(part["kind"] == kind, attachment).otherwise(attached)
        return F.struct(written.alias("written"), attached.alias("attachment"))


def text_part(text: Column) -> Column:
    """Content that is a single text."""
    names = ["source", "width", "height", "seconds", "pages"]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *[F.lit(None).alias(n) for n in names]).cast(PART_TYPE))


def format_conversations(turns: DataFrame, visitor: PartVisitor | None = None, learned_role: str = "assistant") -> DataFrame:
    """One training example for each conversation.

    ``turns`` has ``conv_id, turn, role, parts`` (an array of ``PART_TYPE``); other columns are ignored. Turns are
    ordered by ``turn``, equal ones by role and text; repeated rows are turns of their own. A null role or text is
    written as an empty one; a null conversation is one, too.

    Returns ``conv_id, segments, attachments, expanded_tokens``. The segments (``text, loss``) joined are the
    whole text; ``loss`` marks those to learn from, which are the contents of ``learned_role``. Tokenize them one by one, and no
    token crosses the mask's edge. ``attachments`` (``kind, source, tokens``) follow the order of their placeholders.

    Each turn is written before the shuffle. A conversation becomes one row, so it must fit into one.
    """
    visitor = visitor or PartVisitor()
    parts = F.transform(F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>")), visitor.visit)
    written = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts")).select(
        "conv_id", F.struct(
            "turn", "role", F.array_join("parts.written", PART).alias("body"),
            F.filter("parts.attachment", lambda a: a.isNotNull()).alias("attachments")).alias("turn"))
    whole = written.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    def segment(text: Column, loss: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS))), segment(t["body"], t["role"] == learned_role), segment(F.lit(END)))))
    attachments = F.flatten("turns.attachments")
    return whole.select(
        "conv_id", segments.alias("segments"), attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("expanded_tokens"))


def whole_text(segments: Column) -> Column:
    """The text of an example, from its segments."""
    return F.array_join(segments["text"], "")


def read_turns(text: Column) -> Column:
    """The turns in a formatted text: an array of ``role, parts``, each part with its ``kind`` and ``text`` (null for an attachment)."""

    def part(written: Column) -> Column:
        kind = F.regexp_extract(written, r"^<\|(\w+)\|>$", 1)
        return F.struct(F.when(kind == "", "text").otherwise(kind).alias("kind"), F.when(kind == "", unescape(written)).alias("text"))

    def turn(written: Column) -> Column:
        role, body = (F.split_part(written, F.lit(SAYS), F.lit(n)) for n in (1, 2))
        return F.struct(unescape(F.substr(role, F.lit(len(TURN) + 1))).alias("role"), F.transform(F.split(body, r"<\|part\|>"), part).alias("parts"))

    turns = F.split(text, r"<\|end\|>")
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), turn)


def read_back(examples: DataFrame) -> DataFrame:
    """Checksums of what a formatted text still holds, to compare with its source.

    Takes the result of ``format_conversations`` and returns ``conv_id, n_turns, turns_sha256`` (of role, line break,
    text and line break of each turn), ``loss_chars, loss_sha256`` (of all text to learn from) and ``formatted_chars``.
    """
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    found = examples.select("conv_id", whole_text(F.col("segments")).alias("text"), F.array_join(learned, "").alias("learned"))
    found = found.select("*", read_turns(F.col("text")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), F.array_join(t["parts"]["text"], ""), F.lit("\n")))
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
