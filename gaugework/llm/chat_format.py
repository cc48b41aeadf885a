"""Conversations written as training text, with typed content parts and a loss mask.

A turn's content is a list of typed parts: text, image, audio or document.  Parts are
visited in order; text is escaped, any other part becomes a numbered placeholder with its type, its
reference goes to the attachment list, and its expanded token count is recorded.  Turns
are framed by control strings::

    <|turn|>user
    What is this? <|image:0|><|end|>

A control string inside a text, a role or a type would break the frame, so all are escaped with a
backslash code that can be undone exactly.  The loss mask lists the spans, in code
points, that hold assistant text.

Everything runs as DataFrame expressions.  The turns of one conversation are gathered
into one row, because a formatted conversation is one text.

Edge cases: a null text or content is empty, and a null role is the empty role.  Turns
that share a number are ordered by role and content, and turns without one come first;
repeated rows are repeated turns.
A null conversation id is an id of its own.  An empty table gives an empty result.
Further columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
PART_TYPE = "struct<type:string,text:string,ref:string,units:double>"

# Tokens that one unit of an attachment takes in the model's input: an image, a second
# of audio, a page of a document.
TOKENS_PER_UNIT = {"image": 576, "audio": 25, "document": 800}


def escape(text: Column) -> Column:
    """``text`` with ``\\`` written as ``\\\\`` and ``<`` as ``\\l``, so no control string can appear in it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<"), F.lit("\\l"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def _escape_type(kind: Column) -> Column:
    return F.replace(escape(kind), F.lit("|"), F.lit("\\p"))


def unescape(text: Column) -> Column:
    """The inverse of ``escape``: pairs of backslashes are set aside before the codes are read."""
    def plain(piece: Column) -> Column:
        for code, char in (("\\l", "<"), ("\\n", "\n"), ("\\p", "|")):
            piece = F.replace(piece, F.lit(code), F.lit(char))
        return piece

    return F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\")


def text_part(text: Column) -> Column:
    """A content list of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("double").alias("units"))).cast(f"array<{PART_TYPE}>")


def _expanded_tokens(part: Column) -> Column:
    per_unit = F.lit(0)
    for kind, tokens in TOKENS_PER_UNIT.items():
        per_unit = F.when(part["type"] == kind, F.lit(tokens)).otherwise(per_unit)
    return F.ceil(per_unit * F.coalesce(part["units"], F.lit(1.0))).cast("long")


def _is_text(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text")) == "text"


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted``, ``loss_spans``, ``attachments``, ``attachment_tokens``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``content``, a list of parts.  A span is
    a 1-based start and a length.  Placeholders are numbered through the conversation.
    """
    gathered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce(F.filter("content", lambda p: p.isNotNull()), F.array().cast(f"array<{PART_TYPE}>")).alias("content"),
    ))).alias("_turns"))
    files = F.flatten(F.transform("_turns", lambda t: F.filter(t["content"], lambda p: ~_is_text(p))))
    counted = gathered.select("conv_id", "_turns", files.alias("_files"), F.aggregate(
        "_turns",
        F.struct(F.lit(0).alias("seen"), F.array().cast("array<int>").alias("before")),
        lambda acc, t: F.struct(
            (acc["seen"] + F.size(F.filter(t["content"], lambda p: ~_is_text(p)))).alias("seen"),
            F.concat(acc["before"], F.array(acc["seen"])).alias("before")),
        lambda acc: acc["before"]).alias("_before"))

    def visit(content: Column, before: Column) -> Column:
        number = lambda i: before + F.size(F.filter(F.slice(content, 1, i), lambda p: ~_is_text(p)))
        return F.array_join(F.transform(content, lambda p, i: F.when(_is_text(p), escape(F.coalesce(p["text"], F.lit(""))))
                                        .otherwise(F.concat(F.lit("<|"), _escape_type(p["type"]), F.lit(":"),
                                                            number(i).cast("string"), F.lit("|>")))), "")

    framed = counted.select("conv_id", "_files", F.transform("_turns", lambda t, i: F.struct(
        F.concat(F.lit(TURN), _escape_role(t["role"]), F.lit("\n")).alias("head"),
        visit(t["content"], F.get("_before", i)).alias("body"),
        (t["role"] == "assistant").alias("loss"))).alias("_turns"))
    spans = F.aggregate(
        "_turns",
        F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda acc, t: F.struct(
            (acc["at"] + F.char_length(t["head"]) + F.char_length(t["body"]) + len(END) + 1).alias("at"),
            F.when(t["loss"], F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.char_length(t["head"])).alias("start"), F.char_length(t["body"]).alias("length")))))
            .otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return framed.select(
        "conv_id",
        F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["body"], F.lit(END + "\n"))), "").alias("formatted"),
        spans.alias("loss_spans"),
        F.transform("_files", lambda p, i: F.struct(i.alias("number"), p["type"].alias("type"), p["ref"].alias("ref"),
                                                    _expanded_tokens(p).alias("tokens"))).alias("attachments"),
        F.aggregate("_files", F.lit(0).cast("long"), lambda n, p: n + _expanded_tokens(p)).alias("attachment_tokens"))


def _frames(formatted: Column) -> Column:
    """The turns of a formatted conversation as (role, body), both as written."""
    frames = F.filter(F.split(formatted, r"<\|turn\|>"), lambda x: x != "")
    return F.transform(frames, lambda x: F.struct(
        F.substring_index(x, "\n", 1).alias("role"),
        F.substring(x, F.instr(x, "\n") + 1, F.char_length(x) - F.instr(x, "\n") - (len(END) + 1)).alias("body")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as a list of (role, text) with escapes undone.

    Placeholders of attachments stay in the text as written; ``read_parts`` tells them from text.
    """
    return F.transform(_frames(formatted), lambda t: F.struct(unescape(t["role"]).alias("role"), unescape(t["body"]).alias("text")))


def read_parts(formatted: Column) -> Column:
    """The turns of a formatted conversation, as a list of (role, content).

    Content is a list of parts: ``type``, ``text`` (null for an attachment) and ``number``, the
    attachment's place in the attachment list (null for text).  Texts that follow each other come
    back as one, and empty ones are left out.
    """
    def part(kind: Column, text: Column, number: Column) -> Column:
        return F.struct(kind.alias("type"), text.alias("text"), number.cast("int").alias("number"))

    def said(text: Column) -> Column:
        return part(F.lit("text"), unescape(text), F.lit(None))

    def placed(piece: Column) -> Column:
        """``|type:number|>`` and the text after it."""
        mark = F.substring_index(piece, "|>", 1)
        number = F.substring_index(mark, ":", -1)
        kind = F.substring(mark, F.lit(2), F.char_length(mark) - F.char_length(number) - 2)
        return F.array(part(unescape(kind), F.lit(None).cast("string"), number),
                       said(F.substring(piece, F.char_length(mark) + 3, F.char_length(piece))))

    # Escaped text holds no "<", so each one begins a placeholder.
    def content(body: Column) -> Column:
        pieces = F.transform(F.split(body, "<"), lambda x, i: F.when(i == 0, F.array(said(x))).otherwise(placed(x)))
        return F.filter(F.flatten(pieces), lambda p: p["number"].isNotNull() | (p["text"] != ""))

    return F.transform(_frames(formatted), lambda t: F.struct(unescape(t["role"]).alias("role"), content(t["body"]).alias("content")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order and with escapes undone."""
    return F.array_join(F.transform(
        loss_spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations of plain text and describes what reading them back gives.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  The digests let a training run
    check that the formatted copy still holds the stored conversations.
    """
    made = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("content")))
    back = made.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("_turns"),
                       read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("_loss"))
    told = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
