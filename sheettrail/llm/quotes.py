"""Turning messages that quote each other into reply-ordered chats without the quotes, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sha2,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from sheettrail.functions.columns import named_struct
from sheettrail.llm.steps import Materializer, settle, workspace
from sheettrail.operators.ordering import add_global_row_number
from sheettrail.operators.skew import lookup

QUOTE_PREFIX_PATTERN = r"^[ \t>]*>[ \t]?"
# The end of a line that introduces a quotation, in English, German, French and Spanish.
ATTRIBUTION_PATTERN = r"(?iu)(wrote|writes|schrieb|a écrit|escribió)\s?:\s*$"
SENTENCE_END_PATTERN = r"(?<=[.!?])\s+|(?<=[。！？])"
# What a link rests on, the strongest first.
EVIDENCE = ("quote", "nested quote", "order")


def thread_messages(messages: DataFrame) -> DataFrame:
    """Link ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) to those they answer, and strip their quotes.

    A message answers the earlier one of its conversation that first wrote most of its outermost
    traceable quotation, whatever became of case, punctuation and line breaks; ties go to the later
    one. Failing that, the nested quotes of its own replies decide, and failing those it answers the
    message before it. Added are ``parent_turn``, that ``evidence``, the ``depth`` in the tree, and the
    ``position`` from 0 in reply order, where all replies to a message come before its next sibling.

    Equal rows count once. Rows that share a turn are ordered by role and a hash of the text, and a
    null turn comes last. Null is a conversation and a role like any other, and a null text is empty.
    Other columns are ignored, and no rows give no rows. Texts, conversations and chains of replies may
    have any length: no task gathers a conversation, nor the replies to one message.
    """
    rows = messages.select(
        "conv_id", "turn", "role", coalesce("text", lit("")).alias("text")
    ).distinct()
    with workspace(messages, "threads") as keep:
        rows = add_global_row_number(
            rows,
            ["conv_id", asc_nulls_last("turn"), "role", sha2("text", 256)],
            "message",
            keep,
        )
        parsed = keep(_with_lines(rows).drop("text"))
        tree = keep(_build_reply_tree(parsed, keep(_find_quote_origins(parsed))))
        own_lines = F.filter("lines", lambda line: line["level"] == 0)["body"]
        text = btrim(
            regexp_replace(array_join(own_lines, "\n"), r"\n{3,}", "\n\n"), lit("\n")
        )
        turns = parsed.select(
            col("message").alias("parent"), col("turn").alias("parent_turn")
        )
        placed = lookup(tree, turns, ["parent"]).join(
            _compute_reply_order(tree, keep), "message"
        )
        threaded = parsed.select(
            "message", "conv_id", "turn", "role", text.alias("text")
        ).join(placed, "message")
        links = ("parent_turn", "evidence", "depth", "position")
        return settle(threaded.select("conv_id", "turn", "role", "text", *links))


def render_chats(threaded: DataFrame, *, part_messages: int = 64) -> DataFrame:
    """Per ``conv_id`` and ``part``, the threaded ``messages`` in reply order and their ``chat`` text.

    A conversation goes on in a further part after every ``part_messages``, so no row grows without
    bound and no message is lost. A null role is shown as ``unknown``.
    """

    def shown(message: Column) -> Column:
        return format_string(
            "<|%s|>\n%s<|end|>",
            coalesce(message["role"], lit("unknown")),
            message["text"],
        )

    message = struct(
        "position", "turn", "parent_turn", "evidence", "depth", "role", "text"
    )
    return (
        threaded.groupBy(
            "conv_id", floor(col("position") / part_messages).alias("part")
        )
        .agg(
            count("*").alias("n_messages"),
            sort_array(collect_list(message)).alias("messages"),
        )
        .withColumn("chat", array_join(transform("messages", shown), "\n"))
    )


def _with_lines(rows: DataFrame) -> DataFrame:
    """Add ``lines``, each a quote ``level`` and a ``body``, without the lines that only introduce a quotation."""

    def parsed(line: Column) -> Column:
        level = regexp_count(regexp_extract(line, QUOTE_PREFIX_PATTERN, 0), lit(">"))
        return named_struct(
            level=level, body=regexp_replace(line, QUOTE_PREFIX_PATTERN, "")
        )

    def is_content(line: Column, index: Column) -> Column:
        following = get(
            "lines", index + when(get("lines", index + 1)["body"] == "", 2).otherwise(1)
        )
        return ~coalesce(
            (following["level"] > line["level"])
            & line["body"].rlike(ATTRIBUTION_PATTERN),
            lit(False),
        )

    lines = rows.withColumn("lines", transform(split("text", r"\r\n|\r|\n"), parsed))
    return lines.withColumn("lines", F.filter("lines", is_content))


def _fingerprint_passages(parsed: DataFrame) -> DataFrame:
    """The ``fingerprint``, ``weight`` and quote ``level`` of every normalised line and sentence.

    Sentences survive a quotation being wrapped anew, and lines its being cut short.
    """

    def flowed(line: Column, index: Column) -> Column:
        goes_on = (get("lines", index - 1)["level"] == line["level"]) & (
            line["body"] != ""
        )
        return concat(
            when(goes_on, " ").otherwise(format_string("\n%d\r", line["level"])),
            line["body"],
        )

    paragraph = explode(split(array_join(transform("lines", flowed), ""), "\n")).alias(
        "paragraph"
    )
    level, body = (substring_index("paragraph", "\r", side) for side in (1, -1))
    sentences = (
        parsed.select("conv_id", "message", paragraph)
        .filter("paragraph != ''")
        .select(
            "conv_id",
            "message",
            level.try_cast("int"),
            explode(split(body, SENTENCE_END_PATTERN)),
        )
    )
    plain = regexp_replace(lower("body"), r"[^\p{L}\p{N}]+", "")
    return (
        parsed.select("conv_id", "message", inline("lines"))
        .union(sentences)
        .withColumn("body", plain)
        .selectExpr(
            "conv_id",
            "message",
            "level",
            "xxhash64(body) AS fingerprint",
            "length(body) AS weight",
        )
    )


def _find_quote_origins(parsed: DataFrame) -> DataFrame:
    """For each ``message`` and quote ``level``, the ``origin`` that wrote most of it."""
    keys = ["conv_id", "fingerprint"]
    passages = _fingerprint_passages(parsed)
    originals = (
        passages.filter("level = 0")
        .groupBy(*keys)
        .agg(F.min("message").alias("origin"))
    )
    return (
        lookup(
            passages.filter("level > 0 AND weight > 0"),
            originals,
            keys,
            "inner",
            nulls_match=True,
        )
        .filter("origin < message")
        .groupBy("message", "level", "origin")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("message", "level")
        .agg(F.max(struct("weight", "origin"))["origin"].alias("origin"))
    )


def _build_reply_tree(parsed: DataFrame, origins: DataFrame) -> DataFrame:
    """Each ``message`` with its ``parent``, always an earlier one, and the ``evidence``; nulls for the first."""
    inwards = Window.partitionBy("message").orderBy("level")
    outer = lag("origin").over(inwards)
    # The author of each quote level answered the author of the next deeper one.
    replier = coalesce(outer, "message")
    claims = origins.select(
        replier.alias("message"), "origin", outer.isNotNull().alias("is_nested")
    )
    best = F.min(struct("is_nested", -col("origin"), "origin")).alias("claim")
    linked = claims.filter("origin < message").groupBy("message").agg(best)
    openings = parsed.groupBy("conv_id").agg(
        F.min("message").alias("message"), lit(True).alias("opens")
    )
    kind = coalesce(col("claim.is_nested").cast("int"), lit(EVIDENCE.index("order")))
    answers = {
        "parent": coalesce("claim.origin", col("message") - 1),
        "evidence": lit(list(EVIDENCE))[kind],
    }
    return (
        parsed.select("message")
        .join(linked, "message", "left")
        .join(openings, "message", "left")
        .select(
            "message",
            *(
                when(isnull("opens"), value).alias(name)
                for name, value in answers.items()
            ),
        )
    )


def _compute_reply_order(tree: DataFrame, keep: Materializer) -> DataFrame:
    """The depth-first ``position`` and the ``depth`` of every message, by ranking a walk around its tree.

    Each step of the walk knows the one ``before`` it. Following these pointers two at a time counts
    the entries and exits up to every step in a number of passes that is logarithmic in the longest walk.
    """
    is_exit = col("step") % 2
    steps = _build_euler_tour(tree, keep).withColumns(
        {"entries": 1 - is_exit, "exits": is_exit}
    )
    while True:
        progress = Observation()
        steps = keep(steps.observe(progress, count("before").alias("open")))
        if not progress.get["open"]:
            break
        earlier = steps.toDF("before", "further", "more_entries", "more_exits")
        sums = ("entries + more_entries", "exits + more_exits")
        jumped = steps.join(earlier, "before").selectExpr("step", "further", *sums)
        steps = steps.filter(isnull("before")).union(jumped)
    return steps.filter(is_exit == 0).selectExpr(
        "step div 2 AS message",
        "entries - exits - 1 AS depth",
        "entries - 1 AS position",
    )


def _build_euler_tour(tree: DataFrame, keep: Materializer) -> DataFrame:
    """Every ``step`` with the one ``before`` it; step ``2 m`` enters message ``m`` and ``2 m + 1`` leaves it."""
    replies = tree.filter(isnotnull("parent")).select("parent", "message")
    replies = add_global_row_number(replies, replies.columns, "place", keep)
    elders = replies.selectExpr("parent", "place + 1 AS place", "message AS elder")
    youngest = (
        replies.groupBy("parent")
        .agg(F.max("message").alias("youngest"))
        .toDF("message", "youngest")
    )
    openings = tree.filter(isnull("parent")).selectExpr(
        "2 * message AS step", "parent AS before"
    )
    entries = replies.join(elders, ["parent", "place"], "left")
    exits = tree.join(youngest, "message", "left")
    return openings.union(
        entries.selectExpr("2 * message", "coalesce(2 * elder + 1, 2 * parent)")
    ).union(
        exits.selectExpr("2 * message + 1", "coalesce(2 * youngest + 1, 2 * message)")
    )
