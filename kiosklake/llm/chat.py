r"""Chat formatting: conversations become training windows of limited length with a loss mask.

A turn is written ``<|im_start|>role\ntext<|im_end|>\n``.  Inside texts, a run of backslashes between ``<`` and ``|`` gets
one backslash more, so no text can hold a marker and :func:`read_windows` restores every text exactly.

Window choice: prefix sums of turn tokens cut each conversation at turn borders into spans that fit the budget.  Every
window opens with the conversation's leading system turn, repeats a limited number of earlier turns as context, and
carries loss on the assistant texts of its own span only, so that each target is learned once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def count_tokens(text: Column) -> Column:
    """Words, numbers and single marks: a count that needs no vocabulary.

    Letters of scripts written without spaces count one by one, and longer words once per 16 letters begun.
    """
    unspaced = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
    return F.regexp_count(text, F.lit(rf"[\p{{L}}\p{{N}}&&[^{unspaced}]]{{1,16}}|[{unspaced}]|[^\s\p{{L}}\p{{N}}]")).cast("long")


def format_windows(turns: DataFrame, budget: int = 2048, history_turns: int = 2, history_tokens: int = 256) -> DataFrame:
    """One row per window: conv_id, window (from 0), text, n_context and loss.

    ``n_context`` turns at the window's start are repeated context; ``loss`` lists the (start, length) code points of
    the texts to learn.  A turn longer than the budget gets a window of its own, uncut.  Turns are ordered by turn,
    then role and text; NULL roles and texts count as empty, repeated rows are separate turns, and all rows with a NULL
    conv_id form one conversation.  A conversation is one training unit and is gathered in one row.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "body")
    sized = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("body"))
        .withColumn("tokens", count_tokens(F.col("body")) + 4)
        .withColumn("total", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("place", F.row_number().over(order))
        .select(
            "conv_id",
            F.struct(
                "place",
                "total",
                "tokens",
                F.concat(F.lit(START), F.url_encode("role"), F.lit("\n")).alias("head"),
                escape(F.col("body")).alias("body"),
                (F.col("role") == "assistant").alias("target"),
                (F.col("role") == "system").alias("system"),
            ).alias("t"),
        )
    )
    talks = (
        sized.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("t")).alias("turns"))
        .withColumn("n_system", F.expr("int(turns[0].system)"))
        .withColumn("room", F.expr(f"greatest(1L, {budget} - if(n_system = 1, turns[0].tokens, 0L) - {history_tokens})"))
        .withColumn(
            "starts",
            F.expr(
                "aggregate(turns, named_struct('starts', array(1), 'before', 0L), (a, t) -> if(t.total - a.before > room and t.place > a.starts[size(a.starts) - 1],"
                " named_struct('starts', a.starts || array(t.place), 'before', t.total - t.tokens), a), a -> a.starts)"
            ),
        )
    )
    windows = (
        talks.select("conv_id", "turns", "n_system", "starts", F.posexplode("starts").alias("window", "first"))
        .withColumn("last", F.expr("coalesce(get(starts, window + 1) - 1, size(turns))"))
        .withColumn(
            "history",
            F.expr(
                f"size(filter(sequence(0, least({history_turns}, greatest(0, first - 1 - n_system))), k -> k > 0 and "
                f"turns[first - 2].total - if(first - 2 - k < 0, 0L, turns[greatest(0, first - 2 - k)].total) <= {history_tokens}))"
            ),
        )
        .withColumn("n_context", F.expr("history + if(window > 0, n_system, 0)"))
        .withColumn(
            "shown",
            F.expr(
                "if(window > 0, slice(turns, 1, n_system), slice(turns, 1, 0)) || slice(turns, first - history, last - first + 1 + history)"
            ),
        )
        .select("conv_id", "window", "first", "n_context", "shown")
    )
    ends = f"length(t.head) + length(t.body) + {len(END)}"
    return windows.select(
        "conv_id",
        "window",
        F.expr(f"array_join(transform(shown, t -> concat(t.head, t.body, '<|im_end|>\\n')), '')").alias("text"),
        "n_context",
        F.expr(
            "aggregate(shown, named_struct('at', 0, 'loss', cast(array() as array<struct<start:int,length:int>>)), (a, t) -> named_struct("
            f"'at', a.at + {ends}, 'loss', if(t.target and t.place >= first, a.loss || array(named_struct('start', a.at + length(t.head), 'length', length(t.body))), a.loss)), a -> a.loss)"
        ).alias("loss"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: per window its own turns (role, text) and the texts under the loss mask, unescaped."""
    parts = windows.select("conv_id", "window", "text", "n_context", "loss", F.split("text", r"<\|im_end\|>\n").alias("parts"))
    own = F.slice("parts", F.col("n_context") + 1, F.size("parts") - 1 - F.col("n_context"))

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        return F.struct(
            F.url_decode(F.substring(head, len(START) + 1, F.length(head))).alias("role"),
            unescape(F.substring(part, F.length(head) + 2, F.length(part))).alias("text"),
        )

    return parts.select(
        "conv_id",
        "window",
        "text",
        F.transform(own, turn).alias("turns"),
        F.transform("loss", lambda span: unescape(F.substring(F.col("text"), span["start"] + 1, span["length"]))).alias("targets"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and digest, per conversation, what can be read back from the windows.

    ``turns_sha256`` covers role, newline, text, newline of every turn in order; ``loss_sha256`` all texts under the
    loss mask; ``formatted_chars`` all windows, repeated context included.
    """
    read = read_windows(format_windows(turns)).select(
        "conv_id",
        F.struct(
            "window",
            F.size("turns").alias("n_turns"),
            F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("said"),
            F.array_join("targets", "").alias("learned"),
            F.length("text").alias("chars"),
        ).alias("w"),
    )
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("w")).alias("w")).withColumn("learned", F.array_join("w.learned", ""))
    return whole.select(
        "conv_id",
        F.expr("aggregate(w.n_turns, 0L, (a, x) -> a + x)").alias("n_turns"),
        F.sha2(F.array_join("w.said", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.expr("aggregate(w.chars, 0L, (a, x) -> a + x)").alias("formatted_chars"),
    )
