"""Conversations as training texts of limited length.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns.
Each span becomes one text: the system turn again, a few turns of history
again, then the span's own turns.  Only what assistants say in a span's own
turns is trained on, so every such text is a target exactly once.

Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A turn is <s>role, a line feed, its text and </s>.  Inside a text, these
# control strings of common chat templates get a backslash after their first
# character, or one more where they have some.
START, END = "<s>", "</s>"
_CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
_ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"

# What a text may hold, and how much of it repeated history.
BUDGET_TOKENS = 1024
HISTORY_TOKENS = 256


def escape(text: Column | str) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1$2\\$3")


def unescape(text: Column | str) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def count_tokens(text: Column | str) -> Column:
    """About as many tokens as a tokenizer makes: words and marks."""
    return F.regexp_count(text, F.lit(r"\w+|[^\w\s]"))


def format_conversations(
    turns: DataFrame,
    budget: int = BUDGET_TOKENS,
    history: int = HISTORY_TOKENS,
    tokens=count_tokens,
    target_role: str = "assistant",
) -> DataFrame:
    """One row per text: ``conv_id``, ``part`` (ascending within the
    conversation), ``text``, ``repeated`` (characters at its start that stood
    in earlier texts), and ``loss``, an array of the character spans ``start``
    and ``length`` to train on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are ordered by ``turn``, those without a number last,
    equal ones by role and text; repeated rows are turns of their own.  A null
    role or text counts as empty.  Rows without a ``conv_id`` are one
    conversation.  Turns are never cut, so a single turn longer than the
    budget makes a longer text.  A first turn by ``system`` opens every text
    of its conversation.
    """
    role, said = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), said.alias("said"))
    head = F.concat(F.lit(START), F.url_encode("role"), F.lit("\n"))
    rows = rows.withColumns({"head": head, "body": escape("said"), "tokens": tokens("said") + F.lit(4)})
    rows = rows.withColumn("piece", F.concat("head", "body", F.lit(END)))

    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "said")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)  # equal turns follow each other
    opening = F.first(F.when(F.col("role") == "system", F.struct("piece", "tokens"))).over(order)
    rows = rows.select(
        "conv_id",
        "piece",
        F.when(F.col("role") == target_role, F.length("head")).alias("skip"),
        F.length("body").alias("length"),
        opening.alias("opening"),
        (F.sum("tokens").over(so_far) - F.col("tokens")).alias("begin"),
        F.sum("tokens").over(so_far).alias("end"),
        (F.sum(F.length("piece")).over(so_far) - F.length("piece")).alias("at"),
    )
    # Turns that begin in the same stretch of tokens make a span; the last of
    # them is a span of its own if it doesn't fit.
    room = F.greatest(F.lit(1), budget - history - F.coalesce("opening.tokens", F.lit(0)))
    rows = rows.withColumn("room", room).withColumn("stretch", F.floor(F.col("begin") / F.col("room")))
    stretch_begin = F.min("begin").over(Window.partitionBy("conv_id", "stretch"))
    beyond = (F.col("end") - stretch_begin > F.col("room")) & (F.col("begin") > stretch_begin)
    rows = rows.withColumn("part", 2 * F.col("stretch") + beyond.cast("long"))

    spans = rows.groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list(F.struct("begin", "at", "piece", "skip", "length"))).alias("own"),
        F.first("opening").alias("opening"),
    )
    before = Window.partitionBy("conv_id").orderBy("part")
    none = F.slice("own", 1, 0)
    earlier = F.concat(*[F.coalesce(F.lag("own", n).over(before), none) for n in (2, 1)])
    spans = spans.withColumn("earlier", earlier).withColumn("first", F.col("own")[0])
    recent = F.filter("earlier", lambda t: (F.col("first.begin") - t["begin"] <= history) & ((t["begin"] > 0) | F.col("opening").isNull()))
    opening = F.when(F.col("first.begin") > 0, F.col("opening.piece"))
    joined = lambda turns: F.array_join(F.transform(turns, lambda t: t["piece"]), "")
    spans = spans.withColumn("again", F.concat(F.coalesce(opening, F.lit("")), joined(recent)))
    spans = spans.withColumn("repeated", F.length("again"))
    place = lambda t: F.struct(
        (F.col("repeated") + t["at"] - F.col("first.at") + t["skip"]).cast("int").alias("start"), t["length"].alias("length")
    )
    loss = F.transform(F.filter("own", lambda t: t["skip"].isNotNull()), place)
    return spans.select("conv_id", "part", F.concat("again", joined("own")).alias("text"), "repeated", loss.alias("loss"))


def read_turns(text: Column, repeated: Column) -> Column:
    """The array of ``role`` and ``text`` of the turns that a text holds for
    the first time."""
    own = F.split(F.substr(text, repeated + 1), END)
    turn = lambda t: F.struct(
        F.url_decode(F.substr(F.substring_index(t, "\n", 1), F.lit(len(START) + 1))).alias("role"),
        unescape(F.substr(t, F.instr(t, "\n") + 1)).alias("text"),
    )
    return F.transform(F.slice(own, 1, F.size(own) - 1), turn)


def read_targets(text: Column, loss: Column) -> Column:
    """The array of the texts under the loss mask."""
    return F.transform(loss, lambda s: unescape(F.substr(text, s["start"] + 1, s["length"])))


def conversation_digests(turns: DataFrame, **options) -> DataFrame:
    """Format conversations and read them back: per conversation the number of
    turns, a SHA-256 of them, the characters under the loss mask with their
    SHA-256, and the characters of all texts."""
    texts = format_conversations(turns, **options)
    read = texts.select(
        "conv_id", "part", read_turns(F.col("text"), F.col("repeated")).alias("turns"),
        F.array_join(read_targets(F.col("text"), F.col("loss")), "").alias("targets"), F.length("text").alias("chars"),
    )
    spelled = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = read.select("conv_id", "chars", F.size("turns").alias("n"), F.struct("part", spelled.alias("turns"), "targets").alias("part"))
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts")
    )
    joined = lambda field: F.array_join(F.transform("parts", lambda p: p[field]), "")
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(joined("turns"), 256).alias("turns_sha256"),
        F.length(joined("targets")).cast("long").alias("loss_chars"),
        F.sha2(joined("targets"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
