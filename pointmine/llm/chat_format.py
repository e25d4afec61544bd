"""Chat conversations as training texts of bounded size.

Running sums of the turns' tokens place every turn in one window.  A window
opens with the system turn and the last turns of the window before it; the
loss mask covers only what the assistant says for the first time.

Everything is built from DataFrame functions.  A long conversation is worked on
in chapters of its turns, which need not meet in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers of a chapter.
CHAPTER = 1000
#: Tokens that the marks around a turn count for.
MARKS = 8
#: A turn is written as HEAD role MIDDLE text TAIL.
HEAD, MIDDLE, TAIL = "### ", ": ", "</turn>\n"
#: Places where texts and roles get a backslash: before each backslash, and inside of all that looks like a mark.
BREAKS = r"(?=\\)|(?<=#)(?=#)|(?<=<)(?=/turn>)|(?<=:)(?= )"
#: A word or a punctuation mark.
TOKEN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s]"


def escape(text: Column) -> Column:
    """The text with a backslash in everything that could be taken for a mark; `unescape` takes them out again."""
    return F.regexp_replace(text, BREAKS, r"\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, budget: int = 1024, history: int = 256, tokens: Column | None = None) -> DataFrame:
    """Training windows of all conversations (conv_id, turn, role, text).

    One row per window: conv_id; chapter and span, which put the windows of a
    conversation in order; text; repeated, the number of turns at its start that
    stand in an earlier window too; and loss, the ranges (start, end) of
    characters to learn from: the texts of assistant turns, each in one window.

    `tokens` gives the size of a turn (words and punctuation marks by default).
    System turn, history and new turns stay within the budget together, except
    that a turn is never cut: one that is too large has a window without other new
    turns.  `history` bounds the tokens of the turns that are repeated.

    Turns are ordered by turn (null first), role and text; repeated rows are turns
    of their own.  A null role or text is empty.  Rows without conv_id form one
    conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    size = F.coalesce(F.regexp_count(text, F.lit(TOKEN)) if tokens is None else tokens, F.lit(0)).cast("bigint") + MARKS
    number = F.coalesce("turn", F.lit(-1)).cast("bigint")
    own = turns.select("conv_id", number.alias("turn"), role.alias("role"), text.alias("text"), size.alias("tokens"), F.floor(number / CHAPTER).alias("chapter"))

    # A chapter also sees the turns right before it, and the system turn if that is in an earlier one.
    late = F.pmod("turn", F.lit(CHAPTER)) >= CHAPTER - history // MARKS
    seen = F.when(late, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    rows = own.select("*", F.explode(seen).alias("later")).withColumn("chapter", F.col("chapter") + F.col("later"))
    rows = rows.select("conv_id", "chapter", (2 - F.col("later")).alias("kind"), "turn", "role", "text", "tokens")
    rows = rows.unionByName(_earlier_system_turns(own))

    chapter = Window.partitionBy("conv_id", "chapter")
    order = chapter.orderBy("kind", "turn", "role", "text")
    is_system, is_own = F.col("role") == "system", F.col("kind") == 2
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "*",
        (F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")).alias("start"),
        F.first(F.when(is_system, F.col("text")), ignorenulls=True).over(before).alias("system"),
        F.coalesce(F.max(F.when(is_system, F.col("tokens"))).over(chapter), F.lit(0)).alias("system_tokens"),
        F.coalesce(F.sum(F.when(~is_own, F.col("tokens"))).over(chapter), F.lit(0)).alias("seen_tokens"),
    )
    # Turns up to half the room that start in the same half share a window; a larger turn has its own.
    half = F.greatest(F.lit(1), F.floor((budget - history - F.col("system_tokens")) / 2))
    span = 2 * F.floor((F.col("start") - F.col("seen_tokens")) / half) + (F.col("tokens") > half).cast("bigint")
    rows = rows.withColumn("span", F.when(is_own, span))
    rows = rows.withColumn("opens", is_own & ~F.col("span").eqNullSafe(F.lag("span").over(order)))
    after = chapter.orderBy(F.desc("start")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("next", F.min(F.when(F.col("opens"), F.struct("start", "span"))).over(after))

    def copy(span: str, start: Column, repeated: bool, role: Column, text: Column) -> Column:
        head = F.concat(F.lit(HEAD), escape(role), F.lit(MIDDLE))
        learn = (role == "assistant") & F.lit(not repeated)
        turn = F.struct(start.alias("start"), F.lit(repeated).alias("repeated"), head.alias("head"), escape(text).alias("body"), learn.alias("learn"))
        return F.struct(F.col(span).alias("span"), turn.alias("turn"))

    retained = is_system & F.col("system").isNull()
    near = F.col("next.start") - F.col("start") <= history
    copies = F.array_compact(
        F.array(
            F.when(is_own, copy("span", F.col("start"), False, F.col("role"), F.col("text"))),
            F.when(near & ~retained, copy("next.span", F.col("start"), True, F.col("role"), F.col("text"))),
            F.when(F.col("opens") & F.col("system").isNotNull(), copy("span", F.lit(-1).cast("bigint"), True, F.lit("system"), F.col("system"))),
        )
    )
    windows = rows.select("conv_id", "chapter", F.inline(copies)).groupBy("conv_id", "chapter", "span").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return windows.select(
        "conv_id",
        "chapter",
        "span",
        F.array_join(F.transform("turns", lambda t: F.concat(t.head, t.body, F.lit(TAIL))), "").alias("text"),
        F.size(F.filter("turns", lambda t: t.repeated)).alias("repeated"),
        _loss("turns").alias("loss"),
    )


def _earlier_system_turns(own: DataFrame) -> DataFrame:
    """For each chapter of a conversation after the one with its first system turn, a copy of that turn."""
    first = F.min(F.when(F.col("role") == "system", F.struct("turn", "text", "tokens")))
    chapters = own.groupBy("conv_id", "chapter").agg(first.alias("system"))
    earlier = Window.partitionBy("conv_id").orderBy("chapter").rowsBetween(Window.unboundedPreceding, -1)
    known = chapters.withColumn("system", F.first("system", ignorenulls=True).over(earlier)).where("system IS NOT NULL")
    return known.select("conv_id", "chapter", F.lit(0).alias("kind"), "system.turn", F.lit("system").alias("role"), "system.text", "system.tokens")


def _loss(turns: str) -> Column:
    """Character ranges of the texts to learn from."""
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("ranges"))

    def step(done: Column, turn: Column) -> Column:
        start = done.at + F.char_length(turn.head)
        end = start + F.char_length(turn.body)
        more = F.concat(done.ranges, F.array(F.struct(start.alias("start"), end.alias("end"))))
        return F.struct((end + len(TAIL)).alias("at"), F.when(turn.learn, more).otherwise(done.ranges).alias("ranges"))

    return F.aggregate(turns, state, step, lambda done: done.ranges)


def read_windows(windows: DataFrame) -> DataFrame:
    """What formatted windows say, one row each: conv_id, chapter, span, turns, learned, n_chars.

    `turns` (role, text) are those that no earlier window has, `learned` the texts
    under the loss mask, and n_chars the length of the window.
    """
    written = F.split("text", TAIL)
    new = F.slice(written, F.col("repeated") + 1, F.size(written) - F.col("repeated") - 1)  # nothing follows the last mark

    def turn(part: Column) -> Column:
        middle = F.instr(part, MIDDLE)
        role = F.substring(part, F.lit(len(HEAD) + 1), middle - len(HEAD) - 1)
        text = F.substring(part, middle + len(MIDDLE), F.char_length(part))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    learned = F.transform("loss", lambda own: unescape(F.substring(F.col("text"), own.start + 1, own.end - own.start)))
    chars = F.char_length("text").cast("bigint")
    return windows.select("conv_id", "chapter", "span", F.transform(new, turn).alias("turns"), learned.alias("learned"), chars.alias("n_chars"))


def format_report(turns: DataFrame) -> DataFrame:
    """Figures and digests of all formatted conversations, read back from the windows.

    One row per conversation: conv_id; n_turns; turns_sha256, of role, line feed,
    text, line feed for each turn; loss_chars and loss_sha256, of all text under the
    masks; formatted_chars, the characters of its windows.  A digest needs the whole
    text of its conversation at once.
    """
    line = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    window = F.struct("chapter", "span", F.array_join(line, "").alias("turns"), F.array_join("learned", "").alias("learned"))
    read = read_windows(format_conversations(turns)).select("conv_id", F.size("turns").alias("size"), "n_chars", window.alias("window"))
    whole = read.groupBy("conv_id").agg(F.sum("size").alias("n_turns"), F.sum("n_chars").alias("formatted_chars"), F.array_sort(F.collect_list("window")).alias("windows"))
    said, learned = (F.array_join(F.col(f"windows.{c}"), "") for c in ("turns", "learned"))
    return whole.select(
        "conv_id",
        "n_turns",
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length(learned).cast("bigint").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        "formatted_chars",
    )
