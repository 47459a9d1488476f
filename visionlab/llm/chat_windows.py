"""Chat conversations as training windows of limited length, built from Spark functions only.

The turns of a conversation are measured in tokens and summed up from its
start; a window takes the turns that begin in its part of the sum, so windows
never cut a turn. Each later window opens with the system turn and the latest
turns of the window before. Only assistant texts that are new in a window are
targets, so each is learned from once.

A turn is written as ``<turn>role``, a new line, its text and ``</turn>``. In
texts, a backslash after ``<`` keeps these marks apart; a text that already
has backslashes there gets one more, so taking one away restores any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

OPEN, CLOSE = "<turn>", "</turn>\n"
#: What costs at most about one token of a usual vocabulary: two ASCII letters, or one other sign but a space.
#: Every further byte of a character counts as well. Odd words need as many tokens, plain English half as many.
TOKEN = r"[A-Za-z]{1,2}|[^A-Za-z ]| {2,}"
#: Tokens that the marks and the role of a turn take.
MARK_TOKENS = 12
#: The turns of a conversation are laid out in parts of so many turn numbers, so that a very long one is spread over tasks.
#: The last turns before a part are read with it, as its history.
PART_TURNS = 1024
_LAST = 2**63 - 1


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", r"<$1$2")


def _written(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), F.url_encode(turn["role"]), F.lit("\n"), escape(turn["text"]), F.lit(CLOSE))


def _joined(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _written), "")


def _target_spans(turns: Column, start: Column, target_role: str) -> Column:
    """Spans ``(start, end)`` of the target role's escaped texts when ``turns`` are written from ``start`` on."""
    begin = F.struct(start.cast("bigint").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        end = done["at"] + F.length(_written(turn))
        text_end = end - len(CLOSE)
        span = F.struct((text_end - F.length(escape(turn["text"]))).alias("start"), text_end.alias("end"))
        return F.struct(end.alias("at"), F.when(turn["role"] == target_role, F.array_append(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, begin, step, lambda done: done["spans"])


def format_windows(conversations: DataFrame, max_tokens: int = 1024, history_tokens: int = 256,
                   target_role: str = "assistant", system_role: str = "system") -> DataFrame:
    """Training windows of ``conversations(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``window`` (a struct that sorts the windows of a
    conversation), ``text``, ``new_from`` (where new turns start, in code
    points) and ``targets`` (spans of ``text`` to learn from, end exclusive).

    Rows are ordered by turn, those without a number last, then by role and
    text; equal rows are separate turns. Null roles and texts are empty. A
    window stays within ``max_tokens`` unless the system turn or a single turn
    is too long for that; such a turn is kept whole, in a window of its own.
    History ends where turn numbers leave a gap of about a thousand.
    """
    number = F.coalesce(F.col("turn"), F.lit(_LAST))
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    cost = F.regexp_count("text", F.lit(TOKEN)) + F.octet_length("text") - F.length("text") + MARK_TOKENS
    # no more turns than this fit into the history
    reach = min(history_tokens // MARK_TOKENS + 1, PART_TURNS)
    own = F.floor(F.col("turn") / PART_TURNS)
    parts = F.array(F.struct(own.alias("part"), F.lit(False).alias("past")), F.struct((own + 1).alias("part"), F.lit(True).alias("past")))
    near_end = F.col("turn") % PART_TURNS >= PART_TURNS - reach
    turns = (conversations.select("conv_id", number.alias("turn"), role.alias("role"), text.alias("text"))
             .select("*", F.inline(F.slice(parts, F.lit(1), F.when(near_end, 2).otherwise(1)))).withColumn("tokens", cost))
    first_system = F.min(F.when(F.col("role") == system_role, F.struct("turn", "role", "text", "tokens")))
    heads = (turns.groupBy("conv_id", "part").agg(first_system.alias("system"))
             .withColumn("system", F.min("system").over(Window.partitionBy("conv_id"))))

    def with_heads(rows: DataFrame, column: Column) -> DataFrame:
        of_part = heads.select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"), column)
        return rows.join(of_part, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part"))).drop("_conv", "_part")

    part = Window.partitionBy("conv_id", "part")
    ordered = part.orderBy("turn", "role", "text")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    # half of the room for small turns: those that begin in the same half fill no more than all of it
    half = F.greatest(F.lit(max_tokens - history_tokens) - F.coalesce(F.col("system_tokens"), F.lit(0)),
                      F.lit(max_tokens // 4)) / 2
    placed = (with_heads(turns, F.col("system.tokens").alias("system_tokens"))
              .withColumn("place", F.row_number().over(ordered))
              .withColumn("begin", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
              .withColumn("long", (~F.col("past") & (F.col("tokens") > half)).cast("int"))
              .withColumn("run", 2 * F.sum("long").over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - F.col("long"))
              .withColumn("run", F.when(F.col("past"), -1).otherwise(F.col("run")))
              .withColumn("cell", F.when(F.col("past") | (F.col("long") == 1), F.lit(0)).otherwise(F.floor(F.col("begin") / half))))
    windows = (placed.groupBy("conv_id", "part", "run", "cell")
               .agg(F.sort_array(F.collect_list(F.struct("place", "turn", "role", "text", "begin"))).alias("new")))

    last = F.lag("new").over(part.orderBy("run", "cell"))
    earlier = with_heads(windows.withColumn("last", F.coalesce(last, F.slice("new", 1, 0))).where("run >= 0"), F.col("system"))

    start, system = F.col("new")[0], F.col("system")

    def recent(turn: Column) -> Column:
        is_system = F.coalesce((turn["turn"] == system["turn"]) & (turn["role"] == system_role), F.lit(False))
        return (turn["begin"] >= start["begin"] - history_tokens) & ~is_system

    opening = F.when(system["turn"] < start["turn"], _written(system)).otherwise("")
    repeated = F.concat(opening, _joined(F.filter("last", recent)))
    return (earlier.withColumn("repeated", repeated)
            .select("conv_id", F.struct("part", "run", "cell").alias("window"),
                    F.concat("repeated", _joined(F.col("new"))).alias("text"),
                    F.length("repeated").alias("new_from"),
                    _target_spans(F.col("new"), F.length("repeated"), target_role).alias("targets")))


def read_turns(text: Column) -> Column:
    """``role, text`` of the turns written in ``text``."""
    parts = F.split(text, "</turn>\n")

    def turn(part: Column) -> Column:
        line = F.position(F.lit("\n"), part)
        return F.struct(F.url_decode(F.substring(part, F.lit(len(OPEN) + 1), line - len(OPEN) - 1)).alias("role"),
                        unescape(F.substring(part, line + 1, F.length(part))).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def read_targets(text: Column, targets: Column) -> Column:
    """The texts under the target spans, as they were before formatting."""
    return F.transform(targets, lambda s: unescape(F.substring(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
