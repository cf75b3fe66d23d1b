"""Rebuild conversations from messages that quote one another.

Quoted lines begin with ``>``, once per level.  Neighbouring lines of one level
form a passage.  Passages, their paragraphs and their lines are hashed after case,
blanks and line breaks are evened out, so that a reply may quote a part of a
message or answer between its parts.  Each part quoted is traced to the latest
earlier message of the conversation with a part of its own words that hashes
alike, and the longest part found decides for its passage.  The latest message
quoted at the first level is the one answered.
What remains is every message's own words, with the message it answers, the
message its thread began with and its depth in the thread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from listenlake.session import checkpoint_root

_MARKS = r"^((?:>[ \t]?)*)"


def _even(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _sources(found: DataFrame) -> DataFrame:
    """row, level and said (the turn quoted) of every quoted passage that repeats words of an earlier turn."""
    cuts = F.concat(F.array("text"), F.split("text", r"\n[ \t]*\n"), F.split("text", r"\n"))
    parts = found.where("conv_id is not null and turn is not null").select("conv_id", "turn", "row", "passage", "level", F.explode(F.array_distinct(F.transform(cuts, _even))).alias("part")).where("part != ''")
    parts = parts.select("conv_id", "turn", "row", "passage", "level", F.length("part").alias("length"), F.sha2("part", 256).alias("hash"))
    before = Window.partitionBy("conv_id", "hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    traced = parts.withColumn("said", F.max(F.when(F.col("level") == 0, F.col("turn"))).over(before)).where("level > 0 and said is not null")
    return traced.groupBy("row", "passage", "level").agg(F.max(F.struct("length", "said"))["said"].alias("said"))


def passages(messages: DataFrame) -> DataFrame:
    """row, level (0: own words) and text of every passage, from columns row and text."""
    lines = messages.select("row", F.posexplode(F.split(F.coalesce("text", F.lit("")), r"\r?\n")).alias("line", "text"))
    marks = F.regexp_extract("text", _MARKS, 1)
    lines = lines.select("row", "line", F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"), F.regexp_replace("text", _MARKS, "").alias("text"))
    order = Window.partitionBy("row").orderBy("line")  # one message's lines
    changed = F.coalesce((F.col("level") != F.lag("level").over(order)).cast("int"), F.lit(0))
    numbered = lines.withColumn("changed", changed).withColumn("passage", F.sum("changed").over(order))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line", "text"))), lambda line: line["text"]), "\n")
    return numbered.groupBy("row", "passage", "level").agg(joined.alias("text")).where("trim(text) != ''")


def _threads(replies: DataFrame) -> DataFrame:
    """first message and depth of each message, by doubling the distance looked back until all reach a start.

    Messages that have reached their start take no further part, so a long thread's start is not joined again and again.
    """
    ended = F.col("parent").isNull()
    state = replies.select("row", F.coalesce("parent", "row").alias("up"), F.when(ended, 0).otherwise(1).alias("depth"), ended.alias("ended")).checkpoint()
    while not state.where("not ended").isEmpty():
        above = state.select(F.col("row").alias("up"), F.col("up").alias("higher"), F.col("depth").alias("more"), F.col("ended").alias("reached"))
        moved = state.where("not ended").join(above, "up").select("row", F.col("higher").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), F.col("reached").alias("ended"))
        state = state.where("ended").unionByName(moved).checkpoint()
    return state.drop("ended")


def link_quotes(messages: DataFrame) -> DataFrame:
    """conv_id, thread, turn, depth, reply_to, role, text and n_quotes, one row per message, in reply order.

    ``thread`` and ``reply_to`` are turns; sorted by thread and turn, every message
    follows the one it answers.  Messages that quote nothing known, or only later
    messages, begin a thread.  NULL texts and messages of quotes alone have empty text.
    Rows without a turn are kept and never answered.
    """
    checkpoint_root(messages.sparkSession)
    rows = messages.select("conv_id", "turn", "role", "text").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    found = passages(rows.select("row", "text")).join(rows.select("row", "conv_id", "turn"), "row").checkpoint()
    own = found.where("level = 0")
    answers = _sources(found).groupBy("row").agg(F.max(F.when(F.col("level") == 1, F.col("said"))).alias("reply_to"), F.count(F.lit(1)).alias("n_quotes"))
    first_rows = rows.where("turn is not null").groupBy("conv_id", "turn").agg(F.min("row").alias("parent")).withColumnRenamed("turn", "reply_to").checkpoint()
    replies = rows.select("row", "conv_id", "turn", "role").join(answers, "row", "left").join(first_rows, ["conv_id", "reply_to"], "left").checkpoint()
    starts = replies.select(F.col("row").alias("up"), F.col("turn").alias("thread"))
    bodies = own.groupBy("row").agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("passage", "text"))), lambda part: part["text"]), "\n").alias("text"))
    ordered = replies.join(_threads(replies), "row").join(starts, "up").join(bodies, "row", "left")
    return ordered.select("conv_id", "thread", "turn", "depth", "reply_to", "role", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("n_quotes", F.lit(0)).alias("n_quotes")).orderBy("conv_id", "thread", "turn")
