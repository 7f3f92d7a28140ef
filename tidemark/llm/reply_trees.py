"""Conversations from reply trees, formatted as training text with a loss mask.

Every root-to-leaf path of a reply tree is a possible conversation. Paths are found by
self-joins that double the distance covered, so a thread of a thousand replies takes ten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

TURN_END = "</turn>\n"


def escape(text: Column) -> Column:
    """Text in which no mark of the template can occur; :func:`unescape` restores it."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("&"), F.lit("&amp;"))
    return F.replace(F.replace(text, F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def unescape(text: Column) -> Column:
    text = F.replace(F.replace(text, F.lit("&gt;"), F.lit(">")), F.lit("&lt;"), F.lit("<"))
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def ancestor_steps(messages: DataFrame) -> list[DataFrame]:
    """For k = 0, 1, ...: each message with its ancestor 2**k replies up, NULL if there is none.

    ``length`` and ``total`` are the number and the score of the messages from this one up to, but
    without, that ancestor. The last table has no ancestors left but those of messages in loops.
    """
    parents = messages.select("tree_id", F.col("message_id").alias("up"))
    step = (messages.select("tree_id", "message_id", F.col("parent_id").alias("up"), "score")
            .join(parents.withColumn("exists", F.lit(True)), ["tree_id", "up"], "left")
            .select("tree_id", "message_id", F.when(F.col("exists"), F.col("up")).alias("up"),
                    F.lit(1).cast("long").alias("length"), F.col("score").alias("total")))
    steps = [stored(step, "reply-steps")]
    longest = steps[0].count()
    while 2 ** (len(steps) - 1) <= longest and not steps[-1].where(F.col("up").isNotNull()).isEmpty():
        above = steps[-1].select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"),
                                 F.col("length").alias("more"), F.col("total").alias("above"))
        steps.append(stored(steps[-1].join(above, ["tree_id", "up"], "left").select(
            "tree_id", "message_id", F.col("next").alias("up"),
            (F.col("length") + F.coalesce("more", F.lit(0))).alias("length"),
            (F.col("total") + F.coalesce("above", F.lit(0.0))).alias("total")), "reply-steps"))
    return steps


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Format the best branches of every reply tree, one conversation each.

    ``messages`` has ``tree_id, message_id`` (unique in its tree) ``, parent_id, role, text, score``. A
    branch runs from a message without a stored parent to one without replies; branches rank by
    mean score (NULL as 0), then length, then smallest last message. Turns read
    ``<turn ROLE>TEXT</turn>`` with a line end, with ``&``, ``<`` and ``>`` escaped in roles and
    texts; NULL roles and texts are empty. Messages whose ancestors form a loop are on no branch.
    Messages with a NULL ``tree_id`` form one tree, as in a GROUP BY.

    Returns ``tree_id, leaf_id, branch`` (rank from 1) ``, formatted`` and ``loss_spans``: start (from 0)
    and length, in characters of ``formatted``, of each text of an assistant.
    """
    # Within a struct, NULL equals NULL in joins too.
    messages = stored(messages.select(F.struct("tree_id").alias("tree_id"), "message_id", "parent_id", "role", "text",
                                      F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")), "messages")
    steps = ancestor_steps(messages)
    replied = messages.select("tree_id", F.col("parent_id").alias("message_id"))
    best = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("length")), F.desc("length"), "message_id")
    leaves = (steps[-1].where(F.col("up").isNull()).join(replied, ["tree_id", "message_id"], "left_anti")
              .withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches))
    path = leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "branch", "message_id",
                         F.lit(0).cast("long").alias("back"))
    for k, step in reversed(list(enumerate(steps[:-1]))):
        jump = step.where(F.col("up").isNotNull()).select("tree_id", "message_id", "up")
        path = stored(path.union(path.join(jump, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", "branch", F.col("up"), F.col("back") + 2**k)), "reply-paths")

    opening = F.concat(F.lit("<turn "), escape(F.col("role")), F.lit(">"))
    turns = path.join(messages, ["tree_id", "message_id"]).select(
        "tree_id", "leaf_id", "branch", "back", "role", opening.alias("opening"), escape(F.col("text")).alias("body"))
    whole = F.concat("opening", "body", F.lit(TURN_END))
    before = Window.partitionBy("tree_id", "leaf_id", "branch").orderBy(F.desc("back")).rowsBetween(
        Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length(whole)).over(before), F.lit(0)) + F.length("opening")
    span = F.when(F.col("role") == "assistant", F.struct(
        start.cast("long").alias("start"), F.length("body").cast("long").alias("length")))
    turns = turns.select("tree_id", "leaf_id", "branch", F.struct(
        (-F.col("back")).alias("place"), whole.alias("turn"), span.alias("span")).alias("t"))
    return (turns.groupBy("tree_id", "leaf_id", "branch").agg(F.array_sort(F.collect_list("t")).alias("t"))
            .select("tree_id.tree_id", "leaf_id", "branch",
                    F.array_join(F.transform("t", lambda x: x["turn"]), "").alias("formatted"),
                    F.filter(F.transform("t", lambda x: x["span"]), lambda x: x.isNotNull()).alias("loss_spans")))


def threads(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id, turn, role, text``) as reply trees with one branch each.

    Every row answers the one before it; NULL turns come first, equal turns in order of role and text.
    Rows with a NULL ``conv_id`` are one conversation.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("long")
    return conversations.select(F.col("conv_id").alias("tree_id"), place.alias("message_id"),
                                (place - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of ``role, text`` as they were stored."""
    parts = F.filter(F.split(formatted, TURN_END), lambda x: x != "")
    def turn(x):
        opening = F.substring_index(x, ">", 1)
        return F.struct(unescape(F.substr(opening, F.lit(7))).alias("role"),
                        unescape(F.substr(x, F.length(opening) + 2)).alias("text"))
    return F.transform(parts, turn)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and read them back, as a check that nothing is lost or masked wrongly.

    Returns ``conv_id, n_turns, turns_sha256`` (role, line end, text, line end of each turn),
    ``loss_chars, loss_sha256`` (the assistant texts under the loss mask) and ``formatted_chars``.
    """
    made = format_reply_trees(threads(conversations))
    turns = read_turns(F.col("formatted"))
    loss = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substr(
        F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    made = made.select("tree_id", "formatted", turns.alias("turns"), loss.alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return made.select(F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(lines, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
