"""Conversations kept as one row for each turn, gathered into JSON records."""

from pyspark.sql import DataFrame, functions as F

#: Roles as the ``conversations`` layout names them.
NAMED = {"user": "human", "assistant": "gpt"}


def conversation_records(rows: DataFrame) -> DataFrame:
    """One record for each conversation of ``rows`` (conv_id, turn, role,
    text): conv_id, record.  Null roles and texts count as empty, repeated rows
    as further turns, and no rows give no records.

    Records take the layouts that data sets use: short exchanges are a prompt
    and its response or an instruction, input and output, longer ones are lists
    of messages.  The layout that renames roles is only for conversations whose
    own roles don't have its names, so all roles can be read back."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))
    roles = F.transform("t", lambda x: x["role"])
    names = F.create_map(*[F.lit(x) for pair in NAMED.items() for x in pair])

    def record(*columns):
        return F.to_json(F.struct(*columns))

    def said(k, name):
        return F.col("t")[k]["text"].alias(name)

    messages = F.transform("t", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("content")))
    renamed = F.transform("t", lambda x: F.struct(F.coalesce(names[x["role"]], x["role"]).alias("from"), x["text"].alias("value")))
    taken = F.arrays_overlap(roles, F.array(*map(F.lit, NAMED.values())))
    return talks.select("conv_id", F.when(roles == F.array(F.lit("user"), F.lit("assistant")), record(said(0, "prompt"), said(1, "response")))
                        .when(roles == F.array(F.lit("system"), F.lit("user"), F.lit("assistant")),
                              record(said(0, "instruction"), said(1, "input"), said(2, "output")))
                        .when(taken | (F.col("conv_id") % 2 == 0), record(messages.alias("messages")))
                        .otherwise(record(renamed.alias("conversations"))).alias("record"))
