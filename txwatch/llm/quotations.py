"""Conversations rebuilt from messages that quote each other.

Quoted lines begin with one or more ">" signs; their number is the quote
level. Lines are normalised and hashed, with white space and letter case left
out. What a message quotes, with one level taken off, is what its parent says:
level 1 is the parent's own text, level 2 what the parent quotes itself. Texts
that many people write are told apart by what they answer, and then by time:
the latest earlier message is meant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from txwatch.llm.texts import checkpointed
from txwatch.operators.ordered import max_before

_MARKS = r"^(?:\s*>)+"
#: Messages with the same passage that one task reads in order.
ROWS_PER_RANGE = 100_000


def parsed_lines(messages: DataFrame) -> DataFrame:
    """(message_id, says, quotes): the lines of each message, and those of level 1 and more with one level taken off.

    A line has its ``level``, its text as the hash ``line``, and its length ``size``; blank lines are left out.
    """
    raw = F.transform(F.split("text", "\n"), lambda x: F.struct(F.regexp_extract(x, _MARKS, 0).alias("marks"), x.alias("raw")))
    plain = F.transform(raw, lambda x: F.struct(
        F.char_length(F.regexp_replace(x["marks"], "[^>]", "")).alias("level"),
        F.lower(F.trim(F.regexp_replace(F.substring(x["raw"], F.char_length(x["marks"]) + 1, F.lit(2147483647)), r"\s+", " "))).alias("plain")))
    says = F.transform(F.filter(plain, lambda x: x["plain"] != ""), lambda x: F.struct(
        x["level"].alias("level"), F.xxhash64(x["plain"]).alias("line"), F.char_length(x["plain"]).alias("size")))
    quotes = F.transform(F.filter("says", lambda x: x["level"] > 0), lambda x: F.struct(
        (x["level"] - 1).alias("level"), x["line"].alias("line"), x["size"].alias("size")))
    return messages.select("message_id", says.alias("says")).withColumn("quotes", quotes)


def _own(lines: str) -> Column:
    return F.exists(lines, lambda x: x["level"] == 0)


def _passage(lines: str, deepest: int) -> Column:
    """One hash of all lines up to a level."""
    return F.xxhash64(F.filter(lines, lambda x: x["level"] <= deepest))


def _parts(lines: str) -> Column:
    """Hashes of each own line, alone and with the line before it, and of quoted lines after an own one."""
    pairs = F.transform(lines, lambda x, i: F.struct(x.alias("x"), F.get(F.col(lines), i - 1).alias("before")))
    alone = F.transform(F.filter(lines, lambda x: x["level"] == 0), lambda x: F.xxhash64(x))
    beside = F.transform(F.filter(pairs, lambda p: (p["x"]["level"] == 0) | (p["before"]["level"] == 0)),
                         lambda p: F.xxhash64(p["before"], p["x"]))
    return F.array_distinct(F.concat(alone, beside))


def _latest_authors(authors: DataFrame, quotes: DataFrame) -> DataFrame:
    """(message_id, parent_id): for each key that a message quotes, the latest earlier message that has it.

    Both tables are (message_id, key). One ordered pass per key finds them; keys of many messages are cut into ranges of ids.
    """
    rows = checkpointed(quotes.select("key", "message_id", F.lit(None).cast("bigint").alias("author")).union(
        authors.select("key", "message_id", F.col("message_id").cast("bigint"))))
    found = max_before(rows, ["key"], ["message_id", "author"], "author", "parent_id", ROWS_PER_RANGE)
    return found.where("author is null and parent_id is not null").select("message_id", "parent_id").distinct()


def reply_links(messages: DataFrame) -> DataFrame:
    """(message_id, parent_id): the earlier message that each message answers.

    It is the latest one whose text and quotes are exactly what the message
    quotes. Where only parts are quoted, the latest authors of each part are
    compared by how much of the quoted text they hold, first as their own,
    then as quotes.
    """
    lines = checkpointed(parsed_lines(messages))
    quoting = lines.where(_own("quotes"))
    whole = F.array_distinct(F.array(_passage("says", 0), _passage("says", 1)))
    exact = checkpointed(_latest_authors(lines.where(_own("says")).select("message_id", F.explode(whole).alias("key")),
                                         quoting.select("message_id", _passage("quotes", 1).alias("key")))
                         .groupBy("message_id").agg(F.max("parent_id").alias("parent_id")))
    partly = checkpointed(quoting.join(exact, "message_id", "left_anti").select("message_id", "quotes"))
    if partly.isEmpty():
        return exact
    parts = partly.select("message_id", F.explode(_parts("quotes")).alias("key"))
    authors = lines.where(_own("says")).select("message_id", F.explode(_parts("says")).alias("key"))
    possible = _latest_authors(authors.join(parts.select("key").distinct(), "key", "left_semi"), parts)
    held = lines.select(F.col("message_id").alias("parent_id"), F.explode(F.array_distinct("says")).alias("x"))
    quoted = partly.select("message_id", F.explode("quotes").alias("x")).distinct()
    shared = possible.join(held.distinct(), "parent_id").join(quoted, ["message_id", "x"]).groupBy("message_id", "parent_id").agg(
        F.sum(F.when(F.col("x.level") == 0, F.col("x.size")).otherwise(0)).alias("own"), F.sum("x.size").alias("size"))
    return exact.union(shared.groupBy("message_id").agg(
        F.max_by("parent_id", F.struct("own", "size", "parent_id")).alias("parent_id")))


def conversations_from_quotes(messages: DataFrame) -> DataFrame:
    """(message_id, role, parent_id, root_id, depth, text) for messages (message_id, role, text).

    Sorted by root_id, depth and message_id, the rows are conversations in
    reply order. ``text`` has no quoted lines. A message that quotes nothing
    known starts a conversation. Roots are found by doubling the distance that
    each link spans, in as many turns as the logarithm of the longest chain.
    Rows without message_id are left out, null texts are empty, and repeated
    rows stay repeated.
    """
    messages = messages.where("message_id is not null")
    links = checkpointed(reply_links(messages))
    reach = links.select("message_id", F.col("parent_id").alias("root_id"), F.lit(1).alias("depth"))
    while True:
        onward = reach.select(F.col("message_id").alias("root_id"), F.col("root_id").alias("next"),
                              F.col("depth").alias("more"))
        moved = checkpointed(reach.join(onward, "root_id", "left").select(
            "message_id", F.coalesce("next", "root_id").alias("root_id"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")))
        reach = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    own = F.array_join(F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda line: ~line.rlike(_MARKS)), "\n")
    return (messages.select("message_id", "role", own.alias("text"))
            .join(links.join(reach, "message_id"), "message_id", "left")
            .select("message_id", "role", "parent_id", F.coalesce("root_id", "message_id").alias("root_id"),
                    F.coalesce("depth", F.lit(0)).alias("depth"), F.btrim("text", F.lit(" \t\r\n")).alias("text")))
