"""Conversations rebuilt from messages that quote each other.

Mail and forum replies repeat earlier messages behind ``>`` signs, whole or in parts.  The
words of every level of quoting, and single lines and paragraphs, are hashed without regard to
case and spacing.  What a reply quotes is joined to the messages that said it.  Following
these links gives each conversation in reply order, and every message without its quotes.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.tables import cut_lineage

_SIGNS = re.compile(r"(?:\s*>)*")
#: A line or paragraph with fewer words, such as a greeting, does not tell alone who is quoted.
LEAST_WORDS = 4
#: What a quote and a message share, from weak to strong: a line or paragraph, all own words, a line
#: or paragraph that answers the same older quote, and all words of two levels (of more: higher).
PART, OWN, PLACED, WHOLE = range(4)
_PARSED = "body string, levels int, said array<binary>, quoted array<struct<strength: int, key: binary>>"


def message_keys(lines: dict[int, list[str]], paragraphs: dict[int, list[str]], own: int) -> dict[bytes, int]:
    """Hashes that tell a message whose own words stand at level ``own``, and their strength."""
    found, so_far = {}, b""
    for level in sorted(k for k in lines if k >= own):
        so_far = xxhash.xxh3_128_digest(so_far + f"{level - own} {' '.join(lines[level])}".encode("utf-8", "replace"))
        found[so_far] = OWN if level == own else WHOLE + level - own - 1
    older = paragraphs.get(own + 1, [])
    for part in {*lines.get(own, []), *paragraphs.get(own, [])}:
        if part.count(" ") + 1 >= LEAST_WORDS:
            found[xxhash.xxh3_128_digest(f"part {part}".encode("utf-8", "replace"))] = PART
        for quote in {*older[:1], *older[-1:]}:
            found[xxhash.xxh3_128_digest(f"part {part}\n{quote}".encode("utf-8", "replace"))] = PLACED
    return found


def parse_message(text: str | None) -> dict:
    """``body`` (the text without quoted lines), ``levels`` (depth of quoting), and the keys of
    what the message has ``said`` and ``quoted``."""
    body, lines, paragraphs, levels, before = [], {}, {}, 0, None
    for line in (text or "").split("\n"):
        signs = _SIGNS.match(line)[0]
        level, words = signs.count(">"), " ".join(line[len(signs) :].lower().split())
        levels = max(levels, level)
        if not level:
            body.append(line)
        if words:
            lines.setdefault(level, []).append(words)
            if level == before:
                paragraphs[level][-1].append(words)
            else:
                paragraphs.setdefault(level, []).append([words])
        before = level if words else None
    joined = {k: [" ".join(p) for p in parts] for k, parts in paragraphs.items()}
    return {"body": "\n".join(body).strip(" "), "levels": levels, "said": list(message_keys(lines, joined, 0)),
            "quoted": [{"strength": s, "key": k} for k, s in message_keys(lines, joined, 1).items()]}


def _follow(links: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``message_id, top, steps`` of the messages that lead to the start of a conversation.

    If links run in circles, also the ``message_id`` of all messages in a circle.
    """
    # Each step doubles the distance that a message looks back.  One that has found the start of
    # its conversation is settled and takes no further steps, so a few long ones cost little.
    above = links.select("message_id", F.coalesce("parent_id", "message_id").alias("top"),
                          F.col("parent_id").isNotNull().cast("int").alias("steps"), F.col("parent_id").isNull().alias("settled"))
    settled, looking = above.where("settled"), above.where("NOT settled")
    distance, most = 1, links.count()
    while not looking.isEmpty():
        if distance > most:
            return settled, looking.select(F.col("top").alias("message_id")).distinct()
        distance *= 2
        further = settled.unionAll(looking).select(
            F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("steps").alias("more"), F.col("settled").alias("found"))
        moved = cut_lineage(looking.join(further, "top").select(
            "message_id", F.col("next").alias("top"), (F.col("steps") + F.col("more")).alias("steps"), F.col("found").alias("settled")), "ancestors")
        settled, looking = settled.unionAll(moved.where("settled")), moved.where("NOT settled")
    return settled, None


def link_replies(messages: DataFrame, message_id: str = "message_id", text: str = "text") -> DataFrame:
    """``message_id, parent_id, conversation_id, position, text`` for every message.

    The parent is the message that agrees best with what is quoted, older quotes included: a
    whole message before a part of one, and a part that few have said before a frequent one.
    Of equal ones it is the deepest, then the one with the smallest id.  It must itself quote
    less deeply or have a smaller id.  A message that quotes nothing known starts a
    conversation at position 0, and each reply stands one after its parent.  ``text`` is left
    without quotes.  Rows that repeat an id count once; rows without an id are left out.
    """
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array([parse_message(t) for t in texts.to_pylist()], pa.struct([
            ("body", pa.string()), ("levels", pa.int32()), ("said", pa.list_(pa.binary())),
            ("quoted", pa.list_(pa.struct([("strength", pa.int32()), ("key", pa.binary())])))]))

    once = messages.where(F.col(message_id).isNotNull()).dropDuplicates([message_id])
    parsed = cut_lineage(once.select(F.col(message_id).alias("message_id"), F.arrow_udf(parse, _PARSED)(text).alias("m")).select("message_id", "m.*"), "parsed-messages")
    # One row for each key and depth, however many messages say the same.
    known = parsed.select("message_id", F.col("levels").alias("_levels"), F.explode("said").alias("key")).groupBy("key", "_levels").agg(
        F.min("message_id").alias("parent_id"), F.count("*").alias("sayers"))
    replies = parsed.select("message_id", "levels", F.explode("quoted").alias("q")).select("message_id", "levels", "q.*")
    less_deep = (F.col("_levels") < F.col("levels")) | ((F.col("_levels") == F.col("levels")) & (F.col("parent_id") < F.col("message_id")))
    pairs = replies.join(known, "key").where(less_deep | (F.col("parent_id") < F.col("message_id")))
    rare = F.when(F.col("strength").isin(PART, PLACED), F.col("sayers")).otherwise(0)
    link = F.struct((-F.col("strength")).alias("strength"), rare.alias("sayers"), (~less_deep).alias("deeper"), (-F.col("_levels")).alias("depth"), "parent_id")
    parents = pairs.groupBy("message_id").agg(F.min(link)["parent_id"].alias("parent_id"), F.min(F.when(less_deep, link))["parent_id"].alias("_less_deep"))
    linked = cut_lineage(parsed.join(parents, "message_id", "left").select("message_id", "parent_id", "_less_deep", "body"), "replies")
    settled, circle = _follow(linked)
    while circle is not None:
        # Messages that say what each other quote.  Links to less deep ones alone can't run in circles.
        turned = F.when(F.col("_in_circle"), F.col("_less_deep")).otherwise(F.col("parent_id"))
        linked = cut_lineage(linked.join(circle.withColumn("_in_circle", F.lit(True)), "message_id", "left").select(
            "message_id", turned.alias("parent_id"), "_less_deep", "body"), "replies")
        settled, circle = _follow(linked)
    return linked.join(settled, "message_id").select(
        "message_id", "parent_id", F.col("top").alias("conversation_id"), F.col("steps").alias("position"), F.col("body").alias("text"))
