"""A compacted trie of conversations, searched by hashes of prefixes.

Conversations that start with the same turns share the top of the trie, so a
model can reuse what it computed for them. Each conversation becomes a chain of
digests, one per prefix. A node of the compacted trie covers a range of
depths; it is stored under the digest of its handle, the prefix whose length
is the number in that range with the most trailing zero bits. Looking at such
lengths only, a binary search finds where a conversation leaves the trie in as
many joins as its length has bits, and only the turns after that are inserted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from tripframe.llm.lineage import cut

ROOT = bytes(16)
EDGE = ["top", "depth", "parent", "name", "names", "above", "sizes"]


@F.pandas_udf(ArrayType(BinaryType()))
def _chain(digests: pd.Series) -> pd.Series:
    def prefixes(turns) -> list[bytes]:
        names, last = [], ROOT
        for turn in turns:
            last = hashlib.blake2b(last + turn, digest_size=16).digest()
            names.append(last)
        return names

    return pd.Series([prefixes(turns) for turns in digests], dtype=object)


def chains(turns: DataFrame, conversations: DataFrame, order_col: str = "turn") -> DataFrame:
    """One row per conversation: ``conv_id``, ``names`` (digest of each prefix) and ``sizes`` (its code points).

    ``turns`` has ``conv_id``, ``role``, ``text`` and the order column; nulls
    come first in the order, and turns that tie follow their content. A null
    role or text counts as empty. ``conversations`` lists all ``conv_id``, so
    that those without a turn are kept. A null id is one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col(order_col).alias("at"), F.length(text).cast("long").alias("size"),
                    F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256)).alias("digest"))
    talks = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    both = ids.join(talks, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    running = F.aggregate("turns.size", F.array(F.lit(0).cast("long")),
                          lambda sums, size: F.concat(sums, F.array(F.element_at(sums, -1) + size)))
    none = F.col("turns").isNull()
    return both.select(
        F.col("id").alias("conv_id"),
        F.when(none, F.array().cast("array<binary>")).otherwise(_chain(F.coalesce("turns.digest", F.array().cast("array<binary>")))).alias("names"),
        F.when(none, F.array().cast("array<long>")).otherwise(F.slice(running, 2, F.greatest(F.size("turns"), F.lit(1)))).alias("sizes"))


def _two_fattest(low: Column, high: Column) -> Column:
    """The number in ``low`` + 1 .. ``high`` with the most trailing zero bits."""
    bits = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", high, bits), bits)


def locate(talks: DataFrame, trie: DataFrame, longest: int) -> DataFrame:
    """Add ``low``: the depth of the deepest node that each row's conversation passes.

    ``longest`` is the greatest number of turns in ``talks``.
    """
    handles = trie.select(
        F.element_at("names", _two_fattest(F.col("top"), F.col("depth")) - F.col("top")).alias("handle"),
        F.col("top").alias("node_top"), F.col("depth").alias("node_depth"), F.col("name").alias("node_name"))
    found = talks.withColumns({"low": F.lit(0), "high": F.size("names")})
    for _ in range(longest.bit_length()):
        probe = F.when(F.col("low") < F.col("high"), _two_fattest(F.col("low"), F.col("high")))
        found = found.withColumn("probe", probe)
        found = found.join(handles, F.element_at("names", F.col("probe")) == F.col("handle"), "left")
        hit = F.col("handle").isNotNull()
        passed = hit & F.coalesce(F.get("names", F.col("node_depth") - 1) == F.col("node_name"), F.lit(False))
        found = found.select(
            *talks.columns,
            F.when(passed, F.col("node_depth")).when(hit, F.col("node_top")).otherwise(F.col("low")).alias("low"),
            F.when(passed | F.col("probe").isNull(), F.col("high")).when(hit, F.col("node_top")).otherwise(F.col("probe") - 1).alias("high"))
    return found.drop("high")


def _edges(paths: DataFrame) -> DataFrame:
    """Cut paths that may share their first turns into the edges of a compacted trie.

    A path starts below depth ``top`` of an existing node. The prefixes that
    several paths share are merged; each is then kept with one of its paths,
    the one with the least ``name``, where it continues that path's own part.
    """
    steps = F.transform("names", lambda name, i: F.struct(
        (F.col("top") + i + 1).alias("depth"), name.alias("name"), F.get("sizes", i).alias("size"),
        F.when(i == 0, F.col("parent")).otherwise(F.get("names", i - 1)).alias("parent"),
        F.when(i == 0, F.col("above")).otherwise(F.get("sizes", i - 1)).alias("above"),
        F.get("names", i + 1).alias("next")))
    merged = (paths.select(F.col("name").alias("path"), F.inline(steps)).groupBy("name", "depth", "size", "parent", "above")
              .agg(F.min("path").alias("path"), F.bool_or(F.col("next").isNull()).alias("ends"),
                   (F.min("next") != F.max("next")).alias("forks")))
    onwards = Window.partitionBy("path").orderBy("depth").rowsBetween(0, Window.unboundedFollowing)
    stop = F.min(F.when(F.col("ends") | F.col("forks"), F.col("depth"))).over(onwards)
    parts = (merged.withColumn("stop", stop).groupBy("path", "stop")
             .agg(F.sort_array(F.collect_list(F.struct("depth", "name", "size", "parent", "above"))).alias("steps")))
    first = F.element_at("steps", 1)
    return parts.select((first["depth"] - 1).alias("top"), F.col("stop").alias("depth"), first["parent"].alias("parent"),
                        F.element_at("steps", -1)["name"].alias("name"), F.col("steps.name").alias("names"),
                        first["above"].alias("above"), F.col("steps.size").alias("sizes"))


def insert(trie: DataFrame | None, talks: DataFrame) -> DataFrame:
    """Add a batch of conversations, each text once, to a trie; ``None`` starts a new one.

    Only edges that a new conversation leaves or ends in are cut anew; all
    others keep their rows.
    """
    talks = talks.select("names", "sizes").where(F.size("names") > 0)
    if trie is None:
        located = talks.withColumn("low", F.lit(0))
    else:
        longest = talks.agg(F.max(F.size("names"))).first()[0] or 0
        located = cut(locate(talks, trie, longest)).where(F.col("low") < F.size("names"))
    low = F.col("low")
    fresh = located.select(
        low.alias("top"), F.size("names").alias("depth"), F.coalesce(F.get("names", low - 1), F.lit(ROOT)).alias("parent"),
        F.element_at("names", -1).alias("name"), F.slice("names", low + 1, F.size("names") - low).alias("names"),
        F.coalesce(F.get("sizes", low - 1), F.lit(0)).cast("long").alias("above"),
        F.slice("sizes", low + 1, F.size("sizes") - low).alias("sizes"))
    if trie is None:
        return cut(_edges(fresh))
    entered = fresh.select(F.element_at("names", 1).alias("entry")).distinct()
    first = F.element_at("names", 1) == F.col("entry")
    kept, opened = trie.join(entered, first, "left_anti"), trie.join(entered, first, "left_semi")
    return cut(kept.select(EDGE).unionByName(_edges(fresh.unionByName(opened.select(EDGE)))))


def _member_hashes(members: DataFrame) -> DataFrame:
    """SHA-256 of each node's member ids in ascending order, joined by commas.

    Ids are sorted by range over all tasks and joined to longer strings there,
    so the task that hashes a node's list reads few rows, one after another.
    """
    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.groupby("name", as_index=False, sort=False).agg({"at": "first", "ids": ",".join})

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, digest = None, None
        for rows in batches:
            done = []
            for node, ids in zip(rows["name"], rows["ids"]):
                if node == name:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    done.append((name, digest.hexdigest()))
                name, digest = node, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["name", "ends_sha256"])
        if digest:
            yield pd.DataFrame([(name, digest.hexdigest())], columns=["name", "ends_sha256"])

    ordered = (members.repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id")
               .select("name", F.monotonically_increasing_id().alias("at"), F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("ids")))
    return (ordered.mapInPandas(joined, "name binary, at long, ids string")
            .repartition("name").sortWithinPartitions("name", "at").mapInPandas(hashed, "name binary, ends_sha256 string"))


def _subtree_sums(nodes: DataFrame) -> DataFrame:
    """Sum up each node's subtree, doubling the reach with every round."""
    sums = ["members", "leaves", "read", "stored"]
    state = cut(nodes.select("name", F.col("parent").alias("jump"), "first_id", *sums))
    while state.where("jump is not null").limit(1).count():
        gained = (state.where("jump is not null").groupBy(F.col("jump").alias("to"))
                  .agg(F.min("first_id").alias("more_first_id"), *[F.sum(c).alias(f"more_{c}") for c in sums]))
        further = state.select(F.col("name").alias("via"), F.col("jump").alias("next_jump"))
        state = cut(state.join(gained, F.col("name") == F.col("to"), "left").join(further, F.col("jump") == F.col("via"), "left")
                    .select("name", F.col("next_jump").alias("jump"), F.least("first_id", "more_first_id").alias("first_id"),
                            *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in sums]))
    return state.drop("jump")


def shared_prefixes(turns: DataFrame, conversations: DataFrame, order_col: str = "turn", batches: int = 2) -> DataFrame:
    """Every prefix that conversations start with, and what sharing it saves.

    Takes the tables of :func:`chains` and inserts the conversations into the trie in
    ``batches``, equal ones once. Returns one row per distinct prefix, the
    empty one included: ``conv_id`` (smallest conversation that starts with
    it), ``depth`` (turns), ``parent_conv_id`` (that of the prefix one turn
    shorter; null for the empty one), ``n_convs``, ``n_children``, ``n_leaves`` (prefixes
    below or at it that none extends), ``saved_tokens`` (code points of
    the last turns of all prefixes below or at it that need not be stored again)
    and ``ends_sha256`` (hash of the ids of the conversations that end there).
    No conversation at all gives the empty prefix alone, with zero counts.
    The digests of one conversation, 24 bytes a turn, must fit in a task.
    """
    talks = cut(chains(turns, conversations, order_col).withColumn("name", F.coalesce(F.get("names", F.size("names") - 1), F.lit(ROOT))))
    distinct = cut(talks.groupBy("name").agg(F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("first_id"),
                                             F.first("names").alias("names"), F.first("sizes").alias("sizes")))
    trie = None
    for batch in range(batches):
        trie = insert(trie, distinct.where(F.pmod(F.xxhash64("name"), F.lit(batches)) == batch))
    root = trie.sparkSession.range(1).select(
        F.lit(-1).alias("top"), F.lit(0).alias("depth"), F.lit(None).cast("binary").alias("parent"), F.lit(ROOT).alias("name"),
        F.array(F.lit(ROOT)).alias("names"), F.lit(0).cast("long").alias("above"), F.array(F.lit(0).cast("long")).alias("sizes"))
    nodes = trie.unionByName(root)
    children = trie.groupBy(F.col("parent").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    ends = distinct.select("name", "members", "first_id")
    size = F.element_at("sizes", -1)
    members = F.coalesce("members", F.lit(0))
    nodes = cut(nodes.join(ends, "name", "left").join(children, "name", "left").select(
        *EDGE, "first_id", members.alias("members"), F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaves"), (members * size).alias("read"), (size - F.col("above")).alias("stored")))
    sums = _subtree_sums(nodes)
    parents = sums.select(F.col("name").alias("parent"), F.col("first_id").alias("parent_first_id"))
    whole = (nodes.select(*EDGE, "n_children").join(sums, "name").join(parents, "parent", "left")
             .join(_member_hashes(talks.select("name", "conv_id")), "name", "left"))
    steps = whole.select("*", F.posexplode("sizes").alias("i", "size"))
    before = F.when(F.col("i") == 0, F.col("above")).otherwise(F.get("sizes", F.col("i") - 1))
    last = F.col("top") + F.col("i") + 1 == F.col("depth")
    return steps.select(
        F.col("first_id").alias("conv_id"), (F.col("top") + F.col("i") + 1).cast("long").alias("depth"),
        F.when(F.col("i") == 0, F.col("parent_first_id")).otherwise(F.col("first_id")).alias("parent_conv_id"),
        F.col("members").alias("n_convs"), F.when(last, F.col("n_children")).otherwise(1).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("read") - F.col("members") * before - (F.col("stored") - before + F.col("above"))).alias("saved_tokens"),
        F.coalesce(F.when(last, F.col("ends_sha256")), F.sha2(F.lit(""), 256)).alias("ends_sha256"))
