"""Even shards that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.llm.lineage import cut, with_rank
from tripframe.llm.tokens import mix, word_hashes

_PARTS = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def passage_links(docs: DataFrame, shared_words: int = 30, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Links (id, ``key``) between documents that share ``shared_words`` words in a row.

    Keys are hashes of windows of about half that many words. Of as many
    windows in a row as such a passage holds, the one with the smallest hash is
    taken, so a passage gives the same key wherever it stands and however its
    lines break. Texts shorter than a passage give a key only if they fill a window.
    """
    window = (shared_words + 1) // 2
    choice = shared_words - window + 1

    @F.pandas_udf("array<long>")
    def keys(texts: pd.Series) -> pd.Series:
        return pd.Series([_chosen(text, window, choice) for text in texts], dtype=object)

    return docs.select(id_col, F.explode(keys(text_col)).alias("key"))


def _chosen(text: str | None, window: int, choice: int) -> np.ndarray:
    """Hashes of the windows of words that are the smallest of ``choice`` in a row."""
    words = np.concatenate([np.empty(0, np.uint64), *[hashes for hashes, _ in word_hashes(text)]])
    n = len(words) - window + 1
    if n < 1:
        return np.empty(0, np.int64)
    sums = np.zeros(n, np.uint64)
    for at in range(window):
        sums = sums * _BASE + words[at:at + n]
    hashes = mix(sums)
    least = hashes[:max(n - choice + 1, 1)].copy()
    for at in range(1, min(choice, n)):
        np.minimum(least, hashes[at:at + len(least)], out=least)
    return np.unique(least).view(np.int64)


def _pick(values: list, index: Column) -> Column:
    """The value at ``index`` of a short list, one entry per shard."""
    return F.get(F.array(*[F.lit(v) for v in values]), index)


def _per_shard(df: DataFrame, column: str, shards: int) -> list[int]:
    counts = dict(df.groupBy(column).count().where(F.col(column).isNotNull()).collect())
    return [counts.get(shard, 0) for shard in range(shards)]


def accepted_moves(wanted: np.ndarray, loads: np.ndarray, capacity: int) -> np.ndarray:
    """The share of each wish (from row to column) that can be granted.

    A shard takes in as many documents as it has room for once those that may
    leave it have left. What is refused in one shard stays in another, so the
    shares shrink until they fit together.
    """
    moves = wanted * (1 - np.eye(len(loads)))
    while True:
        coming = moves.sum(axis=0)
        room = np.maximum(capacity - loads + moves.sum(axis=1), 0)
        if (coming <= np.maximum(room, 0) + 0.5).all():
            return np.divide(moves, wanted, out=np.zeros_like(moves), where=wanted > 0)
        moves = moves * np.minimum(1, np.divide(room, coming, out=np.ones(len(loads)), where=coming > 0))


def _propagate(members: DataFrame, shards: int, capacity: int, rounds: int) -> DataFrame:
    """Labels (``id``, ``group``, ``shard``) of linked documents.

    A document starts in a shard that its id hashes to. In each round it
    asks to move to the shard in which most documents of one of its keys lie;
    where shards tie, each key prefers one at random.
    Moves are granted within the shards' quotas, to documents picked by a hash of their ids.
    """
    labels = cut(members.groupBy("id").agg(F.min("key").alias("group"))
                 .withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")))
    for turn in range(rounds):
        placed = members.join(labels, "id")
        counts = placed.groupBy("key", "shard").agg(F.count(F.lit(1)).alias("votes"))
        leads = counts.groupBy("key").agg(F.max(F.struct("votes", F.xxhash64("key", "shard").alias("draw"), "shard")).alias("lead"))
        wishes = cut(placed.join(leads, "key").groupBy("id", "group", "shard").agg(F.max("lead").alias("lead"))
                     .select("id", "group", "shard", F.col("lead.shard").alias("wish")))
        wanted = np.zeros((shards, shards))
        for row in wishes.groupBy("shard", "wish").count().collect():
            wanted[row["shard"], row["wish"]] = row["count"]
        shares = accepted_moves(wanted, wanted.sum(axis=1), capacity)
        if not shares.any():
            break
        share = _pick(shares.ravel().tolist(), F.col("shard") * shards + F.col("wish"))
        accepted = F.pmod(F.xxhash64(F.lit(turn), "id"), F.lit(_PARTS)) < share * _PARTS
        labels = cut(wishes.select("id", "group", F.when(accepted, F.col("wish")).otherwise(F.col("shard")).alias("shard")))
    return labels


def balanced_shards(docs: DataFrame, links: DataFrame, shards: int = 16, rounds: int = 5,
                    id_col: str = "doc_id", order: list[str] | None = None) -> DataFrame:
    """Deal documents into shards whose row counts differ by one at most.

    ``links`` has rows (id, ``key``): documents with a common key are linked.
    Linked documents move towards each other under the shards' quotas; then
    every shard keeps the first rows up to its quota, and what is over, group
    by group, and all unlinked documents fill the gaps. A group larger than a
    shard does not move: it is laid into the gaps in one go, so it is cut into
    as few pieces as they allow.

    Returns one row per distinct id: the id, ``shard`` and ``slot``, the place
    from 0 within the shard in the order of ``order`` (columns of ``docs``)
    and the id. Null keys link nothing.
    """
    order = order or []
    ids = cut(docs.select(F.col(id_col).alias("id"), *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)])
              .dropDuplicates(["id"]))
    total = ids.count()
    quotas = [total // shards + (shard < total % shards) for shard in range(shards)]
    members = links.select(F.col(id_col).alias("id"), "key").where("key is not null").distinct()
    joint = cut(members.join(members.groupBy("key").count().where("count > 1"), "key"))
    labels = _propagate(joint.where(F.col("count") <= quotas[0]).select("id", "key"), shards, quotas[0], rounds)
    large = joint.where(F.col("count") > quotas[0]).groupBy("id").agg(F.min("key").alias("group"))
    labels = labels.unionByName(large.join(labels, "id", "left_anti").withColumn("shard", F.lit(None).cast("int")))

    group = F.col("group").asc_nulls_last()
    ranked = with_rank(ids.join(labels, "id", "left"), F.col("shard"), [group, F.col("id")], "place")
    stays = F.coalesce(F.col("place") < _pick(quotas, F.col("shard")), F.lit(False))
    kept = ranked.where(stays)
    gaps = [quota - n for quota, n in zip(quotas, _per_shard(kept, "shard", shards))]
    edges = F.array(*[F.lit(edge).cast("long") for edge in accumulate(gaps)])
    rest = with_rank(ranked.where(~stays).drop("place", "shard"), F.lit(0), [group, F.col("id")], "place")
    filled = rest.withColumn("shard", F.size(F.filter(edges, lambda edge: edge <= F.col("place"))))
    columns = ["id", "shard", *[f"order_{i}" for i in range(len(order))]]
    dealt = kept.select(columns).unionByName(filled.select(columns))
    slots = with_rank(dealt, F.col("shard"), [*map(F.col, columns[2:]), F.col("id")], "slot")
    return slots.select(F.col("id").alias(id_col), "shard", "slot")
