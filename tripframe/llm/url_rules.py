"""URL filter rules by a sorted sweep over reversed hosts."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripframe.llm.lineage import cut

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host with A-Z lower-cased, and its path; both empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _reversed(host: Column) -> Column:
    """``a.example.com`` as ``com.example.a.``: a host's subdomains follow it directly."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _turns(rules: DataFrame) -> DataFrame:
    """Keys at which the rules in force change, with the rules from there on.

    A host's rules hold for all keys from its own up to the same key with the
    last dot raised to the next character. Such intervals nest, so the rules in
    force at a start are the host's and its parents', at an end the parents'.
    """
    rule = F.struct((F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
                    F.concat("host", "path").alias("rule"), "path", "verdict")
    stacks = rules.groupBy("host").agg(F.collect_set(rule).alias("rules"))
    labels = F.split("host", r"\.", -1)
    parents = stacks.select("host", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))).alias("parent"))
    above = stacks.select(F.col("host").alias("parent"), "rules")
    nested = (parents.join(above, "parent").groupBy("host").agg(
        F.flatten(F.collect_list("rules")).alias("inside"),
        F.flatten(F.collect_list(F.when(F.col("parent") != F.col("host"), F.col("rules")))).alias("outside")))
    start = _reversed(F.col("host"))
    end = F.concat(F.substr(start, F.lit(1), F.length(start) - 1), F.lit("/"))
    return nested.select(F.explode(F.array(
        F.struct(start.alias("key"), F.sort_array("inside", asc=False).alias("rules")),
        F.struct(end.alias("key"), F.sort_array("outside", asc=False).alias("rules")))).alias("turn")).select("turn.*")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Apply the longest fitting rule to every URL.

    A rule (``host``, ``path``, ``verdict``) fits its host and all subdomains
    if the path starts with the rule's. URLs and the turns of the rules are
    sorted together by reversed host and swept once; each range of keys is
    its own task and starts with the rules in force where the one before ended.

    Returns one row per page: the id, ``host``, ``path``, ``rule`` (null if
    none fits) and ``verdict`` (then ``default``). A null URL has an empty
    host. Of equally long rules the one with the longer host wins.
    """
    host, path = host_and_path(F.col(url_col))
    urls = (pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
            .withColumns({"key": _reversed(F.col("host")), "is_url": F.lit(1)}))
    events = urls.unionByName(_turns(rules).withColumn("is_url", F.lit(0)), allowMissingColumns=True)
    swept = cut(events.repartitionByRange("key", "is_url", "path", "id").withColumn("part", F.spark_partition_id()))

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (swept.groupBy("part").agg(F.max_by("rules", F.when(F.col("is_url") == 0, F.col("key"))).alias("last_rules"))
               .select("part", F.last("last_rules", ignorenulls=True).over(earlier).alias("carried")))
    so_far = Window.partitionBy("part").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, 0)
    active = F.coalesce(F.last("rules", ignorenulls=True).over(so_far), "carried")
    fitting = F.get(F.filter("active", lambda rule: F.startswith(F.col("path"), rule["path"])), F.lit(0))
    return (swept.join(carried, "part").withColumn("active", active).where("is_url = 1")
            .withColumn("best", fitting)
            .select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
