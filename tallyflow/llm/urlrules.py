"""Judges URLs by host and path rules with a sorted sweep.

A host's labels in reverse order form its key: blog.example.org is "org.example.blog.".
A rule's host then covers one interval of keys, its own and those of its subdomains.
Rules and pages are sorted together and read once. A stack holds the rules whose
interval contains the current key, from the widest to the narrowest.

Key space is cut into cells of about equal page counts. A rule goes to every cell that
its interval meets. A host with more pages than a cell holds spans several cells, and
its pages are spread over them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.sources.tables import read_table

#: host/path prefixes: "org/" covers all of .org, "example.org/en/1" a part of one site.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
DEFAULT = "allow"
#: Cells per shuffle partition, and sampled keys per cell that place the cuts.
CELLS, KEYS = 4, 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PLACED = "cell long, key string, page boolean, page_id long, host string, path string, verdict string"


def host_key(host: Column) -> Column:
    """The labels of a host in reverse, each followed by a dot."""
    return F.concat(F.concat_ws(".", F.reverse(F.split(host, "\\."))), F.lit("."))


def split_urls(pages: DataFrame) -> DataFrame:
    """(page_id, host, path) of each page; both are empty if the url is null or has no "://"."""
    part = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return pages.select(F.col("page_id").cast("long"), F.translate(part(1), UPPER, LOWER).alias("host"), part(2).alias("path"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """One row per page (page_id, url): host, path, the rule that decides, and its verdict.

    A rule (host, path, verdict) fits its host and all subdomains if the page's path
    starts with the rule's. The longest rule wins, by the length of host and path; of
    equal ones the longer host, then "block". Pages without a fitting rule get
    ``default`` and a null rule. Rules with a null are ignored. Repeated pages are
    judged each; other columns are not read.
    """
    spark = pages.sparkSession
    pages = split_urls(pages).withColumn("key", host_key(F.col("host")))
    rules = rules.dropna(subset=["host", "path", "verdict"]).withColumn("host", F.translate("host", UPPER, LOWER))

    cells = CELLS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = pages.count()
    sampled = pages.select("key").sample(min(1.0, cells * KEYS / max(total, 1)), seed=7)
    keys = sorted(row.key for row in sampled.collect())
    cuts = [keys[len(keys) * i // cells] for i in range(1, cells)] if keys else []

    def place_pages(batches):
        count = 0
        for batch in batches:
            chosen = []
            for key in batch["key"].to_pylist():
                low, high = bisect_left(cuts, key), bisect_right(cuts, key)
                chosen.append(low + count % (high - low + 1))
                count += 1
            yield _placed(chosen, batch, True)

    def place_rules(batches):
        for batch in batches:
            spans = [range(bisect_left(cuts, key), bisect_left(cuts, key[:-1] + "/") + 1) for key in batch["key"].to_pylist()]
            rows = [i for i, span in enumerate(spans) for _ in span]
            yield _placed([cell for span in spans for cell in span], batch.take(pa.array(rows, pa.int64())), False)

    rule_rows = rules.select(host_key(F.col("host")).alias("key"), F.lit(None).cast("long").alias("page_id"), "host", "path", "verdict")
    page_rows = pages.select("key", "page_id", "host", "path", F.lit(None).cast("string").alias("verdict"))
    both = page_rows.mapInArrow(place_pages, PLACED).union(rule_rows.mapInArrow(place_rules, PLACED))
    swept = both.repartition("cell").sortWithinPartitions("cell", "key", "page")
    return swept.mapInArrow(lambda batches: sweep(batches, default),
                            "page_id long, host string, path string, rule string, verdict string")


def _placed(cells: list[int], batch: pa.RecordBatch, page: bool) -> pa.RecordBatch:
    names = ("page_id", "host", "path", "verdict")
    return pa.record_batch([pa.array(cells, pa.int64()), batch["key"], pa.array([page] * len(cells), pa.bool_()),
                            *(batch[name] for name in names)], ["cell", "key", "page", *names])


def sweep(batches, default: str):
    """Read rows sorted by cell and key, rules before pages, with a stack of open rules."""
    cell, stack = None, []
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if row["cell"] != cell:
                cell, stack = row["cell"], []
            while stack and not row["key"].startswith(stack[-1][0]):
                stack.pop()
            if row["page"]:
                rule = longest_rule(stack, row["path"])
                rows.append({"page_id": row["page_id"], "host": row["host"], "path": row["path"],
                             "rule": rule and rule[0], "verdict": rule[1] if rule else default})
                continue
            if not stack or stack[-1][0] != row["key"]:
                stack.append((row["key"], row["host"], {}))
            paths = stack[-1][2]
            if paths.get(row["path"]) != "block":
                paths[row["path"]] = row["verdict"]
        yield pa.RecordBatch.from_pylist(rows, pa.schema(
            {name: pa.int64() if name == "page_id" else pa.string() for name in ("page_id", "host", "path", "rule", "verdict")}))


def longest_rule(stack: list, path: str) -> tuple[str, str] | None:
    """The fitting rule with the longest host and path, and its verdict."""
    best, size = None, (-1, -1)
    for _, host, paths in stack:
        for length in {len(known) for known in paths}:
            verdict = paths.get(path[:length]) if length <= len(path) else None
            if verdict and (len(host) + length, len(host)) > size:
                best, size = (host + path[:length], verdict), (len(host) + length, len(host))
    return best


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page by the built-in rules."""
    rules = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages", ["page_id", "url"]), rules)
