"""Allow and block URLs by host and path rules, looked up in a sorted digest array.

A rule is written ``host/path``; it fits its host and every subdomain when the
URL's path starts with the rule's, and the longest fitting rule decides; of two
equally long ones, that with the longer host.  Spark
expands each URL into the few host-suffix and path-prefix keys that a rule could
have and hashes them (64-bit xxHash).  The rules' digests lie sorted in one file
that Spark hands to every executor and tasks map into memory, so its pages are
shared and never copied.  A binary search over all keys of a batch finds equal
digests; the rule text stored beside each digest then rules out collisions.

The file is built on the driver, so it holds at most ``max_rules``; a longer
list is joined on the key text instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from listenlake.session import work_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The hosts and paths a crawl takes or leaves by default.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def rules_table(spark: SparkSession, rules: dict[str, str]) -> DataFrame:
    """Rule texts and verdicts as a DataFrame of columns rule and verdict."""
    return spark.createDataFrame(list(rules.items()), "rule string, verdict string")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for NULL or text without ``://``."""
    known = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(known, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(known, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _keys(shapes: list[Row]) -> Column:
    """The keys a fitting rule could have: the host's last labels plus the path's first characters."""
    labels = F.size(F.split("host", r"\."))
    fitting = [
        F.when(
            (labels >= shape.labels) & (F.length("path") >= shape.path_length),
            F.concat(F.substring_index("host", ".", -shape.labels), F.substring("path", 1, shape.path_length)),
        )
        for shape in shapes
    ]
    return F.array_distinct(F.array_compact(F.array(*fitting))) if fitting else F.array().cast("array<string>")


def _write_index(spark: SparkSession, rules: list[Row]) -> str:
    """Store digests, text offsets and texts in one file and give it to the executors; returns its name."""
    texts = [row.rule.encode() for row in rules]
    parts = (
        np.array([len(rules)], np.int64),
        np.array([row.digest for row in rules], np.int64),
        np.cumsum([0, *map(len, texts)], dtype=np.int64),
        np.frombuffer(b"".join(texts), np.uint8),
    )
    name = f"url-rules-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark, 'url-rules')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    for part in parts:
        out.write(bytearray(part.tobytes()))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def known_rules(index: np.ndarray, digests: np.ndarray, keys: list[bytes]) -> np.ndarray:
    """Whether each key is a rule of the mapped index file."""
    count = int(index[:8].view(np.int64)[0])
    stored = index[8 : 8 + 8 * count].view(np.int64)
    offsets = index[8 + 8 * count : 16 + 16 * count].view(np.int64)
    texts = index[16 + 16 * count :]
    found = np.zeros(len(keys), bool)
    first = np.searchsorted(stored, digests)
    for at in np.flatnonzero(first < np.searchsorted(stored, digests, "right")):
        entry = first[at]
        while entry < count and stored[entry] == digests[at]:  # rules whose digests collide lie side by side
            if texts[offsets[entry] : offsets[entry + 1]].tobytes() == keys[at]:
                found[at] = True
            entry += 1
    return found


def _look_up(urls: DataFrame, name: str) -> DataFrame:
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = np.memmap(SparkFiles.get(name), np.uint8, "r")
        for batch in batches:
            keys, digests = batch.column("keys"), batch.column("digests")
            texts = keys.flatten().to_pylist()
            known = known_rules(index, digests.flatten().to_numpy(zero_copy_only=False), [text.encode() for text in texts])
            ends = np.cumsum(keys.value_lengths().to_numpy(zero_copy_only=False))
            rules, start = [], 0
            for end in ends:
                fitting = [texts[at] for at in range(start, end) if known[at]]
                rules.append(max(fitting, key=lambda rule: (len(rule), rule.find("/")), default=None))
                start = end
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "host", "path")), pa.array(rules, pa.string())], ["page_id", "host", "path", "rule"])

    kind = urls.schema["page_id"].dataType.simpleString()
    hashed = urls.withColumn("digests", F.transform("keys", lambda key: F.xxhash64(key)))
    return hashed.mapInArrow(search, f"page_id {kind}, host string, path string, rule string")


def _join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    rows = urls.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    fitting = rows.select("row", F.explode("keys").alias("rule")).join(rules, "rule", "left_semi")
    longest = fitting.groupBy("row").agg(F.max(F.struct(F.length("rule").alias("length"), F.instr("rule", "/").alias("host"), "rule")).alias("best"))
    return rows.join(longest, "row", "left").select("page_id", "host", "path", F.col("best.rule").alias("rule"))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", max_rules: int = 5_000_000) -> DataFrame:
    """page_id, host, path, deciding rule and verdict for every row of ``pages``.

    URLs that no rule fits get the verdict ``otherwise`` and a NULL rule; so do NULL,
    empty and malformed URLs.  A rule given twice counts once, with the verdict
    that sorts last, so that ``block`` wins over ``allow``.
    """
    rules = rules.where("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    host = F.substring_index("rule", "/", 1)
    shapes = rules.select(F.size(F.split(host, r"\.")).alias("labels"), (F.length("rule") - F.length(host)).alias("path_length")).distinct()
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("keys", _keys(shapes.collect()))
    if rules.count() <= max_rules:
        stored = rules.select("rule", F.xxhash64("rule").alias("digest")).orderBy("digest").collect()
        judged = _look_up(urls, _write_index(pages.sparkSession, stored))
    else:
        judged = _join(urls, rules)
    return judged.join(rules, "rule", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
