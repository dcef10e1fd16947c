"""URL filtering: written rules first, then boosted trees over how an address looks."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm import boosting
from timberline.llm.samples import bounded_sample
from timberline.llm.text import read_table, utf8

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    """Holds for a host and all its subdomains, where the address's path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


SITE_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def with_url_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII lower case) and ``path`` of ``url``; both are empty for a null or without ``://``."""
    at = F.instr("url", "://")
    rest = F.when(at > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return pages.withColumns({
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    })


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, the first one if lengths tie; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def block_rates(judged: DataFrame, part: str, prior: float = 20.0) -> DataFrame:
    """For each value of ``part``: how many addresses have it, and the share that rules block.

    The share counts ``prior`` rows at one half, so that a rare value says little.
    """
    blocked = F.coalesce((F.col("found.verdict") == BLOCK).cast("double"), F.lit(0.0))
    return judged.groupBy(part).agg(
        F.log1p(F.count("*").cast("double")).alias(f"{part}_count"),
        ((F.sum(blocked) + prior / 2) / (F.count("found.verdict") + prior)).alias(f"{part}_rate"),
    )


STATISTICS = ["suffix_count", "suffix_rate", "section_count", "section_rate"]


def lexical_features(url: pa.Array, host: pa.Array, path: pa.Array) -> np.ndarray:
    """Lengths, depths, parameter counts, shares of kinds of characters and entropy of each address."""
    data, offsets = utf8(url)
    size, some = np.diff(offsets), np.maximum(np.diff(offsets), 1)

    def count(kind: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind)])
        return (total[offsets[1:]] - total[offsets[:-1]]).astype(float)

    row = np.repeat(np.arange(len(size)), size)
    seen, times = np.unique(row * 256 + data, return_counts=True)
    share = times / some[seen // 256]
    host_data, host_offsets = utf8(host)
    path_data, path_offsets = utf8(path)
    return np.stack([
        size,
        np.diff(host_offsets),
        np.diff(path_offsets),
        count(host_data == ord("."), host_data, host_offsets),
        count(host_data == ord("-"), host_data, host_offsets),
        count(path_data == ord("/"), path_data, path_offsets),
        count(np.isin(data, [*b"?&"]), data, offsets),
        count(data == ord("="), data, offsets),
        count((data >= 48) & (data <= 57), data, offsets) / some,
        count((host_data >= 48) & (host_data <= 57), host_data, host_offsets) / np.maximum(np.diff(host_offsets), 1),
        np.bincount(seen // 256, -share * np.log2(share), len(size)),
    ], axis=1)


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES, most_rows: int = 40_000) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url): page_id, host, path, rule, verdict and score.

    The longest fitting rule decides.  All other addresses go to trees trained on the
    addresses that rules decide (at most about ``most_rows`` of them, chosen by hash);
    their other inputs are counted over all rows: how frequent the domain's suffix and
    the path's first section are, and how often rules block them.  ``score`` is the
    probability of a block; 0.5 or more blocks.  When no rule decides any address,
    nothing can be learnt and all are allowed.  A null address is judged like an empty one.
    """
    parts = with_url_parts(pages.select("page_id", "url"))
    judged = parts.withColumns({
        "found": longest_rule(F.col("host"), F.col("path"), rules),
        "suffix": F.substring_index("host", ".", -1),
        "section": F.regexp_extract("path", r"^/*([^/]*)", 1),
    })
    known = judged.join(block_rates(judged, "suffix"), "suffix").join(block_rates(judged, "section"), "section")
    features = F.arrow_udf(_feature_column, "array<double>")("url", "host", "path", *STATISTICS)
    sample = bounded_sample(known.where("found is not null"), "url", most_rows)
    rows = sample.select((F.col("found.verdict") == BLOCK).cast("double").alias("label"), features.alias("features")).toArrow()
    y = rows["label"].to_numpy()
    model = None
    if len(y):
        x = np.array(rows["features"].to_pylist())
        order = np.lexsort([*x.T, y])
        model = boosting.fit(x[order], y[order])

    def judge(url: pa.Array, host: pa.Array, path: pa.Array, *statistics: pa.Array) -> pa.Array:
        return pa.array(np.zeros(len(url)) if model is None else model.predict(_features(url, host, path, *statistics)))

    scored = known.withColumn("score", F.arrow_udf(judge, "double")("url", "host", "path", *STATISTICS))
    learnt = F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", learnt).alias("verdict"), "score",
    )


def _features(url: pa.Array, host: pa.Array, path: pa.Array, *statistics: pa.Array) -> np.ndarray:
    return np.column_stack([lexical_features(url, host, path), *(s.to_numpy(zero_copy_only=False) for s in statistics)])


def _feature_column(*columns: pa.Array) -> pa.Array:
    values = _features(*columns)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)), values.ravel())


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the site rules, or of the model where none fits, for every page address."""
    return filter_urls(read_table(spark, data_dir, "pages"))
