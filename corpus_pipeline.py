"""From raw documents to packed training sequences: five stages, each working on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm import language_id, packing, quality, simhash_dedup, suffix_dedup
from timberline.llm.scratch import Scratch
from timberline.llm.text import read_table, tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter.

    Any other text counts as written in the nearest labelled language, so one in an
    unknown language stays.  If no document has a labelled language, all with a letter stay.
    """
    model = language_id.train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    lang = language_id.detect_language(F.col("text"), model)["lang"]
    return docs.where(lang != language_id.UNKNOWN)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely good than bad by the quality labels."""
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= 0.5)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest doc_id.

    Among rows with that doc_id, or if no row of the group has one, the text with the
    smallest SHA-256 stays.  A null text counts as empty.
    """
    mark = F.sha2(F.coalesce("text", F.lit("")), 256).alias("mark")
    rows = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", mark)
    groups = simhash_dedup.near_duplicate_groups(docs.select("doc_id", "text", mark), Scratch(spark, "simhash"), carried=("mark",))
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "mark")
    first = groups.groupBy("root").agg(F.min(order).alias("first")).select("first.doc_id", "first.mark")
    same = rows.doc_id.eqNullSafe(first.doc_id) & (rows.mark == first.mark)
    return rows.dropDuplicates(["doc_id", "mark"]).join(first, same, "left_semi").select("document.*")


def without_earlier_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 50 bytes and more that an earlier document holds; a character cut in two becomes U+FFFD."""
    found = suffix_dedup.cut_earlier_strings(docs, Scratch(spark, "strings"))
    text = F.make_valid_utf8(F.col("cut.kept").cast("string"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.select(*(new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all that is left into sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_file(packing.VOCABULARY))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated strings", without_earlier_strings),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; every stage's result is written and read back before the next."""
    scratch, docs = Scratch(spark, "pipeline"), read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = scratch.keep(name.replace(" ", "-"), stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
