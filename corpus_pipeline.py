"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``: the documents that the stage
before it kept, and the folder of the corpus for labels and benchmark items.
All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlane.llm.decontaminate import without_benchmark
from statlane.llm.jaccard_join import link_documents
from statlane.llm.packing import pack_documents
from statlane.llm.storage import stored
from statlane.llm.suffix_dedup import repeats_removed, text_key
from statlane.llm.tokens import tokenizer_file
from statlane.llm.toxicity import severity, toxicity_model
from statlane.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not; null and empty texts stay."""
    model = toxicity_model(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return docs.where(F.element_at(severity(model, F.col("text"))["above"], 1) < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id.

    Each row counts for itself, as ids may repeat or be missing; rows without
    an id come last.  Documents without words belong to no group and stay.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    groups = stored(link_documents(rows, "__row").select("__row", "component_id"), "near-duplicate-groups")
    members = rows.select("__row", "doc_id").join(groups, "__row")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")
    first = members.groupBy("component_id").agg(F.min(order)["__row"].alias("__first"), F.count("*").alias("n"))
    others = groups.join(first.where("n > 1"), "component_id").where("__row != __first").select("__row")
    return rows.join(others, "__row", "left_anti").select(*(rows[c] for c in docs.columns))


#: Passages of so many bytes are cut if they repeat: fewer than fifty words of prose.
PASSAGE = 200


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut long passages that occur more than once, and drop documents of which nothing is left.

    A character that a passage's edge cuts through goes too.
    """
    left = repeats_removed(docs, window=PASSAGE, whole_characters=True).select(
        F.col("text_key").alias("__key"), F.col("kept").cast("string").alias("__rest")
    )
    joined = docs.join(left, text_key("text") == left["__key"], "left").where("__key IS NULL OR trim(__rest) != ''")
    text = F.when(F.col("__key").isNotNull(), F.col("__rest")).otherwise(docs["text"])
    changed = {"text": text}
    if "n_chars" in docs.columns:
        n = F.char_length(text).cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.col("__key").isNotNull(), n).otherwise(docs["n_chars"])
    return joined.select(*(changed[c].alias(c) if c in changed else docs[c] for c in docs.columns))


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return without_benchmark(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and place it in sequences of 1,024 token ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the corpus's documents; each starts from the files that the one before it wrote."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
