"""Corpus preparation from raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is stored and reread
as the next stage's documents:

1. toxicity: documents scored toxic go.
2. near_duplicates: one document of each group of near copies stays.
3. repeated_text: strings of 250 bytes (some 45 words) that occur more than once are cut;
   documents that consist of nothing else go.
4. source_mix: sources are brought to their target sizes; a document that is used twice
   occurs twice.
5. packing: the pieces of every document in sequences of 2048 tokens.

In every stage a NULL text counts as empty: it is never toxic, near a copy or cut, has no size
in the mix and is packed as its closing token only. Rows with NULL ids go with the first stage, as
no decision about them could be told apart. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bonusguard.llm.jaccard_join import jaccard_join
from bonusguard.llm.packing import pack_documents
from bonusguard.llm.repeated_text import remove_repeated_text
from bonusguard.llm.source_mixing import mixed_documents
from bonusguard.llm.toxicity import toxicity
from bonusguard.session import discard, store, temporary_tables

# Passages of 50 words take about 300 bytes, those of short words 250.
REPEATED_BYTES = 250


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    scored = toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rejected = store(scored.filter("predicted = 1").select("doc_id"), "toxic")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    copies = store(jaccard_join(docs).filter("not kept").select("doc_id"), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A cut may split a character; what is left of it goes too."""
    cut = remove_repeated_text(docs, length=REPEATED_BYTES).filter("n_removed > 0")
    text = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    changed = store(cut.select("doc_id", text.alias("_cut")), "cut-texts")
    joined = docs.join(changed, "doc_id", "left").filter("_cut is null or _cut != ''")
    columns = {"text": F.coalesce("_cut", "text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.col("_cut").isNull(), F.col("n_chars")).otherwise(F.length("_cut"))
    return joined.withColumns(columns).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    taken = store(mixed_documents(docs).filter("copies > 0").select("doc_id", "copies"), "mix")
    repeated = docs.join(taken, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_text", without_repeated_text),
    ("source_mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        with temporary_tables() as keep:
            done = keep(store(stage(spark, docs, sf_dir), f"stage-{name}"))
        if hasattr(docs, "stored_at"):
            discard(docs)
        docs = done
    return STAGES[-1][1](spark, docs, sf_dir)
