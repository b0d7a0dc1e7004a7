"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes (spark, docs, sf_dir), where
``docs`` is what the stage before has kept, and returns documents in the same
columns; the last returns the packed pieces.  ``run`` applies them to the
``documents`` table of a folder and writes each result before the next stage reads
it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affil.llm.bpe import tokenizer_file
from affil.llm.decontamination import contaminated
from affil.llm.packing import pack_documents
from affil.llm.quality_rules import judge_quality
from affil.llm.similar_documents import similar_documents
from affil.llm.suffix_dedup import remove_repeated_passages
from affil.llm.tables import stored

# The byte-level vocabulary's end-of-text token.
END_OF_TEXT = 50256


def reject_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are too short or mostly repeat themselves."""
    return judge_quality(docs).where("kept").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    others = similar_documents(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; drops documents left blank."""
    kept = remove_repeated_passages(docs, as_text=True)
    return (kept.withColumns({"text": F.col("kept"), "n_chars": F.length("kept").cast(docs.schema["n_chars"].dataType)})
            .where(F.trim("kept", F.lit(" \t\n\x0b\f\r")) != "").select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    found = contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the tokens of what is left into sequences of 4096."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=END_OF_TEXT)


STAGES = [
    ("quality_rules", reject_repetitive),
    ("similar_documents", keep_one_of_similar),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
