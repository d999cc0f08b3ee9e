"""Prepare the training corpus: clean, deduplicate, decontaminate, mix and encode the documents.

Each stage takes the documents that the stage before it kept, as ``(spark, docs, table_dir)``, and
returns a DataFrame. ``run`` writes the result of every stage as Parquet and reads it again, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm import queries
from dunlin.llm.decontamination import find_benchmark_text, holds_passage
from dunlin.llm.line_quality import clean_lines
from dunlin.llm.mixing import mix_sources
from dunlin.llm.shingle_join import similar_groups
from dunlin.llm.token_planes import read_token_planes, write_token_planes
from dunlin.llm.tokens import default_tokenizer_path
from dunlin.session import workspace
from dunlin.sources.tables import table_path


def quality(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Remove lines that fail the rules, and documents that are poor or lose too much text."""
    judged = clean_lines(docs).where("kept")
    cleaned = judged.withColumn("text", F.col("cleaned_text")).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep the document with the least id of every group of near copies.

    Copies are linked by a Jaccard similarity of 0.8 of their five-word shingles. Documents without
    an id cannot be told apart and stay; repeated rows of one document are reduced to one.
    """
    groups = similar_groups(docs, width=5, percent=80)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    known = docs.where("doc_id is not null").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return known.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def decontaminate(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Remove documents that hold a passage of the benchmark; a short answer alone is none."""
    benchmark = spark.read.parquet(table_path(table_dir, "benchmark"))
    return find_benchmark_text(docs, benchmark).where(~holds_passage()).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Write the token ids of the mix as byte planes, and describe each document from the files."""
    path = workspace(spark, "corpus-tokens")
    write_token_planes(docs, path, default_tokenizer_path())
    return read_token_planes(spark, path, with_ids=False)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix),
    ("token planes", encode),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    folder = workspace(spark, "corpus")
    docs = queries.documents(spark, table_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, table_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
