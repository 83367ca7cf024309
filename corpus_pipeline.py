"""Documents to training data: good text, without copies and benchmark items, mixed by source, as token files.

``run`` applies the stages one after the other.  Each stage's result is written as Parquet and read
again, so that a later failure repeats no earlier stage and lineages stay short."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.decontamination import without_benchmark
from ledgerloom.llm.files import new_folder
from ledgerloom.llm.frames import small_batches
from ledgerloom.llm.jaccard_join import one_of_each
from ledgerloom.llm.mixing import mixed_documents
from ledgerloom.llm.quality import good_documents
from ledgerloom.llm.token_files import default_tokenizer, encoded_documents


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that read unlike good text; ``labels`` says what good text is."""
    small_batches(spark)
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id."""
    small_batches(spark)
    return one_of_each(docs)


def leave_out_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain an item of ``benchmark``."""
    small_batches(spark)
    return without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents' token ids to compressed files; return each document's place in them."""
    small_batches(spark)
    return encoded_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark decontamination", leave_out_benchmark),
    ("source mix", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``; return the last one's result."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
