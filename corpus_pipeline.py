"""From raw documents to token ids, in stages that each work on what the one before kept.

Every stage is written as Parquet and read again, so a lost executor or a restart costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import jobs
from refinery.llm.contamination import find_items
from refinery.llm.near_fingerprints import group_near_copies
from refinery.llm.piece_codec import encode_pieces
from refinery.llm.repeated_lines import drop_repeated_lines
from refinery.llm.toxicity import drop_toxic
from refinery.sources.storage import unique_root


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with the whole row in ``given``, so that no input column clashes with a new one.

    ``row`` tells rows apart where ids are missing or repeated; only equal rows share it.
    """
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"), F.struct("*").alias("given"))


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that aren't toxic, by a model fitted on the labelled ones; null texts stay."""
    return drop_toxic(docs, jobs.toxicity_model(spark, docs, sf_dir), most=jobs.TOXIC)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, less the lines that an earlier document has; null texts stay null."""
    kept = drop_repeated_lines(_packed(docs))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[changed.get(c, F.col("given")[c]).alias(c) for c in docs.columns])


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of the smallest id in each class of near copies; of equal rows, one.

    Documents without words, null texts included, are one class. Null ids come after all others.
    """
    named = _packed(docs)
    place = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), "row")
    classes = group_near_copies(named.select(place.alias("place"), "text"), shingle=3, radius=2, id_column="place")
    first = classes.where("place = component_id").select("place.row").distinct()
    return named.join(first, "row", "left_semi").dropDuplicates(["row"]).select("given.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that contain no benchmark item; null texts contain none."""
    named = _packed(docs)
    leaks = find_items(named, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_column="row").select("row").distinct()
    return named.join(leaks, "row", "left_anti").select("given.*")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document; none for a null text."""
    return encode_pieces(docs, jobs.tokenizer_path(jobs.PIECE_MODEL))


STAGES = [
    ("toxicity", without_toxic),
    ("repeated_lines", without_repeated_lines),
    ("near_copies", one_of_near_copies),
    ("benchmark", without_benchmark),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    docs, folder = jobs.documents(spark, sf_dir), unique_root(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
