"""Ready-made corpus jobs: each reads the tables of an input folder and returns a DataFrame.

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.contamination import find_items
from refinery.llm.near_fingerprints import group_near_copies
from refinery.llm.piece_codec import round_trip_pieces
from refinery.llm.pseudonyms import replace_personal_values
from refinery.llm.quality_rules import judge_quality
from refinery.llm.repeated_lines import drop_repeated_lines
from refinery.llm.repeated_passages import drop_repeated_passages
from refinery.llm.resampling import resample_to_target
from refinery.llm.secret_scan import BASE_RULES, find_secrets
from refinery.llm.token_counts import count_tokens
from refinery.llm.token_files import ids_crc32, read_token_files, write_token_files
from refinery.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from refinery.sources.storage import unique_root

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: Documents with at least this probability count as toxic.
TOXIC = 0.3


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as ORC token files and list each document's place, length and checksum from them."""
    files = unique_root(spark, "token-files")
    write_token_files(documents(spark, folder), tokenizer_path(WORD_TOKENIZER), files, end_id=1)
    return read_token_files(spark, files).select("doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), ids_crc32("ids").alias("ids_crc32"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text to SentencePiece ids, decode them, and return digests of both."""
    both = round_trip_pieces(documents(spark, folder), tokenizer_path(PIECE_MODEL))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash and the smallest document id of its near-duplicate class."""
    found = group_near_copies(documents(spark, folder), shingle=3, radius=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over 2,048 tokens."""
    return count_tokens(documents(spark, folder), tokenizer_path(WORD_TOKENIZER), limit=2048)


def held_out() -> Column:
    """The rows whose labels are never learned from: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, folder: str, most_labels: int = 200_000) -> ToxicityModel:
    """Fit the toxicity model on all labelled documents that aren't held out.

    With more labels than ``most_labels``, about so many are taken, by a hash of the id. That bound lets
    the labels go to every task, so that no text has to be shuffled.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()).select("doc_id", "toxic")
    share = min(1.0, most_labels / max(1, labels.count()))
    taken = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(1_000_000 * share))
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(taken), "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, and whether its label was held out."""
    docs = documents(spark, folder)
    found = score_toxicity(docs, toxicity_model(spark, docs, folder))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    return judge_quality(documents(spark, folder))


def personal_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with pseudonyms for its personal values.

    The key comes from the environment variable PSEUDONYM_KEY; without it, a new one is made, and
    values are linked within this run only.
    """
    return replace_personal_values(documents(spark, folder), os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(16))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of it that they contain."""
    return find_items(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier document has, equal or nearly so."""
    return drop_repeated_lines(documents(spark, folder)).select("doc_id", "text", "n_dropped")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words found elsewhere, and a digest of the rest."""
    found = drop_repeated_passages(documents(spark, folder), length=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: how many of each base kind, a digest of their places, and all places."""
    found, base = find_secrets(documents(spark, folder)), [r.kind for r in BASE_RULES]

    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(places(F.filter("secrets", lambda s: s.kind.isin(base))), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, base), digest, places(F.col("secrets")).alias("spans"))


def benchmark_like(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn for how much their words and word pairs resemble the benchmark's."""
    return resample_to_target(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), percent=25)
