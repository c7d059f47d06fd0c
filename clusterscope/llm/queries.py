"""The operators applied to the tables of an export folder, each as (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clusterscope.llm import (
    chat,
    decontaminate,
    html_text,
    lattice,
    line_dedup,
    mixing,
    ranked_search,
    simhash,
    token_files,
    toxicity,
    whitening,
)
from clusterscope.plans.storage import job_dir

TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int):
    """A fixed fold of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near copies among the embeddings of each label."""
    found = lattice.link_vectors(_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def near_duplicate_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                        "component_id")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Checksums of formatted conversations, taken from what a reader of the format gets back."""
    out = (chat.format_conversations(turns)
           .withColumn("turns", chat.parse(F.col("formatted")))
           .withColumn("learned", chat.learned_text(F.col("formatted"), F.col("loss"))))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                      F.sha2(spoken, 256).alias("turns_sha256"),
                      F.length("learned").cast("long").alias("loss_chars"),
                      F.sha2("learned", 256).alias("loss_sha256"),
                      F.length("formatted").cast("long").alias("formatted_chars"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated so that each source has a share by the root of its size."""
    docs = _table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.even_weights(docs), copy_column="copy")


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all texts to token files, and return the place, length and checksum of
    each document as read back. ``tokenizer`` defaults to a file in ``TOKENIZER_DIR``."""
    spark = docs.sparkSession
    target = job_dir(spark, "tokens")
    token_files.write_token_files(
        docs, target, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID,
        by_word=True)
    return token_files.read_token_files(spark, target, digest=True)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids."""
    return token_digests(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document that holds a benchmark item, with the place of the passage."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"),
                                    _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the ids are never learned from."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(_fold(5) != 0))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten documents or more share: how many lines it
    had and lost, and a checksum of what stays."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The leading 16 whitened components of every usable embedding. A deviation too large for a
    long is NULL."""
    found = whitening.whiten(_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
