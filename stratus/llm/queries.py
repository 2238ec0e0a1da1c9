"""The operators applied to whole tables: each query takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.bpe import decode, encode, read_tokenizer
from stratus.llm.digests import compare_edits
from stratus.llm.language import fit_language, fold, identify_languages
from stratus.llm.lexical import rank_documents
from stratus.llm.link_trust import judge_urls
from stratus.llm.mixing import mix_sources
from stratus.llm.quality import fit_quality, score_quality
from stratus.llm.neighbours import nearest
from stratus.llm.ngram_join import similar_groups
from stratus.llm.repeats import remove_repeats
from stratus.llm.sharding import shard_documents
from stratus.llm.tables import read_table
from stratus.llm.toxicity import fit_toxicity, score_toxicity
from stratus.llm.whitening import whiten

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal size, with their slot in the shard."""
    sharded = shard_documents(read_table(spark, tables_dir, "documents"), 40)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that every document gives to a mix of the sources at weights 1, 2, 3 in turn."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), (1, 2, 3), 3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def token_ids(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's tokens, as digests of its ids and of the text decoded from them.

    ``tokenizer`` is a byte-level tokenizer file; by default the one in ``TOKENIZER_DIR``.
    """
    content = read_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    decoded = decode(encode(read_table(spark, tables_dir, "documents"), content), content)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def text_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document and of an edited copy, and how alike document, copy and next document are."""
    return compare_edits(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 3) != 1)
    scores = score_quality(docs, fit_quality(docs, labels.select("doc_id", F.col("quality").alias("label"))))
    return scores.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    net = fit_language(docs.where(fold("doc_id", 4) != 2))
    found = identify_languages(docs.select("doc_id", "text"), net)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.75 or more of their five-word shingles."""
    return similar_groups(read_table(spark, tables_dir, "documents"), words=5, percent=75)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that are left when passages of 50 words and more repeated from an earlier one are removed."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"), 50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by its host's standing among linked hosts."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    scores = score_toxicity(docs, fit_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label"))))
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that best match the terms of each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), 50)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 8 directions in which all of them vary most, at unit variance."""
    white = whiten(read_table(spark, tables_dir, "embeddings"), 8)
    return white.withColumn("deviation", F.expr("try_cast(deviation as long)"))
