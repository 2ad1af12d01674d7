"""The operators applied to whole tables of a data folder, with production settings."""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeflow.llm.decontaminate import contaminated
from tomeflow.llm.languages import identify_languages, language_profiles
from tomeflow.llm.merkle import prove_rows, row_digest
from tomeflow.llm.neighbours import nearest
from tomeflow.llm.ngram_join import similar_documents
from tomeflow.llm.pseudonyms import pseudonymise
from tomeflow.llm.quality import fit_quality, score_quality
from tomeflow.llm.repeats import without_repeats
from tomeflow.llm.sentencepiece_tokens import encode_texts
from tomeflow.llm.token_links import link_tokens
from tomeflow.llm.top_products import highest_products
from tomeflow.llm.url_rules import Rule, judge_urls
from tomeflow.session import tune

URL_RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
             Rule("block", "net", "/es/"), Rule("block", "net", "/fr/")]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tune(spark).read.parquet(f"{data_dir}/{name}.parquet")


def share(id_column: str, parts: int) -> Column:
    """Part of the rows that an id belongs to, alike in every run."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % parts


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A file in ``folder``, or in that which the setting TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def sentencepiece_model(folder: str | None = None) -> bytes:
    return tokenizer_file("piece_bpe_32k.model", folder)


@cache
def pseudonym_key() -> str:
    """The secret key in PSEUDONYM_KEY; without it a random one, so that only pseudonyms of this process are linked."""
    return os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return encode_texts(table(spark, data_dir, "documents").select("doc_id", "text"), sentencepiece_model()).drop("text")


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return pseudonymise(table(spark, data_dir, "documents").select("doc_id", "text"), pseudonym_key())


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine in ten of their three-word sequences."""
    return similar_documents(table(spark, data_dir, "documents"), n=3, percent=90)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words or more that an earlier one has."""
    return without_repeats(table(spark, data_dir, "documents"), window=50)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from labels outside the held-out quarter."""
    docs, held_out = table(spark, data_dir, "documents").select("doc_id", "text"), share("doc_id", 4) == 2
    net = fit_quality(docs, table(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs.withColumn("held_out", held_out), net).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors to each hundredth one."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the four fifths that are not held out."""
    docs, held_out = table(spark, data_dir, "documents").select("doc_id", "text", "lang"), share("doc_id", 5) == 0
    profiles = language_profiles(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), profiles).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, edited copies included."""
    return contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the url rules on every page."""
    return judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def linked_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in every document."""
    return link_tokens(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), sentencepiece_model())


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proofs of all documents, where half of them have lost their line breaks since the manifest was made."""
    docs, columns = table(spark, data_dir, "documents"), ["doc_id", "source", "lang", "n_chars", "text"]
    joined = F.when(share("doc_id", 2) == 0, F.translate("text", "\n", "")).otherwise(F.col("text"))
    hashes = docs.select("doc_id", "source", row_digest(*map(F.col, columns)).alias("leaf"),
                         row_digest(*map(F.col, columns[:-1]), joined).alias("claim"))
    return prove_rows(hashes, "doc_id", "source", "leaf", "claim")


def highest_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for each fiftieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return highest_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
