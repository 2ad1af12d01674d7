"""From raw documents to a training corpus, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that its
predecessor kept.  ``run`` writes every stage's result to the shared folder
and reads it back for the next one, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomeflow.llm.decontaminate import contaminated
from tomeflow.llm.jobs import pseudonym_key, sentencepiece_model, table
from tomeflow.llm.languages import identify_languages, language_profiles
from tomeflow.llm.ngram_join import similar_documents
from tomeflow.llm.pseudonyms import pseudonymise
from tomeflow.llm.sentencepiece_tokens import encode_texts
from tomeflow.llm.tables import free_name, numbered, without_rows
from tomeflow.session import fresh_work_dir, store, tune


def folded(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, so that an operator's new columns clash with none of the row's."""
    return docs.select(F.struct("*").alias("doc"), "text")


def unfold(result: DataFrame, columns: list[str], **new: Column) -> DataFrame:
    """The row's columns again, some of them with new values."""
    return result.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects documents without a letter; ``lang`` becomes the language found.

    Where no text has a label there is nothing to learn from, and ``lang`` stays null.
    """
    profiles, letters = language_profiles(docs), docs.where(F.col("text").rlike(r"\p{L}"))
    if not profiles:
        return letters
    return unfold(identify_languages(folded(letters), profiles), docs.columns, lang=F.col("lang_pred"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that chains of near copies connect, the one with the smallest id stays.

    Rows repeated with their id are copies too; a null id comes after all others.
    """
    row, folder = free_name(docs, "row"), fresh_work_dir(spark, "near-copies")
    rows = numbered(docs, row)
    ids = rows.select(F.col(row).alias("row"), "doc_id")
    groups = store(similar_documents(rows, row, n=5, percent=80).select(F.col(row).alias("row"), "component_id").join(ids, "row"), f"{folder}/groups")
    firsts = store(groups.groupBy("component_id").agg(F.count("row").alias("n"), F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first"))
                   .where("n > 1").select("component_id", F.col("first.row").alias("first")), f"{folder}/firsts")
    copies = store(groups.join(firsts, "component_id").where("row != first").select(F.col("row").alias(row)), f"{folder}/copies")
    return without_rows(rows, row, copies).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, edited copies included."""
    row = free_name(docs, "row")
    rows = numbered(docs, row)
    leaks = contaminated(rows, table(spark, sf_dir, "benchmark"), row).select(row).distinct()
    return without_rows(rows, row, store(leaks, f"{fresh_work_dir(spark, 'leaks')}/rows")).select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data gives way to pseudonyms; ``n_chars`` follows the text."""
    return unfold(pseudonymise(folded(docs), pseudonym_key()), docs.columns, text=F.col("text"), n_chars=F.length("text").cast("long"))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the SentencePiece ids of each text."""
    return encode_texts(docs, sentencepiece_model())


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs, folder = table(tune(spark), sf_dir, "documents"), fresh_work_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{folder}/{name.replace(' ', '-')}")
    return docs
