"""From raw documents to token ids, in stages that each read what the stage before has kept.

A stage takes (spark, docs, base_dir) and returns a DataFrame. All but the
last return the columns of ``documents``, so stages can be left out or run
alone. Between stages the rows are written as Parquet to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvest_panel.llm.language import UNDETERMINED, identify_languages
from harvest_panel.llm.mixing import mixed_documents
from harvest_panel.llm.near_duplicates import near_duplicates
from harvest_panel.llm.pieces import default_piece_model, encode_and_compare, read_piece_model
from harvest_panel.llm.secret_scan import learn_secrets, mask_secrets
from harvest_panel.llm.tables import bound_text_batches, stored
from harvest_panel.sources.tables import read_table

#: A text that shares less than this with every language's profile is in none of them.
LEAST_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts in none of the corpus's languages, and name the language where it was missing."""
    bound_text_batches(spark)
    found = identify_languages(docs, docs)
    known = (F.col("prediction.lang") != UNDETERMINED) & (F.col("prediction.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(
        *[F.coalesce("doc.lang", "prediction.lang").alias("lang") if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns]
    )


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of near-duplicate documents only the one with the smallest id stays; rows without an id all stay.

    Rows that share an id but not their text all stay with it. Of rows equal in
    both, the one with the smallest other columns stays.
    """
    bound_text_batches(spark)
    kept = stored(near_duplicates(docs).where("kept and doc_id is not null").select("doc_id"), "kept_ids")
    others = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")])
    named = docs.join(kept, "doc_id", "left_semi").groupBy("doc_id", "text").agg(F.min(others).alias("others"))
    return named.select("doc_id", "text", "others.*").select(docs.columns).union(docs.where("doc_id is null"))


def mask_found_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace passwords, tokens and keys in the texts by a mask."""
    bound_text_batches(spark)
    masked = docs.withColumn("text", mask_secrets(learn_secrets(docs), "text", "source"))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and drop documents until the sources' words stand in their target proportions."""
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Each document's piece ids, and whether they decode to exactly its text."""
    bound_text_batches(spark)
    model = read_piece_model(default_piece_model())
    encoded = docs.select("doc_id", "lang", "source", encode_and_compare(model, "text").alias("e"))
    return encoded.select("doc_id", "lang", "source", "e.ids", F.size("e.ids").alias("n_ids"), F.col("e.exact").alias("decodes_exactly"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", mask_found_secrets),
    ("mixing", mix_to_weights),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"pipeline_{name}")
    return docs
