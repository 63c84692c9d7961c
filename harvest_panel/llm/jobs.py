"""Corpus jobs over an input folder: ``(spark, base_dir) -> DataFrame``, each on its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvest_panel.llm.archives import read_archives, write_archives
from harvest_panel.llm.language import identify_languages
from harvest_panel.llm.mixing import mix_sources
from harvest_panel.llm.near_duplicates import near_duplicates
from harvest_panel.llm.packing import pack_sequences
from harvest_panel.llm.pieces import decode_pieces, default_piece_model, encode_pieces, read_piece_model
from harvest_panel.llm.quality import judge_by_host
from harvest_panel.llm.repeated_passages import remove_repeated_passages
from harvest_panel.llm.secret_scan import find_secrets, learn_secrets
from harvest_panel.llm.tables import bound_text_batches
from harvest_panel.llm.toxicity import score_toxicity
from harvest_panel.llm.vectors import integer_vector, nearest_by_score
from harvest_panel.sources.tables import read_table


def id_bucket(column: str, buckets: int) -> Column:
    """A stable bucket of an id, by which rows are held out from training."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % buckets, F.lit(-1))


def read_texts(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table with long texts."""
    bound_text_batches(spark)
    return read_table(spark, base_dir, name)


def host_quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, by its own text and by its host's."""
    return judge_by_host(read_texts(spark, base_dir, "documents"))


def source_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken from every document when the sources are mixed to weights 1, 2, 3, repeating."""
    return mix_sources(read_texts(spark, base_dir, "documents"))


def language_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, from profiles of the three quarters that aren't held out."""
    docs = read_texts(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_bucket("doc_id", 4) == 2
    found = identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), docs.where(~held_out))
    return found.select(
        "doc.doc_id", "doc.held_out", F.col("prediction.lang").alias("lang_pred"), F.col("prediction.score").alias("score")
    )


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, linked at 80 % of their two-word shingles."""
    return near_duplicates(read_texts(spark, base_dir, "documents"), words_per_shingle=2, percent=80)


def vector_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others, exactly."""
    rows = read_table(spark, base_dir, "embeddings")
    return nearest_by_score(rows.select("vec_id", integer_vector("embedding").alias("vector"), (F.col("vec_id") % 100 == 0).alias("asks")))


def packed_tokens_job(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """All documents as token ids in packed training rows; ids are uint32 if the vocabulary has more than 65,536 pieces."""
    docs = read_texts(spark, base_dir, "documents")
    model = read_piece_model(model_path or default_piece_model())
    return pack_sequences(docs.select("doc_id", encode_pieces(model, "text").alias("ids")), wide=len(model.spelling_size) > 1 << 16)


def piece_encoding_job(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, and the text decoded from them."""
    docs = read_texts(spark, base_dir, "documents")
    model = read_piece_model(model_path or default_piece_model())
    encoded = docs.select("doc_id", encode_pieces(model, "text").alias("ids"))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), decode_pieces(model, "ids").alias("decoded"))


def web_archive_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as it stands in archives written from the table and read back."""
    records = read_archives(*write_archives(read_texts(spark, base_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, from the labels of the four fifths that aren't held out."""
    docs = read_texts(spark, base_dir, "documents").select("doc_id", "text")
    held_out = id_bucket("doc_id", 5) == 0
    found = score_toxicity(docs, read_table(spark, base_dir, "labels").where(~held_out))
    found = found.select("doc.doc_id", "score").select("doc_id", held_out.alias("held_out"), "score")
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secrets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every candidate secret of the documents, where it stands and whether the forest takes it for one."""
    docs = read_texts(spark, base_dir, "documents").select("doc_id", "text", "source")
    found = docs.select("doc_id", F.explode(find_secrets(learn_secrets(docs), "text", "source")).alias("f"))
    return found.select("doc_id", "f.*", (F.col("f.probability") >= 0.5).alias("is_secret"))


def repeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the 200-byte passages that stand anywhere else too."""
    found = remove_repeated_passages(read_texts(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
