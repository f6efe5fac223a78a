"""Ready-made jobs over the tables of a data folder, with the settings meant for production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm import byte_bpe, decontamination, language_model, near_duplicates, packing, passages, quality_classifier, quality_rules, secret_scan, token_files, vector_search, whitening
from matchlens.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each text's token ids and of the text decoded from them."""
    return byte_bpe.round_trip_digests(documents(spark, data_dir))


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all texts as files of token ids and list what the files hold."""
    return token_files.token_file_index(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4,096 tokens."""
    return packing.pack_documents(documents(spark, data_dir))


def fold(parts: int):
    """A fixed number from 0 up to ``parts`` for each doc_id, to hold documents out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; a third of the labels is held out to judge the scores."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = quality_classifier.fit_quality_model(docs, labels.where(fold(3) != 1))
    scored = quality_classifier.classify_quality(docs, model)
    return scored.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "score", "predicted")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credentials in all documents."""
    return secret_scan.scan_secrets(documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide for every document whether to keep it, by fixed limits and boosted trees."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return quality_rules.apply_quality_rules(docs, quality_rules.fit_quality_trees(docs, labels))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth vector, by integer inner product."""
    return vector_search.search(spark.read.parquet(table_path(data_dir, "embeddings")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document repeats, in strings of 50 bytes, of documents before it."""
    return passages.repeated_passages(documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model; a fifth of them is held out from its counts."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(fold(5) == 1, F.lit(False))
    scored = language_model.score_texts(docs, language_model.fit(docs.where(~held_out)))
    return scored.withColumn("held_out", held_out)


def near_duplicates_by_three_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share 85 of 100 shingles of three words."""
    return near_duplicates.near_duplicate_groups(documents(spark, data_dir), words=3, percent=85)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding, in 64ths."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return whitening.whiten_vectors(whitening.integer_vectors(vectors))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words inside passages of ten words that benchmark items hold."""
    found = decontamination.benchmark_passages(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
