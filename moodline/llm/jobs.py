"""The operators of this package applied to whole tables of a data folder.

Each job takes the Spark session and a folder with one ``<table>.parquet`` per
table.  Files of tokenizers come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm import (decontamination, near_vectors, piece_codec, pseudonyms, quality, repeats, shingle_join,
                          source_divergence, token_blocks, token_counts, vector_codes, vector_search, wrappers)
from moodline.llm.batches import read_corpus_table, tokenizer_file
from moodline.session import run_dir, stored

PIECE_MODEL = "piece_bpe_32k.model"
WORD_MODEL = "word_bpe_49k.json"
END_ID = 1
#: Pseudonyms stay linked between runs that use one key; set ``moodline.pseudonym.key`` in the session to own one.
PSEUDONYM_KEY = "moodline"


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get("moodline.pseudonym.key", PSEUDONYM_KEY)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut what stands earlier in the corpus out of every document and describe what stays."""
    return repeats.remove_repeats(read_corpus_table(spark, data_dir, "documents"))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return wrappers.extract_text(read_corpus_table(spark, data_dir, "pages"))


def write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as token ids in block files and return the index that reading them back gives."""
    path = run_dir(spark, "tokens")
    token_blocks.write_tokens(read_corpus_table(spark, data_dir, "documents"), tokenizer_file(WORD_MODEL), path, END_ID)
    return token_blocks.read_token_index(spark, path)


def fit_quality(spark: SparkSession, features: DataFrame, data_dir: str) -> quality.QualityModel:
    """Learn from the labels of documents that are not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    return quality.fit_quality(features.join(labels, "doc_id").where(~held_out()))


def held_out():
    """One document in five, by a checksum of its id, is kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and say whether it is held out."""
    features = stored(quality.text_features(read_corpus_table(spark, data_dir, "documents")), "features")
    model = fit_quality(spark, features, data_dir)
    scored = features.select("doc_id", held_out().alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.CUT).cast("int"))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into SentencePiece ids and decode them again."""
    return piece_codec.encode_pieces(read_corpus_table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document and mark those above 4096."""
    return token_counts.count_tokens(read_corpus_table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of every document that repeat ten words of a benchmark item, and name the items."""
    found = decontamination.find_leaks(
        read_corpus_table(spark, data_dir, "documents"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), "longest_match")


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings whose cosine is 0.9 or more and keep one of each group."""
    return near_vectors.near_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data in every document by pseudonyms; ``n_replaced`` counts them."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark), count="n_replaced")


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles have a Jaccard similarity of 0.9 or more."""
    return shingle_join.similar_texts(read_corpus_table(spark, data_dir, "documents"))


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far the sources of each language differ in their words, and name the words that set them apart."""
    return source_divergence.source_divergence(read_corpus_table(spark, data_dir, "documents"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five best matches among all embeddings for every fiftieth of them."""
    found = vector_search.largest_products(read_corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")


def encode_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress every embedding to four bytes, with its error and that of its label."""
    codes, books = vector_codes.compress_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    return vector_codes.with_label_error(codes).select(
        F.col("key").alias("vec_id"), F.concat_ws("", digits).alias("code"), "error", "label_error",
        F.lit(vector_codes.fingerprint(books)).alias("codebooks_sha256"))
