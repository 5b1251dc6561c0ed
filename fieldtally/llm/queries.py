"""Queries that apply each operator to its full input table, as functions of `(spark, data_dir)`.

`data_dir` contains `documents.parquet`, `embeddings.parquet` and `labels.parquet`. Vocabulary files are
read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable. Queries that write
token files use a new scratch folder. To keep the files, call the operator directly with an output folder.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.llm import bpe
from fieldtally.llm.domains import DomainClassifier, train_classifier
from fieldtally.llm.embedding_duplicates import find_near_duplicate_vectors
from fieldtally.llm.language import identify_languages, train_filter
from fieldtally.llm.language_model import score_documents, train_language_model
from fieldtally.llm.licenses import scan_licenses
from fieldtally.llm.minhash import MinHashSettings, find_near_duplicates
from fieldtally.llm.mixing import (
    Mixture,
    with_sampling_rates,
    fit_mixture,
    profile_documents,
    temperature_weights,
)
from fieldtally.llm.token_counts import count_document_tokens
from fieldtally.llm.token_planes import read_token_planes, write_token_planes
from fieldtally.llm.tokenizing import TextEncoder
from fieldtally.llm.top_k import quantize, top_inner_products
from fieldtally.runtime import create_scratch_folder
from fieldtally.sources.tables import table_path

# Target proportion of each domain in the mixture.
DOMAIN_WEIGHTS = {"clean": 0.95, "low_quality": 0.05, "toxic": 0.0}
END_OF_TEXT = 50256


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.8 on two-word shingles."""
    return find_near_duplicates(
        _read_table(spark, data_dir, "documents"), MinHashSettings(shingle_words=2)
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Export the corpus as flat token files, and count each document's tokens in them."""
    encoder = TextEncoder.from_file(
        _vocabulary_path(tokenizer_dir, "byte_bpe_50k.json"), END_OF_TEXT
    )
    return count_document_tokens(
        _read_table(spark, data_dir, "documents"),
        create_scratch_folder(spark, "tokens"),
        encoder,
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster, using a cosine similarity threshold of 0.9."""
    return find_near_duplicate_vectors(_read_table(spark, data_dir, "embeddings"))


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return encode_and_decode(
        _read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 20, return the top 20 others by inner product, quantizing to 1/64."""
    vectors = quantize(_read_table(spark, data_dir, "embeddings"), 64)
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and number of copies under `standard_mixture`."""
    classifier, profile, mixture = standard_mixture(
        _read_table(spark, data_dir, "documents"), data_dir
    )
    posteriors = F.map_from_arrays(F.lit(list(classifier.domains)), "membership")
    domain_cols = [
        F.coalesce(posteriors[domain], F.lit(0.0)).alias(f"p_{domain}")
        for domain in DOMAIN_WEIGHTS
    ]
    return with_sampling_rates(profile, mixture).select(
        "doc_id", "source", "n_tokens", *domain_cols, "rate", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out to measure accuracy."""
    documents = _read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(
        documents, train_filter(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    return scan_licenses(_read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and hidden Markov models. A fifth are held out."""
    documents = _read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=5)
    scores = score_documents(
        documents, train_language_model(documents.filter(~held_out))
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def token_plane_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Export the corpus as token planes, and read back each document's start offset, length and CRC-32."""
    encoder = TextEncoder.from_file(
        _vocabulary_path(tokenizer_dir, "byte_bpe_50k.json"), end_id=2
    )
    folder = create_scratch_folder(spark, "planes")
    write_token_planes(_read_table(spark, data_dir, "documents"), folder, encoder)
    tokens_df = read_token_planes(spark, folder, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def encode_and_decode(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256` (equal to the text's digest) and the packed `ids`."""
    vocabulary = bpe.Vocabulary.from_rank_file(
        _vocabulary_path(tokenizer_dir, "byte_bpe_50k.tiktoken")
    )
    return bpe.encode_and_decode(documents, vocabulary).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def standard_mixture(
    documents: DataFrame, data_dir: str
) -> tuple[DomainClassifier, DataFrame, Mixture]:
    """Fit a one-epoch mixture, weighting sources by the square root of their size and domains by `DOMAIN_WEIGHTS`.

    The domain classifier is trained on the `labels` table, ignoring labels whose nulls leave the domain undetermined.
    """
    domain_expr = """CASE WHEN toxic = 1 THEN 'toxic'
        WHEN toxic = 0 AND quality = 1 THEN 'clean'
        WHEN toxic = 0 AND quality = 0 THEN 'low_quality' END AS domain"""
    labels = _read_table(documents.sparkSession, data_dir, "labels").selectExpr(
        "doc_id", domain_expr
    )
    classifier = train_classifier(documents, labels)
    profile = profile_documents(documents, classifier)
    domain_weights = [DOMAIN_WEIGHTS.get(name, 0.0) for name in classifier.domains]
    return (
        classifier,
        profile,
        fit_mixture(profile, temperature_weights(profile), domain_weights),
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _vocabulary_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
