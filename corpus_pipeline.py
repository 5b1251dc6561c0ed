"""Training corpus pipeline: language identification, deduplication, source mixing and tokenization.

Each stage consumes the full output of the previous stage. Results are materialized as Parquet in the shared
folder, so losing an executor requires recomputing at most part of one stage. The first three stages preserve
their input columns, regardless of name, and every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.llm.language import filter_by_language_score, train_filter
from fieldtally.llm.minhash import drop_near_duplicates
from fieldtally.llm.mixing import resample
from fieldtally.llm.queries import encode_and_decode, standard_mixture
from fieldtally.runtime import materialize
from fieldtally.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language filter on rows labeled with `lang`, and drop documents not mainly in one of those languages.

    Null texts and texts without letters are dropped. Rows with a null `lang` or id are scored on their text
    as usual, and duplicate rows are all kept or all dropped.
    """
    return filter_by_language_score(docs, train_filter(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using 5-word shingles and a similarity threshold of 0.8.

    Duplicate rows are kept once. Rows without words or without an id never match and are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to four times so that sources and text categories match their target weights.

    Rows without a source are grouped as one source. Null text has no tokens, and duplicate rows count separately.
    """
    classifier, _, mixture = standard_mixture(docs, sf_dir)
    return resample(docs, classifier, mixture)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Null text is treated as empty."""
    return encode_and_decode(docs)


STAGES = [
    ("language_id", identify_language),
    ("minhash_near_dedup", deduplicate),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
