"""Training data pipeline: filter documents by language and quality, deduplicate, mix sources and tokenize.

Each stage consumes the full output of the previous stage and fits any model it needs on that input. Every stage
except the last returns ``documents`` rows unmodified, including extra columns of any name. Texts are never
truncated, rows are not dropped for a null id, language or source, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.llm import jaccard_join, language, pieces, quality
from shelfwatch.llm.queries import PIECE_MODEL, plan_standard_mix
from shelfwatch.llm.support.tokens import get_tokenizer_path
from shelfwatch.sources.workspace import new_folder_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or, when language labels exist, match no known language.

    Texts tied between two languages are kept. Duplicate rows are either all kept or all dropped.
    """
    return language.filter_by_language(docs, language.fit_language_identifier(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or mostly boilerplate.

    Texts that are exactly 50% content are kept. Duplicate rows are either all kept or all dropped.
    """
    return quality.filter_by_quality(docs, quality.fit_line_model(docs))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target word share. Upsampled rows keep their id."""
    return plan_standard_mix(docs).mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece token ids. Null or empty text yields no tokens.

    Tie-breaking matches the SentencePiece library. Duplicate rows are each encoded.
    """
    return pieces.encode_pieces(
        docs, get_tokenizer_path(PIECE_MODEL), round_trip=False
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_per_class),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet in the shared workspace."""
    work_dir = new_folder_path(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
