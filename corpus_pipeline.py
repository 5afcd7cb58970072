"""Corpus preprocessing pipeline: toxicity filtering, deduplication, source mixing and tokenization.

Each stage takes a SparkSession, the output of the previous stage and the input table directory.
All stages but the last return exactly the ``documents`` columns. Null and empty texts are never flagged as toxic,
are near duplicates of each other and contribute no words to the mix. Empty input yields empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.llm.chunk_dedup import remove_repeats
from waypost.llm.mixing import CorpusMix
from waypost.llm.queries import (
    MIX_CONFIG,
    NEAR_DUPLICATES,
    read_table,
    train_severity_model,
)
from waypost.llm.sentence_pieces import PieceCodec, load_vocabulary
from waypost.sources.workspace import materialize, tidied

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a model trained on the labelled documents in ``sf_dir``. Other rows are unchanged."""
    return train_severity_model(spark, sf_dir).keep_clean(
        docs.select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id in each group."""
    return NEAR_DUPLICATES.deduplicate(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each long passage. No rows are dropped; texts with a null id are unchanged."""
    return _recompute_n_chars(remove_repeats(docs.select(*DOCUMENT_COLUMNS)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its target size, with up to three full or partial copies of a row."""
    return _recompute_n_chars(
        CorpusMix(docs.select(*DOCUMENT_COLUMNS), MIX_CONFIG).documents()
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as sampled SentencePiece ids and verify the round trip. Null text yields null ids."""
    return PieceCodec(load_vocabulary()).encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


@tidied
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
