"""Corpus processing jobs. Each takes a SparkSession and a folder of Parquet tables, and processes its full input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.llm.chunk_dedup import remove_repeats
from waypost.llm.extraction import train_labeller
from waypost.llm.kd_search import quantise_vector, top_inner_products
from waypost.llm.language_model import in_fold, train_language_model
from waypost.llm.mixing import CorpusMix, MixConfig, cycling_weights
from waypost.llm.order_minhash import OrderMinHash
from waypost.llm.sentence_pieces import PieceCodec, load_vocabulary
from waypost.llm.simhash import SimHash
from waypost.llm.toxicity import SeverityModel, fit_severity
from waypost.llm.url_rules import ALLOW, BLOCK, judge_urls, create_rule_table

# Production settings shared by these jobs and the corpus pipeline.
MIX_CONFIG = MixConfig(cycling_weights([5, 2, 1]), share=1.0, max_epochs=3)
NEAR_DUPLICATES = SimHash(shingle_words=3, max_distance=2)
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def train_severity_model(spark: SparkSession, folder: str) -> SeverityModel:
    """Train a toxicity model on the labelled documents in ``folder``, with three severity grades above non-toxic."""
    labels_df = read_table(spark, folder, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return fit_severity(read_table(spark, folder, "documents"), labels_df, subgrades=3)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report what was removed."""
    return remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    return CorpusMix(read_table(spark, folder, "documents"), MIX_CONFIG).usage()


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text from each page, removing markup and boilerplate."""
    pages_df = read_table(spark, folder, "pages")
    return train_labeller(pages_df).extract(pages_df)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's Order MinHash fingerprint. Fingerprint similarity decreases with edit distance."""
    return (
        OrderMinHash()
        .with_fingerprints(read_table(spark, folder, "documents"))
        .select("doc_id", "fingerprint")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected severity, from 0 to 3, and the resulting ``toxic`` flag."""
    scored_df = train_severity_model(spark, folder).score(
        read_table(spark, folder, "documents")
    )
    return scored_df.select("doc_id", "severity", "toxic")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under a language model trained on six of seven folds."""
    docs_df = read_table(spark, folder, "documents")
    is_held_out = in_fold(2, 7)
    model = train_language_model(docs_df.filter(~is_held_out))
    return model.score(docs_df).select(
        *("doc_id", is_held_out.alias("held_out"), "n_tokens", "n_known"),
        *(
            F.lit(model.train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        ),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding, find the top five others by inner product, after quantising to steps of 1/256."""
    vectors_df = read_table(spark, folder, "embeddings").select(
        "vec_id", quantise_vector("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors_df.filter("vec_id % 50 = 0"), vectors_df, k=5)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    return judge_urls(
        read_table(spark, folder, "pages"), create_rule_table(spark, URL_RULES)
    )


def sampled_pieces(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and check that it decodes to the original text."""
    return PieceCodec(load_vocabulary(model_path)).encode(
        read_table(spark, folder, "documents")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    return NEAR_DUPLICATES.components(read_table(spark, folder, "documents"))


JOBS = (
    substring_dedup,
    source_mix,
    main_texts,
    document_fingerprints,
    toxicity_scores,
    language_model_scores,
    nearest_embeddings,
    url_verdicts,
    sampled_pieces,
    near_duplicate_groups,
)
