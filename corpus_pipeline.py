"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. Its result
is materialized as Parquet in the shared directory, so losing an executor recomputes at most part of
one stage. All stages but the last preserve the `documents` columns, including any extra ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.ngram_jaccard import JaccardJoin
from erario.llm.quality_rules import filter_by_quality, learn_quality_rules
from erario.llm.queries import build_packing_plan, read_corpus_table
from erario.llm.secret_scans import redact_secrets
from erario.operators.reuse import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass both the fixed quality rules and those learned from `labels`.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    rules = learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, rules)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest `doc_id` in each near-duplicate cluster.

    Clusters use five-word shingles and a Jaccard similarity threshold of 0.8. Duplicate rows are
    kept once. Texts that are null or have no words belong to no cluster and are kept.
    """
    return JaccardJoin(docs, width=5, percent=80).deduplicated()


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and recompute `n_chars` for the redacted rows.

    Rows without secrets, including those with null or empty text, are returned unchanged.
    """
    scanned = redact_secrets(docs.select(F.struct("*").alias("row"), "text"))
    row, text = F.col("row"), F.col("text")
    redacted = row.withField("text", text)
    if "n_chars" in docs.columns:
        redacted = redacted.withField("n_chars", F.length(text))
    output_row = F.when(text != row["text"], redacted).otherwise(row)
    return scanned.select(output_row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a 2048-token sequence.

    Null or empty text yields only the end token. Duplicate rows are packed separately.
    """
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scans", redact),
    ("best_fit_packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
