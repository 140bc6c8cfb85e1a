"""Named queries for the corpus operators. Each takes a SparkSession and an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.block_max_search import build_block_index, quantize, search_top_k
from erario.llm.byte_pairs import with_round_trip
from erario.llm.license_scans import with_licenses
from erario.llm.ngram_jaccard import JaccardJoin
from erario.llm.packing import split_into_pieces, pack_pieces
from erario.llm.quality_rules import learn_quality_rules, with_quality_verdicts
from erario.llm.secret_scans import BASE_PATTERNS, with_secret_spans
from erario.llm.token_counts import with_token_counts
from erario.llm.url_filters import (
    ALLOW,
    BLOCK,
    UrlRule,
    build_host_edges,
    host_verdicts,
    select_seed_hosts,
    with_url_verdicts,
)
from erario.llm.workers import resolve_tokenizer_path

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `labels`, `pages` or `embeddings` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_token_counts(
        docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality rules from the labels and return each document's statistics and verdict."""
    docs = read_corpus_table(spark, data_dir, "documents")
    rules = learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    stat_names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return with_quality_verdicts(docs, rules).select(
        "doc_id",
        *(f"statistics.{name}" for name in stat_names),
        "base_failed",
        "kept",
        "rejected_by",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_round_trip(
        docs, resolve_tokenizer_path(RANKS, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "length(round_trip.ids) div 4 AS n_tokens",
        "sha2(round_trip.ids, 256) AS ids_sha256",
        "sha2(round_trip.decoded, 256) AS decoded_sha256",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(docs, width=4, percent=85).components()


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each piece a position in a 2048-token sequence, replacing its ids with a checksum."""
    pieces = split_into_pieces(docs, resolve_tokenizer_path(TOKENIZER, tokenizer_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packing plan for all documents."""
    return build_packing_plan(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, stride: int = 50
) -> DataFrame:
    """Run a top-k inner product search of all embeddings for each id divisible by `stride`."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return search_top_k(
        build_block_index(vectors), vectors.filter(F.col("vec_id") % stride == 0), k
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's comma-separated confirmed licenses and all its findings as JSON."""
    return with_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.size("findings").cast("long").alias("n_findings"),
        F.to_json("findings").alias("findings"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the base pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return with_secret_spans(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's propagated trust scores."""
    pages = read_corpus_table(spark, data_dir, "pages")
    hosts = host_verdicts(build_host_edges(pages), select_seed_hosts(pages, URL_RULES))
    return with_url_verdicts(pages.select("page_id", "url"), URL_RULES, hosts).drop(
        "url"
    )
