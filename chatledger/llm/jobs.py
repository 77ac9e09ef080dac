"""Jobs that run each operator on a full table and summarize large outputs as digests.

Tables are stored as ``<name>.parquet`` in the data directory: ``documents`` (doc_id, text, ...),
``labels`` (doc_id, quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.llm.decontamination import find_contamination
from chatledger.llm.jaccard_join import find_jaccard_components
from chatledger.llm.licenses import BASE_NOTICES, scan_licenses
from chatledger.llm.quality import QualityClassifier
from chatledger.llm.sharding import assign_shards, shuffle_sort_key, text_size
from chatledger.llm.substring_dedup import remove_repeated_passages
from chatledger.llm.tokenization import PieceModel, encode_and_decode
from chatledger.llm.top_k import top_k_inner_product
from chatledger.llm.url_filter import UrlRule, classify_urls
from chatledger.llm.warc import WarcArchive, payload_digest
from chatledger.runtime.parallel import ensure_min_partitions
from chatledger.runtime.scratch import new_scratch_path

SITE_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document to a shard, balancing the shards by size in bytes."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    sharded_df = assign_shards(
        docs_df, shards, shuffle_sort_key("text", "doc_id"), text_size("text")
    )
    return sharded_df.select(
        "doc_id",
        text_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read them back and return their record metadata."""
    archive = WarcArchive(spark, out or new_scratch_path(spark, "warc"))
    archive.write(read_corpus_table(spark, data_dir, "pages"))
    return archive.pages().select(
        "page_id",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        payload_digest("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    scored_df = train_quality_classifier(docs_df, data_dir).score(
        ensure_min_partitions(docs_df)
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_quality_classifier(docs_df: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on ``docs_df``, holding out a third of the labels for evaluation."""
    labels_df = read_corpus_table(docs_df.sparkSession, data_dir, "labels")
    return QualityClassifier.train(docs_df, labels_df.filter(~_is_held_out()))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have at least 85% Jaccard similarity."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return find_jaccard_components(docs_df, shingle_words=4, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from an earlier one, and hash the remaining text."""
    deduplicated_df = remove_repeated_passages(_load_document_texts(spark, data_dir))
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s\s+|[\t-\r]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def classify_pages(pages_df: DataFrame, blocklist_df: DataFrame) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the blocklist."""
    classified_df = classify_urls(pages_df, blocklist_df, SITE_RULES)
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "listed")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license notices and score how freely it may be reused."""
    scanned_df = scan_licenses(
        ensure_min_partitions(_load_document_texts(spark, data_dir))
    )
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_NOTICES)
    )
    return scanned_df.withColumn("base", base_findings).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        _join_distinct_labels("base.label").alias("base_labels"),
        _join_distinct_labels("findings.label").alias("labels"),
        F.col("openness").alias("score"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        ensure_min_partitions(_load_document_texts(spark, data_dir)), benchmark_df
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ids, decode them, and hash both outputs."""
    tokenized_df = encode_and_decode(
        ensure_min_partitions(_load_document_texts(spark, data_dir)),
        PieceModel.load(model_path),
    )
    return tokenized_df.select("doc_id", *token_summary_columns())


def token_summary_columns() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``ids`` and ``decoded``."""
    return [
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top-k inner product matches for vectors whose id is a multiple of ``query_every``."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return top_k_inner_product(
        vectors_df.filter(F.col("vec_id") % query_every == 0), vectors_df, k
    )


def _load_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def _join_distinct_labels(labels_column: str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels_column)), ",")
