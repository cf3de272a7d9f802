"""Queries that run the operators on a data directory's corpus tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from garrigue.llm.chat import audit_prefix_targets, expand_prefix_targets
from garrigue.llm.cross_entropy import cross_entropy_difference, mark_target
from garrigue.llm.decontamination import find_contamination
from garrigue.llm.page_templates import extract_main_text
from garrigue.llm.piece_encoding import encode_pieces
from garrigue.llm.piece_model import load_model
from garrigue.llm.secret_ledger import BASE_RULES, scan_secrets
from garrigue.llm.sharding import assign_shards
from garrigue.llm.simhash import near_duplicate_groups
from garrigue.llm.threshold_search import quantize, top_k_search
from garrigue.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from garrigue.session import materialize
from garrigue.sources.output import JobOutput, Table
from garrigue.sources.tables import repartition_single_file, table_path

# Selects the 20% of documents whose labels are held out from training for evaluation.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    path = table_path(data_dir, table_name)
    return repartition_single_file(spark.read.parquet(path), path)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` other vectors for each embedding with an id divisible by ``query_every``."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_k_search(vectors.where(F.col("vec_id") % query_every == 0), vectors, k)


def shard_manifest(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum to verify written shards.

    The ``law`` column names the balancing strategy: equal row counts per shard. Adding a shard
    reassigns all rows under this strategy, so ``grown_shard`` is always null.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    entries = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes) + 1).cast("bigint").alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        "source",
    )
    return assign_shards(materialize(entries), n_shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and benchmark item it contains, verbatim or with other values."""
    documents, items = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, items).drop("text_hash")


def quality_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to those labelled high quality; lower is more similar."""
    high_quality_labels = read_corpus(spark, data_dir, "labels").where("quality = 1")
    documents = mark_target(
        read_corpus(spark, data_dir, "documents"), high_quality_labels
    )
    return cross_entropy_difference(documents, "in_target")


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one formatted training example per assistant turn, with the span of that reply."""
    return expand_prefix_targets(read_corpus(spark, data_dir, "conversations"))


def chat_audit(turns: DataFrame) -> DataFrame:
    """Format conversations as prefix-target examples and compute their digests from the output."""
    return audit_prefix_targets(turns)


def open_secret_ledger(spark: SparkSession, out_dir: str | None = None) -> Table:
    """Return the ledger table in ``out_dir``, or a new one in the session's shared directory."""
    return JobOutput(spark, out_dir, "secret_report").table("ledger")


def secret_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with base-rule counts and digest.

    Runs with the same ``out_dir`` share a ledger and scan only what it does not already cover.
    """

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda x: x.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    scanned_df = scan_secrets(
        read_corpus(spark, data_dir, "documents"), open_secret_ledger(spark, out_dir)
    )
    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, without boilerplate, and its length in code points."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids, token count, and whether the ids decode to its text."""
    documents = read_corpus(spark, data_dir, "documents")
    encoded_df = encode_pieces(documents, load_model(spark, model_path), verify=True)
    n_tokens = F.array_size("token_ids").alias("n_tokens")
    return encoded_df.select("doc_id", "token_ids", n_tokens, "round_trips")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the directory's documents and labels, excluding the holdout set."""
    labels = read_corpus(spark, data_dir, "labels").where(f"NOT {HOLDOUT_CONDITION}")
    return fit_toxicity(read_corpus(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    documents = read_corpus(spark, data_dir, "documents")
    return score_toxicity(documents, train_toxicity_model(spark, data_dir)).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")
