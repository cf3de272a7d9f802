"""Pipeline that cleans raw documents and encodes them as token ids for training.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the labels and benchmark tables. Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from garrigue.llm.decontamination import drop_contaminated
from garrigue.llm.piece_encoding import encode_pieces
from garrigue.llm.piece_model import load_model
from garrigue.llm.queries import read_corpus, open_secret_ledger, train_toxicity_model
from garrigue.llm.secret_ledger import redact_secrets
from garrigue.llm.simhash import drop_near_duplicates
from garrigue.llm.toxicity import drop_toxic
from garrigue.session import scratch_space
from garrigue.sources.output import JobOutput
from garrigue.sources.tables import fingerprint


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.5. Null and empty texts have no toxic cues and are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each SimHash group to its lowest id. Null and empty texts form one group."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def with_secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null texts stay null."""
    redacted_df = redact_secrets(docs, open_secret_ledger(spark))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``; both are null for null text."""
    encoded_df = encode_pieces(docs, load_model(spark)).drop("text")
    return encoded_df.withColumn("n_tokens", F.array_size("token_ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("secrets", with_secrets_masked),
    ("encoding", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result as Parquet.

    Reusing the ``out_dir`` of an interrupted run resumes after its last completed stage, unless
    the input files have changed.
    """
    output = JobOutput(spark, out_dir, "corpus_pipeline")
    input_fingerprint = fingerprint(spark, sf_dir, "documents", "labels", "benchmark")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = output.table(name)
        if not table.has_stamp(input_fingerprint):
            with scratch_space(spark):
                table.write(stage(spark, docs, sf_dir), input_fingerprint)
        docs = table.read()
    return docs
