"""Run a corpus query from the command line: ``python -m garrigue.llm QUERY --data DIR``."""

from garrigue.__main__ import main
from garrigue.llm import queries

QUERIES = (
    queries.nearest_embeddings,
    queries.shard_manifest,
    queries.benchmark_leaks,
    queries.quality_likeness,
    queries.chat_examples,
    queries.secret_report,
    queries.page_main_text,
    queries.sentencepiece_ids,
    queries.toxicity_scores,
    queries.simhash_components,
)

if __name__ == "__main__":
    main(jobs={query.__name__: query for query in QUERIES})
