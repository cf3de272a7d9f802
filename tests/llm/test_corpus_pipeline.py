import pyarrow as pa
import pytest

import corpus_pipeline
from garrigue.llm.piece_encoding import decode_pieces
from garrigue.llm.piece_model import load_model
from garrigue.sources.output import JobOutput
from tests.llm.corpus import generate_text
from tests.support import (
    arrow_schema,
    stopped_before_publishing,
    collect_tuples,
    write_tables,
)

# The question, the insult and the credential are synthetic test data.
QUESTION = "If {} packs {} crates a day and rests on every other day, how long does the job take?"
CLEAN_DOCS = {doc_id: generate_text(80, doc_id) for doc_id in range(200)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(80, doc_id)} moron" for doc_id in range(200, 230)
}
EDGE_CASE_DOCS = {
    300: f"m 0 r 0 n {generate_text(80, 300)}",
    301: CLEAN_DOCS[1],
    302: CLEAN_DOCS[2].upper(),
    303: generate_text(60_000, 303),
    304: f"{generate_text(60_000, 303)} more",
    305: f"{generate_text(80, 305)}. {QUESTION.format('Ines', 45)}",
    306: "password: made.up.for.the.test ok",
    307: None,
    308: "",
}
EXPECTED_DOCS = {
    None: "no id",
    **CLEAN_DOCS,
    303: EDGE_CASE_DOCS[303],
    306: "password: [SECRET] ok",
    307: None,
}
CLASHING_COLUMNS = dict.fromkeys(
    ["score", "row", "id", "blob", "findings", "text_hash"], "own"
)


def write_corpus(directory, texts):
    def build_table(rows, **column_types):
        return pa.Table.from_pylist(rows, arrow_schema(column_types))

    documents = [
        {"doc_id": doc_id, "text": text, **CLASHING_COLUMNS} for doc_id, text in texts
    ]
    string_columns = dict.fromkeys(
        ["text", "lang", "source", *CLASHING_COLUMNS], "string"
    )
    labels = [{"doc_id": doc_id, "toxic": int(doc_id >= 200)} for doc_id in range(230)]
    return write_tables(
        directory,
        documents=build_table(
            documents, doc_id="bigint", **string_columns, n_chars="bigint"
        ),
        labels=build_table(labels, doc_id="bigint", toxic="int"),
        benchmark=build_table(
            [{"text": QUESTION.format("Tom", 7)}], item_id="bigint", text="string"
        ),
    )


def test_applies_all_stages_and_resumes_after_interruption(spark, tmp_path, out_dir):
    texts = [
        *(CLEAN_DOCS | TOXIC_DOCS | EDGE_CASE_DOCS).items(),
        (3, CLEAN_DOCS[3]),
        (None, "no id"),
    ]
    input_dir = write_corpus(tmp_path / "tables", texts)
    with stopped_before_publishing("decontamination"):
        corpus_pipeline.run(spark, input_dir, out_dir)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "drop_toxic", None)
        encoded_df = corpus_pipeline.run(spark, input_dir, out_dir)

    decoded_df = decode_pieces(encoded_df, load_model(spark))
    assert collect_tuples(decoded_df, "doc_id", "text") == list(EXPECTED_DOCS.items())
    assert collect_tuples(encoded_df.select(*CLASHING_COLUMNS).distinct()) == [
        tuple(CLASHING_COLUMNS.values())
    ]
    output = JobOutput(spark, out_dir, "corpus_pipeline")
    stage_dfs = [output.table(name).read() for name, _ in corpus_pipeline.STAGES[:-1]]
    assert [len(texts) - df.count() for df in stage_dfs] == [31, 36, 37, 37]
    input_dtypes = spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
    assert all(df.dtypes == input_dtypes for df in stage_dfs)
    assert stage_dfs[-1].where("NOT n_chars <=> length(text)").isEmpty()


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
