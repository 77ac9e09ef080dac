import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, make_random_text
from tests.support import SimulatedCrash, make_arrow_table, crash, list_data_files, rows

# The trailing column names deliberately collide with the operators' output columns.
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, n_chars bigint, predicted string, n_words string"
)


def write_corpus(folder, texts, labels=(), items=()):
    docs = [(doc_id, text, len(text or ""), "own", "own") for doc_id, text in texts]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, docs), folder / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int", labels),
        folder / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", items),
        folder / "benchmark.parquet",
    )


def run_stages(spark, folder):
    """Return each stage's output rows, asserting that all but the last preserve the input schema."""
    tokens_df = corpus_pipeline.run(spark, str(folder), str(folder / "out"))
    paths = [
        "documents.parquet",
        *(f"out/{name}" for name, _ in corpus_pipeline.STAGES[:-1]),
    ]
    input_df, *stage_dfs = (spark.read.parquet(str(folder / path)) for path in paths)
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    return [*map(rows, stage_dfs), rows(tokens_df)]


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    clean = {n: make_random_text(n, 150).replace(" w1", "\nw1") for n in range(60)}
    # Synthetic low-quality documents.
    low_quality = {
        n: make_random_text(n, 150).replace(" ", "### ") for n in range(100, 140)
    }
    passage = " ".join(clean[3].split()[20:80])
    item = make_random_text("item", 30)
    injected = {
        200: clean[1],
        201: replace_random_words(clean[2], 0, 1),
        202: f"{passage} {make_random_text(202, 90)}",
    }
    injected |= {203: passage, 204: f"{make_random_text(204, 90)} {item}"}
    labels = [(n, int(n in clean)) for n in clean | low_quality]
    write_corpus(
        tmp_path, (clean | low_quality | injected).items(), labels, [(1, item)]
    )

    *stages, tokens = run_stages(spark, tmp_path)
    assert [{row[0] for row in stage} ^ clean.keys() for stage in stages] == [
        {200, 201, 202, 203, 204},
        {202, 203, 204},
        {202, 204},
        {202},
    ]
    expected = clean | {202: make_random_text(202, 90)}
    assert sorted(stages[-1]) == [
        (n, text, len(text), "own", "own") for n, text in expected.items()
    ]
    assert sorted(row[0] for row in tokens) == list(expected)
    assert all(ids[-1] == 2 and count == len(ids) > 90 for _, ids, count, *_ in tokens)


@pytest.mark.parametrize(
    "texts",
    [[], [*enumerate(EDGE_CASE_TEXTS), (None, "z"), (3, "x")]],
    ids=["none", "odd"],
)
def test_edge_case_rows_and_empty_tables_pass_through(spark, tmp_path, texts):
    write_corpus(tmp_path, texts)
    assert list(map(len, run_stages(spark, tmp_path))) == [len(texts)] * 5


def test_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch, caplog):
    def make_drop_stage(doc_id):
        return lambda spark, docs, sf_dir: docs.filter(f"doc_id != {doc_id}")

    def patch_stages(*stages):
        monkeypatch.setattr(corpus_pipeline, "STAGES", list(zip("abc", stages)))

    write_corpus(tmp_path, [(n, make_random_text(n, 5)) for n in range(5)])
    input_dir, stopped_dir, resumed_dir = (
        str(tmp_path / name) for name in ("", "stopped", "resumed")
    )
    patch_stages(make_drop_stage(0), make_drop_stage(1), crash)
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, input_dir, stopped_dir)
    (tmp_path / "stopped/c/_temporary").mkdir(parents=True)
    files_before = list_data_files(stopped_dir)

    patch_stages(crash, crash, make_drop_stage(2))
    corpus_pipeline.main(
        ["--data", input_dir, "--out", resumed_dir, "--resume-from", stopped_dir]
    )
    assert sorted(rows(spark.read.parquet(f"{resumed_dir}/c").select("doc_id"))) == [
        (3,),
        (4,),
    ]
    assert "c left 2 documents" in caplog.messages
    assert list_data_files(stopped_dir) == files_before


def test_resume_fails_without_completed_stage(spark, tmp_path):
    with pytest.raises(ValueError, match="no finished stage"):
        corpus_pipeline.run(
            spark, str(tmp_path), resume_from=str(tmp_path / "mistyped")
        )
