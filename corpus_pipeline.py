"""Convert raw documents to training tokens using five `chatledger.llm` stages.

Each stage reads the previous stage's output. All but the last preserve the ``documents`` schema.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatledger.llm.columns import restore_columns, stash_columns
from chatledger.llm.decontamination import find_contamination
from chatledger.llm.jaccard_join import drop_near_duplicates
from chatledger.llm.jobs import (
    read_corpus_table,
    token_summary_columns,
    train_quality_classifier,
)
from chatledger.llm.substring_dedup import remove_repeated_passages
from chatledger.llm.tokenization import PieceModel, encode_and_decode
from chatledger.runtime.folders import Folder
from chatledger.runtime.parallel import ensure_min_partitions
from chatledger.runtime.scratch import materialize_measured, new_scratch_path
from chatledger.runtime.session import build_session

log = logging.getLogger(__name__)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the quality labels and drop documents predicted to be low quality.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    """
    classifier = train_quality_classifier(docs, sf_dir)
    scored_df = classifier.score(
        stash_columns(ensure_min_partitions(docs), text="text")
    )
    return restore_columns(scored_df.filter(F.col("predicted") == 1), docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on five-word shingles), keeping the lowest ID.

    Documents with no words never match and are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and drop documents emptied as a result.

    ``n_chars`` is recomputed for modified text. All other documents, including those with no
    words, are unchanged.
    """
    length_cols = {"n_chars": "n_chars"} if "n_chars" in docs.columns else {}
    deduped_df = remove_repeated_passages(
        stash_columns(docs, doc_id="doc_id", text="text", **length_cols)
    )
    is_unchanged = F.col("n_removed") == 0
    filtered_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    length = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return restore_columns(
        filtered_df, docs, text="text", **dict.fromkeys(length_cols, length)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the words.

    Documents with no words are kept. If the benchmark is empty, nothing is dropped.
    """
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(
        stash_columns(ensure_min_partitions(docs), text="text"), benchmark_df
    )
    return restore_columns(flagged_df.filter(~F.col("contaminated")), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the IDs and decoded text.

    Null or empty text encodes to just the EOS token.
    """
    encoded_df = encode_and_decode(
        ensure_min_partitions(docs.select("doc_id", "text")), PieceModel.load()
    )
    return encoded_df.select("doc_id", "ids", *token_summary_columns())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out: str | None = None,
    resume_from: str | None = None,
) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage as Parquet to ``out/<stage name>``.

    ``out`` must be a new path and defaults to one in the cluster's shared scratch directory.
    ``resume_from`` is the ``out`` of an interrupted run and is never modified. A resumed run starts
    from that run's last completed stage, so it covers only the documents that run read.
    """
    out = out or new_scratch_path(spark, "corpus")
    if resume_from:
        num_completed, docs = _load_last_completed_stage(spark, resume_from)
    else:
        num_completed = 0
        docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES[num_completed:]:
        result_df = stage(spark, docs, sf_dir)
        docs, doc_count = materialize_measured(
            result_df, F.count("*"), path=f"{out}/{name}"
        )
        log.info("%s left %d documents", name, doc_count)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or via spark-submit."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the result of each stage"
    )
    parser.add_argument(
        "--resume-from", help="the --out of a stopped run, to go on from"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    run(build_session("corpus pipeline"), args.data, args.out, args.resume_from)


def _load_last_completed_stage(spark: SparkSession, out: str) -> tuple[int, DataFrame]:
    """Return the 1-based index and output of the last stage whose write was committed."""
    for stage_number, (name, _) in reversed(list(enumerate(STAGES, 1))):
        if Folder(spark, f"{out}/{name}").has("_SUCCESS"):
            log.info("going on after %s", name)
            return stage_number, spark.read.parquet(f"{out}/{name}")
    raise ValueError(f"{out} holds no finished stage")


if __name__ == "__main__":
    main()
