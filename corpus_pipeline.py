"""Preprocess raw documents into token IDs for language model training.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER [--work-dir FOLDER]

The corpus directory contains the ``documents``, ``labels`` and ``benchmark`` Parquet tables. Each
stage takes the session, the previous stage's output, and that directory. Null and empty texts
pass through all stages and produce no tokens. Columns that a stage does not use are preserved.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import files
from turnstile.llm.bpe.tokenize import BytePairTokenizer
from turnstile.llm.decontamination import drop_contaminated
from turnstile.llm.jaccard.join import drop_near_duplicates
from turnstile.llm.pii.detect import PersonalDataModel
from turnstile.llm.tables import read_table
from turnstile.llm.toxicity.scoring import ToxicityModel, read_training_labels
from turnstile.scratch import create_scratch_dir, scratch_scope
from turnstile.session import described_as, session_builder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop documents classified as toxic."""
    return ToxicityModel.fit(docs, read_training_labels(spark, sf_dir)).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical or similar documents, keeping the row with the lowest ID per group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share a passage with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and set ``n_chars`` to the redacted text's length."""
    redacted_df = PersonalDataModel.default().redact(docs)
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding or replacing the ``token_ids`` and ``n_tokens`` columns."""
    encoded_df = BytePairTokenizer.load(spark).encode(docs)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", redact_personal_data),
    ("tokenization", tokenize),
]


def _write_stage_output(
    name: str, stage: Stage, docs: DataFrame, sf_dir: str, output_dir: str
) -> None:
    """Run a stage, write its output to a new directory, and clean up its scratch data."""
    spark = docs.sparkSession
    with described_as(spark, f"corpus pipeline: {name}"), scratch_scope():
        stage(spark, docs, sf_dir).write.mode("append").parquet(output_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory.

    Each stage's output is materialized in shared scratch storage and read back, so executor loss
    never recomputes an earlier stage. Each output is deleted as soon as the next one is complete,
    so at most two are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        output_dir = create_scratch_dir(spark)
        _write_stage_output(name, stage, docs, sf_dir, output_dir)
        if previous_dir:
            files.remove_owned_folder(spark, previous_dir)
        docs = spark.read.parquet(output_dir)
        previous_dir = output_dir
    return docs


def resume(spark: SparkSession, sf_dir: str, work_dir: str) -> dict[str, DataFrame]:
    """Return each stage's output by name, computing only those not checkpointed in ``work_dir``.

    Each stage writes a completion marker after its output, so a failed job resumes after the last
    completed stage and never reads partial output. A marker is valid only for the input directory
    it records: a different corpus starts from the first stage, and rerunning a stage invalidates
    all downstream stages. Use a new ``work_dir`` after modifying a corpus in place.
    """
    docs = read_table(spark, sf_dir, "documents")
    input_dir = files.qualify_path(spark, sf_dir)
    stage_outputs = {}
    for name, stage in STAGES:
        marker_dir = f"{work_dir}/{name}/receipts"
        recorded_input_dir, _, output_dir = (
            files.read_latest_text(spark, marker_dir) or ""
        ).partition("\n")
        if recorded_input_dir != input_dir or not files.exists(spark, output_dir):
            output_dir = files.create_owned_folder(spark, f"{work_dir}/{name}")
            _write_stage_output(name, stage, docs, sf_dir, output_dir)
            files.write_text(
                spark,
                f"{marker_dir}/{files.unique_name()}",
                f"{input_dir}\n{output_dir}",
            )
        docs = spark.read.parquet(output_dir)
        input_dir = output_dir
        stage_outputs[name] = docs
    return stage_outputs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    parser.add_argument(
        "--work-dir", help="keep each stage's result here, and skip finished ones"
    )
    args = parser.parse_args()
    spark = session_builder("corpus pipeline").getOrCreate()
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    with scratch_scope():
        if args.work_dir:
            *_, result_df = resume(spark, args.corpus, args.work_dir).values()
        else:
            result_df = run(spark, args.corpus)
        result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
