"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory of the tables used to train the classifiers.
All stages except the last preserve their input columns. The filters treat null text as empty. Near-deduplication keeps
one empty document, which source mixing then drops because it has no tokens. Near-deduplication also removes exact
duplicate rows. Other nulls and extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm import packing, queries, simhash, substrings, toxicity
from reelpulse.session import build_session
from reelpulse.sources.files import ManagedFolder, SharedPath
from reelpulse.sources.scratch import Workspace, shuffle_cleanup, stage
from reelpulse.sources.tables import ensure_parallelism


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier."""
    return toxicity.drop_toxic_docs(
        ensure_parallelism(docs), queries.train_toxicity_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates."""
    return simhash.without_near_duplicates(ensure_parallelism(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents, and recompute ``n_chars`` if present."""
    deduped_df = substrings.deduplicate_substrings(ensure_parallelism(docs))
    return (
        deduped_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))
        if "n_chars" in deduped_df.columns
        else deduped_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source and domain weights."""
    return queries.fit_temperature_mixture(ensure_parallelism(docs), sf_dir).sample(
        docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and placement, as input for ``packing.assemble_sequences``."""
    return packing.pack(queries.build_token_pieces(ensure_parallelism(docs)))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each result is staged as Parquet until the next one is written."""
    docs = queries.read(spark, sf_dir, "documents")
    with Workspace() as workspace:
        for _, stage_fn in STAGES[:-1]:
            previous_docs, docs = docs, workspace.stage(stage_fn(spark, docs, sf_dir))
            workspace.free(previous_docs)
        return stage(STAGES[-1][1](spark, docs, sf_dir))


def build(spark: SparkSession, sf_dir: str, output: str) -> dict[str, DataFrame]:
    """Write each stage's result under ``output`` and return the results by name. Reruns skip completed stages.

    Each stage attempt writes to a new directory and is committed only once the ``<stage>.finished`` marker points to
    it. The input tables must not change between calls. Raises ``ValueError`` if ``output`` was initialised for a
    different input directory.
    """
    input_marker = SharedPath(spark, f"{output}/input")
    if not input_marker.exists():
        input_marker.publish_text(sf_dir)
    if input_marker.read_text().rstrip("/") != sf_dir.rstrip("/"):
        raise ValueError(f"{output} holds the results of {input_marker.read_text()}")
    docs = queries.read(spark, sf_dir, "documents")
    results = {}
    for name, stage_fn in STAGES:
        commit_marker = SharedPath(spark, f"{output}/{name}.finished")
        if not commit_marker.exists():
            attempt_dir = ManagedFolder(spark, output, name)
            result_df = stage_fn(spark, docs, sf_dir)
            with shuffle_cleanup(spark):
                result_df.write.parquet(attempt_dir.location)
            commit_marker.publish_text(attempt_dir.name)
        docs = results[name] = spark.read.parquet(
            f"{output}/{commit_marker.read_text()}"
        )
    return results


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a folder of tables into packed training sequences. The same command resumes an interrupted run."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="the folder with the tables documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the results of all stages"
    )
    options = parser.parse_args(arguments)
    for name, result_df in build(
        build_session("corpus pipeline"), options.input, options.output
    ).items():
        print(f"{name}: {result_df.count():,} rows")


if __name__ == "__main__":
    main()
