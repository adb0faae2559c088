"""Pipeline that turns raw documents into packed token files for training.

    spark-submit --conf spark.checkpoint.dir=SCRATCH --conf spark.loadbay.tokenFolder=OUT \\
        corpus_pipeline.py TABLES

``TABLES`` contains ``documents``, ``labels`` and ``benchmark``. Each stage reads the full output of
the previous stage. All but the last return input rows with every column unchanged, regardless of
column names, and every stage returns an empty result for empty input.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from loadbay.llm import recipe
from loadbay.llm.decontamination import drop_contaminated
from loadbay.llm.simhash.duplicates import drop_near_duplicates
from loadbay.session import build_session
from loadbay.sources.scratch import materialize_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Keep all if there are no labels."""
    return recipe.train_toxicity_model(docs, sf_dir).drop_toxic(
        docs, recipe.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash group, with the smallest id. Null and blank texts form one group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of words overlap the benchmark. Null texts are kept."""
    return drop_contaminated(docs, recipe.read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to weight the sources. Null counts as its own source."""
    return recipe.plan_mix(docs).apply(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates and nulls, to token files and list their contents."""
    return recipe.write_and_read_token_files(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_files", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result as Parquet for the next stage.

    Once a stage's result is written, its scratch space and the previous result are released.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if n_stages == 0:
            return recipe.read_corpus_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    stored = run(build_session("corpus-pipeline"), sys.argv[1])
    stored.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
