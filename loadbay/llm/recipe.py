"""Production settings shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from loadbay.llm.mixing import Mix, cyclic_weights
from loadbay.llm.tokens.files import read_token_files, write_token_files
from loadbay.llm.toxicity.model import ToxicityModel
from loadbay.sources.scratch import new_persistent_path
from loadbay.sources.tables import table_path

FOLDS = 5
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
TOKEN_FOLDER_SETTING = "spark.loadbay.tokenFolder"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, table))


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the 20% test split; false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(0)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train on the documents that appear in the ``labels`` table and are not held out."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return ToxicityModel.train(docs, labels.where(~is_held_out()))


def plan_mix(docs: DataFrame) -> Mix:
    """Plan a mix with the same word count as ``docs``, cycling source weights through 5, 2, 1."""
    return Mix.plan(docs, cyclic_weights(SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS)


def write_and_read_token_files(docs: DataFrame) -> DataFrame:
    """Write token files and read back one row per document.

    The output folder is set by ``spark.loadbay.tokenFolder`` and must not already exist. It
    defaults to a new folder under the shared scratch folder.
    """
    spark = docs.sparkSession
    output_dir = spark.conf.get(TOKEN_FOLDER_SETTING, None) or new_persistent_path(
        spark, "tokens"
    )
    write_token_files(docs, output_dir)
    return read_token_files(spark, output_dir)
