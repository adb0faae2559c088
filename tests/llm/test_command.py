"""Tests for the corpus query CLI."""

import pytest
from pyspark.errors import AnalysisException

from loadbay.llm import queries
from loadbay.llm.__main__ import main
from tests.compare import collect_sorted_rows


def test_writes_full_result_and_rejects_existing_output_path(
    spark, small_dir, tmp_path
):
    output = str(tmp_path / "texts")
    main(["page_main_text", small_dir, output])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["page_main_text", small_dir, output])
    assert collect_sorted_rows(spark.read.parquet(output)) == collect_sorted_rows(
        queries.page_main_text(spark, small_dir)
    )


def test_help_lists_queries_but_not_helpers(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "near_duplicates" in help_text and "read_corpus_table" not in help_text
