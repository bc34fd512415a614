"""Tests for the corpus query CLI."""

import pytest

from tillscope.llm import queries
from tillscope.llm.__main__ import main


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicates" in capsys.readouterr().out


def test_writes_all_query_rows(spark, sample_corpus, tmp_path):
    main(["page_texts", "--data", sample_corpus, "--output", str(tmp_path / "out")])
    assert (
        spark.read.parquet(str(tmp_path / "out")).count()
        == queries.PAGES.read(spark, sample_corpus).count()
    )
