"""Tests for the corpus job CLI."""

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import documents, read
from tillwatch.llm.__main__ import main
from tillwatch.sources.tables import write_table


def test_job_writes_result_and_does_not_overwrite_existing_output(spark, tmp_path):
    write_table(
        documents(spark, ["one two three", "ONE two three", "something else"]),
        str(tmp_path),
        "documents",
    )
    argv = ["group_similar_documents", str(tmp_path), str(tmp_path / "out")]
    main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
    groups = read(str(tmp_path / "out"), "group_similar_documents").sort_values(
        "doc_id"
    )
    assert groups.component_id.tolist() == [0, 0, 2]


def test_unknown_job_exits_and_lists_available_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["translate", "data", "out"])
    assert "score_toxicity" in capsys.readouterr().err
