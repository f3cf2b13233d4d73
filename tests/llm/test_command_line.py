"""Tests for writing reports from the command line."""

import pytest

from matinee.llm.__main__ import REPORTS, main
from tests.llm.corpus import to_multiset


@pytest.mark.parametrize("report", ["rule-ablations", "token-counts"])
def test_writes_report_without_changing_session_config(
    spark, supplied, tmp_path, report
):
    data_dir = supplied("sf0.001")
    output_path = str(tmp_path / "report")
    original_conf = spark.conf.getAll
    main([report, data_dir, output_path])
    assert (
        to_multiset(spark.read.parquet(output_path))
        == to_multiset(REPORTS[report](spark, data_dir))
        != {}
    )
    assert spark.conf.getAll == original_conf


def test_rejects_unknown_report(capsys):
    with pytest.raises(SystemExit):
        main(["word-clouds", "corpus", "output"])
    assert "rule-ablations" in capsys.readouterr().err
