"""Test that the CLI writes the full query result and never overwrites existing output."""

import pytest

from gustline.llm import queries
from gustline.llm.cli import main
from tests.llm.corpora import EDGE_CASE_ROWS, multisets_equal, table


def test_writes_result_and_refuses_to_overwrite(spark, tmp_path, capsys):
    table(spark, EDGE_CASE_ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    argv = [
        "shuffled_shards",
        "--data",
        str(tmp_path),
        "--output",
        f"{tmp_path}/shards",
    ]
    main(argv)
    with pytest.raises(SystemExit):
        main(argv)
    assert "exists already" in capsys.readouterr().err
    expected = queries.shuffled_shards(spark, str(tmp_path)).collect()
    assert multisets_equal(spark.read.parquet(f"{tmp_path}/shards").collect(), expected)
