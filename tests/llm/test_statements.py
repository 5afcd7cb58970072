"""Run the SQL-expressible corpus jobs through the CLI and compare them with their reference SQL."""

import pytest

from tests.comparison import assert_same_table, duckdb_table
from waypost.llm.__main__ import main
from waypost.llm.queries import nearest_embeddings, url_verdicts
from waypost.statements import get_job_sql


@pytest.mark.parametrize("job", [nearest_embeddings, url_verdicts])
def test_job_matches_reference_sql(spark, city, tmp_path, job):
    main([job.__name__, "--data", city, "--save", f"{tmp_path}/result"], spark)
    expected = duckdb_table(city, get_job_sql(job), ["embeddings", "pages"])
    assert_same_table(spark.read.parquet(f"{tmp_path}/result").toArrow(), expected)
