import duckdb
import pytest

from clicktide.llm import jobs, jobs_sql
from tests.llm.test_decontamination import BENCHMARK_ITEMS, make_benchmark_df

SQL_VERSIONS = {
    jobs.benchmark_contamination: jobs_sql.BENCHMARK_CONTAMINATION,
    jobs.quality_verdicts: jobs_sql.QUALITY_VERDICTS,
}


@pytest.fixture(scope="module")
def tables_dir(spark, shop_dir, documents, tmp_path_factory):
    """Write the supplied documents and benchmark tables, plus edge-case rows, to a temporary directory."""
    folder = tmp_path_factory.mktemp("texts")
    for name, edge_case_df in {
        "documents": documents,
        "benchmark": make_benchmark_df(spark, BENCHMARK_ITEMS),
    }.items():
        source_df = spark.read.parquet(f"{shop_dir}/{name}.parquet").selectExpr(
            f"{edge_case_df.columns[0]} + 1000", "text"
        )
        edge_case_df.union(source_df).write.parquet(str(folder / f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job", SQL_VERSIONS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, tables_dir, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(
                f"{tables_dir}/{name}.parquet/*.parquet"
            ).create_view(name)
        expected = connection.sql(SQL_VERSIONS[job])
        result = job(spark, str(tables_dir))
        assert result.columns == expected.columns
        assert sorted(map(tuple, result.collect())) == sorted(expected.fetchall())
