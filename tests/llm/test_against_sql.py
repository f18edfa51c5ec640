import duckdb
import pytest

from tests.llm.corpus import get_data_dir
from zonalog.llm import queries


@pytest.mark.parametrize(
    ("query", "statement", "table"),
    [
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL, "pages"),
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL, "documents"),
        (queries.source_divergences, queries.SOURCE_DIVERGENCES_SQL, "documents"),
    ],
    ids=["archived_pages", "near_duplicates", "source_divergences"],
)
def test_query_matches_reference_sql(spark, query, statement, table):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{get_data_dir()}/{table}.parquet").create_view(table)
        expected = connection.sql(statement)
        result_df = query(spark, get_data_dir())
        assert result_df.columns == expected.columns
        assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())
