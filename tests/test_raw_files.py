"""Test that the sample tables and the raw files extracted from them produce the same results."""

import pyarrow.parquet as pq
import pytest

from playlens.jobs import catalog
from playlens.operators import words
from playlens.plans.words import PREFIX_WORD_COUNTS_SQL
from playlens.sources.tables import table_path
from playlens.sources.text import open_text
from tests.comparing import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def raw(data_dir, tmp_path_factory):
    """Extract the sample tables to raw files and return their folders by table name."""
    table_names = ("play_lines", "catalog_lines", "image_files", "documents")
    tables = {
        name: pq.read_table(table_path(data_dir, name)).to_pandas()
        for name in table_names
    }
    folders = {name: tmp_path_factory.mktemp(name) for name in table_names}
    for name in ("play_lines", "catalog_lines"):
        for file_name, lines in (
            tables[name].sort_values("line_id").groupby("file_name").line
        ):
            (folders[name] / file_name).write_text(
                "".join(lines + "\n"), encoding="utf-8"
            )
    for file_name, content in tables["image_files"].itertuples(index=False):
        (folders["image_files"] / file_name).write_bytes(content)
    text = "\n".join(tables["documents"].text.dropna())
    (folders["documents"] / "all.txt").write_text(text, encoding="utf-8")
    return {name: str(folder) for name, folder in folders.items()}


@pytest.fixture
def both_ways(spark, raw, data_dir, tmp_path):
    def run_on_files_and_tables(job, *table_names):
        table_paths = [table_path(data_dir, name) for name in table_names]
        return (
            job(
                spark,
                *[raw[name] for name in table_names],
                str(tmp_path / "from-files")
            ),
            job(spark, *table_paths, str(tmp_path / "from-tables")),
        )

    return run_on_files_and_tables


def test_images_from_raw_files_match_tables(both_ways):
    assert_same_rows(*both_ways(catalog.write_images, "image_files"))


def test_datasets_from_raw_files_match_tables(both_ways):
    assert_same_rows(*both_ways(catalog.write_datasets, "catalog_lines", "image_files"))


def test_word_counts_from_raw_files_match_sql(spark, raw, data_dir):
    counts_df = words.count_words_with_prefix(open_text(spark, raw["documents"]))
    assert_matches_sql(counts_df, data_dir, PREFIX_WORD_COUNTS_SQL)
