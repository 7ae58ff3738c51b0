import pytest

from ratelens.operators import similar_texts
from ratelens.plans import content as C
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_neighbours_equal_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same(C.title_content_neighbors_job(spark, d), d, C.TITLE_CONTENT_NEIGHBORS_SQL)


def test_small_blocks_give_the_same_neighbours(spark, small_dir, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK_ENTRIES", 5)
    assert_same(C.title_content_neighbors_job(spark, small_dir), small_dir, C.TITLE_CONTENT_NEIGHBORS_SQL)
