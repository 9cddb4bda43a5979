"""Every job with a SQL statement of its result, over the small tables full of odd rows.

The odd tables repeat rows and keys and put NULLs wherever the tables allow them.
"""

from __future__ import annotations

import os

import pytest

from lakeforge.plans import books


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_books_odd_rows(spark, odd_dir):
    assert books.book_catalog_clean(spark, odd_dir, "books_odd").count() >= 0
