"""Tests for the DataFrame helpers shared by the operators."""

import pytest

from touchline.llm.frames import deduplicate_by_key


@pytest.mark.parametrize("direction", [1, -1])
def test_deduplicate_by_key_breaks_ties_regardless_of_row_order(spark, direction):
    rows = [
        (1, "same", "books", {"year": 1}),
        (1, "same", "web", {"year": 2}),
        (1, "less", "wiki", None),
        (2, None, None, None),
    ]
    schema = "doc_id long, text string, source string, tags map<string,int>"
    docs = spark.createDataFrame(rows[::direction], schema).coalesce(1)
    assert deduplicate_by_key(docs).orderBy("doc_id").collect() == [rows[1], rows[3]]
