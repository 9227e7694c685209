"""The whole pipeline over the smallest tables."""

import os

import corpus_pipeline
from acoflow.llm.storage import read_table


def test_stages_keep_the_columns_and_only_remove_rows(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, location, "documents")
    result = corpus_pipeline.run(spark, location)
    assert result.columns == [*docs.columns, "token_ids"]
    ids = [x.doc_id for x in result.select("doc_id").collect()]
    assert 0.5 * docs.count() < len(ids) == len(set(ids)) < docs.count()
