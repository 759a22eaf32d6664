"""Jobs see tables that another process replaced within the same session."""

from __future__ import annotations

import pandas as pd

from headway.operators.joins import broadcast_if_small


def test_replaced_dimension_is_read_again(spark, tmp_path):
    path = str(tmp_path / "names.parquet")
    facts = spark.createDataFrame([(1,)], "id long")

    def names():
        return [r.name for r in facts.join(broadcast_if_small(spark.read.parquet(path)), "id").collect()]

    pd.DataFrame({"id": [1], "name": ["old"]}).to_parquet(path)
    assert names() == ["old"]
    pd.DataFrame({"id": [1], "name": ["new"]}).to_parquet(path)
    assert names() == ["new"]
