import re

from pyspark.sql.functions import struct

from impasto.llm.corpus import select_one_row_per_key
from tests.support.results import explain_plan


def test_skewed_key_shuffles_one_row_per_task(spark):
    docs_df = spark.range(0, 3000, 1, 4).selectExpr(
        "if(id < 5, id, NULL) AS doc_id", "'same' AS text", "id % 7 AS extra"
    )
    keys_df = spark.createDataFrame([(None,), (3,)], "doc_id long").select(
        struct("doc_id")
    )
    result_df = select_one_row_per_key(docs_df, struct("doc_id"), keys_df)
    assert sorted(map(tuple, result_df.collect()), key=repr) == [
        (3, "same", 3),
        (None, "same", 0),
    ]
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^)]+)", explain_plan(result_df)
    )
    assert max(map(float, shuffle_row_counts)) == 5 + 4
