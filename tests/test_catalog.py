import pytest

from impasto.functions.names import artist_label
from tests.support.results import rows, table


def test_artist_label_ends_at_last_underscore_before_digit(spark):
    expected = {
        "Ana_Bel_44.jpg": "Ana_Bel",
        "A_1_22.jpg": "A_1",
        "A_1_b.jpg": "A",
        "notes.txt": None,
        "_7.jpg": None,
    }
    file_names_df = spark.createDataFrame(
        [(name,) for name in expected], "file_name string"
    )
    assert dict(file_names_df.select("file_name", artist_label()).collect()) == expected
