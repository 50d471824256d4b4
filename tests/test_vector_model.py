import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.mllib.feature import Word2VecModel

from simrec.errors import ModelFormatError
from simrec.sinks.vector_model import MODEL_CLASS, load_vectors, save_vectors
from tests.support import create_df

ROWS = [("a", [1.0, 0.5]), ("b", [0.0, 2.0])]
METADATA = {"class": MODEL_CLASS, "version": "1.0", "vectorSize": 2, "numWords": 2}


def test_save_vectors_is_mllib_compatible_and_does_not_overwrite(spark, tmp_path):
    vectors_df = create_df(
        spark, [*ROWS, ("short", [1.0])], "item string, vector array<double>"
    )
    save_vectors(vectors_df, str(tmp_path), 2)
    assert json.loads((tmp_path / "metadata" / "part-00000").read_text()) == METADATA
    assert list(
        Word2VecModel.load(spark.sparkContext, str(tmp_path)).transform("a")
    ) == [1.0, 0.5]
    with pytest.raises(AnalysisException, match="already exists"):
        save_vectors(vectors_df, str(tmp_path), 2)


@pytest.mark.parametrize(
    "change, component, complaint",
    [
        ({"class": "other"}, "float", "unknown class"),
        ({"version": "2.0"}, "float", "unknown class or version"),
        ({"vectorSize": 3}, "float", "size is not 3"),
        ({"numWords": 1}, "float", "should have 1 entries"),
        ({}, "double", "another schema"),
        (None, "float", "no metadata"),
    ],
)
def test_load_vectors_rejects_invalid_models(
    spark, tmp_path, change, component, complaint
):
    create_df(spark, ROWS, f"word string, vector array<{component}>").write.parquet(
        f"{tmp_path}/data"
    )
    if change is not None:
        (tmp_path / "metadata").write_text(json.dumps(METADATA | change))
    with pytest.raises(ModelFormatError, match=complaint):
        load_vectors(spark, str(tmp_path))
