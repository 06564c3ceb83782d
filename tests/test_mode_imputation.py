"""The most frequent value per column: ties, missing tokens, numbers, and columns without a known value."""

from __future__ import annotations

from tablesmith.operators import impute


def test_modes_of_several_columns(spark):
    rows = [("b", 10, None, "x"), ("a", 9, None, "unknown"), ("b", 9, None, "unknown"), ("a", 10, None, "unknown"), (None, None, None, None)]
    df = spark.createDataFrame(rows, "job string, age int, gone string, `rare` string")
    assert impute.fitted_values(df, df.columns, "mode", ("unknown",)) == {"job": "a", "age": 9, "gone": None, "rare": "x"}
    assert impute.fitted_values(df.limit(0), ["job"], "mode") == {"job": None}


def test_modes_of_many_columns(spark):
    wide = spark.createDataFrame([tuple(range(130))] * 2 + [tuple(range(1, 131))], ", ".join(f"c{k} int" for k in range(130)))
    assert impute.fitted_values(wide, wide.columns, "mode") == {f"c{k}": k for k in range(130)}
