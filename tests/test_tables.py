"""Reading tables whose files differ."""

from __future__ import annotations

from firmpanel.sources.tables import read_table


def test_years_with_different_columns_are_padded(spark, tmp_path):
    path = f"{tmp_path}/register.parquet"
    spark.createDataFrame([("1", "a")], "inn string, region string").write.parquet(f"{path}/year=2022")
    spark.createDataFrame([("2", "x")], "inn string, license string").write.parquet(f"{path}/year=2023")
    rows = read_table(spark, str(tmp_path), "register", all_columns=True).select("inn", "region", "license", "year")
    assert sorted(map(tuple, rows.collect())) == [("1", "a", None, 2022), ("2", None, "x", 2023)]
