"""Catalog tables are replaced as a whole or not at all."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tidecast.sources.io import sink_table


@pytest.mark.parametrize("own_folder", [True, False])
def test_a_failed_write_leaves_the_old_table_readable(spark, tmp_path, own_folder):
    path, name = (str(tmp_path), "published") if own_folder else (None, "published_here")
    table = sink_table(spark.range(3), name, path=path)
    with pytest.raises(PySparkException):
        sink_table(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("bigint")).alias("id")), name, path=path)
    assert spark.table(table).count() == 3
    sink_table(spark.table(table).withColumn("id", F.col("id") + 10), name, path=path)  # reads what it replaces
    assert sorted(r.id for r in spark.table(table).collect()) == [10, 11, 12]
    sink_table(spark.range(2).withColumn("more", F.lit("x")), name, path=path)
    assert spark.table(table).columns == ["id", "more"] and spark.table(table).count() == 2


def test_a_table_of_the_catalog_keeps_its_rows_under_another_name(spark, tmp_path):
    spark.range(5).write.saveAsTable("default.kept_rows")
    assert spark.table(sink_table(spark.range(2), "kept_rows", path=str(tmp_path))).count() == 2
    (old,) = [t.name for t in spark.catalog.listTables("default") if t.name.startswith("kept_rows_before_")]
    assert spark.table(f"default.{old}").count() == 5
