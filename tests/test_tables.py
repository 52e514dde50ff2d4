"""Input tables are checked file by file."""

import pytest

from rosterlens.session import fresh_work_dir
from rosterlens.sources.tables import SchemaMismatch, scan_table

ASSIGNMENT = "id long, contract_type string, provider_id long, is_deleted boolean, deleted_at timestamp_ntz"


def test_one_bad_file_among_good_ones_fails_the_scan_by_name(spark):
    folder = fresh_work_dir(spark, "tables-test")
    rows = spark.createDataFrame([(i, "SEASONAL", 7, None, None) for i in range(40)], ASSIGNMENT)
    path = f"{folder}/assignment.parquet"
    rows.repartition(9).write.parquet(path)
    assert scan_table(spark, folder, "assignment").count() == 40
    rows.drop("provider_id").coalesce(1).write.mode("append").parquet(path)
    lacking = set(spark.read.parquet(path).inputFiles())
    with pytest.raises(SchemaMismatch, match="provider_id: missing") as failed:
        scan_table(spark, folder, "assignment")
    assert sum(file in str(failed.value) for file in lacking) == 1


def test_a_mistyped_file_fails_the_scan(spark):
    folder = fresh_work_dir(spark, "tables-test")
    rows = spark.createDataFrame([(1, "SEASONAL", 7, None, None)], ASSIGNMENT)
    rows.write.parquet(f"{folder}/assignment.parquet")
    rows.withColumn("id", rows["id"].cast("string")).write.mode("append").parquet(f"{folder}/assignment.parquet")
    with pytest.raises(SchemaMismatch, match="id: expected bigint, found string"):
        scan_table(spark, folder, "assignment")
