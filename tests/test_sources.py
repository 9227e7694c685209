"""Reading raw inputs from folders and catalogs, and the configuration tables, on made-up files."""

from decimal import Decimal

import pytest

from acoflow.plans import queries
from acoflow.sources.raw import FEED_SCHEMAS, RAW_SCHEMAS, REQUIRED, MissingInputError, ingest_raw_sources, read_raw

OPTIONAL = [name for name in RAW_SCHEMAS if name not in REQUIRED]


@pytest.fixture
def folder(spark, tmp_path):
    """One row of nulls in every required input, and no optional one."""
    for name in REQUIRED:
        row = tuple(None for _ in RAW_SCHEMAS[name].fields)
        spark.createDataFrame([row], RAW_SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_absent_optional_inputs_are_empty_and_typed(spark, folder):
    found = {r.table_name: (r.is_present, r.row_count) for r in ingest_raw_sources(spark, folder).collect()}
    assert found == {name: (False, 0) if name in OPTIONAL else (True, 1) for name in RAW_SCHEMAS}
    for name in [*OPTIONAL, *FEED_SCHEMAS]:
        schema = RAW_SCHEMAS.get(name) or FEED_SCHEMAS[name]
        rows = read_raw(spark, folder, name)
        assert rows.isEmpty() and [(f.name, f.dataType) for f in rows.schema] == [(f.name, f.dataType) for f in schema]


def test_an_absent_required_input_is_named(spark, tmp_path):
    first = next(name for name in RAW_SCHEMAS if name in REQUIRED)
    with pytest.raises(MissingInputError, match=first):
        ingest_raw_sources(spark, str(tmp_path))


def test_columns_are_found_in_any_case_and_order_and_extras_stay(spark, tmp_path):
    columns = [f.name for f in RAW_SCHEMAS["claims_xref"].fields]
    table = spark.createDataFrame([(7, *(f"v{i}" for i in range(len(columns))))], ["extra", *(c.upper() for c in columns)])
    table.write.parquet(f"{tmp_path}/claims_xref.parquet")
    read = read_raw(spark, str(tmp_path), "claims_xref")
    assert read.columns == [*columns, "extra"] and tuple(read.first()) == (*(f"v{i}" for i in range(len(columns))), 7)
    table.drop(columns[0].upper()).write.parquet(f"{tmp_path}/other/claims_xref.parquet")
    with pytest.raises(ValueError, match=columns[0]):
        read_raw(spark, f"{tmp_path}/other", "claims_xref")


def test_feeds_are_read_from_a_catalog(spark):
    spark.sql("create database feeds_for_tests")
    try:
        row = {"feed": "providers", "npi": "n1", "tin": "t1", "file_path": "f", "file_date": "2025-02-30"}
        schema = FEED_SCHEMAS["aco_feeds"]
        (spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields)], schema)
         .write.mode("overwrite").saveAsTable("feeds_for_tests.aco_feeds"))
        staged = queries.stage_feeds(spark, "feeds_for_tests").collect()
        assert [(r.feed, r.npi, r.tin, r.file_date) for r in staged] == [("providers", "n1", "t1", "2025-02-30")]
        assert queries.stage_quality_measures(spark, "feeds_for_tests").isEmpty()
    finally:
        spark.sql("drop database feeds_for_tests cascade")


def test_quality_sheets_get_a_typed_date_as_last_column(spark, tmp_path):
    schema = FEED_SCHEMAS["quality_lists"]
    rows = [tuple({"file_path": p, "file_date": d}.get(f.name) for f in schema.fields)
            for p, d in (("a", "2025-02-28"), ("b", "2025-02-30"), ("c", None))]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/quality_lists.parquet")
    staged = queries.stage_quality_measures(spark, str(tmp_path))
    assert staged.schema[-1].simpleString() == "file_date:date" and set(staged.columns) == {f.name for f in schema.fields}
    assert {r.file_path: str(r.file_date) for r in staged.collect()} == {"a": "2025-02-28", "b": "None", "c": "None"}


def test_configuration_is_typed_and_counted(spark, tmp_path):
    (spark.createDataFrame([("A1", 2025, "Fixed", "0.02", "E", "PY1"), ("A2", 2025, "Variable", None, "E", None)],
                           "aco_id string, performance_year long, msr_type string, fixed_msr_rate string, aco_track string,"
                           " acpt_performance_year_label string").write.parquet(f"{tmp_path}/aco_agreements.parquet"))
    (spark.createDataFrame([("1", None, "0.039", "0.036")],
                           "assigned_beneficiaries_low string, assigned_beneficiaries_high string, msr_at_low string,"
                           " msr_at_high string").write.parquet(f"{tmp_path}/msr_bands.parquet"))
    from acoflow.sources.config import typed_agreements, typed_bands
    assert typed_agreements(spark, str(tmp_path)).first().fixed_msr_rate == Decimal("0.02")
    assert tuple(typed_bands(spark, str(tmp_path)).first()) == (1, None, Decimal("0.039"), Decimal("0.036"))
    counts = {r.config_table: r.row_count for r in queries.load_config_tables(spark, str(tmp_path)).collect()}
    assert counts == {"aco_agreements": 2, "msr_bands": 1}
