from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from demandcast.operators.cleaning import clean_products
from demandcast.plans import ingest
from demandcast.sources import readers


def write(folder, name, **columns):
    folder.mkdir(exist_ok=True)
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")


def make_sale(store, **date_columns):
    return {
        "INTERNAL_STORE_ID": [store],
        "Internal_Product_Id": [5],
        "Quantity": [2.0],
        **date_columns,
    }


@pytest.fixture
def raw_dir(tmp_path):
    folder = tmp_path / "raw"
    write(folder, "a", PDV=["x"], produto=["y"], quantidade=[1], quantity=[1])
    write(folder, "b", **make_sale(1, Reference_Date=["2022-03-01"]))
    write(
        folder,
        "c",
        **make_sale(2, reference_date=["2022-03-01"], transaction_date=["2022-03-09"]),
    )
    write(
        folder,
        "d",
        **make_sale(3, reference_date=["2022-03-01"], transaction_date=["?"]),
    )
    write(
        folder,
        "e",
        PDV=[" 7", "7", None, None],
        Premise=[None, "On Site", "first", "second"],
    )
    write(folder, "f", ID_SKU=["s1", "s2"], SKU=[10, 10])
    return str(folder)


def test_reads_first_file_by_name_with_case_insensitive_column_match(spark, raw_dir):
    assert ingest.ingest_transactions(spark, raw_dir).collect() == [
        ("1", "5", date(2022, 3, 1), 2)
    ]


def test_date_column_is_resolved_per_file_not_per_row(spark, raw_dir):
    sales_df = ingest.ingest_all_transaction_files(spark, raw_dir).select(
        "source", "day"
    )
    assert dict(sales_df.collect()) == {"b": date(2022, 3, 1), "c": date(2022, 3, 9)}


def test_ingest_uses_one_scan_per_schema_and_constant_job_count(spark, tmp_path):
    def count_ingest_jobs(n_files):
        folder = tmp_path / str(n_files)
        expected = {f"día {n}+[%41]": date(2022, 3, 1 + n % 2) for n in range(n_files)}
        for name, day in expected.items():
            date_column = "reference_date" if day.day == 1 else "transaction_date"
            write(folder, name, **make_sale(1, **{date_column: [str(day)]}))
        spark.sparkContext.setJobGroup(str(folder), "")
        sales_df = ingest.ingest_all_transaction_files(spark, str(folder))
        spark.sparkContext.setJobGroup("", "")
        assert dict(sales_df.select("source", "day").collect()) == expected
        assert (
            len(readers.scan_all_by_signature(spark, str(folder), readers.TRANSACTIONS))
            == 2
        )
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(folder)))

    assert count_ingest_jobs(200) == count_ingest_jobs(80) < 15


def test_deduplication_without_row_numbers_keeps_entire_first_row_in_file(
    spark, raw_dir
):
    stores = ingest.ingest_stores(spark, raw_dir).collect()
    assert set(stores) == {("7", None, None, None), (None, None, "first", None)}


def test_product_category_column_is_optional(spark, raw_dir):
    assert ingest.ingest_products(spark, raw_dir).collect() == [("10", None)]


def test_product_id_column_is_required(frame):
    with pytest.raises(ValueError, match="product_id"):
        clean_products(frame([(1, "beer")], "row_no bigint, categoria string"))


def test_empty_input_dir_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.ingest_stores(spark, str(tmp_path))


def test_error_lists_available_schemas_when_no_file_matches(spark, tmp_path):
    write(tmp_path, "one", colour=["red"])
    write(tmp_path, "two", size=[1], weight=[2])
    with pytest.raises(LookupError, match="one: colour\n  two: size, weight"):
        ingest.ingest_transactions(spark, str(tmp_path))
