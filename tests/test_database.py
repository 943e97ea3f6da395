import pytest
from pyspark.sql import DataFrameWriter

from slopeledger.operators.billing import bills
from slopeledger.plans import reports
from slopeledger.plans.database import NARROW_ROW_SPARK_CONF, build_database
from slopeledger.schema import STORED_TABLES
from slopeledger.sources.catalog import (
    create_tables,
    insert_select,
    open_catalog,
    scan_table,
)
from tests.support import tables as t
from tests.support.tables import get_physical_plan, collect_sorted_rows


def test_create_tables_is_idempotent_and_inserts_match_columns_by_name(spark):
    create_tables(spark, "created")
    row_query = "SELECT 90 AS store_maintenance_costs, 'Ridge' AS store_name, 1 AS store_id, 4 manager_id"
    insert_select("created.shops", spark.sql(row_query))
    create_tables(spark, "created")

    assert collect_sorted_rows(scan_table(spark, "created.shops")) == [
        (1, "Ridge", 4, 90)
    ]
    for table in STORED_TABLES:
        assert scan_table(spark, f"created.{table.name}").schema == table.schema


def test_billing_on_bucketed_tables_avoids_shuffle(spark, sample, capsys):
    build_database(spark, sample, database="bucketed", buckets=4)
    db = open_catalog(spark, "bucketed")

    bills_df = bills(db.with_tables(rentals=db["rentals"].hint("merge")))
    bills_df.explain()

    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    columns = ["rental_id", "payment_date", "amount"]
    assert (
        collect_sorted_rows(bills_df, *columns)
        == collect_sorted_rows(db["payments"], *columns)
        != []
    )
    with pytest.raises(ValueError, match="another number of buckets"):
        create_tables(spark, "bucketed", {"rentals": sample}, buckets=8)


def test_rebuild_overwrites_tables_and_reports_violations(spark, source_of, output):
    valid_tables = dict(
        shops=[t.make_shop(1)],
        employees=[t.make_employee(1)],
        renters=[t.make_renter(1)],
        equipment=[t.item(1)],
        rentals=[t.rental(1)],
        rental_lines=[t.line(1, 1, 3)],
        ratings=[],
    )
    invalid_tables = dict(
        shops=[t.make_shop(1)],
        renters=[t.make_renter(2, "GUEST1@post.example", last_name=None)],
        equipment=[t.item(2, category="SLED")],
        rental_lines=[t.line(8, 1, 0)],
        ratings=[t.rating(1, 6)],
    )
    combined_tables = {
        name: rows + invalid_tables.get(name, []) for name, rows in valid_tables.items()
    }

    build_database(spark, source_of(**valid_tables), output.path, "rebuilt")
    assert output.latest().read("violations").isEmpty()
    build_database(spark, source_of(**combined_tables), output.path, "rebuilt")

    db = open_catalog(spark, "rebuilt")
    assert collect_sorted_rows(db["rental_log"], "log_id", "event_type") == [
        (1, "RENTAL"),
        (2, "PAYMENT"),
    ]
    assert collect_sorted_rows(db["payments"], "payment_id", "amount") == [(1, 150)]
    assert collect_sorted_rows(db["equipment"], "stock") == [(7,), (10,)]
    assert collect_sorted_rows(spark.table("invoice_header"), "total_amount") == [
        ("150.00€",)
    ]
    assert collect_sorted_rows(reports.rental_averages(spark, db)) == [(5, 150)]
    assert collect_sorted_rows(output.latest().read("violations")) == [
        ("equipment", "bad_enum", "category", "2"),
        ("ratings", "out_of_range", "rating", "1,1"),
        ("rental_lines", "orphan", "rental_id", "8"),
        ("renters", "duplicate", "email", "1"),
        ("renters", "duplicate", "email", "2"),
        ("renters", "missing", "last_name", "2"),
        ("shops", "duplicate", "store_id", "1"),
    ]


def test_reports_out_of_range_derived_stock_and_bill_overflow(spark, source_of, output):
    source = source_of(
        equipment=[t.item(1, "1000000.00", stock=1)],
        rentals=[t.rental(1)],
        rental_lines=[t.line(1, 1, 30)],
    )

    build_database(spark, source, output.path, "overdrawn")

    assert collect_sorted_rows(
        output.latest().read("violations").filter("problem != 'orphan'")
    ) == [
        ("equipment", "out_of_range", "stock", "1"),
        ("payments", "overflow", "amount", "1"),
    ]
    invoice_lines_df = spark.newSession().sql(
        "SELECT total_price FROM overdrawn.invoice_details"
    )
    assert collect_sorted_rows(invoice_lines_df) == [(150_000_000,)]


def test_lines_avoid_sort_merge_join_even_with_duplicate_or_null_keys(
    spark, source_of, output, monkeypatch
):
    session = spark.newSession()
    plans = []
    original_write = DataFrameWriter.parquet
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    original_conf = {name: session.conf.get(name) for name in NARROW_ROW_SPARK_CONF}
    line_keys = [(1, 1), (1, 1), (2, 1), (1, None), (None, 1), (1, 9)]
    source = source_of(
        equipment=[t.item(1), t.item(1), t.item(None)],
        rentals=[t.rental(1), t.rental(2), t.rental(2), t.rental(None)],
        rental_lines=[t.line(*key) for key in line_keys],
        rental_log=[t.make_event(1, 1), t.make_event(1, None)],
    )

    def capture_plan_and_write(writer, path):
        if "Join [equipment_id" in get_physical_plan(writer._df):
            writer._df.collect()
            plans.append(
                writer._df._jdf.queryExecution()
                .executedPlan()
                .executedPlan()
                .toString()
            )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    table_stats = {
        name: row
        for name, *row in collect_sorted_rows(
            build_database(session, source, output.path)
        )
    }

    assert table_stats["payments"] == [3, 400]
    assert table_stats["equipment"] == [3, 26]
    assert table_stats["rental_log"] == [10, None]
    duplicates_df = output.latest().read("violations").filter("problem = 'duplicate'")
    assert collect_sorted_rows(duplicates_df, "table_name", "subject") == [
        ("equipment", "1"),
        ("rental_lines", "1,1"),
        ("rental_log", "1"),
        ("rentals", "2"),
    ]
    assert {name: session.conf.get(name) for name in original_conf} == original_conf
    assert ["SortMergeJoin" in plan for plan in plans] == [False] * 3
