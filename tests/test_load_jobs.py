"""Tests for file ingestion, database extraction and incremental load jobs."""

from datetime import date, datetime

import pytest

from nearstock.jobs import file_loads, incremental
from nearstock.sources.checks import InputError
from nearstock.sources.schemas import INVENTORY_FILE, RECOMMENDATION_FILE, SALES_FILE
from nearstock.sources.warehouse import Warehouse
from tests.compare import assert_rows_equal
from tests.warehouses import write_csv_export, write_warehouse

MONDAY = date(2017, 5, 29)


def test_sales_load_is_idempotent_and_quarantines_missing_skus(
    spark, tmp_path, failing
):
    def load_sales():
        sales_df = file_loads.load_sales_files(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        return sales_df.select("sku", "pincode", "sale_date", "national_units")

    sale = dict(sku=" ", pincode="007", date_serial=42884, units=1, regional_units=3)
    write_csv_export(
        tmp_path / "in" / "1.csv", SALES_FILE.names, [sale, sale, {**sale, "sku": ""}]
    )
    first_load_rows = [(" ", "007", MONDAY, -2)] * 2
    assert_rows_equal(load_sales(), first_load_rows)
    assert_rows_equal(load_sales(), first_load_rows)

    write_csv_export(
        tmp_path / "in" / "2.csv",
        SALES_FILE.names[::-1],
        [dict(sku="b", date_serial=0), dict(units=5)],
    )
    with failing(moves_to="out/sales/load=2"):
        load_sales()
    assert_rows_equal(load_sales(), [*first_load_rows, ("b", None, None, None)])
    assert (tmp_path / "out" / "sales" / "load=1" / f"sale_date={MONDAY}").is_dir()
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out" / file_loads.QUARANTINE)).select("sku"),
        [("",), (None,)],
    )


@pytest.mark.parametrize(
    "job", [file_loads.load_sales_files, file_loads.load_inventory_files]
)
def test_loads_accept_empty_input_and_reject_missing_columns(spark, tmp_path, job):
    source_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    source_dir.mkdir()
    assert job(spark, str(source_dir), str(output_dir)).count() == 0
    write_csv_export(source_dir / "only a header.csv", [*SALES_FILE.names, "stock"], [])
    assert job(spark, str(source_dir), str(output_dir)).count() == 0
    write_csv_export(source_dir / "short.csv", ["sku", "fc"], [dict(sku="a")])
    with pytest.raises(InputError, match="short.csv lacks"):
        job(spark, str(source_dir), str(output_dir))


def test_new_inventory_files_add_to_daily_totals(spark, tmp_path):
    def write_and_load(file_name, *stock_levels):
        rows = [
            dict(sku="a", fc="", date_serial=42884, stock=stock)
            for stock in stock_levels
        ]
        write_csv_export(tmp_path / "in" / file_name, INVENTORY_FILE.names, rows)
        return file_loads.load_inventory_files(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )

    assert_rows_equal(write_and_load("1.csv", None), [("a", "", MONDAY, 0, 1)])
    assert_rows_equal(write_and_load("2.csv", 5, 5, -1), [("a", "", MONDAY, 9, 4)])
    assert_rows_equal(write_and_load("2.csv", 5, 5, -1), [("a", "", MONDAY, 9, 4)])


def test_snapshot_load_reports_missing_snapshots_and_invalid_dates(spark, tmp_path):
    def load_snapshots(anchor_date):
        return file_loads.load_recommendation_snapshots(
            spark, str(tmp_path / "in"), anchor_date, 2, str(tmp_path / "out")
        )

    rows = [
        dict(reco_date=text, forecast_4=0.1)
        for text in ("23/5/2017 10:00", "31/04/2017", None)
    ]
    write_csv_export(
        tmp_path / "in" / "plan_2017-05-23.csv", RECOMMENDATION_FILE.names[::-1], rows
    )
    result = load_snapshots(date(2017, 5, 23))
    assert (result.absent_snapshots, result.unreadable_dates) == (
        [date(2017, 5, 16)],
        2,
    )
    assert_rows_equal(
        result.rows.select("reco_week", "forecast_4"),
        [(date(2017, 5, 21), 0.1), (None, 0.1), (None, 0.1)],
    )
    empty_result = load_snapshots(date(2020, 1, 7))
    assert (
        len(empty_result.absent_snapshots),
        empty_result.unreadable_dates,
        empty_result.rows.count(),
    ) == (2, 0, 0)


def test_policy_load_infers_centres_from_each_sheet_header(spark, tmp_path):
    (tmp_path / "tax.csv").write_text(",sku,north,st. anne\n1,a, 0,yes\n")
    (tmp_path / "vendor.csv").write_text("Brand,Vertical,north\nNA,Desk,  \n")
    (tmp_path / "lead_time.csv").write_text("sku,lead_days_for_south\na,10.5\n")
    output_dir = tmp_path / "out"
    with pytest.raises(InputError, match="no u2s sheet"):
        file_loads.load_policy_matrices(spark, str(tmp_path), str(output_dir))
    (tmp_path / "u2s.csv").write_text("brand,vertical,north\n")
    assert_rows_equal(
        file_loads.load_policy_matrices(spark, str(tmp_path), str(output_dir)).drop(
            "brand", "super_category", "category"
        ),
        [
            ("tax", "a", None, "north", 0.0, "numeric"),
            ("tax", "a", None, "st. anne", None, "unreadable"),
            ("vendor", None, "Desk", "north", None, "missing"),
            ("lead_time", "a", None, "south", 10.5, "numeric"),
        ],
    )
    unreadable_cells_df = spark.read.csv(
        str(output_dir / file_loads.UNREADABLE_CELLS), header=True
    )
    assert_rows_equal(
        unreadable_cells_df.select("sheet", "fc", "cell_text"),
        [("tax", "st. anne", "yes")],
    )
    assert (output_dir / file_loads.POLICY_CELLS / "sheet=tax").is_dir()


@pytest.fixture(scope="module")
def database_url(spark):
    """Seed an in-memory Derby database in the Spark JVM with test purchase orders and return its JDBC URL."""
    url = "jdbc:derby:memory:purchasing;create=true"
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    for statement in (
        "CREATE TABLE po_header (po_id BIGINT, po_status VARCHAR(20), created_at TIMESTAMP)",
        """INSERT INTO po_header VALUES (1, 'approved', '2016-10-31 23:59:59'),
           (2, ' Cancelled ', '2016-11-01 00:00:00'), (900, NULL, '2017-01-01 23:59:59')""",
        """CREATE TABLE po_item (po_line_id INT, po_id INT, sku VARCHAR(20), fc VARCHAR(20), qty_ordered INT,
           qty_cancelled INT, qty_received INT)""",
        """INSERT INTO po_item VALUES (1, 1, 'old', 'fc01', 1, 0, 0), (-7, 2, '', 'fc01', 5, 2, NULL),
           (NULL, 2, 'a', 'fc01', 1, 1, 1), (1000000, 900, NULL, NULL, 4, NULL, 4)""",
    ):
        connection.createStatement().execute(statement)
    connection.close()
    return url


@pytest.fixture(params=["Asia/Tokyo", "America/Lima"])
def machine_time_zone(spark, request):
    time_zone_class = spark._jvm.java.util.TimeZone
    original_zone = time_zone_class.getDefault()
    time_zone_class.setDefault(time_zone_class.getTimeZone(request.param))
    yield
    time_zone_class.setDefault(original_zone)


def test_latest_status_breaks_ties_by_status_rank_then_smallest_row(spark, tmp_path):
    def make_row(unit_id, day, status, fc):
        return dict(
            unit_id=unit_id, loaded_at=datetime(2017, 5, day), unit_status=status, fc=fc
        )

    rows = [
        *[make_row(1, 1, "delivered", "a"), make_row(1, 2, None, None)],
        *[
            make_row(2, 1, "reserved", "a"),
            make_row(2, 1, None, "a"),
            make_row(2, 1, "seller_cancelled", "b"),
        ],
        *[
            make_row(3, 1, "delivered", None),
            make_row(3, 1, "dispatched", "b"),
            make_row(3, 1, "delivered", "c"),
        ],
    ]
    fulfilment_df = Warehouse(spark, write_warehouse(tmp_path, fulfilment_unit=rows))[
        "fulfilment_unit"
    ]
    latest_df = incremental.latest_status(fulfilment_df).select(
        "unit_id", "unit_status", "fc"
    )
    assert_rows_equal(
        latest_df,
        [(1, None, None), (2, "seller_cancelled", "b"), (3, "dispatched", "b")],
    )


def test_status_upsert_handles_out_of_order_loads_and_resumes_after_failure(
    spark, messy, tmp_path, failing
):
    fulfilment_df = Warehouse(spark, messy)["fulfilment_unit"]
    loads = incremental.split_loads_by_cutoff(
        fulfilment_df, [date(2017, 5, 1), date(2017, 7, 1), None]
    )[::-1]
    table = incremental.fulfilment_status_table(spark, str(tmp_path))
    with failing(moves_to="2.json"):
        incremental.upsert_fulfilment_status(table, loads)
    assert_rows_equal(table.read(), incremental.latest_status(loads[0][1]).collect())
    assert_rows_equal(
        incremental.upsert_fulfilment_status(table, loads),
        incremental.latest_status(fulfilment_df).collect(),
    )
    assert table.latest_commit().number == 3


def test_incremental_offer_totals_match_full_recompute(spark, messy, tmp_path, failing):
    offers_df = Warehouse(spark, messy)["offer_fact"]
    table = incremental.offer_totals_table(spark, str(tmp_path))
    loads = incremental.split_loads_by_cutoff(
        offers_df, [date(2017, 5, 1), date(2017, 6, 1), None]
    )
    with failing(moves_to="3.json"):
        incremental.merge_offer_totals(table, loads)
    assert_rows_equal(
        incremental.merge_offer_totals(table, loads * 2),
        incremental.daily_offer_totals(offers_df).collect(),
    )
    assert incremental.get_pending_loads(table, offers_df, date(2030, 1, 1)) == []


def test_pending_loads_resume_from_high_water_mark(spark, messy, tmp_path):
    offers_df = Warehouse(spark, messy)["offer_fact"]
    table = incremental.offer_totals_table(spark, str(tmp_path))
    for cutoff in (
        date(2017, 6, 1),
        date(2017, 5, 1),
        date(2017, 6, 1),
        date(2018, 1, 1),
    ):
        incremental.merge_offer_totals(
            table, incremental.get_pending_loads(table, offers_df, cutoff)
        )
    assert_rows_equal(table.read(), incremental.daily_offer_totals(offers_df).collect())
