"""A synthetic week with hand-computed results, whose eight sales rows cover all twelve causes and the residual.

Pincode 100 is served by fc01 and fc02, 200 has only empty slots and 300 is missing from ``geo_dim``.
"""

from datetime import date, datetime, time, timedelta

from nearstock.functions.dates import key_of, to_serial_day

WEEK_START = date(2017, 5, 28)

# SKU A's 40 national units at pincode 100 are split evenly between fc01 and fc02. Of fc01's 20 units,
# 3, 4, 2, 3, 5 and 1 are attributed to the causes below; of fc02's, only 1 is attributed (to promotion).
EXPECTED_CAUSES = {
    ("A", "100"): dict(
        promise=3,
        forecast=4,
        ndoh=2,
        adherence=3,
        lead_time=5,
        promotion=2,
        residual=21,
    ),
    ("A", "200"): dict(serviceability=5),
    ("A", "300"): dict(residual=3),
    ("B", "100"): dict(tax=6),
    ("C", "100"): dict(vendor=7),
    ("D", "100"): dict(u2s=8),
    ("E", "100"): dict(forecast=2, exclusion=2),
    ("G", "100"): dict(low_depth=9),
}


def get_nonzero_causes(waterfall_df) -> dict:
    """Return the non-zero loss buckets for each (sku, pincode)."""
    loss_columns = [
        column
        for column in waterfall_df.columns
        if column.endswith(("_loss", "residual"))
    ]
    rows = waterfall_df.collect()
    assert len({(row.sku, row.pincode) for row in rows}) == len(rows)
    return {
        (row.sku, row.pincode): {
            column.removesuffix("_loss"): row[column]
            for column in loss_columns
            if row[column]
        }
        for row in rows
    }


def build_example_tables(week_start: date = WEEK_START) -> dict[str, list[dict]]:
    def date_at(offset: int) -> date:
        return week_start + timedelta(days=offset)

    def make_sales_row(sku, pincode, units, regional=0):
        labels = dict(
            bu="Home" if sku < "D" else "Garden",
            category="Lamps",
            vertical="Desk",
            brand=f"brand {sku}",
        )
        measures = dict(units=units, regional_units=regional)
        return dict(
            sku=sku,
            pincode=pincode,
            fc="fc01",
            date_serial=to_serial_day(date_at(1)),
            **labels,
            **measures,
        )

    def make_policy_row(sheet, sku, **fc_values):
        return dict(sheet=sheet, brand=f"brand {sku}", vertical="Desk", **fc_values)

    sku_fc_key = dict(sku="A", fc="fc01")
    forecasts = dict(forecast_1=50.0, forecast_2=54.0, forecast_3=60.0, forecast_4=70.0)
    snapshot = dict(
        file_date=date_at(-12),
        reco_date=f"{date_at(-12):%d/%m/%Y}",
        qty_generated=32.0,
        qty_recommended=30.0,
    )
    approved_po = dict(
        po_status="approved",
        created_at=datetime.combine(date_at(-11), time(9)),
        qty_ordered=30,
        qty_cancelled=3,
    )
    overdue_po = dict(
        line_status="approved",
        initiated_date_key=key_of(date_at(-8)),
        qty_ordered=27,
        qty_received=22,
    )
    return {
        "sales_day": [
            make_sales_row("A", "100", 50, regional=10),
            make_sales_row("A", "200", 5),
            make_sales_row("A", "300", 3),
            *[
                make_sales_row(sku, "100", units)
                for sku, units in dict(B=6, C=7, D=8, E=4, G=9).items()
            ],
        ],
        "geo_dim": [
            dict(
                geo_key=1,
                pincode="100",
                geo_zone="East",
                l1_1="fc01",
                z1_1="fc02",
                z2_12="fc01",
                n1_1="fc03",
            ),
            dict(geo_key=2, pincode="200", l1_1="0", l2_1="", n1_1="fc03"),
        ],
        "policy_sheet": [
            dict(sheet="tax", sku="B", fc01="0", fc02="0"),
            dict(sheet="tax", sku="C", fc01="0", fc02="#N/A"),
            dict(sheet="tax", sku="D", fc01="0"),
            make_policy_row("vendor", "C", fc02="0"),
            make_policy_row("vendor", "D", fc02="0"),
            make_policy_row("u2s", "D", fc02="0"),
            make_policy_row("vendor", "G", fc01="0", fc02="0"),
            dict(sheet="lead_time", sku="A", fc01="10"),
            dict(sheet="exclusion", sku="E"),
            dict(sheet="lead_floor", category="Lamps", setting="5"),
            dict(sheet="min_depth", category="Lamps", setting="5"),
        ],
        "inventory": [
            dict(**sku_fc_key, date_serial=to_serial_day(date_at(1)), stock=stock)
            for stock in (6, 7)
        ],
        "recommendation": [dict(**sku_fc_key, **snapshot, **forecasts)],
        "po_fact": [
            dict(po_line_id=1, po_id=1, **sku_fc_key, **approved_po),
            dict(
                po_line_id=2,
                po_id=2,
                **sku_fc_key,
                created_at=datetime.combine(date_at(-30), time(9)),
                **overdue_po,
            ),
        ],
        "offer_fact": [
            dict(
                sku="A",
                offer_flag=1,
                is_first_party=1,
                date_key=key_of(date_at(2)),
                gross_units=1,
            )
        ],
        "fulfilment_unit": [
            dict(
                unit_id=1,
                product_key=1,
                seller_key=1,
                reserve_date_key=key_of(date_at(0)),
                unit_status="delivered",
            )
        ],
        "product_dim": [
            dict(product_key=1, sku="G", category="Lamps", title=' 12" lamp,\nNA ')
        ],
        "seller_dim": [dict(seller_key=1, is_first_party=1)],
    }
