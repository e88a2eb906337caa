"""Schema definitions for all inputs."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()

PRODUCT_LABELS = (
    "bu",
    "super_category",
    "category",
    "sub_category",
    "vertical",
    "brand",
)
ORDER_FLAGS = (
    "is_pre_order",
    "is_back_order",
    "is_exchange",
    "is_replacement",
    "is_duplicate",
    "is_freebie",
)
FORECASTS = ("forecast_1", "forecast_2", "forecast_3", "forecast_4")
SHEET_KEYS = ("sku", "brand", "vertical", "super_category", "category")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


ORDER_UNIT = build_schema(
    order_item_id=BIGINT,
    shipment_id=BIGINT,
    sku=TEXT,
    product_key=BIGINT,
    seller_key=BIGINT,
    geo_key=BIGINT,
    approve_date_key=INT,
    approve_max_date_key=INT,
    service_profile=TEXT,
    category_id=BIGINT,
    item_type=TEXT,
    unit_status=TEXT,
    quantity=BIGINT,
    sales_amount=MONEY,
    selling_price=MONEY,
    sla=DOUBLE,
    **dict.fromkeys(ORDER_FLAGS, INT),
    loaded_at=TIMESTAMP,
)

FULFILMENT_UNIT = build_schema(
    unit_id=BIGINT,
    order_item_id=BIGINT,
    shipment_id=BIGINT,
    product_key=BIGINT,
    seller_key=BIGINT,
    geo_key=BIGINT,
    reserve_date_key=INT,
    fc=TEXT,
    service_profile=TEXT,
    movement_type=TEXT,
    new_movement_type=TEXT,
    unit_status=TEXT,
    loaded_at=TIMESTAMP,
)

RETURN_FACT = build_schema(
    order_item_id=BIGINT,
    rvp_qty=BIGINT,
    rvp_val=MONEY,
    order_qty=BIGINT,
    order_val=MONEY,
    loaded_at=TIMESTAMP,
)

OFFER_FACT = build_schema(
    order_item_id=BIGINT,
    sku=TEXT,
    offer_format=TEXT,
    offer_flag=INT,
    offer_class=TEXT,
    date_key=INT,
    week_num=INT,
    month_num=INT,
    bu=TEXT,
    super_category=TEXT,
    category=TEXT,
    brand=TEXT,
    is_first_party=INT,
    gross_amount=MONEY,
    gross_units=BIGINT,
    rto_amount=MONEY,
    rto_units=BIGINT,
    rvp_amount=MONEY,
    rvp_units=BIGINT,
    loaded_at=TIMESTAMP,
)

PO_FACT = build_schema(
    po_line_id=BIGINT,
    po_id=BIGINT,
    po_status=TEXT,
    created_at=TIMESTAMP,
    sku=TEXT,
    fc=TEXT,
    line_status=TEXT,
    initiated_date_key=INT,
    updated_date_key=INT,
    qty_ordered=BIGINT,
    qty_cancelled=BIGINT,
    qty_received=BIGINT,
)

PRODUCT_DIM = build_schema(
    product_key=BIGINT,
    sku=TEXT,
    **dict.fromkeys(PRODUCT_LABELS, TEXT),
    cms_vertical=TEXT,
    title=TEXT,
)

SELLER_DIM = build_schema(seller_key=BIGINT, is_first_party=INT)

SALES_DAY = build_schema(
    sku=TEXT,
    pincode=TEXT,
    fc=TEXT,
    date_serial=INT,
    **dict.fromkeys(PRODUCT_LABELS, TEXT),
    units=BIGINT,
    regional_units=BIGINT,
    loaded_at=TIMESTAMP,
)

INVENTORY = build_schema(
    sku=TEXT, fc=TEXT, date_serial=INT, stock=BIGINT, loaded_at=TIMESTAMP
)

RECOMMENDATION = build_schema(
    file_date=DATE,
    reco_date=TEXT,
    sku=TEXT,
    fc=TEXT,
    qty_generated=DOUBLE,
    qty_recommended=DOUBLE,
    **dict.fromkeys(FORECASTS, DOUBLE),
)

SALES_FILE = drop_fields(SALES_DAY, "loaded_at")
WEEKLY_SALES_FILE = drop_fields(SALES_FILE, "date_serial")
INVENTORY_FILE = drop_fields(INVENTORY, "loaded_at")
RECOMMENDATION_FILE = drop_fields(RECOMMENDATION, "file_date")
CONVERSION_FILE = build_schema(bu=TEXT, city_tier=TEXT, sla=DOUBLE, units=BIGINT)

GEO_DIM = build_schema(
    geo_key=BIGINT,
    **dict.fromkeys(
        ["pincode", "city", "state_name", "geo_zone", "city_tier", "hosted_fc"], TEXT
    ),
)
POLICY_SHEET = build_schema(**dict.fromkeys(["sheet", *SHEET_KEYS, "setting"], TEXT))

# These tables have an additional column per service slot or centre, so their width depends on the network.
WIDE_TABLES = ("geo_dim", "policy_sheet")

TABLES = {
    "order_unit": ORDER_UNIT,
    "fulfilment_unit": FULFILMENT_UNIT,
    "return_fact": RETURN_FACT,
    "offer_fact": OFFER_FACT,
    "po_fact": PO_FACT,
    "product_dim": PRODUCT_DIM,
    "seller_dim": SELLER_DIM,
    "geo_dim": GEO_DIM,
    "sales_day": SALES_DAY,
    "inventory": INVENTORY,
    "recommendation": RECOMMENDATION,
    "policy_sheet": POLICY_SHEET,
}
