"""Source table schemas. All columns are nullable, and tables may contain duplicate rows."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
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
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
PERCENT = DecimalType(9, 2)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema, *columns(**types)])


SCHEMAS = {
    "assortment": columns(
        item_id=TEXT,
        entity=TEXT,
        item_class=TEXT,
        business_group=TEXT,
        department=TEXT,
        group_code=TEXT,
        group_name=TEXT,
        season=TEXT,
        brand=TEXT,
        buyer=TEXT,
        collection=TEXT,
    ),
    "barcodes": columns(barcode=TEXT, item_id=TEXT, entity=TEXT, size=TEXT),
    "group_owners": columns(group_code=TEXT, brand=TEXT, manager_name=TEXT),
    "listings": columns(
        listing_id=LONG,
        marketplace=TEXT,
        item_id=TEXT,
        is_current=INT,
        category=TEXT,
        parent_category=TEXT,
        niche=TEXT,
        prices=ArrayType(
            columns(
                offer_id=TEXT,
                updated_at=TIMESTAMP,
                buyer_price=AMOUNT,
                seller_price=AMOUNT,
            )
        ),
    ),
    "stock_daily": columns(
        item_id=TEXT, dt=DATE, marketplace=TEXT, warehouse=TEXT, size=TEXT, qty=LONG
    ),
    "funnel_daily": columns(
        listing_id=LONG,
        dt=DATE,
        impressions=LONG,
        clicks=LONG,
        carts=LONG,
        orders=LONG,
        buyouts=LONG,
        order_amount=AMOUNT,
        loaded_at=TIMESTAMP,
    ),
    "card_pages": columns(page_no=LONG, fetched_at=TIMESTAMP, body=TEXT),
    "dropped_files": columns(file_no=LONG, kind=TEXT, dropped_at=TIMESTAMP, text=TEXT),
    "sale_ledger": columns(
        item_id=TEXT,
        doc_type=TEXT,
        reason=TEXT,
        sale_date=DATE,
        warehouse=TEXT,
        qty=LONG,
        retail_price=AMOUNT,
        discounted_price=AMOUNT,
        commission_pct=PERCENT,
        payout=AMOUNT,
        logistics=AMOUNT,
        loaded_at=TIMESTAMP,
    ),
    "settlements": columns(
        operation_id=LONG,
        posting_id=TEXT,
        operation_type=TEXT,
        operation_date=DATE,
        accrual=AMOUNT,
        commission=AMOUNT,
        amount=AMOUNT,
        skus=ArrayType(LONG),
        loaded_at=TIMESTAMP,
    ),
    "postings": columns(
        posting_id=TEXT,
        marketplace=TEXT,
        item_id=TEXT,
        order_date=DATE,
        status=TEXT,
        qty=LONG,
        unit_price=AMOUNT,
        vat=TEXT,
        cost=AMOUNT,
        loaded_at=TIMESTAMP,
    ),
    "unit_costs": columns(
        item_id=TEXT,
        partner=TEXT,
        dt=DATE,
        cost_gross=AMOUNT,
        cost_net=AMOUNT,
        loaded_at=TIMESTAMP,
    ),
}
