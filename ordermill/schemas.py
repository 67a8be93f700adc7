"""Explicit schemas and keys for the shop's tables and events. Readers never use schema inference."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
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
INTEGER = LongType()
MONEY = DecimalType(12, 2)
TIME = TimestampNTZType()

PRODUCT_KEY = ["category", "sub_category", "product"]
CLIENT_KEY = ["first_name", "last_name"]
CHECKOUT_CHOICES = ["method_of_payment", "ship_mode", "ship_type"]


def struct_of(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _with_seq_field(schema: StructType) -> StructType:
    """Prepend `seq`, a unique sequence number that gives each row's arrival order."""
    return StructType([StructField("seq", INTEGER), *schema])


SALES_LINE = struct_of(
    ship_mode=TEXT,
    category=TEXT,
    sub_category=TEXT,
    product=TEXT,
    sales=DoubleType(),
    quantity=INTEGER,
)

CATALOG = struct_of(
    category=TEXT,
    sub_category=TEXT,
    product=TEXT,
    max_order_quantity=INTEGER,
    price=MONEY,
    warehouse_quantity=INTEGER,
    production_price=MONEY,
)

SHIP_MODES = struct_of(ship_mode=TEXT, price=MONEY)
SHIP_TYPES = struct_of(ship_type=TEXT, price=MONEY)

ORDER_REQUEST_SCHEMA = struct_of(
    seq=INTEGER,
    first_name=TEXT,
    last_name=TEXT,
    address=TEXT,
    phone_number=TEXT,
    email=TEXT,
    category=TEXT,
    sub_category=TEXT,
    product=TEXT,
    quantity=INTEGER,
    ship_mode=TEXT,
    ship_type=TEXT,
    method_of_payment=TEXT,
    date_of_order=TEXT,
)

ORDER_EVENT_SCHEMA = struct_of(
    first_name=TEXT,
    last_name=TEXT,
    address=TEXT,
    phone_number=TEXT,
    email=TEXT,
    product=TEXT,
    quantity=INTEGER,
    unit_price=MONEY,
    production_price=MONEY,
    category=TEXT,
    sub_category=TEXT,
    warehouse_quantity=INTEGER,
    ship_mode=TEXT,
    ship_mode_price=MONEY,
    ship_type=TEXT,
    ship_type_price=MONEY,
    method_of_payment=TEXT,
    date_of_order=TEXT,
)

ORDER_SCHEMA = struct_of(
    first_name=TEXT,
    last_name=TEXT,
    product=TEXT,
    category=TEXT,
    sub_category=TEXT,
    quantity=INTEGER,
    unit_price=MONEY,
    production_price=MONEY,
    method_of_payment=TEXT,
    ship_mode=TEXT,
    ship_type=TEXT,
    order_datetime=TIME,
)

RESTOCK_SCHEMA = struct_of(
    category=TEXT,
    sub_category=TEXT,
    product=TEXT,
    production_price=MONEY,
    old_warehouse_quantity=INTEGER,
    new_warehouse_quantity=INTEGER,
)

ORDER_HISTORY_SCHEMA = _with_seq_field(ORDER_SCHEMA)
RESTOCK_HISTORY_SCHEMA = _with_seq_field(RESTOCK_SCHEMA)
MESSAGE_SCHEMA = struct_of(seq=INTEGER, published_at=TIME, payload=TEXT)
FILE_SCHEMA = struct_of(path=TEXT, content=BinaryType())
PARTITION_OFFSET_SCHEMA = struct_of(partition=IntegerType(), offset=INTEGER)

TABLES = {
    "order_history": ORDER_HISTORY_SCHEMA,
    "restock_history": RESTOCK_HISTORY_SCHEMA,
    "order_messages": MESSAGE_SCHEMA,
    "restock_messages": MESSAGE_SCHEMA,
    "order_requests": ORDER_REQUEST_SCHEMA,
    "product_catalog": CATALOG,
    "ship_modes": SHIP_MODES,
    "ship_types": SHIP_TYPES,
    "past_sales": _with_seq_field(SALES_LINE),
    "sales_workbooks": FILE_SCHEMA,
    "order_log_files": struct_of(path=TEXT, content=TEXT),
    "restock_log_files": struct_of(path=TEXT, content=TEXT),
}
