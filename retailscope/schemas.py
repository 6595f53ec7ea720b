"""Column layouts of the three inputs, raw and typed.

Raw inputs hold every business value as text.  Typing turns a few columns
into integers, decimals and dates; all other columns stay text.  Every
column is nullable: keys are checked by the audits, not declared.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


@dataclass(frozen=True)
class Layout:
    """Ordered business columns of one input with their typed Spark types,
    the raw text length limit per column and the columns giving load order."""

    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    max_length: int
    order_columns: tuple[str, ...]
    long_columns: dict[str, int] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]

    def length_limit(self, column: str) -> int:
        return self.long_columns.get(column, self.max_length)

    def typed_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def raw_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.names])


S = T.StringType()
I = T.IntegerType()
D = T.DateType()

# Mall invoices: one row per invoice, text limited to 50 characters.
MALL = Layout(
    name="mall_invoices",
    columns=(
        ("invoice_no", S),
        ("customer_id", S),
        ("gender", S),
        ("age", I),
        ("category", S),
        ("quantity", I),
        ("price", MONEY),
        ("payment_method", S),
        ("invoice_date", D),
        ("shopping_mall", S),
    ),
    max_length=50,
    order_columns=("source_file", "source_line"),
)
MALL_REQUIRED = ("invoice_no", "customer_id", "quantity", "price", "invoice_date")

# Store order lines: text limited to 25 characters, product names to 200.
STORE = Layout(
    name="store_order_lines",
    columns=(
        ("row_id", I),
        ("order_id", S),
        ("order_date", D),
        ("ship_date", D),
        ("ship_mode", S),
        ("customer_id", S),
        ("customer_name", S),
        ("segment", S),
        ("country", S),
        ("city", S),
        ("state", S),
        ("postal_code", S),
        ("region", S),
        ("product_id", S),
        ("category", S),
        ("sub_category", S),
        ("product_name", S),
        ("sales", MONEY),
        ("quantity", I),
        ("discount", MONEY),
        ("profit", MONEY),
    ),
    max_length=25,
    order_columns=("source_file", "source_line"),
    long_columns={"product_name": 200},
)
STORE_REQUIRED = ("order_id", "order_date", "ship_date", "customer_id", "postal_code", "product_id")
# Text columns that get white space collapsed and title case.
STORE_LABELS = (
    "ship_mode",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "region",
    "category",
    "sub_category",
)
STORE_MEASURES = ("sales", "profit", "quantity", "discount")

# Web orders: the 14 fields of a web order CSV record, text limited to 50.
WEB = Layout(
    name="web_order_lines",
    columns=(
        ("order_id", I),
        ("order_date", D),
        ("product_name", S),
        ("category", S),
        ("region", S),
        ("quantity", I),
        ("sales", MONEY),
        ("profit", MONEY),
        ("country", S),
        ("customer_name", S),
        ("state", S),
        ("sub_category", S),
        ("discount", MONEY),
        ("segment", S),
    ),
    max_length=50,
    order_columns=("landed_at", "source_file", "line_no"),
)
# Field names as the web shop writes them in each file's header line.
WEB_HEADER = (
    "Order_id",
    "Order_Date",
    "Product_Name",
    "Category",
    "Region",
    "Quantity",
    "Sales",
    "Profit",
    "Country",
    "Customer_Name",
    "State",
    "sub_category",
    "discount",
    "segment",
)
WEB_REQUIRED = ("order_id", "order_date", "category", "region", "sales", "profit", "product_name")
WEB_LABELS = (
    "product_name",
    "category",
    "region",
    "country",
    "customer_name",
    "state",
    "sub_category",
    "segment",
)
