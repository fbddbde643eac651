"""Table contracts: Bronze schemas, declared text lengths, labels and keys.

One :class:`TableContract` per raw extract.  Schemas are fixed and applied
on read; nothing is inferred.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableContract:
    name: str                      # Bronze / Silver table name
    label: str                     # label used by the row-count reports
    source_file: str               # file name the extract is delivered as
    columns: tuple[tuple[str, str], ...]   # (column, Spark SQL type) in file order
    dedup_key: tuple[str, ...]     # key the Silver load deduplicates on
    lengths: dict[str, int] = field(default_factory=dict)  # text columns: max characters

    @property
    def schema(self) -> dict[str, str]:
        return dict(self.columns)

    @property
    def struct(self) -> T.StructType:
        return T.StructType.fromDDL(", ".join(f"{c} {t}" for c, t in self.columns))

    @property
    def text_columns(self) -> list[str]:
        return [c for c, t in self.columns if t == "string"]

    def max_length(self, column: str) -> int:
        return self.lengths.get(column, DEFAULT_TEXT_LENGTH)


# Declared text length of every column not listed in a contract's ``lengths``.
DEFAULT_TEXT_LENGTH = 50

CUSTOMERS = TableContract(
    name="crm_cust_info", label="CRM Customer Info", source_file="cust_info.csv",
    columns=(("cst_id", "bigint"), ("cst_key", "string"), ("cst_firstname", "string"),
             ("cst_lastname", "string"), ("cst_marital_status", "string"),
             ("cst_gndr", "string"), ("cst_create_date", "date")),
    dedup_key=("cst_id",))

PRODUCTS = TableContract(
    name="crm_prd_info", label="CRM Product Info", source_file="prd_info.csv",
    columns=(("prd_id", "bigint"), ("prd_key", "string"), ("prd_nm", "string"),
             ("prd_cost", "decimal(10,2)"), ("prd_line", "string"),
             ("prd_start_dt", "date"), ("prd_end_dt", "date")),
    dedup_key=("prd_id",), lengths={"prd_nm": 255})

SALES = TableContract(
    name="crm_sales_details", label="CRM Sales Details", source_file="sales_details.csv",
    columns=(("sls_ord_num", "string"), ("sls_prd_key", "string"), ("sls_cust_id", "bigint"),
             ("sls_order_dt", "int"), ("sls_ship_dt", "int"), ("sls_due_dt", "int"),
             ("sls_sales", "decimal(10,2)"), ("sls_quantity", "int"),
             ("sls_price", "decimal(10,2)")),
    dedup_key=("sls_ord_num", "sls_prd_key"))

DEMOGRAPHICS = TableContract(
    name="erp_cust_demographics", label="ERP Customer Demographics", source_file="CUST_AZ12.csv",
    columns=(("cid", "string"), ("bdate", "date"), ("gen", "string")),
    dedup_key=("cid",), lengths={"gen": 20})

LOCATIONS = TableContract(
    name="erp_cust_location", label="ERP Customer Location", source_file="LOC_A101.csv",
    columns=(("cid", "string"), ("cntry", "string")),
    dedup_key=("cid",), lengths={"cntry": 100})

CATEGORIES = TableContract(
    name="erp_product_categories", label="ERP Product Categories", source_file="PX_CAT_G1V2.csv",
    columns=(("id", "string"), ("cat", "string"), ("subcat", "string"),
             ("maintenance", "string")),
    dedup_key=("id",), lengths={"cat": 100, "subcat": 100, "maintenance": 10})

# The six extracts in load order.
BRONZE_TABLES: tuple[TableContract, ...] = (
    CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)

BY_NAME = {c.name: c for c in BRONZE_TABLES}
BY_FILE = {c.source_file: c for c in BRONZE_TABLES}

# Extra columns of the incremental sales feed, before the sales columns.
FEED_COLUMNS = (("feed_seq", "bigint"), ("extract_file", "string"),
                ("extracted_at", "timestamp_ntz"), ("change_type", "string"))
FEED_SCHEMA = dict(FEED_COLUMNS + SALES.columns)
