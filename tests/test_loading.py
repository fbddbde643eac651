"""The end-to-end load: layers read back from storage, restart after a stop."""

from __future__ import annotations

from strata.jobs import loading
from strata.jobs.common import store
from strata.sources import contracts as C
from strata.sources import read_table
from tests.conftest import data_dir


def counts(df):
    return sorted(map(tuple, df.collect()))


def test_restart_after_bronze_reuses_the_finished_layer(spark, tmp_path):
    root = data_dir("sf0.001")
    st = store(spark)
    lines = read_table(spark, root, loading.RAW_LINES)
    run = f"warehouse_full_run/{loading.input_fingerprint(lines)}/0"
    # A run that stopped after its Bronze layer: Bronze written and recorded, nothing else.
    loading.load_bronze(spark, lines)
    names = [c.name for c in C.BRONZE_TABLES]
    bronze_versions = {n: st.current_path(loading.BRONZE_LAYER, n) for n in names}
    st.record_step(run, loading.BRONZE_LAYER, bronze_versions)

    first = counts(loading.warehouse_full_run(spark, root))
    assert {n: st.current_path(loading.BRONZE_LAYER, n) for n in names} == bronze_versions   # not reloaded
    spark.createDataFrame([], st.read("silver", "crm_cust_info").schema).write.mode("overwrite").parquet(
        str(tmp_path / "empty"))
    st.replace(spark.read.parquet(str(tmp_path / "empty")), "silver", "crm_cust_info")       # someone else's table
    assert counts(loading.warehouse_full_run(spark, root)) == first                          # a new run writes all anew
    assert st.current_path(loading.BRONZE_LAYER, names[0]) != bronze_versions[names[0]]
    assert st.read("silver", "crm_cust_info").count() > 0
    layers = {r[0] for r in first}
    assert layers == {"bronze", "silver", "gold"} and len(first) == 17


def test_fingerprint_ignores_partitioning(spark):
    lines = read_table(spark, data_dir("sf0.001"), loading.RAW_LINES)
    assert loading.input_fingerprint(lines) == loading.input_fingerprint(lines.repartition(7))


CUSTOMER_LINES = [
    "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
    "1,CK1,Ana,Roe,S,F,2024-01-01", '2,CK2,"Li, Bo","O""Neil",M,M,2024-01-02', '3,CK3,"two', 'lines",X,S,F,2024-01-03',
    "x,CK4,A,B,S,F,2024-01-01", "5,CK5,A,B,S,F", "6,CK6,A,B,S,F,2024-02-30", ",,,,,,2024-01-01", "8,CK8,A,B,S,F,",
]
SALES_LINES = [
    "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price",
    "SO1,P1,1,20240101,20240102,20240103,1.23,1,1.23", "SO2,P1,1,20240101,20240102,20240103,1.239,1,1.23",
]


def test_both_loaders_agree_on_tables_and_quarantine(spark, tmp_path):
    st, rows = store(spark), []
    for contract, lines in ((C.CUSTOMERS, CUSTOMER_LINES), (C.SALES, SALES_LINES)):
        folder = tmp_path / "files" / contract.name
        folder.mkdir(parents=True)
        (folder / contract.source_file).write_bytes("".join(line + "\r\n" for line in lines).encode())
        rows += [(contract.source_file, n, line + "\r") for n, line in enumerate(lines, 1)]
    loading.load_bronze(spark, spark.createDataFrame(rows, "file_name string, line_no int, line string"), layer="from_lines")
    loading.load_bronze_files(spark, str(tmp_path / "files"), layer="from_files")
    for contract in (C.CUSTOMERS, C.SALES):
        tables = [sorted(map(str, st.read(layer, contract.name).collect())) for layer in ("from_lines", "from_files")]
        assert [t.replace("\\r\\n", "\\n") for t in tables[0]] == [t.replace("\\r\\n", "\\n") for t in tables[1]]
    bad = [sorted((r.table_name, r.reason if r.reason.startswith("invalid") else "") for r in st.read(layer, "_quarantine").collect())
           for layer in ("from_lines", "from_files")]
    assert bad[0] == bad[1] and len(bad[0]) == 4
