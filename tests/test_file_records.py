"""CSV files read in parts against the same bodies read whole."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql.types import StructType

from ledgerlake.plans import runs
from ledgerlake.schemas import HOLDINGS, SCHEMAS
from ledgerlake.sources.file_records import file_records
from ledgerlake.sources.sink import Warehouse
from ledgerlake.sources.uploads import records
from support import assert_same_rows, data_dir

HEADER = "external_tx_id,note,token_symbol,tx_type,amount,occurred_at"


@pytest.fixture
def small_blocks(spark):
    """Blocks of about 200 bytes, so that even small files are read in many parts."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(n) for n in names]
    spark.conf.set(names[0], "200")
    spark.conf.set(names[1], "0")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def written(spark, uploads):
    """A manifest of files with the bodies of upload rows."""
    folder = tempfile.mkdtemp(prefix="parts-")
    rows = []
    for f in uploads:
        path = f"{folder}/{f[0]}.csv"
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(f[4])
        rows.append((f[0], f[1], path, f[3]))
    return spark.createDataFrame(rows, "upload_id string, user_id string, path string, created_at timestamp")


def made(bodies: dict[str, str]):
    return [(name, "u1", f"{name}.csv", None, body) for name, body in bodies.items()]


def test_parts_give_the_records_of_whole_bodies(spark, small_blocks):
    landed = [tuple(f) for f in spark.read.parquet(f"{data_dir('sf0.01')}/upload_files.parquet").orderBy("upload_id").limit(6).collect()]
    # Made-up bodies: values over many lines, blank lines inside and outside quotes, CRLF endings, no data.
    line = 'x{0},"note {0}, ""quoted""\r\n\r\n  \r\nlast, é",BTC,BUY,{0}.5,2025-01-02\r\n\r\n'
    uploads = landed + made({
        "many": HEADER + "\r\n" + "".join(line.format(k) for k in range(60)),
        "long": HEADER + '\n1,"' + "a,b\n" * 300 + '",BTC,BUY,1,2025-01-02\n2,,ETH,SELL,1,2025-01-02',
        "short": HEADER + "\nx,BTC\n", "header": HEADER + "\n", "empty": "", "blank": "\n \n" + HEADER + "\n\n1,,BTC,BUY,1,2025-01-02"})
    manifest = written(spark, uploads)
    long = manifest.filter("upload_id = 'long'").first().path
    assert spark.read.text(long).select("_metadata.file_block_start").distinct().count() > 5
    from_parts = file_records(spark, manifest)
    whole = records(spark.createDataFrame(uploads, SCHEMAS["upload_files"]))
    assert_same_rows(from_parts.drop("created_at").collect(), whole.drop("created_at").collect())


def test_unclosed_quote_and_no_files(spark, small_blocks):
    body = HEADER + "\n1,,BTC,BUY,1,2025-01-02\n2,\"open,BTC,BUY,1,2025-01-02\n" + "3,,BTC,BUY,1,2025-01-02\n" * 30
    manifest = written(spark, made({"open": body}))
    got = file_records(spark, manifest).orderBy("record_no").collect()
    assert [(r.record_no, r.external_tx_id, r.malformed) for r in got] == [(1, "1", False), (2, "2", True)]
    assert file_records(spark, manifest.limit(0)).collect() == []


def test_imported_files_write_what_landed_bodies_do(spark):
    root = data_dir("sf0.001")
    uploads = [tuple(f) for f in spark.read.parquet(f"{root}/upload_files.parquet").collect()]
    from_bodies, from_files = (Warehouse(spark, tempfile.mkdtemp(prefix="wh-")) for _ in range(2))
    runs.import_uploads(spark, root, from_bodies, "1")
    manifest = written(spark, uploads)
    runs.import_files(spark, root, from_files, "1", manifest)
    runs.import_files(spark, root, from_files, "2", manifest)
    same = lambda table, *columns: assert_same_rows(*(
        out.read_latest(table, HOLDINGS).select(*columns).collect() for out in (from_files, from_bodies)))
    same("holdings", "user_id", "token_symbol", "total_amount")
    counts = StructType.fromDDL("upload_id string, status string, total_rows int, processed_rows int, invalid_rows int, inserted_rows int")
    outcomes = [out.read_all("csv_uploads", counts) for out in (from_files, from_bodies)]
    assert_same_rows(*(o.collect() for o in outcomes))
