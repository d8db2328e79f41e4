"""Workbooks reconciled as they arrive, with made-up damaged ones among them, and CSV files without declared types."""

import os
import uuid

from quarterwise.plans import jobs
from quarterwise.sources.csv import read_csv_inferred
from quarterwise.streaming import uploads
from tests.helpers import assert_same_rows, rows_of
from tests.test_workbooks import FIRST, SECOND, build_xlsx


def test_bad_uploads_are_set_aside_and_none_counts_twice(spark, scratch_dir):
    def changed(**sheets):
        return build_xlsx(list((FIRST | sheets).items()))

    lines, paid = FIRST["Payslips"], FIRST["Disbursements"]
    good = {"first": build_xlsx(list(FIRST.items())), "second": build_xlsx(list(SECOND.items()))}
    bad = {
        "not a zip": b"no workbook",
        "no sheet": build_xlsx([("Payslips", lines)]),
        "no column": changed(PayCodes=[["pay_code"], ["ORD"]]),
        "bad end": changed(Payslips=[*lines, [None, "ORD", 1, "TBC", None]]),
        "bad payment": changed(Disbursements=[*paid, [None, "yesterday", 1]]),
        "bad amount": changed(Disbursements=[*paid, [5, "2024-04-28T00:00:00", "ten"]]),
    }
    arriving, table = f"{scratch_dir}/arriving", f"quarterwise_uploads_{uuid.uuid4().hex[:8]}"

    def arrive(folder, books):
        rows = [(name, len(content), bytearray(content)) for name, content in books.items()]
        spark.createDataFrame(rows, uploads.UPLOAD_SCHEMA).write.parquet(f"{arriving}/{folder}")

    def run():
        uploads.reconcile_uploads(
            spark, f"{arriving}/*/*.parquet", table, f"{table}_aside", f"{scratch_dir}/checkpoint", files_per_batch=3
        ).awaitTermination()

    arrive("one", {"first": good["first"], **bad})
    run()
    # The commit of the last micro-batch is lost, as when the job stops right after storing it.
    commits = f"{scratch_dir}/checkpoint/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    run()
    arrive("two", {"second": good["second"]})
    run()
    whole = spark.createDataFrame([(n, len(c), bytearray(c)) for n, c in good.items()], uploads.UPLOAD_SCHEMA)
    expected = jobs.reconcile_workbooks(spark, whole, f"{scratch_dir}/out")
    assert_same_rows(rows_of(spark.table(table).drop("batch")), rows_of(expected))
    reasons = {r["path"]: r["reason"] for r in spark.table(f"{table}_aside").collect()}
    assert set(reasons) == set(bad)
    assert "TBC" in reasons["bad end"] and "yesterday" in reasons["bad payment"] and "ten" in reasons["bad amount"]


def test_types_are_inferred_from_all_files(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/csv")
    files = {
        "a.csv": 'id,share,code,day,none\n1,2,007,2024-01-01,\n,,,,\n',
        "b.csv": 'share,id,code,day,none\n-.5e1,-20,"x\ny",2024-01-02,\n1,3,"",NA,\n',
    }
    for name, text in files.items():
        with open(f"{scratch_dir}/csv/{name}", "w") as f:
            f.write(text)
    found = read_csv_inferred(spark, f"{scratch_dir}/csv")
    assert dict(found.dtypes) == {"id": "bigint", "share": "double", "code": "string", "day": "string", "none": "bigint"}
    assert sorted(map(tuple, found.dropna(subset="id").collect())) == [
        (-20, -5.0, "x\ny", "2024-01-02", None), (1, 2.0, "007", "2024-01-01", None), (3, 1.0, "", "NA", None)
    ]
    assert found.where("id is null").count() == 1
