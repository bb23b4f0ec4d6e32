"""What jobs leave behind besides their result: exported documents and provisioned profiles."""

import glob
import json
import os
import shutil

from rosterflow.plans import ingest
from rosterflow.plans.documents import write_documents
from rosterflow.plans.store import SnapshotStore


def test_one_document_per_accepted_file(spark, sf001, scratch):
    store = SnapshotStore(spark, scratch)
    report = {r.file_id: r for r in ingest.roster_export_json(spark, sf001, store).collect()}
    written = {}
    for path in glob.glob(f"{scratch}/roster_export/*/*/file_id=*/part-*"):
        with open(path, encoding="utf-8") as f:
            assert written.setdefault(path.split("file_id=")[1].split("/")[0], doc := json.load(f)) is doc  # no second part
    assert written.keys() == report.keys()
    cells = {(r.file_id, r.row_no): r.cells for r in spark.read.parquet(f"{sf001}/sheet_rows.parquet").collect()}
    for file_id, doc in written.items():
        assert doc["analysis"] == json.loads(report[file_id].analysis) and len(doc["rows"]) == report[file_id].rows_loaded
        assert doc["rows"] == [c for (f, _), c in sorted(cells.items(), key=lambda x: x[0]) if f == file_id and any((c or {}).values())]


def test_each_document_is_one_file_and_nothing_else(spark, scratch):
    keys = ["a", "b c", "ñ/50%", "x=[1]", ""]
    lines = spark.createDataFrame([(k, f"{k} {i}") for k in keys for i in range(3)], "key string, value string").repartition(2, "key")
    write_documents(lines.sortWithinPartitions("key", "value"), "key", f"{scratch}/written")
    assert [len(os.listdir(folder)) for folder in glob.glob(f"{scratch}/written/*")] == [1] * len(keys)
    # Spark reads the keys back from the names of the folders; an empty one is null.
    read = spark.read.text(f"{scratch}/written", wholetext=True).collect()
    assert {r.key or "": r.value for r in read} == {k: "".join(f"{k} {i}\n" for i in range(3)) for k in keys}
