"""Results must not depend on caches, and must follow their inputs."""

import os
import shutil
from rosterflow.plans import changes
from rosterflow.plans.store import SnapshotStore, input_state


def test_changed_inputs_give_new_results(spark, data_root, scratch):
    tables = os.path.join(scratch, "tables")
    shutil.copytree(f"{data_root}/sf0.001", tables, copy_function=shutil.copyfile)
    os.chmod(tables, 0o755)
    store = SnapshotStore(spark, os.path.join(scratch, "store"))
    first, state = changes.check_in_batch(spark, tables, store=store).count(), input_state(spark, tables)
    assert changes.check_in_batch(spark, tables, store=store).count() == first and len(store.versions()) == 1
    shutil.copyfile(f"{data_root}/sf0.01/checkin_requests.parquet", f"{tables}/checkin_requests.parquet")
    assert input_state(spark, tables) != state
    changes.check_in_batch(spark, tables, store=store).count()
    assert len(store.versions()) == 2
    # Another store object over the same folder, as another application has it, finds both versions.
    assert len(SnapshotStore(spark, store.root).versions()) == 2


def test_purged_roster_keeps_its_columns(spark, sf001, scratch):
    store = SnapshotStore(spark, os.path.join(scratch, "store"))
    changes.cascade_delete(spark, sf001, store=store)
    written = store.read("roster", store.latest_version("roster"))
    assert written.columns == spark.read.parquet(f"{sf001}/roster.parquet").columns
