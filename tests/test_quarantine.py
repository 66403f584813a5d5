"""Tests for splitting a snapshot into clean and quarantined rows."""

from fibrescout.quality.quarantine import quarantine_inventory
from fibrescout.sources.definitions import INVENTORY
from fibrescout.sources.tables import TableSources
from tests.support import collect_multiset


def test_rerun_overwrites_both_outputs_and_preserves_unrelated_files(
    spark, messy_dir, tmp_path
):
    all_loads_df = TableSources(spark, messy_dir).table(INVENTORY)
    snapshot_df = all_loads_df.filter("load_date = '2024-06-10'")
    (tmp_path / "notes.txt").write_text("not the job's own")
    quarantine_inventory(all_loads_df, str(tmp_path))
    quarantined_rows = collect_multiset(
        quarantine_inventory(snapshot_df, str(tmp_path)).drop("reasons")
    )
    clean_rows = collect_multiset(spark.read.parquet(f"{tmp_path}/clean"))
    assert quarantined_rows and clean_rows
    assert quarantined_rows + clean_rows == collect_multiset(snapshot_df)
    assert (tmp_path / "notes.txt").exists()
