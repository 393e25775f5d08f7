"""Test that streaming output matches the reference results regardless of arrival order, batching and restarts."""

import random
from datetime import UTC, datetime
from pathlib import Path

import pytest

from orgweave import schemas
from orgweave.plans import build
from orgweave.sources import scratch
from orgweave.streaming import ingest, requests, updates
from orgweave.warehouse import Warehouse
from tests import odd_archives
from tests.helpers import assert_same_rows, run_reference_sql, read_table, write_table

# (job, streaming input tables, last table written by each micro-batch)
STREAMS = [
    (
        updates.stream_update_upserts,
        ["establishment_updates"],
        "changed_establishments/rows",
    ),
    (
        updates.stream_postal_stats,
        ["establishment_updates"],
        "live_postal_stats/totals",
    ),
    (requests.stream_record_lookups, ["api_requests"], "lookup_answers/rows"),
    (requests.stream_request_health, ["api_requests"], "request_health/rows"),
    (
        requests.stream_stale_lookups,
        ["api_requests", "establishment_updates"],
        "stale_lookups/events",
    ),
]


class IncrementalSource:
    """An input directory that receives the rows of each streaming table in random order, in three parts."""

    def __init__(self, source, data_dir, streaming_tables):
        self.folder = data_dir
        self.rows = {name: read_table(source, name) for name in streaming_tables}
        for name in schemas.INPUTS:
            if name in streaming_tables:
                random.Random(name).shuffle(self.rows[name])
                (data_dir / f"{name}.parquet").mkdir(parents=True)
            else:
                write_table(data_dir, name, read_table(source, name))

    def deliver(self, *parts) -> str:
        for name, rows in self.rows.items():
            for part in parts:
                write_table(self.folder, name, rows[part::3], f"part-{part}")
        return str(self.folder)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_each_archive_is_ingested_exactly_once(
    request, spark, tmp_path, stop_at, tables
):
    source = request.getfixturevalue(tables)
    incremental_source = IncrementalSource(source, tmp_path / "data", ["landing_files"])
    output_dir = str(tmp_path / "output")
    with stop_at("ledger", version=0):
        ingest.stream_landing_ingest(
            spark, incremental_source.deliver(0, 1), output_dir
        )
    ledger_df = ingest.stream_landing_ingest(
        spark, incremental_source.deliver(2), output_dir
    )

    verification_results = {
        row["file_name"]: row
        for row in run_reference_sql("verify_landing_files", source).to_pylist()
    }
    landing_files = read_table(source, "landing_files")
    usable_files = [
        f
        for f in landing_files
        if verification_results[f["file_name"]]["usable"]
        and f["registry"] in schemas.REGISTRIES
    ]
    expected = [
        {
            "file_name": file["file_name"],
            "registry": file["registry"],
            "status": verification_results[file["file_name"]]["status"],
            "rows_appended": (
                len(odd_archives.expected_raw_rows([file], file["registry"]))
                if file in usable_files
                else 0
            ),
        }
        for file in landing_files
    ]
    assert_same_rows(ledger_df, expected)
    for registry in schemas.REGISTRIES:
        raw_df = Warehouse(spark, output_dir).raw(registry).read()
        assert_same_rows(raw_df, odd_archives.expected_raw_rows(usable_files, registry))


def test_streaming_ingest_of_plain_files_matches_batch_build(spark, tiny_dir, tmp_path):
    landing_files = read_table(tiny_dir, "landing_files")
    landing_dir = tmp_path / "landing"
    warehouse = Warehouse(spark, str(tmp_path / "output"))
    write_table(
        landing_dir, "landing_manifest", read_table(tiny_dir, "landing_manifest")
    )
    for batch in (landing_files[::2], landing_files[1::2]):
        for file in batch:
            (landing_dir / file["registry"]).mkdir(exist_ok=True)
            (landing_dir / file["registry"] / file["file_name"]).write_bytes(
                file["payload"]
            )
        ingest.stream_landing_ingest(spark, str(landing_dir), warehouse.root)
        build.run_phases(warehouse, str(landing_dir), "normalize")
    build.run_phases(warehouse, str(landing_dir), "load")
    assert_same_rows(
        warehouse.unified.read(),
        build.build_registry_from_archives(spark, tiny_dir).toArrow(),
    )


def test_stale_lookups_read_only_adjacent_weeks_and_clean_up_scratch_files(
    spark, tmp_path, written
):
    def get_month_start(month):
        return datetime(2025, month, 1, tzinfo=UTC)

    siret = "1" * 14
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_SETTING))
    initial_paths = set(checkpoint_dir.iterdir())
    update_rows = [
        {"update_id": month, "siret": siret, "changed_at": get_month_start(month)}
        for month in range(1, 13)
    ]
    request_rows = [
        {
            "request_id": m,
            "endpoint": "siret",
            "argument": siret,
            "requested_at": get_month_start(m),
        }
        for m in (2, 11)
    ]
    write_table(tmp_path, "establishment_updates", update_rows, "all")
    for part, rows in (("none", []), ("two", request_rows)):
        write_table(tmp_path, "api_requests", rows, part)
        stale_lookups_df = requests.stream_stale_lookups(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert sorted(row[:2] for row in stale_lookups_df.collect()) == [(2, 2), (11, 11)]
    assert (
        len({file for df in written for file in df.inputFiles() if "/events/" in file})
        == 2
    )
    assert set(checkpoint_dir.iterdir()) == initial_paths
