"""Tests for the build phases: published outputs, resuming and failure reporting."""

import json
import logging
from pathlib import Path

import pytest

from orgweave import cli, schemas
from orgweave.plans import build, load, searching, serving
from orgweave.registry import unified
from orgweave.warehouse import LOOKUP_KEYS, Warehouse
from tests import odd_archives
from tests.helpers import (
    assert_same_rows,
    run_reference_sql,
    get_final_plan,
    read_table,
    write_table,
)


def write_expected_raw_tables(landing_dir, output_dir):
    """Write the raw tables that the reference parser produces from the usable archives."""
    usable_names = {
        row["file_name"]
        for row in run_reference_sql("verify_landing_files", landing_dir).to_pylist()
        if row["usable"]
    }
    landing_files = [
        file
        for file in read_table(landing_dir, "landing_files")
        if file["file_name"] in usable_names
    ]
    for registry in schemas.REGISTRIES:
        write_table(
            output_dir,
            registry,
            odd_archives.expected_raw_rows(landing_files, registry),
        )
    write_table(output_dir, "establishment_updates", [])
    return output_dir


def test_cli_runs_single_job(spark, odd_dir, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert "route_search_box" in capsys.readouterr().out
    assert (
        cli.main(
            ["run", "route_search_box", "--data", odd_dir, "--output", str(tmp_path)]
        )
        == 0
    )
    result_df = Warehouse(spark, str(tmp_path)).table("results/route_search_box").read()
    assert_same_rows(result_df, run_reference_sql("route_search_box", odd_dir))


def test_cli_rejects_threshold_for_unknown_check(tmp_path):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "build",
                "--landing",
                str(tmp_path),
                "--output",
                str(tmp_path),
                "--threshold",
                "typo=1",
            ]
        )


def test_missing_legal_unit_source_logs_warning(spark, odd_dir, caplog):
    with caplog.at_level(logging.WARNING):
        load.unified_without_legal_units(spark, odd_dir)
    assert "legal_units not found" in caplog.text


def test_key_lookups_push_down_filters_and_reflect_reload(
    spark, odd_dir, tiny_dir, tmp_path
):
    counts = (
        serving.keyed_layout_lookups(spark, odd_dir, str(tmp_path))
        .filter("row_count > 0")
        .collect()
    )
    warehouse = Warehouse(spark, str(tmp_path))
    for key in LOOKUP_KEYS:
        examples = [row for row in counts if row.key_kind == key][:3]
        matched_df = warehouse.find(key, *(row.key_value for row in examples * 2))
        assert matched_df.count() == sum(row.row_count for row in examples) > 0
        assert (
            f"GreaterThanOrEqual({key}," in get_final_plan(matched_df)
            and len(matched_df.inputFiles()) <= 3
        )
    reloaded_count = load.unified_records(spark, tiny_dir, str(tmp_path)).count()
    assert [warehouse.unified.by(key).counts()["rows"] for key in LOOKUP_KEYS] == [
        reloaded_count
    ] * 4


def test_export_writes_one_json_document_per_line(spark, odd_dir, tmp_path):
    documents = serving.export_record_documents(spark, odd_dir, str(tmp_path))
    export_dir = Path(
        *Warehouse(spark, str(tmp_path)).table("record_documents").locations()
    )
    lines = [
        line
        for file in export_dir.glob("*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert_same_rows(documents, [json.loads(line) for line in lines])


def test_filtered_search_scans_one_file_per_published_table(
    spark, sample_dir, tmp_path, written
):
    load.search_index(spark, sample_dir, str(tmp_path))
    request = {
        "request_id": 1,
        "endpoint": "search",
        "argument": "boulangerie",
        "dept": "69",
    }
    write_table(tmp_path, "api_requests", [request])
    written.clear()
    hits = searching.search_ranked(spark, str(tmp_path))
    scanned_files = [file for df in (*written, hits) for file in df.inputFiles()]
    warehouse = Warehouse(spark, str(tmp_path))
    assert not hits.isEmpty()
    for table in (warehouse.index, warehouse.vocabulary, warehouse.corpus):
        assert (
            len([file for file in scanned_files if f"{table.path}/" in file])
            == 1
            < len(table.read().inputFiles())
        )
