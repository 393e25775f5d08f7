import csv
import gzip
import io
import logging
import random
import tracemalloc
import zipfile

import pytest
from pyspark.sql import functions as F

from orgweave import schemas
from orgweave.plans import extract
from orgweave.sources import archives, landing
from orgweave.sources.exports import FORMATS, Exports
from orgweave.warehouse import Warehouse
from tests import odd_archives
from tests.helpers import (
    assert_same_rows,
    configured,
    run_reference_sql,
    create_input_df,
    read_table,
    collect_sorted_tuples,
    write_table,
)

EXTRACT_JOBS = {
    "establishments": extract.extract_establishments,
    "legal_units": extract.extract_legal_units,
    "associations": extract.extract_associations,
    "addresses": extract.extract_addresses,
}


@pytest.fixture(params=["sample_dir", "odd_dir"])
def landing_dir(request) -> str:
    return request.getfixturevalue(request.param)


def expected_audit(landing_files):
    return [
        {name: value for name, value in entry.items() if name != "rows"}
        for entry in odd_archives.audit(landing_files)
    ]


@pytest.mark.parametrize("registry", EXTRACT_JOBS)
def test_raw_rows_match_reference_parser(spark, landing_dir, registry):
    df = EXTRACT_JOBS[registry](spark, landing_dir)
    assert df.schema == schemas.REGISTRIES[registry]
    assert_same_rows(
        df,
        odd_archives.expected_raw_rows(
            read_table(landing_dir, "landing_files"), registry
        ),
    )


def test_audit_matches_reference_parser(spark, landing_dir):
    landing_files = read_table(landing_dir, "landing_files")
    assert_same_rows(
        extract.archive_member_audit(spark, landing_dir), expected_audit(landing_files)
    )


def test_load_counts_reconcile_and_rerun_is_idempotent(spark, landing_dir, tmp_path):
    landing_files = read_table(landing_dir, "landing_files")
    first_run_df = extract.extract_all_sources(spark, landing_dir, str(tmp_path))
    for row in first_run_df.collect():
        registry_files = [
            file for file in landing_files if file["registry"] == row.registry
        ]
        members = odd_archives.audit(registry_files)
        assert row.archives == len(registry_files)
        assert row.rows_read == sum(member["records"] or 0 for member in members)
        assert row.rows_overlong == sum(
            member["overlong_records"] or 0 for member in members
        )
        assert row.rows_written == len(
            odd_archives.expected_raw_rows(registry_files, row.registry)
        )
        assert (
            row.rows_read
            == row.rows_overlong + row.rows_no_coordinates + row.rows_written
        )
    output_paths = sorted(tmp_path.rglob("*"))
    assert collect_sorted_tuples(
        extract.extract_all_sources(spark, landing_dir, str(tmp_path))
    ) == collect_sorted_tuples(first_run_df)
    assert sorted(tmp_path.rglob("*")) == output_paths


def test_csv_fields_are_unquoted_without_trimming(spark, odd_dir):
    df = extract.extract_establishments(spark, odd_dir)
    names = dict(
        collect_sorted_tuples(df.select("siret", "denominationusuelleetablissement"))
    )
    assert names["11111111100011"] == 'say "hi", then\r\n\r\ngo'
    assert names["11111111100029"] == 'a 5" nail'
    assert names["33333333300010"] is None
    assert "44444444400015" not in names


@pytest.mark.parametrize("block_bytes", [1, 7])
def test_parsing_is_independent_of_block_boundaries(spark, block_bytes):
    # Fuzz block splitting with random strings of delimiters, quotes and line endings.
    rng = random.Random(block_bytes)
    fuzz_texts = (
        "".join(rng.choices([",", '"', '""', "\n", "\r\n", "é", "x", " "], k=40))
        for _ in range(200)
    )
    landing_files = odd_archives.make_landing_files() + [
        {
            "file_name": f"noise {i}",
            "registry": "legal_units",
            "payload": odd_archives.make_zip(
                stock_csv="siren,nomUniteLegale,categorieEntreprise\n" + text
            ),
        }
        for i, text in enumerate(fuzz_texts)
    ]
    exports = Exports(
        create_input_df(spark, "landing_files", landing_files), block_bytes
    )
    assert_same_rows(exports.audit(), expected_audit(landing_files))
    for registry in ("legal_units", "associations"):
        assert_same_rows(
            exports.rows(registry).drop("file_name"),
            odd_archives.expected_raw_rows(landing_files, registry),
        )


def test_large_archive_is_parsed_in_parallel(spark):
    buffer = io.StringIO()
    long_name = 'a "long", broken\nname ' * 5_000
    csv.writer(buffer).writerows(
        [
            ("siren", "nomUniteLegale"),
            ("0", long_name),
            *((n, n * n) for n in range(1, 40_000)),
        ]
    )
    file = {
        "file_name": "all",
        "registry": "legal_units",
        "payload": odd_archives.make_zip(stock_csv=buffer.getvalue()),
    }
    scaled_down_conf = {
        "spark.sql.files.maxPartitionBytes": "64k",
        "spark.sql.autoBroadcastJoinThreshold": "16k",
    }
    with configured(spark, scaled_down_conf):
        df = Exports(
            create_input_df(spark, "landing_files", [file]), block_bytes=512
        ).rows("legal_units")
        rows_per_partition = [
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert df.filter("siren = '0'").first().nomunitelegale == long_name
    assert sum(rows_per_partition) == 40_000
    assert max(rows_per_partition) < 15_000


def make_compressed_archive(content, method=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        archive.writestr("stock.csv", content)
    return buffer.getvalue()


def test_bit_flips_do_not_crash_extraction_or_corrupt_rows(spark):
    # Simulate corruption by flipping each bit of each small archive in turn.
    methods = zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA
    valid_archives = [
        ("legal_units", make_compressed_archive("siren\n111111111\n", method))
        for method in methods
    ]
    valid_archives.append(
        (
            "addresses",
            gzip.compress(f"{odd_archives.ADDRESS_HEADER}\n1;;;;;;45;4\n".encode()),
        )
    )
    landing_files = []
    for archive_id, (registry, payload) in enumerate(valid_archives):
        landing_files.append(
            {
                "file_name": f"sound {archive_id}",
                "registry": registry,
                "payload": payload,
            }
        )
        for bit in range(8 * len(payload)):
            corrupted = (int.from_bytes(payload) ^ 1 << bit).to_bytes(len(payload))
            landing_files.append(
                {
                    "file_name": f"{archive_id} {bit}",
                    "registry": registry,
                    "payload": corrupted,
                }
            )
    exports = Exports(create_input_df(spark, "landing_files", landing_files))
    statuses = dict(
        collect_sorted_tuples(exports.audit().select("file_name", "status"))
    )
    units = exports.rows("legal_units").collect()
    addresses = exports.rows("addresses").collect()
    assert {row.siren for row in units} == {"111111111"} and {
        (row.numero, row.lat) for row in addresses
    } == {("1", 45)}
    assert {row.file_name for row in units + addresses} == {
        name for name in statuses if statuses[name] != "damaged"
    }
    for archive_id in range(len(valid_archives)):
        assert statuses[f"sound {archive_id}"] == "read"
        assert (
            sum(
                status == "damaged"
                for name, status in statuses.items()
                if name[0] == str(archive_id)
            )
            > 300
        )


def test_file_system_error_is_not_treated_as_corruption(monkeypatch):
    class FailingStream(io.BytesIO):
        def read(self, *size):
            raise OSError("the disk is gone")

    monkeypatch.setattr(
        archives, "open_path", lambda _: FailingStream(make_compressed_archive("siren"))
    )
    with pytest.raises(archives.StorageError):
        list(
            archives._unpack_archive(
                {"path": ""}, FORMATS["legal_units"], archives.BLOCK_BYTES
            )
        )


def test_unclosed_quote_is_scanned_to_eof_in_bounded_memory():
    unclosed_csv = b'siren\n"' + b"1,2\n" * 10_000_000
    for content, status in (
        (unclosed_csv, "unparsable"),
        (unclosed_csv + b"\xff", "undecodable"),
    ):
        file = {"payload": make_compressed_archive(content)}
        tracemalloc.start()
        (result,) = archives._unpack_archive(
            file, FORMATS["legal_units"], archives.BLOCK_BYTES
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert result["status"] == status and peak_bytes < 20 * archives.BLOCK_BYTES


def test_bom_is_stripped_from_latin_1_header(spark):
    payload = odd_archives.make_zip(a_csv=odd_archives.BOM + b"id;titre\nW1;caf\xe9\n")
    landing_df = create_input_df(
        spark,
        "landing_files",
        [{"file_name": "a", "registry": "associations", "payload": payload}],
    )
    assert collect_sorted_tuples(
        Exports(landing_df).rows("associations").select("id", "titre")
    ) == [("W1", "café")]


def test_changed_archive_is_extracted_again(spark, tmp_path):
    for siren in ("1", "2"):
        file = {
            "file_name": "a",
            "registry": "legal_units",
            "payload": make_compressed_archive(f"siren\n{siren}"),
        }
        write_table(tmp_path, "landing_files", [file])
        assert (
            extract.extract_legal_units(spark, str(tmp_path), str(tmp_path / "output"))
            .first()
            .siren
            == siren
        )


def test_missing_source_returns_empty_table_and_logs_warning(spark, tmp_path, caplog):
    write_table(
        tmp_path,
        "landing_files",
        [
            f
            for f in odd_archives.make_landing_files()
            if f["registry"] != "legal_units"
        ],
    )
    with caplog.at_level(logging.WARNING):
        df = extract.extract_legal_units(spark, str(tmp_path))
    assert df.schema == schemas.LEGAL_UNITS and df.isEmpty()
    assert "no legal_units archive" in caplog.text


def test_skipped_members_are_reported(spark, odd_dir, tmp_path):
    extract.extract_associations(spark, odd_dir, str(tmp_path))
    report = Warehouse(spark, str(tmp_path)).report("skipped_associations").read()
    assert collect_sorted_tuples(report.select("member_name", "status")) == [
        ("c.csv", "unparsable"),
        ("d.csv", "unparsable"),
    ]


def test_reads_landing_archives_from_plain_files(spark, tmp_path):
    landing_files = [
        file
        for file in odd_archives.make_landing_files()
        if file["registry"] in schemas.REGISTRIES and file["payload"]
    ]
    files_dir = tmp_path / "as files"
    table_dir = tmp_path / "as_table"
    for file in landing_files:
        (files_dir / file["registry"]).mkdir(parents=True, exist_ok=True)
        (files_dir / file["registry"] / file["file_name"]).write_bytes(file["payload"])
    write_table(table_dir, "landing_files", landing_files)
    for directory in (files_dir, table_dir):
        write_table(
            directory, "landing_manifest", odd_archives.make_manifest(landing_files)
        )
    assert_same_rows(
        extract.verify_landing_files(spark, str(files_dir)),
        run_reference_sql("verify_landing_files", table_dir),
    )
    assert_same_rows(
        extract.archive_member_audit(spark, str(files_dir)),
        expected_audit(landing_files),
    )


def test_empty_landing_dir_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        landing.read_archives(spark, str(tmp_path))


def test_recorded_checksum_is_verified_on_next_run(spark, tmp_path):
    landing_files = odd_archives.make_landing_files()
    output_dir = str(tmp_path / "output")
    manifest = odd_archives.make_manifest(landing_files)
    write_table(tmp_path, "landing_manifest", manifest)

    def run_verification(files):
        write_table(tmp_path, "landing_files", files)
        verification = extract.verify_landing_files(spark, str(tmp_path), output_dir)
        return verification.filter("file_name = 'associations 0'").first()

    first_result = run_verification(landing_files)
    assert first_result.status == "recorded"
    warehouse = Warehouse(spark, output_dir)
    stored_checksums = dict(
        collect_sorted_tuples(
            warehouse.table("landing_manifest")
            .read()
            .select("file_name", "recorded_md5")
        )
    )
    assert stored_checksums == {
        entry["file_name"]: entry.get("recorded_md5") for entry in manifest
    } | {first_result.file_name: first_result.md5}
    assert warehouse.report("landing").counts()["failed"] == 4
    assert run_verification(landing_files).status == "verified"
    assert (
        run_verification(
            [file | {"payload": file["payload"] + b"!"} for file in landing_files]
        ).status
        == "changed"
    )
