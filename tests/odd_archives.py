"""Malformed landing archives and a sequential reference reader that computes the expected results.

The contents, the corruption and the error page are synthetic test data.
"""

import csv
import gzip
import hashlib
import io
import math
import zipfile
import zlib
from datetime import UTC, datetime

import numpy as np

from orgweave import schemas
from orgweave.functions.delimited import NULL_MARKERS

BOM = b"\xef\xbb\xbf"
SITE_HEADER = ",".join(schemas.ESTABLISHMENTS.names)
ADDRESS_HEADER = ";".join(schemas.ADDRESSES.names)


def make_zip(**members: str | bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name.replace("_", "."), content)
    return buffer.getvalue()


def make_site_line(siret: str, name: str = "", head_office_flag: str = "true") -> str:
    return f"{siret},{siret[:9]},{head_office_flag},{name},,1,,RUE,des Lilas,69001,Valmont,69381,10.71C,NAFRev2,NN,A,N"


def make_landing_files() -> list[dict]:
    sites_csv = "\r\n".join(
        [
            '"SIRET"' + SITE_HEADER.removeprefix("siret"),
            make_site_line("11111111100011", '"say ""hi"", then\r\n\r\ngo"', "TRUE"),
            "",
            make_site_line("11111111100029", 'a 5" nail', "yes"),
            make_site_line("22222222200018", '"quoted" and ""not""', "False"),
            make_site_line("33333333300010", '"NA"', ""),
            make_site_line("44444444400015", " none ") + ",",
            "55555555500017,555555555",
            '""',
            make_site_line("66666666600014", "Crêperie 人参"),
        ]
    )
    minimal_csv = f"{SITE_HEADER}\n{make_site_line('77777777700013')}\n"
    address_lines = "\n".join(
        f"1;;Rue des Lilas;69001;69381;Valmont;{coordinates}"
        for coordinates in [
            "45.76;4.83",
            "95;1e1",
            ";4.83",
            "1f;4.83",
            "NAN;4.83",
            '" 45.5";-.5',
            "45;4;surplus",
            "45",
        ]
    )
    addresses_csv = f"{ADDRESS_HEADER}\n{address_lines}\n".encode()
    payloads_by_registry = {
        "establishments": [
            make_zip(
                readme_txt="notes",
                stock_csv=BOM + sites_csv.encode(),
                annex_csv=minimal_csv,
            ),
            make_zip(stock_csv="\n\nextra," + minimal_csv.replace("\n7", "\nx,7")),
            make_zip(stock_csv=SITE_HEADER),
            make_zip(stock_csv=minimal_csv + '8,"never closed\n'),
            make_zip(stock_csv=minimal_csv.encode() + b'caf\xe9,"open'),
            make_zip(stock_csv=minimal_csv.replace("siren,", "")),
            make_zip(stock_csv=""),
            make_zip(readme_txt="no member to read"),
            make_zip(stock_csv=minimal_csv)[:-30],
            make_zip(stock_csv=minimal_csv).replace(b"Valmont", b"Valmonk"),
        ],
        "legal_units": [
            make_zip(
                stock_csv="denominationUniteLegale,SIREN\nPort Pain,111111111\nNo id,\nPort Pain,111111111\n"
            ),
            b"<html>Service unavailable</html>",
        ],
        "associations": [
            make_zip(
                a_csv="id;siret;titre\nW1; 11111111100011 ;Été\nW2;0000000000000;b\nW3;00000000000000;c\nW4; nan ;d",
                b_csv="titre;id\nÃ©;W5\n".encode("latin-1")
                + b"filler;W0\n" * 20
                + "Fête;W6\n".encode("latin-1"),
                c_csv=BOM,
                d_csv='id;objet\nW7;"never closed',
                e_csv="unknown\nvalue\n",
            )
        ],
        "addresses": [
            gzip.compress(addresses_csv),
            gzip.compress(addresses_csv)[:-12],
            gzip.compress(addresses_csv + b"\xff"),
            gzip.compress(b"numero;lat;lon\n1;45;4\n"),
            b"",
        ],
        "vehicles": [make_zip(stock_csv=minimal_csv)],
    }
    landed_at = datetime(2025, 9, 1, tzinfo=UTC)
    return [
        {
            "file_name": f"{registry} {index}",
            "registry": registry,
            "landed_at": landed_at,
            "payload": payload,
        }
        for registry, payloads in payloads_by_registry.items()
        for index, payload in enumerate(payloads)
    ]


def make_manifest(landing_files: list[dict]) -> list[dict]:
    overrides = {
        "establishments 1": {"recorded_md5": "0" * 32},
        "establishments 2": {"min_bytes": 10**6},
        "establishments 3": {"announced_bytes": 1},
        "associations 0": {"recorded_md5": None, "announced_bytes": None},
    }
    entries = [
        {
            "file_name": file["file_name"],
            "registry": file["registry"],
            "min_bytes": len(file["payload"]),
            "announced_bytes": len(file["payload"]),
            "recorded_md5": hashlib.md5(file["payload"]).hexdigest(),
        }
        | overrides.get(file["file_name"], {})
        for file in landing_files
        if file["file_name"] != "addresses 1"
    ]
    return [
        *entries,
        {"file_name": "never landed", "registry": "addresses", "min_bytes": 1},
    ]


def _members(file: dict) -> list[tuple[str, bytes | None]]:
    try:
        if file["registry"] == "addresses":
            return [("", gzip.decompress(file["payload"]))]
        archive = zipfile.ZipFile(io.BytesIO(file["payload"]))
        return [
            (name, archive.read(name))
            for name in archive.namelist()
            if name.endswith(".csv")
        ]
    except (OSError, EOFError, zipfile.BadZipFile, zlib.error):
        return [("", None)]


def _read(
    registry: str, member_index: int, content: bytes | None
) -> tuple[str, str | None, list[list[str]]]:
    """Parse an archive member and return its status, encoding and rows, including the header."""
    if content is None:
        return "damaged", None, []
    if member_index and registry != "associations":
        return "ignored", None, []
    try:
        encoding, text = "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        if registry != "associations":
            return "undecodable", None, []
        encoding, text = "latin-1", content.decode("latin-1")
    separator = "," if registry in ("establishments", "legal_units") else ";"
    *rows, last_row = filter(
        None, csv.reader(io.StringIO(text + "\nEND", newline=""), delimiter=separator)
    )
    if not rows or last_row != ["END"]:
        return "unparsable", None, []
    rows[0] = [name.lower() for name in rows[0]]
    if registry in ("establishments", "addresses") and set(
        schemas.REGISTRIES[registry].names
    ) - set(rows[0]):
        return "missing_columns", None, []
    return "read", encoding, rows


def audit(landing_files: list[dict]) -> list[dict]:
    """Return one audit entry per archive member, with uncast `rows` for members that were read successfully."""
    entries = []
    for file in landing_files:
        for member_index, (name, content) in enumerate(
            _members(file) if file["registry"] in schemas.REGISTRIES else []
        ):
            status, encoding, rows = _read(file["registry"], member_index, content)
            header, *records = rows or [[]]
            counts = {
                "records": len(records),
                "overlong_records": sum(
                    len(record) > len(header) for record in records
                ),
                "short_records": sum(len(record) < len(header) for record in records),
            }
            entries.append(
                {
                    "file_name": file["file_name"],
                    "member_name": name,
                    "status": status,
                    "encoding": encoding,
                }
                | (counts if rows else dict.fromkeys(counts))
                | {
                    "rows": [
                        dict(zip(header, record))
                        for record in records
                        if len(record) <= len(header)
                    ]
                }
            )
    return entries


def _parse_value(registry: str, column: str, text: str | None):
    if text is None or text in NULL_MARKERS:
        return None
    if column == "etablissementsiege":
        return {"true": True, "false": False}.get(text.lower())
    if column in ("lat", "lon"):
        try:
            return None if math.isnan(float(text)) else float(np.float32(text))
        except ValueError:
            return None
    if (registry, column) == ("associations", "siret"):
        return None if text.strip() in ("", "nan", "0" * 13) else text.strip()
    return text


def expected_raw_rows(landing_files: list[dict], registry: str) -> list[dict]:
    string_rows = [
        row
        for entry in audit([f for f in landing_files if f["registry"] == registry])
        for row in entry["rows"]
    ]
    columns = schemas.REGISTRIES[registry].names
    rows = [
        {column: _parse_value(registry, column, row.get(column)) for column in columns}
        for row in string_rows
    ]
    return [row for row in rows if None not in (row.get("lat", 0), row.get("lon", 0))]
