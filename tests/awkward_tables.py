"""Generate a small test dataset consisting mostly of edge cases.

All data is synthetic, including the intentionally truncated and malformed JSON.
Values are sampled from small pools so that ties, collisions and duplicates are common.
"""

from __future__ import annotations

import hashlib
import json
import random
from datetime import timedelta

from tests.support import folder, item, utc
from treeferry.functions.items import FOLDER_MIME_TYPE

EDGE_CASE_FOLDER_NAMES = ["a", "a", "b", "A", "", "a/b", "..", "x y", "/"]
EDGE_CASE_FILE_NAMES = [
    *(
        "a",
        "b",
        "a.csv",
        "A.csv",
        "a.CSV",
        "b.txt",
        "_c.csv",
        ".d.json",
        "a/b.txt",
        "/b.txt",
        "b/",
        "",
        ".",
        "..",
    ),
    *(
        "a.csv\n",
        "é.csv",
        "é.csv",
        "\U0001f600port.txt",
        "～.csv",
        "report.tmp",
        "x\\y",
        "a[",
        "[final].txt",
    ),
    *("~$lock", "q.{csv,txt}", "log_2024-01-02.csv", "tab\t", "é" * 520),
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        "",
        "yesterday",
        "2025-02-30T00:00:00Z",
        "2025-03-01T07:15:00.250Z",
        "2025-03-01T07:15:00.250+00:00",
    ),
    *(
        "2025-03-03T07:15:00.25Z",
        "2025-03-05T12:45:00.250001+05:30",
        "2025-03-06T00:00:00Z",
        "1969-12-31T23:59:59.5Z",
    ),
]
EDGE_CASE_SIZES = [None, 0, 3, 3, 8388608, 8388609, 2**40]
EDGE_CASE_BODIES = [
    b"",
    b"abc",
    b"abc",
    b"\xff\xfe\x00\r\n",
    b"x" * 65536,
    b"y" * 131073,
]
EDGE_CASE_GLOBS = [
    None,
    None,
    [],
    ["*"],
    ["*.csv"],
    [None, "?"],
    ["[!a]*", "a["],
    ["[]a]*"],
    ["*[.]*t", "[^b]*"],
    [""],
    [None],
]
EDGE_CASE_PREFIXES = [
    None,
    "",
    "/",
    "raw",
    "/raw/drive//",
    "raw/drive/a",
    "raw/driv",
    "r_w",
    "raw//x",
]
INVALID_JSON_OBJECTS = [
    "",
    "[]",
    "null",
    "{",
    "}",
    "plain text",
    '{"files": []} {}',
    "{'files': []}",
    '[{"files": []}]',
]
START_TIME = utc(2025, 2, 27, 23, 0)


def _generate_catalog(rng: random.Random) -> list[dict]:
    rows = []
    for n in range(24):
        candidate_parents = ["root", *(f"d{m}" for m in range(n))]
        parents = rng.sample(
            candidate_parents, min(len(candidate_parents), rng.choice([1, 1, 1, 2]))
        )
        rows.append(
            folder(
                f"d{n}",
                rng.choice(EDGE_CASE_FOLDER_NAMES),
                *parents,
                trashed=n in (9, 17),
            )
        )
    rows += [
        folder(f"deep{n}", "n", f"deep{n - 1}" if n else "root") for n in range(37)
    ]
    rows += [
        folder("self", "self", "self", "root", "root"),
        folder("loop1", "one", "d1", "loop3"),
        folder("loop2", "two", "loop1", "loop4"),
        folder("loop3", "three", "loop2"),
        folder("loop4", "four", "loop2"),
        folder("ring1", "ring", "ring2"),
        folder("ring2", "ring", "ring1"),
        folder("lost", "lost", "nowhere"),
        folder("under_file", "inside", "f0"),
        folder("bin", "bin", "root", trashed=True),
        folder("binned", "binned", "bin"),
    ]
    parent_ids = (
        [row["file_id"] for row in rows if not row["file_id"].startswith("deep")]
        + ["root"] * 6
        + ["deep36"]
    )
    for duplicate_id in ("twin1", "twin2", "twin3"):
        checksum = None if duplicate_id == "twin3" else "00ff"
        rows += [
            folder(duplicate_id, "twin", "root"),
            folder(f"{duplicate_id}sub", "sub", duplicate_id),
            item(f"{duplicate_id}a", "x", f"{duplicate_id}sub", md5_checksum=checksum),
            item(f"{duplicate_id}b", "y", duplicate_id, md5_checksum="11ee"),
        ]
    rows += [
        folder("flat_twin", "flat", "root"),
        item("flat_a", "sub/x", "flat_twin", md5_checksum="00ff"),
    ]
    rows += [
        item(f"flat_b{n}", "y", "flat_twin", md5_checksum="11ee") for n in range(2)
    ]
    rows.append(item("two_ways", "z.csv", "twin1", "twin3", "root", size=1))
    for n in range(260):
        checksum = hashlib.md5(rng.choice(EDGE_CASE_BODIES)).hexdigest()
        row = item(
            f"f{n}",
            rng.choice(EDGE_CASE_FILE_NAMES),
            *rng.choices(
                [*parent_ids, None, "nowhere", "f1"],
                k=rng.choice([0, 1, 1, 1, 1, 1, 2, 3]),
            ),
            mime_type=rng.choice(
                [None, "text/csv", "unknown", FOLDER_MIME_TYPE.upper()]
            ),
            modified_time=rng.choice(EDGE_CASE_TIMESTAMPS),
            size=rng.choice(EDGE_CASE_SIZES),
            trashed=rng.random() < 0.06,
            md5_checksum=rng.choice([None, checksum, checksum.upper()]),
        )
        rows.append({**row, "parents": None} if n % 97 == 96 else row)
    return rows


def _random_path(rng: random.Random, rows_by_id: dict[str, dict], row: dict) -> str:
    names = [row["name"]]
    while (row := rows_by_id.get(rng.choice(row["parents"] or [None]))) and len(
        names
    ) < 40:
        names.append(row["name"])
    return "/".join(reversed(names)).lstrip("/")


def _random_fingerprint(rng: random.Random, row: dict) -> dict:
    return {
        "modified_time": (
            row.get("modified_time")
            if rng.random() < 0.8
            else rng.choice(EDGE_CASE_TIMESTAMPS)
        ),
        "size": row.get("size") if rng.random() < 0.8 else rng.choice(EDGE_CASE_SIZES),
    }


def _generate_destination_tables(
    rng: random.Random, catalog: list[dict]
) -> dict[str, list[dict]]:
    rows_by_id = {row["file_id"]: row for row in catalog}
    state, receipts, objects = [], [], {}
    for row in [*catalog, item("deleted", "gone"), item("F1", "other case")]:
        key = rng.choice(["raw/drive/"] * 5 + ["old/", "raw/"]) + _random_path(
            rng, rows_by_id, row
        )
        base_record = {
            "file_id": row["file_id"],
            "dest_key": key,
            "etag": rng.choice([None, '"e1"', '"e1"', '"e2"']),
        }
        if rng.random() < 0.5:
            state.append({**base_record, **_random_fingerprint(rng, row)})
        for _ in range(rng.choice([0, 0, 1, 4])):
            uploaded_at = START_TIME + timedelta(microseconds=rng.randrange(2))
            receipts += [
                {
                    **base_record,
                    **_random_fingerprint(rng, row),
                    "uploaded_at": uploaded_at,
                }
            ] * rng.choice([1, 2])
        if rng.random() < 0.45:
            fingerprint = _random_fingerprint(rng, row)
            metadata = {
                "drive_file_id": rng.choice(
                    [row["file_id"]] * 6 + ["", None, "f2", "deleted"]
                ),
                "drive_modified_time": fingerprint["modified_time"],
                "drive_size": rng.choice(
                    [str(fingerprint["size"])] * 5 + [None, "-1", "3\n", "1" * 19]
                ),
            }
            bucket = rng.choice(["lake-raw"] * 5 + ["other"])
            objects[bucket, key] = {
                "bucket": bucket,
                "dest_key": key,
                "size": rng.randrange(100),
                "etag": rng.choice([None, '"e1"', '"e1"']),
                "last_modified": START_TIME
                + timedelta(hours=rng.choice([0, 24, 25, 200])),
                "metadata": rng.choice([list(metadata.items())] * 8 + [None, []]),
                "sse_mode": rng.choice([None, "AES256", "aws:kms"]),
                "kms_key_id": rng.choice([None, "k1", "k2"]),
                "head_status": rng.choice([200] * 8 + [403, 404]),
            }
    for key in ("", "/", "no-slash", "a//b/"):
        marker = {"size": 1, "last_modified": START_TIME, "head_status": 200}
        objects["other", key] = {"bucket": "other", "dest_key": key, **marker}
    return {
        "sync_state": state,
        "upload_receipts": receipts,
        "dest_objects": list(objects.values()),
    }


def _generate_job_tables(
    rng: random.Random, catalog: list[dict]
) -> dict[str, list[dict]]:
    def random_flag() -> bool | None:
        return rng.choice([None, True, False])

    root_ids = [
        "root",
        "root",
        "d0",
        "d1",
        "d2",
        "d9",
        "loop1",
        "loop3",
        "ring1",
        "self",
        "deep30",
        "f0",
        "nowhere",
        "",
    ]
    configs = [
        {
            "job_id": n - 2,
            "folder_id": rng.choice([*root_ids, None]),
            "include_globs": rng.choice(EDGE_CASE_GLOBS),
            "exclude_globs": rng.choice([None, None, *EDGE_CASE_GLOBS]),
            "is_recursive": random_flag(),
            "preserve_path": random_flag(),
            "page_size": rng.choice([None] * 12 + [0, 1, 1000, 1001]),
            "bucket": rng.choice(["lake-raw"] * 6 + ["other", "", None]),
            "prefix": rng.choice(EDGE_CASE_PREFIXES),
            "keep_existing": random_flag(),
            "sse_mode": rng.choice([None, "AES256", "aws:kms"]),
            "kms_key_id": rng.choice([None, "k1"]),
            "concurrency": rng.choice([None] * 12 + [0, 1, 32, 33]),
            "chunk_size_bytes": rng.choice([None] * 12 + [0, 1]),
            "state_path": rng.choice(
                [None, "missing", *(f"state{m}" for m in range(8))]
            ),
            "max_files": rng.choice([None] * 6 + [0, 1, 7, 2**40, -1]),
            "dry_run": rng.choice([None, None, False, True]),
            "stop_on_error": random_flag(),
            "skip_if_unchanged": random_flag(),
            "metadata_prefix": rng.choice([None, "", "src-"]),
        }
        for n in range(70)
    ]
    bodies = []
    for _ in range(6):
        entries = []
        for row in rng.choices(catalog, k=250):
            entry = {
                **_random_fingerprint(rng, row),
                "s3_key": rng.choice([None, "kéy"]),
                "etag": rng.choice([None, '"e"']),
            }
            entries.append(
                f"{json.dumps(row['file_id'])}: {json.dumps(rng.choice([entry] * 8 + [None, {}]))}"
            )
        bodies.append(' {"version": [1], "files": {' + ",\n".join(entries) + "}}\n")
    bodies += [
        bodies[0][:-3],
        "{}",
        '{"files": null}',
        '{"files": {}}',
        *INVALID_JSON_OBJECTS,
    ]
    state_files = [
        {"state_path": f"state{n}", "saved_at": START_TIME, "body": body}
        for n, body in enumerate(bodies)
    ]
    return {"sync_configs": configs, "state_files": state_files}


def _generate_listing_pages(rng: random.Random, catalog: list[dict]) -> list[dict]:
    def build_file_entry(row: dict) -> dict | None:
        fields = {
            "id": rng.choice([row["file_id"]] * 40 + [None]),
            "name": rng.choice([row["name"]] * 20 + [None, "renamed"]),
            "mimeType": rng.choice([row.get("mime_type")] * 30 + [None]),
            "modifiedTime": rng.choice(EDGE_CASE_TIMESTAMPS),
            "size": rng.choice(
                [None, "0", "007", "12", "1" * 18, "1" * 19, "-1", "1.5", "", "3\n"]
            ),
            "parents": rng.choice([row["parents"], None, [None, "p", "p"]]),
        }
        return {
            name: value
            for name, value in fields.items()
            if value is not None or rng.random() < 0.5
        }

    pages = []

    def add_response(
        folder_id: str, token: str | None, body: str | None, status: int = 200
    ) -> None:
        fetched_at = START_TIME + timedelta(seconds=rng.randrange(2))
        page = {
            "request_id": len(pages),
            "folder_id": folder_id,
            "page_token": token,
            "http_status": status,
        }
        pages.extend(
            [{**page, "body": body, "fetched_at": fetched_at}]
            * rng.choice([1, 1, 1, 2])
        )

    for folder_id in [
        "root",
        *(
            row["file_id"]
            for row in catalog
            if row.get("mime_type") == FOLDER_MIME_TYPE
        ),
    ]:
        children = [row for row in catalog if folder_id in (row["parents"] or [])]
        num_pages = 21 if folder_id == "root" else rng.choice([1, 1, 2, 4])
        require_all_pages = folder_id == "root" or folder_id.startswith("deep")
        for n in range(num_pages):
            token = f"t{n}" if n else None
            next_token = (
                f"t{n + 1}"
                if n + 1 < num_pages
                else rng.choice([None, None, "", "t1", "lost"])
            )
            for _ in range(
                rng.choice([1, 1, 2] if require_all_pages else [0, 1, 1, 1, 1, 1, 2])
            ):
                files = [
                    build_file_entry(row) for row in children[n::num_pages] * 2
                ] + rng.choice([[], [None]])
                body = json.dumps(
                    {
                        "nextPageToken": next_token,
                        "files": files or rng.choice([None, []]),
                    }
                )
                add_response(folder_id, token, body)
                if rng.random() < 0.3:
                    add_response(
                        folder_id,
                        token,
                        rng.choice(
                            [body[:-1], body + "}", None, *INVALID_JSON_OBJECTS]
                        ),
                    )
                if rng.random() < 0.1:
                    add_response(folder_id, token, body, status=429)
        if rng.random() < 0.2:
            orphan_body = json.dumps(
                {"nextPageToken": "t9", "files": [{"id": "s", "name": "s"}]}
            )
            add_response(folder_id, rng.choice(["", "stray"]), orphan_body)
    return pages


def _generate_listing_scans(
    rng: random.Random, catalog: list[dict], state: list[dict]
) -> list[dict]:
    state_by_id = {row["file_id"]: row for row in state}
    rows = []
    for row in rng.sample(catalog, 120):
        snapshot = {**row, **state_by_id.get(row["file_id"], {}), "folder_id": "d1"}
        for day in (0, 1, 2, 4, 5, 9):
            for column, pool in (
                ("modified_time", EDGE_CASE_TIMESTAMPS),
                ("size", EDGE_CASE_SIZES),
                ("name", EDGE_CASE_FILE_NAMES),
                ("folder_id", "xy"),
            ):
                if rng.random() < 0.2:
                    snapshot = {**snapshot, column: rng.choice(pool)}
            scanned_at = START_TIME + timedelta(days=day)
            scan_row = {
                **snapshot,
                "scanned_at": scanned_at,
                "received_at": scanned_at + timedelta(hours=rng.randrange(80)),
            }
            rows += [scan_row] * rng.choice([0, 1, 1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_logs(rng: random.Random) -> list[dict]:
    def build_payload(event_type: str) -> dict:
        file_fields = {
            "file_id": rng.choice(
                [None, "f3", "f4", "f5", "F3", "deleted", f"f{rng.randrange(40)}"]
            )
        }
        if event_type == "file_failed":
            errors = [
                None,
                "",
                "HTTP 429 slow down",
                "HTTP 4031",
                "HTTP 40",
                " HTTP 500",
                "http 500",
                "timeout\n",
            ]
            paths = [None, "a/b.txt", "/b.txt", "b.txt", "a.csv"]
            return {
                **file_fields,
                "path": rng.choice(paths),
                "error": rng.choice(errors),
            }
        if event_type == "file_result":
            status = rng.choice(
                [None, "uploaded", "uploaded", "skipped_unchanged", "dry_run"]
            )
            return {
                **file_fields,
                "status": status,
                "s3_key": rng.choice([None, "k1", "k2", "K1"]),
                "etag": '"e"',
            }
        pools = {
            "count": [None, 2, 3],
            "discovered": [None, 0, 1],
            "failures": [None, 0, 1],
        }
        return {name: rng.choice(pool) for name, pool in pools.items()}

    rows = []
    for run_id in range(150):
        job_id = rng.choice([0, 0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 999])
        day_offsets = [0, 0, 0, -1, -12 if job_id > 4 else 0]
        event_time = START_TIME + timedelta(
            minutes=15 * rng.randrange(12), days=rng.choice(day_offsets)
        )
        file_event_types = rng.choices(
            ["file_failed", "file_result"], [2, 1], k=rng.choice([0, 1, 9])
        )
        event_types = [
            event_type
            for event_type in ("discovered_files", *file_event_types, "run_complete")
            if rng.random() < 0.9
        ]
        event_types += rng.choice([[]] * 8 + [["run_complete", "discovered_files"]])
        for line_no, event_type in enumerate(event_types):
            event_time += timedelta(seconds=rng.choice([0, 0, 15, 30, 900]))
            timestamp = rng.choice(
                [event_time.isoformat()] * 12
                + [f"{event_time:%Y-%m-%dT%H:%M:%S.%fZ}"] * 12
                + EDGE_CASE_TIMESTAMPS[:4]
            )
            line = json.dumps(
                {
                    "timestamp": timestamp,
                    "event": event_type,
                    "level": "info",
                    "extra": {"a": [1]},
                    **build_payload(event_type),
                }
            )
            escaped = (
                line.replace("_f", "_\\u0066")
                .replace("run_c", "run_\\u0063")
                .replace("upl", "\\u0075pl")
            )
            variants = [
                escaped,
                f" {line}\n",
                line[:-1],
                line + line,
                f"[{line}]",
                rng.choice(INVALID_JSON_OBJECTS),
            ]
            line = rng.choice([line] * 24 + variants)
            row = {"job_id": job_id, "run_id": run_id, "line_no": line_no, "line": line}
            rows += [
                {**row, "received_at": event_time + timedelta(hours=rng.randrange(48))}
            ] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    catalog = _generate_catalog(rng)
    destination_tables = _generate_destination_tables(rng, catalog)
    ids_with_content = [
        row["file_id"]
        for row in catalog
        if row.get("mime_type") != FOLDER_MIME_TYPE and rng.random() < 0.85
    ]
    return {
        "source_catalog": catalog,
        "file_bodies": [
            {"file_id": file_id, "content": rng.choice(EDGE_CASE_BODIES)}
            for file_id in [*ids_with_content, "deleted"]
        ],
        **destination_tables,
        **_generate_job_tables(rng, catalog),
        "listing_pages": _generate_listing_pages(rng, catalog),
        "listing_scans": _generate_listing_scans(
            rng, catalog, destination_tables["sync_state"]
        ),
        "run_logs": _generate_logs(rng),
    }
