"""Test that valid publisher data produces no findings and each injected fault produces the expected ones."""

import re
from pathlib import Path

import pytest

import railtempo.plans.conformance
from railtempo.plans.conformance.report import (
    NO_FINDINGS,
    conformance_by_publisher,
    gtfs_conformance_report,
)
from tests.conftest import LARGE_DATA_CONF, settings
from tests.support import faulty_feeds, faulty_timetables
from tests.support.build import MONDAY, make_download, make_dataframe
from tests.support.plain import (
    group_by,
    readable_archives,
    readable_blobs,
    read_table_rows,
)

# One (timetable archive, feed blobs, expected findings) tuple per publisher.
CONFORMANCE_CASES = [
    (archive, [], findings) for archive, *findings in faulty_timetables.CASES
] + [
    (
        faulty_timetables.archive(),
        blobs if isinstance(blobs, list) else [blobs],
        findings,
    )
    for blobs, *findings in faulty_feeds.CASES
]


@pytest.mark.parametrize("conf", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_reports_exactly_the_expected_findings_per_publisher(spark, conf):
    def make_downloads_df(table, payloads):
        rows = [
            make_download(i, network_id, MONDAY, content, minute=0)
            for i, (network_id, content) in enumerate(payloads)
        ]
        return make_dataframe(spark, table, rows)

    archives_df = make_downloads_df(
        "timetable_archives", enumerate(archive for archive, _, _ in CONFORMANCE_CASES)
    )
    blobs_df = make_downloads_df(
        "feed_blobs",
        [
            (i, blob)
            for i, (_, blobs, _) in enumerate(CONFORMANCE_CASES)
            for blob in blobs
        ],
    )
    with settings(spark, conf):
        report_rows = conformance_by_publisher(archives_df, blobs_df).collect()
    actual = [
        (row.network_id, f"{row.rule} {row.subject}")
        for row in report_rows
        if row.rule != NO_FINDINGS
    ]
    expected = {
        (network_id, finding)
        for network_id, (_, _, findings) in enumerate(CONFORMANCE_CASES)
        for finding in findings
    }
    assert set(actual) == expected and len(actual) == len(expected)
    [valid_publisher_row] = [row for row in report_rows if row.network_id == 0]
    assert valid_publisher_row[1:8] == (
        "timetable",
        "ok",
        NO_FINDINGS,
        "timetable",
        0,
        0,
        1,
    )
    assert {row.network_id for row in report_rows} == set(range(len(CONFORMANCE_CASES)))


def test_every_rule_has_an_injected_fault():
    source_code = "".join(
        file.read_text()
        for file in Path(railtempo.plans.conformance.__file__).parent.glob("*.py")
    )
    covered_rules = {
        finding.split()[0]
        for _, _, findings in CONFORMANCE_CASES
        for finding in findings
    }
    assert (
        set(re.findall(r'(?:error|warning)\(\s*"(\w+)"', source_code)) == covered_rules
    )


def test_unreadable_downloads_are_aggregated_per_publisher(spark, data_dir):
    findings = [
        row
        for row in gtfs_conformance_report(spark, data_dir).collect()
        if row.rule != NO_FINDINGS
    ]
    assert all(
        0 < row.downloads <= min(row.checked_downloads, row.occurrences)
        for row in findings
    )
    for rule, table, id_col, get_readable_rows in [
        ("unreadable_archive", "timetable_archives", "archive_id", readable_archives),
        ("unreadable_feed", "feed_blobs", "blob_id", readable_blobs),
    ]:
        readable_ids, expected = {
            row[id_col] for row in get_readable_rows(data_dir)
        }, {}
        for network_id, downloads in group_by(
            read_table_rows(data_dir, table), lambda row: row["network_id"]
        ).items():
            if unreadable := sorted(
                (row["run_date"], row["fetched_at"], row[id_col])
                for row in downloads
                if row[id_col] not in readable_ids
            ):
                expected[network_id] = (
                    len(unreadable),
                    len(downloads),
                    unreadable[0][0],
                    unreadable[-1][0],
                    unreadable[-1][2],
                )
        assert expected == {
            row.network_id: (
                row.downloads,
                row.checked_downloads,
                row.first_date,
                row.last_date,
                row.last_download_id,
            )
            for row in findings
            if row.rule == rule
        }
