"""Test that queries avoid redundant scans of large sources across all jobs, with broadcasts off."""

import json
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from searchtide import build_session
from searchtide.registry import QUERIES
from tests.support import NO_BROADCAST_SETTINGS

EXPECTED_FULL_SCANS = {
    "search_dashboard": {"search_facts": 2},
    "funnel_by_volume_bucket": {"search_facts": 1},
    "term_gmv_last_search": {"search_facts": 1},
    "attribution_base": {"attribution_events": 1, "deliveries": 1},
}


def run_with_event_log(folder, log_dir):
    """Run the queries with Spark event logging enabled.

    Event logging is an application-wide setting, so this runs in a separate process.
    """
    event_log_conf = {
        "enabled": "true",
        "dir": log_dir,
        "compress": "false",
        "rolling.enabled": "false",
    }
    spark = build_session(
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.parquet.columnarReaderBatchSize": "256",
            **{
                f"spark.eventLog.{name}": value
                for name, value in event_log_conf.items()
            },
            **NO_BROADCAST_SETTINGS,
        }
    )
    for name in EXPECTED_FULL_SCANS:
        spark.sparkContext.setJobGroup(name, name)
        QUERIES[name](spark, folder).write.format("noop").mode("append").save()
    spark.stop()


def find_scan_metrics(plan_node):
    """Yield the output-row accumulator ID and table name for each scan in a query plan."""
    table_match = re.search(
        r"/(\w+)\.parquet\]", plan_node.get("metadata", {}).get("Location", "")
    )
    for metric in plan_node["metrics"]:
        if table_match and metric["name"] == "number of output rows":
            yield metric["accumulatorId"], table_match[1]
    for child in plan_node["children"]:
        yield from find_scan_metrics(child)


@pytest.fixture(scope="module")
def rows_read(data_root, tmp_path_factory):
    log_dir = tmp_path_factory.mktemp("events")
    command = [sys.executable, "-m", __name__, str(data_root / "sf0.1"), str(log_dir)]
    subprocess.run(command, check=True, cwd=Path(__file__).parents[1], timeout=900)
    table_by_accumulator, row_counts = {}, Counter()
    for event in map(
        json.loads, next(log_dir.glob("local-*")).read_text().splitlines()
    ):
        if "sparkPlanInfo" in event:
            table_by_accumulator.update(find_scan_metrics(event["sparkPlanInfo"]))
        elif event["Event"] == "SparkListenerJobStart":
            query_name = event["Properties"]["spark.jobGroup.id"]
        elif event["Event"] == "SparkListenerTaskEnd":
            for accumulator in event["Task Info"]["Accumulables"]:
                if accumulator["ID"] in table_by_accumulator:
                    row_counts[
                        query_name, table_by_accumulator[accumulator["ID"]]
                    ] += int(accumulator["Update"])
    return row_counts


@pytest.mark.parametrize("name", EXPECTED_FULL_SCANS)
def test_reads_are_limited_to_expected_scans_plus_sampling(rows_read, data_root, name):
    for table, expected_scans in EXPECTED_FULL_SCANS[name].items():
        num_rows = pq.read_metadata(data_root / "sf0.1" / f"{table}.parquet").num_rows
        assert (
            expected_scans - 0.5
            < rows_read[name, table] / num_rows
            < expected_scans + 0.35
        )


if __name__ == "__main__":
    run_with_event_log(*sys.argv[1:])
