"""The daily refresh: check the term scores, then rebuild the three reporting tables."""

import logging
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from searchtide.marts.dashboard import DASHBOARD_KEYS, DASHBOARD_MEASURES
from searchtide.marts.searches import normalise_searches
from searchtide.marts.usage import USAGE_MEASURES
from searchtide.operators.combine import union_all
from searchtide.operators.concurrency import map_concurrently
from searchtide.operators.lineage import checkpoint
from searchtide.plans.publish import (
    BUCKET_TABLE,
    DASHBOARD_TABLE,
    USAGE_TABLE,
    resolve_dashboard_inputs,
    publish_buckets,
    publish_dashboard,
    publish_usage,
)
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sinks.folders import Folder
from searchtide.sinks.target import TableSpec, Target
from searchtide.sources.readiness import READINESS_TABLE, has_rows
from searchtide.sources.schemas import SCHEMAS
from searchtide.sources.tables import Sources

log = logging.getLogger(__name__)

_PUBLISHERS = {
    BUCKET_TABLE: publish_buckets,
    USAGE_TABLE: publish_usage,
    DASHBOARD_TABLE: publish_dashboard,
}
# Columns of the normalised searches that none of the three tables uses.
_UNUSED_COLUMNS = (
    "search_event_id",
    "search_event_start_ts",
    "search_date",
    "loaded_at",
    "session_id",
    "raw_parent_term",
    "raw_search_term",
    "experience",
)


@dataclass(frozen=True)
class RefreshRun:
    """One run of the daily refresh.

    Each published table records the run id. Rerunning with the same id therefore resumes the run:
    completed tables are skipped and the others are rebuilt.

    Attributes:
        sources: the tables to read.
        target: where to publish.
        rules: the business rules.
        run_id: identifies the run, for example by its scheduled date.
        approximate: whether to estimate visit and session counts.
        retries: the maximum number of retries for a failed build.
        retry_wait: the delay before each retry.
        concurrent: whether to build usage in parallel with the other two tables instead of first.
    """

    sources: Sources
    target: Target
    rules: Rules = DEFAULT_RULES
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    approximate: bool = False
    retries: int = 3
    retry_wait: timedelta = timedelta(seconds=1)
    concurrent: bool = True

    def run(self) -> bool:
        """Build the pending tables and return whether the term scores were ready.

        Without scores every term would lose its intent flags, so the buckets and dashboard are
        then left unchanged. Usage depends on neither and is rebuilt regardless of their outcome.
        """
        with self.target.exclusive():
            ready = has_rows(self.sources, READINESS_TABLE)
            chains = [[USAGE_TABLE]]
            if ready:
                chains.append([BUCKET_TABLE, DASHBOARD_TABLE])
            else:
                log.warning(
                    "%s has no rows: buckets and dashboard are left as is",
                    READINESS_TABLE,
                )
            num_threads = len(chains) if self.concurrent else 1
            build_all = partial(
                self._build_all, searches=self._read_searches() if ready else None
            )
            map_concurrently(self.sources.spark, build_all, chains, num_threads)
        return ready

    def report(self) -> DataFrame:
        """Return one row per published table with its status in this run and its current size."""
        return union_all(
            self._describe(spec)
            for spec in _PUBLISHERS
            if self.target.table(spec).exists()
        )

    def _read_searches(self) -> DataFrame | None:
        """Checkpoint the searches for the three builds, which would otherwise need four scans.

        Returns None if each build should read its own. A resumed run has too few scans left to
        justify a checkpoint, and after an archive rollover the tables cover different date ranges.
        """
        try:
            _, rules = resolve_dashboard_inputs(self.sources, self.target, self.rules)
            if rules != self.rules or any(map(self._is_finished, _PUBLISHERS)):
                return None
            searches = normalise_searches(self.sources["search_facts"], rules)
            return checkpoint(searches.drop(*_UNUSED_COLUMNS))
        except Exception:
            # Each build has its own retries, and one failure must not block the others.
            log.exception(
                "Reading the searches for all builds failed; each will read its own"
            )
            return None

    def _build_all(
        self, chain: Sequence[TableSpec], searches: DataFrame | None
    ) -> None:
        for spec in chain:
            if self._is_finished(spec):
                log.info("%s was already published by run %s", spec.name, self.run_id)
            else:
                self._build(spec, searches)

    def _build(self, spec: TableSpec, searches: DataFrame | None) -> None:
        publish = partial(_PUBLISHERS[spec], searches=searches, run_id=self.run_id)
        for retries_left in range(self.retries, -1, -1):
            self._attempts(spec).write_text(uuid.uuid4().hex, "")
            try:
                publish(self.sources, self.target, self.rules, self.approximate)
            except Exception:
                if not retries_left:
                    raise
                log.exception(
                    "Building %s failed; retries left: %d", spec.name, retries_left
                )
                time.sleep(self.retry_wait.total_seconds())
            else:
                log.info("Published %s", spec.name)
                return

    def _is_finished(self, spec: TableSpec) -> bool:
        return self.target.table(spec).properties.get("run_id") == self.run_id

    def _attempts(self, spec: TableSpec) -> Folder:
        return self.target.folder / "_runs" / self.run_id / spec.name

    def _describe(self, spec: TableSpec) -> DataFrame:
        df = spec.read(self.target)
        day_expr = spec.day_column or "CAST(NULL AS date)"
        return df.selectExpr(
            f"'{spec.name}' AS table_name",
            f"'{'rebuilt' if self._is_finished(spec) else 'kept'}' AS status",
            f"{len(self._attempts(spec).names())} AS attempts",
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
            "coalesce(sum(search_sessions), 0) AS search_sessions",
            f"min({day_expr}) AS first_dte",
            f"max({day_expr}) AS last_dte",
        )


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    target_dir: str | None = None,
) -> DataFrame:
    """Run the full daily refresh and summarise the published tables.

    One row per table with its size, total sessions and date range.
    """
    refresh = RefreshRun(
        Sources.from_folder(spark, data_dir), Target.at(spark, target_dir), rules
    )
    refresh.run()
    return refresh.report().drop("status", "attempts")


def daily_refresh_approx(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    target_dir: str | None = None,
) -> DataFrame:
    """Run the daily refresh with approximate counts, using the estimated buckets in the dashboard.

    Returns the union of all published tables, tagged with `table_name`. Columns missing from a
    table are null.
    """
    target = Target.at(spark, target_dir)
    RefreshRun(
        Sources.from_folder(spark, data_dir), target, rules, approximate=True
    ).run()
    columns = [*DASHBOARD_KEYS, *DASHBOARD_MEASURES, *USAGE_MEASURES, "volume_cum_sum"]
    types = dict(spark.createDataFrame([], SCHEMAS["dashboard_archive"]).dtypes)
    schema_exprs = [
        f"CAST(NULL AS {types.get(n, 'bigint')}) AS {n}" for n in dict.fromkeys(columns)
    ]
    tables = [
        spec.read(target).selectExpr(f"'{spec.name}' AS table_name", "*")
        for spec in _PUBLISHERS
        if target.table(spec).exists()
    ]
    return union_all(
        [spark.range(0).selectExpr("'' AS table_name", *schema_exprs), *tables]
    )
