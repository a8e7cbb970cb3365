"""Search funnel metrics by day, platform, location, search type, term, volume bucket and intent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from searchtide.functions.funnel import FULL_FUNNEL, POSITION_SUMS
from searchtide.functions.text import fingerprint
from searchtide.marts.intent import FLAG_COLUMNS, UNSCORED_FLAGS, flag_scores
from searchtide.marts.searches import normalise_searches, build_search_base_rows
from searchtide.marts.volume import bucket_terms
from searchtide.operators.distinct import count_distinct
from searchtide.operators.lineage import checkpoint
from searchtide.operators.lookup import salt_groups
from searchtide.rules import DEFAULT_RULES, Rules
from searchtide.sources.tables import Sources

_SEARCH_KEYS = (
    "dte",
    "platform",
    "district_name",
    "search_type",
    "origin",
    "country_name",
    "submarket_name",
    "region_name",
    "search_term",
)
# A cell is a dashboard row without its term-derived labels (volume bucket and intent flags).
CELL_KEYS = (*_SEARCH_KEYS, "is_user_id_null")
DASHBOARD_KEYS = (*_SEARCH_KEYS, "volume_bucket", "is_user_id_null", *FLAG_COLUMNS)
DASHBOARD_MEASURES = (*FULL_FUNNEL, *POSITION_SUMS)

_VOLUME_COLUMN = "term_sessions"
_SALT_COLUMN = "term_salt"
_SALTED_TERM_KEYS = ["search_term", _SALT_COLUMN]


def build_term_labels(
    buckets: DataFrame, scores: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join each term's volume bucket to its distinct sets of intent flags; either may be null.

    `term_sessions` is used to detect hot keys. The null term is included only for that purpose.
    """
    term_buckets = buckets.selectExpr(
        "search_term", "volume_bucket", f"search_sessions AS {_VOLUME_COLUMN}"
    )
    return term_buckets.join(
        flag_scores(scores, rules).distinct(), "search_term", "full"
    )


def dashboard_rows(
    searches: DataFrame, labels: DataFrame, approximate: bool = False
) -> DataFrame:
    """Aggregate search base rows into dashboard rows.

    The cell aggregation and the label join share one shuffle by term, with hot terms salted. Labels
    are joined after aggregating, so conflicting scores fan out cells rather than searches. Most
    cells contain one session, too few to benefit from a sketch, so `approximate` counts short
    fingerprints of the ids instead.
    """
    if approximate:
        searches = searches.withColumn("search_id", expr(fingerprint("search_id")))
    searches, labels = _salt_by_term(searches, labels)
    group_keys = [*CELL_KEYS, _SALT_COLUMN]
    cells = count_distinct(
        searches, group_keys, "search_id", FULL_FUNNEL, POSITION_SUMS, _SALTED_TERM_KEYS
    )
    return _join_labels(cells, labels)


def computed_dashboard(sources: Sources, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute dashboard rows using volume buckets derived from `sources`, without publishing."""
    buckets = bucket_terms(normalise_searches(sources["search_facts"], rules), rules)
    labels = checkpoint(build_term_labels(buckets, sources["term_scores"], rules))
    return dashboard_rows(build_search_base_rows(sources, rules), labels)


def find_relabelled_terms(previous_labels: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the terms whose labels differ between two `build_term_labels` results."""
    combined = (
        previous_labels.unionByName(labels)
        .filter("search_term IS NOT NULL")
        .drop(_VOLUME_COLUMN)
    )
    label_counts = combined.fillna(UNSCORED_FLAGS).groupBy(*combined.columns).count()
    return label_counts.filter("count = 1").select("search_term")


def relabel(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply new labels to published dashboard rows, leaving all counts unchanged."""
    cells, labels = _salt_by_term(
        rows.selectExpr(*CELL_KEYS, *DASHBOARD_MEASURES), labels
    )
    return _join_labels(cells.repartition(*_SALTED_TERM_KEYS).distinct(), labels)


def _salt_by_term(rows: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    return salt_groups(
        rows, labels, ["search_term"], CELL_KEYS, _VOLUME_COLUMN, _SALT_COLUMN
    )


def _join_labels(cells: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach labels with a shuffle hash join to avoid sorting the much larger `cells` side."""
    labelled = cells.join(
        labels.drop(_VOLUME_COLUMN).hint("shuffle_hash"), _SALTED_TERM_KEYS, "left"
    )
    return labelled.fillna(UNSCORED_FLAGS).selectExpr(
        *DASHBOARD_KEYS, *DASHBOARD_MEASURES
    )
