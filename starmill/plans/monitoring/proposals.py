"""Suggest data quality rules for the bronze tables and validate them on newer data before adoption."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starmill.plans.deliveries.records import split_records_by_table
from starmill.plans.layout import BRONZE
from starmill.plans.trips import Feeds
from starmill.quality.rule_tables import evaluate_rules
from starmill.quality.suggestions import suggest_rules
from starmill.sources.scratch import materialize


def propose_rules(feeds: Feeds, records: DataFrame) -> DataFrame:
    """Infer rules from the feeds and evaluate each on the delivered records of the same feed.

    The records are held out from rule inference. A rule that fails on them is either too strict or has
    detected a real change, and needs review either way.
    """
    rules = materialize(suggest_rules(feeds, BRONZE.names, period="date"))
    holdout_results = evaluate_rules(
        rules, split_records_by_table(materialize(records))
    ).select(
        "rule_id",
        col("value").alias("trial_value"),
        col("passed").alias("trial_passed"),
    )
    return rules.join(holdout_results, "rule_id")
