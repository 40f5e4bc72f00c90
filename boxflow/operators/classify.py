"""Classification of status transitions by the transition rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxflow.functions.text import clean_text
from boxflow.schema import ARRIVAL_ACTIVITIES, FACT_COLUMNS, UNMAPPED_ACTIVITY

RULE_ATTRIBUTES = ("activity_name", "activity_group", "load_condition", "is_transshipment")


def attach_activity(events: DataFrame, rules: DataFrame) -> DataFrame:
    """Add activity attributes to rows carrying cleaned ``prev_state``/``curr_state``.

    The rule table is tiny and fixed; Spark's size-based join selection turns this
    into a broadcast hash join, so event rows are never shuffled for it. Matching
    is exact and case-sensitive; unmatched pairs get the UNMAPPED attributes.
    """
    rule_rows = rules.select(
        F.col("prev_state").alias("_rule_prev"),
        F.col("curr_state").alias("_rule_curr"),
        *[F.col(c).alias(f"_rule_{c}") for c in RULE_ATTRIBUTES],
    )
    joined = events.join(
        rule_rows,
        (events["prev_state"] == rule_rows["_rule_prev"]) & (events["curr_state"] == rule_rows["_rule_curr"]),
        "left",
    )
    defaults = dict(zip(RULE_ATTRIBUTES, UNMAPPED_ACTIVITY))
    attributes = {c: F.coalesce(F.col(f"_rule_{c}"), F.lit(defaults[c])) for c in RULE_ATTRIBUTES}
    return joined.select(
        *[c for c in events.columns],
        *[expr.alias(name) for name, expr in attributes.items()],
        F.when(attributes["is_transshipment"], "Transhipment").otherwise("Regular").alias("movement_scope"),
        attributes["activity_name"].isin(*ARRIVAL_ACTIVITIES).alias("is_vessel_arrival"),
    )


def classify_activity(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Activity of every export row's (cleaned) status transition."""
    states = raw.select(
        "source_file",
        "source_line",
        clean_text("PREV_STATE").alias("prev_state"),
        clean_text("CURRSTATE").alias("curr_state"),
    )
    return attach_activity(states, rules)


def changed_rules(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """``rules`` with those of ``changes`` added, or put in place of the rule for the same two states."""
    columns = ("prev_state", "curr_state", *RULE_ATTRIBUTES)
    return rules.join(changes, ["prev_state", "curr_state"], "left_anti").select(*columns).unionByName(changes.select(*columns))


def reclassify(fact: DataFrame, rules: DataFrame) -> DataFrame:
    """Stored events with the activity that ``rules`` give their two states; all else stays."""
    derived = (*RULE_ATTRIBUTES, "movement_scope", "is_vessel_arrival")
    return attach_activity(fact.drop(*derived), rules).select(*FACT_COLUMNS)
