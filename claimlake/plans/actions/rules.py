"""Rules evaluated in priority order until a terminating rule matches."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.conditions import compile_condition, get_field_paths
from claimlake.functions.expressions import literal_struct, all_matches
from claimlake.plans.forms.tasks import (
    CABINET_TEMPLATES,
    COMPLETED,
    MITIGATION_TEMPLATES,
    STATUSES,
)
from claimlake.plans.platform.kinds import TASK_COMPLETED
from claimlake.sources.inputs import TASK_EVENTS

ANY = "*"
EMAIL = "send_email"


@dataclass(frozen=True)
class Rule:
    """A rule mapping a condition to an action; lower ``priority`` values are evaluated first.

    Attributes:
        when: A condition in the format defined by ``claimlake.functions.conditions``.
        scope: Maps fields such as ``event_type``, ``domain`` or ``stage`` to the values the
            rule applies to; an empty list or ``*`` matches all values.
        terminates: Whether to skip all later rules for events that match this one.
    """

    name: str
    priority: int
    when: Mapping[str, Any]
    action: str
    scope: Mapping[str, Sequence[str]] = field(default_factory=dict)
    terminates: bool = False

    @property
    def condition(self) -> Mapping[str, Any]:
        """``scope`` and ``when`` combined into a single condition."""
        scope_filters = {
            name: values
            for name, values in self.scope.items()
            if values and ANY not in values
        }
        return {
            "all": [
                *(
                    {"field": name, "in": values}
                    for name, values in scope_filters.items()
                ),
                self.when,
            ]
        }


TASK_RULES = (
    Rule(
        "drop_invalid",
        priority=10,
        when={
            "any": [
                {"field": "project_id", "equals": None},
                {"field": "task_status", "not_in": STATUSES},
            ]
        },
        action="filter",
        terminates=True,
    ),
    Rule(
        "notify_mitigation",
        priority=20,
        when={
            "all": [
                {"field": "task_id", "in": MITIGATION_TEMPLATES},
                {"field": "task_status", "equals": COMPLETED},
            ]
        },
        action=EMAIL,
        scope={"event_type": [TASK_COMPLETED]},
    ),
    Rule(
        "track_cabinet",
        priority=30,
        when={"field": "task_id", "in": CABINET_TEMPLATES},
        action="publish_to_topic",
    ),
    Rule(
        "hold_open",
        priority=40,
        when={"field": "task_status", "not_equals": COMPLETED},
        action="log",
        terminates=True,
    ),
    Rule(
        "count_named",
        priority=50,
        when={"field": "task_name", "not_equals": "Cabinet Survey"},
        action="metric",
        scope={"event_type": [ANY]},
    ),
)


def apply_rules(events: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per event and matching rule, up to and including the first terminating match.

    The rules compile to a single expression, so no join or window is needed. A rule with an
    unknown field or operator is rejected here, before any data is read.
    """
    field_paths = get_field_paths(events.schema)
    candidate_actions = []
    not_terminated = F.lit(True)
    for rule in sorted(rules, key=lambda rule: rule.priority):
        matches = compile_condition(rule.condition, field_paths)
        action = literal_struct(
            rule_name=rule.name,
            priority=rule.priority,
            action_type=rule.action,
            terminated=rule.terminates,
        )
        candidate_actions.append((not_terminated & matches, action))
        if rule.terminates:
            not_terminated &= ~matches
    matched_df = events.select(
        "*", F.posexplode(all_matches(candidate_actions)).alias("_place", "_action")
    )
    return matched_df.select(
        *events.columns, "_action.*", (F.col("_place") + 1).alias("action_no")
    )


def prioritized_rule_actions(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = TASK_RULES
) -> DataFrame:
    """Return the actions the task rules trigger for each task event, in priority order.

    Produces one row per event and matching rule. A terminating rule short-circuits all later rules,
    so an early rule can prevent invalid events from triggering notifications.
    """
    actions = apply_rules(TASK_EVENTS.once(TASK_EVENTS.read(spark, data_dir)), rules)
    return actions.select(
        "message_id", "rule_name", "priority", "action_type", "action_no", "terminated"
    )
