"""The four analytical views over the customer tables.

Catalog views require SQL text, so each view is defined once in SQL and the same query is reused for
DataFrame inputs. Names in braces are placeholders for tables or previously defined views.
"""

from collections.abc import Callable, Mapping
from string import Formatter

from pyspark.sql import DataFrame

from trunkline.functions.scorecard import CHURN_SCORECARD, HIGH_RISK_SCORE

USAGE_MEASURES = (
    "voice_minutes",
    "sms_count",
    "data_usage_gb",
    "roaming_charges",
    "overage_charges",
)


def _customer_aggregate_sql(table: str, measures: Mapping[str, str]) -> str:
    columns = ", ".join(f"{measure} AS {name}" for name, measure in measures.items())
    return f"SELECT customer_id, {columns} FROM {{{table}}} GROUP BY customer_id"


VIEWS = {
    "customer_support_summary": _customer_aggregate_sql(
        "support_tickets",
        {
            "total_tickets": "count(*)",
            "avg_satisfaction": "avg(satisfaction_score)",
            "open_tickets": "count_if(status = 'Open')",
            "closed_tickets": "count_if(status = 'Closed')",
            "avg_resolution_days": "avg(resolution_time_days)",
            "escalated_tickets": "count_if(escalated)",
        },
    ),
    "latest_usage": _customer_aggregate_sql(
        "usage_data",
        {"latest_month": "max(usage_month)"}
        | {f"avg_{name}": f"avg({name})" for name in USAGE_MEASURES},
    ),
    # Compute the score from account columns so the views also work with label tables that have no score.
    "customer_360": f"""
        SELECT customer_id, first_name, last_name, age, gender, state, city, credit_score,
               plan_type, monthly_charge, contract_type, tenure_months, autopay_enabled,
               churned, {CHURN_SCORECARD.score_sql()} AS churn_probability_score, churn_reason
        FROM {{customers}} JOIN {{accounts}} USING (customer_id) JOIN {{churn_labels}} USING (customer_id)""",
    "high_risk_customers": f"""
        SELECT customer_id, first_name, last_name, plan_type, monthly_charge, tenure_months,
               churn_probability_score, total_tickets, avg_satisfaction
        FROM {{customer_360}} LEFT JOIN {{customer_support_summary}} USING (customer_id)
        WHERE churned = 0 AND churn_probability_score > {HIGH_RISK_SCORE}
        ORDER BY churn_probability_score DESC, customer_id""",
}


def get_view_dependencies(view: str) -> list[str]:
    """Return the tables and views that a view references directly."""
    return [name for _, name, _, _ in Formatter().parse(VIEWS[view]) if name]


def get_base_tables() -> list[str]:
    """Return the base tables referenced by any view."""
    return sorted(
        {
            name
            for view in VIEWS
            for name in get_view_dependencies(view)
            if name not in VIEWS
        }
    )


def render_view_sql(view: str, qualify_name: Callable[[str], str]) -> str:
    """Render a view's SQL, resolving each placeholder with ``qualify_name``."""
    return VIEWS[view].format_map(
        {name: qualify_name(name) for name in get_view_dependencies(view)}
    )


def evaluate(view: str, read: Callable[[str], DataFrame]) -> DataFrame:
    """Evaluate a view without using the catalog, loading each base table by name with ``read``."""
    inputs = {
        name: evaluate(name, read) if name in VIEWS else read(name)
        for name in get_view_dependencies(view)
    }
    return next(iter(inputs.values())).sparkSession.sql(VIEWS[view], **inputs)
