"""Generators for the seven tables of the synthetic dataset.

Values are sampled by hashing, so each table is identical across runs and clusters. The first argument of a
sampler method is its salt; changing a salt or a range changes the dataset.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, date_add, date_format, when
from pyspark.sql.types import StructType

from trunkline.functions.draws import HashSampler, WeightedChoice
from trunkline.functions.identifiers import format_padded_id
from trunkline.functions.scorecard import CHURN_SCORECARD, Scorecard
from trunkline.operators.synthetic import choices
from trunkline.operators.synthetic.population import Population, with_customer_number
from trunkline.schemas import SCHEMAS

FIRST_DAY = date(2023, 1, 1)
LABEL_DAY = date(2024, 10, 31)
HISTORY_START_DAYS = 300

_CUSTOMER_DRAWS = HashSampler("number")


@dataclass(frozen=True)
class NameLists:
    """Distributions from which customer names and locations are sampled."""

    first_names: WeightedChoice = choices.FIRST_NAMES
    last_names: WeightedChoice = choices.LAST_NAMES
    states: WeightedChoice = choices.STATES
    cities: WeightedChoice = choices.CITIES


DEFAULT_NAMES = NameLists()


def customers(
    customer_ids_df: DataFrame, names: NameLists = DEFAULT_NAMES
) -> DataFrame:
    """Generate customer names and demographics. City and state are sampled independently."""
    return _table(
        customer_ids_df,
        SCHEMAS["customers"],
        first_name=names.first_names.pick(_CUSTOMER_DRAWS),
        last_name=names.last_names.pick(_CUSTOMER_DRAWS),
        age=_CUSTOMER_DRAWS.integer(6, low=18, high=74),
        gender=choices.GENDERS.pick(_CUSTOMER_DRAWS),
        state=names.states.pick(_CUSTOMER_DRAWS),
        city=names.cities.pick(_CUSTOMER_DRAWS),
        credit_score=_CUSTOMER_DRAWS.integer(7, low=300, high=849),
        registration_date=_CUSTOMER_DRAWS.day(8, FIRST_DAY, days=730),
    )


def build_accounts(customer_ids_df: DataFrame) -> DataFrame:
    """Generate one account per customer, with plan, contract, charges and options."""
    return _table(
        customer_ids_df,
        SCHEMAS["accounts"],
        account_id=format_padded_id("ACC", col("number"), 6),
        plan_type=choices.PLAN_TYPES.pick(_CUSTOMER_DRAWS),
        monthly_charge=_CUSTOMER_DRAWS.uniform(13, low=30, high=150),
        contract_type=choices.CONTRACT_TYPES.pick(_CUSTOMER_DRAWS),
        paperless_billing=_CUSTOMER_DRAWS.chance(16, percent=60),
        payment_method=choices.ACCOUNT_PAYMENT_METHODS.pick(_CUSTOMER_DRAWS),
        autopay_enabled=_CUSTOMER_DRAWS.chance(20, percent=65),
        tenure_months=_CUSTOMER_DRAWS.integer(21, low=1, high=71),
        total_charges=_CUSTOMER_DRAWS.uniform(22, low=100, high=10_000),
        device_protection=_CUSTOMER_DRAWS.chance(23, percent=40),
        tech_support=_CUSTOMER_DRAWS.chance(24, percent=35),
        family_plan=_CUSTOMER_DRAWS.chance(25, percent=30),
        num_lines=choices.LINE_COUNTS.pick(_CUSTOMER_DRAWS),
    )


def usage_data(population: Population) -> DataFrame:
    """Generate 4 to 23 consecutive months of usage for each customer."""
    start_date = _CUSTOMER_DRAWS.day(30, FIRST_DAY, HISTORY_START_DAYS)
    months_df = population.fan_out(_CUSTOMER_DRAWS.integer(31, low=4, high=23))
    sampler = HashSampler("customer_id", "usage_month")
    return _table(
        months_df.withColumn(
            "usage_month", date_format(add_months(start_date, col("step")), "yyyy-MM")
        ),
        SCHEMAS["usage_data"],
        usage_id=format_padded_id("USG", col("row_no"), 8),
        voice_minutes=sampler.below(1, bound=3000),
        sms_count=sampler.below(2, bound=1000),
        data_usage_gb=sampler.hundredths(3, low=0, high=100),
        roaming_charges=sampler.hundredths(4, low=0, high=50),
        overage_charges=sampler.hundredths(5, low=0, high=30),
        international_calls=sampler.below(6, bound=100),
        peak_usage_hours=sampler.below(7, bound=200),
    )


def support_tickets(population: Population) -> DataFrame:
    """Generate 1 to 5 tickets each for 60% of customers. Status and resolution are sampled independently."""
    sampler = HashSampler("number", col("step") + 1)
    created_date = sampler.day(4, FIRST_DAY, days=680)
    days_to_resolve = when(
        ~sampler.chance(6, percent=21), sampler.integer(5, low=1, high=14)
    )
    return _table(
        population.share(percent=60, salt=40).fan_out(
            _CUSTOMER_DRAWS.integer(41, low=1, high=5)
        ),
        SCHEMAS["support_tickets"],
        ticket_id=format_padded_id("TKT", col("row_no"), 7),
        ticket_type=choices.TICKET_TYPES.pick(sampler),
        priority=choices.TICKET_PRIORITIES.pick(sampler),
        status=choices.TICKET_STATUSES.pick(sampler),
        created_date=created_date,
        resolved_date=date_add(created_date, days_to_resolve),
        resolution_time_days=days_to_resolve,
        satisfaction_score=when(
            ~sampler.chance(7, percent=31), sampler.integer(7, low=1, high=5)
        ),
        escalated=sampler.chance(8, percent=20),
    )


def billing_payments(population: Population) -> DataFrame:
    """Generate 7 to 24 payments for each customer, 30 days apart. Failed payments are never marked late."""
    start_date = _CUSTOMER_DRAWS.day(50, FIRST_DAY, HISTORY_START_DAYS)
    payments_df = population.fan_out(_CUSTOMER_DRAWS.integer(51, low=7, high=24))
    sampler = HashSampler("customer_id", "payment_date")
    is_failed = sampler.chance(2, percent=5)
    is_late = sampler.chance(3, percent=10) & ~is_failed
    return _table(
        payments_df.withColumn("payment_date", date_add(start_date, col("step") * 30)),
        SCHEMAS["billing_payments"],
        payment_id=format_padded_id("PAY", col("row_no"), 8),
        amount=sampler.uniform(1, low=30, high=150),
        payment_status=when(is_failed, "Failed").otherwise("Success"),
        late_payment=is_late,
        days_late=when(is_late, sampler.integer(4, low=1, high=30)).otherwise(0),
        payment_method=choices.PAYMENT_METHODS.pick(sampler),
    )


def network_quality(population: Population) -> DataFrame:
    """Generate 11 to 80 weekly network measurements each for 80% of customers."""
    start_date = _CUSTOMER_DRAWS.day(61, FIRST_DAY, HISTORY_START_DAYS)
    weeks_df = population.share(percent=80, salt=60).fan_out(
        _CUSTOMER_DRAWS.integer(62, low=11, high=80)
    )
    sampler = HashSampler("customer_id", "measurement_date")
    return _table(
        weeks_df.withColumn("measurement_date", date_add(start_date, col("step") * 7)),
        SCHEMAS["network_quality"],
        quality_id=format_padded_id("QUA", col("row_no"), 8),
        avg_download_speed_mbps=sampler.uniform(1, low=10, high=200),
        avg_upload_speed_mbps=sampler.uniform(2, low=5, high=50),
        signal_strength=sampler.uniform(3, low=-110, high=-50),
        call_drop_rate=sampler.hundredths(4, low=0, high=10),
        network_availability=sampler.hundredths(5, low=95, high=100),
        latency_ms=sampler.uniform(6, low=10, high=150),
        tower_distance_km=sampler.uniform(7, low=0.5, high=15),
    )


def churn_labels(
    accounts_df: DataFrame, scorecard: Scorecard = CHURN_SCORECARD
) -> DataFrame:
    """Generate churn labels, dates and reasons, using each account's score as its churn probability."""
    has_churned = _CUSTOMER_DRAWS.outcome(70, col("churn_probability_score"))
    return _table(
        with_customer_number(accounts_df).withColumn(
            "churn_probability_score", scorecard.score()
        ),
        SCHEMAS["churn_labels"] + ", churn_probability_score decimal(21,2)",
        churned=has_churned.cast("int"),
        churn_date=when(
            has_churned, _CUSTOMER_DRAWS.day_before(71, LABEL_DAY, days=180)
        ),
        churn_reason=when(has_churned, choices.CHURN_REASONS.pick(_CUSTOMER_DRAWS)),
    )


def get_table_generators(
    customer_ids_df: DataFrame, names: NameLists = DEFAULT_NAMES
) -> dict[str, Callable[[], DataFrame]]:
    """Map each table name to its generator. None reads or joins another table, so they can run concurrently."""
    population = Population.of(customer_ids_df)
    return {
        "customers": lambda: customers(customer_ids_df, names),
        "accounts": lambda: build_accounts(customer_ids_df),
        "usage_data": lambda: usage_data(population),
        "support_tickets": lambda: support_tickets(population),
        "billing_payments": lambda: billing_payments(population),
        "network_quality": lambda: network_quality(population),
        "churn_labels": lambda: churn_labels(build_accounts(customer_ids_df)),
    }


def _table(df: DataFrame, schema: str, **generated_columns: Column) -> DataFrame:
    """Add the generated columns to ``df``, then select and cast columns to match the schema."""
    return df.withColumns(generated_columns).to(StructType.fromDDL(schema))
