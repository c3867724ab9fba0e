"""Comparison of generated label distributions with their expected distributions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from trunkline.functions.draws import CascadingChoice, HashSampler, WeightedChoice
from trunkline.functions.measures import ratio


def compare_label_shares(
    df: DataFrame,
    sampler: HashSampler,
    choices: Mapping[str, WeightedChoice | CascadingChoice],
) -> DataFrame:
    """Compute the observed and expected share for each attribute and label in a single pass."""
    labels_df = df.select(
        *(
            choice.pick(sampler).alias(attribute)
            for attribute, choice in choices.items()
        )
    )
    label_stats = [
        struct(
            lit(attribute).alias("attribute"),
            lit(str(label)).alias("label"),
            count_if(col(attribute) == label).alias("customers"),
            ratio(count_if(col(attribute) == label), count("*")).alias(
                "observed_share"
            ),
            lit(float(share)).alias("intended_share"),
        )
        for attribute, choice in choices.items()
        for label, share in choice.shares().items()
    ]
    return labels_df.agg(array(*label_stats).alias("lines")).select(inline("lines"))
