"""Learn product labels from the manually maintained campaign dictionary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchmark.audits.dictionary import with_label_status
from touchmark.config import NO_PRODUCT
from touchmark.functions.measures import deterministic_sum
from touchmark.operators.communications import CAMPAIGN_PRODUCT_KEY
from touchmark.plans.mart import Mart, Source
from touchmark.scratch import pin

# Votes per campaign name and feature. Integer votes can be subtracted without floating-point error.
_VOTE_SCALE = 1_000_000
# Exponent applied to a feature's vote share, so one discriminative word outweighs many uninformative ones.
_SHARPNESS = 4


def learn_campaign_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Predict a label for every campaign name and product code in use, alongside its valid known label, if any.

    A pair's features are the words of its name, its code and the code's first word. Each feature votes
    for the labels of other campaign names that share it. A name's own labels are excluded (leave-one-out),
    so agreement with ``known_label`` is a fair evaluation, and mismatches are worth reviewing.
    """
    mart = Mart.of(spark, source)
    labels = {
        f"label_{index}": label
        for index, label in enumerate([NO_PRODUCT, *mart.settings.product_names])
    }
    campaign_products = (
        mart.named_offers.select(CAMPAIGN_PRODUCT_KEY).dropna().distinct()
    )
    features = pin(with_label_status(campaign_products, mart)).select(
        *CAMPAIGN_PRODUCT_KEY, "label", F.explode(_label_features()).alias("clue")
    )

    def count_votes(label: str) -> Column:
        return F.zeroifnull(
            F.floor(_VOTE_SCALE * F.avg((F.col("label") == label).cast("int")))
        )

    own_votes = features.groupBy("clue", "campaign_nm").agg(
        *(count_votes(label).alias(column) for column, label in labels.items())
    )
    other_votes = own_votes.withColumns(
        {
            column: F.sum(column).over(Window.partitionBy("clue")) - F.col(column)
            for column in labels
        }
    )
    # Smooth the denominator with one extra name's votes to avoid overconfidence in rare features.
    total_votes = sum(map(F.col, labels), F.lit(_VOTE_SCALE))
    scores = F.array(
        *(
            deterministic_sum(F.pow(F.col(column) / total_votes, _SHARPNESS))
            for column in labels
        )
    )
    best_position = F.array_position("scores", F.array_max("scores")).cast("int")
    return (
        features.join(other_votes, ["clue", "campaign_nm"])
        .groupBy(*CAMPAIGN_PRODUCT_KEY, F.col("label").alias("known_label"))
        .agg(scores.alias("scores"))
        .select(
            *CAMPAIGN_PRODUCT_KEY,
            "known_label",
            F.element_at(F.lit([*labels.values()]), best_position).alias(
                "predicted_label"
            ),
        )
    )


def _label_features() -> Column:
    words = F.regexp_extract_all(F.lower("campaign_nm"), F.lit(r"\p{L}{2,}"), 0)
    code = F.concat(F.lit("code:"), "product_cd")
    family = F.concat(
        F.lit("family:"), F.regexp_extract(F.lower("product_cd"), r"\p{L}+", 0)
    )
    return F.array_distinct(F.concat(words, F.array(code, family)))
