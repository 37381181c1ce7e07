"""Choice scoring: utilities, logit shares, no-buy shares and bundle crediting.

Scenarios beyond one batch of bounded size are split into batches by a hash of
scenario_id. `shares` works out each batch where the respondents' terms are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulogit.operators.features import scenario_ids, sparse_features
from menulogit.operators.model import ChoiceModel
from menulogit.operators.shares import (
    bundle_parts, each_item_share, each_no_buy_share, each_share, each_utility, each_weighted_share, list_rows)


def scenario_batches(model: ChoiceModel, prices: DataFrame) -> list[DataFrame]:
    """Split price lists so that each batch's feature table stays below the broadcast
    bound. The bound per scenario is menu-sized: one base row, two part-worth weights
    and one cross feature per priced item."""
    n_priced = model.variants.count()
    per_scenario = 1 + 3 * max(n_priced, 1)
    n_scen = scenario_ids(prices).count()
    cap = max(1, model.settings.max_feature_rows // per_scenario)
    n_batches = max(1, math.ceil(n_scen / cap))
    if n_batches == 1:
        return [prices]
    while True:
        bucket = F.pmod(F.xxhash64("scenario_id"), F.lit(n_batches))
        sizes = scenario_ids(prices).groupBy(bucket.alias("b")).count()
        if sizes.agg(F.max("count")).first()[0] <= cap:
            break
        n_batches *= 2
    tagged = prices.withColumn("_batch", F.pmod(F.xxhash64("scenario_id"), F.lit(n_batches)))
    return [tagged.filter(F.col("_batch") == b).drop("_batch") for b in range(n_batches)]


def features_of(model: ChoiceModel, prices: DataFrame, availability: DataFrame | None) -> DataFrame:
    return sparse_features(prices, model.menu, model.grid, model.stats, availability, model.settings.scale,
                           model.settings.untested_prices)


def feature_batches(model: ChoiceModel, prices: DataFrame, availability: DataFrame | None = None) -> list[DataFrame]:
    return [features_of(model, batch, availability) for batch in scenario_batches(model, prices)]


def item_utilities(model: ChoiceModel, prices: DataFrame, availability: DataFrame | None = None,
                   calibrated: bool = False) -> DataFrame:
    """Utility of every alternative, none option (-99) included, for every scenario, respondent and
    category; times the mean model calibration factor of its terms when `calibrated`."""
    return list_rows(model, feature_batches(model, prices, availability), "utility", each_utility(calibrated), calibrated)


def choice_probabilities(model: ChoiceModel, prices: DataFrame, availability: DataFrame | None = None,
                         calibrated: bool = False) -> DataFrame:
    return list_rows(model, feature_batches(model, prices, availability), "prob", each_share(calibrated), calibrated)


def no_buy_probabilities(model: ChoiceModel, prices: DataFrame, availability: DataFrame | None = None) -> DataFrame:
    """Share of the none option in the traffic model, which sees cross effects at reference prices."""
    return list_rows(model, feature_batches(model, prices, availability), "nobuy_prob", each_no_buy_share).drop("item_id")


def bundle_redistribution(model: ChoiceModel, prices: DataFrame, availability: DataFrame | None = None,
                          calibrated: bool = False) -> DataFrame:
    """Credit each bundle's share to its components (once per listing); ordinary
    items credit themselves; none rows and unknown items drop out."""
    return list_rows(model, feature_batches(model, prices, availability), "prob",
                     each_item_share(bundle_parts(model), calibrated), calibrated)


def existing_item_weighting(model: ChoiceModel, prices: DataFrame, availability: DataFrame | None = None) -> DataFrame:
    """Redistributed shares times the item's existing flag and the respondent's mean
    term weight for the item; pairs without terms drop out."""
    flags = {r.item_id: float(r.old or 0) for r in model.menu.select("item_id", F.col("old").cast("double").alias("old")).collect()}
    constants: dict[int, list[int]] = {}
    for s in model.book.sets:
        for item, constant in zip(s.items.tolist(), s.constants, strict=True):
            constants.setdefault(item, []).append(constant)
    return list_rows(model, feature_batches(model, prices, availability), "prob",
                     each_weighted_share(bundle_parts(model), flags, constants))
