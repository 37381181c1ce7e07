"""Input tables: explicit schemas and readers.

Every table is read with a declared schema so that a file with a drifted type
fails fast instead of being silently re-inferred. Parquet is the default format;
CSV with a header is accepted for the same schemas, lists written as [1, 2].
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _D, _S, _I, _B = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "menu_items": _schema(
        ("item_id", _L), ("item_id_old", _L), ("include_exclude", _S), ("item_name", _S),
        ("category", _S), ("price_base", _D),
        *[(f"p_{k}", _D) for k in range(1, 8)],
        ("units_base", _D), ("item_calib_factor", _D), ("fp_cost", _D), ("is_combo", _I),
        ("combo_item_id", _S), ("combo_map", _S), ("base_gc", _D), ("weight_item", _D), ("old", _I),
    ),
    "respondents": _schema(
        ("resp_id", _L), ("basket_size", _D), ("segment", _S), ("weight_resp", _D),
        ("gc_resp", _D), ("gc_coeff", _D), ("cluster", _L),
    ),
    "coefficients": _schema(
        ("resp_id", _L), ("item_id", _L), ("model_category", _L), ("estimate_type", _S),
        ("estimate_value", _D), ("cross_effect_item_id", _L), ("pw_item_id", _L), ("wt", _D),
        ("model_calib_factor", _D),
    ),
    "traffic_overrides": _schema(
        ("model_category", _L), ("item_id", _L), ("cross_effect_item_id", _L),
        ("estimate_type", _S), ("multiplier", _D), ("estimated_mul", _D),
    ),
    "price_scenarios": _schema(("scenario_id", _S), ("product_id", _L), ("price", _D)),
    "scenario_availability": _schema(("scenario_id", _S), ("item_id", _L), ("availability", _B)),
    "price_proposals": _schema(("proposal_id", _S), ("product_id", _L), ("price", _D)),
    "multibuy_offers": _schema(("offer_id", _S), ("item_id", _L), ("price", _D)),
    "pricing_policies": _schema(
        ("policy_id", _I), ("min_price", _D), ("max_price", _D), ("max_units_drop_item", _D),
        ("max_units_drop", _D), ("max_gc_drop", _D), ("max_wap_hike", _D),
        ("dependency", T.ArrayType(_I)), ("rho", _I), ("items_to_hold", T.ArrayType(_I)),
        ("limit_type", _S),
    ),
    "ladder_rules": _schema(("rule_id", _I), ("rule", _S)),
    "price_groups": _schema(
        ("group_id", _I), ("group_kind", _S), ("members", _S), ("positions", T.ArrayType(_I)),
        ("base_price", _D),
    ),
    "product_metrics": _schema(("product_id", _L), ("revenue", _D), ("elasticity", _D)),
    "price_spectrum": _schema(("product_name", _S), ("pct_change_units", _D), ("pct_change_revenue", _D)),
    "prior_runs": _schema(
        ("policy_id", _I), ("product_id", _L), ("category", _S), ("item_name", _S), ("price", _D),
        ("revenue", _D), ("units", _D), ("gm", _D), ("gc", _D),
    ),
}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(root, f"{name}.{fmt}")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table with its declared schema. A menu may have any number of price columns p_1, p_2, ..."""
    schema = SCHEMAS[name]
    if name == "menu_items":
        header = spark.read.option("header", "true").format(fmt).load(table_path(root, name, fmt)).columns
        more = [c for c in header if re.fullmatch(r"p_[0-9]+", c) and c not in schema.fieldNames()]
        schema = T.StructType([*schema, *[T.StructField(c, _D, True) for c in more]])
    reader = spark.read.schema(schema)
    if fmt == "csv":
        lists = {f.name: f.dataType for f in schema if isinstance(f.dataType, T.ArrayType)}
        flat = T.StructType([T.StructField(f.name, _S if f.name in lists else f.dataType) for f in schema])
        df = spark.read.schema(flat).option("header", "true").option("escape", '"').csv(table_path(root, name, "csv"))
        return df.withColumns({c: F.from_json(c, kind) for c, kind in lists.items()}) if lists else df
    return reader.parquet(table_path(root, name, fmt))


@dataclass
class Inputs:
    """Lazy handles on all input tables under one folder."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name, self.fmt)
        raise AttributeError(name)
