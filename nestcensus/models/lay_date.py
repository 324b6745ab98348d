"""Predict lay dates from species, location and season."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.models import subset
from nestcensus.operators.abundance import filter_first_clutches, with_lay_day
from nestcensus.operators.joins import null_safe_join
from nestcensus.schemas import EVENT_KEY
from nestcensus.sources.workspace import materialize

_NETWORK_EFFECTS = ("species", "latitude_band", "breedingseason", "species")
_SITE_EFFECTS = ("popid", "popid, species", "popid, breedingseason")
_PRIOR_CLUTCHES = 5
_DEFAULT_LAY_DAY = 120.0


def predict_lay_days(broods: DataFrame, pop_codes: DataFrame) -> DataFrame:
    """Return each first clutch with its ``lay_day``, ``subset`` and ``predicted_day``.

    The model is additive, with each effect fitted to the training residuals of the previous ones.
    Network-wide effects are fitted on one row per species, season and degree of latitude, and site
    effects on one row per event, so window functions never run over brood-level rows.
    """
    clutches = with_lay_day(filter_first_clutches(broods)).selectExpr(
        "broodid", *EVENT_KEY, "lay_day", f"{subset('lay_day', 'missing')} AS subset"
    )
    latitude_bands = pop_codes.filter("abs(latitude) <= 90").selectExpr(
        "popid", "floor(latitude) AS latitude_band"
    )
    totals = clutches.groupBy(*EVENT_KEY).agg(
        *exprs(
            "count_if(subset = 'train') AS n",
            "sum(IF(subset = 'train', lay_day, 0)) AS days",
        )
    )
    events = materialize(null_safe_join(totals, latitude_bands, ["popid"]))
    mean_day = (
        events.selectExpr("try_divide(sum(days), sum(n))").first()[0]
        or _DEFAULT_LAY_DAY
    )

    stratum_cols = list(dict.fromkeys(_NETWORK_EFFECTS))
    strata = events.groupBy(*stratum_cols).agg(
        *exprs("sum(n) AS n", "sum(days) AS days", f"{mean_day}D AS day")
    )
    network_fit = _add_effects(strata, _NETWORK_EFFECTS).select(*stratum_cols, "day")
    predictions = _add_effects(
        null_safe_join(events, network_fit, stratum_cols), _SITE_EFFECTS
    ).selectExpr(*EVENT_KEY, "bround(least(greatest(day, 1), 366), 3) AS predicted_day")
    return null_safe_join(clutches, materialize(predictions), EVENT_KEY)


def _add_effects(df: DataFrame, effects: Sequence[str]) -> DataFrame:
    """Add each group's mean residual to ``day``, shrunk towards zero for groups with few clutches."""
    for partition_cols in effects:
        window = f"OVER (PARTITION BY {partition_cols})"
        effect_expr = (
            f"sum(days - n * day) {window} / (sum(n) {window} + {_PRIOR_CLUTCHES})"
        )
        df = df.selectExpr("* EXCEPT (day)", f"day + {effect_expr} AS day")
    return df
