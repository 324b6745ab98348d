"""Parse raw JSON responses from the taxonomy service and compare them with the stored taxonomy."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from nestcensus.functions import exprs
from nestcensus.operators.abundance import breeding_pairs
from nestcensus.operators.taxonomy import is_accepted_match
from nestcensus.schemas import TAXON_CANDIDATES

_MATCH_COLUMNS = [name for name in TAXON_CANDIDATES if name != "query_name"]
_JSON_KEYS = {"taxon_class": "class", "taxon_order": "order"}
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def _extract_match_field(match_expr: str, column: str) -> str:
    """Build SQL to extract a candidate column from a match; null if the JSON type differs."""
    field = f"{match_expr}.`{_JSON_KEYS.get(column, column)}`"
    data_type = TAXON_CANDIDATES[column]
    return f"IF(schema_of_variant({field}) = '{data_type.upper()}', try_cast({field} AS {data_type}), NULL)"


def parse_valid_responses(responses: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse bodies into ``matches``, keeping only those that are exactly one JSON array of objects.

    Spark's parser ignores trailing content after the first value. To reject it, the body is parsed
    both as an object member and as an array element, since no trailing content is valid in both.
    """
    fields = ", ".join(
        f"`{_JSON_KEYS.get(column, column)}`: variant" for column in columns
    )
    schema = f"matches array<struct<{fields}>>, _corrupt_record string"
    parse_expr = f"""from_json(concat('{{"matches":', body, '}}'), '{schema}', {_STRICT_JSON_OPTIONS})"""
    return (
        responses.filter("json_array_length(concat('[', body, ']')) = 1")
        .selectExpr("* EXCEPT (body)", f"inline(array({parse_expr}))")
        .filter(
            "_corrupt_record IS NULL AND forall(matches, match -> match IS NOT NULL)"
        )
        .drop("_corrupt_record")
    )


def extract_response_candidates(responses: DataFrame) -> DataFrame:
    """Explode each valid response into one candidate row per match, keeping its ``response_id``."""
    matches = parse_valid_responses(responses, _MATCH_COLUMNS).selectExpr(
        "response_id", "query_name", "explode(matches) AS match"
    )
    field_exprs = (
        f"{_extract_match_field('match', column)} AS {column}"
        for column in _MATCH_COLUMNS
    )
    return matches.selectExpr("response_id", "query_name", *field_exprs)


def taxonomy_drift(
    broods: DataFrame,
    species_codes: DataFrame,
    candidates: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """Compare stored accepted keys with the latest valid response for each named code in use."""

    def format_keys(keys_expr: str) -> str:
        return f"array_join(sort_array(array_distinct({keys_expr})), ',')"

    is_accepted = is_accepted_match(
        _extract_match_field("m", "status"), _extract_match_field("m", "matchtype")
    )
    accepted_keys_expr = f"transform(filter(matches, m -> {is_accepted}), m -> {_extract_match_field('m', 'usagekey')})"
    response_expr = (
        f"struct(fetched_at, response_id, {format_keys(accepted_keys_expr)} AS keys)"
    )
    latest_responses = (
        parse_valid_responses(responses, ["usagekey", "status", "matchtype"])
        .selectExpr("query_name AS binomialname", f"{response_expr} AS answer")
        .groupBy("binomialname")
        .agg(*exprs("max(answer) AS answer"))
    )
    stored_keys = (
        candidates.filter(is_accepted_match())
        .selectExpr("query_name AS binomialname", "usagekey")
        .groupBy("binomialname")
        .agg(*exprs(f"{format_keys('collect_set(usagekey)')} AS stored"))
    )
    return (
        breeding_pairs(broods, ["species"])
        .join(species_codes.filter("binomialname IS NOT NULL"), "species")
        .join(stored_keys, "binomialname", "left")
        .join(latest_responses, "binomialname", "left")
        .selectExpr(
            "species",
            "binomialname",
            "n AS pairs",
            "answer.response_id",
            "coalesce(stored, '') AS stored_keys",
            "answer.keys AS latest_keys",
        )
        .selectExpr(
            "*",
            """CASE
                WHEN response_id IS NULL THEN 'unchecked'
                WHEN latest_keys = stored_keys THEN 'same'
                WHEN latest_keys = '' THEN 'lost'
                ELSE 'changed'
            END AS outcome""",
        )
    )
