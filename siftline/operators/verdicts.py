"""Match validation: confirm or reject each match using rules or a model, and record the reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, format_string, lit, when

from siftline.functions.fields import Field
from siftline.functions.rules import Rule
from siftline.functions.text import MATCH_BANDS, match_band, text_or_null
from siftline.operators.enrich import enrich

NOT_STATED_MESSAGE = "Not stated by the judge."

SCORE = Rule(lambda: col("score"))
CONFIDENCE = SCORE.then(match_band)
DEFAULT_VERDICT = (
    Field(
        "match_confirmed",
        SCORE.then(lambda score: score >= MATCH_BANDS["strong"]),
        "boolean",
    ),
    Field("confidence", CONFIDENCE),
    Field(
        "reason",
        SCORE.then(
            lambda score: format_string("The texts are %.0f%% alike.", score * 100)
        ),
    ),
)


def validate_matches(
    matches_df: DataFrame,
    text: str,
    catalog_text: str,
    verdict: Sequence[Field] = DEFAULT_VERDICT,
    *,
    question: str = "Do the record and the catalog entry stand for the same thing?",
    model: str | None = None,
    doubtful: str = "score > 0",
) -> DataFrame:
    """Add the ``verdict`` fields to each match without filtering out rejected matches.

    Verdict rules are evaluated on the record's text and may reference other columns of the match. If a
    model is given, it is called only for matches that satisfy the SQL predicate ``doubtful``, once per
    distinct text pair. The score's confidence band is always rule-based. If the model fails or returns
    no boolean decision, the verdict falls back to the rules.
    """
    rule_results_df = enrich(matches_df, text, verdict)
    if model is None:
        return rule_results_df
    model_fields = [field for field in verdict if field.rule is not CONFIDENCE]
    model_input = concat(
        lit("Record: "), text, lit("\nCatalog entry: "), coalesce(catalog_text, lit(""))
    )
    model_input = when(expr(doubtful), model_input)
    model_results_df = enrich(
        rule_results_df,
        model_input,
        model_fields,
        into="_opinion",
        model=model,
        instruction=question,
    )
    decision_col = next(field.name for field in model_fields if field.type == "boolean")

    def resolve_field(field: Field) -> Column:
        response = col("_opinion")
        rule_value = col(field.name)
        model_value = response[field.name]
        if field.type == "string":
            # The rule's text is a valid fallback only when the model and the rule reach the same decision.
            model_value = coalesce(
                text_or_null(model_value),
                when(response[decision_col] == col(decision_col), rule_value),
                lit(NOT_STATED_MESSAGE),
            )
        return when(response[decision_col].isNull(), rule_value).otherwise(
            coalesce(model_value, rule_value)
        )

    return model_results_df.withColumns(
        {field.name: resolve_field(field) for field in model_fields}
    ).drop("_opinion")
