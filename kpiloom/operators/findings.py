"""Findings: KPI values with display text, status, meaning, rankings and period comparisons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiloom.functions.literals import constant, lookup_literal, quote_sql_string
from kpiloom.functions.numbers import display
from kpiloom.functions.status import DESCRIPTIVE, classify_status
from kpiloom.functions.text import fill_placeholders
from kpiloom.model import ROWS, Formula, Kpi, KpiModel, Ranking
from kpiloom.operators.kpis import (
    Formulas,
    View,
    with_derived_column,
    explode_metrics,
    merging,
    formula_value_by_name,
    split_computable_formulas,
    aggregate_totals,
)
from kpiloom.operators.periods import (
    COMPARISON_COLUMNS,
    PERIOD_FORMULAS,
    with_change_columns,
)
from kpiloom.operators.rankings import (
    UNRANKED,
    collect_contributors,
    format_headline,
    rank_totals,
    aggregate_ranking_totals,
)
from kpiloom.storage.folders import checkpoint

# Error message for a KPI that is computable but evaluates to null.
NO_DATA_MESSAGE = "No data available for this KPI."

FINDING_COLUMNS = """
    position metric label theme success error value display status business_meaning
    interpretation headline diagnostics comparison start_date end_date
""".split()

CONTRIBUTORS_TYPE = "array<struct<diagnostic string, rank int, member string, value double, display string>>"
PRESENTATION_TYPE = """struct<
    label string, pattern string, theme string, meaning string, interpretation string,
    good double, warning double, window_days int, headline_ranking string, headline_label string,
    rankings array<struct<
        diagnostic string, title string, measure_label string, descending boolean>>
>"""


def build_findings(
    view: View,
    model: KpiModel,
    by: Sequence[str] = (),
    sentences: DataFrame | None = None,
    evidence: bool = True,
) -> DataFrame:
    """Return one row per group and KPI, with the ``by`` columns and ``FINDING_COLUMNS``.

    All KPIs, rankings, comparisons and periods are computed in a single pass over the view. A KPI
    that cannot be computed from the view, or is null, gets ``success`` set to false and an
    ``error``, without affecting the other KPIs.

    ``sentences``, a table of ``metric``, ``business_meaning`` and ``interpretation``, overrides the
    model's text. If ``evidence`` is false, rankings are left empty and comparisons are skipped.
    """
    formulas, errors = split_computable_formulas(view, model.formulas)
    evidence_kpis = [kpi for kpi in model.kpis if evidence and kpi.name in formulas]
    rankings = _get_computable_rankings(view, model, evidence_kpis)
    comparison_kpis = [kpi for kpi in evidence_kpis if kpi.comparison_days]
    groups_df = _aggregate_groups(
        view, model.date_column, formulas, rankings, comparison_kpis, by
    )

    groups_df = groups_df.withColumnsRenamed(
        {total.name: name for name, total in PERIOD_FORMULAS.items()}
    )
    metrics_df = groups_df.select("*", explode_metrics(model.formulas))
    values_df = metrics_df.withColumns(
        {
            "value": formula_value_by_name(formulas, "metric"),
            **_comparison_columns(comparison_kpis),
        }
    )
    formatted_df = _with_presentation(with_change_columns(values_df), model, sentences)
    return formatted_df.withColumns(
        _outcome_columns(errors) | _evidence_columns()
    ).select(*by, *FINDING_COLUMNS)


def get_ranking_contributors(ranking: str) -> Column:
    """Return a finding's ordered contributors for a ranking, or null if the ranking is absent."""
    return F.get(
        F.filter("diagnostics", lambda d: d.diagnostic == ranking), 0
    ).contributors


def _aggregate_groups(
    view: View,
    date_column: str,
    formulas: Formulas,
    rankings: Sequence[Ranking],
    comparison_kpis: Sequence[Kpi],
    by: Sequence[str],
) -> DataFrame:
    """Return one row per group: totals, period, ``contributors`` and comparison window totals."""
    source_column = date_column if date_column in _get_column_names(view) else None
    dated_view = with_derived_column(
        view, "_day", F.to_date(source_column or F.lit(None)), source_column
    )
    required_formulas = [ROWS, *PERIOD_FORMULAS.values(), *formulas.values()]
    contributors = (
        collect_contributors() if rankings else constant([], CONTRIBUTORS_TYPE)
    )
    contributors = contributors.alias("contributors")
    if not rankings and not comparison_kpis:
        return aggregate_totals(dated_view, required_formulas, by).select(
            "*", contributors
        )

    # Aggregate the KPI totals together with the ranking totals, by day if any KPI has a comparison.
    # Each KPI totals row is in its own window partition, so the rank limit never filters it out.
    day_keys = ["_day"] if comparison_kpis else []
    totals_df = aggregate_ranking_totals(
        dated_view, rankings, by, required_formulas, *day_keys
    )
    aggregates = [
        *merging(required_formulas, where=f"diagnostic = {quote_sql_string(UNRANKED)}"),
        contributors,
    ]
    if comparison_kpis:
        totals_df = checkpoint(totals_df)
        totals_df = totals_df.withColumn(
            "days_ago", F.datediff(totals_df.agg(F.max("_day")).scalar(), "_day")
        )
        for days, window_formulas in _group_formulas_by_window(comparison_kpis).items():
            current_filter = f"days_ago DIV {days} = 0"
            previous_filter = f"days_ago DIV {days} = 1"
            aggregates += merging(
                window_formulas.values(), f"current_{days}_", current_filter
            )
            aggregates += merging(
                window_formulas.values(), f"previous_{days}_", previous_filter
            )
    if rankings:
        totals_df = rank_totals(totals_df, rankings, [*by, *day_keys])
    return totals_df.groupBy(*by).agg(*aggregates)


def _group_formulas_by_window(
    comparison_kpis: Sequence[Kpi],
) -> dict[int, dict[str, Formula]]:
    formulas_by_window: dict[int, dict[str, Formula]] = {}
    for kpi in comparison_kpis:
        formulas_by_window.setdefault(kpi.comparison_days, {})[kpi.name] = kpi.formula
    return formulas_by_window


def _comparison_columns(comparison_kpis: Sequence[Kpi]) -> dict[str, Column]:
    """Build ``current_value`` and ``previous_value``, both null for KPIs without a comparison."""
    return {
        f"{period}_value": F.coalesce(
            *(
                formula_value_by_name(formulas, "metric", f"{period}_{days}_")
                for days, formulas in _group_formulas_by_window(comparison_kpis).items()
            ),
            F.expr("double(NULL)"),
        )
        for period in ("current", "previous")
    }


def _outcome_columns(errors: Mapping[str, str]) -> dict[str, Column]:
    error_message = F.coalesce(
        lookup_literal(errors, "string", "metric"), F.lit(NO_DATA_MESSAGE)
    )
    return {
        "success": F.isnotnull("value"),
        "error": F.when(F.isnull("value"), error_message),
    }


def _evidence_columns() -> dict[str, Column]:
    """Build each KPI's headline, diagnostics and comparison from its group's aggregates."""
    top_contributor = F.expr(
        "get(filter(contributors, c -> c.diagnostic = _kpi.headline_ranking), 0)"
    )
    headline = format_headline(
        F.col("_kpi.headline_label"), top_contributor.member, top_contributor.display
    )
    diagnostics_sql = """transform(_kpi.rankings, r -> struct(
        r.diagnostic, r.title, r.measure_label, r.descending,
        filter(contributors, c -> c.diagnostic = r.diagnostic) AS contributors))"""
    comparison_sql = (
        f"struct(_kpi.window_days, _kpi.pattern, {', '.join(COMPARISON_COLUMNS)})"
    )
    return {
        "headline": F.when(F.isnotnull("value"), headline),
        "diagnostics": F.expr(diagnostics_sql),
        "comparison": F.expr(f"if(_kpi.window_days IS NULL, NULL, {comparison_sql})"),
    }


def _with_presentation(
    values_df: DataFrame, model: KpiModel, sentences: DataFrame | None
) -> DataFrame:
    """Add each metric's presentation columns; ``sentences`` overrides the model's text."""
    metadata_by_metric = {
        kpi.name: _build_presentation_entry(kpi, model) for kpi in model.kpis
    }
    enriched_df = values_df.withColumn(
        "_kpi", lookup_literal(metadata_by_metric, PRESENTATION_TYPE, "metric")
    )
    if sentences is None:
        enriched_df = enriched_df.selectExpr(
            "*", "_kpi.meaning AS business_meaning", "_kpi.interpretation"
        )
    else:
        # The sentences table is keyed by metric, so at most one row per KPI is broadcast.
        overrides_df = sentences.filter(F.col("metric").isin(*metadata_by_metric))
        overrides_df = overrides_df.select(
            "metric", "business_meaning", "interpretation"
        )
        enriched_df = enriched_df.join(F.broadcast(overrides_df), "metric", "left")

    threshold_status = classify_status(
        F.col("value"), F.col("_kpi.good"), F.col("_kpi.warning")
    )
    status = F.when(
        F.isnotnull("value"), F.coalesce(threshold_status, F.lit(DESCRIPTIVE))
    )
    display_value = display("value", F.col("_kpi.pattern"))
    interpretation = fill_placeholders(
        F.col("interpretation"), value=display_value, status=status
    )
    return enriched_df.withColumns(
        {
            "label": F.col("_kpi.label"),
            "theme": F.col("_kpi.theme"),
            "display": display_value,
            "status": status,
            "interpretation": interpretation,
        }
    )


def _build_presentation_entry(kpi: Kpi, model: KpiModel) -> dict:
    entry = {
        "label": kpi.label,
        "pattern": kpi.pattern,
        "theme": kpi.theme,
        "meaning": kpi.meaning,
        "interpretation": kpi.interpretation,
        "window_days": kpi.comparison_days,
        "rankings": [
            {
                "diagnostic": ranking.name,
                "title": ranking.title,
                "measure_label": ranking.measure_label,
                "descending": ranking.descending,
            }
            for ranking in map(model.ranking, kpi.rankings)
        ],
    }
    if kpi.threshold:
        entry.update(good=kpi.threshold.good, warning=kpi.threshold.warning)
    if kpi.headline:
        entry.update(
            headline_ranking=kpi.headline.ranking, headline_label=kpi.headline.label
        )
    return entry


def _get_column_names(view: View) -> set[str]:
    return {name.lower() for name in view.columns}


def _get_computable_rankings(
    view: View, model: KpiModel, kpis: Sequence[Kpi]
) -> list[Ranking]:
    ranking_formulas = {
        name: model.ranking(name).formula for kpi in kpis for name in kpi.rankings
    }
    computable, _ = split_computable_formulas(view, ranking_formulas)
    columns = _get_column_names(view)
    return [
        ranking
        for ranking in map(model.ranking, computable)
        if ranking.dimension in columns
    ]
