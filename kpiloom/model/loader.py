"""Load a KPI model from a file and validate it before any data is read."""

import json
import tomllib
from collections.abc import Collection, Mapping
from importlib.resources import files
from pathlib import Path
from typing import Any

from kpiloom.model.definition import (
    KPI_TYPES,
    LOWER_IS_BETTER,
    THEMES,
    TIME_GRAINS,
    Headline,
    Kpi,
    KpiModel,
    Ranking,
    Route,
    Threshold,
    Topic,
)
from kpiloom.model.formats import (
    DEFAULT_CURRENCY,
    DISPLAY_PATTERNS,
    get_display_pattern,
)
from kpiloom.model.formulas import AGGREGATIONS, ROWS, Formula, Ratio, Total, aggregate

Section = Mapping[str, Any]

SECTIONS = ("project", "dataset", "database", "dimensions", "measures", "kpis")
BUILT_IN_NAMES = ("telecom", "retail")
# Default (numerator, denominator) KPIs for calculated KPIs that may omit their formula.
STANDARD_RATIOS = {"cost_per_incident": ("total_cost", "incident_count")}
# Keys that control how a standard KPI is presented rather than how it is computed.
PRESENTATION_KEYS = (
    "format theme meaning interpretation comparison_days rankings headline".split()
)


class ModelError(ValueError):
    """Raised when a KPI model is incomplete or inconsistent."""


def load_model(source: str | Path | KpiModel) -> KpiModel:
    """Load a built-in model by name, or a TOML, JSON or YAML model file by path."""
    return (
        source if isinstance(source, KpiModel) else parse_model(_read_document(source))
    )


def parse_model(document: Section) -> KpiModel:
    """Build a model from its config sections. ``extends`` names a base model to inherit from."""
    document = _resolve_inheritance(document)
    _require_keys(document, SECTIONS, "Missing configuration sections")
    _require_keys(document["project"], ["name"], "Section 'project' lacks")
    _require_keys(
        document["dataset"], ["grain_column", "date_column"], "Section 'dataset' lacks"
    )
    _require_keys(document["database"], ["view"], "Section 'database' lacks")

    document = _with_standard_presentation(document)
    project = document["project"]
    dataset = document["dataset"]
    grain = dataset["grain_column"].lower()
    dimensions = _parse_column_names(document, "dimensions")
    measures = _parse_column_names(document, "measures")
    flags = _parse_column_names(document, "flags") if document.get("flags") else ()
    currency = (document.get("business_assumptions") or {}).get(
        "currency", DEFAULT_CURRENCY
    )
    rankings = {
        name: _parse_ranking(name, entry, dimensions, measures + flags, currency)
        for name, entry in (document.get("rankings") or {}).items()
    }
    formulas = _formulas(document["kpis"], grain, measures + flags)
    thresholds = document.get("thresholds") or {}
    return KpiModel(
        domain=project.get("domain", project["name"]),
        name=project["name"],
        version=str(project.get("version", "unversioned")),
        view=document["database"]["view"],
        grain_column=grain,
        date_column=dataset["date_column"].lower(),
        date_format=dataset.get("date_format"),
        time_grain=_validate_choice(
            dataset.get("time_grain", "week"), TIME_GRAINS, "The time grain"
        ),
        dimensions=dimensions,
        measures=measures,
        flags=flags,
        kpis=tuple(
            _kpi(name, entry, formulas[name], thresholds.get(name), rankings, currency)
            for name, entry in document["kpis"].items()
        ),
        rankings=tuple(rankings.values()),
        routes=tuple(
            _parse_route(entry, formulas) for entry in document.get("routes") or ()
        ),
        topics=_parse_topics(document.get("topics") or (), rankings),
        split_column=document["database"].get("split_column"),
    )


def _read_document(source: str | Path) -> Section:
    if source in BUILT_IN_NAMES:
        return tomllib.loads(
            files(__package__).joinpath(f"{source}.toml").read_text("utf-8")
        )
    path = Path(source)
    text = path.read_text("utf-8")
    if path.suffix == ".toml":
        return tomllib.loads(text)
    if path.suffix == ".json":
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ModelError(
            f"Reading {path.name} needs PyYAML; TOML and JSON do not"
        ) from error
    return yaml.safe_load(text) or {}


def _resolve_inheritance(document: Section) -> Section:
    if "extends" not in document:
        return document
    return _deep_merge(
        _resolve_inheritance(_read_document(document["extends"])), document
    )


def _with_standard_presentation(document: Section) -> Section:
    """Apply default formats, rankings and routes from the built-in model with the same view.

    This applies only if the model has all the standard KPIs and columns and defines no rankings or
    routes. Its own formulas and thresholds are preserved.
    """
    for built_in in map(_read_document, BUILT_IN_NAMES):
        if (
            document["database"]["view"] == built_in["database"]["view"]
            and not document.keys() & {"rankings", "routes"}
            and set(built_in["kpis"]) <= set(document["kpis"])
            and set(built_in["dimensions"])
            <= set(_parse_column_names(document, "dimensions"))
            and set(built_in["measures"])
            <= set(_parse_column_names(document, "measures"))
        ):
            inherited_sections = (
                "project",
                "dataset",
                "flags",
                "rankings",
                "routes",
                "topics",
            )
            presentation = {
                name: _select_keys(entry, PRESENTATION_KEYS)
                for name, entry in built_in["kpis"].items()
            }
            kpi_defaults = {name: presentation.get(name) for name in document["kpis"]}
            return _deep_merge(
                {**_select_keys(built_in, inherited_sections), "kpis": kpi_defaults},
                document,
            )
    return document


def _select_keys(section: Section, keys: Collection[str]) -> Section:
    return {key: value for key, value in section.items() if key in keys}


def _deep_merge(base: Any, overrides: Any) -> Any:
    if not (isinstance(base, Mapping) and isinstance(overrides, Mapping)):
        return overrides
    return {
        **base,
        **{key: _deep_merge(base.get(key), value) for key, value in overrides.items()},
    }


def _require_keys(section: Any, keys: Collection[str], error_prefix: str) -> None:
    mapping = section if isinstance(section, Mapping) else {}
    missing_keys = [key for key in keys if mapping.get(key) is None]
    if missing_keys:
        raise ModelError(f"{error_prefix}: {', '.join(missing_keys)}")


def _validate_choice(value: Any, allowed: Collection[str], context: str) -> str:
    if value not in allowed:
        raise ModelError(
            f"{context} is {value!r}, but must be one of: {', '.join(allowed)}"
        )
    return value


def _parse_positive_int(
    entry: Section, key: str, default: int | None, context: str
) -> int | None:
    value = entry.get(key, default)
    if key in entry and not (isinstance(value, int) and value > 0):
        raise ModelError(f"{context} needs a positive whole number for '{key}'")
    return value


def _declared(
    column: str | None, declared_columns: Collection[str], context: str
) -> str:
    if not column:
        raise ModelError(f"{context} needs a column")
    if column.lower() not in declared_columns:
        raise ModelError(f"{context} uses column '{column}', which is not declared")
    return column.lower()


def _parse_column_names(document: Section, key: str) -> tuple[str, ...]:
    """Return a section's column names in lowercase, since Spark resolves them ignoring case."""
    names = document[key]
    if not isinstance(names, list) or not names:
        raise ModelError(f"Section '{key}' must list at least one column")
    return tuple(name.lower() for name in names)


def _formulas(
    entries: Section, grain: str, columns: Collection[str]
) -> dict[str, Formula]:
    if not isinstance(entries, Mapping) or not entries:
        raise ModelError("Section 'kpis' must define at least one KPI")
    formulas: dict[str, Formula] = {}
    for name, entry in entries.items():
        context = f"KPI '{name}'"
        _require_keys(entry, ["type"], f"{context} lacks")
        kpi_type = _validate_choice(entry["type"], KPI_TYPES, f"The type of {context}")
        if kpi_type == "count":
            formulas[name] = ROWS
        elif kpi_type == "calculated":
            entry = {"ratio": STANDARD_RATIOS.get(name, ()), **entry}
            formulas[name] = _parse_ratio(entry, context, grain, columns, formulas)
        else:
            column = _declared(entry.get("column"), columns, context)
            formulas[name] = aggregate("SUM" if kpi_type == "sum" else "AVG", column)
    return formulas


def _parse_ratio(
    entry: Section,
    context: str,
    grain: str,
    columns: Collection[str],
    parsed_formulas: Mapping[str, Formula],
) -> Ratio:
    """Parse a ``formula`` of two columns or a ``ratio`` of two previously defined KPIs.

    Columns in a ``formula`` are summed, except for the grain column, which is counted.
    """
    if entry.get("formula"):
        allowed_operands = {column: Total("sum", column) for column in columns}
        allowed_operands[grain] = Total("count", grain)
        names = [
            _declared(name.strip(), allowed_operands, context)
            for name in entry["formula"].split("/")
        ]
    else:
        allowed_operands = parsed_formulas
        names = [
            _validate_choice(name, allowed_operands, f"An operand of {context}")
            for name in entry.get("ratio", ())
        ]
    if len(names) != 2:
        raise ModelError(
            f"{context} needs exactly two operands: columns, as in formula = 'a / b', "
            "or earlier KPIs, as in ratio = ['a', 'b']"
        )
    return Ratio(allowed_operands[names[0]], allowed_operands[names[1]])


def _kpi(
    name: str,
    entry: Section,
    formula: Formula,
    threshold_entry: Section | None,
    rankings: Collection[str],
    currency: str,
) -> Kpi:
    context = f"KPI '{name}'"
    format_name = _validate_choice(
        entry.get("format", "plain"), DISPLAY_PATTERNS, f"The format of {context}"
    )
    kpi_rankings = tuple(
        _validate_choice(ranking, rankings, f"A ranking of {context}")
        for ranking in entry.get("rankings", ())
    )
    return Kpi(
        name=name,
        label=entry.get("label", name),
        formula=formula,
        pattern=get_display_pattern(format_name, currency),
        theme=_validate_choice(
            entry.get("theme", "supporting"), THEMES, f"The theme of {context}"
        ),
        meaning=entry.get("meaning"),
        interpretation=entry.get("interpretation"),
        threshold=(
            _parse_threshold(threshold_entry, context) if threshold_entry else None
        ),
        comparison_days=_parse_positive_int(entry, "comparison_days", None, context),
        rankings=kpi_rankings,
        headline=(
            _parse_headline(entry["headline"], kpi_rankings, context)
            if entry.get("headline")
            else None
        ),
    )


def _parse_threshold(entry: Section, context: str) -> Threshold:
    _require_keys(entry, ["good", "warning"], f"The threshold of {context} lacks")
    _validate_choice(
        entry.get("direction", LOWER_IS_BETTER),
        [LOWER_IS_BETTER],
        f"The direction of {context}",
    )
    return Threshold(float(entry["good"]), float(entry["warning"]))


def _parse_headline(
    entry: Section, kpi_rankings: Collection[str], context: str
) -> Headline:
    _require_keys(entry, ["ranking", "label"], f"The headline of {context} lacks")
    return Headline(
        _validate_choice(entry["ranking"], kpi_rankings, f"The headline of {context}"),
        entry["label"],
    )


def _parse_ranking(
    name: str,
    entry: Section,
    dimensions: Collection[str],
    columns: Collection[str],
    currency: str,
) -> Ranking:
    context = f"Ranking '{name}'"
    aggregation = _validate_choice(
        entry.get("aggregation", "SUM"), AGGREGATIONS, f"{context}: the aggregation"
    )
    allowed_measures = [*columns, "*"] if aggregation == "COUNT" else columns
    measure = _declared(entry.get("measure"), allowed_measures, context)
    dimension = _declared(entry.get("dimension"), dimensions, context)
    default_format = "percent" if aggregation == "AVG" else "signed_money"
    format_name = _validate_choice(
        entry.get("format", default_format), DISPLAY_PATTERNS, f"{context}: the format"
    )
    return Ranking(
        name=name,
        dimension=dimension,
        formula=aggregate(aggregation, measure),
        pattern=get_display_pattern(format_name, currency),
        descending=entry.get("descending", True),
        limit=_parse_positive_int(entry, "limit", 3, context),
        title=entry.get("title", dimension),
        measure_label=entry.get("measure_label", measure),
    )


def _parse_route(entry: Section, metrics: Collection[str]) -> Route:
    """Parse a route. If it omits ``metrics``, it defaults to all of the model's KPIs."""
    if not entry.get("any_of") and not entry.get("all_of"):
        raise ModelError("A route needs phrases in 'any_of' or 'all_of'")
    return Route(
        metrics=tuple(
            _validate_choice(name, metrics, "A route's KPI")
            for name in entry.get("metrics", metrics)
        ),
        any_of=tuple(phrase.lower() for phrase in entry.get("any_of", ())),
        all_of=tuple(phrase.lower() for phrase in entry.get("all_of", ())),
    )


def _parse_topics(
    entries: Collection[Section], rankings: Mapping[str, Ranking]
) -> tuple[Topic, ...]:
    """Parse the configured topics, then add one per remaining ranking with its title as keyword.

    Longer titles come first because one title can be a substring of another.
    """
    keywords = {
        _validate_choice(
            entry.get("ranking"), rankings, "A topic's ranking"
        ): entry.get("any_of", ())
        for entry in entries
    }
    for ranking in sorted(rankings.values(), key=lambda ranking: -len(ranking.title)):
        keywords.setdefault(ranking.name, [ranking.title])
    return tuple(
        Topic(rankings[name], tuple(map(str.lower, keywords[name])))
        for name in keywords
    )
