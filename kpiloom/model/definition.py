"""Immutable dataclasses that describe a KPI model. The operators turn them into Spark plans."""

from dataclasses import dataclass, replace

from kpiloom.model.formulas import Formula

# Allowed values in a model file.
KPI_TYPES = ("count", "sum", "average", "rate", "calculated")
TIME_GRAINS = ("day", "week", "month", "quarter", "year")
LOWER_IS_BETTER = "lower_is_better"
THEMES = ("financial", "operational", "supporting")


@dataclass(frozen=True)
class Threshold:
    """Inclusive upper limits of the Good and Warning statuses; lower values are better."""

    good: float
    warning: float


@dataclass(frozen=True)
class Ranking:
    """The top N members of a dimension, ordered by a formula."""

    name: str
    dimension: str
    formula: Formula
    pattern: str
    descending: bool = True
    limit: int = 3
    title: str = ""
    measure_label: str = ""


@dataclass(frozen=True)
class Headline:
    """A one-line summary of the top member of a ranking."""

    ranking: str
    label: str


@dataclass(frozen=True)
class Kpi:
    """A named metric, with the metadata needed to present it as a finding."""

    name: str
    label: str
    formula: Formula
    pattern: str
    theme: str = "supporting"
    meaning: str | None = None
    interpretation: str | None = None
    threshold: Threshold | None = None
    comparison_days: int | None = None
    rankings: tuple[str, ...] = ()
    headline: Headline | None = None


@dataclass(frozen=True)
class Route:
    """Routes a question to KPIs when it contains any of ``any_of`` and all of ``all_of``."""

    metrics: tuple[str, ...]
    any_of: tuple[str, ...] = ()
    all_of: tuple[str, ...] = ()


@dataclass(frozen=True)
class Topic:
    """Maps a question to a ranking when it contains one of the keywords in ``cues``."""

    ranking: Ranking
    cues: tuple[str, ...]


@dataclass(frozen=True)
class KpiModel:
    """One business domain: its flat view, KPIs, rankings and question routes."""

    domain: str
    name: str
    version: str
    view: str
    grain_column: str
    date_column: str
    date_format: str | None
    time_grain: str
    dimensions: tuple[str, ...]
    measures: tuple[str, ...]
    flags: tuple[str, ...]
    kpis: tuple[Kpi, ...]
    rankings: tuple[Ranking, ...]
    routes: tuple[Route, ...]
    topics: tuple[Topic, ...]
    split_column: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns declared by the model."""
        return (
            self.grain_column,
            self.date_column,
            *self.dimensions,
            *self.measures,
            *self.flags,
        )

    @property
    def formulas(self) -> dict[str, Formula]:
        """Formulas keyed by KPI name, in model order."""
        return {kpi.name: kpi.formula for kpi in self.kpis}

    @property
    def ranked_dimensions(self) -> tuple[str, ...]:
        return tuple(ranking.dimension for ranking in self.rankings)

    def metric_of(self, ranking: Ranking) -> str | None:
        """Return the name of the first KPI with the same formula as the ranking, if any."""
        return next(
            (kpi.name for kpi in self.kpis if kpi.formula == ranking.formula), None
        )

    def only(self, *names: str) -> "KpiModel":
        """Return a copy of the model with only the named KPIs, in the given order."""
        return replace(self, kpis=tuple(self.kpi(name) for name in names))

    def kpi(self, name: str) -> Kpi:
        for kpi in self.kpis:
            if kpi.name == name:
                return kpi
        raise ValueError(f"Unknown KPI: '{name}'")

    def ranking(self, name: str) -> Ranking:
        for ranking in self.rankings:
            if ranking.name == name:
                return ranking
        raise ValueError(f"Unknown ranking: '{name}'")
