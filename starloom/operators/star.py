"""Query a star schema by attribute name, joining only the required dimensions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from starloom.operators.joins import lookup
from starloom.operators.profiling import value_counts


@dataclass(frozen=True)
class Star:
    """A fact table and its dimensions, keyed by foreign key. Each join key has the same name in both tables."""

    fact: DataFrame
    dimensions: Mapping[str, DataFrame]

    def sources_of(self, columns: Sequence[str]) -> dict[str, list[str]]:
        """Map each foreign key to the requested columns that are in its dimension but not in the fact table."""
        missing_cols = [name for name in columns if name not in self.fact.columns]
        dim_cols = {
            key: [name for name in missing_cols if name in df.columns]
            for key, df in self.dimensions.items()
        }
        return {key: names for key, names in dim_cols.items() if names}

    def describe(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Left-join dimension attributes onto ``df`` by foreign key. Orphaned rows get null attributes."""
        for key, names in self.sources_of(columns).items():
            df = lookup(df, self.dimensions[key].select(key, *names), [key])
        return df


def drill_through(
    star: Star, columns: Sequence[str], where: Column | None = None
) -> DataFrame:
    """Return the requested fact and dimension columns for the fact rows matching ``where``."""
    fact = star.fact if where is None else star.fact.filter(where)
    return star.describe(fact, columns).select(*columns)


def star_breakdown(
    star: Star, by: Sequence[str], where: Column | None = None, name: str = "job_count"
) -> DataFrame:
    """Count the fact rows matching ``where`` per attribute value, sorted by descending count.

    Rows are pre-aggregated by foreign key before any dimension is joined.
    """
    fact = star.fact if where is None else star.fact.filter(where)
    grain = dict.fromkeys(
        [*star.sources_of(by), *[column for column in by if column in fact.columns]]
    )
    enriched_counts = star.describe(value_counts(fact, list(grain), name), by)
    return value_counts(enriched_counts, by, name, weight=name).orderBy(desc(name))
