"""Build any warehouse layer on demand, directly from the raw tables."""

from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from staylake.models import dimensions, geography, listings
from staylake.models.dimensions import Dimension
from staylake.models.fact import prune_to_fact_attributes, wide_fact
from staylake.models.marts import Mart
from staylake.session import run_concurrently
from staylake.sources import scratch
from staylake.sources.raw import read_area_lists, read_extracts
from staylake.sources.store import COMPRESSION

# These scratch tables hold every observation, so use the same compression as warehouse tables.
materialize = partial(scratch.materialize, compression=COMPRESSION)


class Star:
    """A star schema equivalent to the result of loading the monthly files sequentially.

    Layers that are read more than once are materialized to scratch tables. Host names can be long
    and no fact or report uses them, so those tables exclude them unless `host_names` is set.
    """

    def __init__(
        self,
        extracts: DataFrame,
        lga_codes: DataFrame,
        suburbs: DataFrame,
        host_names: bool = False,
    ):
        self.spark = extracts.sparkSession
        self.extracts = extracts
        self.bridge = geography.build_suburb_bridge(lga_codes, suburbs)
        self._left_out = [] if host_names else ["host_name"]
        self._histories: dict[Dimension, DataFrame] = {}

    @classmethod
    def from_raw(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Create a star schema from the raw Parquet tables in `data_dir`."""
        return cls(read_extracts(spark, data_dir), *read_area_lists(spark, data_dir))

    @cached_property
    def revisions(self) -> DataFrame:
        """The materialized revisions of all observations."""
        revisions = listings.build_merged_revisions(self.extracts)
        return materialize(revisions.drop(*self._left_out), "revisions")

    @cached_property
    def gazetteer(self) -> DataFrame:
        """The materialized lookup table of all known place names."""
        return materialize(geography.gazetteer(self.bridge), "gazetteer")

    def areas(self) -> DataFrame:
        """Build the area dimension."""
        return geography.build_area_dimension(self.bridge)

    def places(self) -> DataFrame:
        """Resolve the place names in the observations against the gazetteer."""
        return geography.resolve_places(
            listings.clean_listings(self.extracts), self.gazetteer
        )

    def histories(
        self, *dims: Dimension, for_facts: bool = False
    ) -> dict[Dimension, DataFrame]:
        """Return the materialized SCD2 histories of `dims`, building uncached ones concurrently.

        With `for_facts`, they keep every version but only the attributes used by the fact table.
        """
        effective_dims = {
            d: prune_to_fact_attributes(d) if for_facts else d for d in dims
        }
        missing = [
            dimension
            for dimension in effective_dims.values()
            if dimension not in self._histories
        ]
        jobs = [
            partial(_materialize_history, dimension, self.revisions)
            for dimension in missing
        ]
        self._histories.update(zip(missing, run_concurrently(self.spark, *jobs)))
        return {
            dimension: self._histories[effective_dims[dimension]] for dimension in dims
        }

    def fact(self, *dims: Dimension, months: int | None = None) -> DataFrame:
        """Build the wide fact table with the host and listing areas and the dimensions in `dims`.

        If `months` is set, include only that many of the most recent months.
        """
        (cleaned, lookback_start), gazetteer = run_concurrently(
            self.spark,
            partial(self._observations, bool(dims), months),
            lambda: self.gazetteer,
        )
        return wide_fact(
            cleaned, gazetteer, self.histories(*dims, for_facts=True), lookback_start
        )

    def mart(self, mart: Mart, ordered: bool = False) -> DataFrame:
        """Build a mart from a fact table joined to only the dimensions it needs."""
        return mart.of(self.fact(*mart.dimensions), ordered)

    def _observations(
        self, stored: bool, months: int | None
    ) -> tuple[DataFrame, str | None]:
        """Return the cleaned observations and the start of the `months` lookback window.

        Materializing the revisions (`stored`) is only worthwhile if histories also read them.
        """
        if stored:
            cleaned = listings.standing(self.revisions)
            lookback_source = self.revisions
        else:
            cleaned = listings.clean_listings(self.extracts)
            lookback_source = listings.parse_raw_rows(self.extracts)
        return cleaned, (
            listings.get_lookback_start(lookback_source, months) if months else None
        )


def _materialize_history(dimension: Dimension, revisions: DataFrame) -> DataFrame:
    available_attributes = tuple(
        name for name in dimension.attributes if name in revisions.columns
    )
    dimension = replace(dimension, attributes=available_attributes)
    # Recompute the hashed surrogate key on read: it would dominate storage and is often unused.
    versions = dimensions.build_scd2_history(dimension, revisions, stored=True).drop(
        dimension.surrogate
    )
    return dimensions.add_surrogate_key(
        dimension, materialize(versions, dimension.table)
    )
