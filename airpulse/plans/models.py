"""The model chain, wired from the raw tables.

    readings ──────► clean_readings ─────────┐
    site_snapshots ► clean_site_snapshots ┐   ├─► site_hours ─┐
                                          ├─► site_dimension ─┤   ├─► metro_days
    site_msa_seed ─► site_mapping ────────┘   └─► metro_dimension ┘

Every attribute is a lazy DataFrame; Catalyst plans whatever a job asks for as one
query. Jobs that run several actions over the same model should write it first (see
``airpulse.plans.core``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from airpulse.operators import cleaning, dimensions, rollups
from airpulse.sources import tables


class Models:
    def __init__(self, spark: SparkSession, base_dir: str | None = None, *,
                 readings: DataFrame | None = None, site_snapshots: DataFrame | None = None,
                 site_msa_seed: DataFrame | None = None,
                 threshold: float = rollups.DEFAULT_THRESHOLD,
                 prebuilt: dict[str, DataFrame] | None = None):
        """``prebuilt`` maps model names (e.g. ``"site_dimension"``) to tables already
        written, which are used instead of being recomputed from the raw tables."""
        self.spark = spark
        self._prebuilt = dict(prebuilt or {})
        self.base_dir = base_dir
        self._readings = readings
        self._site_snapshots = site_snapshots
        self._seed = site_msa_seed
        self.threshold = threshold

    # raw tables
    @cached_property
    def readings(self) -> DataFrame:
        return self._readings if self._readings is not None else tables.readings(self.spark, self.base_dir)

    @cached_property
    def site_snapshots(self) -> DataFrame:
        if self._site_snapshots is not None:
            return self._site_snapshots
        return tables.site_snapshots(self.spark, self.base_dir)

    @cached_property
    def site_msa_seed(self) -> DataFrame:
        return self._seed if self._seed is not None else tables.site_msa_seed(self.spark, self.base_dir)

    # models
    @cached_property
    def clean_readings(self) -> DataFrame:
        if "clean_readings" in self._prebuilt:
            return self._prebuilt["clean_readings"]
        return cleaning.clean_readings(self.readings)

    @cached_property
    def clean_site_snapshots(self) -> DataFrame:
        if "clean_site_snapshots" in self._prebuilt:
            return self._prebuilt["clean_site_snapshots"]
        return cleaning.clean_site_snapshots(self.site_snapshots)

    @cached_property
    def site_mapping(self) -> DataFrame:
        if "site_mapping" in self._prebuilt:
            return self._prebuilt["site_mapping"]
        return cleaning.site_mapping(self.site_msa_seed)

    @cached_property
    def site_dimension(self) -> DataFrame:
        if "site_dimension" in self._prebuilt:
            return self._prebuilt["site_dimension"]
        return dimensions.site_dimension(self.clean_site_snapshots, self.site_mapping)

    @cached_property
    def metro_dimension(self) -> DataFrame:
        if "metro_dimension" in self._prebuilt:
            return self._prebuilt["metro_dimension"]
        return dimensions.metro_dimension(self.site_dimension)

    @cached_property
    def site_hours(self) -> DataFrame:
        if "site_hours" in self._prebuilt:
            return self._prebuilt["site_hours"]
        return rollups.site_hours(self.clean_readings, self.site_dimension)

    @cached_property
    def metro_hours(self) -> DataFrame:
        return rollups.metro_hours(self.site_hours)

    @cached_property
    def metro_bad_air_hours(self) -> DataFrame:
        # When facts and metro dimension share this chain's site dimension, every non-NULL
        # code has a metro record; tables written by separate runs are checked explicitly.
        shared = not ({"site_dimension", "metro_dimension", "site_hours"} & set(self._prebuilt))
        metro = None if shared else self.metro_dimension
        return rollups.metro_bad_air_hours(self.site_hours, metro, self.threshold)

    @cached_property
    def metro_days(self) -> DataFrame:
        if "metro_days" in self._prebuilt:
            return self._prebuilt["metro_days"]
        return rollups.metro_days(self.site_hours, self.metro_dimension, self.threshold)
