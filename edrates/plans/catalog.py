"""Lazy access to the raw and prepared extracts under one folder.

Nothing is read until an action runs; each property only builds a plan, so
Catalyst prunes the columns and pushes the filters that each query needs into
the Parquet scan.  Identical sub-plans inside one query share their exchanges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edrates.functions import keep_levels, recode_unknown
from edrates.plans import clean
from edrates.schemas import AGE_BANDS
from edrates.sources import read_extract


class Extracts:
    """The extracts and reference tables of one release folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Extracts") -> "Extracts":
        """Accept a folder of tables or an already prepared ``Extracts``."""
        return source if isinstance(source, Extracts) else cls(spark, source)

    def raw(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.root, name)

    # distinct raw rows with cleaned categories, not yet aggregated
    def demographic_rows(self) -> DataFrame:
        return clean.without_repeats(self.raw("ae_demographics")).withColumn(
            "Age", keep_levels("Age", AGE_BANDS))

    def referral_rows(self) -> DataFrame:
        return clean.without_repeats(self.raw("ae_referrals")).withColumns(
            {"Age": keep_levels("Age", AGE_BANDS), "Referral": recode_unknown("Referral")})

    def discharge_rows(self) -> DataFrame:
        return clean.without_repeats(self.raw("ae_discharges")).withColumns(
            {"Age": keep_levels("Age", AGE_BANDS), "Discharge": recode_unknown("Discharge")})

    def timing_rows(self) -> DataFrame:
        return clean.without_repeats(self.raw("ae_timing"))

    def weekly_all_rows(self) -> DataFrame:
        """Weekly rows of category 'All', de-duplicated, with their week date."""
        w = clean.without_repeats(self.raw("ae_weekly").where(F.col("AttendanceCategory") == "All"))
        return w.withColumn("week_date", F.try_to_date(
            F.col("WeekEndingDate").cast("string"), "yyyyMMdd"))

    # cleaned tables
    def demographics(self) -> DataFrame:
        return clean.clean_demographics(self.raw("ae_demographics"))

    def frequency(self) -> DataFrame:
        return clean.clean_frequency_snapshot(self.raw("ae_frequency"))

    def timing(self) -> DataFrame:
        return clean.clean_timing(self.raw("ae_timing"))

    def sites(self) -> DataFrame:
        return clean.clean_sites(self.raw("ae_sites"))

    def board_names(self) -> DataFrame:
        """Board code, name and density from the board rows of the area table."""
        from edrates.plans.population import board_density
        return board_density(self.raw("area_density"))


class PreparedExtracts(Extracts):
    """Extracts whose de-duplicated, cleaned rows were written once to ``folder``.

    Every query of a report then reads the prepared rows instead of scanning
    and de-duplicating the raw extract again: one shuffle per extract for the
    whole report rather than one per query.
    """

    PREPARED = ("demographic_rows", "referral_rows", "discharge_rows", "timing_rows",
                "weekly_all_rows", "frequency")

    def __init__(self, spark: SparkSession, root: str, folder: str):
        super().__init__(spark, root)
        self.folder = folder
        base = Extracts(spark, root)
        for name in self.PREPARED:
            getattr(base, name)().write.mode("errorifexists").parquet(f"{folder}/{name}")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def demographic_rows(self) -> DataFrame:
        return self._read("demographic_rows")

    def referral_rows(self) -> DataFrame:
        return self._read("referral_rows")

    def discharge_rows(self) -> DataFrame:
        return self._read("discharge_rows")

    def timing_rows(self) -> DataFrame:
        return self._read("timing_rows")

    def weekly_all_rows(self) -> DataFrame:
        return self._read("weekly_all_rows")

    def frequency(self) -> DataFrame:
        return self._read("frequency")
