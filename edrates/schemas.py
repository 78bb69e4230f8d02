"""Declared schemas of the raw extracts and reference tables, and shared levels.

Extracts are always read with these schemas rather than inferred ones, so a
file that drifts in type fails or nulls at the scan instead of silently
changing query results.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()

#: Single-year population columns: Age0 .. Age89 and Age90plus.
SINGLE_YEAR_AGE_COLUMNS = [f"Age{a}" for a in range(90)] + ["Age90plus"]

#: Zone indicator value columns in file order.
INDICATOR_COUNT_COLUMNS = ["Income_count", "Employment_count", "crime_count",
                           "overcrowded_count", "nocentralheat_count"]
INDICATOR_MEAN_COLUMNS = [
    "Income_rate", "Employment_rate", "CIF", "ALCOHOL", "DRUG", "SMR", "DEPRESS",
    "LBWT", "EMERG", "Attendance", "Attainment", "no_qualifications",
    "not_participating", "University", "crime_rate", "drive_petrol", "drive_GP",
    "drive_post", "drive_primary", "drive_retail", "drive_secondary", "PT_GP",
    "PT_post", "PT_retail", "Broadband"]

SCHEMAS: dict[str, StructType] = {
    "ae_sites": _schema(
        ("TreatmentLocationCode", S), ("HB", S), ("TreatmentLocationName", S),
        ("TreatmentLocationPostcode", S), ("CurrentDepartmentType", S),
        ("FileType", S), ("Comments", S), ("Status", S)),
    "ae_demographics": _schema(
        ("Month", I), ("Country", S), ("HBT", S), ("DepartmentType", S), ("Age", S),
        ("AgeQF", S), ("Sex", S), ("SexQF", S), ("Deprivation", I),
        ("DeprivationQF", S), ("NumberOfAttendances", L)),
    "ae_weekly": _schema(
        ("WeekEndingDate", I), ("HBT", S), ("TreatmentLocation", S),
        ("AttendanceCategory", S), ("NumberOfAttendancesEpisode", L)),
    "ae_referrals": _schema(
        ("Month", I), ("HBT", S), ("TreatmentLocation", S), ("DepartmentType", S),
        ("Age", S), ("AgeQF", S), ("Referral", S), ("ReferralQF", S),
        ("NumberOfAttendances", L)),
    "ae_discharges": _schema(
        ("Month", I), ("HBT", S), ("TreatmentLocation", S), ("DepartmentType", S),
        ("Age", S), ("AgeQF", S), ("Discharge", S), ("DischargeQF", S),
        ("NumberOfAttendances", L)),
    "ae_frequency": _schema(
        ("YearEnd", S), ("HBT", S), ("DepartmentType", S), ("Age", S), ("AgeQF", S),
        ("Sex", S), ("SexQF", S), ("Deprivation", I), ("DeprivationQF", S),
        ("OneAttendance", L), ("TwoAttendances", L), ("ThreeAttendances", L),
        ("FourAttendances", L), ("FivePlusAttendances", L)),
    "ae_timing": _schema(
        ("Month", I), ("HBT", S), ("TreatmentLocation", S), ("DepartmentType", S),
        ("Day", S), ("Week", S), ("Hour", S), ("InOut", S),
        ("NumberOfAttendances", L)),
    "zone_population": _schema(
        ("Year", I), ("DataZone", S), ("Sex", S),
        *[(c, L) for c in SINGLE_YEAR_AGE_COLUMNS]),
    "zone_lookup": _schema(
        ("DataZone", S), ("HB", S), ("CA", S), ("SIMD2020V2CountryQuintile", I)),
    "zone_indicators": _schema(
        ("Data_Zone", S), ("Total_population", D), ("Working_age_population", D),
        *[(c, D) for c in INDICATOR_COUNT_COLUMNS],
        *[(c, D) for c in INDICATOR_MEAN_COLUMNS]),
    "area_density": _schema(
        ("AreaCode", S), ("AreaName", S), ("AreaType", S),
        ("EstimatedPopulation", D), ("AreaSqKm", D), ("PopulationDensity", D)),
}

# Published category levels the extracts use, in their reporting order.
#: Age bands of the attendance extracts, youngest first.
AGE_BANDS = ["Under 18", "18-24", "25-39", "40-64", "65-74", "75 plus"]
#: Band lower bounds in years, aligned with AGE_BANDS.
AGE_BAND_LOWER = [0, 18, 25, 40, 65, 75]
SEXES = ["Male", "Female"]
QUINTILES = [1, 2, 3, 4, 5]
DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
#: Referral sources and the column suffix each gets in the referral-mix tables.
REFERRAL_SOURCES = [
    ("Self Referral", "self_referral"), ("Ambulance", "ambulance"), ("GP", "gp"),
    ("NHS 24", "nhs_24"), ("Health Care Professional", "health_care_professional"),
    ("Police/Prison", "police_prison"), ("Other", "other"), ("Not Known", "not_known")]
#: Discharge destinations that count as an admission.
ADMITTED_NARROW = ["Admission to same Hospital"]
ADMITTED_BROAD = ["Admission to same Hospital", "Transferred to Other Hospital/Service"]
UNKNOWN_LABEL = "Not Known"
NATIONAL_ZONE = "S92000003"
BOARD_AREA_TYPE = "Health board"
#: Frequency buckets of the repeat-attendance snapshot: source column, level.
FREQUENCY_BUCKETS = [("OneAttendance", "1"), ("TwoAttendances", "2"),
                     ("ThreeAttendances", "3"), ("FourAttendances", "4"),
                     ("FivePlusAttendances", "5+")]
