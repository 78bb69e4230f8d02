"""SQL fragments shared by the reference SQL of the jobs.

The fragments use standard SQL as DuckDB runs it over the raw tables, each
registered as a view under its table name.
"""

from edrates.schemas import AGE_BAND_LOWER, AGE_BANDS, SINGLE_YEAR_AGE_COLUMNS

AGE_LIST_SQL = ", ".join(f"'{b}'" for b in AGE_BANDS)

#: Age restricted to the six bands, else null.
AGE_SQL = f"CASE WHEN Age IN ({AGE_LIST_SQL}) THEN Age END"


def missing_sql(col: str) -> str:
    """SQL test for a missing text value: null, or trims to '' or ':'."""
    return (f"({col} IS NULL OR regexp_replace({col}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"
            f" IN ('', ':'))")


def recode_sql(col: str) -> str:
    return f"CASE WHEN {missing_sql(col)} THEN 'Not Known' ELSE {col} END"


def month_date_sql(col: str = "Month") -> str:
    return f"CAST(try_strptime(CAST({col} AS VARCHAR), '%Y%m') AS DATE)"


def day_date_sql(col: str) -> str:
    return f"CAST(try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') AS DATE)"


def _band_sum(label_index: int) -> str:
    lower = AGE_BAND_LOWER[label_index]
    upper = AGE_BAND_LOWER[label_index + 1] if label_index + 1 < len(AGE_BAND_LOWER) else 91
    cols = SINGLE_YEAR_AGE_COLUMNS[lower:upper]
    return " + ".join(f"coalesce({c}, 0)" for c in cols)


#: Zone population in bands: one row per kept input row and band.
POPULATION_BANDS_CTE = (
    "pop_banded AS (SELECT DataZone, Year, Sex, band.Age AS Age, band.population AS population FROM ("
    "SELECT DataZone, Year, regexp_replace(Sex, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g') AS Sex, "
    + ", ".join(f"({_band_sum(i)}) AS b{i}" for i in range(len(AGE_BANDS)))
    + " FROM zone_population WHERE DataZone <> 'S92000003') z, "
    "LATERAL (VALUES " + ", ".join(f"('{b}', z.b{i})" for i, b in enumerate(AGE_BANDS))
    + ") AS band(Age, population) WHERE Sex IN ('Male', 'Female'))")

#: Zone population summed per zone, year, sex and band.
ZONE_BANDS_CTE = (POPULATION_BANDS_CTE + ", zone_bands AS (SELECT DataZone, Year, Sex, Age, "
                  "CAST(sum(population) AS BIGINT) AS population FROM pop_banded "
                  "GROUP BY DataZone, Year, Sex, Age)")
