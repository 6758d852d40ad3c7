"""Column names and constants for the obesity study."""

# A state is labelled obese when its adult obesity rate is at least this percentage.
OBESITY_THRESHOLD = 30

# Education profile sentinels: the value of a suppressed cell and the geo_id of the label row.
SUPPRESSION_MARKER = "(X)"
LABEL_ROW_ID = "Geography"

# Tract counts that are summed per state: population and occupied housing units.
COUNT_COLUMNS = ("pop2010", "ohu2010")

# Tract counts with missing values: low-access population, households without a vehicle or on SNAP.
INCOMPLETE_COUNT_COLUMNS = ("lapop1_10", "lapop20", "tracthunv", "tractsnap")

# 0/1 tract flags that are averaged per state. "li" is low income, "la" low access to food stores
# at the given distance in miles, and "hunv" housing units without a vehicle.
FLAG_COLUMNS = (
    "urban",
    "groupquartersflag",
    "lilatracts_1and10",
    "lilatracts_halfand10",
    "lilatracts_1and20",
    "lilatracts_vehicle",
    "hunvflag",
    "lowincometracts",
    "la1and10",
    "lahalfand10",
    "la1and20",
    "latracts_half",
    "latracts1",
    "latracts10",
    "latracts20",
    "latractsvehicle_20",
)

MEASURE_COLUMNS = (*COUNT_COLUMNS, *FLAG_COLUMNS)

# The tract columns that a revision overwrites.
TRACT_VALUE_COLUMNS = ("state", "county", *MEASURE_COLUMNS)

# The profile has an estimate (e) and a margin of error (m) for each line of its three sections.
PROFILE_KEYS = ("geo_id", "name")
PROFILE_SECTION_LINES = {"c01": 8, "c02": 8, "c03": 2}
PROFILE_HEADER = (
    *PROFILE_KEYS,
    *(
        f"{section}_{line:03d}{suffix}"
        for section, num_lines in PROFILE_SECTION_LINES.items()
        for line in range(1, num_lines + 1)
        for suffix in "em"
    ),
    "annotation",
)

# Explicit column types for text and streaming sources.
TRACT_TYPES = {
    "censustract": "bigint",
    "state": "string",
    "county": "string",
    **dict.fromkeys(COUNT_COLUMNS, "bigint"),
    **dict.fromkeys(FLAG_COLUMNS, "int"),
}
WORKBOOK_TYPES = {
    **TRACT_TYPES,
    "povertyrate": "double",
    "medianfamilyincome": "bigint",
    "reviewed": "boolean",
}
REVISION_TYPES = {
    "revision_id": "bigint",
    "revised_at": "timestamp_ntz",
    "withdrawn": "boolean",
    **TRACT_TYPES,
}
RATE_TYPES = {
    "name": "string",
    "obesity": "double",
    "land_area": "double",
    "respondents": "bigint",
    "margin_of_error": "double",
    "provisional": "boolean",
    "footnote": "string",
}
SCORE_TYPES = {
    "score_id": "bigint",
    "model": "string",
    "scored_at": "timestamp_ntz",
    "label": "int",
    "prediction": "int",
}
