"""Crash-specific vocabularies: code lists, drop lists, tokens and lookup tables.

Everything that is particular to the crash releases lives here so the
operators stay generic and take these lists as arguments.
"""

from __future__ import annotations

# Table names of the warehouse and its staging area.
ACCIDENT = "accident"
VEHICLE = "vehicle"
ACCIDENT_BATCH = "accident_batch"
VEHICLE_BATCH = "vehicle_batch"
CRASH_ARCHIVES = "crash_archives"
RESTATED_ARCHIVES = "restated_archives"

# Crash natural key and vehicle natural key.
CRASH_KEY = ("st_case", "year")
VEHICLE_KEY = ("accident_id", "veh_no")

# Columns of the two warehouse tables and their types.
ACCIDENT_TYPES = {"id": "bigint", "st_case": "int", "state": "string", "county": "string", "city": "string",
    "year": "int", "month": "int", "day": "int", "day_week": "string", "hour": "int", "minute": "int",
    "latitude": "double", "longitud": "double", "rur_urb": "string", "func_sys": "string",
    "rd_owner": "string", "milept": "string", "nhs": "string", "sp_jur": "string", "harm_ev": "string",
    "man_coll": "string", "reljct1": "string", "typ_int": "string", "rel_road": "string", "lgt_cond": "string",
    "weather": "string", "sch_bus": "string", "drunk_dr": "int", "fatals": "int"}
VEHICLE_TYPES = {"id": "bigint", "accident_id": "bigint", "st_case": "int", "numoccs": "string", "year": "int",
    "month": "int", "day": "int", "hour": "int", "minute": "int", "state": "string", "harm_ev": "string",
    "man_coll": "string", "unittype": "string", "hit_run": "string", "owner": "string", "make": "string",
    "model": "string", "mod_year": "int", "body_typ": "string", "vin": "string", "j_knife": "int",
    "tow_veh": "int", "haz_inv": "string", "bus_use": "string", "spec_use": "string", "trav_sp": "int",
    "rollover": "string", "rolinloc": "string", "impact1": "string", "deformed": "string", "m_harm": "string",
    "fire_exp": "string", "deaths": "int", "dr_drink": "string", "veh_no": "int"}

# Columns whose numeric code is kept when a label column ``<x>name`` exists;
# every other coded column is replaced by its label.
ACCIDENT_KEEP_CODES = ("month", "day", "hour", "minute", "not_hour", "not_minute",
                       "arr_hour", "arr_minute", "hosp_hour", "hosp_minute")
VEHICLE_KEEP_CODES = ("month", "day", "hour", "minute", "trav_sp", "mod_year",
                      "dr_weight", "tow_veh", "j_knife", "veh_no")

# Columns removed by cleaning when present.
ACCIDENT_DROP = ("tway_id", "tway_id2", "weather1", "weather2", "cf1", "cf2", "cf3")
VEHICLE_DROP = ("gvwr", "vehicle_config", "mak_mod",
                "vin_1", "vin_2", "vin_3", "vin_4", "vin_5", "vin_6",
                "vin_7", "vin_8", "vin_9", "vin_10", "vin_11", "vin_12",
                "trlr1vin", "trlr2vin", "trlr3vin",
                "mcarr_i1", "mcarr_i2", "mcarr_i3", "mcarr_id")

# A column survives cleaning when at least this share of rows is non-null.
SPARSE_THRESHOLD = 0.5
# Travel speeds at or above this value are "unknown" codes and become 0.
SPEED_SENTINEL = 997

# Text read as missing in release CSV files (the common spreadsheet tokens).
MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                  "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
                  "n/a", "nan", "null")

# Placeholder labels that mean "no usable value".
WEATHER_PLACEHOLDERS = ("Unknown", "Not Reported", "NOT APPLICABLE")
CITY_PLACEHOLDERS = ("NOT APPLICABLE", "Unknown", "Not Reported")
MANNER_PLACEHOLDERS = ("Not Reported", "Unknown", "Reported as Unknown")
MANNER_EXCLUDED_PHRASE = "The First Harmful Event"
BODY_EXCLUDED_PHRASE = "unknown"

# The rollover kind that counts as "rolled over".
TRIPPED_ROLLOVER = "Rollover, Tripped by Object/Vehicle"

# Time-of-day buckets over the crash hour: (first hour, last hour, label, order).
# The first matching range wins; any other hour, 99 and null included, is
# Late Night.
HOUR_BUCKETS = ((6, 9, "Morning Rush", 1),
                (10, 16, "Afternoon", 2),
                (17, 19, "Evening Rush", 3),
                (20, 23, "Night", 4))
OTHER_HOURS = ("Late Night", 5)

# US postal codes of the fifty states; other state text passes unchanged.
STATE_CODES = {
    "Alabama": "AL", "Alaska": "AK", "Arizona": "AZ", "Arkansas": "AR",
    "California": "CA", "Colorado": "CO", "Connecticut": "CT", "Delaware": "DE",
    "Florida": "FL", "Georgia": "GA", "Hawaii": "HI", "Idaho": "ID",
    "Illinois": "IL", "Indiana": "IN", "Iowa": "IA", "Kansas": "KS",
    "Kentucky": "KY", "Louisiana": "LA", "Maine": "ME", "Maryland": "MD",
    "Massachusetts": "MA", "Michigan": "MI", "Minnesota": "MN", "Mississippi": "MS",
    "Missouri": "MO", "Montana": "MT", "Nebraska": "NE", "Nevada": "NV",
    "New Hampshire": "NH", "New Jersey": "NJ", "New Mexico": "NM", "New York": "NY",
    "North Carolina": "NC", "North Dakota": "ND", "Ohio": "OH", "Oklahoma": "OK",
    "Oregon": "OR", "Pennsylvania": "PA", "Rhode Island": "RI", "South Carolina": "SC",
    "South Dakota": "SD", "Tennessee": "TN", "Texas": "TX", "Utah": "UT",
    "Vermont": "VT", "Virginia": "VA", "Washington": "WA", "West Virginia": "WV",
    "Wisconsin": "WI", "Wyoming": "WY",
}

# Warehouse text widths by column; other text columns get DEFAULT_TEXT_WIDTH.
TEXT_WIDTHS = {"vin": 64, "st_case": 64,
               "state": 128, "county": 128, "city": 128, "make": 128, "model": 128}
DEFAULT_TEXT_WIDTH = 255

# Base names of the two crash members of a release archive, by dataset.
CRASH_MEMBERS = {"accident": "accident.csv", "vehicle": "vehicle.csv"}

# Release CSV files are Latin-1.
RELEASE_ENCODING = "ISO-8859-1"

# Insert batch size for external relational databases.
JDBC_BATCH_SIZE = 5000
