"""Column expressions for place names, US states and coordinates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.expressions import collection_literal

# Postal codes for the 50 US states. Excludes DC and the territories.
STATE_CODES = {
    "Alabama": "AL",
    "Alaska": "AK",
    "Arizona": "AZ",
    "Arkansas": "AR",
    "California": "CA",
    "Colorado": "CO",
    "Connecticut": "CT",
    "Delaware": "DE",
    "Florida": "FL",
    "Georgia": "GA",
    "Hawaii": "HI",
    "Idaho": "ID",
    "Illinois": "IL",
    "Indiana": "IN",
    "Iowa": "IA",
    "Kansas": "KS",
    "Kentucky": "KY",
    "Louisiana": "LA",
    "Maine": "ME",
    "Maryland": "MD",
    "Massachusetts": "MA",
    "Michigan": "MI",
    "Minnesota": "MN",
    "Mississippi": "MS",
    "Missouri": "MO",
    "Montana": "MT",
    "Nebraska": "NE",
    "Nevada": "NV",
    "New Hampshire": "NH",
    "New Jersey": "NJ",
    "New Mexico": "NM",
    "New York": "NY",
    "North Carolina": "NC",
    "North Dakota": "ND",
    "Ohio": "OH",
    "Oklahoma": "OK",
    "Oregon": "OR",
    "Pennsylvania": "PA",
    "Rhode Island": "RI",
    "South Carolina": "SC",
    "South Dakota": "SD",
    "Tennessee": "TN",
    "Texas": "TX",
    "Utah": "UT",
    "Vermont": "VT",
    "Virginia": "VA",
    "Washington": "WA",
    "West Virginia": "WV",
    "Wisconsin": "WI",
    "Wyoming": "WY",
}

# Each state's electoral votes under the 2020 census, by postal code.
ELECTORAL_VOTES = {
    "AK": 3,
    "AL": 9,
    "AR": 6,
    "AZ": 11,
    "CA": 54,
    "CO": 10,
    "CT": 7,
    "DE": 3,
    "FL": 30,
    "GA": 16,
    "HI": 4,
    "IA": 6,
    "ID": 4,
    "IL": 19,
    "IN": 11,
    "KS": 6,
    "KY": 8,
    "LA": 8,
    "MA": 11,
    "MD": 10,
    "ME": 4,
    "MI": 15,
    "MN": 10,
    "MO": 10,
    "MS": 6,
    "MT": 4,
    "NC": 16,
    "ND": 3,
    "NE": 5,
    "NH": 4,
    "NJ": 14,
    "NM": 5,
    "NV": 6,
    "NY": 28,
    "OH": 17,
    "OK": 7,
    "OR": 8,
    "PA": 19,
    "RI": 4,
    "SC": 9,
    "SD": 3,
    "TN": 11,
    "TX": 40,
    "UT": 6,
    "VA": 13,
    "VT": 3,
    "WA": 12,
    "WI": 10,
    "WV": 4,
    "WY": 3,
}

DECIMAL_PATTERN = r"\A-?\d+(?:\.\d+)?\z"
MAX_LATITUDE = 90
MAX_LONGITUDE = 180


@dataclass(frozen=True)
class StateRule:
    """Rule for assigning a geocoded post to a state.

    The place columns in ``pieces`` are checked in order. By default, the third-to-last component
    of the place name takes precedence because a postal code may follow the state. As a result,
    a town that shares a state's name is attributed to that state.
    """

    country: str
    codes: Mapping[str, str]
    pieces: Sequence[str] = ("state_1", "state_2")

    def code(self, name: Column) -> Column:
        """Return the postal code for an exact state name, or null if there is no match."""
        return F.try_element_at(
            collection_literal(dict(self.codes), "map<string, string>"), name
        )

    def is_state(self, name: Column) -> Column:
        """Return whether ``name`` exactly matches a state name; false for null."""
        return self.code(name).isNotNull()

    def in_country(self) -> Column:
        """Return whether the row's ``country`` matches this rule; null if it is not geocoded."""
        return F.col("country") == self.country

    def state(self) -> Column:
        """Resolve the state from the place columns; null for other countries or if none matches."""
        candidates = [
            F.when(self.is_state(F.col(col_name)), F.col(col_name))
            for col_name in self.pieces
        ]
        return F.when(self.in_country(), F.coalesce(*candidates))


US_STATES = StateRule("United States", STATE_CODES)


def electoral_votes(state: Column) -> Column:
    """Return the electoral votes for an exact state name, or null if there is no match."""
    return F.try_element_at(
        collection_literal(ELECTORAL_VOTES, "map<string, int>"), US_STATES.code(state)
    )


def extract_place_part(display_name: Column, index_from_end: int) -> Column:
    """Extract and trim a comma-separated place name part. Index 1 from the end is the country."""
    part = F.try_element_at(F.split(display_name, ","), F.lit(-index_from_end))
    return F.regexp_replace(part, r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", "")


def parse_coordinate(coordinate: Column, max_degrees: int) -> Column:
    """Parse plain decimal notation exactly; null if malformed or outside +/- ``max_degrees``."""
    value = F.when(coordinate.rlike(DECIMAL_PATTERN), coordinate).try_cast(
        "decimal(33, 30)"
    )
    return F.when(F.abs(value) <= max_degrees, value)


def grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return ``cell_lat`` and ``cell_lon`` grid indices, each null if its coordinate is invalid."""
    return {
        cell_col: F.floor(
            parse_coordinate(F.col(coord_col), max_degrees) * cells_per_degree
        ).cast("int")
        for cell_col, coord_col, max_degrees in (
            ("cell_lat", "latitude", MAX_LATITUDE),
            ("cell_lon", "longitude", MAX_LONGITUDE),
        )
    }
