"""Resolving geocoder responses to states and grid cells."""

from dataclasses import replace

import pytest

from postpulse import schemas
from postpulse.functions.places import STATE_CODES, US_STATES
from postpulse.operators.geocoding import (
    build_gazetteer,
    geocode,
    assign_grid_cells,
    resolve_state,
)
from tests.odd_tables import GEOCODER_RESPONSES
from tests.support import make_df, geocoder_body, collect_sorted

US = "United States"
PLACE_NAME_CASES = {
    f"Austin, Travis County, Texas, {US}": ("Travis County", "Texas", US, "TX"),
    f"Boise, Ada County, Idaho, 83702, {US}": ("Idaho", "83702", US, "ID"),
    f"Washington, District of Columbia, {US}": (
        "Washington",
        "District of Columbia",
        US,
        "WA",
    ),
    f"Delaware, Ohio, {US}": ("Delaware", "Ohio", US, "DE"),
    f"California, {US}": (None, "California", US, "CA"),
    f"Utah\xa0,\t{US}": (None, "Utah", US, "UT"),
    f"\x1cIowa\x1f,{US}\x1e": (None, "Iowa", US, "IA"),
    US: (None, None, US, None),
    f"San Juan, Puerto Rico, {US}": ("San Juan", "Puerto Rico", US, None),
    "Florida, Uruguay": (None, "Florida", "Uruguay", None),
    "Georgia": (None, None, "Georgia", None),
    "Ohio,,": ("Ohio", "", "", None),
}


@pytest.fixture(scope="module")
def gazetteer(spark):
    responses = [(name, 200, geocoder_body(name)) for name in PLACE_NAME_CASES]
    return build_gazetteer(make_df(spark, schemas.GEOCODER_RESPONSE_SCHEMA, responses))


def test_fifty_states_have_unique_codes():
    assert len(STATE_CODES) == len(set(STATE_CODES.values())) == 50


def test_place_names_are_split_and_resolved_to_states(gazetteer):
    columns = ["location_query", "state_1", "state_2", "country", "state_code"]
    assert {
        row[0]: row[1:] for row in collect_sorted(resolve_state(gazetteer), *columns)
    } == PLACE_NAME_CASES


def test_state_rule_supports_custom_precedence_and_codes(gazetteer):
    codes = {**STATE_CODES, "District of Columbia": "DC"}
    rule = replace(US_STATES, codes=codes, pieces=("state_2", "state_1"))
    resolved_codes = dict(
        collect_sorted(resolve_state(gazetteer, rule), "state_1", "state_code")
    )
    assert [resolved_codes[place] for place in ("Washington", "Delaware", "Idaho")] == [
        "DC",
        "OH",
        "ID",
    ]


def test_location_is_found_only_when_first_hit_is_valid(spark):
    parsed = build_gazetteer(
        make_df(spark, schemas.GEOCODER_RESPONSE_SCHEMA, GEOCODER_RESPONSES)
    )
    found = {
        query for (query,) in collect_sorted(parsed.filter("found"), "location_query")
    }
    assert found == {
        "Austin",
        "austin",
        "DC",
        "",
        "None",
        "USA",
        "abroad",
        "later hit is junk",
    }
    assert set(
        collect_sorted(parsed.filter("NOT found"), *schemas.PLACE_SCHEMA.names)
    ) == {(None,) * 5}


def test_geocode_matches_locations_exactly_and_never_matches_null(spark):
    places = build_gazetteer(
        make_df(spark, schemas.GEOCODER_RESPONSE_SCHEMA, GEOCODER_RESPONSES)
    )
    locations = ["Austin", "Austin ", "", None]
    posts = make_df(spark, "post int, user_location string", enumerate(locations))
    geocoded = geocode(posts, places)
    assert collect_sorted(geocoded, "post", "state_2") == [
        (0, "Texas"),
        (1, None),
        (2, "Utah"),
        (3, None),
    ]


def test_grid_cells_round_down_and_skip_invalid_coordinates(spark):
    latitudes = [
        "-84.2",
        "90",
        "0.24999999999999999999",
        "90.0000000000000000001",
        "1e1",
        "+1",
        "",
    ]
    posts = make_df(
        spark, "latitude string, longitude string", [(lat, "-180") for lat in latitudes]
    )
    cells = collect_sorted(assign_grid_cells(posts, 4), "cell_lat", "cell_lon")
    assert cells == [(-337, -720), (0, -720), (360, -720)]
