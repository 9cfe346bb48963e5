"""Explicit schemas. Avoiding inference keeps postal codes as strings and gives empty inputs columns."""

ELEMENT_SCHEMA = (
    "type string, id bigint, lat double, lon double, center struct<lat: double, lon: double>, "
    "nodes array<bigint>, tags map<string, string>"
)
SITE_ATTRIBUTES_SCHEMA = "locality string, postal_code string, state string, operator_id string, operator_name string"
AREA_SHAPE_SCHEMA = (
    "min_lat double, min_lon double, max_lat double, max_lon double, "
    "lat double, lon double, radius_m int"
)

INPUT_SCHEMAS = {
    "charging_sites": (
        f"id string, {SITE_ATTRIBUTES_SCHEMA}, geo_coordinates string, street string, "
        "charge_points string, max_power_kw string, opened_on string, notes string"
    ),
    "map_elements": f"{ELEMENT_SCHEMA}, version int, uid bigint, edited_at timestamp",
    "fetch_areas": f"area_id string, {AREA_SHAPE_SCHEMA}",
    "fetched_pois": f"area_id string, file_pos bigint, {ELEMENT_SCHEMA}, fetched_at timestamp",
    "area_responses": (
        "response_id bigint, area_id string, requested_at timestamp, duration_ms int, "
        "status int, body string"
    ),
    "site_changes": (
        "change_id bigint, id string, op string, changed_at timestamp, received_at timestamp, "
        f"{SITE_ATTRIBUTES_SCHEMA}, geo_coordinates string"
    ),
    "element_changes": (
        f"change_id bigint, {ELEMENT_SCHEMA}, version int, op string, uid bigint, "
        "edited_at timestamp, received_at timestamp"
    ),
    "category_rules": (
        "rule_rank bigint, category string, tag_key string, match_kind string, tag_value string"
    ),
    "brand_names": "spelling string, brand string, is_big boolean",
    "public_holidays": "holiday_id bigint, holiday_date date, state string, name string",
    "state_borders": (
        "state string, seat_lat double, seat_lon double, "
        "border array<struct<lat: double, lon: double>>"
    ),
}

BRONZE_ELEMENT_SCHEMA = (
    f"area_id string, file_pos bigint, origin string, {ELEMENT_SCHEMA}"
)
STAGED_SITE_SCHEMA = f"site_id string, {SITE_ATTRIBUTES_SCHEMA}, lon double, lat double"
STAGED_POI_SCHEMA = (
    "category string, type string, poi_id bigint, lat double, lon double, area_id string, "
    "file_pos bigint, nodes array<bigint>, tags map<string, string>"
)
PROXIMITY_SCHEMA = (
    "site_id string, category string, type string, poi_id bigint, distance_m double"
)
POI_COUNTS_SCHEMA = (
    "total_num_pois bigint, num_fast_food bigint, num_fuel_stations bigint, "
    "num_supermarkets bigint, closest_category string"
)
SITE_MART_SCHEMA = f"{STAGED_SITE_SCHEMA}, {POI_COUNTS_SCHEMA}"

SITE_RECORD_SCHEMA = f"{STAGED_SITE_SCHEMA}, changed_at timestamp, last_change_id bigint, is_live boolean"
ELEMENT_RECORD_SCHEMA = (
    "category string, type string, poi_id bigint, lat double, lon double, version int, "
    "last_change_id bigint, is_candidate boolean"
)
MERGED_ELEMENT_SCHEMA = (
    f"{INPUT_SCHEMAS['map_elements']}, last_change_id bigint, is_live boolean"
)
