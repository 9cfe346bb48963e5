from kerbside.functions import tags
from kerbside.settings import Category


def assert_column_values(spark, column, cases):
    elements = spark.createDataFrame(
        [("node", input_tags) for input_tags, _ in cases],
        "type string, tags map<string, string>",
    )
    assert [tuple(row) for row in elements.select("tags", column).collect()] == cases


def test_category_uses_first_exact_match(spark):
    cases = [
        ({"amenity": "fuel", "shop": "supermarket"}, "fuel"),
        ({"amenity": "cafe", "shop": "supermarket"}, "supermarket"),
        ({"amenity": "fast_food"}, "fast_food"),
        ({"shop": "convenience"}, None),
        ({"shop": "supermarket;bakery"}, None),
        ({"amenity": "Fuel"}, None),
        (None, None),
    ]
    assert_column_values(spark, tags.category(), cases)


def test_category_accepts_custom_categories(spark):
    coffee = tags.category([Category("coffee", "amenity", "cafe", "num_cafes")])
    assert_column_values(
        spark, coffee, [({"amenity": "cafe"}, "coffee"), ({"amenity": "fuel"}, None)]
    )


def test_poi_search_matches_tags_outside_categories(spark):
    cases = [
        ({"shop": "convenience"}, True),
        ({"shop": "bakery;supermarket"}, True),
        ({"shop": "bakery", "amenity": "fuel;car_wash"}, False),
    ]
    assert_column_values(spark, tags.matches_poi_search(), cases)


def test_has_toilet_requires_case_insensitive_yes(spark):
    values = {"yes": True, "YES": True, " yes": False, "customers": False, None: False}
    cases = [({"toilets": value}, expected) for value, expected in values.items()]
    assert_column_values(spark, tags.has_toilet(), [*cases, (None, False)])


def test_has_wifi_checks_internet_access_and_wifi_tags(spark):
    cases = [
        ({"internet_access": "terminal;wlan"}, True),
        ({"wifi": "Yes"}, True),
        ({"internet_access": "no"}, False),
        ({"wifi": "wlan"}, False),
        ({"wifi": "free"}, False),
    ]
    assert_column_values(spark, tags.has_wifi(), cases)


def test_has_seating_accepts_indoor_or_outdoor_seating(spark):
    cases = [
        ({"indoor_seating": "no", "outdoor_seating": "yes"}, True),
        ({"outdoor_seating": "terrace"}, False),
    ]
    assert_column_values(spark, tags.has_seating(), cases)


def test_open_24hr_heuristic_is_permissive(spark):
    accepted = [
        "24/7",
        "24/7; PH off",
        "Mo-Su 00:00-24:00",
        "00:00–24:00",
        "PH,Mo-Su 12:00-24:00",
        "Sa 00:00-24:00",
    ]
    rejected = [
        "Mo-Su,PH 00:00-00:00",
        "Mo-Fr 07:00-24:00",
        "Mo-Su off\nFr 08:00-24:00",
        "äMo-Su 24:00",
        "",
        None,
    ]
    cases = [
        ({"opening_hours": text}, text in accepted) for text in accepted + rejected
    ]
    assert_column_values(spark, tags.open_24hr(), cases)
