"""The mart built from user-supplied silver tables matches a row-by-row reference implementation."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbside.plans.layers.steps import write_mart_from_flat_silver
from kerbside.settings import CATEGORY_NAMES
from kerbside.sources.flat_silver import FlatSilver
from tests.support import assert_same_rows, to_csv_text

SITE_HEADER = (
    "site_id",
    "locality",
    "postal_code",
    "state",
    "operator_id",
    "lon",
    "lat",
    "operator_name",
)
POI_HEADER = ("poi_id", "tags.brand", "tags.toilets")
PAIR_HEADER = ("site_id", "poi_id", "distance_m", "category")

# All names in these tables are synthetic test data.
_rng = random.Random(0)
SITES = [
    (
        f"s{n}",
        _rng.choice(["Aburg", 'Two\r\nlines, "so"', None]),
        "01067",
        None,
        "A",
        10.0 + n,
        50.5,
        "Amp",
    )
    for n in range(30)
]
POIS = {
    category: [
        (n % 8, _rng.choice(brands), _rng.choice(["yes", "no", None]))
        for n in range(10)
    ]
    for category, brands in zip(
        CATEGORY_NAMES, (["Bun", None], ["Zap\rCity", "Zap\nCity"], ["Grocer, Ltd"])
    )
}
PAIRS = [
    (
        f"s{_rng.randint(5, 33)}",
        _rng.randrange(10),
        float(_rng.randrange(4)),
        _rng.choice(categories),
    )
    for categories in [[*CATEGORY_NAMES, "convenience", None]] * 90
] + [("s0", 1, 5.0, "convenience"), ("s1", 1, 5.0, None)]


def expected_mart_rows() -> list[tuple]:
    rows = []
    for site_id, *attributes, lon, lat, operator_name in SITES:
        pairs = [pair for pair in PAIRS if pair[0] == site_id]
        counts = [
            sum(pair[3] == category for pair in pairs) for category in CATEGORY_NAMES
        ]
        closest = (
            min(pairs, key=lambda pair: (pair[2], pair[3] is None, pair[3] or ""))[3]
            if pairs
            else None
        )
        features = []
        for _, poi_id, _, category in pairs:
            matches = [poi for poi in POIS.get(category, []) if poi[0] == poi_id]
            features += [
                (toilets == "yes", False, False, False, brand)
                for _, brand, toilets in matches
            ] or [(None,) * 5]
        site = (
            site_id,
            *attributes,
            operator_name,
            lon,
            lat,
            len(pairs),
            *counts,
            closest,
        )
        rows += [(*site, *poi_features) for poi_features in features or [(None,) * 5]]
    return rows


@pytest.mark.parametrize(
    "formats",
    [
        ["\n"] * 5,
        ["\r\n"] * 5,
        ["parquet"] * 5,
        ["\r", "parquet", "\r\n", "\n", "\r\n"],
    ],
    ids=["LF", "CRLF", "Parquet", "mixed"],
)
def test_mart_matches_reference_across_formats_and_categories(spark, tmp_path, formats):
    tables = [
        (SITE_HEADER, SITES),
        *((POI_HEADER, rows) for rows in POIS.values()),
        (PAIR_HEADER, PAIRS),
    ]
    paths = []
    for index, ((header, rows), fmt) in enumerate(zip(tables, formats)):
        path = tmp_path / f"{index}.{'parquet' if fmt == 'parquet' else 'csv'}"
        if fmt == "parquet":
            pq.write_table(pa.table(list(map(list, zip(*rows))), list(header)), path)
        else:
            path.write_bytes(to_csv_text([header, *rows], fmt).encode())
        paths.append(str(path))
    silver = FlatSilver(paths[0], dict(zip(CATEGORY_NAMES, paths[1:4])), paths[4])
    assert_same_rows(
        write_mart_from_flat_silver(spark, silver, f"{tmp_path}/gold"),
        expected_mart_rows(),
    )
