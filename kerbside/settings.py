"""Business constants and options shared across jobs."""

import math
from dataclasses import dataclass
from numbers import Integral, Real

# Maximum distance (inclusive) at which a POI counts as near a site.
SEARCH_RADIUS_M = 100

# Padding around a cluster's outermost sites when building its search bounding box.
BOX_MARGIN_DEGREES = 0.003

# Cluster id assigned to sites that belong to no cluster.
NOISE_CLUSTER_ID = -1


@dataclass(frozen=True)
class Bounds:
    """An inclusive bounding box in degrees."""

    min_lat: float
    max_lat: float
    min_lon: float
    max_lon: float


GERMANY_BOUNDS = Bounds(min_lat=47.2, max_lat=55.1, min_lon=5.9, max_lon=15.0)
WORLD_BOUNDS = Bounds(min_lat=-90.0, max_lat=90.0, min_lon=-180.0, max_lon=180.0)


@dataclass(frozen=True)
class Category:
    """A POI category, with its identifying tag and its count column in the mart."""

    name: str
    tag_key: str
    tag_value: str
    count_column: str


# In order of precedence: a POI tagged as both fuel and supermarket is classified as fuel.
CATEGORIES = (
    Category("fast_food", "amenity", "fast_food", "num_fast_food"),
    Category("fuel", "amenity", "fuel", "num_fuel_stations"),
    Category("supermarket", "shop", "supermarket", "num_supermarkets"),
)
CATEGORY_NAMES = tuple(category.name for category in CATEGORIES)


@dataclass(frozen=True)
class ClusterOptions:
    """Parameters for clustering sites into search areas.

    Attributes:
        eps_km: Distance threshold below which clusters are not split.
        min_cluster_size: Minimum number of sites in a cluster.
        min_samples: Number of neighbours, including the site itself, used to estimate its density.
    """

    eps_km: float = 0.1
    min_cluster_size: int = 5
    min_samples: int = 4

    def __post_init__(self) -> None:
        if not isinstance(self.eps_km, Real) or not 0 <= self.eps_km < math.inf:
            raise ValueError(
                f"eps_km must be a finite number of 0 or more, not {self.eps_km!r}"
            )
        for name, minimum in (("min_cluster_size", 2), ("min_samples", 1)):
            value = getattr(self, name)
            if not isinstance(value, Integral) or value < minimum:
                raise ValueError(
                    f"{name} must be a whole number of {minimum} or more, not {value!r}"
                )


DEFAULT_CLUSTERING = ClusterOptions()
TUNED_CLUSTERING = ClusterOptions(eps_km=0.25, min_cluster_size=7, min_samples=3)
