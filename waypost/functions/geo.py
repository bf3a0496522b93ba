"""Axis-aligned bounding boxes and spatial predicates for a post's point or place."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    flatten,
    get,
    lit,
    struct,
    transform,
    when,
)

from waypost.functions.columns import ColumnOrName, as_column
from waypost.functions.parsing import finite_or_null


@dataclass(frozen=True)
class BoundingBox:
    """A bounding box in degrees of longitude (west, east) and latitude (south, north)."""

    west: float
    south: float
    east: float
    north: float

    def __post_init__(self) -> None:
        if not (self.west < self.east and self.south < self.north):
            raise ValueError(f"{self} must have west < east and south < north")

    def strictly_contains(self, lon: ColumnOrName, lat: ColumnOrName) -> Column:
        """Return whether a point is inside the box, excluding its boundary."""
        lon, lat = as_column(lon), as_column(lat)
        return (
            (lon > self.west)
            & (lon < self.east)
            & (lat > self.south)
            & (lat < self.north)
        )

    def touches(self, footprint: ColumnOrName) -> Column:
        """Return whether a footprint (see `post_footprint`) intersects the box or its boundary."""
        other = as_column(footprint)
        return (
            (other["west"] <= self.east)
            & (other["east"] >= self.west)
            & (other["south"] <= self.north)
            & (other["north"] >= self.south)
        )


def get_coordinate(position: ColumnOrName, index: int) -> Column:
    """Return one element of a coordinate array, or null if it is missing or not finite."""
    return finite_or_null(get(position, index))


def post_footprint(point: ColumnOrName, rings: ColumnOrName) -> Column:
    """Return the bounding box of a post's exact point, falling back to its place polygon.

    `point` is a [lon, lat] array and `rings` holds the polygon's rings of [lon, lat] vertices. The
    result is a struct of ``kind`` (``point`` or ``place``) and the minimum axis-aligned bounding
    box of the location. The bounds are null if the post has neither.
    """
    lon = get_coordinate(point, 0)
    lat = get_coordinate(point, 1)
    vertices = F.filter(flatten(array_compact(rings)), _is_valid_position)
    lons = transform(vertices, lambda vertex: vertex[0])
    lats = transform(vertices, lambda vertex: vertex[1])
    place_footprint = _footprint(
        "place", array_min(lons), array_min(lats), array_max(lons), array_max(lats)
    )
    point_footprint = _footprint("point", lon, lat, lon, lat)
    return when(_is_valid_position(point), point_footprint).otherwise(place_footprint)


def _is_valid_position(position: ColumnOrName) -> Column:
    return (
        get_coordinate(position, 0).isNotNull()
        & get_coordinate(position, 1).isNotNull()
    )


def _footprint(
    kind: str, west: Column, south: Column, east: Column, north: Column
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        west.alias("west"),
        south.alias("south"),
        east.alias("east"),
        north.alias("north"),
    )
