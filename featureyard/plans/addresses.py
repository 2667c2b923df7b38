"""Address geocoding using a gazetteer or coordinates cached by an earlier build."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureyard.functions.choices import first_matching_label
from featureyard.functions.parsing import is_finite
from featureyard.operators.joins import lookup, with_match, without_match
from featureyard.operators.keyed import latest_per_key
from featureyard.session import checkpoint

# Addresses are keyed by street and integer house number. Number 0 represents the street itself.
ADDRESS_KEY = ("street_name", "house_no")
DEGREE_DECIMALS = 6


def with_house_no(df: DataFrame) -> DataFrame:
    """Add ``house_no``, which is ``street_no`` truncated toward zero."""
    return df.withColumn("house_no", F.col("street_no").try_cast("bigint"))


def gazetteer_points(gazetteer: DataFrame) -> DataFrame:
    """Return each address's ``lat`` and ``lon`` from its first entry where both are finite."""
    valid_df = with_house_no(
        gazetteer.filter(is_finite(F.col("lat")) & is_finite(F.col("lon")))
    )
    coordinates = [
        F.bround(F.min_by(name, "place_id"), DEGREE_DECIMALS).alias(name)
        for name in ("lat", "lon")
    ]
    return valid_df.groupBy(*ADDRESS_KEY).agg(*coordinates)


def lookup_unresolved_points(
    gazetteer: DataFrame, requested: DataFrame, resolved: DataFrame | None
) -> DataFrame:
    """Return ``gazetteer_points`` for the ``requested`` addresses that are not yet in ``resolved``."""
    unresolved = with_house_no(requested).select(*ADDRESS_KEY).distinct()
    if resolved is not None:
        unresolved = without_match(unresolved, resolved, ADDRESS_KEY)
    return gazetteer_points(
        with_match(with_house_no(gazetteer), unresolved, ADDRESS_KEY)
    )


def geocode(df: DataFrame, points: DataFrame, addresses_like: DataFrame) -> DataFrame:
    """Add ``lat``, ``lon`` and ``located`` by exact address match, with no street-level fallback.

    ``addresses_like`` is a cheap-to-scan table of ``street_name`` and ``street_no`` used to detect skewed join keys.
    """
    joined = lookup(
        with_house_no(df), points, ADDRESS_KEY, with_house_no(addresses_like)
    ).drop("house_no")
    return joined.withColumn("located", F.col("lat").isNotNull())


@dataclass(frozen=True)
class KnownPoints:
    """Geocoding cache holding each address's ``lat``, ``lon`` and the ``row_id`` of its first sale."""

    addresses: DataFrame

    @classmethod
    def of_sales(cls, sales: DataFrame, points: DataFrame) -> KnownPoints:
        """Create the cache that an initial build of these cleaned sales would produce.

        Sales are deduplicated by address before the join.
        """
        first_sales = (
            with_house_no(sales)
            .groupBy(*ADDRESS_KEY)
            .agg(F.min("row_id").alias("row_id"))
        )
        return cls(first_sales.join(points, list(ADDRESS_KEY)))

    @classmethod
    def of_build(cls, geocoded: DataFrame) -> KnownPoints:
        """Create the cache from ``geocode_sales`` output, excluding failed lookups."""
        points = geocoded.filter("located").select("street_name", "point.*")
        first_values = [
            F.min_by(name, "row_id").alias(name) for name in ("row_id", "lat", "lon")
        ]
        return cls(points.groupBy(*ADDRESS_KEY).agg(*first_values))

    @property
    def streets(self) -> DataFrame:
        """The most recently added address on each street."""
        return latest_per_key(self.addresses, ["street_name"], ["row_id"])


def geocode_sales(
    sales: DataFrame,
    points: DataFrame,
    cache: KnownPoints | None = None,
    addresses_like: DataFrame | None = None,
) -> DataFrame:
    """Geocode cleaned sales from the cache, falling back to the gazetteer.

    Sales without a house number match the cache by street; all others require an exact address match.
    Adds ``lat``, ``lon``, ``located``, ``point_source`` and the struct ``point``, which keeps the raw coordinates and
    their address so that the next build can reuse them after ``lat`` and ``lon`` have been scaled and clipped.
    See ``geocode`` for ``addresses_like``.
    """
    keyed_sales = with_house_no(sales)
    address_lookup = points
    skew_sample = None if addresses_like is None else with_house_no(addresses_like)
    candidates: dict[str, Column] = {}
    if cache is not None:
        keyed_sales = lookup(
            keyed_sales,
            cache.streets.select("street_name", _point().alias("street_point")),
            ["street_name"],
            skew_sample,
        )
        # Merge the two address tables first, so the sales are joined on address only once.
        address_lookup = points.join(
            cache.addresses.select(*ADDRESS_KEY, _point().alias("own_point")),
            list(ADDRESS_KEY),
            "full",
        )
        candidates["address"] = F.when(F.col("has_number"), F.col("own_point"))
        candidates["street"] = F.when(~F.col("has_number"), F.col("street_point"))
    candidates["gazetteer"] = F.when(F.col("lat").isNotNull(), _point())

    source = first_matching_label(
        {name: candidate.isNotNull() for name, candidate in candidates.items()}
    )
    geocoded = lookup(keyed_sales, address_lookup, ADDRESS_KEY, skew_sample).select(
        *sales.columns,
        F.coalesce(source, F.lit("none")).alias("point_source"),
        F.coalesce(*candidates.values()).alias("point"),
    )
    return geocoded.select(
        "*", "point.lat", "point.lon", F.col("point").isNotNull().alias("located")
    )


def audit_point_sources(
    sales: DataFrame, points: DataFrame, in_previous_build: Column
) -> DataFrame:
    """Count sales per area and ``geocode_sales`` source, given a cache of the sales matching ``in_previous_build``.

    Sales are pre-aggregated by address, so they are scanned once and hot addresses cannot skew a join.
    """
    address_counts = checkpoint(
        sales.fillna({"area": ""})
        .groupBy("area", "street_name", "street_no", "has_number")
        .agg(
            F.count("*").alias("sales"),
            F.min(F.when(in_previous_build, F.col("row_id"))).alias("row_id"),
        )
    )
    geocoded = geocode_sales(
        address_counts,
        points,
        KnownPoints.of_sales(address_counts.dropna(subset="row_id"), points),
    )
    sources = {
        "by_address": "address",
        "by_street": "street",
        "by_gazetteer": "gazetteer",
        "unlocated": "none",
    }

    def count_sales(source: str) -> Column:
        return F.sum(
            F.when(F.col("point_source") == source, F.col("sales")).otherwise(0)
        )

    area_counts = geocoded.groupBy("area").agg(
        F.sum("sales").alias("sale_count"),
        *[count_sales(source).alias(name) for name, source in sources.items()],
    )
    return area_counts.withColumn(
        "known_share", (F.col("by_address") + F.col("by_street")) / F.col("sale_count")
    )


def _point() -> Column:
    return F.struct("house_no", "row_id", "lat", "lon")
